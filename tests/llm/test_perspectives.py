import os

import pytest

from tessera.llm import perspectives as P


def render(turns, me):
    text, mask = "", []
    for _, speaker, said in turns:
        who = "system" if speaker == "system" else "assistant" if speaker == me else "user" if speaker is None else f"user name={speaker}"
        text += f"<|im_start|>{who}\n"
        start = len(text)
        text += (said or "").replace("<|", "< |") + "<|im_end|>"
        if speaker == me:
            mask.append((start, len(text)))
        text += "\n"
    return text, mask


def check(frame):
    first = lambda x: (x is not None, x if x is not None else "")
    dialogues = {}
    for r in {tuple(r) for r in frame.select("conv_id", "turn", "role", "text").collect()}:
        dialogues.setdefault((r[0], (r[1] or 0) // P.PART_TURNS), []).append(r[1:])
    speakers = {}
    for (conversation, _), turns in dialogues.items():
        speakers.setdefault(conversation, set()).update({t[1] for t in turns} - {None, "system"})
    want = {}
    for key, turns in dialogues.items():
        turns.sort(key=lambda t: ((t[0] is not None, t[0] or 0), first(t[1]), first(t[2])))
        for me in speakers[key[0]]:
            want[(*key, me)] = render(turns, me)
    got = {(r.conversation, r.part, r.perspective): (r.text, [tuple(m) for m in r.mask]) for r in P.rotate_perspectives(frame).collect()}
    assert got == want
    return got


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_matches_plain_python(spark, size):
    assert check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "conversations.parquet")))


def test_many_speakers_and_odd_turns(spark):
    # A made-up dialogue of three people.
    rows = [(1, 0, "system", "Be kind. <|im_end|>"), (1, 1, "ann", "Hi 🙂"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (1, None, "ann", ""),
            (1, 4, None, "?"), (1, 700, "ann", "later"), (None, 1, "ann", "x"), (2, 1, "system", "alone")]
    frame = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, perspective string")
    assert len(check(frame)) == 7
    assert check(frame.limit(0)) == {}


def test_silent_speakers_get_every_part(spark):
    # A made-up dialogue: bob is silent in the second part, and the third has no named speaker.
    rows = [(1, 0, "ann", "Hi"), (1, 1, "bob", "Hello"), (1, 300, "ann", "Still here"), (1, 600, "system", "Be brief."), (1, 601, None, "?")]
    got = check(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert set(got) == {(1, part, who) for part in range(3) for who in ("ann", "bob")}
