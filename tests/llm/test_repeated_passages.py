import random

import pyarrow as pa
import pytest

from tessera.llm import repeated_passages as R


def brute(texts):
    seen, out = set(), {}
    for k in sorted(texts):
        text = (texts[k] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - R.WINDOW + 1):
            window = text[i : i + R.WINDOW]
            if window in seen:
                gone[i : i + R.WINDOW] = b"\1" * R.WINDOW
            seen.add(window)
        spans = [i for i in range(len(text)) if gone[i] and (i == 0 or not gone[i - 1])]
        out[k] = (len(text), bytes(c for c, g in zip(text, gone) if not g), spans)
    return out


@pytest.mark.parametrize("group", [R.GROUP, 3])
def test_matches_a_set_of_all_windows(spark, some_docs, odd_docs, group):
    # Made-up texts that share passages of 95 to 110 bytes, at their ends too.
    rng = random.Random(2)
    common = "".join(rng.choice("abcdefgh ") for _ in range(400))
    mixed = [(200000 + k, "".join(rng.choice("ABCDEF ") for _ in range(rng.randrange(30))) + common[(a := rng.randrange(290)) : a + rng.randrange(95, 111)] + "é" * (k % 3)) for k in range(60)]
    docs = some_docs.select("doc_id", "text").unionByName(odd_docs.selectExpr("doc_id + 100000 AS doc_id", "text")).union(spark.createDataFrame(mixed))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), [s.start for s in r.removed]) for r in R.remove_repeated_passages(docs, group=group).collect()}
    want = brute(texts)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_odd_ids(spark, odd_docs):
    text = "a made-up passage that is quite a bit longer than one hundred bytes, " * 2
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept) > 0) for r in R.remove_repeated_passages(docs).collect()) == [(0, True), (3, True), (3, True), (4, False)]
    assert R.remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_only_first_places_of_a_batch_are_compared_with_others():
    """A passage in 500 documents leaves one row for each of its windows, and a range for each later document."""
    text = bytes(range(130))  # made up: 31 windows, all different
    rows = pa.RecordBatch.from_pydict({"around": [text] * 500, "doc_id": list(range(500, 0, -1)), "at": pa.array([60] * 500, pa.int32())})
    out = pa.Table.from_batches(R._spread(iter([rows]))).to_pylist()
    named = [r for r in out if r["window"] is not None]
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in named) == [(1, k, k + R.WINDOW) for k in range(31)]
    assert len({r["window"] for r in named}) == 31
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in out if r["window"] is None) == [(k, 0, 130) for k in range(2, 501)]
