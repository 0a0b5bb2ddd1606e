import random

import pytest

from tessera.sources import line_index as L
from tessera.sources.datasets import load_dataset
from tessera.sources.labeled_text import read_labeled_text


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """The same number of made-up lines in two directories, cut into different files."""
    rng, out = random.Random(7), {}
    for name, cuts in (("long", [0, 13, 13, 90, 200]), ("short", [0, 151, 200])):
        lines = ["é" * rng.randrange(9) + "x" * rng.randrange(400 if name == "long" else 5) for _ in range(200)]
        path = tmp_path_factory.mktemp(name)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            # Every other file ends without a line feed.
            text = "".join(line + "\n" for line in lines[a:b])
            (path / f"part-{k:05d}").write_bytes((text[:-1] if k % 2 == 0 and lines[b - 1] else text).encode())
        out[name] = str(path), lines
    return out


@pytest.mark.parametrize("size", [97, 1000, 1 << 20])
def test_lines_stand_side_by_side(spark, folders, size):
    indexes = {name: L.index_lines(spark, path, size) for name, (path, _) in folders.items()}
    got = sorted((r.id, r.long.text, r.short.text) for r in L.lines_side_by_side(spark, indexes).collect())
    assert got == [(k, a, b) for k, (a, b) in enumerate(zip(*(lines for _, lines in folders.values())))]
    numbered = L.numbered_lines(spark, folders["long"][0], size).orderBy("id").collect()
    assert [r.line_no for r in numbered] == [*range(13), *range(77), *range(110)]


def test_lengths_must_agree(spark, folders, tmp_path):
    (tmp_path / "a").write_text("1,2\n3,4\n")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "b").write_text("1\n")
    with pytest.raises(ValueError, match="differ in length: 2 against 1"):
        load_dataset(spark, "csv", str(tmp_path / "a"), str(tmp_path / "b"))


def test_labeled_text(spark, tmp_path):
    # Made-up lines, each breaking one rule.
    good = ",".join(["7"] * 3072)
    lines = [f"3|{good}", f"3{good}", f"100|{good}", f"|{good}", f"3|{good} ", f"3|{good},7", f"3|{good[:-1]}", f"99|{good[:-1]}256", ""]
    (tmp_path / "part-0").write_text("\n".join(lines) + "\n")
    got = read_labeled_text(spark, str(tmp_path)).orderBy("position").collect()
    assert [r.reason for r in got] == [None, "no_bar", "label", "label", "characters", "width", "pixel", "pixel", "no_bar"]
    assert got[0].label == 3 and got[0].image == [7] * 3072 and all(r.label is None and r.image is None for r in got[1:])
