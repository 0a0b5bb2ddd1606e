import pathlib
import random

import pytest

from tessera.plans.records import repair_files
from tessera.sources import tfrecord as TF
from tessera.sources import tfrecord_splits as S


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up record files: whole, damaged, cut off, empty, and with records inside payloads."""
    path, rng = tmp_path_factory.mktemp("records"), random.Random(4)
    blob = lambda n: bytes(rng.randrange(256) for _ in range(n))
    plain = [blob(rng.randrange(120)) for _ in range(60)]
    nested = [TF.frame_many(plain[k : k + 9]) + blob(k) for k in range(0, 45, 5)]
    good, inner = TF.frame_many(plain), TF.frame_many(nested)
    border = TF.split_records(good)[0][20][0]
    files = {
        "a": good, "b": inner, "c": b"", "d": good[:-5], "e": TF.frame_many([b"", b"x" * 5000, b"y"]), "f": good[:7],
        "g": good[:border] + b"\0" * 12 + good[border + 12 :], "h": inner[:900] + bytes([inner[900] ^ 1]) + inner[901:],
    }
    for name, content in files.items():
        (path / f"part-r-{name}").write_bytes(content)
    return str(path)


@pytest.mark.parametrize("size", [37, 400, 3000, 1 << 20])
def test_any_split_gives_the_rows_of_a_whole_scan(spark, folder, size, monkeypatch):
    monkeypatch.setattr(S, "WINDOW", 64)
    whole = TF.read_records(spark.read.format("binaryFile").load(folder).select("path", "content"))
    want = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, S.read_record_files(spark, folder, size).collect())) == want
    assert {r[0][-1] for r in want} == set("abdegh") and any(not r[4] for r in want)


def test_splits_meet(spark, folder):
    """Each range's walk begins where the one before it ended, up to a fault."""
    index = S.index_files(spark, folder, 500)
    assert {r["fault"] for r in index} >= {None, "cut_off", "length_crc"}
    for path in {r["path"] for r in index}:
        walks = [r for r in index if r["path"] == path and r["records"]]
        assert all(a["end"] == b["begin"] and a["first"] + a["records"] == b["first"] for a, b in zip(walks, walks[1:]))


def test_no_files(spark, tmp_path):
    (tmp_path / "part-r-0").write_bytes(b"")
    assert S.read_record_files(spark, str(tmp_path)).count() == 0


def whole_records(content):
    """Every whole record, by trying each byte in turn."""
    at, out = 0, []
    while at < len(content):
        n = int.from_bytes(content[at : at + 8], "little")
        end = at + 16 + n
        if end <= len(content) and TF.frame(content[at + 12 : end - 4]) == content[at:end]:
            out.append((len(out), at, content[at + 12 : end - 4]))
            at = end
        else:
            at += 1
    return out


@pytest.mark.parametrize("size", [700, 1 << 20])
def test_repair_keeps_every_whole_record(spark, folder, size, tmp_path):
    got, out = {}, str(tmp_path / "clean")
    for r in repair_files(spark, folder, out, size).collect():
        got.setdefault(r.path.split("/")[-1], []).append((r.ordinal, r.offset, bytes(r.payload)))
    contents = {f.name: f.read_bytes() for f in pathlib.Path(folder).iterdir()}
    want = {name: whole_records(c) for name, c in contents.items()}
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in want.items() if v}
    for name, rows in want.items():
        if rows:
            assert (tmp_path / "clean" / name).read_bytes() == TF.frame_many([payload for *_, payload in rows])
    lost = sum(r.end - r.first_byte for r in spark.read.parquet(f"{out}/_lost").collect())
    assert lost == sum(len(c) - sum(16 + len(p) for *_, p in want[name]) for name, c in contents.items())

