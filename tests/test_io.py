import glob
import io
import os
import pickle
import struct
import threading

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.plans import batch_files as B
from tessera.plans import records as R
from tessera.sinks.tfrecord import write_payloads
from tessera.sources import tfrecord as TF
from tests.oracle import assert_same


def _bitwise_crc32c(data: bytes) -> int:
    c = 0xFFFFFFFF
    for b in data:
        c ^= b
        for _ in range(8):
            c = (c >> 1) ^ (0x82F63B78 & -(c & 1))
    return c ^ 0xFFFFFFFF


def _masked(c):
    return ((((c >> 15) | (c << 17)) & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF


def _brute_records(content: bytes):
    out, off = [], 0
    while off + 12 <= len(content):
        (n,) = struct.unpack_from("<Q", content, off)
        if _masked(_bitwise_crc32c(content[off:off + 8])) != struct.unpack_from("<I", content, off + 8)[0]:
            break
        if off + 16 + n > len(content):
            break
        payload = content[off + 12:off + 12 + n]
        ok = _masked(_bitwise_crc32c(payload)) == struct.unpack_from("<I", content, off + 12 + n)[0]
        out.append((off, payload, ok))
        off += 16 + n
    return out, off


def test_fixed_bytes():
    assert TF.crc32c(b"123456789") == 0xE3069283
    assert int(TF.crc32c_many([b"123456789"])[0]) == 0xE3069283
    assert TF.encode_example({"label": [0, 1]}).hex() == "0a110a0f0a056c6162656c12061a040a020001"
    keys, ints = TF.decode_example(bytes.fromhex("0a110a0f0a056c6162656c12061a040a020001"))
    assert keys == ["label"] and ints["label"].tolist() == [0, 1]
    assert TF.decode_example(b"\xff\xff\xff") is None


def test_crc_many_matches_scalar_on_random_lengths():
    rng = np.random.default_rng(0)
    chunks = [bytes(rng.integers(0, 256, size=int(n), dtype=np.uint8)) for n in rng.integers(0, 300, size=40)]
    got = TF.crc32c_many(chunks)
    assert [int(x) for x in got] == [_bitwise_crc32c(c) for c in chunks]


def test_framing_round_trip_and_faults():
    payloads = [b"", b"a", b"hello world" * 30]
    data = TF.frame_many(payloads)
    recs, consumed, fault = TF.split_records(data)
    assert [r[1] for r in recs] == payloads and consumed == len(data) and fault is None
    recs, consumed, fault = TF.split_records(data[:-3])
    assert len(recs) == 2 and fault == "cut_off"


def _records_table(sf):
    return duckdb.sql(f"SELECT path, content FROM '{sf}/record_files.parquet'").fetchall()


def test_read_tfrecords_matches_brute_force(spark, sf001):
    got = {(r["path"], r["ordinal"]): (r["offset"], bytes(r["payload"]), r["valid"]) for r in R.read_tfrecords(spark, sf001).collect()}
    want = {}
    for path, content in _records_table(sf001):
        recs, _ = _brute_records(content)
        for i, (off, payload, ok) in enumerate(recs):
            want[(path, i)] = (off, payload, ok)
    assert got == want


def test_integrity_statuses(spark, sf001):
    got = {r["path"]: r for r in R.tfrecord_integrity(spark, sf001).collect()}
    for path, content in _records_table(sf001):
        recs, consumed = _brute_records(content)
        g = got[path]
        assert g["records"] == len(recs) and g["tail_bytes"] == len(content) - consumed
        assert g["bad_payload"] == sum(not ok for *_, ok in recs)
    assert {g["status"] for g in got.values()} >= {"ok", "empty"}


def test_load_tfrecord_examples_skips_bad_files(spark, sf001):
    ex, q = R.load_examples(R._files(spark, sf001))
    bad = {r["path"] for r in q.collect()}
    integrity = {r["path"]: r["status"] for r in R.tfrecord_integrity(spark, sf001).collect()}
    assert bad == {p for p, s in integrity.items() if s in ("truncated", "bad_crc")}
    assert ex.where(F.col("path").isin(*bad)).count() == 0 if bad else True
    assert ex.where(F.size("image") != 3072).count() == 0


def test_encode_examples_decode_back(spark, sf001):
    enc = R.encode_examples(spark, sf001).collect()
    rows = {r["id"]: r for r in spark.read.parquet(f"{sf001}/image_rows.parquet").collect()}
    assert enc
    for r in enc:
        keys, ints = TF.decode_example(bytes(r["payload"]))
        assert keys == ["image", "label"]
        src = rows[r["id"]]
        assert ints["image"].tolist() == list(src["image"])
        assert ints["label"].tolist() == [1 if k == src["fine_label"] else 0 for k in range(100)]


def test_export_tfrecords_round_trip(spark, sf001):
    assert_same(R.export_tfrecords(spark, sf001), sf001, R.EXPORT_TFRECORDS_SQL)


def _independent_decode(content):
    class Only(pickle.Unpickler):
        def find_class(self, module, name):
            if module.startswith("numpy") and name in ("_reconstruct", "ndarray", "dtype"):
                import numpy.core.multiarray as m

                return getattr(m, name) if name == "_reconstruct" else getattr(np, name)
            raise pickle.UnpicklingError(name)

    try:
        obj = Only(io.BytesIO(content), encoding="latin1").load()
    except Exception:
        return None
    if type(obj) is not dict or "data" not in obj:
        return None
    d = obj["data"]
    n = d.shape[0]
    if d.shape != (n, 3072) or len(obj["fine_labels"]) != n or len(obj["coarse_labels"]) != n or len(obj["filenames"]) != n:
        return None
    return obj


def test_read_image_batches_matches_independent_decode(spark, sf001):
    got = B.read_image_batches(spark, sf001).collect()
    want = {}
    for path, content in duckdb.sql(f"SELECT path, content FROM '{sf001}/batch_files.parquet'").fetchall():
        obj = _independent_decode(content)
        if obj is None:
            continue
        for i in range(obj["data"].shape[0]):
            want[(path, i)] = (obj["data"][i].astype(int).tolist(), obj["fine_labels"][i], obj["coarse_labels"][i])
    assert {(r["path"], r["position"]): (list(r["image"]), r["fine_label"], r["coarse_label"]) for r in got} == want


def test_export_dataset_files_on_disk(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    written, rejected = B.export_to_csv(spark.read.parquet(f"{sf001}/batch_files.parquet"), out, parts=3, verify=True)
    rows = written.collect()
    assert rejected.count() >= 1
    for split in {r["split"] for r in rows}:
        counts = set()
        for field in ("images", "coarseLabels", "fineLabels"):
            files = sorted(glob.glob(f"{out}/{split}/{field}/part-*"))
            on_disk = [ln.rstrip("\n") for f in files for ln in open(f)]
            mine = [r["text"] for r in sorted((r for r in rows if r["split"] == split and r["field"] == field), key=lambda r: r["ordinal"])]
            assert on_disk == mine
            counts.add(len(on_disk))
        assert len(counts) == 1
    fine = [r["text"] for r in rows if r["field"] == "fineLabels"]
    assert all(t.count("1.0") == 1 and len(t.split(",")) == 100 for t in fine)


def test_export_parquet_matches_csv(spark, sf001):
    pq = B.export_parquet_dataset(spark, sf001)
    csv = B.export_dataset(spark, sf001)
    img = csv.where(F.col("field") == "images").select("split", "ordinal", "text")
    joined = pq.select("split", "ordinal", F.array_join("image", ",").alias("t")).join(img, ["split", "ordinal"])
    assert joined.count() == pq.count() == img.count()
    assert joined.where(F.col("t") != F.col("text")).count() == 0
    assert pq.where(F.aggregate("fine", F.lit(0.0), lambda a, x: a + x) != 1.0).count() == 0
    assert os.environ["TEST_DATA_DIR"]


def test_unparsable_payload_is_quarantined(spark):
    # Made-up TFRecord file: valid framing around one good Example and one garbage payload.
    good = TF.encode_example({"image": [1, 2, 3], "label": [0, 1]})
    content = TF.frame_many([good, b"\xff\xff\xff\xff"])
    files = spark.createDataFrame([("made/up/part-r-00000", bytearray(content))], "path string, content binary")
    dec = {r["ordinal"]: r for r in R.decoded_valid_records(files).collect()}
    assert dec[0]["fault"] is None and list(dec[0]["image"]) == [1, 2, 3]
    assert dec[1]["fault"] == "not_an_example" and dec[1]["image"] is None
    examples, quarantine = R.load_examples(files)
    assert examples.count() == 1
    assert [r["fault"] for r in quarantine.collect()] == ["not_an_example@1"]


def test_tfrecord_appends_keep_earlier_files(spark, tmp_path):
    path = str(tmp_path / "records")
    for text in ("first", "second"):
        write_payloads(spark.createDataFrame([(bytearray(text.encode()),)], "payload binary"), path)
    found = b"".join(open(f, "rb").read() for f in glob.glob(f"{path}/part-r-*"))
    assert b"first" in found and b"second" in found
    with pytest.raises(Exception, match="does not overwrite"):
        spark.createDataFrame([(bytearray(b"x"),)], "payload binary").write.format("tessera_tfrecord").mode("overwrite").save(path)
    assert len(glob.glob(f"{path}/part-r-*")) >= 2


def test_failed_tfrecord_write_leaves_nothing(spark, tmp_path):
    path = str(tmp_path / "records")
    rows = spark.range(0, 100, 1, 2).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.lit("x")).cast("binary").alias("payload"))
    with pytest.raises(Exception, match="made up"):
        write_payloads(rows, path)
    assert not [f for f in glob.glob(f"{path}/**", recursive=True) if os.path.isfile(f)]


def test_images_read_from_record_files_are_not_broadcast(spark, tmp_path):
    rows = spark.createDataFrame([(i, "train", [i] * 4, i) for i in range(9)], "id long, split string, image array<int>, fine_label int")
    back = R.read_tfrecord_dirs(spark, R.write_tfrecords(rows, str(tmp_path), parts=2))
    joins = [line for line in back._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join [split" in line]
    assert joins and not any("Broadcast" in line for line in joins)
    assert [(r.ordinal, r.image) for r in back.orderBy("ordinal").collect()] == [(i, [i] * 4) for i in range(9)]


def test_payloads_are_decoded_in_parts():
    """However many payloads a batch brings, few decoded images are held at a time, and all come out in order."""
    n = 1000
    payloads = [TF.encode_example({"image": [k], "label": [1]}) for k in range(n)]
    batch = pa.RecordBatch.from_pydict({"path": ["f"] * n, "ordinal": list(range(n)), "payload": payloads})
    parts = list(TF._decode(iter([batch, batch.slice(0, 0)])))
    assert max(part.num_rows for part in parts) <= 256
    assert [image for part in parts for image in part.column("image").to_pylist()] == [[k] for k in range(n)]
