"""TFRecord files read by many tasks each.

A TFRecord file has no marks between records, so where one begins is only certain
when all before it have been walked.  Here each task looks for the first place in
its byte range whose length field fits its checksum, and walks on from there.  A
record may hold other records in its payload, so this can start in the wrong place.
Walks are therefore matched up: each must begin where the one before it ended, and
those that do not are walked again from the right place.  The result is that of one
walk from the start of the file, whatever the size of a range.

Damaged files can also be mended: with ``mend``, whatever is not a whole record is
stepped over byte by byte, and whole records behind it are found again.

The index of ranges has one row per range, like the file listing of any Spark
source, and is kept on the driver.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.session import ship_package
from tessera.sources.byte_ranges import WINDOW, RangeReader, byte_ranges
from tessera.sources.tfrecord import CRC_TABLE, RECORD_SCHEMA, crc32c, crc32c_many, mask

SPLIT_BYTES = 64 << 20
#: Payload bytes that one batch of rows holds.
BATCH_BYTES = 8 << 20
HEAD, FRAME = 12, 16


def fitting_heads(data: bytes) -> np.ndarray:
    """Places in ``data`` where 8 bytes are followed by their own masked checksum."""
    bytes_ = np.frombuffer(data, np.uint8)
    n = len(bytes_) - HEAD + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    crc = np.full(n, 0xFFFFFFFF, np.uint32)
    for k in range(8):
        crc = CRC_TABLE[(crc ^ bytes_[k : k + n]) & 0xFF] ^ (crc >> np.uint32(8))
    stored = sum(bytes_[8 + k : 8 + k + n].astype(np.uint64) << np.uint64(8 * k) for k in range(4))
    return np.flatnonzero(mask(crc ^ np.uint32(0xFFFFFFFF)) == stored)


def first_record(file: RangeReader, start: int, stop: int) -> int | None:
    """First place from ``start`` on, before ``stop``, where a record could begin."""
    while start < stop:
        data = file.read(start, min(WINDOW, stop - start) + HEAD - 1)
        for at in fitting_heads(data):
            (length,) = struct.unpack_from("<Q", data, at)
            if start + int(at) + FRAME + length <= file.size:
                return start + int(at)
        start += max(1, len(data) - HEAD + 1)
    return None


def walk(file: RangeReader, at: int, stop: int) -> Iterator[tuple[int, int | None, str | None]]:
    """(offset, payload length, fault) of each record that begins before ``stop``.

    The last row has no length: it says where the walk ended, and why if it could not go on.
    """
    while at < stop:
        head = file.read(at, HEAD)
        if len(head) < HEAD:
            yield at, None, "cut_off"
            return
        length, stored = struct.unpack("<QI", head)
        if mask(crc32c(head[:8])) != stored:
            yield at, None, "length_crc"
            return
        if at + FRAME + length > file.size:
            yield at, None, "cut_off"
            return
        yield at, length, None
        at += FRAME + length
    yield at, None, None


def salvage(file: RangeReader, at: int, stop: int) -> Iterator[tuple[int, int | None, str | None]]:
    """As ``walk``, for whole records only: where none starts, the search goes on one byte later."""
    while at < stop:
        data = file.read(at, min(WINDOW, stop - at) + HEAD - 1)
        skipped = len(data) - HEAD + 1
        for place in fitting_heads(data).tolist():
            (length,) = struct.unpack_from("<Q", data, place)
            if at + place + FRAME + length <= file.size:
                body = file.read(at + place + HEAD, length + 4)
                if mask(int(crc32c_many([body[:-4]])[0])) == struct.unpack("<I", body[-4:])[0]:
                    yield at + place, length, None
                    skipped = place + FRAME + length
                    break
        if skipped <= 0:
            break
        at += skipped
    yield max(at, stop), None, None


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with RangeReader(row["path"]) as file:
                begin = row["begin"]
                if begin is None:
                    begin = row["start"] if row["mend"] or row["start"] == 0 else first_record(file, row["start"], row["stop"])
                records, end, fault = 0, None, None
                if begin is not None:
                    for end, length, fault in (salvage if row["mend"] else walk)(file, begin, row["stop"]):
                        records += length is not None
            found = row | {"begin": begin, "end": end, "records": records, "fault": fault}
            del found["mend"]
            yield pa.RecordBatch.from_pylist([found], _INDEX_ARROW)


_INDEX_ARROW = pa.schema([(n, pa.int64()) for n in ("start", "stop", "size", "begin", "end", "records")]).insert(0, pa.field("path", pa.string())).append(pa.field("fault", pa.string()))
_INDEX = "path string, start long, stop long, size long, begin long, end long, records long, fault string"


def _spread(spark: SparkSession, rows: list[dict], mend: bool) -> DataFrame:
    """One small task per range."""
    ranges = spark.createDataFrame([(i, r["path"], r["start"], r["stop"], r["size"], r.get("begin"), r.get("first", 0), mend) for i, r in enumerate(rows)],
                                   "n long, path string, start long, stop long, size long, begin long, first long, mend boolean")
    return ranges.repartitionByRange(len(rows), "n").drop("n")


def index_files(spark: SparkSession, paths: str | list[str], split_bytes: int = SPLIT_BYTES, glob: str = "*", mend: bool = False) -> list[dict]:
    """Ranges of all files with the place of their first record, in path order.

    Each has path, start, stop, begin, end, records, ``first`` (ordinal of its first
    record in the file) and fault.  Ranges behind a fault, and those that lie inside
    one record, have no records.
    """
    ship_package(spark)
    ranges = byte_ranges(spark, paths, split_bytes, glob)
    found, todo = {}, ranges
    while todo:
        for row in _spread(spark, todo, mend).drop("first").mapInArrow(_index, _INDEX).collect():
            found[row.path, row.start] = row.asDict()
        todo, expected, ordinal = [], 0, 0
        for r in ranges:
            row = found[r["path"], r["start"]]
            if r["start"] == 0:
                expected, ordinal = 0, 0
            if expected is None or expected >= r["stop"]:
                row |= {"begin": None, "end": None, "records": 0, "fault": None}
            elif row["begin"] != expected:
                # The walk before may itself be mended in this turn, so later ones are looked at again.
                todo.append(r | {"begin": expected})
                expected = row["end"] if row["end"] is not None and row["fault"] is None else r["stop"]
                continue
            else:
                expected = None if row["fault"] else row["end"]
            row["first"] = ordinal
            ordinal += row["records"]
    return [found[r["path"], r["start"]] for r in ranges]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with RangeReader(row["path"]) as file:
                held, size, ordinal = [], 0, row["first"]
                for at, length, _ in (salvage if row["mend"] else walk)(file, row["begin"], row["stop"]):
                    if length is not None:
                        held.append((at, file.read(at + HEAD, length + 4)))
                        size += length
                    if held and (length is None or size >= BATCH_BYTES):
                        payloads = [body[:-4] for _, body in held]
                        stored = [struct.unpack("<I", body[-4:])[0] for _, body in held]
                        valid = mask(crc32c_many(payloads)) == np.array(stored, np.uint64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row["path"]] * len(held)), pa.array(range(ordinal, ordinal + len(held)), pa.int64()),
                             pa.array([at for at, _ in held], pa.int64()), pa.array(payloads, pa.binary()), pa.array(valid)],
                            ["path", "ordinal", "offset", "payload", "valid"])
                        ordinal += len(held)
                        held, size = [], 0


def read_record_files(spark: SparkSession, paths: str | list[str], split_bytes: int = SPLIT_BYTES, glob: str = "*", index: list[dict] | None = None, mend: bool = False) -> DataFrame:
    """path, ordinal, offset, payload, valid of every complete record below ``paths``.

    The rows equal those of ``tfrecord.read_records``.  ``index`` saves a second
    search where ``index_files`` has been called before.  With ``mend``, all whole
    records are read, also those behind a damaged one.
    """
    ranges = [r for r in index or index_files(spark, paths, split_bytes, glob, mend) if r["records"]]
    if not ranges:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return _spread(spark, ranges, mend).mapInArrow(_read, RECORD_SCHEMA)
