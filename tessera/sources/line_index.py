"""Lines of text files by number.

An index holds, for every few megabytes of a directory, where its first line begins
and which number that line has.  With it a task reads lines *i* to *j* of any number
of directories directly, so data sets that belong together line by line are paired
without moving a line from one task to another.  The index has one row per range of
bytes, like a file listing, and is kept on the driver.

A line ends at a line feed; files are taken in the order of their paths.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.byte_ranges import RangeReader, byte_ranges

RANGE_BYTES = 16 << 20
#: Bytes of text that one batch of rows holds.
BATCH_BYTES = 4 << 20


@dataclass
class Stretch:
    """Consecutive lines of one file: ``number`` counts from 0 over all files, ``line_no`` within the file."""

    path: str
    offset: int
    number: int
    line_no: int
    lines: int


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that begin in each range, and where the first of them does."""
    for batch in batches:
        for row in batch.to_pylist():
            with RangeReader(row["path"]) as file:
                lines, first, at = int(row["start"] == 0 < row["size"]), 0, max(row["start"] - 1, 0)
                # A line begins behind each line feed that is not the file's last byte.
                while at < row["stop"] - 1:
                    data = file.read(at, min(1 << 20, row["stop"] - 1 - at))
                    if not lines and (found := data.find(b"\n")) >= 0:
                        first = at + found + 1
                    lines += data.count(b"\n")
                    at += len(data)
            yield pa.RecordBatch.from_pylist([{"n": row["n"], "lines": lines, "first": first}])


def index_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> list[Stretch]:
    """Stretches of all lines in the files directly under ``path``."""
    ship_package(spark)
    ranges = byte_ranges(spark, path, range_bytes)
    rows = spark.createDataFrame([(k, r["path"], r["start"], r["stop"], r["size"]) for k, r in enumerate(ranges)], "n long, path string, start long, stop long, size long")
    found = {r.n: r for r in rows.repartitionByRange(max(1, len(ranges)), "n").mapInArrow(_count, "n long, lines long, first long").collect()}
    out, number, line_no = [], 0, 0
    for k, r in enumerate(ranges):
        line_no = 0 if r["start"] == 0 else line_no
        if found[k].lines:
            out.append(Stretch(r["path"], found[k].first, number, line_no, found[k].lines))
        number, line_no = number + found[k].lines, line_no + found[k].lines
    return out


def total_lines(index: list[Stretch]) -> int:
    return index[-1].number + index[-1].lines if index else 0


def _read(stretches: list[dict], skip: int, lines: int) -> Iterator[tuple[str, int, str]]:
    """(path, line_no, text) of ``lines`` lines, from the ``skip``-th of ``stretches`` on."""
    for s in stretches:
        with RangeReader(s["path"]) as file:
            at, line_no, held, begin = s["offset"], s["line_no"], b"", 0
            for _ in range(min(s["lines"], skip + lines)):
                while (end := held.find(b"\n", begin)) < 0 and at < file.size:
                    more = file.read(at, min(1 << 20, file.size - at))
                    held, at, begin = held[begin:] + more, at + len(more), 0
                end = len(held) if end < 0 else end
                line, begin = held[begin:end], end + 1
                if skip:
                    skip -= 1
                else:
                    lines -= 1
                    yield s["path"], line_no, line.decode("utf-8", "replace")
                line_no += 1


_STRETCHES = "array<struct<path:string,offset:long,line_no:long,lines:long>>"


def lines_side_by_side(spark: SparkSession, indexes: dict[str, list[Stretch]]) -> DataFrame:
    """``id`` and, for every name in ``indexes``, the struct (path, line_no, text) of that line.

    Line *i* of one directory stands beside line *i* of the others.  All must have the
    same number of lines.  One task reads what belongs to one stretch of the first.
    """
    totals = {name: total_lines(index) for name, index in indexes.items()}
    if len(set(totals.values())) > 1:
        raise ValueError(f"numbers of lines differ: {totals}")
    tasks = []
    for s in next(iter(indexes.values())):
        sides = []
        for index in indexes.values():
            low = bisect_right(index, s.number, key=lambda x: x.number) - 1
            high = bisect_right(index, s.number + s.lines - 1, key=lambda x: x.number)
            sides.append((s.number - index[low].number, [(x.path, x.offset, x.line_no, x.lines) for x in index[low:high]]))
        tasks.append((len(tasks), s.number, s.lines, *(part for side in sides for part in side)))
    line = pa.struct([("path", pa.string()), ("line_no", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = [_read(row[f"{name}_parts"], row[f"{name}_skip"], row["lines"]) for name in indexes]
                held, size, number = [], 0, row["number"]
                for k, together in enumerate(zip(*sides), 1):
                    held.append(together)
                    size += sum(len(text) for *_, text in together)
                    if size >= BATCH_BYTES or k == row["lines"]:
                        columns = [pa.array([dict(zip(("path", "line_no", "text"), x)) for x in side], line) for side in zip(*held)]
                        yield pa.RecordBatch.from_arrays([pa.array(range(number, number + len(held)), pa.int64()), *columns], ["id", *indexes])
                        held, size, number = [], 0, number + len(held)

    schema = ", ".join(["id long", *(f"{name} struct<path:string,line_no:long,text:string>" for name in indexes)])
    if not tasks:
        return spark.createDataFrame([], schema)
    plan = spark.createDataFrame(tasks, ", ".join(["n long, number long, lines long", *(f"{name}_skip long, {name}_parts {_STRETCHES}" for name in indexes)]))
    return plan.repartitionByRange(len(tasks), "n").mapInArrow(run, schema)


def numbered_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """id, path, line_no, text of every line under ``path``; ``id`` counts over all files."""
    lines = lines_side_by_side(spark, {"line": index_lines(spark, path, range_bytes)})
    return lines.select("id", F.col("line.path").alias("path"), F.col("line.line_no").alias("line_no"), F.col("line.text").alias("text"))
