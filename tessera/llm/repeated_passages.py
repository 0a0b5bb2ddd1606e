"""Remove byte passages that occurred before, anywhere in the corpus.

Suffixes are ordered by their leading bytes, one digit after the other and no
deeper than a window of 100 bytes, so equal neighbours are the repeated windows.
Only places that can repeat are ordered.  In every window the 40-byte string with
the smallest hash is its landmark; equal windows choose the same one, and a landmark
that occurs once settles all windows around it.  The texts around the others are
grouped by landmark and sorted outwards from it: to the right through the window's
end, to the left through its start.  Two places share a window if both orders hold
them together for long enough.  Groups of one are dropped after each digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import spans as S
from tessera.llm.staging import id_and_text, staged
from tessera.session import table

WINDOW, DIGIT = 100, 40
#: Places ordered at once within a task, and size of a landmark's group beyond which its windows are dealt out one by one.
BATCH, GROUP = 1 << 14, 20_000
REACH = WINDOW - DIGIT


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def landmarks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings of ``DIGIT`` bytes that some window of ``WINDOW`` bytes chooses."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = S.SpanHash(data).windows(DIGIT)
    low = _sliding_min(hashes, WINDOW - DIGIT + 1)
    reach = np.concatenate((np.zeros(WINDOW - DIGIT, np.uint64), low, np.zeros(WINDOW - DIGIT, np.uint64)))
    # A string is chosen if it is the smallest of at least one window that holds it.
    highest = ~_sliding_min(~reach, WINDOW - DIGIT + 1)
    chosen = np.flatnonzero(hashes <= highest)
    return chosen, hashes[chosen]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digit, doc_id, at) of every landmark; of equal texts within the task, only the first is marked."""
    seen = set()
    for rows, data, offsets in S.text_chunks(batches):
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for k, doc_id in enumerate(rows.column(0).to_pylist()):
            text = data[offsets[k] : offsets[k + 1]]
            name = xxhash.xxh128_digest(text)
            if doc_id is not None and name not in seen:
                seen.add(name)
                at, digit = landmarks(text)
                out.append((digit.view(np.int64), np.full(len(at), doc_id), at.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["digit", "doc_id", "at"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each repeated landmark with all bytes that a window around it can hold."""
    for batch in batches:
        data, offsets = S.buffer_of(batch.column(1))
        for k, doc_id in enumerate(batch.column(0).to_pylist()):
            text = data[offsets[k] : offsets[k + 1]].tobytes()
            marks = batch.column(2)[k].values
            at = marks.field("at").to_numpy()
            first = np.maximum(at - REACH, 0)
            around = [text[a : b + WINDOW] for a, b in zip(first.tolist(), at.tolist())]
            yield pa.RecordBatch.from_arrays([marks.field("digit"), marks.field("many"), pa.array(np.full(len(at), doc_id)), pa.array(at), pa.array(around, pa.binary())],
                                             ["digit", "many", "doc_id", "at", "around"])


def _ordered(data: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``data`` within their groups, and how many bytes each shares with the row before.

    One pass per digit of eight bytes, the most significant first, over rows that still have an equal neighbour.
    """
    digits = np.pad(data, ((0, 0), (0, -data.shape[1] % 8))).view(">u8").astype(np.uint64)
    order, shared = np.arange(len(data)), np.zeros(len(data), np.int64)
    tied = np.concatenate(([False], group[1:] == group[:-1]))[: len(data)]
    for digit in digits.T:
        active = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(active):
            break
        run = np.cumsum(~tied)[active]
        order[active] = order[active][np.lexsort((digit[order[active]], run))]
        later = np.flatnonzero(tied)
        unlike = digit[order[later]] ^ digit[order[later - 1]]
        shared[later] += 8 - sum((unlike >= np.uint64(1 << 8 * k)).astype(np.int64) for k in range(8))
        tied[later[unlike != 0]] = False
    return order, shared


def _later_windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window that an earlier place of its landmark's group also begins."""
    around = rows.column("around").to_pylist()
    digit, doc, at = (rows.column(c).to_numpy() for c in ("digit", "doc_id", "at"))
    at = at.astype(np.int64)
    left, sizes = np.minimum(at, REACH), np.fromiter(map(len, around), np.int64, len(around))
    begins = np.arange(len(at)) * (REACH + WINDOW) + REACH - left
    data = np.zeros((len(at), REACH + WINDOW), np.uint8)
    data.ravel()[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.frombuffer(b"".join(around), np.uint8)
    # From here on, the earlier of two places in a group comes first.
    first = np.lexsort((at, doc, digit))
    data, digit, doc, at, left, right = data[first], digit[first], doc[first], at[first], left[first], (sizes - left)[first]
    sides = [(data[:, REACH:], right), (data[:, REACH - 1 :: -1], left)]
    orders = [_ordered(np.ascontiguousarray(side), digit) for side, _ in sides]
    heads = np.concatenate(([True], digit[1:] != digit[:-1]))
    found = []
    for before in range(REACH + 1):
        key = np.zeros(len(at), np.int64)
        fits = np.ones(len(at), bool)
        for (order, shared), (_, length), depth in zip(orders, sides, (WINDOW - before, before)):
            alike = np.empty(len(at), np.int64)
            alike[order] = np.cumsum((shared < depth) | heads)
            key = key * (len(at) + 1) + alike
            fits &= length >= depth
        places = np.flatnonzero(fits)
        _, earliest, of = np.unique(key[places], return_index=True, return_inverse=True)
        first = places[earliest[of]]
        # Rows that share an id and a text hold one and the same place.
        later = places[(doc[places] != doc[first]) | (at[places] != at[first])]
        found.append((doc[later], at[later] - before))
    return tuple(np.concatenate(c) for c in zip(*found))


def _runs(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Byte ranges that the given windows cover, overlaps joined."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + WINDOW)
    last = np.append(first[1:], True)[: len(doc)]
    return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(start[first].astype(np.int32)), pa.array((start[last] + WINDOW).astype(np.int32))], ["doc_id", "start", "end"])


def _whole_groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables of about ``limit`` rows that end with a group."""
    held, size = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, limit):
            held.append(batch.slice(k, limit))
            size += held[-1].num_rows
            if size >= limit:
                rows = pa.Table.from_batches(held)
                keys = rows.column(0).to_numpy()
                end = int(np.searchsorted(keys, keys[-1]))
                if end:
                    yield rows.slice(0, end)
                held, size = rows.slice(end).to_batches(), size - end
    if held:
        yield pa.Table.from_batches(held)


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeats within whole landmark groups."""
    for rows in _whole_groups(batches, BATCH):
        yield _runs(*_later_windows(rows))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, doc_id, start, end) for groups too large for one task; windows are named by a 128-bit digest.

    A window that an earlier place of the same batch also begins is known to be a repeat.  Such windows are joined to
    ranges without a name, so only the first place of each window in a batch has to be compared with other batches.
    """
    for batch in batches:
        around = batch.column(0).to_pylist()
        counts = np.array([max(0, len(text) - WINDOW + 1) for text in around], np.int64)
        names = b"".join(xxhash.xxh128_digest(text[i : i + WINDOW]) for text, n in zip(around, counts) for i in range(n))
        high, low = np.frombuffer(names, np.uint64).reshape(-1, 2).T
        doc = np.repeat(batch.column(1).to_numpy(), counts)
        start = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        start += np.repeat(np.maximum(batch.column(2).to_numpy().astype(np.int64) - REACH, 0), counts)
        order = np.lexsort((start, doc, low, high))
        high, low, doc, start = high[order], low[order], doc[order], start[order]
        heads = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(doc)]
        first = np.flatnonzero(heads)[np.cumsum(heads) - 1]
        later = (doc != doc[first]) | (start != start[first])
        known = _runs(doc[later], start[later])
        yield pa.RecordBatch.from_arrays([pa.nulls(known.num_rows, pa.binary()), *known.columns], ["window", *known.schema.names])
        named = pa.Array.from_buffers(pa.binary(16), int(heads.sum()), [None, pa.py_buffer(np.stack((high[heads], low[heads]), 1).tobytes())])
        yield pa.RecordBatch.from_arrays([named.cast(pa.binary()), pa.array(doc[heads]), pa.array(start[heads].astype(np.int32)),
                                          pa.array((start[heads] + WINDOW).astype(np.int32))], ["window", *known.schema.names])


def repeated_ranges(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """(doc_id, start, end) of bytes covered by windows that also start earlier, for ``docs`` (doc_id, text).

    Ranges of one document may overlap.  Of equal texts only the first is searched.
    Landmarks that occur more than ``group`` times have their windows compared by a
    distributed aggregation instead of in one task.
    """
    copies = copied_documents(docs)
    marks = docs.mapInArrow(_mark, "digit bigint, doc_id bigint, at int")
    again = marks.withColumn("n", F.count("*").over(Window.partitionBy("digit"))).where("n > 1").select("doc_id", "at", "digit", (F.col("n") > group).alias("many"))
    again = again.join(copies, "doc_id", "left").withColumn("doc_id", F.coalesce("first", "doc_id"))
    again = staged(again.groupBy("doc_id").agg(F.collect_set(F.struct("at", "digit", "many")).alias("marks")), "landmarks")
    around = docs.join(again, "doc_id").select("doc_id", "text", "marks").mapInArrow(_contexts, "digit bigint, many boolean, doc_id bigint, at int, around binary")
    has_large = not again.where(F.exists("marks", lambda m: m["many"])).isEmpty()
    if has_large:
        around = staged(around, "contexts")
    found = around.where("NOT many").repartition("digit").sortWithinPartitions("digit").mapInArrow(_order, "doc_id bigint, start int, end int")
    if has_large:
        # Sorted by landmark, so that places with equal windows share a batch.
        large = around.where("many").sortWithinPartitions("digit").select("around", "doc_id", "at")
        windows = staged(large.mapInArrow(_spread, "window binary, doc_id bigint, start int, end int"), "windows")
        place = F.struct("doc_id", "start")
        named = windows.where("window IS NOT NULL")
        firsts = named.groupBy("window").agg(F.min(place).alias("first"))
        later = named.join(firsts, "window").where(place != F.col("first"))
        found = found.union(windows.where("window IS NULL").drop("window")).union(later.select("doc_id", "start", "end"))
    return found


def copied_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, first) of every text that an earlier document equals in full."""
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.md5("text").alias("name"))
    firsts = named.groupBy("name").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return named.join(firsts, "name").where("doc_id > first").select("doc_id", "first").distinct()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, and the ranges removed."""
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for rows, data, offsets in S.text_chunks(batches):
        kept, removed = [], []
        for k, (ranges, copy) in enumerate(zip(rows.column(2).to_pylist(), rows.column(3).to_pylist())):
            text = data[offsets[k] : offsets[k + 1]].tobytes()
            ranges = [(0, len(text))] if copy is not None and len(text) >= WINDOW else sorted((r["start"], r["end"]) for r in ranges or ())
            joined, parts, done = [], [], 0
            for start, end in ranges:
                end = min(end, len(text))
                if joined and start <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], end)
                elif start < end:
                    joined.append({"start": start, "end": end})
            for r in joined:
                parts.append(text[done : r["start"]])
                done = r["end"]
            kept.append(b"".join([*parts, text[done:]]))
            removed.append(joined)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(removed, spans)], ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group: int = GROUP) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) for every row: the bytes left, and the byte ranges removed.

    A byte goes when any string of ``WINDOW`` bytes that covers it also starts earlier:
    in a document of smaller id, or earlier in the same one, overlaps included.
    All strings are judged on the original texts.  Null and empty texts have no bytes.
    Rows without an id are neither searched nor cut; what is found in one of several
    rows with the same id is cut from all of them.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    ranges = repeated_ranges(docs, group).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    cuts = staged(ranges.join(copied_documents(docs), "doc_id", "full"), "cuts")
    return docs.join(cuts, "doc_id", "left").select("doc_id", "text", "ranges", "first").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start:int,end:int>>")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte passages that occurred before."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
