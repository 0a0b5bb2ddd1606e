"""Search all documents for passages of a benchmark, many patterns at once.

Wu-Manber search over words.  For patterns of m words a shift table says, for a
block of two words, how far the search may move before a pattern could end.
Only where the shift is zero does the block's bucket name patterns to compare
with the text, word by word.  Many cursors run side by side in NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans as S
from tessera.llm.staging import id_and_text, staged
from tessera.session import table

#: Text of passages whose tables are sent to the executors at once.
BLOCK_BYTES = 8 << 20
_STRETCH = 512
_SLOTS = 1 << 18


def _block(words: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    code = words[ends]
    if width == 2:
        code = S.mix(code + np.uint64(7) * words[ends - 1])
    return code


@dataclass
class PatternTables:
    """Shift table and buckets for patterns of one length, and the items each pattern comes from."""

    length: int
    width: int
    patterns: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    shifts: np.ndarray
    bucket_codes: np.ndarray
    bucket_patterns: np.ndarray

    @classmethod
    def build(cls, windows: np.ndarray, items: np.ndarray) -> PatternTables:
        patterns, which = np.unique(windows, axis=0, return_inverse=True)
        which = which.reshape(-1)
        pairs = np.unique(np.stack((which, items), 1), axis=0)
        length = windows.shape[1]
        width = min(2, length)
        shifts = np.full(_SLOTS, length - width + 1, np.int64)
        flat = patterns.reshape(-1)
        heads = np.arange(len(patterns)) * length
        for end in range(width - 1, length):
            np.minimum.at(shifts, _block(flat, heads + end, width) % np.uint64(_SLOTS), length - 1 - end)
        codes = _block(flat, heads + length - 1, width)
        order = np.argsort(codes, kind="stable")
        starts = np.searchsorted(pairs[:, 0], np.arange(len(patterns) + 1))
        return cls(length, width, patterns, starts, pairs[:, 1], shifts, codes[order], order)

    def find(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence that lies within one row."""
        m = self.length
        if len(words) < m:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.arange(m - 1, len(words), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(words))
        found = []
        while len(at):
            shift = self.shifts[_block(words, at, self.width) % np.uint64(_SLOTS)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(found)
        ends = ends[rows[ends] == rows[ends - m + 1]]
        codes = _block(words, ends, self.width)
        low, high = np.searchsorted(self.bucket_codes, codes, "left"), np.searchsorted(self.bucket_codes, codes, "right")
        starts, patterns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(ends := ends[more := low < high]):
            low, high = low[more], high[more]
            tried = self.bucket_patterns[low]
            same = (words[ends[:, None] + np.arange(1 - m, 1)] == self.patterns[tried]).all(1)
            starts.append(ends[same] - m + 1)
            patterns.append(tried[same])
            low = low + 1
        return np.concatenate(starts), np.concatenate(patterns)


def passage_tables(texts: list[str | None], window: int) -> list[PatternTables]:
    """Tables for every ``window`` consecutive words of each text; a shorter text is one pattern.

    Items are numbered by their place in ``texts``.  A text without words has no pattern.
    """
    data, offsets = S.buffer_of(pa.array(texts, pa.string()))
    starts, ends, rows = S.word_spans(data, offsets, S.WORD_BYTES)
    words = S.SpanHash(data, fold_case=True)(starts, ends)
    by_length: dict[int, list] = {}
    for item, (a, b) in enumerate(zip(np.searchsorted(rows, np.arange(len(texts))), np.searchsorted(rows, np.arange(len(texts)), "right"))):
        if b > a:
            length = min(window, b - a)
            view = np.lib.stride_tricks.sliding_window_view(words[a:b], length)
            by_length.setdefault(length, []).append((view, np.full(len(view), item)))
    return [PatternTables.build(np.concatenate([v for v, _ in x]), np.concatenate([i for _, i in x])) for _, x in sorted(by_length.items())]


def _search(tables: list[PatternTables], ids: list[int | None], keep_text: bool):
    """Task function: occurrences of one block of passages, joined with those of earlier blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in S.text_chunks(batches):
            starts, ends, row = S.word_spans(data, offsets, S.WORD_BYTES)
            words = S.SpanHash(data, fold_case=True)(starts, ends)
            edges = np.zeros(len(words) + 1, np.int64)
            pairs = []
            for t in tables:
                at, pattern = t.find(words, row)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + t.length, -1)
                n = t.item_starts[pattern + 1] - t.item_starts[pattern]
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                pairs.append(np.stack((np.repeat(row[at], n), t.items[np.repeat(t.item_starts[pattern], n) + within]), 1))
            n_words = np.bincount(row, minlength=rows.num_rows)
            hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            first = np.cumsum(n_words) - n_words
            places = [[] for _ in range(rows.num_rows)]
            found = [set() for _ in range(rows.num_rows)]
            for r, w in zip(row[hit].tolist(), (hit - first[row[hit]]).tolist()):
                places[r].append(w)
            for r, i in np.unique(np.concatenate(pairs), axis=0).tolist() if pairs else []:
                found[r].add(ids[i])
            if "earlier_hits" in rows.schema.names:
                places = [sorted({*a, *b}) for a, b in zip(places, rows.column(2).to_pylist())]
                found = [a.union(b) for a, b in zip(found, rows.column(3).to_pylist())]
            out = {"doc_id": rows.column(0), "n_words": pa.array(n_words.astype(np.int64)), "hit_words": pa.array(places, pa.list_(pa.int64())),
                   "items": pa.array([sorted(x, key=str) for x in found], pa.list_(pa.int64()))}
            if keep_text:
                out["text"] = rows.column(1)
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return run


def find_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", passage_col: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where ``passages`` occur in ``docs``: one row (doc_id, n_words, hit_words, items) per document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lowered.  An occurrence is ``window`` consecutive words of a passage, or all
    words of a shorter one.  ``hit_words`` lists the places of words inside any
    occurrence and ``items`` the ids of passages found, in text order.  Null and
    empty texts have no words on either side; a passage without an id marks
    words and is listed as null.  Passages are searched in blocks of bounded size,
    each against all documents, so the tables on the executors stay small.
    """
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    items = passages.select(passages[item_col].cast("bigint").alias("item"), passages[passage_col].alias("passage")).where("passage IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == block).collect()
        more = block < blocks - 1
        search = _search(passage_tables([r.passage for r in part], window), [r.item for r in part], more)
        docs = docs.mapInArrow(search, f"doc_id {kind}, n_words bigint, hit_words array<bigint>, items array<bigint>" + ", text string" * more)
        if more:
            docs = staged(docs, "passages").select("doc_id", "text", F.col("hit_words").alias("earlier_hits"), F.col("items").alias("earlier_items"))
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items it repeats in ten words or more."""
    found = find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
