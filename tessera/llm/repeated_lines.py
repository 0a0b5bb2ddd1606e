"""Remove lines and sentences that occurred before, anywhere in the corpus.

A text is cut into units: lines, and sentences within them, since a copied passage
seldom starts with a line.  Each unit is reduced to lower case and single spaces and
hashed.  Of all units with one digest the earliest stays, by document and place.
The others are repeats, and go where enough of them stand together: a short phrase
recurs by chance, a long run of repeats does not.  Offsets always refer to the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import id_and_text
from tessera.session import table

MIN_WORDS = 25
#: The end of a unit: a line break, or the end of a sentence with the space behind it.
_END = re.compile(r"\n\s*|[.!?]\s+")


def units_of(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of every unit with a word; a unit ends where the next begins."""
    start = 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        words = text[start:end].lower().split()
        if words:
            yield start, end, words
        start = end


def unit_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(digest, doc_id, place, start, end, words) of every unit; offsets in code points."""
    docs = id_and_text(docs, id_col, text_col)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                out = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(k, 200).columns)):
                    for place, (start, end, words) in enumerate(units_of(text or "")):
                        name = xxhash.xxh128_digest(" ".join(words).encode("utf-8", "replace"))
                        out.append((name, doc_id, place, start, end, len(words)))
                columns = zip(*out) if out else [[]] * 6
                types = (pa.binary(), batch.schema.field(0).type, *[pa.int32()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["digest", "doc_id", "place", "start", "end", "words"])

    return docs.mapInArrow(digest, f"digest binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}, place int, start int, end int, words int")


def long_runs(repeats: list, min_words: int) -> list[tuple[int, int]]:
    """Start and end of neighbouring repeats that have ``min_words`` words between them."""
    runs = []
    for unit in sorted(repeats, key=lambda u: u["place"]):
        if runs and runs[-1]["place"] + 1 == unit["place"]:
            runs[-1] |= {"place": unit["place"], "end": unit["end"], "words": runs[-1]["words"] + unit["words"]}
        else:
            runs.append({k: unit[k] for k in ("place", "start", "end", "words")})
    return [(r["start"], r["end"]) for r in runs if r["words"] >= min_words]


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, removed) for every row: the text without repeated passages, and their original places.

    The earliest unit stays: that of the smallest id, then of the smallest offset.
    Repeats go in runs of neighbours with ``min_words`` words or more; 1 removes
    every repeat.  A removed unit takes the space behind it along.  Null texts stay
    null.  Rows that share an id are treated as copies of one document, and rows
    without an id lose only what stands in others.
    """
    units = unit_digests(docs, id_col, text_col)
    place = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "start")
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    later = units.join(firsts, "digest").where(place != F.col("first"))
    repeats = later.groupBy("doc_id").agg(F.collect_set(F.struct("place", "start", "end", "words")).alias("repeats"))
    joined = id_and_text(docs, id_col, text_col).join(repeats.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows, texts, removed = batch.slice(k, 500), [], []
                for text, repeats in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                    runs = long_runs(repeats or [], min_words) if text is not None else []
                    if runs:
                        edges = [0, *(at for run in runs for at in run), len(text)]
                        text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    texts.append(text)
                    removed.append([{"start": a, "end": b} for a, b in runs])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string()), pa.array(removed, spans)], ["doc_id", "text", "removed"])

    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "repeats").mapInArrow(cut, f"doc_id {kind}, text string, removed array<struct<start:int,end:int>>")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of ``MIN_WORDS`` words or more whose lines and sentences all occurred before."""
    return remove_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", F.size("removed").cast("bigint").alias("n_removed"), "removed", "text")
