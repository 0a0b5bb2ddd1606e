"""Quality scores by vote of the most similar labelled texts.

A text becomes a vector over hashed terms: its words, the shapes of its characters
three at a time, and words that repeat the one before.  Rare terms weigh more; how
rare they are is counted over all documents.  The strongest common directions of
the labelled texts (latent semantic analysis) shorten vectors to ``AXES`` numbers.
Every document is compared with every labelled one, block by block, and the labels
of the nearest are averaged, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans as S
from tessera.llm.staging import id_and_text
from tessera.session import table

TERMS, AXES, NEIGHBOURS = 2048, 96, 15
#: Rows whose term counts are held at once.
ROWS = 512
#: Letters of either case, digits and white space each count as one character; signs as themselves.
_SHAPES = np.arange(256)
for _group in (range(97, 123), range(128, 256), range(65, 91), range(48, 58), (32, *range(9, 14))):
    _SHAPES[list(_group)] = min(_group)
_SHAPES[128:] = 97


def term_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """How often each text uses each hashed term, for ``ROWS`` texts at a time."""
    starts, ends, row = S.word_spans(data, offsets, S.NOT_SPACE)
    words = S.SpanHash(data, fold_case=True)(starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1]))
    shape = _SHAPES[data]
    triple = (shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:]).astype(np.uint64) if len(data) > 2 else np.zeros(0, np.uint64)
    at = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    within = np.flatnonzero(at[2:] == at[:-2])
    rows = np.concatenate((row, at[within], row[again]))
    # The first term stands for repeats alone; the others share the rest.
    terms = np.concatenate((words, S.mix(triple[within] + np.uint64(1)), np.zeros(len(again), np.uint64)))
    terms = (terms % np.uint64(TERMS - 1)).astype(np.int64) + 1
    terms[len(terms) - len(again) :] = 0
    order = np.argsort(rows, kind="stable")
    rows, terms = rows[order], terms[order]
    for first in range(0, len(offsets) - 1, ROWS):
        n = min(ROWS, len(offsets) - 1 - first)
        low, high = np.searchsorted(rows, (first, first + n))
        yield np.bincount((rows[low:high] - first) * TERMS + terms[low:high], minlength=n * TERMS).reshape(n, TERMS)


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    used = np.zeros(TERMS, np.int64)
    for _, data, offsets in S.text_chunks(batches):
        for counts in term_counts(data, offsets):
            used += (counts > 0).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS)), pa.array(used)], ["term", "used"])


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


@dataclass
class LabelledTexts:
    """Weights of terms, the axes they are projected to, and the labelled vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts).astype(np.float32) * self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts; texts like none of them get the share of all."""
        overall = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), overall)
        likeness = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        # Labelled copies of one text are equally near, so all that tie with the last place vote.
        last = np.partition(likeness, -k, axis=1)[:, -k, None] - 1e-6
        weight = np.where(likeness >= last, np.maximum(likeness, 0), 0) ** 4
        total = weight.sum(1, dtype=np.float64)
        return np.where(total > 0, weight @ self.labels / np.maximum(total, 1e-300), overall)


def _axes(rows: np.ndarray, rounds: int = 8) -> np.ndarray:
    """The strongest right singular directions of ``rows``, by subspace iteration."""
    basis = np.random.default_rng(7).normal(size=(rows.shape[1], AXES)).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return np.ascontiguousarray(basis)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = 3000) -> LabelledTexts:
    """Learn from at most ``max_labelled`` labelled texts, chosen by a hash of their ids.

    Labels other than 0 and 1 are ignored.  Terms are weighed by all of ``docs``.
    """
    texts = id_and_text(docs, id_col, text_col)
    used = np.zeros(TERMS)
    for term, n in texts.mapInArrow(_uses, "term bigint, used bigint").groupBy("term").agg(F.sum("used")).collect():
        used[term] = n
    weights = np.log((used.max() + 1) / (used + 1)).astype(np.float32) + 0.1
    chosen = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")).where("label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in S.text_chunks(batches):
            counts = np.concatenate([np.zeros((0, TERMS)), *term_counts(data, offsets)])
            packed = [np.minimum(c, 65535).astype(np.uint16).tobytes() for c in counts]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(packed, pa.binary())], ["doc_id", "label", "counts"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.join(chosen, "doc_id").select("doc_id", "text", "label").mapInArrow(vectors, f"doc_id {kind}, label int, counts binary")
    rows = sorted(found.collect(), key=lambda r: (r.doc_id, bytes(r.counts)))
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.uint16).reshape(-1, TERMS)
    known = LabelledTexts(weights, np.eye(TERMS, dtype=np.float32), np.zeros((0, AXES), np.float32), np.array([r.label for r in rows], float))
    known.axes = _axes(known.project(counts)) if len(rows) else np.zeros((TERMS, AXES), np.float32)
    known.vectors = known.project(counts)
    return known


def score_texts(docs: DataFrame, known: LabelledTexts, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the likelihood of label 1, from 0 to 1.

    Null, empty and blank texts resemble nothing and get the share of label 1 among
    all labelled texts, or one half without any.  Equal texts get equal scores, apart from
    rounding.
    """
    texts = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in S.text_chunks(batches):
            scores = np.concatenate([np.zeros(0), *(known.score(c) for c in term_counts(data, offsets))])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels, chosen by id, is never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = fit(docs, table(spark, data_dir, "labels").where(~held_out), "quality")
    return score_texts(docs, known).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
