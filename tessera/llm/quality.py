"""Quality filtering by weak supervision.

Each rule looks at counts of one document and votes for good text, votes
against it, or abstains.  No rule decides alone: expectation-maximisation over
the votes of all documents estimates how often each rule is right, and a
document is judged by the posterior probability that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans as S
from tessera.llm.staging import id_and_text, staged
from tessera.session import table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_bare")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTERS = _UPPER | (np.arange(256) >= 128) | np.isin(np.arange(256), np.arange(97, 123))


def _repeated_words(words: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Words of each row that lie in a three-word window found twice or more in that row."""
    if len(words) < 3:
        return np.zeros(n_rows, np.int64)
    at = np.flatnonzero(rows[2:] == rows[:-2])
    windows = S.mix(words[at] * np.uint64(3) + S.mix(words[at + 1] * np.uint64(5) + S.mix(words[at + 2] + rows[at].astype(np.uint64))))
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    hit = np.zeros(len(words), bool)
    for k in range(3):
        hit[at[again] + k] = True
    return np.bincount(rows[hit], minlength=n_rows)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, spans: S.SpanHash) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier one, for each row."""
    n_rows = len(offsets) - 1
    cuts = np.flatnonzero(data == 10)
    starts = np.concatenate((offsets[:-1], cuts + 1))
    ends = np.concatenate((offsets[1:], cuts))
    rows = np.concatenate((np.arange(n_rows), np.searchsorted(offsets, cuts, "right") - 1))
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.sort(ends)
    filled = np.concatenate(([0], np.cumsum(S.NOT_SPACE[data], dtype=np.int64)))
    keep = filled[ends] > filled[starts]
    keys = np.sort(S.mix(spans(starts[keep], ends[keep]) + S.mix(rows[keep].astype(np.uint64))))
    rows = rows[keep]
    again = np.zeros(len(rows), bool)
    by_key = np.lexsort((np.arange(len(rows)), S.mix(spans(starts[keep], ends[keep]) + S.mix(rows.astype(np.uint64)))))
    again[by_key[1:][keys[1:] == keys[:-1]]] = True
    return np.bincount(rows, minlength=n_rows), np.bincount(rows[again], minlength=n_rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in S.text_chunks(batches):
        n = rows.num_rows
        spans = S.SpanHash(data)
        starts, ends, row = S.word_spans(data, offsets, S.NOT_SPACE)
        points = (data & 0xC0) != 0x80
        n_lines, n_dup_lines = _repeated_lines(data, offsets, spans)
        letters = np.concatenate(([0], np.cumsum(_LETTERS[data], dtype=np.int64)))
        counts = (
            np.bincount(row, minlength=n), S.per_row(points & S.NOT_SPACE[data], offsets), S.per_row(_SYMBOLS[data], offsets),
            n_dup_lines, _repeated_words(spans(starts, ends), row, n), n_lines,
            S.per_row(_UPPER[data], offsets), S.per_row(points & _LETTERS[data], offsets),
            np.bincount(row[letters[ends] == letters[starts]], minlength=n),
        )
        yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c.astype(np.int64)) for c in counts)], ["doc_id", *COUNTS])


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``COUNTS`` per row of ``docs``; a null or empty text has zeros."""
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_count, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _vote(against: str, good: str) -> Column:
    return F.when(F.expr(against), -1).when(F.expr(good), 1).otherwise(0)


def votes() -> list[Column]:
    """The rules: 1 for good text, -1 against, 0 abstains."""
    return [
        _vote("n_words < 50", "n_words >= 100"),
        _vote("2 * n_repeat_words > n_words", "10 * n_repeat_words < n_words"),
        _vote("10 * n_symbols > n_words", "50 * n_symbols < n_words"),
        _vote("3 * n_dup_lines > n_lines", "n_dup_lines = 0 AND n_lines > 1"),
        _vote("2 * n_upper > n_letters", "5 * n_upper < n_letters"),
        _vote("4 * n_letters < 3 * word_chars", "10 * n_letters > 9 * word_chars"),
        _vote("5 * n_bare > n_words", "50 * n_bare < n_words"),
        _vote("word_chars < 2 * n_words OR word_chars > 15 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    ]


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Prior log-odds of good text, and what each rule's vote adds to them.

    ``patterns`` has one row per distinct combination of votes and ``counts`` how
    many documents cast it.  The result's first row holds the weights of votes for
    good text, the second those of votes against it.  Both kinds are estimated
    apart, because a junk text passes most rules: a vote against tells more.
    Expectation-maximisation starts from the belief that votes against are
    mostly right, and weights keep their sign.
    """
    weights = np.stack((np.full(patterns.shape[1], 0.3), np.full(patterns.shape[1], -5.0)))
    prior = 2.0
    if not counts.sum():
        return prior, weights
    cast = np.stack((patterns > 0, patterns < 0)).astype(float)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-(prior + (cast * weights[:, None]).sum((0, 2)))))
        in_good, in_bad = good * counts, (1 - good) * counts
        rate = lambda n: (np.einsum("vpr,p->vr", cast, n) + 0.1) / (n.sum() + 0.3)
        new = np.log(rate(in_good) / rate(in_bad))
        new = np.stack((np.clip(new[0], 0, 6), np.clip(new[1], -8, -2)))
        prior = float(np.clip(math.log((in_good.sum() + 1) / (in_bad.sum() + 1)), -3, 3))
        moved = np.abs(new - weights).max()
        weights = new
        if moved < 1e-6:
            break
    return prior, weights


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, posterior probability of good text and ``kept`` for every row of ``docs``.

    A text under 50 words, or with more than half of its words in repeated
    three-word windows, fails outright (``base_failed``).  All others are kept when
    the posterior is at least one half.  Null and empty texts have no words and
    fail; repeated rows are judged alike; an empty table gives an empty result.
    Rules are weighed on all documents: only the distinct vote combinations (at
    most 3 to the number of rules) reach the driver.
    """
    counted = staged(text_counts(docs, id_col, text_col), "quality-counts")
    rules = votes()
    names = [f"v{k}" for k in range(len(rules))]
    seen = counted.select(*(v.alias(n) for v, n in zip(rules, names))).groupBy(*names).count().collect()
    prior, weights = fit_rules(np.array([r[:-1] for r in seen], float).reshape(-1, len(rules)), np.array([r[-1] for r in seen], float))
    parts = (F.when(v > 0, float(g)).when(v < 0, float(b)).otherwise(0.0) for v, g, b in zip(rules, *weights))
    odds = reduce(lambda a, b: a + b, parts, F.lit(prior))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return counted.withColumns({"base_failed": failed, "p_good": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict and the counts behind it for every document."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )
