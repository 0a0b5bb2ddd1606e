"""Find personal data by patterns and by a conditional random field.

Patterns find what is written by the book.  The field, a linear chain over the
shapes of words, learns from labelled examples how such data looks and where it
stands, and adds spans that the patterns miss.  It is trained from a small table of
made-up examples and, so that it knows the ordinary numbers of a corpus, from a
bounded sample of what stands around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.personal_data_examples import EXAMPLES
from tessera.llm.staging import id_and_text
from tessera.session import table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
#: What the field looks around: digits, an @, and the ways to write one out.
_HINT = re.compile(r"[0-9@]|[(\[](?:at|dot)[)\]]|(?<![A-Za-z])dot(?![A-Za-z])")
_LABELLED = re.compile(r"\{(email|ip|card|phone):([^}]*)\}")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        end = _DOMAIN.match(text, at + 1)
        if end:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, end.end()
                done = end.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of emails, IPv4 addresses, card and phone numbers, in code points, by kind and start.

    An address part is at most 255, a card has 16 to 19 digits with a valid check
    digit, a phone number 8 to 15 digits after its plus.
    """
    found = [(0, a, b) for a, b in _emails(text)]
    if _MARKED.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m.groups())]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def stretches(text: str, reach: int = 2) -> list[list[tuple[int, int]]]:
    """Words within ``reach`` of one that hints at personal data, as runs of (start, end).

    Other words are never labelled, so a long text costs no more than its numbers.
    """
    if not _HINT.search(text):
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    near, last = [], -1
    for k, (a, b) in enumerate(words):
        if _HINT.search(text, a, b):
            low = max(last + 1, k - reach)
            if not near or low > last + 1:
                near.append([])
            last = min(len(words) - 1, k + reach)
            near[-1] += words[low : last + 1]
    return near


_SHAPES = (
    r"[0-9]", r"@", r"[0-9]{3}", r"[0-9]{4}", r"[0-9]{5}", r"[0-9]{12}", r"^\W*[0-9]+\W*$", r"^\+", r"^\(", r"\)$", r"[0-9]-[0-9]",
    r"[0-9]\.[0-9]", r"[0-9]\.[0-9]+\.[0-9]", r"[A-Za-z]\.[A-Za-z]", r"[A-Za-z][0-9]|[0-9][A-Za-z]", r"^[^0-9@]+$", r"^[A-Z]", r"[=\"':/_]", r"[.,;]$",
    r"^\W*at\W*$", r"^\W*dot\W*$", r"[(\[](?:at|dot)[)\]]",
)
_FEATURES = tuple(map(re.compile, _SHAPES))


def word_shape(word: str) -> list[bool]:
    """Whether each shape fits the word, and a constant."""
    return [True, *(f.search(word) is not None for f in _FEATURES)]


def _padded(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every word in a rectangle of sequences, and which cells hold one."""
    cells = np.arange(lengths.max(initial=1))[None, :] < lengths[:, None]
    places = np.zeros(cells.shape, np.int64)
    places[cells] = np.arange(lengths.sum())
    return places, cells


class ChainField:
    """A linear-chain conditional random field: label 0 is ordinary text, label k is ``KINDS[k - 1]``."""

    def __init__(self, n_labels: int = len(KINDS) + 1, n_features: int = len(_SHAPES) + 1):
        self.emit = np.zeros((n_features, n_labels))
        self.move = np.zeros((n_labels, n_labels))

    def fit(self, shapes: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 400, decay: float = 1e-3) -> ChainField:
        """Maximise the penalised likelihood of ``labels`` by gradient ascent (Adam) over all sequences at once."""
        places, cells = _padded(lengths)
        truth = np.eye(self.move.shape[0])[labels]
        follows = np.zeros_like(self.move)
        inner = cells[:, 1:]
        np.add.at(follows, (labels[places[:, :-1][inner]], labels[places[:, 1:][inner]]), 1)
        means = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        squares = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for step in range(1, steps + 1):
            single, pair = self._marginals(shapes @ self.emit, places, cells)
            slopes = (shapes.T @ (truth - single), follows - pair)
            for k, (weight, slope) in enumerate(zip((self.emit, self.move), slopes)):
                slope = slope / len(lengths) - decay * weight
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                weight += 0.1 * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def _marginals(self, scores: np.ndarray, places: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word's label, and expected label pairs, by the forward-backward recursion."""
        width = places.shape[1]
        local = np.exp(scores - scores.max(1, keepdims=True))[places]
        move = np.exp(self.move)
        ahead, back = np.ones_like(local), np.ones_like(local)
        for t in range(width):
            now = local[:, t] * (ahead[:, t - 1] @ move if t else 1)
            ahead[:, t] = np.where(cells[:, t, None], now / now.sum(1, keepdims=True), ahead[:, t - 1] if t else 1)
        pair = np.zeros_like(move)
        for t in range(width - 2, -1, -1):
            later = local[:, t + 1] * back[:, t + 1]
            now = later @ move.T
            real = cells[:, t + 1, None]
            joint = ahead[:, t, :, None] * move * later[:, None, :]
            pair += (joint / joint.sum((1, 2), keepdims=True) * real[..., None]).sum(0)
            back[:, t] = np.where(real, now / now.sum(1, keepdims=True), 1)
        both = ahead * back
        return (both / both.sum(2, keepdims=True))[cells], pair

    def decode(self, shapes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Most probable labels, by Viterbi search over all sequences at once."""
        if not len(shapes):
            return np.zeros(0, np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        sizes, scores = lengths[order], shapes @ self.emit
        came = np.zeros((len(scores), scores.shape[1]), np.int64)
        best = scores[starts]
        for t in range(1, int(sizes[0])):
            n = np.searchsorted(-sizes, -t)  # sequences longer than t stand first
            paths = best[:n, :, None] + self.move
            came[starts[:n] + t] = paths.argmax(1)
            best[:n] = paths.max(1) + scores[starts[:n] + t]
        out = np.zeros(len(scores), np.int64)
        label = best.argmax(1)
        for t in range(int(sizes[0]) - 1, -1, -1):
            n = np.searchsorted(-sizes, -t)
            out[starts[:n] + t] = label[:n]
            label[:n] = came[starts[:n] + t, label[:n]]
        return out


def _shapes_of(texts: list[str], runs: list[list[list[tuple[int, int]]]]) -> tuple[np.ndarray, np.ndarray]:
    shapes = [word_shape(t[a:b]) for t, seqs in zip(texts, runs) for seq in seqs for a, b in seq]
    lengths = [len(seq) for seqs in runs for seq in seqs]
    return np.array(shapes, float).reshape(-1, len(_SHAPES) + 1), np.array(lengths, np.int64)


def train_field(labelled: list[tuple[str, list[Span]]]) -> ChainField:
    """Fit a field to texts with their (kind, start, end) spans."""
    texts = [t for t, _ in labelled]
    runs = [stretches(t) for t in texts]
    shapes, lengths = _shapes_of(texts, runs)
    labels = []
    for (_, spans), seqs in zip(labelled, runs):
        for a, b in (w for seq in seqs for w in seq):
            labels.append(next((kind + 1 for kind, s, e in spans if s < b and a < e), 0))
    field = ChainField()
    return field.fit(shapes, lengths, np.array(labels)) if labels else field


def added_spans(field: ChainField, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans the field finds outside ``known`` ones: equal neighbouring labels, without outer punctuation."""
    runs = [stretches(t) for t in texts]
    labels = iter(field.decode(*_shapes_of(texts, runs)).tolist())
    out = []
    for text, seqs, base in zip(texts, runs, known):
        found = []
        for seq in seqs:
            current = None
            for a, b in seq:
                label = next(labels)
                if label and current and current[0] == label - 1:
                    current[2] = b
                elif label:
                    found.append(current := [label - 1, a, b])
                else:
                    current = None
        spans = []
        for kind, a, b in found:
            while a < b and not text[a].isalnum() and text[a] not in "+(":
                a += 1
            while a < b and not text[b - 1].isalnum():
                b -= 1
            if a < b and _HINT.search(text, a, b) and not any(s < b and a < e for _, s, e in base):
                spans.append((kind, a, b))
        out.append(spans)
    return out


def labelled_examples(marked: str = EXAMPLES) -> list[tuple[str, list[Span]]]:
    """Texts with their spans, from lines that hold them as ``{kind:text}``."""
    out = []
    for line in marked.strip().split("\n"):
        text, spans, done = "", [], 0
        for m in _LABELLED.finditer(line):
            text += line[done : m.start()]
            spans.append((KINDS.index(m[1]), len(text), len(text) + len(m[2])))
            text, done = text + m[2], m.end()
        out.append((text + line[done:], spans))
    return out


def labelled_sample(docs: DataFrame, size: int = 1000, words: int = 50) -> list[tuple[str, list[Span]]]:
    """Up to ``size`` pieces of text around digits and the like, labelled by the patterns, each of ``words`` words at most.

    Pieces are cut out on the executors and chosen by a hash, so no whole text reaches the driver.
    """
    docs = id_and_text(docs, "doc_id", "text").select("text").where(F.col("text").rlike(_HINT.pattern))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                cut = [seq[k : k + words] for seq in stretches(text) for k in range(0, len(seq), words)]
                yield pa.RecordBatch.from_arrays([pa.array([text[c[0][0] : c[-1][1]] for c in cut], pa.string())], ["piece"])

    found = docs.mapInArrow(pieces, "piece string").where(F.length("piece") < 100 * words)
    chosen = found.select("piece", F.xxhash64("piece").alias("name")).orderBy("name").limit(size).collect()
    return [(r.piece, pattern_spans(r.piece)) for r in chosen]


def learned_field(docs: DataFrame) -> ChainField:
    """A field that knows the labelled examples and the numbers of ``docs``."""
    return train_field(10 * labelled_examples() + labelled_sample(docs))


def find_personal_data(docs: DataFrame, field: ChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: one row (doc_id, text, base, added) per row of ``docs``.

    Both lists hold (kind, start, end) in code points; ``kind`` counts ``KINDS``.
    ``base`` comes from the patterns and ``added`` from the field; they never overlap.
    Null and empty texts have none.
    """
    docs = id_and_text(docs, id_col, text_col)
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                rows = batch.slice(k, 1000)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                base = [pattern_spans(t) for t in texts]
                lists = (pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], span) for found in (base, added_spans(field, texts, base)))
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], *lists], ["doc_id", "text", "base", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:int,start:int,end:int>>"
    return docs.mapInArrow(find, f"doc_id {kind}, text string, base {spans}, added {spans}")


def redact(text: Column, field: ChainField) -> Column:
    """``text`` with every span of patterns and field replaced by its kind in angle brackets.

    Spans that overlap are replaced together, under the first one's name.  Null stays null.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        known = [pattern_spans(t or "") for t in texts]
        out = []
        for text, *lists in zip(texts, known, added_spans(field, [t or "" for t in texts], known)):
            parts, done = [], 0
            for start, end, kind in sorted((s[1], s[2], s[0]) for found in lists for s in found):
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return clean(text)


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and the spans themselves."""
    docs = table(spark, data_dir, "documents")
    found = find_personal_data(docs, learned_field(docs))
    return found.select("doc_id", *(F.expr(f"CAST(size(filter(base, s -> s.kind = {k})) AS BIGINT) AS n_{name}") for k, name in enumerate(KINDS)),
                        F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.concat("base", "added")).alias("spans"))
