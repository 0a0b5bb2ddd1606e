"""SentencePiece encoding and decoding of whole tables.

The best split of a text maximises the sum of its pieces' log scores (unigram
model).  All pieces that begin at a place are found by walking a double-array
trie over UTF-8 bytes, and the split by Viterbi search.  Both run in NumPy for
many words at once, and each worker remembers the words it has split.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import id_and_text
from tessera.session import table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_UNITS = 1 << 20
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6
_BPE = 2


def double_array(keys: list[bytes], values: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie of ``keys`` as arrays (base, owner, value).

    From node s, byte c leads to t = base[s] + c if owner[t] is s.  ``value`` is -1
    where no key ends.
    """
    order = sorted(range(len(keys)), key=keys.__getitem__)
    keys, values = [keys[k] for k in order], [values[k] for k in order]
    size = 2 * sum(map(len, keys)) + 1024
    base, owner, value = [0] * size, [-1] * size, [-1] * size
    owner[0], free = 0, 257  # every slot from here on can be reached by any byte
    tried = [0] * 257  # below it, no gap took a node of so many children
    todo = [(0, 0, len(keys), 0)]
    while todo:
        node, low, high, depth = todo.pop()
        while low < high and len(keys[low]) == depth:
            value[node] = values[low]
            low += 1
        if low == high:
            continue
        groups, start = [], low
        for k in range(low + 1, high + 1):
            if k == high or keys[k][depth] != keys[start][depth]:
                groups.append((keys[start][depth], start, k))
                start = k
        while owner[free] >= 0:
            free += 1
        at = max(free - groups[0][0], tried[len(groups)] if len(groups) > 1 else 0)
        while any(owner[at + c] >= 0 for c, _, _ in groups):
            at += 1
        tried[len(groups)] = at
        base[node] = at
        for c, a, b in groups:
            owner[at + c] = node
            todo.append((at + c, a, b, depth + 1))
    last = max(k for k, o in enumerate(owner) if o >= 0) + 257
    return np.array(base[:last], np.int32), np.array(owner[:last], np.int32), np.array(value[:last], np.int32)


@dataclass
class PieceModel:
    """Trie, scores and byte pieces of a vocabulary."""

    base: np.ndarray
    owner: np.ndarray
    value: np.ndarray
    scores: np.ndarray
    unknown_score: float
    unknown_id: int
    byte_ids: np.ndarray | None
    surfaces: list[bytes]
    dummy_prefix: bool
    unit: str

    @classmethod
    def load(cls, path: str) -> PieceModel:
        with open(path, "rb") as f:
            return cls.parse(f.read())

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Read a SentencePiece model.

        A model of merges (BPE) has ranks in place of log scores; the piece of
        rank r then scores -ln(r + 2), as word frequencies fall by Zipf's law.
        Models that normalise text beyond the white-space marker are refused.
        """
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto.FromString(content)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("this model changes texts before it splits them")
        kinds = np.array([p.type for p in model.pieces])
        scores = np.array([p.score for p in model.pieces], np.float32)
        used = np.flatnonzero(np.isin(kinds, (_NORMAL, _USER)))
        if model.trainer_spec.model_type == _BPE:
            ranks = np.argsort(np.argsort(-scores[used], kind="stable"), kind="stable")
            scores[used] = -np.log(ranks + 2.0)
        normal = scores[kinds == _NORMAL]
        texts = [p.piece for p in model.pieces]
        for k in np.flatnonzero(kinds == _USER):
            scores[k] = len(texts[k].encode()) * normal.max() - 0.1
        base, owner, value = double_array([texts[k].encode() for k in used], used.tolist())
        joined = [t for t in (texts[k] for k in used) if SPACE in t.lstrip(SPACE)]
        breaks = "" if any("\n" in texts[k] for k in used) else r"\n"
        unit = r"(?s).+" if joined else f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + "|\n" * bool(breaks)
        byte_ids = None
        if model.trainer_spec.byte_fallback:
            byte_ids = np.zeros(256, np.int64)
            for k in np.flatnonzero(kinds == _BYTE):
                byte_ids[int(texts[k][3:5], 16)] = k
        surface = lambda t, kind: bytes([int(t[3:5], 16)]) if kind == _BYTE else b"" if kind == _CONTROL else " ⁇ ".encode() if kind == _UNKNOWN else t.replace(SPACE, " ").encode()
        return cls(base, owner, value, scores, float(normal.min()) - UNKNOWN_PENALTY, int(np.flatnonzero(kinds == _UNKNOWN)[0]), byte_ids,
                   [surface(t, k) for t, k in zip(texts, kinds)], rules.add_dummy_prefix, unit)

    def _edges(self, data: np.ndarray, unit_end: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of everything that may stand between two characters; -1 is an unknown character."""
        width = np.diff(np.append(heads, len(data)))
        at, node = heads, np.zeros(len(heads), np.int32)
        single = np.zeros(len(heads), bool)
        which = np.arange(len(heads))
        found, step = [], 0
        while len(at):
            inside = at + step < unit_end[at]
            at, node, which = at[inside], node[inside], which[inside]
            to = self.base[node] + data[at + step]
            real = self.owner[to] == node
            at, node, which = at[real], to[real], which[real]
            step += 1
            ends = self.value[node] >= 0
            found.append((at[ends], at[ends] + step, self.value[node[ends]]))
            single[which[ends & (width[which] == step)]] = True
        alone = np.flatnonzero(~single)
        found.append((heads[alone], heads[alone] + width[alone], np.full(len(alone), -1)))
        return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))

    def split(self, units: list[str]) -> list[bytes]:
        """Little-endian 32-bit piece ids of each unit, by Viterbi search over all units at once."""
        encoded = [u.encode("utf-8", "replace") for u in units]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        unit_end, unit_start = np.repeat(offsets[1:], sizes), np.repeat(offsets[:-1], sizes)
        start, end, piece = self._edges(data, unit_end, np.flatnonzero((data & 0xC0) != 0x80))
        depth = end - unit_start[start]
        order = np.lexsort((start, end, depth))
        start, end, piece, depth = start[order], end[order], piece[order], depth[order]
        score = np.where(piece < 0, np.float32(self.unknown_score), self.scores[piece])
        # ``best[p]``: best score of what ends before place p; each unit's own start scores 0.
        # A place is the end of one unit and the start of the next, so ends are kept apart.
        best, came = np.zeros(len(data) + 1, np.float32), np.zeros(len(data) + 1, np.int64)
        levels = np.searchsorted(depth, np.arange(1, depth.max(initial=0) + 2))
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
            if low == high:
                continue
            s, e = start[low:high], end[low:high]
            total = np.where(s == unit_start[s], np.float32(0), best[s]) + score[low:high]
            first = np.flatnonzero(np.concatenate(([True], e[1:] != e[:-1])))
            top = np.maximum.reduceat(total, first)
            winners = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, len(e)))))
            winners = winners[np.concatenate(([True], e[winners][1:] != e[winners][:-1]))]
            best[e[winners]], came[e[winners]] = total[winners], low + winners
        at, which, path = offsets[1:], np.arange(len(units)), []
        going = sizes > 0
        at, which = at[going], which[going]
        while len(at):
            edge = came[at]
            path.append((which, edge))
            at = start[edge]
            going = at > offsets[which]
            at, which = at[going], which[going]
        if not path:
            return [b""] * len(units)
        which, edge = (np.concatenate(x[::-1]) for x in zip(*path))
        order = np.argsort(which, kind="stable")
        which, edge = which[order], edge[order]
        ids = np.where(piece[edge] < 0, self.unknown_id, piece[edge])
        if self.byte_ids is not None:
            n = np.where(piece[edge] < 0, end[edge] - start[edge], 1)
            place = np.repeat(start[edge], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ids = np.where(np.repeat(piece[edge], n) < 0, self.byte_ids[data[place]], np.repeat(ids, n))
            which = np.repeat(which, n)
        packed, cuts = ids.astype("<u4").tobytes(), 4 * np.searchsorted(which, np.arange(len(units) + 1))
        return [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids: byte pieces join to characters, markers become spaces."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        return text[self.dummy_prefix and text[:1] == b" " :].decode("utf-8", "replace")


class PieceEncoder(dict):
    """Piece ids of texts; each unit between white space is split once and remembered."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self._model, self._unit = model, re.compile(model.unit)

    def encode(self, texts: list[str]) -> list[bytes]:
        prefix = SPACE if self._model.dummy_prefix else ""
        units = [self._unit.findall(prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*units) - self.keys()
        if len(self) + len(new) > CACHED_UNITS:
            self.clear()
            new = set().union(*units)
        new = list(new)
        for k in range(0, len(new), 20000):
            self.update(zip(new[k : k + 20000], self._model.split(new[k : k + 20000])))
        return [b"".join(map(self.__getitem__, u)) for u in units]


_ENCODERS: dict[str, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text: one row (doc_id, text, ids) per row of ``docs``.

    Whole texts are encoded.  Null and empty texts have no ids.
    """
    docs = id_and_text(docs, id_col, text_col)
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = PieceEncoder(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = batch.slice(k, 256)
                ids = _ENCODERS[name].encode([t or "" for t in rows.column(1).to_pylist()])
                offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids])))
                values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], ["doc_id", "text", "ids"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, ids array<int>")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with the text its ``ids`` spell as ``decoded``; null ids spell nothing.

    Decoding restores every text but for the marker character itself, which is read as a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda x: "" if x is None else shared.value.decode(x))

    return encoded.withColumn("decoded", decode("ids"))


def to_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_pieces, ids, restored) for ``docs``; ``restored`` tells whether the ids decode to the same text."""
    model = PieceModel.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = decode_pieces(encode_pieces(docs, model), model)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def piece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, and whether they decode to the same text."""
    return to_pieces(table(spark, data_dir, "documents"))
