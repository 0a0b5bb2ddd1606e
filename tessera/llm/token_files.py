"""Token ids in seekable files: one zstandard frame per document.

Layout of a file, all numbers little-endian:

* one independent zstandard frame per document, holding its ids as unsigned
  32-bit integers;
* a skippable frame with the documents' ids as 64-bit integers;
* a seek table in the public zstandard seekable format: for each frame its
  compressed size, its size and the low half of its content's XXH64.

A plain zstandard tool can decompress the file, and a reader that wants one
document fetches the table, then only that document's frame.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import filterfalse
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import id_and_text, staged
from tessera.session import new_work_dir, table

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_TWO_SPACES = re.compile(f"[{_SPACE}][{_SPACE}]")
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: ASCII marks; the tokenizer always cuts between a letter and a run of them that ends a piece.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Pieces a worker remembers; some hundred bytes each.
CACHED_PIECES = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder Spark also writes to."""
    if re.match(r"file:/[^/]", path):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes documents one after the other; ``close`` adds the ids and the seek table."""

    def __init__(self, out: BinaryIO):
        self._out, self._ids, self._entries = out, [], []
        self._packer = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        packed = self._packer.compress(tokens)
        self._out.write(packed)
        self._ids.append(_NO_ID if doc_id is None else doc_id)
        self._entries.append((len(packed), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = np.array(self._ids, "<i8").tobytes()
        self._out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        entries = np.array([*self._entries, (8 + len(ids), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], _ENTRY)
        rest = entries.tobytes() + struct.pack("<IBI", len(entries), 0x80, FOOTER_MAGIC)
        self._out.write(struct.pack("<II", TABLE_MAGIC, len(rest)) + rest)


class TokenFile:
    """Random access to a file of ``TokenFileWriter``.  Damaged content raises ``ValueError``."""

    def __init__(self, source: BinaryIO):
        self._in, size = source, source.seek(0, 2)
        source.seek(max(0, size - 9))
        count, flags, magic = struct.unpack("<IBI", source.read(9).rjust(9, b"\0"))
        if magic != FOOTER_MAGIC or flags != 0x80:
            raise ValueError("no seek table at the end of the file")
        source.seek(size - 9 - count * _ENTRY.itemsize)
        self._entries = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
        self._starts = np.concatenate(([0], np.cumsum(self._entries["packed"], dtype=np.int64)))
        source.seek(int(self._starts[-2]) + 8)
        self.doc_ids = np.frombuffer(source.read(int(self._entries["packed"][-1]) - 8), "<i8")
        self._unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, place: int) -> bytes:
        """Ids of the document at ``place``; no other frame is read."""
        self._in.seek(int(self._starts[place]))
        tokens = self._unpacker.decompress(self._in.read(int(self._entries["packed"][place])))
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != self._entries["checksum"][place]:
            raise ValueError(f"checksum of frame {place} differs")
        return tokens

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of every document stored under ``doc_id``."""
        low, high = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [np.frombuffer(self.tokens(k), "<u4") for k in range(low, high)]


class PieceEncoder(dict):
    """Token ids of texts, by way of the pieces between white space.

    The tokenizer never joins what stands before white space with what follows,
    so each piece is encoded once and looked up afterwards.  A key is a piece
    without its leading space; a key that ends in a space stands for itself.
    Marks after a word ("word," or "word...") are encoded apart from it, so a word
    costs one encoding however it is punctuated.  Texts that spell out one of the
    tokenizer's special tokens are encoded whole, as are all texts if the tokenizer
    does not cut at white space.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        cutter = self._tokenizer.pre_tokenizer
        cuts = self._tokenizer.normalizer is None and cutter is not None and [p for p, _ in cutter.pre_tokenize_str("one two")] == ["one", "\u0120two"]
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = re.compile("|".join(special or ["(?!)"]) if cuts else "")
        names = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(names.values()) + 1, bool)
        self._opens[[k for name, k in names.items() if name[0] == "\u0120"]] = True  # how byte-level vocabularies write a space

    @staticmethod
    def _keys(text: str) -> list[str]:
        if _TWO_SPACES.search(text):
            return [p + " " for p in _PIECE.findall(text)]
        keys = text.replace("\n", " \n").split(" ")
        keys[0] += " "
        return keys

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        by_piece = self._encode_pieces([t for t in texts if not self._whole.search(t)])
        for text in texts:
            if self._whole.search(text):
                yield np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield next(by_piece)

    def _encode_pieces(self, texts: list[str]) -> Iterator[bytes]:
        keys = [self._keys(t) for t in texts]
        new = set(filterfalse(self.__contains__, set().union(*keys)))
        if len(self) + len(new) > CACHED_PIECES:
            # Common words were met first, so the later half makes room.
            for key in list(self)[CACHED_PIECES // 2 :]:
                del self[key]
            new = set(filterfalse(self.__contains__, set().union(*keys)))
        marked = {}
        for key in new:
            word = key.rstrip(_MARKS)
            # Latin letters only: on those, every version of Unicode agrees.
            if word != key and word[-1:].isalpha() and word[-1] < "\u0250":
                marked[key] = word, key[len(word) :] + " "
        self._learn(list(filterfalse(self.__contains__, new.difference(marked).union(*marked.values()))))
        for key, (word, marks) in marked.items():
            self[key] = self[word] + self[marks]
        for k in keys:
            yield b"".join(map(self.__getitem__, k))

    def _learn(self, keys: list[str]) -> None:
        # Plain words are encoded as one text: only the first token of each starts with a space.
        words = list(filter(str.isalpha, keys))
        for k in range(0, len(words), 10000):
            part = words[k : k + 10000]
            ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            cuts = (4 * np.append(np.flatnonzero(self._opens[ids]), len(ids))).tolist()
            self.update(zip(part, map(ids.tobytes().__getitem__, map(slice, cuts[:-1], cuts[1:])), strict=True))
        rest = list(filterfalse(str.isalpha, keys))
        said = [p[:-1] if p[-1:] == " " else p if p[:1] == "\n" else " " + p for p in rest]
        for key, e in zip(rest, self._tokenizer.encode_batch_fast(said, add_special_tokens=False)):
            self[key] = np.array(e.ids, "<u4").tobytes()


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def _rows(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, size):
            yield batch.slice(k, size)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids in ascending document order under ``path``.

    Returns the written files in order (part, file, n_docs, n_tokens).  Each task
    writes one file under a name of its own, and only files of tasks that
    succeeded are listed, so a repeated task does no harm.  ``end_id`` closes each
    document.  Null texts count as empty; documents without an id come first and
    equal ids stand side by side, ordered by text.
    """
    docs = id_and_text(docs, id_col, text_col)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.zst"
        n_docs = n_bytes = 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            writer = TokenFileWriter(out)
            for rows in _rows(batches):
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for doc_id, tokens in zip(rows.column(0).to_pylist(), _encoder(tokenizer_file).encode(texts)):
                    writer.add(doc_id, tokens + end)
                    n_docs, n_bytes = n_docs + 1, n_bytes + len(tokens) + 4
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [n_docs], "n_tokens": [n_bytes // 4]})

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return staged(ordered.mapInArrow(write, "part bigint, file string, n_docs bigint, n_tokens bigint"), "token-files")


def read_token_files(files: DataFrame, path: str) -> DataFrame:
    """One row per document of the written ``files``: doc_id, start, n_tokens and the ids' CRC-32.

    ``start`` counts the ids of all documents before.  Files are read side by side.
    """
    order = Window.orderBy("part")
    before = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    listed = files.where("n_docs > 0").withColumn("start", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        for file in (f for batch in batches for f in batch.to_pylist()):
            with store.open_input_file(f"{folder}/{file['file']}") as source:
                tokens, start = TokenFile(source), file["start"]
                for low in range(0, len(tokens), 5000):
                    out = []
                    for k in range(low, min(low + 5000, len(tokens))):
                        ids, doc_id = tokens.tokens(k), int(tokens.doc_ids[k])
                        out.append((None if doc_id == _NO_ID else doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                        start += len(ids) // 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, files.count())
    return listed.repartition(n).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(table(spark, data_dir, "documents"), folder, tokenizer, end_id=2), folder)
