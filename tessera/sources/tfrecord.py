"""TFRecord framing, CRC32C and the ``Example`` message.

A TFRecord file is records back to back, each: 8-byte little-endian length L,
4-byte masked CRC32C of those 8 bytes, L payload bytes, 4-byte masked CRC32C of
the payload.  ``masked(c) = ((c >> 15 | c << 17) + 0xa282ead8) mod 2^32``.

Files have no sync markers, so a file is read whole by one task.  CRCs of the
payloads of a file are computed together with NumPy, one byte column at a time
across all records, so the cost per byte is a vector operation rather than a
Python step.  The payload is an ``Example``: a map from feature name to a list
of int64, float or bytes values, built from a run-time protobuf descriptor.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CRC32C_POLY = 0x82F63B78  # reflected Castagnoli polynomial
MASK_DELTA = 0xA282EAD8


def _crc_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ CRC32C_POLY if c & 1 else c >> 1
        table[i] = c
    return table


CRC_TABLE = _crc_table()
_TABLE_LIST = [int(x) for x in CRC_TABLE]


def crc32c(data: bytes) -> int:
    """CRC32C of one byte string (scalar; for short inputs)."""
    c = 0xFFFFFFFF
    t = _TABLE_LIST
    for b in data:
        c = t[(c ^ b) & 0xFF] ^ (c >> 8)
    return c ^ 0xFFFFFFFF


def crc32c_many(chunks: list[bytes]) -> np.ndarray:
    """CRC32C of many byte strings at once, vectorised across them."""
    n = len(chunks)
    out = np.zeros(n, dtype=np.uint32)
    if n == 0:
        return out
    lengths = np.array([len(c) for c in chunks], dtype=np.int64)
    width = int(lengths.max()) if n else 0
    if width == 0:
        return out
    buf = np.zeros((n, width), dtype=np.uint8)
    for i, c in enumerate(chunks):
        if c:
            buf[i, : len(c)] = np.frombuffer(c, dtype=np.uint8)
    order = np.argsort(-lengths, kind="stable")
    buf = buf[order]
    lens = lengths[order]
    crc = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    active = n
    for j in range(width):
        while active and lens[active - 1] <= j:
            active -= 1
        if not active:
            break
        c = crc[:active]
        crc[:active] = CRC_TABLE[(c ^ buf[:active, j]) & 0xFF] ^ (c >> np.uint32(8))
    result = crc ^ np.uint32(0xFFFFFFFF)
    out[order] = result
    return out


def mask(crc: int | np.ndarray):
    """The masked form of a CRC stored in TFRecord files."""
    if isinstance(crc, np.ndarray):
        c = crc.astype(np.uint64)
        return ((((c >> 15) | (c << 17)) & 0xFFFFFFFF) + MASK_DELTA) & 0xFFFFFFFF
    return ((((crc >> 15) | (crc << 17)) & 0xFFFFFFFF) + MASK_DELTA) & 0xFFFFFFFF


# --- framing ------------------------------------------------------------------------


def split_records(content: bytes) -> tuple[list[tuple[int, bytes, int]], int, str | None]:
    """Cut a file into complete records.

    Returns ``(records, consumed, fault)``: records as ``(offset, payload,
    stored payload crc)``, the bytes up to the end of the last complete record,
    and why reading stopped early (``length_crc`` or ``cut_off``), if it did.
    """
    records = []
    off = 0
    n = len(content)
    fault = None
    while off < n:
        if n - off < 12:
            fault = "cut_off"
            break
        head = content[off : off + 8]
        (length,) = struct.unpack("<Q", head)
        (head_crc,) = struct.unpack("<I", content[off + 8 : off + 12])
        if mask(crc32c(head)) != head_crc:
            fault = "length_crc"
            break
        end = off + 12 + length + 4
        if end > n:
            fault = "cut_off"
            break
        payload = content[off + 12 : off + 12 + length]
        (pcrc,) = struct.unpack("<I", content[end - 4 : end])
        records.append((off, payload, pcrc))
        off = end
    return records, off, fault


def frame(payload: bytes) -> bytes:
    """One framed record around ``payload``."""
    head = struct.pack("<Q", len(payload))
    return head + struct.pack("<I", mask(crc32c(head))) + payload + struct.pack("<I", mask(crc32c(payload)))


def frame_many(payloads: list[bytes]) -> bytes:
    """Frame many payloads, with their CRCs computed together."""
    heads = [struct.pack("<Q", len(p)) for p in payloads]
    hcrc = mask(crc32c_many(heads))
    pcrc = mask(crc32c_many(payloads))
    parts = []
    for h, hc, p, pc in zip(heads, hcrc, payloads, pcrc):
        parts.append(h + struct.pack("<I", int(hc)) + p + struct.pack("<I", int(pc)))
    return b"".join(parts)


# --- Example messages ---------------------------------------------------------------

_EXAMPLE_CLASS = None


def example_class():
    """The ``Example`` message class, built once from a run-time descriptor."""
    global _EXAMPLE_CLASS
    if _EXAMPLE_CLASS is not None:
        return _EXAMPLE_CLASS
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="tessera_example.proto", package="tessera.example", syntax="proto3")
    F = descriptor_pb2.FieldDescriptorProto

    def msg(name, fields, nested=(), oneofs=()):
        m = fdp.message_type.add(name=name)
        for o in oneofs:
            m.oneof_decl.add(name=o)
        for n in nested:
            m.nested_type.add().CopyFrom(n)
        for f in fields:
            m.field.add().CopyFrom(f)
        return m

    def field(name, number, ftype, label=F.LABEL_OPTIONAL, type_name=None, oneof=None):
        f = F(name=name, number=number, type=ftype, label=label)
        if type_name:
            f.type_name = type_name
        if oneof is not None:
            f.oneof_index = oneof
        return f

    rep = F.LABEL_REPEATED
    msg("BytesList", [field("value", 1, F.TYPE_BYTES, rep)])
    msg("FloatList", [field("value", 1, F.TYPE_FLOAT, rep)])
    msg("Int64List", [field("value", 1, F.TYPE_INT64, rep)])
    msg(
        "Feature",
        [
            field("bytes_list", 1, F.TYPE_MESSAGE, type_name=".tessera.example.BytesList", oneof=0),
            field("float_list", 2, F.TYPE_MESSAGE, type_name=".tessera.example.FloatList", oneof=0),
            field("int64_list", 3, F.TYPE_MESSAGE, type_name=".tessera.example.Int64List", oneof=0),
        ],
        oneofs=["kind"],
    )
    entry = descriptor_pb2.DescriptorProto(name="FeatureEntry")
    entry.field.add(name="key", number=1, type=F.TYPE_STRING, label=F.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=F.TYPE_MESSAGE, label=F.LABEL_OPTIONAL, type_name=".tessera.example.Feature")
    entry.options.map_entry = True
    msg("Features", [field("feature", 1, F.TYPE_MESSAGE, rep, ".tessera.example.Features.FeatureEntry")], nested=[entry])
    msg("Example", [field("features", 1, F.TYPE_MESSAGE, type_name=".tessera.example.Features")])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    _EXAMPLE_CLASS = message_factory.GetMessageClass(pool.FindMessageTypeByName("tessera.example.Example"))
    return _EXAMPLE_CLASS


def encode_example(features: dict[str, np.ndarray | list[int]]) -> bytes:
    """Serialize int64-list features as an ``Example``, keys in the given order."""
    ex = example_class()()
    for key, values in features.items():
        ex.features.feature[key].int64_list.value.extend(np.asarray(values, dtype=np.int64).tolist())
    return ex.SerializeToString(deterministic=True)


def decode_example(payload: bytes) -> tuple[list[str], dict[str, np.ndarray]] | None:
    """(sorted feature names, int64 lists by name), or None when the payload is
    not an ``Example``."""
    ex = example_class()()
    try:
        ex.ParseFromString(payload)
    except Exception:
        return None
    feats = ex.features.feature
    keys = sorted(feats.keys(), key=lambda k: k.encode("utf-8"))
    ints = {}
    for k in keys:
        f = feats[k]
        if f.WhichOneof("kind") == "int64_list":
            ints[k] = np.fromiter(f.int64_list.value, dtype=np.int64, count=len(f.int64_list.value))
    return keys, ints


# --- Spark jobs ---------------------------------------------------------------------

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("valid", T.BooleanType()),
    ]
)

FILE_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("bad_payload", T.LongType()),
        T.StructField("tail_bytes", T.LongType()),
        T.StructField("first_fault", T.StringType()),
    ]
)

_REC_ARROW = pa.schema(
    [("path", pa.string()), ("ordinal", pa.int64()), ("offset", pa.int64()), ("payload", pa.binary()), ("valid", pa.bool_())]
)
_AUDIT_ARROW = pa.schema(
    [("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64()), ("bad_payload", pa.int64()),
     ("tail_bytes", pa.int64()), ("first_fault", pa.string())]
)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content")
        for i, p in enumerate(paths):
            yield p, contents[i].as_py() or b""


def _scan_file(path: str, content: bytes):
    records, consumed, fault = split_records(content)
    crcs = mask(crc32c_many([r[1] for r in records])) if records else np.zeros(0, dtype=np.uint64)
    valid = [int(c) == r[2] for c, r in zip(crcs, records)]
    return records, consumed, fault, valid


def _first_fault(fault: str | None, valid: list[bool]) -> str | None:
    """A bad payload stands before the place where reading stopped."""
    return fault if all(valid) else f"payload_crc@{valid.index(False)}"


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _files(batches):
        records, _consumed, _fault, valid = _scan_file(path, content)
        for start in range(0, len(records), 512):
            chunk = records[start : start + 512]
            yield pa.RecordBatch.from_pydict(
                {
                    "path": [path] * len(chunk),
                    "ordinal": list(range(start, start + len(chunk))),
                    "offset": [r[0] for r in chunk],
                    "payload": [r[1] for r in chunk],
                    "valid": valid[start : start + len(chunk)],
                },
                schema=_REC_ARROW,
            )


def _audit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _files(batches):
        records, consumed, fault, valid = _scan_file(path, content)
        bad, first = valid.count(False), _first_fault(fault, valid)
        yield pa.RecordBatch.from_pydict(
            {
                "path": [path], "bytes": [len(content)], "records": [len(records)], "bad_payload": [bad],
                "tail_bytes": [len(content) - consumed], "first_fault": [first],
            },
            schema=_AUDIT_ARROW,
        )


def read_records(files: DataFrame) -> DataFrame:
    """path, ordinal, offset, payload, valid for every complete record.

    ``files`` holds ``path`` and ``content`` (a table of raw files, or
    ``spark.read.format("binaryFile")`` over a directory).
    """
    return files.select("path", "content").mapInArrow(_read_records, RECORD_SCHEMA)


def audit_files(files: DataFrame) -> DataFrame:
    """path, bytes, records, bad_payload, tail_bytes, first_fault per file."""
    return files.select("path", "content").mapInArrow(_audit_files, FILE_AUDIT_SCHEMA)


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("image", T.ArrayType(T.LongType())),
        T.StructField("label", T.ArrayType(T.LongType())),
        T.StructField("fault", T.StringType()),
    ]
)

_DEC_ARROW = pa.schema(
    [("path", pa.string()), ("ordinal", pa.int64()), ("keys", pa.list_(pa.string())),
     ("image", pa.list_(pa.int64())), ("label", pa.list_(pa.int64())), ("fault", pa.string())]
)

DECODE_ROWS = 256


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decodes ``DECODE_ROWS`` payloads at a time: a decoded image takes several times its payload."""
    empty = np.zeros(0, dtype=np.int64)
    for rb in (whole.slice(start, DECODE_ROWS) for whole in batches for start in range(0, whole.num_rows, DECODE_ROWS)):
        paths = rb.column("path").to_pylist()
        ords = rb.column("ordinal").to_pylist()
        payloads = rb.column("payload")
        out = {k: [] for k in ("path", "ordinal", "keys", "image", "label", "fault")}
        for i in range(rb.num_rows):
            dec = decode_example(payloads[i].as_py() or b"")
            out["path"].append(paths[i])
            out["ordinal"].append(ords[i])
            if dec is None:
                out["keys"].append(None)
                out["image"].append(None)
                out["label"].append(None)
                out["fault"].append("not_an_example")
                continue
            keys, ints = dec
            out["keys"].append(keys)
            out["image"].append(ints.get("image", empty))
            out["label"].append(ints.get("label", empty))
            out["fault"].append(None)
        yield pa.RecordBatch.from_pydict(out, schema=_DEC_ARROW)


def decode_payloads(records: DataFrame) -> DataFrame:
    """path, ordinal, keys, image, label, fault for each payload; ``fault`` is set
    (and the lists null) when the payload does not parse as an ``Example``."""
    return records.select("path", "ordinal", "payload").mapInArrow(_decode, DECODED_SCHEMA)


def _decode_good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _files(batches):
        records, _consumed, fault, valid = _scan_file(path, content)
        fault = _first_fault(fault, valid)
        if fault:
            yield pa.RecordBatch.from_pydict({"path": [path], "ordinal": [None], "keys": [None], "image": [None], "label": [None], "fault": [fault]}, schema=_DEC_ARROW)
            continue
        for start in range(0, len(records), 512):
            payloads = [payload for _, payload, _ in records[start : start + 512]]
            n = len(payloads)
            yield from _decode([pa.RecordBatch.from_pydict({"path": [path] * n, "ordinal": list(range(start, start + n)), "payload": payloads})])


def decode_good_files(files: DataFrame) -> DataFrame:
    """As ``decode_payloads``, for files whose every checksum matches; one of the
    others gives a single row, without ordinal, that names its first fault."""
    return files.select("path", "content").mapInArrow(_decode_good, DECODED_SCHEMA)
