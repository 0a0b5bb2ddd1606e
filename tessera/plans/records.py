"""Jobs over TFRecord files of serialized ``Example`` messages: scanning, auditing,
decoding, encoding and writing them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import validate
from tessera.operators.ordering import ordinals
from tessera.schema import FINE_CLASSES
from tessera.session import arrow_file_system, hadoop_path, new_work_dir, ship_package, table, written_once
from tessera.sinks.text import part_count
from tessera.sinks.tfrecord import write_payloads
from tessera.sources import tfrecord as R
from tessera.sources.tfrecord_splits import SPLIT_BYTES, read_record_files


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return table(spark, data_dir, "record_files")


def read_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, ordinal, offset, payload, valid for every complete record."""
    return R.read_records(_files(spark, data_dir))


def _status() -> F.Column:
    return (
        F.when(F.col("bytes") == 0, F.lit("empty"))
        .when(F.col("tail_bytes") > 0, F.lit("truncated"))
        .when(F.col("bad_payload") > 0, F.lit("bad_crc"))
        .otherwise(F.lit("ok"))
    )


def tfrecord_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: bytes, complete records, bad payload CRCs, tail bytes, status."""
    a = R.audit_files(_files(spark, data_dir))
    return a.select("path", "bytes", "records", "bad_payload", "tail_bytes", _status().alias("status"))


def damaged_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with an invalid or cut-off record: path, status, first_fault."""
    a = R.audit_files(_files(spark, data_dir)).withColumn("status", _status())
    return a.where(F.col("status").isin("truncated", "bad_crc")).select("path", "status", "first_fault")


def decoded_valid_records(files: DataFrame) -> DataFrame:
    """Decoded payloads of the records whose checksums match (with ``fault``)."""
    recs = R.read_records(files).where(F.col("valid"))
    return R.decode_payloads(recs)


def decode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, ordinal, keys, image, label of each valid record that parses."""
    d = decoded_valid_records(_files(spark, data_dir))
    return d.where(F.col("fault").isNull()).drop("fault")


def example_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose payload is not an ``Example``: path, ordinal, fault."""
    d = decoded_valid_records(_files(spark, data_dir))
    return d.where(F.col("fault").isNotNull()).select("path", "ordinal", "fault")


def load_examples(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training loader: (examples of good files, quarantined files).

    A file is good when it splits exactly into records and every CRC matches; an
    empty file is good and gives nothing.  Examples are path, ordinal, image,
    label; a missing feature gives an empty list.
    """
    decoded = R.decode_good_files(files)
    place = F.when(F.col("ordinal").isNull(), F.col("fault")).otherwise(F.concat_ws("@", "fault", "ordinal"))
    return decoded.where("fault IS NULL").select("path", "ordinal", "image", "label"), decoded.where("fault IS NOT NULL").select("path", place.alias("fault"))


def load_tfrecord_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, ordinal, image, label from the good TFRecord files."""
    return load_examples(_files(spark, data_dir))[0]


# --- encoding and writing --------------------------------------------------------------

PAYLOAD_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("payload", T.BinaryType())])
_PAYLOAD_ARROW = pa.schema([("id", pa.int64()), ("payload", pa.binary())])


def _encode_batches(label_col: str, classes: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eye = np.eye(classes, dtype=np.int64)
        for rb in batches:
            ids = rb.column("id").to_pylist()
            images = rb.column("image")
            labels = rb.column(label_col).to_numpy(zero_copy_only=False)
            payloads = []
            for i in range(rb.num_rows):
                img = images[i].values.to_numpy(zero_copy_only=False)
                payloads.append(R.encode_example({"image": img, "label": eye[int(labels[i])]}))
            yield pa.RecordBatch.from_pydict({"id": ids, "payload": payloads}, schema=_PAYLOAD_ARROW)

    return encode


def encode_rows(rows: DataFrame, label: str = "fine_label", classes: int = FINE_CLASSES) -> DataFrame:
    """id, payload: each row's image and one-hot label as a serialized Example."""
    return rows.select("id", "image", label).mapInArrow(_encode_batches(label, classes), PAYLOAD_SCHEMA)


def encode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, payload for every valid image row."""
    ship_package(spark)
    rows = validate.valid_rows(table(spark, data_dir, "image_rows"), table(spark, data_dir, "class_map"), ["id", "image", "fine_label"])
    return encode_rows(rows)


def write_tfrecords(rows: DataFrame, output: str, parts: int = 4) -> list[str]:
    """Write ``rows`` (id, split, image, fine_label) as ``<output>/<split>`` TFRecord
    directories, records in id order across part files.  Returns the split
    directories written."""
    spark = rows.sparkSession
    splits = [r[0] for r in rows.select("split").distinct().collect()]
    dirs = []
    for split in sorted(splits):
        part = rows.where(F.col("split") == split)
        payloads = encode_rows(part.repartitionByRange(max(1, parts), "id").sortWithinPartitions("id"))
        write_payloads(payloads, f"{output}/{split}")
        dirs.append(f"{output}/{split}")
    return dirs


def read_tfrecord_dirs(spark: SparkSession, dirs: list[str]) -> DataFrame:
    """Decoded examples of TFRecord files under ``dirs``, with the split taken
    from the directory name and ``ordinal`` counting records in file order."""
    dec = R.decode_payloads(read_record_files(spark, dirs, glob="part-r-*"))
    dec = dec.where(F.col("fault").isNull()).withColumnRenamed("ordinal", "record")
    parts = F.split(F.col("path"), "/")
    dec = dec.withColumn("split", F.element_at(parts, -2))
    ords = ordinals(dec.select("split", "path", "record"), ["split"], ["path", "record"])
    # Spark takes decoded files for small, since only their ranges are listed, and would broadcast all images.
    return dec.join(ords.hint("shuffle_hash"), ["split", "path", "record"]).select("split", "ordinal", "image", "label")


EXPORT_TFRECORDS_SQL = """
WITH usable AS (
  SELECT DISTINCT * FROM image_rows
  WHERE image IS NOT NULL AND len(image) = 3072 AND list_count(image) = 3072
    AND list_min(image) >= 0 AND list_max(image) <= 255 AND fine_label BETWEEN 0 AND 99
)
SELECT split, row_number() OVER (PARTITION BY split ORDER BY id) - 1 AS ordinal, image::BIGINT[] AS image,
       [CASE WHEN k = fine_label THEN 1 ELSE 0 END::BIGINT FOR k IN range(100)] AS label
FROM usable
"""


def export_tfrecords(spark: SparkSession, data_dir: str, output: str | None = None, parts: int = 4) -> DataFrame:
    """Write usable rows as TFRecord files and read the written files back:
    split, ordinal, image, label."""
    ship_package(spark)
    out = output or new_work_dir(spark, "export-tfrecords")
    rows = written_once(validate.usable_rows(table(spark, data_dir, "image_rows"), columns=["id", "split", "image", "fine_label"]), "usable-rows")
    dirs = write_tfrecords(rows, out, part_count(rows, parts))
    return read_tfrecord_dirs(spark, dirs)


# --- repair ---------------------------------------------------------------------------


def _write_clean(folder: str):
    """One file per input file; a task appends record by record and moves the file into place when it is whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_file_system(folder)
        name, out, draft = None, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                fs.move(draft, f"{base}/{name}")

        for rb in batches:
            names, payloads = rb.column("name").to_pylist(), rb.column("payload").to_pylist()
            for start, end in runs_of(names):
                if names[start] != name:
                    finish()
                    name = names[start]
                    draft = f"{base}/.{uuid.uuid4().hex}"
                    out = fs.open_output_stream(draft)
                out.write(R.frame_many(payloads[start:end]))
            yield pa.RecordBatch.from_pydict({"name": sorted(set(names))})
        finish()

    return run


def runs_of(values: list) -> list[tuple[int, int]]:
    """Start and end of each run of equal neighbours, of 256 at most."""
    edges = [k for k in range(len(values)) if k == 0 or values[k] != values[k - 1]]
    return [(a, min(a + 256, end)) for start, end in zip(edges, [*edges[1:], len(values)]) for a in range(start, end, 256)]


def repair_files(spark: SparkSession, damaged: str, output: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Write every whole record of the files under ``damaged`` to clean files under ``output``.

    Returns path (of the damaged file), ordinal (in the clean one), offset (in the
    damaged one) and payload.  Clean files keep the names of their originals; a file
    without any whole record has none.  ``<output>/_lost`` lists the byte ranges that
    hold no whole record.  Large files are searched by many tasks and written by one.
    """
    ship_package(spark)
    found = written_once(read_record_files(spark, damaged, split_bytes, mend=True), "whole-records")
    name = F.element_at(F.split("path", "/"), -1)
    rows = found.select(name.alias("name"), "ordinal", "payload").repartition("name").sortWithinPartitions("name", "ordinal")
    hadoop_path(spark, output)[0].mkdirs(hadoop_path(spark, output)[1])
    rows.select("name", "payload").mapInArrow(_write_clean(output), "name string").write.format("noop").mode("overwrite").save()
    sizes = spark.read.format("binaryFile").load(damaged).select("path", F.col("length").alias("start"))
    ends = found.select("path", F.col("offset").alias("start"), (F.col("offset") + 16 + F.length("payload")).alias("next")).unionByName(sizes.withColumn("next", F.col("start")))
    # Ranges are narrow, one row per record, and a window over one file may spill.
    before = F.coalesce(F.lag("next").over(Window.partitionBy("path").orderBy("start", "next")), F.lit(0))
    lost = ends.select("path", before.alias("first_byte"), F.col("start").alias("end")).where("end > first_byte")
    lost.write.parquet(f"{output}/_lost")
    clean = read_record_files(spark, output, split_bytes).select(name.alias("name"), "ordinal", "payload")
    places = found.select("path", name.alias("name"), "ordinal", "offset")
    return clean.join(places, ["name", "ordinal"]).select("path", "ordinal", "offset", "payload")

