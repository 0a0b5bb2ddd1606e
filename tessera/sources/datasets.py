"""One loader for training examples in any exported form.

``load_dataset(spark, fmt, images, labels)`` returns ``(id, image, label)``
rows: ``id`` is the example's 0-based position, ``image`` the pixel vector and
``label`` the label vector as stored.

* ``csv``: two text directories, parsed strictly (integers for pixels, numbers
  for labels) and paired by position across their part files;
* ``pickle``: two Spark pickle data sets, paired by position;
* ``tfr``: one directory of TFRecord files whose ``Example`` messages hold both
  lists; ``labels`` is ignored.

Pairing fails loudly when the two sides hold different numbers of lines, since
pairing by position would then silently shift every label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import text as X
from tessera.operators.ordering import ordinals
from tessera.session import ship_package
from tessera.sources import tfrecord as R
from tessera.sources.line_index import index_lines, lines_side_by_side, total_lines
from tessera.sources.pickle_vectors import read_pickle_vectors
from tessera.sources.tfrecord_splits import read_record_files

FORMATS = ("csv", "pickle", "tfr")


def _same_length(images: int, labels: int) -> None:
    if images != labels:
        raise ValueError(f"images and labels differ in length: {images} against {labels}")


def _pair(images: DataFrame, labels: DataFrame) -> DataFrame:
    _same_length(images.count(), labels.count())
    return images.join(labels, "id").select("id", "image", "label")


def load_dataset(spark: SparkSession, fmt: str, images: str, labels: str | None = None) -> DataFrame:
    """Examples ``(id, image, label)`` from an exported data set."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    ship_package(spark)
    if fmt == "tfr":
        dec = R.decode_payloads(read_record_files(spark, images)).where(F.col("fault").isNull())
        dec = dec.withColumnRenamed("ordinal", "record")
        o = ordinals(dec.select("path", "record"), [], ["path", "record"], "id")
        return dec.join(o, ["path", "record"]).select("id", "image", "label")
    if labels is None:
        raise ValueError(f"format {fmt!r} needs a labels path")
    if fmt == "csv":
        sides = {"images": index_lines(spark, images), "labels": index_lines(spark, labels)}
        _same_length(*map(total_lines, sides.values()))
        lines = lines_side_by_side(spark, sides)
        pairs = lines.select("id", X.parse_int_items("images.text").alias("image"), X.parse_number_items("labels.text").alias("label"))
        bad = pairs.where("image IS NULL OR label IS NULL").count()
        if bad:
            raise ValueError(f"{bad} lines of {images} or {labels} do not parse")
        return pairs
    img = read_pickle_vectors(spark, images, T.IntegerType(), "image").withColumnRenamed("ordinal", "id")
    lab = read_pickle_vectors(spark, labels, T.DoubleType(), "label").withColumnRenamed("ordinal", "id")
    return _pair(img, lab)
