"""Data sets of ``label|pixels`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schema import FINE_CLASSES, PIXELS
from tessera.sources.line_index import numbered_lines


def read_labeled_text(spark: SparkSession, path: str, classes: int = FINE_CLASSES) -> DataFrame:
    """position, valid, label, image, reason of every line under ``path``, counted over its files.

    A line holds a class number, a bar, and 3,072 pixel values with commas between
    them, in decimal digits without white space.  Otherwise label and image are null
    and ``reason`` is the first rule broken: no_bar, label, characters, width or pixel.
    """
    lines = numbered_lines(spark, path)
    bar = F.instr("text", "|")
    label = F.substr(F.col("text"), F.lit(1), bar - 1)
    pixels = F.substr(F.col("text"), bar + 1)
    number = F.when(label.rlike("^[0-9]+$"), label.try_cast("int"))
    parsed = lines.select("id", bar.alias("bar"), number.alias("label"), pixels.rlike("^[0-9,]*$").alias("plain"),
                          F.transform(F.split(pixels, ","), lambda x: x.try_cast("int")).alias("image"))
    reason = (
        F.when(F.col("bar") == 0, "no_bar")
        .when(F.col("label").isNull() | (F.col("label") >= classes), "label")
        .when(~F.col("plain"), "characters")
        .when(F.size("image") != PIXELS, "width")
        .when(F.exists("image", lambda x: x.isNull() | (x > 255)), "pixel")
    )
    valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        F.col("id").alias("position"), valid.alias("valid"), F.when(valid, F.col("label")).alias("label"), F.when(valid, F.col("image")).alias("image"), "reason")
