"""Exported CSV data sets: one comma-separated vector per line, one directory per
field, ``<root>/<split>/<field>/<part file>``.

Lines arrive as rows ``(path, line_no, text)``, either from a table that already
holds them or from ``read_lines`` over text files.  Line *i* of a field
directory (files in name order, then line number) belongs with line *i* of the
other fields of the same root and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.copies import without_copies
from tessera.operators.ordering import ordinals


def with_layout(lines: DataFrame) -> DataFrame:
    """Add root, split, field and file, read from the path's last segments."""
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    return lines.select(
        "*",
        F.array_join(F.slice(parts, 1, n - 3), "/").alias("root"),
        F.element_at(parts, -3).alias("split"),
        F.element_at(parts, -2).alias("field"),
        F.element_at(parts, -1).alias("file"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Rows with the same path and line number are copies: keep one."""
    return without_copies(lines, "path", "line_no")


def export_lines(lines: DataFrame) -> DataFrame:
    """De-duplicated lines with their layout columns."""
    return with_layout(distinct_lines(lines))


def with_field_ordinals(lines: DataFrame) -> DataFrame:
    """Lines (with layout) plus ``ordinal``: position within the field directory,
    files in name order, then line number."""
    ords = ordinals(lines.select("root", "split", "field", "path", "line_no"), ["root", "split", "field"], ["path", "line_no"])
    return lines.join(ords, ["root", "split", "field", "path", "line_no"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as rows ``(path, line_no, text)``.

    The line number within a file is recovered without a window over whole
    files: each file split is read in order by one task, so lines are ranked by
    ``monotonically_increasing_id`` within (file, split start), and the counts of
    earlier splits of the same file are added.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("text"),
    )
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    raw = raw.checkpoint(eager=True)
    in_block = Window.partitionBy("path", "_block").orderBy("_mid")
    ranked = raw.withColumn("_r", F.row_number().over(in_block) - 1)
    blocks = raw.groupBy("path", "_block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = ranked.join(blocks.select("path", "_block", "_off"), ["path", "_block"])
    return out.select("path", (F.col("_off") + F.col("_r")).alias("line_no"), "text")
