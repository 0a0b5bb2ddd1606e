"""Jobs over raw pickled batch files: decode them, and the setup job that turns
them into exported data sets (CSV text directories or a Parquet table).

An accepted file contributes its images to its split (``test`` when the last
path segment is ``test``).  Ordinals count accepted files in path order, then
rows in stored order, per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as X
from tessera.functions import vectors as V
from tessera.schema import COARSE_CLASSES, FIELDS, FINE_CLASSES
from tessera.session import checkpoint_root, new_work_dir, table
from tessera.sinks.text import write_ordered_text
from tessera.sources.pickles import decode_batch_files, images_and_faults
from tessera.sources.text_exports import read_lines


def read_image_batches_from(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(image rows, unread files with reason) from a frame of raw files."""
    return images_and_faults(decode_batch_files(files, strict_labels=False))


def read_image_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, position, split, filename, image, coarse_label, fine_label."""
    from tessera.session import ship_package

    ship_package(spark)
    return read_image_batches_from(table(spark, data_dir, "batch_files"))[0]


def unread_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.session import ship_package

    ship_package(spark)
    return read_image_batches_from(table(spark, data_dir, "batch_files"))[1]


def accepted_with_ordinals(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Images of accepted files with their split ordinal, and rejected files.

    Per-file image counts form a table with one row per file; a window over that
    table (not over the images) turns them into per-split offsets.
    """
    good, bad = images_and_faults(decode_batch_files(files, strict_labels=True))
    counts = good.groupBy("split", "path").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("split").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select("path", "_off")
    rows = good.join(offsets, "path").withColumn("ordinal", F.col("_off") + F.col("position")).drop("_off")
    return rows, bad


def _field_text(field: str) -> F.Column:
    if field == "images":
        return X.join_ints("image")
    if field == "coarseLabels":
        return X.join_one_hot(V.one_hot("coarse_label", COARSE_CLASSES))
    return X.join_one_hot(V.one_hot("fine_label", FINE_CLASSES))


def export_to_csv(files: DataFrame, output: str, parts: int = 10, verify: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write ``<output>/<split>/<field>`` text directories of ``parts`` files.

    Returns ``(written lines, rejected files)``; the written lines are
    ``split, field, ordinal, text``.  Decoded rows are staged once as Parquet
    next to the output, so the six directory writes do not decode again.
    """
    spark = files.sparkSession
    rows, bad = accepted_with_ordinals(files)
    stage = new_work_dir(spark, "export-stage")
    rows.select("split", "ordinal", "image", "coarse_label", "fine_label").write.partitionBy("split").parquet(
        f"{stage}/rows"
    )
    bad.write.parquet(f"{stage}/rejected")
    staged = spark.read.parquet(f"{stage}/rows")
    splits = [r[0] for r in staged.select("split").distinct().collect()]
    for split in splits:
        part = staged.where(F.col("split") == split)
        for field in FIELDS:
            write_ordered_text(part, _field_text(field), "ordinal", f"{output}/{split}/{field}", parts)
    lines = [staged.select("split", F.lit(f).alias("field"), "ordinal", _field_text(f).alias("text")) for f in FIELDS]
    written = lines[0].unionByName(lines[1]).unionByName(lines[2])
    if verify:
        check = verify_written(spark, output)
        wrong = check.where(~F.col("matches")).count()
        if wrong:
            raise RuntimeError(f"{wrong} exported field directories do not match their image line counts")
    return written, spark.read.parquet(f"{stage}/rejected")


def verify_written(spark: SparkSession, output: str) -> DataFrame:
    """Read back ``<output>/*/*`` and count lines per split and field."""
    lines = read_lines(spark, f"{output}/*/*")
    parts = F.split(F.col("path"), "/")
    per = lines.select(F.element_at(parts, -3).alias("split"), F.element_at(parts, -2).alias("field")).groupBy(
        "split", "field"
    ).agg(F.count("*").alias("lines"))
    imgs = per.where(F.col("field") == "images").select("split", F.col("lines").alias("image_lines"))
    return per.join(imgs, "split", "left").withColumn(
        "matches", F.col("lines") == F.coalesce("image_lines", F.lit(0))
    )


def export_dataset(spark: SparkSession, data_dir: str, output: str | None = None, parts: int = 10) -> DataFrame:
    """Setup job: raw batch files to ``<root>/<split>/<field>`` CSV directories."""
    from tessera.session import ship_package

    ship_package(spark)
    checkpoint_root(spark)
    out = output or new_work_dir(spark, "export-csv")
    written, _ = export_to_csv(table(spark, data_dir, "batch_files"), out, parts, verify=True)
    return written


def export_parquet(files: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted images with one-hot labels as a table partitioned by split;
    returns (written rows, rejected files)."""
    spark = files.sparkSession
    rows, bad = accepted_with_ordinals(files)
    rows.select(
        "split",
        "ordinal",
        "image",
        V.one_hot("coarse_label", COARSE_CLASSES).alias("coarse"),
        V.one_hot("fine_label", FINE_CLASSES).alias("fine"),
    ).write.partitionBy("split").parquet(f"{output}/images")
    bad.write.parquet(f"{output}/rejected")
    written = spark.read.parquet(f"{output}/images").select("split", "ordinal", "image", "coarse", "fine")
    return written, spark.read.parquet(f"{output}/rejected")


def export_parquet_dataset(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Setup job in Parquet form: split, ordinal, image, coarse, fine."""
    from tessera.session import ship_package

    ship_package(spark)
    out = output or new_work_dir(spark, "export-parquet")
    return export_parquet(table(spark, data_dir, "batch_files"), out)[0]
