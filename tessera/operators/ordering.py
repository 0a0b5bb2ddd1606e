"""Row positions without an unpartitioned window, and pairing by position.

Data sets in this domain are aligned by position: line *i* of an image directory
belongs with line *i* of its label directory, and batches are cut from the feed
in key order.  ``ordinals`` numbers rows within groups in a stated order using a
range shuffle of the key columns only:

1. range-partition the keys and sort each partition, so a partition holds a
   contiguous run of the global order;
2. read each row's position inside its partition from
   ``monotonically_increasing_id`` (partition index in the upper bits);
3. count rows per (partition, group) - a table no larger than partitions plus
   groups - and turn the counts into offsets with a window over that small table;
4. add the offset to the in-partition position.

No task ever holds more than one range partition, so a group holding a third of
all rows is spread over many tasks.  The tagged keys are checkpointed so both
uses see the same partition layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def ordinals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Table of ``group_cols + order_cols + [name]`` with the 0-based position of
    each key within its group.  The key columns must be unique per row."""
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = list(group_cols) or ["_all"]
    keys = df.select(*group_cols, *order_cols)
    if not group_cols:
        keys = keys.withColumn("_all", F.lit(0))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        keys.repartitionByRange(max(1, n), *groups, *order_cols)
        .sortWithinPartitions(*groups, *order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), 33))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    blocks = tagged.groupBy("_pid", *groups).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = tagged.join(blocks.select("_pid", *groups, "_first", "_offset"), ["_pid", *groups])
    out = out.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first"))
    out = out.drop("_pid", "_pos", "_first", "_offset")
    if not group_cols:
        out = out.drop("_all")
    return out


def with_ordinal(
    df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "ordinal"
) -> DataFrame:
    """``df`` with its ordinal column, joined back on the key columns."""
    return df.join(ordinals(df, group_cols, order_cols, name), [*group_cols, *order_cols])


def group_totals(df: DataFrame, group_cols: list[str], name: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count("*").alias(name))


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    group_cols: list[str],
    ordinal: str = "ordinal",
) -> tuple[DataFrame, DataFrame]:
    """Pair rows of ``left`` and ``right`` that share group and ordinal.

    Only groups whose two sides hold the same number of rows are paired.  Returns
    ``(pairs, mismatched)``: the inner join of the two sides, and one row per
    group whose totals differ (``left_rows``, ``right_rows``; a missing side
    counts 0).
    """
    lt = group_totals(left, group_cols, "left_rows")
    rt = group_totals(right, group_cols, "right_rows")
    totals = lt.join(rt, group_cols, "full").fillna(0, ["left_rows", "right_rows"])
    equal = totals.where(F.col("left_rows") == F.col("right_rows")).select(*group_cols)
    mismatched = totals.where(F.col("left_rows") != F.col("right_rows"))
    pairs = left.join(equal, group_cols, "left_semi").join(right, [*group_cols, ordinal])
    return pairs, mismatched


def prior_max(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value: str,
    name: str = "prior_max",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name``: the largest ``value`` among earlier rows of the same
    group in ``order_cols`` order (null for a group's first row).

    A running window partitioned by group alone would put a whole group into one
    task.  Instead rows are range-partitioned on the key, the running maximum is
    taken inside each (partition, group) block, and the maxima of earlier blocks
    are carried in from a table with one row per block.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(max(1, n), *group_cols, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max(value).over(inside))
    blocks = tagged.groupBy("_pid", *group_cols).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.max("_bmax").over(before)).select("_pid", *group_cols, "_carry")
    out = local.join(blocks, ["_pid", *group_cols])
    best = F.when(F.col("_carry").isNull(), F.col("_local")).when(F.col("_local").isNull(), F.col("_carry"))
    best = best.otherwise(F.greatest("_local", "_carry"))
    return out.withColumn(name, best).drop("_pid", "_local", "_carry")
