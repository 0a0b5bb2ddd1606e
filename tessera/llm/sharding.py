"""Shards along a Hilbert curve, so that filters on several columns skip files.

Each metadata column is cut into cells of about equal row counts.  The curve
visits all cells, and neighbours on it are neighbours in every column.  Rows are
sorted by their place on the curve and cut into shards, each a folder of its own,
so one file covers a narrow range of each column and its Parquet statistics prune it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir, ship_package, table

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (n, dims), all below ``2 ** bits``.

    From the highest bit down, each level names the sub-cube entered and turns
    the frame of the levels below: axes swap or flip so that runs connect.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(dims):
            high = (x[axis] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            out = (out << 1) | ((x[axis] >> level) & 1)
    return out


def _cells(df: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Expressions that number each column's cells from 0; null is in the first.

    Texts are cut by their first seven bytes, in byte order, as Parquet's statistics are.
    """
    kinds = {c: df.schema[c].dataType.typeName() for c in columns}
    start = lambda c: F.conv(F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")
    df = df.select(*(start(c).alias(c) if kinds[c] == "string" else F.col(c) for c in columns))
    numbers = [c for c in columns if kinds[c] in ("byte", "short", "integer", "long", "float", "double", "string")]
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(c, shares, 2000).alias(c) for c in numbers)).first() if numbers else {}
    out = []
    for c in columns:
        if c in numbers:
            edges = sorted(set(cuts[c] or []))
            value = start(c) if kinds[c] == "string" else F.col(c)
            passed = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < value)) if edges else F.lit(0)
            # A column of few values still uses the whole width of the curve.
            out.append(F.when(F.col(c).isNull(), 0).otherwise(passed * ((1 << bits) // (len(edges) + 1))))
        else:
            out.append(F.when(F.col(c).isNull(), 0).otherwise(F.pmod(F.xxhash64(c), F.lit(1 << bits))))
    return out


def write_shards(docs: DataFrame, path: str, by: list[str], n_shards: int, key: str = "doc_id", bits: int = BITS) -> DataFrame:
    """Write ``docs`` with ``shard`` and ``slot`` under ``path``, a folder ``shard=<n>`` for each shard, and return them.

    Numbers and texts are cut at their quantiles, others by hash; null joins the
    first cell.  Ties on the curve are ordered by hash of the row and then by
    ``key``, so repeated rows stay together.  Shards are runs of the order whose row
    counts differ by one at most; ``slot`` counts from 0 within the shard.  Columns
    named like the results are replaced.  Each file holds rows of one shard, in curve order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("shard", "slot")

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in columns], 1), bits))

    # The row travels as one struct, so its columns may have any names.
    tie = F.xxhash64(*[docs[f"`{c}`"] for c in docs.columns if c != key])
    marked = docs.select(F.struct("*").alias("row"), curve(*(c.cast("long") for c in _cells(docs, by, bits))).alias("curve"), tie.alias("tie"))
    order = ["curve", "tie", F.col("row")[key]]
    # The id holds the partition in its upper and the row's place in its lower 33 bits.
    run = marked.repartitionByRange(*order).sortWithinPartitions(*order).select("row", F.monotonically_increasing_id().alias("id"))
    run = run.select("row", F.shiftright("id", 33).alias("run"), F.col("id").bitwiseAND((1 << 33) - 1).alias("place"))
    # Ranks need the sizes of all runs, so the sorted rows are written once before they are dealt to shards.
    ordered = f"{new_work_dir(spark, 'curve-order')}/rows"
    run.write.option("compression", "zstd").parquet(ordered)
    rows = spark.read.schema(run.schema).parquet(ordered)
    runs = rows.groupBy("run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    sizes = runs.select("run", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    # Shard s holds the ranks from ceil(s * total / n) on.
    ranked = rows.join(F.broadcast(sizes), "run").withColumn("rank", F.col("before") + F.col("place"))
    ranked = ranked.withColumn("number", F.expr(f"(({n_shards} * rank) DIV total)").cast("int"))
    slot = F.expr(f"rank - (number * total + {n_shards - 1}) DIV {n_shards}")
    dealt = ranked.select("row.*", F.col("number").alias("shard"), slot.alias("slot"))
    dealt.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 24 shards by language, source and length."""
    docs = table(spark, data_dir, "documents")
    path = f"{new_work_dir(spark, 'shards')}/table"
    shards = write_shards(docs, path, ["lang", "source", "n_chars"], 24)
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shards.select("doc_id", (F.octet_length(body) + 8).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
