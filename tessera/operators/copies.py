"""One row per key, where rows that share a key are copies of each other.

``distinct()`` over whole rows sends every row through a shuffle to find the few that
are repeated.  Here only keys are counted.  Of a repeated key the row that stands
first in the files is kept, so all others are read once and stay where they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import written_once


def without_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with one row per combination of ``keys``.

    The repeated keys are written down first, so the planner knows their size when it
    chooses the join: few are sent to the rows, many meet them in a shuffle.  Rows that
    do not come straight from Parquet files have no place of their own and are
    compared in full.
    """
    try:
        placed = rows.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("_place"))
    except AnalysisException:
        return rows.distinct()
    again = placed.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_place").alias("_kept")).where("_n > 1")
    again = written_once(again.select(*(F.col(k).alias(f"_again_{k}") for k in keys), "_kept"), "repeated-keys")
    same = [F.col(k).eqNullSafe(F.col(f"_again_{k}")) for k in keys]
    kept = placed.join(again, same, "left").where("_kept IS NULL OR _kept = _place")
    return kept.select(*rows.columns)
