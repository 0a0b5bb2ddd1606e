"""Streaming report of scores whose time runs backwards within a worker's log.

Lines may arrive in any order.  Of each log the stream remembers how far it has been
read without a gap and the latest time up to there; beyond that, only the lines that
still wait for earlier ones.  A late line is reported as soon as it is seen.  When an
earlier line turns up afterwards, the lag can only grow, and the line is reported
again with the larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.logs import typed_lines
from tessera.session import new_work_dir, ship_package, stream_table

TOLERATED_SECONDS = 30
#: Stands for the time of a line that holds no score.
NO_TIME = -(1 << 62)
_OUT = "run_id string, worker int, line_no long, at long, lag long"
_STATE = "next long, latest long, lines array<long>, times array<long>, lags array<long>"


def read_on(state: tuple, lines: np.ndarray, times: np.ndarray, tolerated: int) -> tuple[tuple, np.ndarray, np.ndarray, np.ndarray]:
    """Take new lines of one log into its state; returns it with line, time and lag of all late lines to report."""
    following, latest, *waiting = state
    lines = np.concatenate([np.array(waiting[0], np.int64), lines])
    times = np.concatenate([np.array(waiting[1], np.int64), times])
    known = np.concatenate([np.array(waiting[2], np.int64), np.zeros(len(lines) - len(waiting[2]), np.int64)])
    # Of repeated lines the first stays: the one that has waited.
    lines, first = np.unique(lines, return_index=True)
    fresh = lines >= following
    lines, times, known = lines[fresh], times[first][fresh], known[first][fresh]
    before = np.maximum.accumulate(np.concatenate([[latest], times]))
    scored = (times != NO_TIME) & (before[:-1] != NO_TIME)
    lags = np.where(scored, before[:-1] - np.where(scored, times, 0), 0)
    lags[lags <= tolerated] = 0
    report = lags > known
    read = int((lines == following + np.arange(len(lines))).sum())
    state = (following + read, int(before[read]), *(c[read:].tolist() for c in (lines, times, lags)))
    return state, lines[report], times[report], lags[report]


def late_line_updates(lines: DataFrame, tolerated_seconds: float = TOLERATED_SECONDS) -> DataFrame:
    """run_id, worker, line_no, scored_at, lag_seconds of late scores among streaming log ``lines``.

    A line may be reported several times; its largest lag counts.
    """
    tolerated = int(tolerated_seconds * 1_000_000)

    def late(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = state.get if state.exists else (0, NO_TIME, [], [], [])
        for frame in frames:
            kept, line, at, lag = read_on(kept, frame["line_no"].to_numpy(), frame["at"].to_numpy(), tolerated)
            yield pd.DataFrame({"run_id": key[0], "worker": key[1], "line_no": line, "at": at, "lag": lag})
        state.update(kept)

    ship_package(lines.sparkSession)
    scored = F.col("label").isNotNull() & F.col("prediction").isNotNull()
    at = F.coalesce(F.when(scored, F.unix_micros("scored_at")), F.lit(NO_TIME))
    typed = typed_lines(lines).select("run_id", "worker", "line_no", at.alias("at"))
    found = typed.groupBy("run_id", "worker").applyInPandasWithState(late, _OUT, _STATE, "append", GroupStateTimeout.NoTimeout)
    return found.select("run_id", "worker", "line_no", F.timestamp_micros("at").alias("scored_at"), (F.col("lag") / 1_000_000).alias("lag_seconds"))


def late_lines(spark: SparkSession, path: str) -> DataFrame:
    """The reports written under ``path``, each line with its latest lag."""
    return spark.read.parquet(path).groupBy("run_id", "worker", "line_no", "scored_at").agg(F.max("lag_seconds").alias("lag_seconds"))


def stream_late_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read ``score_lines`` as a stream and report its late lines; called again with the same ``output``, it goes on."""
    out = output or new_work_dir(spark, "stream-late-lines")
    updates = late_line_updates(stream_table(spark, data_dir, "score_lines"))
    query = updates.writeStream.format("parquet").option("path", f"{out}/reports").option("checkpointLocation", f"{out}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return late_lines(spark, f"{out}/reports")
