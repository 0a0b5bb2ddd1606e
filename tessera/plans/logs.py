"""Jobs over worker log lines and run submissions.

Workers print one line per scored example: evaluation lines during training
(``<time> step: S accuracy: A, Label: L, Prediction: P``) and prediction lines
during inference (``<time> Label: L, Prediction: P``).  ``parse_score_lines``
turns them into typed rows; the other jobs aggregate those rows per run, class,
step or time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as X
from tessera.operators.ordering import prior_max
from tessera.session import new_work_dir, table

# DuckDB statement of parse_score_lines (a CTE named ``parsed``).
PARSED_SQL = r"""
lines AS (SELECT DISTINCT run_id, worker, line_no, line FROM score_lines),
m AS (
  SELECT run_id, worker, line_no,
    regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?) step: ([0-9]+) accuracy: ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?), Label: ([0-9]+), Prediction: ([0-9]+)$', ['t', 's', 'a', 'l', 'p']) AS e,
    regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?) Label: ([0-9]+), Prediction: ([0-9]+)$', ['t', 'l', 'p']) AS q
  FROM lines
),
parsed AS (
  SELECT run_id, worker, line_no,
    try_strptime(coalesce(nullif(e.t, ''), q.t), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS scored_at,
    TRY_CAST(CASE WHEN e.t <> '' THEN e.s END AS BIGINT) AS step,
    TRY_CAST(CASE WHEN e.t <> '' THEN e.a END AS DOUBLE) AS accuracy,
    TRY_CAST(CASE WHEN e.t <> '' THEN e.l ELSE q.l END AS INTEGER) AS label,
    TRY_CAST(CASE WHEN e.t <> '' THEN e.p ELSE q.p END AS INTEGER) AS prediction
  FROM m WHERE e.t <> '' OR q.t <> ''
)"""

PARSE_SCORE_LINES_SQL = (
    "WITH "
    + PARSED_SQL
    + "\nSELECT * FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL"
)


def _distinct_lines(score_lines: DataFrame) -> DataFrame:
    return score_lines.select("run_id", "worker", "line_no", "line").distinct()


def _extract(score_lines: DataFrame) -> DataFrame:
    return typed_lines(_distinct_lines(score_lines))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed columns of every line (nulls where a line is not a score); works on
    streaming frames, as it keeps no state."""
    line = F.col("line")
    is_eval = line.rlike(X.EVAL_LINE)
    is_pred = line.rlike(X.PREDICTION_LINE)
    t = F.when(is_eval, F.regexp_extract(line, X.EVAL_LINE, 1)).when(is_pred, F.regexp_extract(line, X.PREDICTION_LINE, 1))
    lab = F.when(is_eval, F.regexp_extract(line, X.EVAL_LINE, 4)).when(is_pred, F.regexp_extract(line, X.PREDICTION_LINE, 2))
    pred = F.when(is_eval, F.regexp_extract(line, X.EVAL_LINE, 5)).when(is_pred, F.regexp_extract(line, X.PREDICTION_LINE, 3))
    return lines.select(
        "run_id",
        "worker",
        "line_no",
        X.parse_iso_utc(t).alias("scored_at"),
        F.when(is_eval, F.regexp_extract(line, X.EVAL_LINE, 2).try_cast("long")).alias("step"),
        F.when(is_eval, F.regexp_extract(line, X.EVAL_LINE, 3).try_cast("double")).alias("accuracy"),
        lab.try_cast("int").alias("label"),
        pred.try_cast("int").alias("prediction"),
    )


def _kept() -> F.Column:
    return F.col("scored_at").isNotNull() & F.col("label").isNotNull() & F.col("prediction").isNotNull()


def parse_lines(score_lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that match either form in full, one per line."""
    return _extract(score_lines).where(_kept())


def parse_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, worker, line_no, scored_at, step, accuracy, label, prediction."""
    return parse_lines(table(spark, data_dir, "score_lines"))


SET_ASIDE_LINES_SQL = (
    "WITH "
    + PARSED_SQL
    + """,
k AS (SELECT run_id, count(*) AS scored FROM parsed
      WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id),
n AS (SELECT run_id, count(*) AS lines FROM lines GROUP BY run_id)
SELECT n.run_id, n.lines, n.lines - coalesce(k.scored, 0) AS set_aside FROM n LEFT JOIN k USING (run_id)
"""
)


def set_aside_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per run that are not scores: run_id, lines, set_aside."""
    ex = _extract(table(spark, data_dir, "score_lines"))
    return ex.groupBy("run_id").agg(
        F.count("*").alias("lines"), F.sum(F.when(_kept(), 0).otherwise(1)).cast("long").alias("set_aside")
    )



def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_score_lines(spark, data_dir)


def _hit() -> F.Column:
    return (F.col("label") == F.col("prediction")).cast("long")


ACCURACY_SQL = (
    "WITH "
    + PARSED_SQL
    + """
SELECT run_id, count(*) AS scored, sum((label = prediction)::BIGINT)::BIGINT AS correct,
       sum((label = prediction)::BIGINT) / count(*) AS accuracy
FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id
"""
)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, scored, correct, accuracy over both kinds of scored lines."""
    s = _scores(spark, data_dir)
    return s.groupBy("run_id").agg(
        F.count("*").alias("scored"), F.sum(_hit()).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("scored"))


ACCURACY_BY_STEP_SQL = (
    "WITH "
    + PARSED_SQL
    + """
SELECT run_id, worker, step, count(*) AS rows, sum((label = prediction)::BIGINT)::BIGINT AS correct,
       sum((label = prediction)::BIGINT) / count(*) AS accuracy, min(accuracy) AS printed, min(scored_at) AS first_at
FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL AND step IS NOT NULL
GROUP BY run_id, worker, step
"""
)


def accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed and printed accuracy of each logged evaluation batch."""
    s = _scores(spark, data_dir).where(F.col("step").isNotNull())
    return s.groupBy("run_id", "worker", "step").agg(
        F.count("*").alias("rows"),
        F.sum(_hit()).alias("correct"),
        F.min("accuracy").alias("printed"),
        F.min("scored_at").alias("first_at"),
    ).select(
        "run_id", "worker", "step", "rows", "correct",
        (F.col("correct") / F.col("rows")).alias("accuracy"), "printed", "first_at",
    )


ACCURACY_PER_CLASS_SQL = (
    "WITH "
    + PARSED_SQL
    + """,
k AS (SELECT run_id, label, count(*) AS rows, sum((label = prediction)::BIGINT)::BIGINT AS correct
      FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, label)
SELECT k.run_id, k.label, c.fine_name, k.rows, k.correct, k.correct / k.rows AS accuracy
FROM k LEFT JOIN class_map c ON k.label = c.fine_label
"""
)


def accuracy_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and true fine class: rows, correct, accuracy, with the class name."""
    k = _scores(spark, data_dir).groupBy("run_id", "label").agg(F.count("*").alias("rows"), F.sum(_hit()).alias("correct"))
    names = table(spark, data_dir, "class_map").select(F.col("fine_label").alias("label"), "fine_name")
    return k.join(names, "label", "left").select(
        "run_id", "label", "fine_name", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy")
    )


ACCURACY_PER_COARSE_CLASS_SQL = (
    "WITH "
    + PARSED_SQL
    + """,
j AS (SELECT p.run_id, a.coarse_label AS coarse_label, a.coarse_name, b.coarse_label AS predicted
      FROM parsed p JOIN class_map a ON p.label = a.fine_label JOIN class_map b ON p.prediction = b.fine_label
      WHERE p.scored_at IS NOT NULL)
SELECT run_id, coarse_label, coarse_name, count(*) AS rows, sum((coarse_label = predicted)::BIGINT)::BIGINT AS correct,
       sum((coarse_label = predicted)::BIGINT) / count(*) AS accuracy
FROM j GROUP BY run_id, coarse_label, coarse_name
"""
)


def accuracy_per_coarse_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and true coarse class: how often the fine prediction lands in it."""
    cm = table(spark, data_dir, "class_map")
    truth = cm.select(F.col("fine_label").alias("label"), "coarse_label", "coarse_name")
    guess = cm.select(F.col("fine_label").alias("prediction"), F.col("coarse_label").alias("predicted"))
    j = _scores(spark, data_dir).join(truth, "label").join(guess, "prediction")
    return j.groupBy("run_id", "coarse_label", "coarse_name").agg(
        F.count("*").alias("rows"), F.sum((F.col("coarse_label") == F.col("predicted")).cast("long")).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


CONFUSION_MATRIX_SQL = (
    "WITH "
    + PARSED_SQL
    + """
SELECT run_id, label, prediction, count(*) AS n FROM parsed
WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, label, prediction
"""
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, label, prediction, n for pairs that occur."""
    return _scores(spark, data_dir).groupBy("run_id", "label", "prediction").agg(F.count("*").alias("n"))


RUN_SUMMARY_SQL = (
    "WITH "
    + PARSED_SQL
    + """,
r AS (SELECT DISTINCT * FROM runs),
w AS (SELECT run_id, count(DISTINCT worker) AS workers FROM score_lines GROUP BY run_id),
s AS (SELECT run_id, count(*) AS scored, avg((label = prediction)::DOUBLE) AS accuracy,
             min(scored_at) AS first_at, max(scored_at) AS last_at
      FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id)
SELECT r.run_id, r.mode, r.mode = 'train' AS trains, r.format, r.batch_size, coalesce(w.workers, 0) AS workers,
       coalesce(s.scored, 0) AS scored, s.accuracy, s.first_at, s.last_at,
       CASE WHEN epoch_us(s.last_at) > epoch_us(s.first_at)
            THEN s.scored / ((epoch_us(s.last_at) - epoch_us(s.first_at)) / 1e6) END AS per_second
FROM r LEFT JOIN w USING (run_id) LEFT JOIN s USING (run_id)
"""
)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submitted run: options, workers, scored, accuracy, time span, rate."""
    runs = table(spark, data_dir, "runs").distinct()
    lines = table(spark, data_dir, "score_lines")
    workers = lines.groupBy("run_id").agg(F.countDistinct("worker").alias("workers"))
    s = _scores(spark, data_dir).groupBy("run_id").agg(
        F.count("*").alias("scored"),
        F.avg(_hit().cast("double")).alias("accuracy"),
        F.min("scored_at").alias("first_at"),
        F.max("scored_at").alias("last_at"),
    )
    span = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1e6)
    return (
        runs.join(workers, "run_id", "left")
        .join(s, "run_id", "left")
        .select(
            "run_id",
            "mode",
            (F.col("mode") == "train").alias("trains"),
            "format",
            "batch_size",
            F.coalesce("workers", F.lit(0)).cast("long").alias("workers"),
            F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
            "accuracy",
            "first_at",
            "last_at",
            F.when(span > 0, F.col("scored") / span).alias("per_second"),
        )
    )


LATE_SCORE_LINES_SQL = (
    "WITH "
    + PARSED_SQL
    + """,
p AS (SELECT * FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL),
x AS (SELECT run_id, worker, line_no, scored_at,
             max(scored_at) OVER (PARTITION BY run_id, worker ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM p)
SELECT run_id, worker, line_no, scored_at, (epoch_us(prior) - epoch_us(scored_at)) / 1e6 AS lag_seconds
FROM x WHERE epoch_us(prior) - epoch_us(scored_at) > 30000000
"""
)


def late_score_lines(spark: SparkSession, data_dir: str, tolerance_seconds: float = 30.0) -> DataFrame:
    """Scored lines whose time is more than the tolerance before the latest earlier
    line of the same worker's log, with the lag in seconds."""
    s = _scores(spark, data_dir).select("run_id", "worker", "line_no", "scored_at")
    s = s.withColumn("_us", F.unix_micros("scored_at"))
    m = prior_max(s, ["run_id", "worker"], ["line_no"], "_us", "_prior")
    lag = (F.col("_prior") - F.col("_us")) / F.lit(1e6)
    return m.where(F.col("_prior") - F.col("_us") > int(tolerance_seconds * 1e6)).select(
        "run_id", "worker", "line_no", "scored_at", lag.alias("lag_seconds")
    )


FORMAT_PREDICTIONS_SQL = (
    "WITH "
    + PARSED_SQL
    + """
SELECT run_id, worker, line_no,
  CASE WHEN microsecond(scored_at) % 1000000 = 0 THEN strftime(scored_at, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(scored_at, '%Y-%m-%dT%H:%M:%S.%f') END || ' Label: ' || label || ', Prediction: ' || prediction AS text
FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL AND step IS NULL
"""
)


def prediction_lines(scores: DataFrame) -> DataFrame:
    """run_id, worker, line_no, text for inference rows (no step)."""
    s = scores.where(F.col("step").isNull())
    return s.select("run_id", "worker", "line_no", X.prediction_line("scored_at", "label", "prediction").alias("text"))


def format_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Render inference rows as prediction lines and write them as text files."""
    out = output or new_work_dir(spark, "prediction-lines")
    lines = prediction_lines(_scores(spark, data_dir))
    lines.write.parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    written.select("text").write.text(f"{out}/text")
    return written


WORKER_THROUGHPUT_SQL = (
    "WITH "
    + PARSED_SQL
    + """,
s AS (SELECT run_id, worker, count(*) AS scored, min(scored_at) AS first_at, max(scored_at) AS last_at
      FROM parsed WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL)
SELECT run_id, worker, scored, first_at, last_at,
       CASE WHEN epoch_us(last_at) > epoch_us(first_at)
            THEN scored / ((epoch_us(last_at) - epoch_us(first_at)) / 1e6) END AS per_second
FROM s
"""
)


def worker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and worker: scored lines, first and last time, scored per second
    (null when the span is 0), to spot slow or stalled workers."""
    s = _scores(spark, data_dir).groupBy("run_id", "worker").agg(
        F.count("*").alias("scored"), F.min("scored_at").alias("first_at"), F.max("scored_at").alias("last_at")
    )
    span = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1e6)
    return s.select("run_id", "worker", "scored", "first_at", "last_at", F.when(span > 0, F.col("scored") / span).alias("per_second"))


BEST_CHECKPOINT_SQL = (
    "WITH "
    + PARSED_SQL
    + """,
e AS (SELECT run_id, step, count(*) AS n, sum((label = prediction)::BIGINT) / count(*) AS a FROM parsed
      WHERE scored_at IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL AND step IS NOT NULL GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY a DESC, step) AS best,
             row_number() OVER (PARTITION BY run_id ORDER BY step DESC) AS last FROM e)
SELECT b.run_id, r.model, b.step AS best_step, b.a AS best_accuracy, b.n AS best_rows, l.step AS last_step, l.a AS last_accuracy
FROM b JOIN b l ON l.run_id = b.run_id AND l.last = 1 LEFT JOIN (SELECT DISTINCT * FROM runs) r ON r.run_id = b.run_id
WHERE b.best = 1
"""
)


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run, the evaluated step with the best accuracy (the earliest on a tie) and the last one."""
    steps = _scores(spark, data_dir).where("step IS NOT NULL").groupBy("run_id", "step").agg(
        F.count("*").alias("rows"), F.avg(_hit().cast("double")).alias("accuracy"))
    best = steps.groupBy("run_id").agg(
        F.max(F.struct("accuracy", (-F.col("step")).alias("back"), "rows")).alias("best"), F.max(F.struct("step", "accuracy")).alias("last"))
    models = table(spark, data_dir, "runs").select("run_id", "model").distinct()
    return best.join(models, "run_id", "left").select(
        "run_id", "model", (-F.col("best.back")).alias("best_step"), F.col("best.accuracy").alias("best_accuracy"), F.col("best.rows").alias("best_rows"),
        F.col("last.step").alias("last_step"), F.col("last.accuracy").alias("last_accuracy"))
