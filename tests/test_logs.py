import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import format_iso_utc, parse_iso_utc
from tessera.plans import logs as L
from tests.oracle import assert_same, duck

CASES = [
    (L.parse_score_lines, L.PARSE_SCORE_LINES_SQL),
    (L.accuracy, L.ACCURACY_SQL),
    (L.accuracy_by_step, L.ACCURACY_BY_STEP_SQL),
    (L.accuracy_per_class, L.ACCURACY_PER_CLASS_SQL),
    (L.accuracy_per_coarse_class, L.ACCURACY_PER_COARSE_CLASS_SQL),
    (L.confusion_matrix, L.CONFUSION_MATRIX_SQL),
    (L.run_summary, L.RUN_SUMMARY_SQL),
    (L.late_score_lines, L.LATE_SCORE_LINES_SQL),
    (L.format_predictions, L.FORMAT_PREDICTIONS_SQL),
    (L.set_aside_lines, L.SET_ASIDE_LINES_SQL),
    (L.worker_throughput, L.WORKER_THROUGHPUT_SQL),
    (L.best_checkpoint, L.BEST_CHECKPOINT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    data = request.getfixturevalue(which)
    assert_same(fn(spark, data), data, sql)


def test_prediction_text_equals_original_line(spark, sf001):
    lines = L.format_predictions(spark, sf001)
    orig = spark.read.parquet(f"{sf001}/score_lines.parquet").select("run_id", "worker", "line_no", "line")
    bad = lines.join(orig, ["run_id", "worker", "line_no"]).where(F.col("text") != F.col("line"))
    assert bad.count() == 0


def test_parse_rules_on_made_up_lines(spark):
    # Made-up log lines for the test: two good forms and near misses.
    rows = [
        ("r", 0, 0, "2026-01-05T00:00:20.146962 step: 3 accuracy: 0.25, Label: 18, Prediction: 28"),
        ("r", 0, 1, "2026-01-05T00:00:20 Label: 1, Prediction: 2"),
        ("r", 0, 2, "2026-01-05T00:00:20 Label: 1, Prediction: 2 "),
        ("r", 0, 3, "2026-01-05T00:00:20  Label: 1, Prediction: 2"),
        ("r", 0, 4, "2026-01-05T00:00:20.14 Label: 1, Prediction: 2"),
        ("r", 0, 5, "2026-01-05T00:00:20 label: 1, Prediction: 2"),
        ("r", 0, 6, "2026-01-05T00:00:20 Label: 1, Predic"),
        ("r", 0, 7, "2026-13-05T00:00:20 Label: 1, Prediction: 2"),
        ("r", 0, 1, "2026-01-05T00:00:20 Label: 1, Prediction: 2"),
    ]
    df = spark.createDataFrame(rows, "run_id string, worker int, line_no long, line string")
    got = {r["line_no"]: r for r in L.parse_lines(df).collect()}
    assert set(got) == {0, 1}
    assert got[0]["step"] == 3 and got[0]["accuracy"] == 0.25
    assert got[0]["scored_at"] == dt.datetime(2026, 1, 5, 0, 0, 20, 146962)
    assert got[1]["step"] is None and got[1]["label"] == 1


def test_time_text_where_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts = ["2026-03-08T02:30:00", "1969-12-31T23:59:59.500000", "2026-11-01T01:15:00.000007"]
        df = spark.createDataFrame([(t,) for t in texts], "text string")
        assert [r[0] for r in df.select(format_iso_utc(parse_iso_utc("text"))).collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
