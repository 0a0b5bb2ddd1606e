import pytest
from pyspark.sql import functions as F

from tessera.plans import images as P
from tests.oracle import assert_same, duck

CASES = [
    (P.validate_images, P.VALIDATE_IMAGES_SQL),
    (P.label_distribution, P.LABEL_DISTRIBUTION_SQL),
    (P.coarse_fine_consistency, P.COARSE_FINE_CONSISTENCY_SQL),
    (P.channel_statistics, P.CHANNEL_STATISTICS_SQL),
    (P.pixel_histogram, P.PIXEL_HISTOGRAM_SQL),
    (P.class_mean_images, P.CLASS_MEAN_IMAGES_SQL),
    (P.shape_report, P.SHAPE_REPORT_SQL),
    (P.sample_records, P.SAMPLE_RECORDS_SQL),
    (P.one_hot_labels, P.ONE_HOT_LABELS_SQL),
    (P.scale_pixels, P.SCALE_PIXELS_SQL),
    (P.reshape_images, P.RESHAPE_IMAGES_SQL),
    (P.duplicate_images, P.DUPLICATE_IMAGES_SQL),
    (P.train_test_leakage, P.TRAIN_TEST_LEAKAGE_SQL),
    (P.assign_batches, P.ASSIGN_BATCHES_SQL),
    (P.repeat_epochs, P.REPEAT_EPOCHS_SQL),
    (P.limit_steps, P.LIMIT_STEPS_SQL),
    (P.split_eval_batches, P.SPLIT_EVAL_BATCHES_SQL),
    (P.preview_images, P.PREVIEW_IMAGES_SQL),
    (P.map_batches, P.MAP_BATCHES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    data = request.getfixturevalue(which)
    assert_same(fn(spark, data), data, sql)


def test_brightness_quantiles_within_rank_error(spark, sf001):
    got = P.brightness_quantiles(spark, sf001).collect()
    con = duck(sf001)
    exact = con.execute(
        "WITH " + P.VALID_ROWS_SQL + " SELECT split, list_sum(image) / 3072.0 / 255.0 AS b FROM valid"
    ).fetchall()
    by_split = {}
    for s, b in exact:
        by_split.setdefault(s, []).append(b)
    assert len(got) == 5 * len(by_split)
    for r in got:
        vals = sorted(by_split[r["split"]])
        n = len(vals)
        ranks = [i for i, v in enumerate(vals) if abs(v - r["brightness"]) < 1e-12]
        assert ranks, "quantile must be an actual brightness"
        assert any(abs(i - r["p"] * n) <= max(0.01 * n, 1) for i in ranks)


def test_distinct_images_within_five_percent(spark, sf001):
    got = {r["split"]: r["distinct_images"] for r in P.distinct_images_approx(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(
        con.execute("SELECT split, count(DISTINCT image) FROM image_rows WHERE image IS NOT NULL GROUP BY split").fetchall()
    )
    assert got.keys() == exact.keys()
    for s in exact:
        assert abs(got[s] - exact[s]) <= 0.05 * exact[s]


def test_batches_do_not_depend_on_partitioning(spark, sf001):
    a = P.assign_batches(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.assign_batches(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_validation_writes_clean_and_quarantine(spark, odd):
    df = P.validate_images(spark, odd)
    reasons = {r["reason"] for r in df.where(~F.col("valid")).select("reason").distinct().collect()}
    assert reasons <= set(P.validate.REASONS)
    assert df.count() == df.select("id").distinct().count()


def test_map_batches_does_not_depend_on_partitions(spark, sf001):
    a = sorted(map(tuple, P.map_batches(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, P.map_batches(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(a) > 0
