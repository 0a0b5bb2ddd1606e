"""Jobs over decoded image rows: validation, class balance, statistics,
projections, duplicates and the batch schedule.

Each job is a function of ``(spark, data_dir)``, where ``data_dir`` holds the
``image_rows`` and ``class_map`` Parquet tables.  SQL constants next to a job
state the same result in DuckDB, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import vectors as V
from tessera.operators import batching, images, validate
from tessera.schema import COARSE_CLASSES, FINE_CLASSES
from tessera.session import new_work_dir, table

# Valid rows, one per id, as DuckDB SQL (a CTE named ``valid``).
VALID_ROWS_SQL = """
valid AS (
  SELECT r.* FROM (SELECT DISTINCT * FROM image_rows) r
  JOIN class_map c ON r.fine_label = c.fine_label
  WHERE r.image IS NOT NULL AND len(r.image) = 3072 AND list_count(r.image) = 3072
    AND list_min(r.image) >= 0 AND list_max(r.image) <= 255
    AND r.fine_label BETWEEN 0 AND 99 AND r.coarse_label BETWEEN 0 AND 19
    AND r.coarse_label = c.coarse_label
)"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "image_rows")


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "class_map")


def valid_images(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid rows, one per id."""
    return validate.valid_rows(_rows(spark, data_dir), _classes(spark, data_dir), columns)


# --- validation ---------------------------------------------------------------

VALIDATE_IMAGES_SQL = """
SELECT DISTINCT r.id, r.split,
  CASE WHEN r.image IS NULL THEN 'null_image'
       WHEN len(r.image) <> 3072 THEN 'width'
       WHEN list_count(r.image) <> len(r.image) THEN 'null_pixel'
       WHEN list_min(r.image) < 0 OR list_max(r.image) > 255 THEN 'pixel_range'
       WHEN r.fine_label IS NULL THEN 'null_fine'
       WHEN r.fine_label NOT BETWEEN 0 AND 99 THEN 'fine_range'
       WHEN r.coarse_label IS NULL THEN 'null_coarse'
       WHEN r.coarse_label NOT BETWEEN 0 AND 19 THEN 'coarse_range'
       WHEN c.coarse_label IS NULL OR r.coarse_label <> c.coarse_label THEN 'coarse_mismatch'
  END IS NULL AS valid,
  CASE WHEN r.image IS NULL THEN 'null_image'
       WHEN len(r.image) <> 3072 THEN 'width'
       WHEN list_count(r.image) <> len(r.image) THEN 'null_pixel'
       WHEN list_min(r.image) < 0 OR list_max(r.image) > 255 THEN 'pixel_range'
       WHEN r.fine_label IS NULL THEN 'null_fine'
       WHEN r.fine_label NOT BETWEEN 0 AND 99 THEN 'fine_range'
       WHEN r.coarse_label IS NULL THEN 'null_coarse'
       WHEN r.coarse_label NOT BETWEEN 0 AND 19 THEN 'coarse_range'
       WHEN c.coarse_label IS NULL OR r.coarse_label <> c.coarse_label THEN 'coarse_mismatch'
  END AS reason
FROM image_rows r LEFT JOIN class_map c ON r.fine_label = c.fine_label
"""


def write_validated(image_rows: DataFrame, class_map: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows (one per id) and invalid ids with their reason in one pass,
    as ``<out>/rows/table=clean`` and ``<out>/rows/table=quarantine``, each
    partitioned by split; returns the two table folders."""
    checked = validate.with_reason(validate.one_per_id(image_rows), class_map)
    table_col = F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("table", table_col).drop("valid").write.partitionBy("table", "split").parquet(f"{out_dir}/rows")
    return f"{out_dir}/rows/table=clean", f"{out_dir}/rows/table=quarantine"


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every id against the rules; write the clean and quarantine tables
    and report id, split, valid, reason from what was written."""
    out = new_work_dir(spark, "validate-images")
    clean, quarantine = write_validated(_rows(spark, data_dir), _classes(spark, data_dir), out)
    from tessera.session import path_exists

    parts = []
    if path_exists(spark, clean):
        good = spark.read.option("basePath", clean).parquet(clean)
        parts.append(good.select("id", "split", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")))
    if path_exists(spark, quarantine):
        bad = spark.read.option("basePath", quarantine).parquet(quarantine)
        parts.append(bad.select("id", "split", F.lit(False).alias("valid"), "reason"))
    if not parts:
        return spark.createDataFrame([], "id long, split string, valid boolean, reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- class balance and hierarchy ----------------------------------------------

LABEL_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT id, split, fine_label FROM image_rows WHERE fine_label BETWEEN 0 AND 99),
g AS (SELECT split, fine_label, count(*) AS images FROM r GROUP BY split, fine_label)
SELECT g.split, g.fine_label, c.fine_name, g.images,
       g.images / sum(g.images) OVER (PARTITION BY g.split) AS share
FROM g LEFT JOIN class_map c USING (fine_label)
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """split, fine_label, fine_name, images, share of the split."""
    rows = _rows(spark, data_dir).select("id", "split", "fine_label").where(
        validate.label_in_range("fine_label", FINE_CLASSES)
    )
    counts = rows.distinct().groupBy("split", "fine_label").agg(F.count("*").alias("images"))
    totals = counts.groupBy("split").agg(F.sum("images").alias("_total"))
    names = _classes(spark, data_dir).select("fine_label", "fine_name")
    return (
        counts.join(totals, "split")
        .join(names, "fine_label", "left")
        .select("split", "fine_label", "fine_name", "images", (F.col("images") / F.col("_total")).alias("share"))
    )


COARSE_FINE_CONSISTENCY_SQL = """
SELECT DISTINCT r.id, r.split, r.fine_label, r.coarse_label, c.coarse_label AS expected
FROM image_rows r JOIN class_map c ON r.fine_label = c.fine_label
WHERE r.fine_label BETWEEN 0 AND 99 AND r.coarse_label BETWEEN 0 AND 19
  AND r.coarse_label <> c.coarse_label
"""


def coarse_fine_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose coarse label is not the parent of their fine label."""
    rows = _rows(spark, data_dir).select("id", "split", "fine_label", "coarse_label").where(
        validate.label_in_range("fine_label", FINE_CLASSES) & validate.label_in_range("coarse_label", COARSE_CLASSES)
    )
    parents = _classes(spark, data_dir).select("fine_label", F.col("coarse_label").alias("expected"))
    return (
        rows.join(parents, "fine_label")
        .where(F.col("coarse_label") != F.col("expected"))
        .distinct()
        .select("id", "split", "fine_label", "coarse_label", "expected")
    )


# --- statistics -----------------------------------------------------------------

CHANNEL_STATISTICS_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
px AS (
  SELECT split, CASE WHEN i <= 1024 THEN 'red' WHEN i <= 2048 THEN 'green' ELSE 'blue' END AS channel,
         image[i] AS v
  FROM valid, range(1, 3073) t(i)
)
SELECT split, channel, count(*) AS pixels, avg(v) AS mean, stddev_pop(v) AS std
FROM px GROUP BY split, channel
"""
)


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and colour channel: pixel count, mean and population std."""
    rows = validate.with_reason(_rows(spark, data_dir), _classes(spark, data_dir)).where(F.col("valid"))
    moments = images.channel_moments(rows).distinct()
    return images.channel_statistics(moments)


PIXEL_HISTOGRAM_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """
SELECT CASE WHEN i <= 1024 THEN 'red' WHEN i <= 2048 THEN 'green' ELSE 'blue' END AS channel,
       image[i] AS value, count(*) AS n
FROM valid, range(1, 3073) t(i)
GROUP BY 1, 2
"""
)


def pixel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each value 0-255 per colour channel over valid images."""
    return images.pixel_histogram(valid_images(spark, data_dir, ["id", "image"]))


CLASS_MEAN_IMAGES_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
px AS (SELECT fine_label, id, i, image[i] AS v FROM valid, range(1, 3073) t(i) WHERE split = 'train'),
m AS (SELECT fine_label, i, avg(v) AS mv, count(*) AS images FROM px GROUP BY fine_label, i)
SELECT fine_label, max(images) AS images, list(mv ORDER BY i) AS mean_image FROM m GROUP BY fine_label
"""
)


def class_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean image of each fine class over valid training rows."""
    rows = valid_images(spark, data_dir, ["id", "split", "image", "fine_label"]).where(F.col("split") == "train")
    return images.class_mean_images(rows, "fine_label")


BRIGHTNESS_QUANTILES_PS = (0.01, 0.25, 0.5, 0.75, 0.99)


def brightness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate brightness quantiles per split, rank error well under 1%."""
    rows = validate.with_reason(_rows(spark, data_dir), _classes(spark, data_dir)).where(F.col("valid"))
    narrow = rows.select("id", "split", images.brightness().alias("b")).distinct()
    ps = list(BRIGHTNESS_QUANTILES_PS)
    q = narrow.groupBy("split").agg(F.percentile_approx("b", ps, 10000).alias("qs"))
    return q.select(
        "split",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("qs").alias("brightness"))).alias("z"),
    ).select("split", F.col("z.p").alias("p"), F.col("z.brightness").alias("brightness"))


def distinct_images_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pixel vectors per split (HyperLogLog++, ``rsd``
    relative standard deviation).  Copies of an id carry the same image, so no
    de-duplication by id is needed and nothing is shuffled but sketches."""
    rows = _rows(spark, data_dir).where(F.col("image").isNotNull())
    h = F.xxhash64(F.col("image"))
    return rows.groupBy("split").agg(F.approx_count_distinct(h, rsd).alias("distinct_images"))


SHAPE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM image_rows),
s AS (
  SELECT split, count(*) AS n,
         min(len(image))::INTEGER AS iw_min, max(len(image))::INTEGER AS iw_max,
         count(coarse_label) AS nc, count(fine_label) AS nf
  FROM r GROUP BY split
)
SELECT split, 'images' AS field, n AS rows, iw_min AS min_width, iw_max AS max_width FROM s
UNION ALL
SELECT split, 'coarseLabels', n, CASE WHEN nc > 0 THEN 20 END, CASE WHEN nc > 0 THEN 20 END FROM s
UNION ALL
SELECT split, 'fineLabels', n, CASE WHEN nf > 0 THEN 100 END, CASE WHEN nf > 0 THEN 100 END FROM s
"""


def shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and vector widths of images and both label sets per split."""
    rows = _rows(spark, data_dir).select(
        "id", "split", F.size("image").alias("w"), F.col("image").isNull().alias("null_image"), "coarse_label", "fine_label"
    )
    one = rows.distinct()
    w = F.when(~F.col("null_image"), F.col("w"))
    s = one.groupBy("split").agg(
        F.count("*").alias("n"),
        F.min(w).alias("iw_min"),
        F.max(w).alias("iw_max"),
        F.count("coarse_label").alias("nc"),
        F.count("fine_label").alias("nf"),
    )

    def lw(count: str, width: int) -> F.Column:
        return F.when(F.col(count) > 0, F.lit(width))

    images_ = s.select("split", F.lit("images").alias("field"), F.col("n").alias("rows"), F.col("iw_min").cast("int").alias("min_width"), F.col("iw_max").cast("int").alias("max_width"))
    coarse = s.select("split", F.lit("coarseLabels").alias("field"), F.col("n").alias("rows"), lw("nc", COARSE_CLASSES).alias("min_width"), lw("nc", COARSE_CLASSES).alias("max_width"))
    fine = s.select("split", F.lit("fineLabels").alias("field"), F.col("n").alias("rows"), lw("nf", FINE_CLASSES).alias("min_width"), lw("nf", FINE_CLASSES).alias("max_width"))
    return images_.unionByName(coarse).unionByName(fine)


SAMPLE_RECORDS_SQL = """
SELECT DISTINCT id, split, len(image)::INTEGER AS width, fine_label FROM image_rows ORDER BY id LIMIT 10
"""


def sample_records(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest ids: id, split, width, fine_label (a top-n by key)."""
    rows = _rows(spark, data_dir).select("id", "split", F.size("image").alias("_w"), F.col("image").isNull().alias("_null"), "fine_label")
    rows = rows.select("id", "split", F.when(~F.col("_null"), F.col("_w")).cast("int").alias("width"), "fine_label")
    return rows.distinct().orderBy("id").limit(n)


# --- projections ------------------------------------------------------------------

ONE_HOT_LABELS_SQL = """
SELECT DISTINCT id,
  [CASE WHEN k = coarse_label THEN 1.0 ELSE 0.0 END::DOUBLE FOR k IN range(20)] AS coarse,
  [CASE WHEN k = fine_label THEN 1.0 ELSE 0.0 END::DOUBLE FOR k IN range(100)] AS fine
FROM image_rows
WHERE coarse_label BETWEEN 0 AND 19 AND fine_label BETWEEN 0 AND 99
"""


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, coarse (20 doubles), fine (100 doubles) for ids with both labels in range."""
    rows = _rows(spark, data_dir).select("id", "coarse_label", "fine_label")
    ok = validate.label_in_range("coarse_label", COARSE_CLASSES) & validate.label_in_range("fine_label", FINE_CLASSES)
    return (
        rows.where(ok)
        .distinct()
        .select("id", V.one_hot("coarse_label", COARSE_CLASSES).alias("coarse"), V.one_hot("fine_label", FINE_CLASSES).alias("fine"))
    )


def one_hot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose labels cannot be encoded: id, coarse_label, fine_label, reason."""
    rows = _rows(spark, data_dir).select("id", "coarse_label", "fine_label").distinct()
    c, f = F.col("coarse_label"), F.col("fine_label")
    reason = (
        F.when(c.isNull(), "null_coarse")
        .when(~validate.label_in_range("coarse_label", COARSE_CLASSES), "coarse_range")
        .when(f.isNull(), "null_fine")
        .when(~validate.label_in_range("fine_label", FINE_CLASSES), "fine_range")
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


SCALE_PIXELS_SQL = (
    "WITH " + VALID_ROWS_SQL + "\nSELECT id, [(x::DOUBLE / 255)::FLOAT FOR x IN image] AS pixels FROM valid"
)


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, pixels: single-precision ``image / 255`` for valid rows."""
    rows = valid_images(spark, data_dir, ["id", "image"])
    return rows.select("id", V.scale_pixels("image").alias("pixels"))


RESHAPE_IMAGES_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + "\nSELECT id, [image[(i % 3) * 1024 + (i // 3) + 1] FOR i IN range(3072)] AS hwc FROM valid"
)


def reshape_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, hwc: valid images reordered from channel-planar to height-width-channel."""
    rows = valid_images(spark, data_dir, ["id", "image"])
    return rows.select("id", V.planar_to_hwc("image").alias("hwc"))


# --- duplicates ---------------------------------------------------------------------

DUPLICATE_IMAGES_SQL = """
WITH r AS (SELECT DISTINCT id, split, image FROM image_rows WHERE image IS NOT NULL),
g AS (SELECT image, min(id) AS group_id, count(*) AS group_size, list_sort(list(DISTINCT split)) AS splits
      FROM r GROUP BY image HAVING count(*) > 1)
SELECT r.id, r.split, g.group_id, g.group_size, g.splits FROM r JOIN g ON r.image IS NOT DISTINCT FROM g.image
"""


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose pixel vector equals another id's, with their group."""
    rows = _rows(spark, data_dir).select("id", "split", "image")
    return images.duplicate_groups(images.rows_sharing_images(rows))


TRAIN_TEST_LEAKAGE_SQL = """
WITH r AS (SELECT DISTINCT id, split, image, fine_label FROM image_rows WHERE image IS NOT NULL),
tr AS (SELECT image, list_sort(list(id)) AS train_ids, count(*) AS n, count(fine_label) AS nl,
              min(fine_label) AS lo, max(fine_label) AS hi
       FROM r WHERE split = 'train' GROUP BY image)
SELECT t.id AS test_id, tr.train_ids,
       coalesce(t.fine_label IS NOT NULL AND tr.nl = tr.n AND tr.lo = t.fine_label AND tr.hi = t.fine_label, false) AS same_label
FROM r t JOIN tr ON t.image IS NOT DISTINCT FROM tr.image WHERE t.split = 'test'
"""


def train_test_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ids whose exact pixels occur in the training split."""
    rows = _rows(spark, data_dir).select("id", "split", "image", "fine_label")
    return images.train_test_leakage(images.rows_sharing_images(rows, across_splits=True))


# --- batch schedule -----------------------------------------------------------------

def _train_batches(spark: SparkSession, data_dir: str, batch_size: int = 100) -> tuple[DataFrame, DataFrame]:
    train = valid_images(spark, data_dir, ["id", "split"]).where(F.col("split") == "train")
    return train, batching.assign_batches(train, batch_size)


ASSIGN_BATCHES_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
o AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM valid WHERE split = 'train')
SELECT id, ordinal, ordinal // 100 AS batch_id, (ordinal % 100)::INTEGER AS pos FROM o
"""
)


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """id, ordinal, batch_id, pos over valid training rows in id order."""
    return _train_batches(spark, data_dir, batch_size)[1]


REPEAT_EPOCHS_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
o AS (SELECT (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_id FROM valid WHERE split = 'train'),
b AS (SELECT batch_id, count(*) AS rows FROM o GROUP BY batch_id),
nb AS (SELECT count(*) AS nb FROM b)
SELECT e::INTEGER AS epoch, batch_id, e * nb + batch_id AS step, rows FROM b, nb, range(3) t(e)
"""
)


def repeat_epochs(spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 100) -> DataFrame:
    """epoch, batch_id, step, rows: the batch schedule repeated ``epochs`` times."""
    _, b = _train_batches(spark, data_dir, batch_size)
    return batching.repeat_epochs(batching.batch_sizes(b), epochs)


LIMIT_STEPS_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
o AS (SELECT (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_id FROM valid WHERE split = 'train'),
b AS (SELECT batch_id, count(*) AS rows FROM o GROUP BY batch_id),
nb AS (SELECT count(*) AS nb FROM b)
SELECT e * nb + batch_id AS step, e::INTEGER AS epoch, batch_id, rows FROM b, nb, range(5) t(e)
WHERE e * nb + batch_id < 250
"""
)


def limit_steps(
    spark: SparkSession, data_dir: str, epochs: int = 5, max_steps: int = 250, batch_size: int = 100
) -> DataFrame:
    """step, epoch, batch_id, rows for scheduled steps below the budget."""
    _, b = _train_batches(spark, data_dir, batch_size)
    sched = batching.limit_steps(batching.repeat_epochs(batching.batch_sizes(b), epochs), max_steps)
    return sched.select("step", "epoch", "batch_id", "rows")


SPLIT_EVAL_BATCHES_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
o AS (SELECT (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_id FROM valid WHERE split = 'train')
SELECT batch_id, CASE WHEN batch_id % 2 = 0 THEN 'train' ELSE 'eval' END AS role, count(*) AS rows
FROM o GROUP BY batch_id
"""
)


def split_eval_batches(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """batch_id, role, rows: batches alternate between training and evaluation."""
    _, b = _train_batches(spark, data_dir, batch_size)
    return batching.split_eval_batches(batching.batch_sizes(b))


PREVIEW_IMAGES_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
o AS (SELECT id, image, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM valid WHERE split = 'train')
SELECT ordinal // 100 AS batch_id, (ordinal % 100)::INTEGER AS pos, id, image FROM o WHERE ordinal % 100 < 10
"""
)


def preview_images(spark: SparkSession, data_dir: str, n: int = 10, batch_size: int = 100) -> DataFrame:
    """Up to ``n`` images of each training batch: batch_id, pos, id, image."""
    train, b = _train_batches(spark, data_dir, batch_size)
    copies = validate.valid_copies(_rows(spark, data_dir), _classes(spark, data_dir), ["id", "split", "image"])
    imgs = copies.where(F.col("split") == "train").select("id", "image")
    # Copies go after the join, so only chosen images are compared.
    return batching.preview(b, imgs, n).select("batch_id", "pos", "id", "image").distinct()


MAP_BATCHES_SQL = (
    "WITH "
    + VALID_ROWS_SQL
    + """,
o AS (SELECT id, image, (row_number() OVER (ORDER BY id) - 1) // 100 AS batch_id FROM valid WHERE split = 'train')
SELECT batch_id, count(*) AS rows, sum(list_sum(image))::DOUBLE / (count(*) * 3072) / 255 AS mean_pixel
FROM o GROUP BY batch_id
"""
)


def _mean_pixel_of_batch(pdf, _state):
    import numpy as np
    import pandas as pd

    stacked = np.stack(pdf["image"].to_numpy()).astype(np.int64)
    return pd.DataFrame(
        {
            "batch_id": [int(pdf["batch_id"].iloc[0])],
            "rows": [len(pdf)],
            "mean_pixel": [float(stacked.sum()) / stacked.size / 255.0],
        }
    )


def map_batches(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Run a per-batch function on the workers: batch_id, rows, mean_pixel."""
    from tessera.session import ship_package

    ship_package(spark)
    train, b = _train_batches(spark, data_dir, batch_size)
    imgs = valid_images(spark, data_dir, ["id", "split", "image"]).where(F.col("split") == "train").select("id", "image")
    return batching.map_batches(imgs, b, _mean_pixel_of_batch, "batch_id long, rows long, mean_pixel double")
