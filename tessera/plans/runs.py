"""Submitted runs: checking them before a cluster starts, and carrying out those that score images.

A run names folders of images and labels (``csv``), or one of record files (``tfr``).
What it reads is its feed.  Runs with the same folders share a feed, which is read,
paired and parsed once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as X
from tessera.functions import vectors as V
from tessera.model import scoring
from tessera.model.store import has_model
from tessera.operators.ordering import ordinals
from tessera.plans.records import load_examples
from tessera.schema import FINE_CLASSES, PIXELS
from tessera.session import new_work_dir, ship_package, table, written_once
from tessera.sources.text_exports import distinct_lines


def folder_of(path: str) -> Column:
    """The folder that holds a file directly."""
    return F.regexp_replace(path, "/[^/]*$", "")


def submitted(runs: DataFrame) -> DataFrame:
    """Each run once, with ``feed`` (null for formats without one) and whether it trains."""
    feed = F.when(F.col("format") == "csv", F.to_json(F.array("format", "images", "labels"))).when(F.col("format") == "tfr", F.to_json(F.array("format", "images")))
    return runs.distinct().withColumns({"feed": feed, "trains": F.col("mode") == "train"})


def _csv_feeds(runs: DataFrame, export_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(examples, feeds with their line totals) of ``csv`` runs; unreadable sides of an example are null."""
    feeds = runs.where("format = 'csv'").select("feed", "images", "labels").distinct()
    wanted = feeds.select(F.explode(F.array("images", "labels")).alias("folder")).where("folder IS NOT NULL").distinct()
    lines = distinct_lines(export_lines).withColumn("folder", folder_of("path")).join(wanted, "folder", "left_semi")
    totals = lines.groupBy("folder").agg(F.count("*").alias("lines"))
    feeds = feeds.join(totals.toDF("images", "image_lines"), "images", "left").join(totals.toDF("labels", "label_lines"), "labels", "left")
    places = ordinals(lines.select("folder", "path", "line_no"), ["folder"], ["path", "line_no"])
    placed = lines.join(places, ["folder", "path", "line_no"]).select("folder", "ordinal", "text")
    whole = feeds.where("image_lines = label_lines").select("feed", "images", "labels")
    images = whole.join(placed.toDF("images", "ordinal", "pixels"), "images")
    pairs = images.join(placed.toDF("labels", "ordinal", "classes"), ["labels", "ordinal"])
    return pairs.select("feed", F.col("images").alias("source"), "ordinal", X.parse_int_items("pixels").alias("image"), X.parse_number_items("classes").alias("label")), feeds


def _record_feeds(runs: DataFrame, record_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(examples, feeds with their file counts) of ``tfr`` runs."""
    feeds = runs.where("format = 'tfr'").select("feed", F.col("images").alias("folder")).distinct()
    files = record_files.select("path", "content").withColumn("folder", folder_of("path")).join(feeds, "folder")
    good, bad = load_examples(files.select("path", "content"))
    examples = good.withColumn("folder", folder_of("path")).join(feeds, "folder").select(
        "feed", F.col("path").alias("source"), "ordinal", F.col("image").cast("array<int>").alias("image"), F.col("label").cast("array<double>").alias("label"))
    faults = bad.select("path").distinct().withColumn("folder", folder_of("path")).groupBy("folder").agg(F.count("*").alias("bad_files"))
    counts = files.select("feed", "folder").groupBy("feed", "folder").agg(F.count("*").alias("files")).join(faults, "folder", "left")
    return examples, counts.select("feed", "files", F.coalesce("bad_files", F.lit(0)).alias("bad_files"))


def check_runs(runs: DataFrame, export_lines: DataFrame, record_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each run will find, and the examples of all feeds, written down once.

    The first result adds to every run: problem (null when it can start), examples,
    rejected and planned_steps.  The second has feed, source, ordinal, image and label.
    """
    ship_package(runs.sparkSession)
    runs = submitted(runs)
    csv, csv_feeds = _csv_feeds(runs, export_lines)
    records, record_feeds = _record_feeds(runs, record_files)
    examples = written_once(csv.unionByName(records), "run-examples")
    readable = F.col("image").isNotNull() & F.col("label").isNotNull()
    counts = examples.groupBy("feed").agg(F.count_if(readable).alias("readable"), F.count_if(~readable).alias("unreadable"))
    found = runs.join(csv_feeds.select("feed", "image_lines", "label_lines"), "feed", "left").join(record_feeds, "feed", "left").join(counts, "feed", "left")
    problem = (
        F.when(F.least("batch_size", "epochs", "steps") < 1, "options")
        .when(F.coalesce("image_lines", "files").isNull(), "no_images")
        .when((F.col("format") == "csv") & F.col("label_lines").isNull(), "no_labels")
        .when(F.col("image_lines") != F.col("label_lines"), "totals")
    )
    found = found.withColumn("problem", problem)
    can = F.col("problem").isNull()
    n = F.coalesce("readable", F.lit(0))
    batches = F.ceil(n / F.col("batch_size"))
    steps = F.when(F.col("trains"), F.least(batches * F.col("epochs"), F.col("steps").cast("long"))).otherwise(batches)
    checked = found.select(
        *runs.columns, "problem", F.when(can, n).alias("examples"),
        F.when(can, F.coalesce("bad_files", "unreadable", F.lit(0))).alias("rejected"), F.when(can, steps).alias("planned_steps"))
    return checked, examples


def preflight_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, trains, problem, examples, rejected, planned_steps of every submitted run."""
    checked, _ = check_runs(*(table(spark, data_dir, t) for t in ("runs", "export_lines", "record_files")))
    return checked.select("run_id", "trains", "problem", "examples", "rejected", "planned_steps")


def scorable() -> Column:
    """Whether an example has a whole image and a label value for every class."""
    pixels, values = F.col("image"), F.col("label")
    whole = (F.size(pixels) == PIXELS) & F.forall(pixels, lambda x: x.between(0, 255))
    return F.coalesce(whole & (F.size(values) == FINE_CLASSES) & F.forall(values, lambda x: x.between(0, 255)), F.lit(False))


def run_inference(runs: DataFrame, export_lines: DataFrame, record_files: DataFrame, models: str, output: str) -> DataFrame:
    """Score the examples of every run that does not train, with the model it names.

    Returns run_id, source, ordinal, label, prediction, correct.  Model paths are
    looked up below ``models``.  Each run adds its prediction lines below
    ``<output>/<its output path>/run_id=<run>``, so runs that share a path keep each
    other's files.  ``<output>/not_started`` lists runs with a problem (``no_model``
    among them) and ``<output>/unscored`` the examples that no run could use.
    """
    spark = runs.sparkSession
    checked, examples = check_runs(runs, export_lines, record_files)
    # Submissions are few, and their models and folders decide which jobs there are.
    wanted = checked.where("NOT trains").select("run_id", "feed", "model", "output", "problem").collect()
    missing = {m for m in {r.model for r in wanted if r.problem is None} if not has_model(spark, f"{models}/{m}")}
    rows = [(r.run_id, r.feed, r.model, r.output, r.problem or ("no_model" if r.model in missing else None)) for r in wanted]
    submitted_ = spark.createDataFrame(rows, "run_id string, feed string, model string, output string, problem string")
    submitted_.where("problem IS NOT NULL").select("run_id", "problem").write.mode("append").parquet(f"{output}/not_started")
    ready = submitted_.where("problem IS NULL").drop("problem")
    used = examples.join(ready.select("feed").distinct(), "feed", "left_semi").withColumn("usable", scorable())
    used.where("NOT usable").select("source", "ordinal").write.mode("append").parquet(f"{output}/unscored")
    work = new_work_dir(spark, "inference")
    feeds: dict[str, set[str]] = {}
    for _, feed, model, _, problem in rows:
        if problem is None:
            feeds.setdefault(model, set()).add(feed)
    schema = "feed string, source string, ordinal long, label int, prediction int, model string"
    for k, (model, names) in enumerate(sorted(feeds.items())):
        mine = used.where(F.col("feed").isin(*names) & F.col("usable")).select(
            F.xxhash64("source", "ordinal").alias("id"), "feed", "source", "ordinal", "image",
            V.argmax(F.transform("label", lambda x: x.cast("int"))).alias("label"))
        scored = scoring.score(spark, f"{models}/{model}", mine, ["feed", "source", "ordinal", "label"])
        scored.select("feed", "source", "ordinal", "label", "prediction", F.lit(model).alias("model")).write.parquet(f"{work}/scored/{k}")
    if not feeds:
        return spark.createDataFrame([], "run_id string, source string, ordinal long, label int, prediction int, correct boolean")
    scored = spark.read.schema(schema).parquet(*(f"{work}/scored/{k}" for k in range(len(feeds))))
    results = written_once(scored.join(ready, ["feed", "model"]), "inference-results")
    for path in sorted({r[3] for r in rows if r[4] is None}):
        line = X.prediction_line(F.current_timestamp(), F.col("label"), F.col("prediction"))
        results.where(F.col("output") == path).select("run_id", line.alias("value")).write.mode("append").partitionBy("run_id").text(f"{output}/{path}")
    return results.select("run_id", "source", "ordinal", "label", "prediction", (F.col("label") == F.col("prediction")).alias("correct"))
