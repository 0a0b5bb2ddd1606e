"""Jobs over exported CSV data sets (the ``export_lines`` table).

A path ``exports/<r>/<split>/<field>/<file>`` belongs to root ``exports/<r>``.
Image lines hold pixel integers; label lines hold one-hot vectors of width 20
(``coarseLabels``) or 100 (``fineLabels``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as X
from tessera.functions import vectors as V
from tessera.model.labeler import ImageLabeler
from tessera.operators.ordering import ordinals
from tessera.operators.ordering import zip_by_position as pair_by_position
from tessera.schema import COARSE_CLASSES, FINE_CLASSES
from tessera.session import new_work_dir, table
from tessera.sources.text_exports import export_lines, with_field_ordinals

LABEL_WIDTH = {"coarseLabels": COARSE_CLASSES, "fineLabels": FINE_CLASSES}

# DuckDB: de-duplicated lines with root, split, field and file (a CTE named ``f``).
LINES_SQL = r"""
el AS (SELECT DISTINCT path, line_no, text FROM export_lines),
p AS (SELECT path, line_no, text, string_split(path, '/') AS parts FROM el),
f AS (SELECT path, line_no, text, array_to_string(parts[1:len(parts) - 3], '/') AS root,
             parts[len(parts) - 2] AS split, parts[len(parts) - 1] AS field, parts[len(parts)] AS file FROM p),
o AS (SELECT *, row_number() OVER (PARTITION BY root, split, field ORDER BY path, line_no) - 1 AS ordinal FROM f),
items AS (SELECT *, [regexp_replace(x, '^\s+|\s+$', '', 'g') FOR x IN string_split(text, ',')] AS it FROM o),
typed AS (SELECT *,
  CASE WHEN list_aggregate([regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL FOR x IN it], 'bool_and')
       THEN [TRY_CAST(x AS INTEGER) FOR x IN it] END AS ints,
  CASE WHEN list_aggregate([regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') FOR x IN it], 'bool_and')
       THEN [TRY_CAST(x AS DOUBLE) FOR x IN it] END AS nums
  FROM items)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_lines(table(spark, data_dir, "export_lines"))


def _label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).where(F.col("field").isin(*LABEL_WIDTH))


VERIFY_EXPORT_SQL = (
    "WITH "
    + LINES_SQL
    + """,
c AS (SELECT root, split, field, count(DISTINCT path) AS files, count(*) AS lines FROM f GROUP BY ALL)
SELECT c.root, c.split, c.field, c.files, c.lines, coalesce(i.lines, 0) AS image_lines,
       c.lines = coalesce(i.lines, 0) AS matches
FROM c LEFT JOIN c i ON i.root = c.root AND i.split = c.split AND i.field = 'images'
"""
)


def verify_counts(lines: DataFrame) -> DataFrame:
    """root, split, field, files, lines, image_lines, matches."""
    c = lines.groupBy("root", "split", "field").agg(
        F.countDistinct("path").alias("files"), F.count("*").alias("lines")
    )
    imgs = c.where(F.col("field") == "images").select("root", "split", F.col("lines").alias("image_lines"))
    return (
        c.join(imgs, ["root", "split"], "left")
        .withColumn("image_lines", F.coalesce("image_lines", F.lit(0)).cast("long"))
        .withColumn("matches", F.col("lines") == F.col("image_lines"))
        .select("root", "split", "field", "files", "lines", "image_lines", "matches")
    )


def verify_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every field of every split, against the image lines."""
    return verify_counts(_lines(spark, data_dir))


EXPORT_VERIFY_REPORT_SQL = (
    "WITH "
    + LINES_SQL
    + """,
w AS (SELECT o.*, x.label_field FROM o, (VALUES ('coarseLabels'), ('fineLabels')) x(label_field) WHERE field = 'images')
SELECT w.root, w.split, w.label_field AS field, w.ordinal, w.path, w.line_no
FROM w LEFT JOIN o l ON l.root = w.root AND l.split = w.split AND l.field = w.label_field AND l.ordinal = w.ordinal
WHERE l.path IS NULL
"""
)


def export_verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported image line without a coarse or fine label line at its position.

    Positions have no gaps, so a label is missing exactly where the image's position
    is not below the number of label lines; no label line has to be looked up."""
    lines = _lines(spark, data_dir).select("root", "split", "field", "path", "line_no")
    labels = lines.groupBy("root", "split", "field").agg(F.count("*").alias("labels"))
    images = ordinals(lines.where("field = 'images'"), ["root", "split"], ["path", "line_no"])
    wanted = images.withColumn("field", F.explode(F.array(*map(F.lit, LABEL_WIDTH))))
    found = wanted.join(labels, ["root", "split", "field"], "left")
    return found.where(F.col("ordinal") >= F.coalesce("labels", F.lit(0))).select("root", "split", "field", "ordinal", "path", "line_no")


ZIP_BY_POSITION_SQL = (
    "WITH "
    + LINES_SQL
    + """,
t AS (SELECT root, split, field, count(*) AS n FROM o GROUP BY ALL),
ok AS (SELECT a.root, a.split FROM t a JOIN t b ON a.root = b.root AND a.split = b.split
       WHERE a.field = 'images' AND b.field = 'fineLabels' AND a.n = b.n)
SELECT i.root, i.split, i.ordinal, i.text AS image_text, l.text AS label_text
FROM o i JOIN o l ON i.root = l.root AND i.split = l.split AND i.ordinal = l.ordinal
JOIN ok ON ok.root = i.root AND ok.split = i.split
WHERE i.field = 'images' AND l.field = 'fineLabels'
"""
)


def _field(lines: DataFrame, field: str, text_as: str) -> DataFrame:
    return lines.where(F.col("field") == field).select(
        "root", "split", "ordinal", F.col("path").alias(f"{text_as}_path"), F.col("line_no").alias(f"{text_as}_line"),
        F.col("text").alias(f"{text_as}_text"),
    )


def paired_lines(lines: DataFrame, label_field: str = "fineLabels") -> tuple[DataFrame, DataFrame]:
    """Image line i paired with label line i per root and split; returns
    ``(pairs, mismatched totals)``."""
    o = with_field_ordinals(lines.where(F.col("field").isin("images", label_field)))
    return pair_by_position(_field(o, "images", "image"), _field(o, label_field, "label"), ["root", "split"])


def zip_by_position(spark: SparkSession, data_dir: str, label_field: str = "fineLabels") -> DataFrame:
    """root, split, ordinal, image_text, label_text: raw texts paired by position."""
    pairs, _ = paired_lines(_lines(spark, data_dir), label_field)
    return pairs.select("root", "split", "ordinal", "image_text", "label_text")


def unequal_totals(spark: SparkSession, data_dir: str, label_field: str = "fineLabels") -> DataFrame:
    """Roots and splits whose image and label directories differ in line count."""
    _, bad = paired_lines(_lines(spark, data_dir), label_field)
    return bad.withColumnRenamed("left_rows", "image_lines").withColumnRenamed("right_rows", "label_lines")


LOAD_CSV_EXAMPLES_SQL = (
    "WITH "
    + LINES_SQL
    + """,
t AS (SELECT root, split, field, count(*) AS n FROM o GROUP BY ALL),
ok AS (SELECT a.root, a.split FROM t a JOIN t b ON a.root = b.root AND a.split = b.split
       WHERE a.field = 'images' AND b.field = 'fineLabels' AND a.n = b.n)
SELECT i.root, i.split, i.ordinal, i.ints AS image, l.nums AS label
FROM typed i JOIN typed l ON i.root = l.root AND i.split = l.split AND i.ordinal = l.ordinal
JOIN ok ON ok.root = i.root AND ok.split = i.split
WHERE i.field = 'images' AND l.field = 'fineLabels' AND i.ints IS NOT NULL AND l.nums IS NOT NULL
"""
)


def load_csv_pairs(lines: DataFrame, label_field: str = "fineLabels") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Strictly parsed (image, label) pairs: returns ``(examples, quarantine,
    mismatched totals)``.  Quarantine lists each invalid line with path, line
    number and reason; an invalid pair keeps its ordinal but gives no example."""
    pairs, bad = paired_lines(lines, label_field)
    parsed = pairs.select(
        "*", X.parse_int_items("image_text").alias("image"), X.parse_number_items("label_text").alias("label")
    )
    examples = parsed.where(F.col("image").isNotNull() & F.col("label").isNotNull()).select(
        "root", "split", "ordinal", "image", "label"
    )
    q_img = parsed.where(F.col("image").isNull()).select(
        F.col("image_path").alias("path"), F.col("image_line").alias("line_no"), F.lit("image_parse").alias("reason")
    )
    q_lab = parsed.where(F.col("label").isNull()).select(
        F.col("label_path").alias("path"), F.col("label_line").alias("line_no"), F.lit("label_parse").alias("reason")
    )
    return examples, q_img.unionByName(q_lab), bad


def load_csv_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """root, split, ordinal, image, label: the training loader for CSV exports."""
    return load_csv_pairs(_lines(spark, data_dir))[0]


INGEST_CSV_EXPORT_SQL = (
    "WITH "
    + LINES_SQL
    + """,
t AS (SELECT root, split, field, count(*) AS n FROM o GROUP BY ALL),
ok AS (SELECT a.root, a.split FROM t a JOIN t b ON a.root = b.root AND a.split = b.split
       JOIN t c ON a.root = c.root AND a.split = c.split
       WHERE a.field = 'images' AND b.field = 'coarseLabels' AND c.field = 'fineLabels' AND a.n = b.n AND a.n = c.n),
oh AS (SELECT *, list_position(nums, 1.0) - 1 AS cls FROM typed
       WHERE nums IS NOT NULL AND list_aggregate([x = 0 OR x = 1 FOR x IN nums], 'bool_and')
         AND len(list_filter(nums, lambda x: x = 1)) = 1)
SELECT i.root, i.split, i.ordinal, i.ints AS image, c.cls::INTEGER AS coarse_label, f2.cls::INTEGER AS fine_label
FROM typed i JOIN ok ON ok.root = i.root AND ok.split = i.split
JOIN oh c ON c.root = i.root AND c.split = i.split AND c.ordinal = i.ordinal AND c.field = 'coarseLabels' AND len(c.nums) = 20
JOIN oh f2 ON f2.root = i.root AND f2.split = i.split AND f2.ordinal = i.ordinal AND f2.field = 'fineLabels' AND len(f2.nums) = 100
WHERE i.field = 'images' AND i.ints IS NOT NULL
"""
)


def one_hot_problem(values: F.Column, width: int) -> F.Column:
    """First of ``parse``, ``width``, ``soft``, ``no_one``, ``many_ones`` that a
    parsed label vector breaks (null for an exact one-hot vector)."""
    ones = F.size(F.filter(values, lambda x: x == 1))
    return (
        F.when(values.isNull(), F.lit("parse"))
        .when(F.size(values) != width, F.lit("width"))
        .when(F.exists(values, lambda x: (x != 0) & (x != 1)), F.lit("soft"))
        .when(ones == 0, F.lit("no_one"))
        .when(ones > 1, F.lit("many_ones"))
    )


def ingest_examples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed images with both class ids; returns ``(rows, quarantine)``.

    A root and split gives rows only when its three field directories hold the
    same number of lines; otherwise the quarantine names the directory.
    """
    o = with_field_ordinals(lines)
    tot = o.groupBy("root", "split").pivot("field", ["images", "coarseLabels", "fineLabels"]).agg(F.count("ordinal"))
    tot = tot.fillna(0, ["images", "coarseLabels", "fineLabels"])
    equal = (F.col("images") == F.col("coarseLabels")) & (F.col("images") == F.col("fineLabels"))
    good_dirs = tot.where(equal).select("root", "split")
    bad_dirs = tot.where(~equal).select(
        "root", "split", F.lit(None).cast("long").alias("ordinal"), F.lit("unequal_totals").alias("reason")
    )
    o = o.join(good_dirs, ["root", "split"], "left_semi")
    img = o.where(F.col("field") == "images").select("root", "split", "ordinal", X.parse_int_items("text").alias("image"))

    def label(field: str, name: str) -> DataFrame:
        vals = X.parse_number_items("text")
        return o.where(F.col("field") == field).select(
            "root", "split", "ordinal",
            one_hot_problem(vals, LABEL_WIDTH[field]).alias(f"{name}_problem"),
            V.argmax(vals).alias(name),
        )

    j = img.join(label("coarseLabels", "coarse_label"), ["root", "split", "ordinal"], "full").join(
        label("fineLabels", "fine_label"), ["root", "split", "ordinal"], "full"
    )
    reason = (
        F.when(F.col("image").isNull(), F.lit("image_parse"))
        .when(F.col("coarse_label_problem").isNotNull(), F.concat(F.lit("coarse_"), F.col("coarse_label_problem")))
        .when(F.col("fine_label_problem").isNotNull(), F.concat(F.lit("fine_"), F.col("fine_label_problem")))
    )
    j = j.withColumn("reason", reason)
    rows = j.where(F.col("reason").isNull()).select("root", "split", "ordinal", "image", "coarse_label", "fine_label")
    rejected = j.where(F.col("reason").isNotNull()).select("root", "split", "ordinal", "reason")
    return rows, rejected.unionByName(bad_dirs)


def ingest_csv_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Convert exported CSV data sets into one typed Parquet table partitioned by
    split, with a quarantine table; returns the written rows."""
    out = output or new_work_dir(spark, "ingest-csv")
    rows, rejected = ingest_examples(_lines(spark, data_dir))
    rows.write.partitionBy("split").parquet(f"{out}/images")
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/images").select("root", "split", "ordinal", "image", "coarse_label", "fine_label")


ONEHOT_LABEL_CHECK_SQL = (
    "WITH "
    + LINES_SQL
    + """,
c AS (SELECT path, line_no, field, nums, CASE WHEN field = 'coarseLabels' THEN 20 ELSE 100 END AS w FROM typed
      WHERE field IN ('coarseLabels', 'fineLabels')),
d AS (SELECT path, line_no, CASE WHEN nums IS NOT NULL THEN len(nums) END::INTEGER AS width,
             CASE WHEN nums IS NOT NULL THEN len(list_filter(nums, lambda x: x = 1)) END::INTEGER AS ones,
             CASE WHEN nums IS NULL THEN 'parse'
                  WHEN len(nums) <> w THEN 'width'
                  WHEN NOT list_aggregate([x = 0 OR x = 1 FOR x IN nums], 'bool_and') THEN 'soft'
                  WHEN len(list_filter(nums, lambda x: x = 1)) = 0 THEN 'no_one'
                  WHEN len(list_filter(nums, lambda x: x = 1)) > 1 THEN 'many_ones' END AS problem
      FROM c)
SELECT * FROM d WHERE problem IS NOT NULL
"""
)


def onehot_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label lines that are not exact one-hot vectors of their field's width."""
    lines = _label_lines(spark, data_dir)
    vals = X.parse_number_items("text")
    width = F.when(F.col("field") == "coarseLabels", COARSE_CLASSES).otherwise(FINE_CLASSES)
    ones = F.size(F.filter(vals, lambda x: x == 1))
    problem = (
        F.when(vals.isNull(), F.lit("parse"))
        .when(F.size(vals) != width, F.lit("width"))
        .when(F.exists(vals, lambda x: (x != 0) & (x != 1)), F.lit("soft"))
        .when(ones == 0, F.lit("no_one"))
        .when(ones > 1, F.lit("many_ones"))
    )
    return lines.select(
        "path",
        "line_no",
        F.when(vals.isNotNull(), F.size(vals)).cast("int").alias("width"),
        F.when(vals.isNotNull(), ones).cast("int").alias("ones"),
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


ARGMAX_CLASS_SQL = (
    "WITH "
    + LINES_SQL
    + """
SELECT path, line_no, (list_position(nums, list_max(nums)) - 1)::INTEGER AS class FROM typed
WHERE field IN ('coarseLabels', 'fineLabels') AND text <> '' AND nums IS NOT NULL
"""
)


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, line_no, class: first largest index of each parsable label line."""
    lines = _label_lines(spark, data_dir).where(F.col("text") != "")
    vals = X.parse_number_items("text")
    return lines.select("path", "line_no", V.argmax(vals).alias("class")).where(F.col("class").isNotNull())


CAST_LABELS_SQL = (
    "WITH "
    + LINES_SQL
    + """
SELECT path, line_no, [trunc(x)::SMALLINT FOR x IN nums] AS label FROM typed
WHERE field IN ('coarseLabels', 'fineLabels') AND nums IS NOT NULL
  AND list_aggregate([trunc(x) >= 0 AND trunc(x) <= 255 FOR x IN nums], 'bool_and')
"""
)


def _cast_small(vals: F.Column) -> F.Column:
    ok = F.forall(vals, lambda x: (x > -1) & (x < 256))
    return F.when(vals.isNotNull() & ok, F.transform(vals, lambda x: x.cast("smallint")))


def cast_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, line_no, label: label values truncated toward zero to small integers."""
    lines = _label_lines(spark, data_dir)
    label = _cast_small(X.parse_number_items("text"))
    return lines.select("path", "line_no", label.alias("label")).where(F.col("label").isNotNull())


def cast_label_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label lines that do not parse or fall outside 0-255: path, line_no."""
    lines = _label_lines(spark, data_dir)
    label = _cast_small(X.parse_number_items("text"))
    return lines.select("path", "line_no", label.alias("label")).where(F.col("label").isNull()).drop("label")


READ_VECTOR_CSV_SQL = (
    "WITH "
    + LINES_SQL
    + """
SELECT path, line_no, CASE WHEN text = '' THEN []::DOUBLE[] ELSE nums END AS vector FROM typed
WHERE text = '' OR nums IS NOT NULL
"""
)


def read_vector_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, line_no, vector: every line leniently parsed to doubles."""
    lines = _lines(spark, data_dir)
    return lines.select("path", "line_no", X.parse_vector_lenient("text").alias("vector")).where(
        F.col("vector").isNotNull()
    )


def vector_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return lines.where(X.parse_vector_lenient("text").isNull()).select("path", "line_no", F.lit("parse").alias("reason"))


READ_TYPED_CSV_SQL = (
    "WITH "
    + LINES_SQL
    + """
SELECT path, line_no, field,
       CASE WHEN field = 'images' THEN ints END AS pixels,
       CASE WHEN field <> 'images' THEN nums END AS values
FROM typed
WHERE (field = 'images' AND ints IS NOT NULL) OR (field IN ('coarseLabels', 'fineLabels') AND nums IS NOT NULL)
"""
)


def typed_lines(lines: DataFrame) -> DataFrame:
    """path, line_no, field, pixels, values, reason (null when the line parses)."""
    is_img = F.col("field") == "images"
    is_lab = F.col("field").isin(*LABEL_WIDTH)
    pixels = F.when(is_img, X.parse_int_items("text"))
    values = F.when(is_lab, X.parse_number_items("text"))
    reason = (
        F.when(~(is_img | is_lab), F.lit("unknown_field"))
        .when(is_img & pixels.isNull(), F.lit("not_integers"))
        .when(is_lab & values.isNull(), F.lit("not_numbers"))
    )
    return lines.select("path", "line_no", "field", pixels.alias("pixels"), values.alias("values"), reason.alias("reason"))


def read_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse: integer pixels from image lines, doubles from label lines."""
    t = typed_lines(_lines(spark, data_dir))
    return t.where(F.col("reason").isNull()).drop("reason")


def typed_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    t = typed_lines(_lines(spark, data_dir))
    return t.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def name_exported_images(export: DataFrame, labeler: ImageLabeler) -> DataFrame:
    """root, split, ordinal, prediction, fine_name, coarse_name of every exported image line.

    A line that is not a whole image keeps its row, with the last three null."""
    lines = with_field_ordinals(export_lines(export).where("field = 'images'"))
    images = lines.select("root", "split", "ordinal", X.parse_int_items("text").alias("image"))
    return labeler.transform(images).select("root", "split", "ordinal", "prediction", "fine_name", "coarse_name")
