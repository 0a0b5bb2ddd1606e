import pytest

from tessera.plans import exports as E
from tests.oracle import assert_same

CASES = [
    (E.verify_export, E.VERIFY_EXPORT_SQL),
    (E.zip_by_position, E.ZIP_BY_POSITION_SQL),
    (E.load_csv_examples, E.LOAD_CSV_EXAMPLES_SQL),
    (E.ingest_csv_export, E.INGEST_CSV_EXPORT_SQL),
    (E.onehot_label_check, E.ONEHOT_LABEL_CHECK_SQL),
    (E.argmax_class, E.ARGMAX_CLASS_SQL),
    (E.cast_labels, E.CAST_LABELS_SQL),
    (E.read_vector_csv, E.READ_VECTOR_CSV_SQL),
    (E.read_typed_csv, E.READ_TYPED_CSV_SQL),
    (E.export_verify_report, E.EXPORT_VERIFY_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    data = request.getfixturevalue(which)
    assert_same(fn(spark, data), data, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, text string")


def test_pairing_ignores_file_cuts(spark):
    # Made-up export: images cut into 3 files, labels into 2, same 6 lines.
    imgs = [("exports/x/train/images/part-00000", 0, "0"), ("exports/x/train/images/part-00000", 1, "1"),
            ("exports/x/train/images/part-00001", 0, "2"), ("exports/x/train/images/part-00002", 0, "3"),
            ("exports/x/train/images/part-00002", 1, "4"), ("exports/x/train/images/part-00002", 2, "5")]
    labs = [("exports/x/train/fineLabels/part-00000", i, f"L{i}") for i in range(4)] + [
        ("exports/x/train/fineLabels/part-00001", i, f"L{i + 4}") for i in range(2)]
    from tessera.sources.text_exports import export_lines

    pairs, bad = E.paired_lines(export_lines(_lines(spark, imgs + labs)))
    got = sorted((r["ordinal"], r["image_text"], r["label_text"]) for r in pairs.collect())
    assert got == [(i, str(i), f"L{i}") for i in range(6)]
    assert bad.count() == 0


def test_unequal_totals_give_no_pairs(spark):
    # Made-up export whose label directory is one line short.
    rows = [("exports/y/test/images/part-00000", i, str(i)) for i in range(3)] + [
        ("exports/y/test/fineLabels/part-00000", i, "1.0") for i in range(2)]
    from tessera.sources.text_exports import export_lines

    pairs, bad = E.paired_lines(export_lines(_lines(spark, rows)))
    assert pairs.count() == 0
    assert [(r["root"], r["split"], r["left_rows"], r["right_rows"]) for r in bad.collect()] == [("exports/y", "test", 3, 2)]


def test_strict_and_lenient_parsing(spark):
    from pyspark.sql import functions as F

    from tessera.functions import text as X

    # Made-up CSV lines covering the edge cases of the two parsers.
    texts = ["1,2,3", "", "1,2,", "1.0,2", " 4 , 5\r", "9999999999", "0.5,1e-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(X.parse_int_items("t").alias("i"), X.parse_vector_lenient("t").alias("v")).collect()
    ints = [r["i"] for r in got]
    vecs = [r["v"] for r in got]
    assert ints == [[1, 2, 3], None, None, None, [4, 5], None, None]
    assert vecs == [[1.0, 2.0, 3.0], [], None, [1.0, 2.0], [4.0, 5.0], [9999999999.0], [0.5, 0.001]]
    assert df.select(F.lit(1)).count() == len(texts)


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    from tessera.sources.text_exports import read_lines

    # Made-up text files: each line holds its own file and line number.
    for f in range(3):
        with open(tmp_path / f"part-{f:05d}", "w") as out:
            for i in range(4000 + f):
                out.write(f"{f},{i}," + "x" * 90 + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3 * 4000 + 3
    for r in rows:
        f, i, _ = r["text"].split(",")
        assert r["path"].endswith(f"part-{int(f):05d}") and r["line_no"] == int(i)
