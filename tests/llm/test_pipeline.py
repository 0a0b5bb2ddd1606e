import corpus_pipeline
from tessera.llm import decontaminate, personal_data


def test_stages_pass_on_what_they_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns
        assert 0.5 * left < docs.count() <= left, name
        left = docs.count()
    assert all(personal_data.pattern_spans(r.text) == [] for r in docs.collect())
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    assert decontaminate.find_passages(docs, benchmark).where("size(hit_words) > 0").isEmpty()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert last.where("restored").count() == left


def test_odd_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    long = "word%d " * 60 % tuple(range(60))
    # Made-up rows with nulls and repeated ids, and a column named like a result.
    rows = [(1, None, None, None, None, True), (None, long, None, "s", 1, None), (2, long + "x", "en", "s", 1, False), (2, long + "x", "en", "s", 1, False), (3, "", "en", "s", 0, True)]
    odd = spark.createDataFrame(rows, docs.schema.simpleString()[7:-1].replace(":", " ") + ", kept boolean")
    for frame in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            frame = stage(spark, frame, sf0001)
        frame.collect()
