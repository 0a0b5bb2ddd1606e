"""From crawled documents to token ids, stage by stage.

Each stage takes all documents that the one before kept.  Stages are written as
Parquet in between, so a failed run resumes from whole tables and a stage's
result can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, near_duplicates, personal_data, pieces, quality
from tessera.llm.staging import staged
from tessera.session import ship_package, table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Documents whose id is in ``chosen``; null ids match each other."""
    ids = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_chosen"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return _only(docs, quality.judge_quality(docs).where("kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by shingles of five words."""
    return _only(docs, near_duplicates.near_duplicates(docs).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    found = decontaminate.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return _only(docs, found.where(F.size("hit_words") == 0))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    ship_package(spark)
    field = personal_data.learned_field(docs)
    clean = docs.withColumn("text", personal_data.redact(F.col("text"), field))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding."""
    return pieces.to_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
