"""Written intermediate tables, so that a lost executor never repeats a long lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import new_work_dir, ship_package


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator works on, so that no other name can clash."""
    ship_package(docs.sparkSession)
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
