import pytest

#: Texts made up for these tests: null, empty, blank, repeated, non-ASCII and long ones.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One two", "One two", "é ü ñ 日本語   x", "a b c a b c a b c\na b c\na b c",
    "no\nno\n\nno\n #| $ %", "\x00 \x1c odd\x0bbytes\x7f", "🙂 smile 🙂 " * 40, "word " * 30000, "x" * 70000, "ends with space ",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null in another column and columns named like the operators' own results."""
    rows = [(i, t, None if i % 3 else "s", i, True, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, kept boolean, shard string").repartition(3)


@pytest.fixture(scope="session")
def some_docs(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
