import re

import pytest

from tessera.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    have, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        m = min(10, len(w))
        windows = {tuple(w[i : i + m]) for i in range(len(w) - m + 1)} if w else set()
        for i in range(len(have) - m + 1):
            if tuple(have[i : i + m]) in windows:
                hit |= set(range(i, i + m))
                found.add(item)
    return len(have), sorted(hit), found


@pytest.mark.parametrize("block_bytes", [D.BLOCK_BYTES, 4000])
def test_matches_brute_force(spark, some_docs, odd_docs, sf0001, block_bytes):
    bench = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    # Made-up passages: short, wordless, null, repeated, and one of a single word.
    extra = spark.createDataFrame([(900, "ONE, two!"), (901, "..."), (902, None), (903, "a b c a"), (904, "smile"), (904, "smile"), (905, "One Two")], bench.schema)
    bench = bench.unionByName(extra)
    items = [(r.item_id, r.text) for r in bench.collect()]
    docs = some_docs.select("doc_id", "text").unionByName(odd_docs.selectExpr("doc_id + 100000 AS doc_id", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = D.find_passages(docs, bench, block_bytes=block_bytes).collect()
    assert len(got) == len(texts) and any(len(r.hit_words) > 9 for r in got)
    for r in got:
        assert (r.n_words, r.hit_words, set(r["items"])) == brute(texts[r.doc_id], items), r.doc_id


def test_empty_tables(odd_docs, spark, sf0001):
    bench = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    assert D.find_passages(odd_docs.limit(0), bench).count() == 0
    assert all(r.hit_words == [] for r in D.find_passages(odd_docs, bench.limit(0)).collect())
