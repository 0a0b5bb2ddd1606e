import random
import re

import numpy as np
import pytest

from tessera.llm import near_duplicates as N
from tessera.llm.components import components, local_components


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(texts, width):
    sets = {k: shingles(t, width) for k, t in texts.items()}
    holders, root = {}, {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    for k, s in sets.items():
        shared = {}
        for x in s:
            for other in holders[x]:
                shared[other] = shared.get(other, 0) + 1
        for other, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[other]) - n):
                a, b = sorted((find(k), find(other)))
                root[b] = a
    return {k: (len(sets[k]), find(k)) for k in texts}


def check(docs, width, **sizes):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in N.near_duplicates(docs, width, **sizes).collect()}
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == brute(texts, width)
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())
    return got


def test_matches_all_pairs(spark, odd_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    got = check(docs.unionByName(odd_docs.selectExpr("doc_id + 100000 AS doc_id", "text")), 2)
    assert sum(not r.kept for r in got.values()) > 20


def test_large_cluster_in_blocks(spark):
    # Made-up near copies: the more words differ, the fewer others are linked.
    rng = random.Random(4)
    base = [f"w{k}" for k in range(150)]
    rows = [(k, " ".join(w if rng.random() > rate else f"x{rng.randrange(10**6)}" for w in base)) for k, rate in enumerate(rng.uniform(0, 0.12) for _ in range(300))]
    got = check(spark.createDataFrame(rows, "doc_id long, text string"), 2, block=40, pivots=5)
    assert sum(r.kept for r in got.values()) > 3


def test_odd_ids(spark, odd_docs):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "e f g h"), (None, "a b c d"), (7, "E F g h"), (9, "A b c d")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in N.near_duplicates(docs, 2).collect())
    assert got == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False), (9, 5, False)]
    assert N.near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 50, 400])
def test_components_on_random_links(spark, n):
    rng = np.random.default_rng(n)
    a, b = rng.integers(0, 300, n), rng.integers(0, 300, n)
    if n == 50:
        a, b = np.arange(299), np.arange(1, 300)  # one long path
    want = local_components(300, a, b)
    got = {r.node: r.component for r in components(spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a long, b long")).collect()}
    assert got == {k: want[k] for k in {*a[a != b].tolist(), *b[a != b].tolist()}}
