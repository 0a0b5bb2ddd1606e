import re
from collections import Counter

import numpy as np

from tessera.llm import quality as Q


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = Q.judge_quality(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        n, *_, repeated = want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert r.kept == (not r.base_failed and r.p_good >= 0.5)


def test_counts_equal_plain_python(some_docs, odd_docs):
    check(some_docs)
    check(odd_docs)


def test_empty_table(odd_docs):
    assert Q.judge_quality(odd_docs.limit(0)).count() == 0


def test_estimated_weights_follow_vote_rates():
    rng = np.random.default_rng(1)
    good = rng.random(50000) < 0.8
    against = np.where(good[:, None], [0.01, 0.02, 0.05], [0.7, 0.6, 0.5])
    votes = np.where(rng.random((50000, 3)) < against, -1, 1) * (rng.random((50000, 3)) < 0.9)
    patterns, n = np.unique(votes, axis=0, return_counts=True)
    prior, weights = Q.fit_rules(patterns.astype(float), n.astype(float))
    assert np.allclose(weights[1], np.log([0.01 / 0.7, 0.02 / 0.6, 0.05 / 0.5]), atol=0.5)
    assert abs(prior - np.log(4)) < 0.2


def test_verdict_agrees_with_labels(spark, sf001):
    kept = Q.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = kept.select("kept", "quality", "base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.9 * len(rows)
    long_enough = [r for r in rows if r.quality and not r.base_failed]
    assert sum(r.kept for r in long_enough) > 0.98 * len(long_enough)
