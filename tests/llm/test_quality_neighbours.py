import numpy as np
import pytest

from tessera.llm import quality_neighbours as Q


def test_scores_are_the_votes_of_the_nearest(spark, some_docs):
    """Against a plain loop over all labelled vectors, one document at a time."""
    labels = some_docs.selectExpr("doc_id", "if(doc_id % 5 = 0, null, doc_id % 2) AS good")
    known = Q.fit(some_docs, labels, "good", max_labelled=60)
    assert len(known.labels) == 60 and set(known.labels) == {0, 1}
    texts = {r.doc_id: r.text for r in some_docs.collect()}
    for doc_id, score in Q.score_texts(some_docs, known).collect():
        data = np.frombuffer((texts[doc_id] or "").encode(), np.uint8)
        vector = known.project(next(Q.term_counts(data, np.array([0, len(data)]))))[0]
        votes = sorted(((float(vector @ v), label) for v, label in zip(known.vectors, known.labels)), reverse=True)
        votes = [v for v in votes if v[0] >= votes[Q.NEIGHBOURS - 1][0] - 1e-6]
        weights = [max(likeness, 0) ** 4 for likeness, _ in votes]
        assert abs(score - sum(w * label for w, (_, label) in zip(weights, votes)) / sum(weights)) < 1e-4


def test_odd_texts_and_tables(spark, odd_docs):
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id > 6 AS int) AS good", "1 AS text")
    scores = {r.doc_id: r.score for r in Q.score_texts(odd_docs, Q.fit(odd_docs, labels, "good")).collect()}
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[4] == pytest.approx(scores[5])
    unknown = Q.fit(odd_docs, labels.limit(0), "good")
    assert {r.score for r in Q.score_texts(odd_docs, unknown).collect()} == {0.5}
    assert Q.score_texts(odd_docs.limit(0), unknown).count() == 0


def test_held_out_labels_are_met(spark, sf001):
    """On labels never learned from, most poor texts score below one half and most good ones above."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = Q.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        right = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(right) > 0.8 * len(right)
