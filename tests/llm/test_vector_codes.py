import hashlib
import math

import numpy as np
import pytest

from tessera.llm import vector_codes as V


def brute(rows, parts=8, entries=16, rounds=6):
    """Plain k-means over Python integers: {id: (code, error)}, and the codebooks."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    m = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * m : (p + 1) * m]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        owners = [[nearest(v, p) for p in range(parts)] for _, v in kept]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [cut(v, p) for (_, v), o in zip(kept, owners) if o[p] == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    codes = {}
    for i, v in kept:
        code = [nearest(v, p) for p in range(parts)]
        codes[i] = (bytes(code), sum(far(cut(v, p), books[p][c]) for p, c in enumerate(code)))
    return codes, books


@pytest.mark.parametrize("leaf", [V.LEAF, 4])
def test_matches_plain_k_means(spark, monkeypatch, leaf):
    monkeypatch.setattr(V, "LEAF", leaf)
    rng = np.random.default_rng(3)
    # Made-up vectors around a few centres, with copies and ties between entries.
    centres = rng.normal(size=(9, 16))
    rows = [(int(i), [float(x) for x in (centres[i % 9] + rng.normal(size=16) * 0.05 * (i % 4)).round(2)], int(i) % 3 or None) for i in rng.permutation(700)]
    rows += [(1000, None, 1), (1001, [], 1), (1002, [0.5] * 15 + [None], 1), (1003, [math.nan] + [0.0] * 15, 2), (1004, [-math.inf] * 16, 2), (1005, [0.0] * 16, 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS code", "1 AS id").repartition(4)
    codes, books = V.compress_vectors(frame)
    want, want_books = brute(rows)
    got = {r.id: (bytes(r.code), r.error) for r in codes.collect()}
    assert books.tolist() == want_books
    assert got == want


def test_balls_are_owned_whole():
    """Well separated clusters are settled by cached sums, without looking at points."""
    rng = np.random.default_rng(5)
    centres = np.arange(8)[:, None] * np.array([[10_000, -7_000]])
    points = (np.repeat(centres, 200, axis=0) + rng.integers(-9, 9, (1600, 2))).astype(np.int32)
    tree = V._Planter(points).tree()
    balls, owners, rows, _ = V.settle(tree, points, centres)
    assert len(rows) == 0 and sorted(set(owners)) == list(range(8))
    assert len(balls) < 100
    assert (tree.sums[balls].sum(0) == points.sum(0)).all()


def test_small_tables(spark):
    few = spark.createDataFrame([(2, [0.25] * 8, None), (1, [0.5] * 8, None), (3, [0.1] * 16, "x"), (None, [9e9] * 8, "x")], "vec_id long, embedding array<float>, label string")
    codes, books = V.compress_vectors(few)
    assert books.shape == (8, 3, 1)
    assert {r.id: r.error for r in codes.collect()} == {1: 0, 2: 0, None: 0}
    codes, books = V.compress_vectors(few.limit(0))
    assert codes.count() == 0 and books.size == 0


def test_query_columns(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    codes, books = brute([(r.vec_id, r.embedding, r.label) for r in rows])
    labels = {r.vec_id: r.label for r in rows}
    totals = {}
    for i, (_, error) in codes.items():
        totals[labels[i]] = totals.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in V.vector_codes(spark, sf0001).collect()}
    assert got == {i: (code.hex(), error, totals[labels[i]], digest) for i, (code, error) in codes.items()}
