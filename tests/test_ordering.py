import os
import random
import uuid

import pandas as pd
from tessera.operators.ordering import ordinals, prior_max, zip_by_position


def _rows():
    # Made-up keys: group "hot" holds most rows, so it spans many range partitions.
    rng = random.Random(5)
    rows = [("hot", i, rng.randint(0, 10**6)) for i in rng.sample(range(100000), 3000)]
    rows += [(f"g{g}", i, rng.randint(0, 10**6)) for g in range(20) for i in rng.sample(range(1000), 15)]
    return rows


def test_ordinals_match_enumeration_with_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = {(r["g"], r["k"]): r["ordinal"] for r in ordinals(df, ["g"], ["k"], partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, k in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            want[(g, k)] = pos
    assert got == want


def test_ordinals_without_groups(spark):
    df = spark.createDataFrame([(k,) for k in [9, 3, 7, 1, 5]], "k long")
    assert sorted((r["k"], r["ordinal"]) for r in ordinals(df, [], ["k"], partitions=3).collect()) == [
        (1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_prior_max_matches_running_maximum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = {(r["g"], r["k"]): r["prior_max"] for r in prior_max(df, ["g"], ["k"], "v", partitions=7).collect()}
    for g in {r[0] for r in rows}:
        best = None
        for k, v in sorted((r[1], r[2]) for r in rows if r[0] == g):
            assert got[(g, k)] == best
            best = v if best is None else max(best, v)


def test_zip_by_position_reports_unequal_groups(spark):
    left = spark.createDataFrame([("a", 0, "x0"), ("a", 1, "x1"), ("b", 0, "y0")], "grp string, ordinal long, l string")
    right = spark.createDataFrame([("a", 1, "r1"), ("a", 0, "r0")], "grp string, ordinal long, r string")
    pairs, bad = zip_by_position(left, right, ["grp"])
    assert sorted((r["ordinal"], r["l"], r["r"]) for r in pairs.collect()) == [(0, "x0", "r0"), (1, "x1", "r1")]
    assert [(r["grp"], r["left_rows"], r["right_rows"]) for r in bad.collect()] == [("b", 1, 0)]
