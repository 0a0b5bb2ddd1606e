import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest as M


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Top of ``nodes``, and for each node the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for k, i in enumerate(at):
            run, j = runs[i // 3], i % 3
            paths[k].append(("".join(run[:j]), "".join(run[j + 1 :])))
            at[k] = i // 3
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def brute(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append((r.doc_id, leaf(r, r.text), leaf(r, r.received)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {}
    for name in names:
        groups[name].sort()
        tops[name] = climb([g[1] for g in groups[name]])
    root, upper = climb([tops[n][0] for n in names])
    out = []
    for name, rest in zip(names, upper):
        for (doc_id, own, arrived), path in zip(groups[name], tops[name][1]):
            node = arrived
            for before, after in path + rest:
                node = digest(before + node + after)
            out.append((doc_id, own, tops[name][0], root, path + rest, node, node == root))
    return sorted(out)


def got(df):
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings], r.folded_root, r.verified) for r in df.collect())


@pytest.mark.parametrize("digits", [M.DIGITS, 2])
def test_matches_a_tree_built_in_one_list(spark, monkeypatch, digits):
    """Small blocks make several tiers out of few rows; sizes include a lone leaf and full powers of three."""
    monkeypatch.setattr(M, "DIGITS", digits)
    monkeypatch.setattr(M._leaves, "__defaults__", (digits,))
    rows, n = [], 0
    for source, size in [(None, 1), ("", 3), ("a", 10), ("é", 27), ("z", 4), ("Z", 28)]:
        for _ in range(size):
            rows.append((n * 7 % 100, f"line {n}\nof made-up text é", source, None if n % 4 else "en", n, True, "x"))
            n += 1
    rows += [(500, None, "a", "en", None, None, "y"), (501, "", "a", None, 0, None, None), (501, "", "a", None, 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, verified boolean, rank string")
    docs = docs.withColumn("received", F.expr("if(doc_id % 2 = 0, translate(text, '\n', ''), text)")).repartition(3)
    result = got(M.build_manifest(docs, "received"))
    assert result == brute(docs.collect())
    assert {r[-1] for r in result} == {True, False}


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "s", None, 2, "ab")], "doc_id long, source string, lang string, n_chars int, text string")
    only = M.build_manifest(docs).collect()
    assert [(r.leaf == r.subroot == r.root, r.siblings) for r in only] == [(True, [])]
    assert M.build_manifest(docs.limit(0)).count() == 0
