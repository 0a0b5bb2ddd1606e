import itertools
from collections import Counter

import numpy as np
import pyarrow.dataset as ds

from tessera.llm import sharding as H
from tessera.session import new_work_dir


def test_curve_steps_to_a_neighbour():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        place = H.hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_every_row_has_one_slot(spark, odd_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for frame, by in ((docs, ["lang", "source", "n_chars"]), (odd_docs.union(odd_docs), ["source", "n_words"]), (odd_docs.limit(0), ["source"])):
        rows = H.write_shards(frame, f"{new_work_dir(spark, 'shard-test')}/t", by, 24).collect()
        assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in frame.collect())
        sizes = Counter(r["shard"] for r in rows)
        assert not rows or max(sizes.values()) - min(sizes[k] for k in range(24)) <= 1
        assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_files_are_narrow_in_every_column(spark, sf001):
    path = f"{new_work_dir(spark, 'shard-test')}/t"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    H.write_shards(spark.read.parquet(f"{sf001}/documents.parquet"), path, ["lang", "source", "n_chars"], 24)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [ds.dataset(f).to_table(columns=["lang"])["lang"].to_pylist() for f in ds.dataset(path.removeprefix("file:")).files]
    assert len(files) > 4 and sum(len(set(f)) for f in files if f) < 3 * len(files)


def test_each_file_belongs_to_one_shard(spark, sf001):
    path = f"{new_work_dir(spark, 'shard-test')}/t"
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    H.write_shards(docs, path, ["lang", "source", "n_chars"], 5)
    slots = {}
    for file in ds.dataset(path.removeprefix("file:")).files:
        found = ds.dataset(file).to_table(columns=["slot"])["slot"].to_pylist()
        assert found == sorted(found)
        slots.setdefault(file.split("/")[-2], []).extend(found)
    assert set(slots) == {f"shard={k}" for k in range(5)}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == docs.count()


def test_columns_may_have_any_name(spark):
    names = ["doc_id", "row", "curve", "tie", "run", "_row", "place", "rank", "number", "total", "n", "a.b"]
    rows = [tuple(range(k, k + len(names))) for k in range(50)]
    shards = H.write_shards(spark.createDataFrame(rows, names), f"{new_work_dir(spark, 'shard-test')}/t", ["row", "n"], 4)
    assert shards.columns == [*names, "slot", "shard"] or shards.columns == [*names, "shard", "slot"]
    assert sorted(tuple(r[c] for c in names) for r in shards.collect()) == rows


def test_a_filter_on_text_skips_shards(spark, sf001):
    path = f"{new_work_dir(spark, 'shard-test')}/t"
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    H.write_shards(docs, path, ["lang", "n_chars"], 24)
    spans = []
    for file in ds.dataset(path.removeprefix("file:")).files:
        langs = [x for x in ds.dataset(file).to_table(columns=["lang"])["lang"].to_pylist() if x]
        spans.append((min(langs, default="~"), max(langs, default="")))
    assert sum(low <= "es" <= high for low, high in spans) < 0.6 * len(spans)
