import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from tessera.model import network as N
from tessera.plans import runs as R
from tessera.plans.records import load_tfrecord_examples

SMALL = N.NetworkSpec(kernel=3, conv1=4, conv2=4, local3=16, local4=8, classes=100)


def ints(text):
    items = [x.strip() for x in text.split(",")]
    return [int(x) for x in items] if all(re.fullmatch(r"[+-]?\d+", x) for x in items) else None


def numbers(text):
    try:
        return [float(x) for x in text.split(",")]
    except ValueError:
        return None


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("runs", "export_lines", "record_files")]


@pytest.fixture(scope="module")
def expected(spark, sf001, tables):
    """Per run: problem, readable examples (source, ordinal, image, label) and rejected ones, one run at a time."""
    folders, files = defaultdict(dict), defaultdict(set)
    for path, line_no, text in {tuple(r) for r in tables[1].collect()}:
        folders[os.path.dirname(path)][path, line_no] = text
    for r in tables[2].select("path").collect():
        files[os.path.dirname(r.path)].add(r.path)
    records = defaultdict(list)
    for r in load_tfrecord_examples(spark, sf001).collect():
        records[os.path.dirname(r.path)].append((r.path, r.ordinal, r.image, r.label))
    out = {}
    for r in {tuple(r): r for r in tables[0].collect()}.values():
        problem, good, bad = None, [], 0
        if min(r.batch_size, r.epochs, r.steps) < 1:
            problem = "options"
        elif r.images not in {"csv": folders, "tfr": files}.get(r.format, {}):
            problem = "no_images"
        elif r.format == "tfr":
            good = records[r.images]
        elif r.labels not in folders:
            problem = "no_labels"
        elif len(folders[r.images]) != len(folders[r.labels]):
            problem = "totals"
        else:
            for i, (a, b) in enumerate(zip(*(sorted(folders[f].items()) for f in (r.images, r.labels)))):
                pair = ints(a[1]), numbers(b[1])
                if None in pair:
                    bad += 1
                else:
                    good.append((r.images, i, *pair))
        out[r.run_id] = (r, problem, good, bad)
    return out


def test_preflight(spark, sf001, expected):
    got = {r.run_id: r for r in R.preflight_runs(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for name, (run, problem, good, bad) in expected.items():
        assert (got[name].problem, got[name].trains) == (problem, run.mode == "train")
        if problem:
            assert got[name].examples is got[name].rejected is got[name].planned_steps is None
            continue
        batches = math.ceil(len(good) / run.batch_size)
        assert got[name].examples == len(good)
        assert got[name].planned_steps == (min(batches * run.epochs, run.steps) if run.mode == "train" else batches)
        if run.format == "csv":
            assert got[name].rejected == bad
