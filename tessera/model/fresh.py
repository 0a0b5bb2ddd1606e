"""New models, made on the executors.

Every piece of a tensor has a random stream of its own, found by counting rather than
by drawing what comes before it.  So the values depend on the seed alone, not on how
pieces are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model.network import NetworkSpec
from tessera.model.store import CHUNK, PARAMS_SCHEMA, _wd, save_params, saved_version
from tessera.session import ship_package


def truncated_normal(seed: int, tensor: int, piece: int, n: int) -> np.ndarray:
    """``n`` standard normal values, those beyond 2 drawn again."""
    stream = np.random.Generator(np.random.Philox(key=np.array([seed, tensor], np.uint64), counter=np.array([0, 0, 0, piece], np.uint64)))
    values = stream.standard_normal(n)
    while len(beyond := np.flatnonzero(np.abs(values) > 2)):
        values[beyond] = stream.standard_normal(len(beyond))
    return values


def fresh_model(spark: SparkSession, spec: NetworkSpec, seed: int, path: str, tasks: int = 8) -> str:
    """Save an untrained model under ``path``; training can start from it."""
    ship_package(spark)
    pieces = []
    for k, (layer, (weights, biases)) in enumerate(spec.shapes().items()):
        for kind, shape, scale in (("weights", weights, spec.weight_std[k]), ("biases", biases, spec.bias_init[k])):
            size = math.prod(shape)
            pieces += [(f"{layer}/{kind}", k, [int(x) for x in shape], float(_wd(spec, f"{layer}/{kind}")), float(scale), i, min(CHUNK, size - i * CHUNK))
                       for i in range(-(-size // CHUNK))]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, tensor, shape, wd, scale, piece, n in zip(*(c.to_pylist() for c in batch.columns)):
                layer, kind = name.split("/")
                values = truncated_normal(seed, tensor, piece, n) * scale if kind == "weights" else np.full(n, scale)
                row = [name, layer, kind, "value", shape, wd, piece]
                types = [pa.string()] * 4 + [pa.list_(pa.int32()), pa.float64(), pa.int32()]
                columns = [pa.array([v], t) for v, t in zip(row, types)]
                columns.append(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.array(values.astype(np.float32).astype(np.float64))))
                yield pa.RecordBatch.from_arrays(columns, PARAMS_SCHEMA.names)

    plan = spark.createDataFrame(pieces, "name string, tensor int, shape array<int>, wd double, scale double, piece int, n int")
    return save_params(spark, plan.repartition(tasks, "name", "piece").mapInArrow(fill, PARAMS_SCHEMA), spec, path, seed=seed)


def spread_report(spark: SparkSession, path: str) -> DataFrame:
    """layer, kind, shape, n, mean, stddev, max_abs of every saved tensor."""
    params = spark.read.parquet(f"{saved_version(spark, path)}/params").where("slot = 'value'")
    values = params.select("layer", "kind", "shape", F.explode("values").alias("v"))
    return values.groupBy("layer", "kind", "shape").agg(
        F.count("*").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev"), F.max(F.abs("v")).alias("max_abs"))
