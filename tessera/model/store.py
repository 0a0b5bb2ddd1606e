"""The model table: parameters, Adam moments, step count and network spec.

Each save is a new version, a folder of its own under the model's path, and counts
only once its marker is there, which is written last.  A save that was cut off half
way is never read, and the version before it stays whole.  A version holds two
Parquet tables:

* ``params``: one row per chunk of a tensor - name, layer, kind (``weights`` or
  ``biases``), slot (``value``, ``adam_m``, ``adam_v``), shape, wd, chunk,
  values (doubles, at most ``CHUNK`` per row);
* ``meta``: one row - step, classes, seed, spec (JSON).

Parameters live on the driver between steps (they are bounded by the network,
not by the data) and travel to executors as broadcast variables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.model.network import WEIGHTED, NetworkSpec
from tessera.session import hadoop_path, names_in, path_exists, publish_text

CHUNK = 1 << 18
TASK_ROWS = 16  # chunks that one task writes: 32 MB
MARKER = "_COMPLETE"
#: Versions of each path that this process has written and not deleted again.
_WRITTEN: dict[str, list[str]] = {}

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("slot", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("wd", T.DoubleType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass
class ModelState:
    spec: NetworkSpec
    params: dict[str, np.ndarray]
    step: int = 0
    seed: int = 0
    adam_m: dict[str, np.ndarray] = field(default_factory=dict)
    adam_v: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        for k, v in self.params.items():
            self.params[k] = np.asarray(v, dtype=np.float64)
            self.adam_m.setdefault(k, np.zeros_like(self.params[k]))
            self.adam_v.setdefault(k, np.zeros_like(self.params[k]))

    def float_params(self, dtype=np.float32) -> dict[str, np.ndarray]:
        return {k: v.astype(dtype) for k, v in self.params.items()}


def _wd(spec: NetworkSpec, name: str) -> float:
    layer, kind = name.split("/")
    if kind != "weights":
        return 0.0
    return float(spec.weight_decay[WEIGHTED.index(layer)])


def _params_table(spark: SparkSession, state: ModelState, slot: str) -> Iterator[DataFrame]:
    """The tensors of one slot as a table of ``PARAMS_SCHEMA``, if any is to be written.

    They are broadcast, and each task cuts its rows out of them: rows sent with the
    tasks would stand in the driver's memory several times.
    Moments that were never touched are left out: they are all zeros, and loading restores them."""
    tensors = {"value": state.params, "adam_m": state.adam_m, "adam_v": state.adam_v}[slot]
    tensors = {name: np.ascontiguousarray(x, np.float64) for name, x in tensors.items() if slot == "value" or x.any()}
    if not tensors:
        return
    rows = [(name, _wd(state.spec, name), chunk) for name, x in tensors.items() for chunk in range(max(1, -(-x.size // CHUNK)))]
    names = PARAMS_SCHEMA.names
    bc = spark.sparkContext.broadcast(tensors)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                name, wd, chunk = rows[k]
                part = bc.value[name].reshape(-1)[chunk * CHUNK :][:CHUNK]
                arrays = [pa.array([x]) for x in (name, *name.split("/"), slot)]
                arrays += [pa.array([list(bc.value[name].shape)], pa.list_(pa.int32())), pa.array([wd], pa.float64()), pa.array([chunk], pa.int32()),
                           pa.ListArray.from_arrays(pa.array([0, part.size], pa.int32()), pa.array(part))]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    yield spark.range(0, len(rows), 1, -(-len(rows) // TASK_ROWS)).mapInArrow(cut, PARAMS_SCHEMA)
    bc.destroy()


def saved_version(spark: SparkSession, path: str) -> str:
    """Folder of the last complete save under ``path``."""
    for name in reversed([n for n in names_in(spark, path) if n.startswith("v")]):
        if path_exists(spark, f"{path}/{name}/{MARKER}"):
            return f"{path}/{name}"
    raise FileNotFoundError(f"no complete model under {path}")


def has_model(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a complete save."""
    try:
        return bool(saved_version(spark, path))
    except FileNotFoundError:
        return False


def save_params(spark: SparkSession, params: DataFrame | Iterable[DataFrame], spec: NetworkSpec, path: str, step: int = 0, seed: int = 0, keep: int = 2) -> str:
    """Write a table of ``PARAMS_SCHEMA``, or several one after the other, as a new version under ``path``; returns ``path``.

    Of the versions that this process wrote to ``path``, the last ``keep`` stay; those
    of others are left alone.
    """
    last = max((int(n[1:9]) for n in names_in(spark, path) if n.startswith("v")), default=0)
    version = f"{path}/v{last + 1:08d}-{uuid.uuid4().hex[:8]}"
    # Trained weights do not compress, so pages are written plain.
    for part in [params] if isinstance(params, DataFrame) else params:
        (
            part.write.partitionBy("slot")
            .option("compression", "none")
            .option("parquet.enable.dictionary", "false")
            .mode("append")
            .parquet(f"{version}/params")
        )
    meta = [(int(step), int(spec.classes), int(seed), json.dumps(spec.to_dict()))]
    spark.createDataFrame(meta, "step long, classes int, seed long, spec string").write.parquet(f"{version}/meta")
    publish_text(spark, f"{version}/{MARKER}", str(step))
    own = _WRITTEN.setdefault(path, [])
    own.append(version)
    while len(own) > keep:
        fs, old = hadoop_path(spark, own.pop(0))
        fs.delete(old, True)
    return path


def save_model(spark: SparkSession, state: ModelState, path: str, keep: int = 2) -> str:
    """Write ``state`` as a new version under ``path``; returns ``path``.

    The parameters are broadcast from the driver, one slot after the other; they are
    bounded by the network's size, not by the data.  A task writes at most ``TASK_ROWS`` of their chunks.
    """
    params = (table for slot in ("value", "adam_m", "adam_v") for table in _params_table(spark, state, slot))
    return save_params(spark, params, state.spec, path, state.step, state.seed, keep)


def load_model(spark: SparkSession, path: str, weights_only: bool = False) -> ModelState:
    """Read a model saved by ``save_model``; ``weights_only`` leaves out the optimizer's
    moments, which are two thirds of a trained model and of no use for scoring."""
    path = saved_version(spark, path)
    meta = spark.read.parquet(f"{path}/meta").first()
    spec = NetworkSpec.from_dict(json.loads(meta["spec"]))
    params = spark.read.parquet(f"{path}/params")
    # Slot by slot, so that no more than a third of the model is on the driver twice.
    value, m, v = (_tensors(params, slot) if slot == "value" or not weights_only else {} for slot in ("value", "adam_m", "adam_v"))
    return ModelState(spec, value, int(meta["step"]), int(meta["seed"]), m, v)


def _tensors(params: DataFrame, slot: str) -> dict[str, np.ndarray]:
    """The tensors of one slot, put together from their chunks."""
    tensors: dict[str, np.ndarray] = {}
    for batch in params.where(F.col("slot") == slot).select("name", "chunk", "shape", "values").toArrow().to_batches():
        for name, chunk, shape, values in zip(*(batch.column(k) for k in range(4))):
            tensor = tensors.setdefault(name.as_py(), np.empty(shape.as_py()))
            tensor.reshape(-1)[chunk.as_py() * CHUNK :][: len(values)] = values.values.to_numpy()
    return tensors


def saved_step(spark: SparkSession, path: str) -> int:
    """Step count of the last complete save under ``path``."""
    return int(spark.read.parquet(f"{saved_version(spark, path)}/meta").first()["step"])


def tensor_summary(spark: SparkSession, path: str):
    """layer, kind, n, total, sq of each saved parameter tensor, computed by Spark
    from the model table."""
    p = spark.read.parquet(f"{saved_version(spark, path)}/params").where(F.col("slot") == "value")
    ex = p.select("layer", "kind", F.explode("values").alias("v"))
    return ex.groupBy("layer", "kind").agg(
        F.count("*").alias("n"), F.sum("v").alias("total"), F.sum(F.col("v") * F.col("v")).alias("sq")
    )
