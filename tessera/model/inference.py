"""Inference jobs: logits, predictions, layer activations and activation
statistics, each one ``mapInArrow`` pass with the weights broadcast.

Rows flow through in Arrow batches; each batch is cut into slices of a few
images so the unrolled convolution inputs stay small.  Nothing is shuffled:
one row comes out per row in, whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.model import network as N

SLICE = 128
FEATURE_SLICE = 4


def _images(rb: pa.RecordBatch, col: str, width: int) -> np.ndarray:
    arr = rb.column(col)
    flat = arr.flatten().to_numpy(zero_copy_only=False) if len(arr) else np.zeros(0)
    return flat.reshape(len(arr), width)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def broadcast_params(spark, params: dict[str, np.ndarray], dtype=np.float64):
    return spark.sparkContext.broadcast({k: np.asarray(v, dtype=dtype) for k, v in params.items()})


def logits(rows: DataFrame, bc, spec: N.NetworkSpec, keep: list[str], image: str = "image",
           layout: str = "hwc", dtype=np.float64) -> DataFrame:
    """``keep`` columns plus ``logits`` (array<double>) for every row."""
    width = spec.height * spec.width * spec.channels
    fields = [rows.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("logits", T.ArrayType(T.DoubleType()))])
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in fields] + [("logits", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = bc.value
        for rb in batches:
            if rb.num_rows == 0:
                continue
            imgs = _images(rb, image, width)
            outs = []
            for start in range(0, len(imgs), SLICE):
                x = N.images_to_nhwc(imgs[start : start + SLICE], spec, layout, dtype)
                outs.append(N.forward(params, x, spec).astype(np.float64))
            z = np.concatenate(outs)
            offsets = pa.array(np.arange(0, (len(z) + 1) * spec.classes, spec.classes, dtype=np.int32))
            cols = [rb.column(c) for c in keep] + [pa.ListArray.from_arrays(offsets, pa.array(z.reshape(-1)))]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return rows.select(*keep, image).mapInArrow(run, schema)


def layer_features(rows: DataFrame, bc, spec: N.NetworkSpec, layer: str, key: str = "id", image: str = "image",
                   layout: str = "hwc", dtype=np.float64) -> DataFrame:
    """``key``, layer, features: one stage's output per row, flattened row-major."""
    if layer not in N.STAGES:
        raise ValueError(f"unknown layer {layer!r}; choose one of {N.STAGES}")
    width = spec.height * spec.width * spec.channels
    schema = T.StructType([rows.schema[key], T.StructField("layer", T.StringType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    arrow_schema = pa.schema([(key, _arrow_type(rows.schema[key].dataType)), ("layer", pa.string()),
                              ("features", pa.list_(pa.float64()))])

    dense = layer in ("local3", "local4", "softmax_linear")
    size = SLICE if dense else FEATURE_SLICE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = bc.value
        for rb in batches:
            imgs = _images(rb, image, width)
            keys = rb.column(key)
            for start in range(0, len(imgs), size):
                x = N.images_to_nhwc(imgs[start : start + size], spec, layout, dtype)
                outputs = N.dense_outputs(params, x, spec) if dense else N.forward(params, x, spec, keep=True)[1]
                feats = outputs[layer].reshape(len(x), -1).astype(np.float64)
                w = feats.shape[1]
                offsets = pa.array(np.arange(0, (len(x) + 1) * w, w, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(start, len(x)), pa.array([layer] * len(x)),
                     pa.ListArray.from_arrays(offsets, pa.array(feats.reshape(-1)))],
                    schema=arrow_schema,
                )

    return rows.select(key, image).mapInArrow(run, schema)


def _layer_values(cache: dict, layer: str, n: int) -> np.ndarray:
    return cache[layer].reshape(n, -1)


def activation_ranges(rows: DataFrame, bc, spec: N.NetworkSpec, layers: tuple[str, ...], image: str = "image",
                      layout: str = "hwc", dtype=np.float64) -> DataFrame:
    """layer, lo, hi, values, zeros over all rows (partials per task, combined by
    a grouped aggregate)."""
    width = spec.height * spec.width * spec.channels
    schema = "layer string, lo double, hi double, values long, zeros long"
    arrow_schema = pa.schema([("layer", pa.string()), ("lo", pa.float64()), ("hi", pa.float64()),
                              ("values", pa.int64()), ("zeros", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = bc.value
        acc = {l: [np.inf, -np.inf, 0, 0] for l in layers}
        for rb in batches:
            imgs = _images(rb, image, width)
            for start in range(0, len(imgs), FEATURE_SLICE):
                x = N.images_to_nhwc(imgs[start : start + FEATURE_SLICE], spec, layout, dtype)
                _, cache = N.forward(params, x, spec, keep=True)
                for l in layers:
                    v = cache[l]
                    a = acc[l]
                    a[0] = min(a[0], float(v.min()))
                    a[1] = max(a[1], float(v.max()))
                    a[2] += v.size
                    a[3] += int(np.count_nonzero(v == 0))
        done = [l for l in layers if acc[l][2]]
        if done:
            yield pa.RecordBatch.from_pydict(
                {"layer": done, "lo": [acc[l][0] for l in done], "hi": [acc[l][1] for l in done],
                 "values": [acc[l][2] for l in done], "zeros": [acc[l][3] for l in done]},
                schema=arrow_schema,
            )

    parts = rows.select(image).mapInArrow(run, schema)
    return parts.groupBy("layer").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("values").alias("values"), F.sum("zeros").alias("zeros")
    )


def bucket_of(v: np.ndarray, lo: float, hi: float, buckets: int) -> np.ndarray:
    """Equal-width bucket of each value over [lo, hi], hi in the last bucket; all
    in bucket 0 when lo equals hi."""
    if hi <= lo:
        return np.zeros(v.shape, dtype=np.int64)
    b = np.floor((v - lo) / (hi - lo) * buckets).astype(np.int64)
    return np.clip(b, 0, buckets - 1)


def activation_histogram(rows: DataFrame, bc, spec: N.NetworkSpec, ranges: dict[str, tuple[float, float]],
                         buckets: int = 30, image: str = "image", layout: str = "hwc", dtype=np.float64) -> DataFrame:
    """layer, bucket, n: counts of activation values in equal-width buckets of
    each layer's [lo, hi] (partials per task, summed by a grouped aggregate)."""
    width = spec.height * spec.width * spec.channels
    layers = tuple(ranges)
    arrow_schema = pa.schema([("layer", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = bc.value
        counts = {l: np.zeros(buckets, dtype=np.int64) for l in layers}
        for rb in batches:
            imgs = _images(rb, image, width)
            for start in range(0, len(imgs), FEATURE_SLICE):
                x = N.images_to_nhwc(imgs[start : start + FEATURE_SLICE], spec, layout, dtype)
                _, cache = N.forward(params, x, spec, keep=True)
                for l in layers:
                    lo, hi = ranges[l]
                    counts[l] += np.bincount(bucket_of(cache[l].reshape(-1), lo, hi, buckets), minlength=buckets)
        out_l, out_b, out_n = [], [], []
        for l in layers:
            for b in np.nonzero(counts[l])[0]:
                out_l.append(l)
                out_b.append(int(b))
                out_n.append(int(counts[l][b]))
        if out_l:
            yield pa.RecordBatch.from_pydict({"layer": out_l, "bucket": out_b, "n": out_n}, schema=arrow_schema)

    parts = rows.select(image).mapInArrow(run, "layer string, bucket int, n long")
    return parts.groupBy("layer", "bucket").agg(F.sum("n").alias("n"))
