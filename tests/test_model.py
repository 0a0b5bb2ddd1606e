import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.model import network as N
from tessera.model.fresh import fresh_model, spread_report
from tessera.model.store import load_model
from tessera.operators import validate

SMALL = N.NetworkSpec(kernel=3, conv1=4, conv2=4, local3=16, local4=8, classes=100)


def test_layer_values():
    spec = N.NetworkSpec()
    y, _ = N.lrn(np.full((1, 1, 1, 9), 10.0), spec)
    assert np.allclose(y[0, 0, 0, [0, 1, 4]], [9.602608, 9.527489, 9.310124], atol=1e-6)
    assert N.max_pool(np.arange(16.0).reshape(1, 4, 4, 1), 3, 2)[0, :, :, 0].tolist() == [[10, 11], [14, 15]]
    x = np.array([1.0, 2, 3]).reshape(1, 1, 3, 1)
    assert N.conv_same(x, np.array([1.0, 0, 0]).reshape(1, 3, 1, 1))[0, 0, :, 0].tolist() == [0, 1, 2]
    assert spec.parameter_count() == 9_516_516
    assert N.weight_penalty({"local3/weights": np.array([1.0, 2.0, 3.0]), "local4/weights": np.zeros(1)},
                            N.NetworkSpec(weight_decay=(0, 0, 0.004, 0, 0))) == pytest.approx(0.028)


def test_convolution_by_tiles_matches_unrolled_windows(monkeypatch):
    """Odd sizes leave tiles that reach beyond the image."""
    rng = np.random.default_rng(2)
    for k, size in [(5, (16, 16)), (5, (7, 9)), (3, (5, 4))]:
        x, w = rng.normal(size=(3, *size, 18)), rng.normal(size=(k, k, 18, 20))
        dy, found = rng.normal(size=(3, *size, 20)), []
        for tiles in (True, False):
            monkeypatch.setattr(N, "_tiled", lambda w: tiles)
            y, cols = N.conv_same(x, w, keep_cols=True)
            found.append((y, *N.conv_backward(dy, cols, w)[:2], len(cols)))
        for a, b in zip(found[0][:3], found[1][:3]):
            assert np.abs(a - b).max() <= 1e-12 * np.abs(b).max()
    monkeypatch.undo()
    assert N.conv_same(x, w, keep_cols=True)[1].ndim == 3  # tiles, not windows


def test_adam_first_step():
    p, m, v = {"w": np.array([1.0])}, {"w": np.zeros(1)}, {"w": np.zeros(1)}
    N.Adam(1e-4).update(p, {"w": np.array([0.5])}, m, v, 1)
    assert p["w"][0] == pytest.approx(0.9999, abs=1e-6)


def test_gradients_match_finite_differences():
    spec = N.NetworkSpec(height=4, width=4, channels=3, kernel=3, conv1=4, conv2=4, local3=8, local4=8,
                         classes=10, lrn_alpha=0.5)
    p = {k: v.astype(np.float64) * 3 for k, v in N.init_params(spec, 1).items()}
    rng = np.random.default_rng(0)
    imgs, labels = rng.integers(0, 256, size=(5, 48)), rng.integers(0, 10, size=5)
    _, _, g = N.partial_gradients(p, imgs, labels, spec, dtype=np.float64)

    def loss():
        z = N.forward(p, N.images_to_nhwc(imgs, spec, dtype=np.float64), spec)
        return N.softmax_cross_entropy(z, labels)[0].sum()

    for k in p:
        flat = p[k].reshape(-1)
        for idx in rng.choice(flat.size, size=min(6, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + 1e-5
            a = loss()
            flat[idx] = old - 1e-5
            b = loss()
            flat[idx] = old
            assert abs((a - b) / 2e-5 - g[k].reshape(-1)[idx]) <= 1e-5 * max(1.0, np.abs(g[k]).max())


def test_cross_entropy_column_checks(spark):
    from tessera.functions import vectors as V

    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0], 2), ([0.0] * 100, 7), ([1000.0, 0.0], 1)], "z array<double>, c int"
    )
    got = [r[0] for r in df.select(V.cross_entropy("z", "c")).collect()]
    assert got == pytest.approx([0.407606, 4.605170, 1000.0], abs=1e-6)


def _rows(spark, data):
    return validate.valid_rows(spark.read.parquet(f"{data}/image_rows.parquet"),
                               spark.read.parquet(f"{data}/class_map.parquet"),
                               ["id", "split", "image", "fine_label"])


class _Killed(Exception):
    pass


def test_estimator_fit_and_transform(spark, sf0001, tmp_path):
    from pyspark.ml import Pipeline

    from tessera.model.estimator import ConvClassifier

    rows = _rows(spark, sf0001)
    train = rows.where(F.col("split") == "train")
    est = ConvClassifier(spec=SMALL, workDir=str(tmp_path / "fit"), batchSize=8, maxSteps=2, seed=3)
    model = Pipeline(stages=[est]).fit(train).stages[0]
    out = model.transform(rows.where(F.col("split") == "test")).collect()
    assert len(out) == rows.where(F.col("split") == "test").count()
    assert all(0 <= r["prediction"] < 100 and len(r["logits"]) == 100 for r in out)
    assert load_model(spark, model.modelPath).step == 2


def test_fresh_models_do_not_depend_on_the_tasks(spark, tmp_path):
    spec = N.NetworkSpec(kernel=3, conv1=8, conv2=8, local3=600, local4=30, classes=7)
    one, many = (load_model(spark, fresh_model(spark, spec, 3, str(tmp_path / name), tasks)) for name, tasks in (("one", 1), ("many", 5)))
    other = load_model(spark, fresh_model(spark, spec, 4, str(tmp_path / "other")))
    assert all(np.array_equal(one.params[k], many.params[k]) for k in one.params)
    assert not np.array_equal(one.params["conv1/weights"], other.params["conv1/weights"])
    report = {(r.layer, r.kind): r for r in spread_report(spark, str(tmp_path / "one")).collect()}
    assert {k: tuple(r.shape) for k, r in report.items()} == {tuple(k.split("/")): v.shape for k, v in one.params.items()}
    for k, layer in enumerate(N.WEIGHTED):
        assert report[layer, "biases"].mean == pytest.approx(spec.bias_init[k]) and report[layer, "biases"].stddev < 1e-9
    r, std = report["local3", "weights"], spec.weight_std[2]
    assert r.n == one.params["local3/weights"].size > 1 << 18
    assert abs(r["mean"]) < 0.03 * std and r.stddev == pytest.approx(0.8796 * std, rel=0.03) and 1.94 * std < r.max_abs <= 2 * std * (1 + 1e-6)
