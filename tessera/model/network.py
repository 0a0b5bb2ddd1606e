"""The convolutional classifier's arithmetic, on NumPy arrays of a batch.

Stages, in order (NHWC tensors):

``conv1``  k x k convolution, stride 1, SAME padding, + bias, ReLU
``pool1``  3 x 3 max pool, stride 2, SAME (pads bottom and right only)
``norm1``  local response normalization over channels
``conv2``  k x k convolution, + bias, ReLU
``norm2``  local response normalization (before pooling here)
``pool2``  3 x 3 max pool, stride 2, SAME
``local3`` flatten (row-major H, W, C), dense + bias, ReLU
``local4`` dense + bias, ReLU
``softmax_linear`` dense + bias: the logits

Convolution is cross-correlation with zero padding; kernels are ``[kh, kw, in,
out]``.  Normalization is ``x[c] / (bias + alpha * sum(x[j]^2))^beta`` for
channels ``j`` within ``radius`` of ``c``, clipped at the edges.  These helpers
run inside Spark tasks on one slice of rows at a time; they never see a whole
data set.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WEIGHTED = ("conv1", "conv2", "local3", "local4", "softmax_linear")
STAGES = ("conv1", "pool1", "norm1", "conv2", "norm2", "pool2", "local3", "local4", "softmax_linear")
TILE = 4  # outputs per axis that a tiled convolution computes at once
BLOCK = 1 << 14  # parameters that Adam updates at once
IMAGES = 4  # images that go through the convolutions at once, so that their values stay in the processor's cache


@dataclass(frozen=True)
class NetworkSpec:
    """Layer sizes and constants of the network; the defaults are the full-size
    classifier for 32 x 32 x 3 images and 100 classes."""

    height: int = 32
    width: int = 32
    channels: int = 3
    kernel: int = 5
    conv1: int = 256
    conv2: int = 128
    local3: int = 1024
    local4: int = 256
    classes: int = 100
    pool: int = 3
    pool_stride: int = 2
    lrn_radius: int = 4
    lrn_bias: float = 1.0
    lrn_alpha: float = 0.001 / 9.0
    lrn_beta: float = 0.75
    # Per weighted layer: initial weight std (truncated at 2 sigma), initial
    # bias, and weight decay applied to the weights in the loss.
    weight_std: tuple = (0.05, 0.05, 0.04, 0.04, 1.0 / 256.0)
    bias_init: tuple = (0.0, 0.1, 0.1, 0.1, 0.0)
    weight_decay: tuple = (0.0, 0.0, 0.004, 0.004, 0.0)
    extra: dict = field(default_factory=dict, compare=False)

    def to_dict(self) -> dict:
        d = asdict(self)
        d.pop("extra", None)
        return d

    @staticmethod
    def from_dict(d: dict) -> "NetworkSpec":
        d = dict(d)
        for k in ("weight_std", "bias_init", "weight_decay"):
            if k in d:
                d[k] = tuple(d[k])
        return NetworkSpec(**d)

    def pooled(self, n: int) -> int:
        return math.ceil(n / self.pool_stride)

    @property
    def flat(self) -> int:
        return self.pooled(self.pooled(self.height)) * self.pooled(self.pooled(self.width)) * self.conv2

    def shapes(self) -> dict[str, tuple[tuple[int, ...], tuple[int, ...]]]:
        """Weight and bias shapes of each weighted layer."""
        k = self.kernel
        return {
            "conv1": ((k, k, self.channels, self.conv1), (self.conv1,)),
            "conv2": ((k, k, self.conv1, self.conv2), (self.conv2,)),
            "local3": ((self.flat, self.local3), (self.local3,)),
            "local4": ((self.local3, self.local4), (self.local4,)),
            "softmax_linear": ((self.local4, self.classes), (self.classes,)),
        }

    def stage_widths(self) -> dict[str, int]:
        """Values per image at the output of each stage."""
        h1, w1 = self.pooled(self.height), self.pooled(self.width)
        h2, w2 = self.pooled(h1), self.pooled(w1)
        return {
            "conv1": self.height * self.width * self.conv1,
            "pool1": h1 * w1 * self.conv1,
            "norm1": h1 * w1 * self.conv1,
            "conv2": h1 * w1 * self.conv2,
            "norm2": h1 * w1 * self.conv2,
            "pool2": h2 * w2 * self.conv2,
            "local3": self.local3,
            "local4": self.local4,
            "softmax_linear": self.classes,
        }

    def parameter_count(self) -> int:
        return sum(int(np.prod(w)) + int(np.prod(b)) for w, b in self.shapes().values())


# --- layers ------------------------------------------------------------------------


def _same_pad(size: int, k: int, stride: int) -> tuple[int, int]:
    out = math.ceil(size / stride)
    total = max((out - 1) * stride + k - size, 0)
    return total // 2, total - total // 2


@lru_cache
def _tile_transforms(m: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices that turn m outputs of a k-tap correlation into m + k - 1 products (Toom and Cook, Winograd).

    They take inputs, taps and products to values of polynomials at fixed points, and
    back, so ``out.T @ ((taps @ w) * (inputs @ x))`` is the correlation of x and w."""
    points = np.array([0, 1, -1, 2, -2, 0.5, -0.5][: m + k - 2])

    def values(size: int) -> np.ndarray:
        return np.vstack((points[:, None] ** np.arange(size), np.arange(size) == size - 1))

    return np.linalg.inv(values(m + k - 1)).T, values(k), values(m)


def _both_axes(t: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``t`` applied to the first and the second axis of ``x``."""
    return (np.kron(t, t).astype(x.dtype) @ x.reshape(t.shape[1] ** 2, -1)).reshape(len(t), len(t), *x.shape[2:])


def _tiled(w: np.ndarray) -> bool:
    """Whether tiles pay (many channels) and cost no digits that count (doubles)."""
    return w.dtype == np.float64 and w.shape[0] == w.shape[1] and w.shape[0] in (3, 5) and min(w.shape[2:]) >= 16


def _tile_kernel(w: np.ndarray) -> np.ndarray:
    """The kernel as tiles are multiplied with it."""
    return _both_axes(_tile_transforms(TILE, w.shape[0])[1], w).reshape(-1, *w.shape[2:])


def _conv_tiled(x: np.ndarray, w: np.ndarray, kernel: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``conv_same`` with a fraction of its products; also returns the transformed inputs.

    ``kernel`` is that of ``_tile_kernel``, for callers with many batches."""
    n, h, wd, c = x.shape
    k, o = w.shape[0], w.shape[3]
    m = TILE
    rows, columns = -(-h // m), -(-wd // m)
    inputs, _, out = _tile_transforms(m, k)
    top, left = _same_pad(h, k, 1)[0], _same_pad(wd, k, 1)[0]
    xp = np.pad(x, ((0, 0), (top, rows * m + k - 1 - h - top), (left, columns * m + k - 1 - wd - left), (0, 0)))
    tiles = sliding_window_view(xp, (m + k - 1, m + k - 1), axis=(1, 2))[:, ::m, ::m]
    seen = _both_axes(inputs, np.ascontiguousarray(tiles.transpose(4, 5, 0, 1, 2, 3))).reshape((m + k - 1) ** 2, -1, c)
    products = np.matmul(seen, _tile_kernel(w) if kernel is None else kernel)
    y = _both_axes(out.T, products.reshape(m + k - 1, m + k - 1, -1, o)).reshape(m, m, n, rows, columns, o)
    return np.ascontiguousarray(y.transpose(2, 3, 0, 4, 1, 5).reshape(n, rows * m, columns * m, o)[:, :h, :wd]), seen


def _kernel_gradient_tiled(dy: np.ndarray, seen: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient of the kernel of ``_conv_tiled``: its steps transposed, in reverse order."""
    n, h, wd, o = dy.shape
    k = w.shape[0]
    m = TILE
    _, taps, out = _tile_transforms(m, k)
    dyp = np.pad(dy, ((0, 0), (0, -h % m), (0, -wd % m), (0, 0)))
    tiles = dyp.reshape(n, -(-h // m), m, -(-wd // m), m, o).transpose(2, 4, 0, 1, 3, 5)
    spread = _both_axes(out, np.ascontiguousarray(tiles)).reshape(len(seen), -1, o)
    return _both_axes(taps.T, np.matmul(seen.transpose(0, 2, 1), spread).reshape(m + k - 1, m + k - 1, *w.shape[2:]))


def conv_same(x: np.ndarray, w: np.ndarray, b: np.ndarray | None = None, keep_cols: bool = False, kernel: np.ndarray | None = None):
    """Stride-1 SAME convolution (cross-correlation), by tiles where they pay,
    else by unrolling windows.  ``kernel`` is that of ``_conv_tiled``."""
    n, h, wd, c = x.shape
    if _tiled(w):
        out, cols = _conv_tiled(x, w, kernel)
    else:
        k = w.shape[0]
        top, bottom = _same_pad(h, k, 1)
        left, right = _same_pad(wd, w.shape[1], 1)
        xp = np.pad(x, ((0, 0), (top, bottom), (left, right), (0, 0)))
        win = sliding_window_view(xp, (k, w.shape[1]), axis=(1, 2))  # n, h, w, c, kh, kw
        cols = np.ascontiguousarray(win.transpose(0, 1, 2, 4, 5, 3)).reshape(n * h * wd, -1)
        out = (cols @ w.reshape(-1, w.shape[3])).reshape(n, h, wd, w.shape[3])
    if b is not None:
        out += b
    return (out, cols) if keep_cols else out


def conv_backward(dy: np.ndarray, cols: np.ndarray, w: np.ndarray, need_dx: bool = True):
    """Gradients of ``conv_same``: (dx, dw, db)."""
    o = w.shape[3]
    flat = dy.reshape(-1, o)
    dw = _kernel_gradient_tiled(dy, cols, w) if _tiled(w) else (cols.T @ flat).reshape(w.shape)
    db = flat.sum(axis=0)
    dx = None
    if need_dx:
        flipped = np.ascontiguousarray(w[::-1, ::-1].transpose(0, 1, 3, 2))
        dx = conv_same(dy, flipped)
    return dx, dw, db


def max_pool(x: np.ndarray, k: int, s: int) -> np.ndarray:
    """k x k max pool, stride s, SAME; padding never wins a maximum."""
    for axis in (1, 2):
        size = x.shape[axis]
        before, _ = _same_pad(size, k, s)
        along = lambda *part: (slice(None),) * axis + (slice(*part),)
        out = x[along(0, None, s)].copy()  # the tap that is inside the image for every output
        for tap in range(k):
            if tap != before:
                # Outputs whose window has this tap inside the image.
                first = max(0, -((tap - before) // s))
                last = min(out.shape[axis], (size - 1 - tap + before) // s + 1)
                start = first * s + tap - before
                part = out[along(first, last)]
                np.maximum(part, x[along(start, start + (last - first) * s, s)], out=part)
        x = out
    return x


def max_pool_backward(x: np.ndarray, y: np.ndarray, dy: np.ndarray, k: int, s: int) -> np.ndarray:
    """Route each output's gradient to the first maximum of its window."""
    n, h, w, c = x.shape
    top, bottom = _same_pad(h, k, s)
    left, right = _same_pad(w, k, s)
    xp = np.pad(x, ((0, 0), (top, bottom), (left, right), (0, 0)), constant_values=-np.inf)
    dxp = np.zeros_like(xp)
    oh, ow = y.shape[1], y.shape[2]
    taken = np.zeros(y.shape, dtype=bool)
    for a in range(k):
        for b in range(k):
            cand = xp[:, a : a + s * oh : s, b : b + s * ow : s, :]
            hit = (cand == y) & ~taken
            taken |= hit
            dxp[:, a : a + s * oh : s, b : b + s * ow : s, :] += np.where(hit, dy, 0.0)
    return dxp[:, top : top + h, left : left + w, :]


def _channel_window_sum(v: np.ndarray, r: int) -> np.ndarray:
    total = v.copy()
    for shift in range(1, min(r, v.shape[-1] - 1) + 1):
        total[..., shift:] += v[..., :-shift]
        total[..., :-shift] += v[..., shift:]
    return total


def _inverse_power(d: np.ndarray, beta: float) -> np.ndarray:
    """``d ** -beta``; roots are several times faster than a general power."""
    return 1.0 / np.sqrt(d * np.sqrt(d)) if beta == 0.75 else d**-beta


def lrn(x: np.ndarray, spec: NetworkSpec) -> tuple[np.ndarray, np.ndarray]:
    """Local response normalization; returns (output, denominator base)."""
    d = spec.lrn_bias + spec.lrn_alpha * _channel_window_sum(x * x, spec.lrn_radius)
    return x * _inverse_power(d, spec.lrn_beta), d


def lrn_backward(x: np.ndarray, d: np.ndarray, g: np.ndarray, spec: NetworkSpec) -> np.ndarray:
    scaled = g * _inverse_power(d, spec.lrn_beta)
    inner = _channel_window_sum(scaled * x / d, spec.lrn_radius)
    return scaled - 2.0 * spec.lrn_alpha * spec.lrn_beta * x * inner


def relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0)


# --- network ------------------------------------------------------------------------


def dense_outputs(params: dict[str, np.ndarray], x: np.ndarray, spec: NetworkSpec) -> dict[str, np.ndarray]:
    """Outputs of the three dense layers for a batch ``x`` [N, H, W, C].

    The convolutions see few images at a time, the dense layers all of them.  A maximum
    is the same before and after bias and ReLU, which have fewer values to change after it."""
    p = {k: v.astype(x.dtype, copy=False) for k, v in params.items()}
    w1, w2 = p["conv1/weights"], p["conv2/weights"]
    kernels = [_tile_kernel(w) if _tiled(w) else None for w in (w1, w2)]
    flat = np.empty((len(x), spec.flat), x.dtype)
    for start in range(0, len(x), IMAGES):
        part = x[start : start + IMAGES]
        pooled = max_pool(conv_same(part, w1, kernel=kernels[0]), spec.pool, spec.pool_stride)
        normal, _ = lrn(relu(pooled + p["conv1/biases"]), spec)
        normal, _ = lrn(relu(conv_same(normal, w2, p["conv2/biases"], kernel=kernels[1])), spec)
        flat[start : start + IMAGES] = max_pool(normal, spec.pool, spec.pool_stride).reshape(len(part), -1)
    l3 = relu(flat @ p["local3/weights"] + p["local3/biases"])
    l4 = relu(l3 @ p["local4/weights"] + p["local4/biases"])
    return {"local3": l3, "local4": l4, "softmax_linear": l4 @ p["softmax_linear/weights"] + p["softmax_linear/biases"]}


def forward(params: dict[str, np.ndarray], x: np.ndarray, spec: NetworkSpec, keep: bool = False):
    """Logits of a batch ``x`` [N, H, W, C]; with ``keep`` also every stage's
    output and what the backward pass needs."""
    if not keep:
        return dense_outputs(params, x, spec)["softmax_linear"]
    dt = x.dtype
    p = {k: v.astype(dt, copy=False) for k, v in params.items()}
    c1, cols1 = conv_same(x, p["conv1/weights"], p["conv1/biases"], keep_cols=True)
    r1 = relu(c1)
    p1 = max_pool(r1, spec.pool, spec.pool_stride)
    n1, d1 = lrn(p1, spec)
    c2, cols2 = conv_same(n1, p["conv2/weights"], p["conv2/biases"], keep_cols=True)
    r2 = relu(c2)
    n2, d2 = lrn(r2, spec)
    p2 = max_pool(n2, spec.pool, spec.pool_stride)
    f = p2.reshape(p2.shape[0], -1)
    l3 = relu(f @ p["local3/weights"] + p["local3/biases"])
    l4 = relu(l3 @ p["local4/weights"] + p["local4/biases"])
    z = l4 @ p["softmax_linear/weights"] + p["softmax_linear/biases"]
    cache = {
        "x": x, "cols1": cols1, "conv1": r1, "pool1": p1, "d1": d1, "norm1": n1, "cols2": cols2,
        "conv2": r2, "d2": d2, "norm2": n2, "pool2": p2, "flat": f, "local3": l3, "local4": l4,
        "softmax_linear": z,
    }
    return z, cache


def softmax_cross_entropy(z: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-row loss and softmax probabilities, computed around the row maximum."""
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    s = e.sum(axis=1, keepdims=True)
    lse = m[:, 0] + np.log(s[:, 0])
    loss = lse - z[np.arange(len(labels)), labels]
    return loss, e / s


def backward(params: dict[str, np.ndarray], cache: dict, dz: np.ndarray, spec: NetworkSpec, factors: list | None = None) -> dict[str, np.ndarray]:
    """Gradients of the parameters given d(loss)/d(logits).

    With ``factors`` (a list), the gradient of ``local3/weights`` is left out; each row's
    input and output gradient of that layer, whose product it is, are appended instead."""
    dt = dz.dtype
    p = {k: v.astype(dt, copy=False) for k, v in params.items()}
    g = {}
    l4, l3, f = cache["local4"], cache["local3"], cache["flat"]
    g["softmax_linear/weights"] = l4.T @ dz
    g["softmax_linear/biases"] = dz.sum(axis=0)
    d4 = (dz @ p["softmax_linear/weights"].T) * (l4 > 0)
    g["local4/weights"] = l3.T @ d4
    g["local4/biases"] = d4.sum(axis=0)
    d3 = (d4 @ p["local4/weights"].T) * (l3 > 0)
    if factors is None:
        g["local3/weights"] = f.T @ d3
    else:
        factors.append(np.hstack((f, d3)))
    g["local3/biases"] = d3.sum(axis=0)
    dp2 = (d3 @ p["local3/weights"].T).reshape(cache["pool2"].shape)
    dn2 = max_pool_backward(cache["norm2"], cache["pool2"], dp2, spec.pool, spec.pool_stride)
    dr2 = lrn_backward(cache["conv2"], cache["d2"], dn2, spec)
    dc2 = dr2 * (cache["conv2"] > 0)
    dn1, g["conv2/weights"], g["conv2/biases"] = conv_backward(dc2, cache["cols2"], p["conv2/weights"])
    dp1 = lrn_backward(cache["pool1"], cache["d1"], dn1, spec)
    dr1 = max_pool_backward(cache["conv1"], cache["pool1"], dp1, spec.pool, spec.pool_stride)
    dc1 = dr1 * (cache["conv1"] > 0)
    _, g["conv1/weights"], g["conv1/biases"] = conv_backward(dc1, cache["cols1"], p["conv1/weights"], need_dx=False)
    return g


def weight_penalty(params: dict[str, np.ndarray], spec: NetworkSpec) -> float:
    """Sum over weighted layers of ``wd * sum(w^2) / 2``; biases never count."""
    total = 0.0
    for layer, wd in zip(WEIGHTED, spec.weight_decay):
        if wd:
            w = params[f"{layer}/weights"].astype(np.float64)
            total += wd * float(np.sum(w * w)) / 2.0
    return total


def images_to_nhwc(flat: np.ndarray, spec: NetworkSpec, layout: str = "hwc", dtype=np.float32) -> np.ndarray:
    """Pixel rows [N, H*W*C] (0-255) to scaled NHWC tensors.

    ``layout="hwc"`` reads each vector as H x W x C row-major, as stored;
    ``"chw"`` reads it as channel planes and transposes.
    """
    x = (flat.astype(np.float64) / 255.0).astype(dtype)
    if layout == "chw":
        return x.reshape(-1, spec.channels, spec.height, spec.width).transpose(0, 2, 3, 1)
    return x.reshape(-1, spec.height, spec.width, spec.channels)


def partial_gradients(params, images: np.ndarray, labels: np.ndarray, spec: NetworkSpec, slice_rows: int = 16,
                      layout: str = "hwc", dtype=np.float32, stats: dict | None = None, factors: list | None = None):
    """Sums over the given rows: (rows, loss sum, gradient sums).  Computed in
    slices so the unrolled convolution inputs stay small.  With ``stats`` (a
    dict), the smallest and largest value, zero count and value count of each
    weighted layer's output are accumulated into it as ``[lo, hi, zeros, n]``.
    ``factors`` is that of ``backward``."""
    grads = None
    loss_sum = 0.0
    n = len(labels)
    for start in range(0, n, slice_rows):
        xb = images_to_nhwc(images[start : start + slice_rows], spec, layout, dtype)
        yb = labels[start : start + slice_rows]
        z, cache = forward(params, xb, spec, keep=True)
        if stats is not None:
            for layer in WEIGHTED:
                v = cache[layer]
                a = stats.setdefault(layer, [np.inf, -np.inf, 0, 0])
                a[0] = min(a[0], float(v.min()))
                a[1] = max(a[1], float(v.max()))
                a[2] += int(np.count_nonzero(v == 0))
                a[3] += int(v.size)
        loss, prob = softmax_cross_entropy(z.astype(np.float64), yb)
        loss_sum += float(loss.sum())
        dz = prob
        dz[np.arange(len(yb)), yb] -= 1.0
        g = backward(params, cache, dz.astype(dtype), spec, factors)
        if grads is None:
            grads = {k: v.astype(np.float64) for k, v in g.items()}
        else:
            for k, v in g.items():
                grads[k] += v
    return n, loss_sum, grads


class Adam:
    """Adam with bias correction folded into the step size."""

    def __init__(self, lr: float = 1e-4, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps

    def update(self, params, grads, m, v, t: int):
        """One step at step number ``t`` (1-based); updates in place.

        Blocks that fit the processor's cache are several times faster than whole
        tensors, and need no further memory."""
        rate = self.lr * math.sqrt(1.0 - self.beta2**t) / (1.0 - self.beta1**t)
        for k in grads:
            whole = [np.ascontiguousarray(x[k]) for x in (params, m, v)]
            params[k], m[k], v[k] = whole
            flat = [x.reshape(-1) for x in (grads[k], *whole)]
            for start in range(0, flat[0].size, BLOCK):
                g, p, m_, v_ = (x[start : start + BLOCK] for x in flat)
                m_[:] = self.beta1 * m_ + (1.0 - self.beta1) * g
                v_[:] = self.beta2 * v_ + (1.0 - self.beta2) * g * g
                p -= rate * m_ / (np.sqrt(v_) + self.eps)


def init_params(spec: NetworkSpec, seed: int) -> dict[str, np.ndarray]:
    """Truncated-normal weights (redrawn beyond 2 sigma) and constant biases,
    each tensor from its own seeded stream."""
    out = {}
    for li, (layer, (wshape, bshape)) in enumerate(spec.shapes().items()):
        rng = np.random.default_rng([seed, li])
        std = spec.weight_std[li]
        size = int(np.prod(wshape))
        vals = rng.standard_normal(size)
        bad = np.abs(vals) > 2.0
        while bad.any():
            vals[bad] = rng.standard_normal(int(bad.sum()))
            bad = np.abs(vals) > 2.0
        out[f"{layer}/weights"] = (vals * std).astype(np.float32).reshape(wshape)
        out[f"{layer}/biases"] = np.full(bshape, spec.bias_init[li], dtype=np.float32)
    return out
