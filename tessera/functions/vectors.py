"""Column expressions over image and label vectors.

Every function takes and returns ``Column`` objects built from Spark's own
functions, so they run inside the JVM and keep Catalyst's pushdown and pruning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schema import CHANNELS, HEIGHT, PLANE, WIDTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_hot(label: Column | str, width: int) -> Column:
    """Dense one-hot vector of doubles: 1.0 at index ``label``, 0.0 elsewhere.

    No category is dropped.  The caller filters out null or out-of-range ids;
    such an id gives an all-zero vector here.
    """
    lab = _col(label)
    return F.array(*[F.when(lab == k, F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(width)])


def scale_pixels(image: Column | str) -> Column:
    """Pixels as single-precision floats in [0, 1]: ``float(x / 255)``."""
    return F.transform(_col(image), lambda x: (x / F.lit(255.0)).cast("float"))


def planar_to_hwc(
    image: Column | str, height: int = HEIGHT, width: int = WIDTH, channels: int = CHANNELS
) -> Column:
    """Reorder a channel-planar vector (all of plane 0, then plane 1, ...) into
    height-width-channel order: ``out[(y*W + x)*C + c] = in[c*H*W + y*W + x]``."""
    img = _col(image)
    plane = height * width
    n = plane * channels
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.element_at(img, (i % channels) * plane + F.floor(i / channels).cast("int") + 1),
    )


def argmax(vec: Column | str) -> Column:
    """Zero-based index of the first largest element (null for an empty vector)."""
    v = _col(vec)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def logsumexp(vec: Column | str) -> Column:
    """``ln(sum(exp(z)))`` computed around the maximum, so large values do not overflow."""
    z = _col(vec)
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Softmax cross-entropy of ``logits`` against class id ``label``."""
    z = _col(logits)
    return logsumexp(z) - F.element_at(z, _col(label) + 1)


def top_probability(logits: Column | str) -> Column:
    """Largest softmax probability of a logit vector: ``exp(max - logsumexp)``."""
    z = _col(logits)
    return F.exp(F.array_max(z) - logsumexp(z))


def channel_slice(image: Column | str, channel: int) -> Column:
    """Values of one colour plane of a channel-planar vector."""
    return F.slice(_col(image), channel * PLANE + 1, PLANE)


def sum_of_squares(vec: Column | str) -> Column:
    return F.aggregate(_col(vec), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def array_total(vec: Column | str) -> Column:
    return F.aggregate(_col(vec), F.lit(0.0), lambda acc, x: acc + x.cast("double"))
