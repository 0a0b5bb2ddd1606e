"""Short codes for vectors: each is cut into parts, and each part named by its nearest codebook entry.

Codebooks come from k-means over the parts.  Points never change between rounds,
so each block of vectors gets a metric tree per part once, built from the middle
out: anchors are spread over the points, merged upwards into one ball and split
further below.  A ball knows the sum and count of its points.  In a round it takes
the list of entries that could still win from its parent and strikes out those that
lose everywhere inside it.  When one is left, the ball belongs to it as a whole and
its cached sum is all that is read.  Only leaves that lie between entries look at
points.  All sums and deciding distances are integers, so results are exact and do
not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import staged
from tessera.session import ship_package, table

SCALE = 4096
#: Vectors that share one set of trees, and points that a ball may hold without being split.
BLOCK, LEAF = 4096, 64


@dataclass
class Trees:
    """Balls of one part.  A ball's points are ``order[low:high]``; a leaf has no children (-1)."""

    order: np.ndarray
    spans: np.ndarray = field(default=None)  # (balls, 4): low, high, left, right
    centres: np.ndarray = field(default=None)
    radii: np.ndarray = field(default=None)
    sums: np.ndarray = field(default=None)


def _anchors(points: np.ndarray) -> np.ndarray:
    """Owner of each point: every new anchor is the point farthest from its own, and takes all that are nearer to it."""
    owner = np.zeros(len(points), np.int64)
    reach = ((points - points[0]) ** 2).sum(1)
    for anchor in range(1, math.isqrt(len(points))):
        far = int(reach.argmax())
        if reach[far] == 0:
            break
        distance = ((points - points[far]) ** 2).sum(1)
        nearer = distance < reach
        owner[nearer] = anchor
        reach[nearer] = distance[nearer]
    return owner


class _Planter:
    """Grows the tree over one part of a block."""

    def __init__(self, points: np.ndarray):
        self.points, self.exact = points.astype(np.float64), points
        self.centres, self.radii, self.sums, self.counts, self.children, self.members = [], [], [], [], [], []

    def _ball(self, centre, radius, total, count, children=(-1, -1), members=None) -> int:
        for column, value in zip((self.centres, self.radii, self.sums, self.counts, self.children, self.members), (centre, radius, total, count, children, members)):
            column.append(value)
        return len(self.radii) - 1

    def grow(self, members: np.ndarray) -> int:
        points = self.points[members]
        owner = _anchors(points) if len(members) > LEAF else np.zeros(len(members), np.int64)
        if not owner.any():
            centre = points.mean(0)
            radius = math.sqrt(((points - centre) ** 2).sum(1).max())
            return self._ball(centre, radius, self.exact[members].sum(0), len(members), members=members)
        return self._merge([self.grow(members[owner == a]) for a in np.unique(owner)])

    def _merge(self, balls: list[int]) -> int:
        """Join the two balls that fit into the smallest common one, until one is left."""
        n = len(balls)
        balls, alive = np.array(balls), np.ones(n, bool)
        centres, radii = np.array([self.centres[b] for b in balls]), np.array([self.radii[b] for b in balls])
        counts = np.array([self.counts[b] for b in balls], float)

        def common(i: int) -> np.ndarray:
            apart = np.sqrt(((centres - centres[i]) ** 2).sum(1))
            share = counts / (counts + counts[i])
            size = np.maximum(share * apart + radii[i], (1 - share) * apart + radii)
            size[~alive] = np.inf
            size[i] = np.inf
            return size

        sizes = np.stack([common(i) for i in range(n)])
        for _ in range(n - 1):
            i, j = divmod(int(sizes.argmin()), n)
            a, b = int(balls[i]), int(balls[j])
            count = self.counts[a] + self.counts[b]
            centres[i] = (centres[i] * counts[i] + centres[j] * counts[j]) / count
            radii[i], counts[i] = sizes[i, j], count
            balls[i] = self._ball(centres[i].copy(), radii[i], self.sums[a] + self.sums[b], count, (a, b))
            alive[j] = False
            sizes[j] = sizes[:, j] = np.inf
            sizes[i] = sizes[:, i] = common(i)
        return int(balls[i])

    def tree(self) -> Trees:
        """The finished tree, with the points of each ball next to each other; the root is the last ball."""
        root = self.grow(np.arange(len(self.points)))
        spans, order, todo, low = np.zeros((root + 1, 4), np.int32), [], [root], 0
        spans[:, 2:] = self.children
        while todo:
            ball = todo.pop()
            spans[ball, :2] = low, low + self.counts[ball]
            if self.members[ball] is None:
                todo += self.children[ball][::-1]
            else:
                order.append(self.members[ball])
                low += self.counts[ball]
        return Trees(np.concatenate(order).astype(np.uint16), spans, np.array(self.centres), np.array(self.radii), np.array(self.sums))


def settle(tree: Trees, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point, ties to the lower index.

    Returns wholly owned balls with their entries, then the remaining points with theirs.
    """
    exact, norms = entries.astype(np.int64), (entries.astype(np.int64) ** 2).sum(1)
    entries = entries.astype(np.float64)
    apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2))
    # An entry equal to an earlier one never wins.
    first = ~(np.tril(apart == 0, -1).any(1))
    balls, listed = np.array([len(tree.radii) - 1]), first[None]
    owned, owners, left, nearest = [], [], [], []
    while len(balls):
        distance = ((tree.centres[balls][:, None] - entries) ** 2).sum(2)
        distance[~listed] = np.inf
        best = distance.argmin(1)
        low = distance[np.arange(len(balls)), best]
        # Inside a ball, the lead of one entry over another changes by at most twice the radius times their distance.
        slack = 1e-9 * (1 + low + tree.radii[balls] ** 2)
        listed = listed & (distance - low[:, None] <= 2 * tree.radii[balls][:, None] * apart[best] * (1 + 1e-9) + slack[:, None])
        alone = listed.sum(1) == 1
        owned.append(balls[alone])
        owners.append(best[alone])
        balls, listed = balls[~alone], listed[~alone]
        spans = tree.spans[balls]
        leaf = spans[:, 2] < 0
        sizes = spans[leaf, 1] - spans[leaf, 0]
        rows = tree.order[np.repeat(spans[leaf, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        score = norms - 2 * (points[rows].astype(np.int64) @ exact.T)
        score[~np.repeat(listed[leaf], sizes, axis=0)] = np.iinfo(np.int64).max
        left.append(rows)
        nearest.append(score.argmin(1))
        balls, listed = spans[~leaf, 2:].T.ravel(), np.concatenate([listed[~leaf]] * 2)
    return tuple(np.concatenate(c).astype(np.int64) for c in (owned, owners, left, nearest))


def _pack(points: np.ndarray, parts: int) -> bytes:
    arrays = {"points": points}
    for p, part in enumerate(np.split(points, parts, axis=1)):
        arrays |= {f"{name}{p}": value for name, value in vars(_Planter(part).tree()).items()}
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpack(block: bytes, parts: int) -> Iterator[tuple[Trees, np.ndarray]]:
    arrays = np.load(io.BytesIO(block))
    for p, points in enumerate(np.split(arrays["points"], parts, axis=1)):
        yield Trees(*(arrays[f"{name}{p}"] for name in ("order", "spans", "centres", "radii", "sums"))), points


def whole_numbers(values: np.ndarray, limit: int) -> np.ndarray:
    """``floor(SCALE * x)``, held to the range in which squared distances fit 64 bits."""
    return np.clip(np.floor(SCALE * values.astype(np.float64)), -limit, limit).astype(np.int64)


def _plant(parts: int, limit: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(k, BLOCK)
                n = rows.num_rows
                points = whole_numbers(rows.column(2).flatten().to_numpy(zero_copy_only=False).reshape(n, -1), limit)
                if np.abs(points).max() < 1 << 31:
                    points = points.astype(np.int32)
                ids, groups = (pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays([c])) for c in rows.columns[:2])
                yield pa.RecordBatch.from_arrays([ids, groups, pa.array([_pack(points, parts)], pa.binary())], ["ids", "groups", "block"])

    return run


def _tally(books: np.ndarray) -> Callable:
    """Sum and count of the parts nearest to each entry, one row per component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for block in batch.column(0):
                for p, (tree, points) in enumerate(_unpack(block.as_py(), len(books))):
                    balls, owners, rows, nearest = settle(tree, points, books[p])
                    np.add.at(sums[p], owners, tree.sums[balls])
                    np.add.at(sums[p], nearest, points[rows])
                    counts[p] += np.bincount(owners, tree.spans[balls, 1] - tree.spans[balls, 0], books.shape[1]).astype(np.int64)
                    counts[p] += np.bincount(nearest, minlength=books.shape[1])
        places = np.arange(sums.size, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), books.shape[2]))], ["place", "total", "n"])

    return run


def _encode(books: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, groups = batch.column(0)[k].values, batch.column(1)[k].values
                codes, error = np.zeros((len(ids), len(books)), np.uint8), np.zeros(len(ids), np.int64)
                for p, (tree, points) in enumerate(_unpack(batch.column(2)[k].as_py(), len(books))):
                    balls, owners, rows, nearest = settle(tree, points, books[p])
                    codes[rows, p] = nearest
                    for (low, high), owner in zip(tree.spans[balls, :2], owners):
                        codes[tree.order[low:high], p] = owner
                    error += ((points - books[p][codes[:, p]]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, groups, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["id", "grp", "code", "error"])

    return run


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
    id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x components of a part).

    The first result has ``id``, ``grp`` (the value of ``group_col``), ``code``
    (one byte per part) and ``error``, the squared distance between the vector and
    what its code stands for, in units of ``1 / SCALE`` squared.

    Codebooks start as the vectors with the smallest ids; with fewer rows than
    ``entries`` they are shorter.  Vectors that are null, empty or hold a null or
    non-finite component are left out, as are those whose length differs from that
    of the smallest id.  Rows that share an id are separate vectors; null ids come
    last.  Components beyond about 46,000 (for 64 of them) count as that limit.  An
    empty table gives no codes and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so at most 256 entries")
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col("vector")
    usable = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = vectors.select(vectors[id_col].alias("id"), vectors[group_col].alias("grp"), vectors[vector_col].cast("array<double>").alias("vector")).where(usable)
    firsts = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    width = len(firsts[0].vector) if firsts else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    limit = math.isqrt((2**63 - 1) // width) // 2
    if any(len(r.vector) != width for r in firsts):
        firsts = rows.where(F.size(vector) == width).orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    start = whole_numbers(np.array([r.vector for r in firsts]).reshape(-1, width), limit)
    books = np.ascontiguousarray(start.reshape(len(firsts), parts, width // parts).swapaxes(0, 1))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "grp")]
    blocks = staged(rows.where(F.size(vector) == width).mapInArrow(_plant(parts, limit), f"ids array<{kinds[0]}>, groups array<{kinds[1]}>, block binary"), "vector-trees")
    for _ in range(rounds if firsts else 0):
        found = blocks.select("block").mapInArrow(_tally(books), "place bigint, total bigint, n bigint")
        # One row per codebook component, however many vectors there are.
        new = books.ravel().copy()
        for place, total, n in found.groupBy("place").agg(F.sum("total"), F.sum("n").alias("n")).where("n > 0").collect():
            new[place] = total // n
        books = new.reshape(books.shape)
    return blocks.mapInArrow(_encode(books), f"id {kinds[0]}, grp {kinds[1]}, code binary, error bigint"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"))
    codes = staged(codes, "vector-codes")
    totals = codes.groupBy(F.col("grp").alias("label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("grp").eqNullSafe(F.col("label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
