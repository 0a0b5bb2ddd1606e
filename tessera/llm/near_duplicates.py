"""Groups of documents that share most of their word shingles.

An LSH forest proposes candidates: each tree sorts all MinHash signatures in an
order of its own, and every document meets those next to it with the longest
common prefix.  Where few documents agree, a short prefix is enough; where many
do, only deeper agreement brings two together, so the depth adapts by region.
Links are then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans as S
from tessera.llm.components import components, local_components
from tessera.llm.staging import id_and_text, staged
from tessera.session import table

TREES, DEPTH, MIN_DEPTH, NEIGHBOURS = 20, 8, 4, 8
#: Signature values compared before two documents become candidates, and how many must agree.
SKETCH, AGREE = 64, 32
#: Slots of the map of candidate ids: 4,096 rows of 4 KB, so at most 16 MB are broadcast.
SLOTS, SLOTS_A_ROW = 1 << 27, 1 << 15
#: Documents compared exhaustively at once, and those that all blocks of a larger cluster share.
BLOCK, PIVOTS = 512, 64

_HASHES = TREES * MIN_DEPTH + SKETCH
_SALTS = np.random.default_rng(7).integers(1, 1 << 63, (_HASHES, 1), dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every ``width`` consecutive words of each text, A-Z lowered.

    A text of fewer words has their whole sequence as its one shingle.
    """
    starts, ends, rows = S.word_spans(data, offsets, S.NOT_SPACE)
    words = S.SpanHash(data, fold_case=True)(starts, ends)
    cuts = np.searchsorted(rows, np.arange(len(offsets)))
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        n = min(width, b - a)
        code = np.full(max(0, b - a - n + 1) if n else 0, np.uint64(n))
        for k in range(n):
            code = S.mix(code * np.uint64(3) + words[a + k : a + k + len(code)])
        out.append(np.unique(code))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low 16 bits of the smallest value under each hash function."""
    low = np.full(_HASHES, np.uint64(0xFFFFFFFFFFFFFFFF))
    for k in range(0, len(shingles), 1024):
        part = shingles[None, k : k + 1024] * _SALTS
        part ^= part >> np.uint64(29)
        low = np.minimum(low, (part * np.uint64(0xBF58476D1CE4E5B9)).min(1))
    return (low >> np.uint64(40)).astype(">u2")


def _sign(width: int):
    """Task function: size, fingerprint and signature of each text's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in S.text_chunks(batches):
            sets = shingle_sets(data, offsets, width)
            # Two independent sums name a set; equal sets have equal names.
            names = [None if not len(s) else np.array([S.mix(s).sum(), S.mix(s ^ np.uint64(0x5555)).sum()]).tobytes() for s in sets]
            signed = [None if not len(s) else signature(s).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()), pa.array(signed, pa.binary())],
                                             ["doc_id", "n_shingles", "name", "signature"])

    return run


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree and document: its sort key in that tree, and the sketch that all trees share."""
    for batch in batches:
        for k in range(0, batch.num_rows, 2000):
            rows = batch.slice(k, 2000)
            values = np.frombuffer(b"".join(rows.column(1).to_pylist()), ">u2").reshape(rows.num_rows, _HASHES)
            # Four bits of each value: chance agreement is 1 in 16, far below the share asked for.
            low = (values[:, -SKETCH:] & 15).astype(np.uint8)
            sketch = pa.array([v.tobytes() for v in low[:, ::2] << 4 | low[:, 1::2]], pa.binary())
            for tree in range(TREES):
                order = (np.arange(DEPTH) + tree * MIN_DEPTH) % (TREES * MIN_DEPTH)
                keys = pa.array([bytes([tree]) + v.tobytes() for v in np.ascontiguousarray(values[:, order])], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, rows.column(0), sketch], ["key", "id", "sketch"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links between documents that stand close in the sorted order, as stars of their local components."""
    before = None
    for batch in batches:
        batch = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks().to_batches()[0]
        n = batch.num_rows
        keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(n, -1)[:, : 1 + 2 * MIN_DEPTH]
        packed = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(n, SKETCH // 2)
        sketches = np.concatenate((packed >> 4, packed & 15), 1)
        ids = batch.column(1).to_numpy()
        pairs = []
        for step in range(1, min(NEIGHBOURS, n - 1) + 1):
            a = np.flatnonzero((keys[step:] == keys[:-step]).all(1))
            a = a[(sketches[a] == sketches[a + step]).sum(1) >= AGREE]
            pairs.append((a, a + step))
        if pairs:
            root = local_components(n, *(np.concatenate(x) for x in zip(*pairs)))
            tied = np.flatnonzero(root != np.arange(n))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])
        before = batch.slice(max(0, n - NEIGHBOURS))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets."""
    sizes = [len(s) for s in (*left, *right)]
    values, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    is_left = owner < len(left)
    shared = (np.bincount(codes[is_left], minlength=len(values)) > 0) & (np.bincount(codes[~is_left], minlength=len(values)) > 0)
    column = np.cumsum(shared) - 1
    keep = shared[codes]
    order = np.argsort(column[codes[keep]], kind="stable")
    owner, places = owner[keep][order], column[codes[keep]][order]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(places, [low, low + 4096]))
        has = np.zeros((len(sizes), 4096), np.float32)
        has[owner[part], places[part] - low] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out


def _confirm(width: int, percent: int):
    """Task function: exact links within each bin, as stars of their local components.

    A bin holds the rows of one ``bin`` value, side by side.  Rows with ``asks`` are
    compared with all others of the bin.
    """

    def links(rows: pa.Table) -> pa.RecordBatch | None:
        data, offsets = S.buffer_of(rows.column("text").combine_chunks())
        sets = shingle_sets(data, offsets, width)
        ids, asks = rows.column("id").to_numpy(), np.flatnonzero(rows.column("asks").to_numpy(zero_copy_only=False))
        sizes = np.array([len(s) for s in sets])
        both = _overlaps([sets[k] for k in asks], sets)
        a, b = np.nonzero(100 * both >= percent * (sizes[asks][:, None] + sizes[None, :] - both))
        root = local_components(len(ids), asks[a], b)
        tied = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            bins = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(bins[1:] != bins[:-1]) + 1).tolist(), len(bins)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and a < b and held[-1].column(0)[0].as_py() != bins[a]:
                    yield links(pa.Table.from_batches(held))
                    held = []
                if a < b:
                    held.append(batch.slice(a, b - a))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose id is in ``ids``, and few others, found without a shuffle of texts.

    Ids are marked in a bitmap of fixed size.  Up to some ten million ids almost no
    other text passes; with far more, the map fills up and only stops helping.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    row, place = F.floor(slot / SLOTS_A_ROW), slot % SLOTS_A_ROW
    marks = ids.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    return texts.withColumn("row", row).join(F.broadcast(marks), "row").where(F.getbit(byte, (place % 8).cast("int")) == 1).select("id", "text")


def _links_in_bins(bins: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    dealt = bins.join(_texts_of(bins, texts), "id").select("bin", "id", "asks", "text").repartition("bin").sortWithinPartitions("bin")
    return staged(dealt.mapInArrow(_confirm(width, percent), "a bigint, b bigint"), "links")


def _exact_links(clusters: DataFrame, texts: DataFrame, width: int, percent: int, block: int, pivots: int) -> DataFrame:
    """All links within candidate clusters, up to those that join what is joined already.

    A cluster of at most ``block`` documents is compared at once.  A larger one is
    dealt into blocks that share ``pivots`` documents; that ties most of it
    together.  Whatever is not tied to the cluster's largest group is then compared
    with every member, block by block, so no link is lost.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    members = staged(clusters.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("cluster"), "n"), "clusters")
    spread = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block))
    bins = members.select("id", F.xxhash64("cluster", F.when(F.col("n") > block, spread).otherwise(0)).alias("bin"), F.lit(True).alias("asks"))
    large = members.where(F.col("n") > block)
    if large.isEmpty():
        return _links_in_bins(bins, texts, width, percent)
    # A hash threshold picks about ``pivots`` members without sorting a cluster.
    chosen = large.where(F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < pivots)
    copies = chosen.select("id", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / block) - 1)).alias("k"), "cluster").select("id", F.xxhash64("cluster", "k").alias("bin"), F.lit(True).alias("asks"))
    links = _links_in_bins(bins.union(copies).distinct(), texts, width, percent)
    groups = components(links).withColumnsRenamed({"node": "id", "component": "group"})
    grouped = large.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    largest = grouped.groupBy("cluster", "group").count().groupBy("cluster").agg(F.max(F.struct("count", "group")).alias("top")).select("cluster", F.col("top.group").alias("top"))
    loose = staged(grouped.join(largest, "cluster").where("group <> top").select("id", "cluster", "n"), "loose")
    if loose.isEmpty():
        return links
    count = loose.groupBy("cluster").agg(F.count("*").alias("m"))
    asks = loose.join(count, "cluster").select("id", "cluster", F.pmod(F.xxhash64("id", F.lit(2)), F.ceil(F.col("m") / block)).alias("i"), F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / block) - 1)).alias("j"), F.lit(True).alias("asks"))
    told = large.join(count, "cluster").select("id", "cluster", F.explode(F.sequence(F.lit(0), F.ceil(F.col("m") / block) - 1)).alias("i"), spread.alias("j"), F.lit(False).alias("asks"))
    rest = asks.union(told).groupBy(F.xxhash64("cluster", "i", "j").alias("bin"), "id").agg(F.max("asks").alias("asks"))
    return links.union(_links_in_bins(rest, texts, width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK, pivots: int = PIVOTS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when ``percent`` of the union of their ``width``-word
    shingle sets is shared; a component is everything links connect, named by its
    smallest id, and that document is kept.  Equal sets become one before anything
    is compared, so thousands of copies cost no more than one.  A text without words
    is linked with nothing.  Rows that share an id count as one document, and a row
    without an id stands alone, with a null component, and is kept.

    Two documents at exactly 80 % miss each other in all trees about once in
    40,000 times when sparse regions surround them.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    signed = staged(docs.mapInArrow(_sign(width), "doc_id bigint, n_shingles bigint, name binary, signature binary"), "signatures")
    classes = staged(signed.where("name IS NOT NULL AND doc_id IS NOT NULL").groupBy("name").agg(F.min(F.struct("doc_id", "signature")).alias("first"), F.count("*").alias("n")).select("name", "n", "first.*"), "classes")
    forest = classes.select(F.col("doc_id").alias("id"), "signature").mapInArrow(_trees, "key binary, id bigint, sketch binary")
    near = forest.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_neighbours, "a bigint, b bigint")
    clusters = components(staged(near, "candidates"))
    links = _exact_links(clusters, docs.select(F.col("doc_id").alias("id"), "text"), width, percent, block, pivots)
    copies = signed.join(classes.where("n > 1").select("name", F.col("doc_id").alias("first")), "name").select("doc_id", "first").where("doc_id <> first")
    groups = components(links.union(copies))
    named = signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of neighbouring words."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2)
