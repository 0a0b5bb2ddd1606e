"""A Merkle manifest of a data set: one root digest, and a proof for every row.

Rows are leaves.  Within a group (a source) they stand in order of their id, and
runs of three neighbours become one node until a single one, the subroot, is left.
The subroots are rolled up to the root in the same way.  A row together with its
siblings on the way up proves that it belongs to the root, without any other row.

The digits of a row's rank, to base three, say which run it belongs to on each
level.  So a level is one ``groupBy`` on the digits that are left, which nests the
nodes of a run in their parent.  Blocks of ``FAN ** DIGITS`` leaves are rolled up
whole; their tops are the leaves of the next tier, so no row ever holds more than
one block, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import staged
from tessera.operators.ordering import ordinals
from tessera.session import checkpoint_root

FAN, DIGITS = 3, 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as ``-`` when null, else its UTF-8 length, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    marked = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """(grp, block, node) for ``nodes`` (grp, rank, digest, item): each block as one tree of structs.

    A level is hashed only while its group has several nodes.  Later blocks imply
    a full first one, so a block's own size decides.
    """
    digits = [f"d{level}" for level in range(DIGITS)]
    rows = nodes.select(
        "grp", F.expr(f"rank div {FAN**DIGITS}").alias("block"),
        *(F.expr(f"rank div {FAN**level} % {FAN}").alias(d) for level, d in enumerate(digits)),
        F.struct("digest", "item").alias("node"),
    ).repartition("grp", "block")
    rows = rows.withColumn("size", F.count("*").over(Window.partitionBy("grp", "block")))
    for level, digit in enumerate(digits):
        keys = ["grp", "block", "size", *digits[level + 1 :]]
        runs = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digit, "node")))["node"].alias("children"))
        joined = F.array_join(F.col("children")["digest"], "")
        hashed = (F.col("block") > 0) | (F.col("size") > FAN**level)
        rows = runs.select(*keys, F.struct(
            F.when(hashed, F.sha2(joined, 256)).otherwise(joined).alias("digest"), hashed.alias("hashed"), "children").alias("node"))
    return rows.select("grp", "block", "node")


def _leaves(node: Column, above: Column, level: int = DIGITS) -> Column:
    """All leaves of a tree with what stands before and after them on each level, lowest first."""
    if level == 0:
        return F.array(F.struct(node["digest"].alias("digest"), node["item"].alias("item"), above.alias("siblings")))
    joined = F.array_join(node["children"]["digest"], "")

    def below(child: Column, place: Column) -> Column:
        step = F.struct(F.substr(joined, F.lit(1), place * 64).alias("before"), F.substr(joined, place * 64 + 65).alias("after"))
        steps = F.filter(F.array(step), lambda _: node["hashed"])
        return _leaves(child, F.concat(steps, above), level - 1)

    return F.flatten(F.transform(node["children"], below))


def _proofs(nodes: DataFrame, one_group: bool = False) -> DataFrame:
    """(item, digest, subroot, root, siblings) for ``nodes`` (grp, rank, digest, item)."""
    blocks = staged(_rolled_up(nodes), "manifest-blocks")
    tops = blocks.select("grp", "block", F.col("node.digest").alias("digest"))
    place = F.struct("grp", "block").alias("item")
    if not tops.where("block > 0").isEmpty():
        higher = _proofs(tops.select("grp", F.col("block").alias("rank"), "digest", place), one_group)
    elif not one_group:
        ranked = ordinals(tops, [], ["grp", "block", "digest"], "rank")
        higher = _proofs(ranked.select(F.lit("").alias("grp"), "rank", "digest", place), one_group=True)
        higher = higher.withColumn("subroot", F.col("digest"))
    else:
        higher = tops.select(place, F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast("array<struct<before:string,after:string>>").alias("siblings"))
    # Each block meets the way from its top to the root: two rows a key, so grouping serves as the join.
    both = blocks.select("grp", "block", "node").unionByName(
        higher.select("item.*", F.struct("subroot", "root", "siblings").alias("way")), allowMissingColumns=True)
    met = both.groupBy("grp", "block").agg(F.first("node", True).alias("node"), F.first("way", True).alias("way"))
    leaf = met.select("way", F.explode(_leaves(F.col("node"), F.col("way.siblings"))).alias("leaf"))
    return leaf.select("leaf.item", "leaf.digest", "way.subroot", "way.root", "leaf.siblings")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with the given siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def build_manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, siblings) for every row of ``docs``, which has the columns ``FIELDS``.

    ``siblings`` lists, from the leaf up, the digests that stand before and after a
    node in its run.  With ``received``, the name of a column that holds each text
    as it arrived, ``folded_root`` is the root which that text leads to, and
    ``verified`` tells whether it is the right one.

    Null fields are marked as such and differ from empty ones.  Null sources form a
    group of their own, the first.  Rows that share an id stand in order of their
    digests, and equal rows are leaves each.  A lone row is its own subroot.  An
    empty table gives no rows.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    fields = [docs[f] for f in FIELDS]
    arrived = leaf_digest([*fields[:-1], docs[received]]) if received else F.lit(None).cast("string")
    # "" comes before every marked name, so null sources come first and no key is null.
    source = F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit(""))
    leaves = staged(docs.select(source.alias("grp"), docs["doc_id"], leaf_digest(fields).alias("digest"), arrived.alias("arrived")), "manifest-leaves")
    ranked = ordinals(leaves, ["grp"], ["doc_id", "digest", "arrived"], "rank")
    proofs = _proofs(ranked.select("grp", "rank", "digest", F.struct("doc_id", "arrived").alias("item")))
    out = proofs.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "item.arrived")
    if received:
        out = out.withColumn("folded_root", folded(F.col("arrived"), F.col("siblings"))).withColumn("verified", F.col("folded_root") == F.col("root"))
    return out.drop("arrived")


def proof_digest(siblings: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
