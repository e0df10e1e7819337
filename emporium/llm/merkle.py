"""Tamper-evident manifest of a corpus: hash trees, and a proof for each document.

Each document is a leaf; the leaves of a language form a binary tree in order
of ``doc_id``, and the languages' roots form one more.  Builders each take an
aligned run of leaves and append the nodes of their subtree to a log in the
order in which they are complete: children before parents, left before right.
How many nodes lie before a given one follows from the sizes of the subtrees
before it, so a proof reads its siblings from computed places in the log,
without searching.  The roots of the runs are the leaves of the next tier.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels that one builder completes, so it takes up to 2**12 nodes.
LEVELS = 12
#: Of the row number that Spark gives, these bits count within a partition.
ROW_BITS = 33
PROOF = "array<struct<left:boolean,digest:string>>"


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns, each written as its length in bytes, ``:`` and its value; NULL is ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def grow(leaves: Sequence[str], levels: int) -> list[str]:
    """Log of a subtree with ``levels`` levels above up to ``2**levels`` leaves; its root comes last.

    A node that has no sibling, as the leaves ran out, becomes a parent alone.
    """
    log: list[str] = []
    waiting: list[str | None] = [None] * levels
    for node in leaves:
        log.append(node)
        for level in range(levels):
            left, waiting[level] = waiting[level], None
            if left is None:
                waiting[level] = node
                break
            node = parent(left, node)
            log.append(node)
    edge = None
    for left in waiting:
        alone = [node for node in (left, edge) if node is not None]
        if alone:
            edge = parent(*alone)
            log.append(edge)
    return log


def position(level: int, number: int, leaves: int) -> int:
    """Place in the log of the node ``number`` (from 0) of a level, in a subtree of ``leaves`` leaves."""
    end = (number + 1) << level
    if end <= leaves:
        # Complete with its last leaf; m leaves have 2m - (ones of m) complete nodes.
        return 2 * (end - 1) - (end - 1).bit_count() + level
    lowest_set = (leaves & -leaves).bit_length() - 1
    return 2 * leaves - leaves.bit_count() + level - lowest_set - 1


def siblings(log: Sequence[str], leaf: int, leaves: int, levels: int) -> list[dict]:
    """The other node of each run on the way from a leaf to the root; a NULL digest where there is none."""
    path = []
    for level in range(levels):
        other = (leaf >> level) ^ 1
        there = other << level < leaves
        path.append({"left": bool(other < leaf >> level), "digest": log[position(level, other, leaves)] if there else None})
    return path


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""

    def climb(node: Column, step: Column) -> Column:
        other = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, leaf, climb)


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Each row's ``place`` (from 0) in its ``tree`` by ``order``, and the tree's ``total``.

    Rows are sorted in ranges; what comes before a range is added up per range, so a tree of any size is spread evenly.
    The leaves are stored first, as finding the ranges reads them once more.
    """
    ranged = leaves.checkpoint().repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Stored, since a repeated task could deal the ranges anew.
    ranged = ranged.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", ROW_BITS)
    runs = ranged.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("total")
    )
    placed = ranged.withColumn("part", part).join(runs, ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _height(total: int, levels: int) -> int:
    """Levels above the leaves in a builder's subtree: fewer if the whole tree of ``total`` leaves is lower."""
    return min(levels, (total - 1).bit_length())


def append_logs(nodes: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Write the logs of all trees of ``nodes`` (``tree``, ``place``, ``total``, ``digest``), tier by tier.

    The last tier has one block per tree, whose last node is the tree's root.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        log = grow(table["digest"].to_pylist(), _height(table["total"][0].as_py(), levels))
        key = {name: table[name].slice(0, 1) for name in ("tree", "block", "total")}
        return pa.table(key | {"nodes": pa.array([log], pa.list_(pa.string()))})

    tiers: list[DataFrame] = []
    while True:
        path = f"{folder}/tier={len(tiers)}"
        blocks = nodes.select("tree", F.shiftright("place", levels).alias("block"), "place", "total", "digest").groupBy("tree", "block")
        blocks.applyInArrow(build, "tree string, block long, total long, nodes array<string>").write.parquet(path)
        log = nodes.sparkSession.read.parquet(path)
        tiers.append(log)
        if log.where("block > 0").isEmpty():
            return tiers
        runs = F.shiftright(F.col("total") + (1 << levels) - 1, levels)
        nodes = log.select("tree", F.col("block").alias("place"), runs.alias("total"), F.element_at("nodes", -1).alias("digest"))


def extract_proofs(nodes: DataFrame, log: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Add to each of ``nodes`` (``tree``, ``place``) its ``proof``: siblings in its block, then those ``above`` the block."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)

    def read(key, table: pa.Table, logs: pa.Table) -> pa.Table:
        nodes, rest = logs["nodes"][0].as_py(), logs["proof"][0].as_py()
        total, first = logs["total"][0].as_py(), logs["block"][0].as_py() << levels
        leaves, height = min(total - first, 1 << levels), _height(total, levels)
        proofs = [siblings(nodes, place - first, leaves, height) + rest for place in table["place"].to_pylist()]
        kind = pa.list_(pa.struct([("left", pa.bool_()), ("digest", pa.string())]))
        return table.drop_columns("block").append_column("proof", pa.array(proofs, kind))

    asked = nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")
    known = log.join(above, ["tree", "block"]).groupBy("tree", "block")
    return asked.cogroup(known).applyInArrow(read, f"{schema}, proof {PROOF}")


def build_manifest(leaves: DataFrame, folder: str, levels: int = LEVELS) -> DataFrame:
    """Store the logs of all trees in ``folder``, and return each leaf with its roots and proof.

    ``leaves`` has ``lang``, ``doc_id``, ``leaf`` (a digest) and any columns
    to keep, except ``tree``, ``place``, ``total``, ``digest``, ``block``,
    ``proof``, ``subroot`` and ``root``.  A language's leaves are in order of
    ``doc_id``, NULL first; rows with the same ``doc_id`` in order of their
    digests.  NULL is a language of its own, before all others.  Adds
    ``subroot`` (the language's root), ``root`` and ``proof``; no leaves give no rows.
    """
    spark = leaves.sparkSession
    # NULL sorts before any language, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    placed = numbered(leaves.select(tree.alias("tree"), *[c for c in leaves.columns if c != "lang"]), ["doc_id", "leaf"])
    if placed.isEmpty():
        return leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(PROOF).alias("proof"))
    tiers = append_logs(placed.withColumn("digest", F.col("leaf")), f"{folder}/languages", levels)

    # One row per language, so a single task may number them.
    subroots = tiers[-1].select(F.col("tree").alias("lang_tree"), F.element_at("nodes", -1).alias("digest"))
    everything = Window.partitionBy()
    top = subroots.select(
        "lang_tree", "digest", F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("lang_tree")) - 1).cast("long").alias("place"), F.count("*").over(everything).alias("total")
    )
    above_tiers = append_logs(top, f"{folder}/corpus", levels)
    root = above_tiers[-1].select(F.element_at("nodes", -1)).first()[0]

    above = spark.range(1).select(F.lit("").alias("tree"), F.col("id").alias("block"), F.array().cast(PROOF).alias("proof"))
    for number in range(len(above_tiers) - 1, 0, -1):
        above = _of_blocks(above_tiers[number - 1], above_tiers[number], above, levels)
    above = extract_proofs(top, above_tiers[0], above, levels).select(F.col("lang_tree").alias("tree"), F.lit(0).cast("long").alias("block"), "proof")
    for number in range(len(tiers) - 1, 0, -1):
        above = _of_blocks(tiers[number - 1], tiers[number], above, levels)
    proven = extract_proofs(placed, tiers[0], above, levels).join(subroots.select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot")), "tree")
    lang = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("lang")
    kept = [c for c in leaves.columns if c != "lang"]
    return proven.select(lang, *kept, "subroot", F.lit(root).alias("root"), "proof")


def _of_blocks(lower: DataFrame, log: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Proofs of the roots of the ``lower`` tier's blocks."""
    nodes = lower.select("tree", F.col("block").alias("place"))
    return extract_proofs(nodes, log, above, levels).select("tree", F.col("place").alias("block"), "proof")


def audit(leaves: DataFrame, folder: str, levels: int = LEVELS) -> DataFrame:
    """Whether each record, as it is now, still leads to the root of the corpus as it was listed.

    ``leaves`` has ``lang``, ``doc_id``, ``leaf`` (``record_digest`` of the
    record as listed) and ``leaf_now`` (NULL if unchanged).  The manifest's logs
    are stored in ``folder``.  Returns per record ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (a digest of the siblings on its
    way), ``folded_root`` (where ``leaf_now`` leads) and ``verified``.
    Repeated rows and missing ids are records like others.
    """
    proven = build_manifest(leaves, folder, levels)
    others = F.array_join(F.transform("proof", lambda step: step["digest"]), "")
    folded = fold(F.coalesce("leaf_now", "leaf"), F.col("proof"))
    result = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
