"""Split a corpus into shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Atoms into which hashing deals the texts; the driver holds one size for each.
ATOM_BITS = 16
#: Parts of a shard whose rows are numbered on their own.
CELLS = 4096


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of ``shards`` contiguous runs of ``sizes`` whose largest sum is as small as possible.

    Binary search over the capacity: one is feasible if filling shard after
    shard greedily places every atom.
    """
    before = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int]:
        ends, start = [], 0
        for _ in range(shards):
            start = bisect_right(before, before[start] + capacity) - 1
            ends.append(start)
        return ends

    low, high = max([before[-1] // shards, *sizes]), before[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle)[-1] == len(sizes) else (middle + 1, high)
    return cuts(low)


def shard_by_bytes(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Assign each document a shard and a gapless slot in it; shards have nearly equal bytes.

    A document's size is the UTF-8 bytes of its text plus 1; a NULL text
    counts as empty.  A hash of the text orders the corpus and deals it into
    65,536 atoms; equal texts always share one.  Whole atoms are cut into
    contiguous shards of minimax size, so shards differ by little more than
    the largest group of equal texts.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``; other columns are ignored, rows
    with the same ``doc_id`` or none have slots of their own, and an empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    atom = F.shiftrightunsigned(F.xxhash64(text), 64 - ATOM_BITS)
    sized = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"), atom.alias("atom")
    )
    sizes = [0] * (1 << ATOM_BITS)
    for row in sized.groupBy("atom").agg(F.sum("size").alias("size")).collect():
        sizes[row["atom"]] = row["size"]
    ends = smallest_capacity_cuts(sizes, shards)
    shard = sum((F.col("atom") >= end).cast("int") for end in ends[:-1]) if shards > 1 else F.lit(0)
    cell = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS))
    placed = sized.select("doc_id", "size", "text_crc32", shard.alias("shard"), cell.alias("cell"))
    # Rows are numbered within small cells; the cells before give the rest.
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "cell").count()
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size"))
    return (
        placed.withColumn("number", number)
        .join(offsets, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )


def balanced_shards(spark, source: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(f"{source}/documents.parquet"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
