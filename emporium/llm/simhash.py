"""Near-duplicate documents by SimHash, linked with a binary trie self-join.

A document's fingerprint has a bit for each majority among its shingles'
hashes.  Fingerprints within a few bits must agree in most of a handful of bit
blocks, so each goes to one trie per choice of agreeing blocks.  A task walks
pairs of trie nodes together, adds up differing bits, and drops a pair once it
exceeds the error budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.text_arrays import utf8

#: Rows of tries that a task joins at once, about.
BUCKET_ROWS = 100_000
#: Node pairs that are expanded at once.
PAIRS = 1 << 18


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """64-bit SimHash of each text's word shingles, as ``doc_id``, ``fingerprint``.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time.  A bit is set if it is set in over half
    of the shingles' XXH64 (seed 42).  A text with fewer words than a shingle
    has one of all its words; one without words has fingerprint zero.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(text.lower().split(), shingle) for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, fingerprint long"
    return documents.select("doc_id", "text").mapInArrow(digest, schema)


def _fingerprint(words: list[bytes], shingle: int) -> int:
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints with at most ``max_distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, the document's own included.
    Texts without words share fingerprint zero and are linked like any other.
    Rows without ``doc_id`` are linked too, but never name a component unless
    it has no other row; other columns are ignored.
    """
    documents = fingerprints(documents, shingle).checkpoint()
    distinct = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    components = connected_components(close_pairs(distinct, max_distance))
    rooted = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = rooted.join(named, "root").select("fingerprint", "component_id")
    return documents.join(names, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def close_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    Within a bucket only a spanning set of links is returned, so a cluster of
    n fingerprints gives at most n of them, not all pairs.
    """
    blocks = max_distance + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    tries = []
    for chosen in combinations(range(blocks), blocks - max_distance):
        order = [*chosen, *(b for b in range(blocks) if b not in chosen)]
        bits = [bit for b in order for bit in range(edges[b], edges[b + 1])]
        tries.append((bits, sum(edges[b + 1] - edges[b] for b in chosen)))

    # The agreeing bits of each trie pick the bucket.
    masks = [sum(1 << 63 - bit for bit in bits[:depth]) for bits, depth in tries]
    keys = [F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("agreed")) for i, mask in enumerate(masks)]
    buckets = distinct.count() * len(tries) // BUCKET_ROWS + 1
    dealt = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    dealt = dealt.select("fingerprint", "key.trie", F.pmod(F.xxhash64("key.trie", "key.agreed"), F.lit(buckets)).alias("bucket"))

    def join(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        number = table["trie"].to_numpy()
        links = [_trie_links(np.unique(values[number == i]), *tries[i], max_distance) for i in np.unique(number).tolist()]
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("bucket").applyInArrow(join, "a long, b long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _trie_links(values: np.ndarray, bits: list[int], depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the fingerprints that agree in the first ``depth`` of ``bits`` and differ in ``budget`` at most.

    A trie node is a range of the sorted fingerprints.
    """
    codes = np.zeros(len(values), np.uint64)
    for bit in bits:
        codes = (codes << np.uint64(1)) | (values >> np.uint64(63 - bit)) & np.uint64(1)
    order = np.argsort(codes)
    codes, values = codes[order], values[order]
    root = codes >> np.uint64(64 - depth)
    low = np.flatnonzero(np.r_[True, root[1:] != root[:-1]])
    high = np.r_[low[1:], len(codes)]
    crowded = high - low > 1
    low, high = low[crowded], high[crowded]
    labels = np.arange(len(codes))
    stack = [(depth, np.stack([low, high, low, high, np.zeros_like(low)]))]
    zeros: dict[int, np.ndarray] = {}
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a_low, a_high, b_low, b_high, errors = pairs
        single = (a_high - a_low == 1) & (b_high - b_low == 1)
        a, b = a_low[single], b_low[single]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= budget
        _merge(labels, a[near], b[near])
        a_low, a_high, b_low, b_high, errors = pairs[:, ~single]
        if not len(a_low):
            continue
        if level not in zeros:
            zeros[level] = np.r_[0, np.cumsum((codes >> np.uint64(63 - level)) & np.uint64(1) == 0)]
        a_middle = a_low + zeros[level][a_high] - zeros[level][a_low]
        b_middle = b_low + zeros[level][b_high] - zeros[level][b_low]
        itself = a_low == b_low
        children = np.concatenate(
            [
                np.stack([a_low, a_middle, b_low, b_middle, errors]),
                np.stack([a_middle, a_high, b_middle, b_high, errors]),
                np.stack([a_low, a_middle, b_middle, b_high, errors + 1]),
                np.stack([a_middle, a_high, b_low, b_middle, errors + 1])[:, ~itself],
            ],
            axis=1,
        )
        a_low, a_high, b_low, b_high, errors = children
        alone = (a_low == b_low) & (a_high - a_low == 1)
        stack.append((level + 1, children[:, (a_low < a_high) & (b_low < b_high) & (errors <= budget) & ~alone]))
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return values[linked], values[labels[linked]]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the same, smallest label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_duplicate_components(spark, source: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
