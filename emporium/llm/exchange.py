"""Questions about keys that are shared across the corpus, answered in bulk.

Corpus-wide look-ups ("does this window also start in an earlier document?")
would shuffle one row per window.  Here documents are dealt into *blocks* of a
few MB; a block sends each of its distinct keys once, packed by *bucket* of
the key.  A bucket sees a key once per block, however many documents hold it,
so no frequent key lands whole in one task.  Answers return to the block,
which applies them to the documents themselves.

Blocks and buckets depend only on the rows, never on task order, so a task
that is run again after a lost executor asks and answers the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in a block: what a task holds at once besides its own arrays.
BLOCK_BYTES = 6 << 20

MESSAGE = "block long, bucket long, payload binary"

#: Distinct keys of a block; the second form has the smallest document with each.
KEYS = "block long not null, key long not null"
OWNED_KEYS = f"{KEYS}, doc_id long not null"


def into_blocks(documents: DataFrame, columns: Sequence[str], block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Deal documents into blocks by ``doc_id``; returns them and the number of blocks.

    Reads the text column once to size the blocks.  The shuffle is shared by
    every later step of the same plan.
    """
    size = documents.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    count = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count))
    return documents.select(block.alias("block"), *columns).repartition("block"), count


def ask(blocks: DataFrame, question: Callable[[pa.Table], pa.Table], answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Send each block's questions to their buckets and return the answers, both as ``MESSAGE`` rows."""
    asked = blocks.groupBy("block").applyInArrow(question, MESSAGE)
    return asked.groupBy("bucket").applyInArrow(answer, MESSAGE)


def shared_keys(given: DataFrame) -> DataFrame:
    """``(block, key)`` for each key that another block has too.

    ``given`` has each distinct key of a block once.  What a block sends
    doesn't depend on the size of the corpus.  Keys are shuffled once, for
    both the grouping and the join: both read all columns, which must never be
    NULL.
    """
    dealt = given.select("block", "key").repartition("key")
    blocks = dealt.groupBy("key").agg((F.min("block") < F.max("block")).alias("is_shared"))
    shared = blocks.filter("is_shared").select(F.col("key").alias("shared_key"))
    return dealt.join(shared.hint("shuffle_hash"), F.col("key") == F.col("shared_key")).select("block", "key")


def repeated_keys(given: DataFrame) -> DataFrame:
    """``(block, key)`` for each key that a smaller document of another block has.

    As ``shared_keys``; ``doc_id`` is the smallest document of the block that has the key.
    """
    dealt = given.select("block", "doc_id", "key").repartition("key")
    owners = dealt.groupBy("key").agg(F.min("doc_id").alias("first"), (F.min("block") < F.max("block")).alias("is_shared"))
    shared = owners.filter("is_shared").select(F.col("key").alias("shared_key"), "first")
    known = dealt.join(shared.hint("shuffle_hash"), F.col("key") == F.col("shared_key"))
    return known.filter("first < doc_id").select("block", "key")


def resolve(blocks: DataFrame, answers: DataFrame, apply: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring the answers back to their blocks."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(apply, schema)


def messages(block: Sequence[int], bucket: Sequence[int], payload: Sequence[bytes]) -> pa.Table:
    return pa.table({"block": pa.array(block, pa.int64()), "bucket": pa.array(bucket, pa.int64()), "payload": pa.array(payload, pa.binary())})


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers; sorted ones should be given as differences."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class BlockKeys:
    """Distinct keys of a block, ordered by bucket and key, each with its smallest document.

    ``keys`` identify, ``spread`` is a second hash of the same content that
    picks the bucket: two contents are mixed up only if both agree, so errors
    stay rare however many keys there are.
    """

    def __init__(self, keys: np.ndarray, spread: np.ndarray, documents: np.ndarray, buckets: int):
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, np.int64)
        owners = np.minimum.reduceat(documents[order], first) if len(keys) else documents
        others = np.maximum.reduceat(documents[order], first) if len(keys) else documents
        bucket = (spread[order[first]] % np.uint64(buckets)).astype(np.int64)
        dealt = np.argsort(bucket, kind="stable")
        place = np.empty(len(first), np.int64)
        place[dealt] = np.arange(len(first))
        self.keys, self.owners, self.buckets = ordered[first][dealt], owners[dealt], bucket[dealt]
        #: For each distinct key, one place where it was given.
        self.example = order[first][dealt]
        self.shared = (owners != others)[dealt]
        #: For each given key, its place among the distinct ones.
        self.place = np.empty(len(keys), np.int64)
        self.place[order] = np.repeat(place, np.diff(np.r_[first, len(keys)]))

    def slices(self) -> list[tuple[int, int, int]]:
        """Bucket, start and end of its keys, for buckets that have any."""
        if not len(self.buckets):
            return []
        cuts = np.flatnonzero(np.r_[True, np.diff(self.buckets) != 0])
        return [(int(self.buckets[a]), int(a), int(b)) for a, b in zip(cuts, [*cuts[1:], len(self.keys)], strict=True)]

    def questions(self, block: int) -> pa.Table:
        """The keys as messages; ``known_keys`` answers them."""
        parts = self.slices()
        packed = []
        for _, start, end in parts:
            keys = pack(np.diff(self.keys[start:end], prepend=np.uint64(0)))
            packed.append(len(keys).to_bytes(4, "little") + keys + pack(self.owners[start:end].view(np.uint64)))
        return messages([block] * len(parts), [p[0] for p in parts], packed)

    def flags(self, answers: pa.Table) -> np.ndarray:
        """For each distinct key, what ``known_keys`` said."""
        said = dict(zip(answers["bucket"].to_pylist(), answers["payload"].to_pylist(), strict=True))
        flags = np.zeros(len(self.keys), bool)
        for bucket, start, end in self.slices():
            if bucket in said:
                flags[start:end] = np.unpackbits(np.frombuffer(said[bucket], np.uint8), count=end - start)
        return flags


def known_keys(earlier: bool) -> Callable[[pa.Table], pa.Table]:
    """Answer for each block and key: does another block have it, or, with ``earlier``, in a smaller document?"""

    def answer(asked: pa.Table) -> pa.Table:
        keys, owners = [], []
        for payload in asked["payload"].to_pylist():
            cut = 4 + int.from_bytes(payload[:4], "little")
            keys.append(np.cumsum(unpack(payload[4:cut]), dtype=np.uint64))
            owners.append(unpack(payload[cut:]).view(np.int64))
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        everything, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(everything, kind="stable")
        ordered = everything[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts = np.diff(np.r_[first, len(ordered)])
        known = np.empty(len(ordered), bool)
        known[order] = np.repeat(np.minimum.reduceat(owner[order], first), counts) < owner[order] if earlier else np.repeat(counts > 1, counts)
        ends = np.cumsum(sizes)
        answers = [known[end - size : end] for size, end in zip(sizes, ends, strict=True)]
        said = [i for i, flags in enumerate(answers) if flags.any()]
        return messages(
            [asked["block"][i].as_py() for i in said],
            [asked["bucket"][i].as_py() for i in said],
            [np.packbits(answers[i]).tobytes() for i in said],
        )

    return answer
