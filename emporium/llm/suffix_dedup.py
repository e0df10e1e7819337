"""Remove byte passages that an earlier document already has.

A passage is repeated if at least ``width`` bytes recur.  Sorting every suffix
of the corpus would shuffle many times its size, so suffixes first meet by
*anchor*: the smallest hash among the short byte strings inside a window of
``width`` bytes.  Equal windows have equal anchors, and neighbouring windows
mostly share one, so they travel together as one stretch of text.

1. Blocks ask which anchors another document has too; the rest is unique.
2. Stretches with a shared anchor go to the anchor's bucket, each distinct one
   once per block.  There their suffixes are sorted (``suffix_array``), and
   equal ones lie side by side.
3. The answers, one bit for each window, return to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.exchange import MESSAGE, BlockKeys, ask, into_blocks, known_keys, messages, pack, resolve, unpack
from emporium.llm.suffix_array import first_owners, leading_bytes
from emporium.llm.substring_dedup import LAST_ID
from emporium.llm.text_arrays import PrefixHashes, buffers, byte_values, mix, sliding_minimum, utf8

#: Windows in one stretch at most; splits long periodic text, whose windows all share an anchor.
STRETCH = 1024


@dataclass(frozen=True)
class Stretches:
    """Runs of windows with one anchor: first byte, number of windows, anchor, hash of the bytes, document."""

    data: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray
    documents: np.ndarray


def remove_repeated_bytes(documents: DataFrame, width: int = 50, gram: int = 16) -> DataFrame:
    """Drop each byte covered by a ``width``-byte string that also starts in a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, matches never cross documents and are
    judged on the input.  ``gram`` is the length of the strings that serve as
    anchors, below ``width``.  Returns per document ``doc_id``, ``n_bytes``,
    ``removed`` (maximal byte intervals, end excluded) and ``kept`` (the
    remaining bytes, which may split a character); other columns are ignored.
    NULL and empty texts have no bytes; a text shorter than ``width`` is kept
    whole.  Rows with the same ``doc_id`` don't remove each other's bytes; a
    NULL ``doc_id`` counts as larger than any other.
    """
    blocks, count = into_blocks(documents, ["doc_id", "text"])

    def ask_anchors(table: pa.Table) -> pa.Table:
        found = _stretches(table, width, gram)
        return _anchor_keys(found, count).questions(table["block"][0].as_py())

    def send_stretches(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = _stretches(table, width, gram)
        distinct, _ = _shared(found, answers, count)
        parts = distinct.slices()
        data = found.data.tobytes()
        payloads = []
        for _, start, end in parts:
            rows = distinct.example[start:end]
            texts = [data[a:b] for a, b in zip(found.starts[rows].tolist(), (found.starts + found.windows + width - 1)[rows].tolist(), strict=True)]
            numbers = pack(np.concatenate([found.anchors[rows], distinct.owners[start:end].view(np.uint64), found.windows[rows].astype(np.uint64)]))
            payloads.append(len(numbers).to_bytes(4, "little") + numbers + zstandard.ZstdCompressor(level=1).compress(b"".join(texts)))
        return messages([table["block"][0].as_py()] * len(parts), [p[0] for p in parts], payloads)

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = _stretches(table, width, gram)
        is_anchor = pa.compute.greater_equal(answers["bucket"], 0)
        distinct, rows = _shared(found, answers.filter(is_anchor), count)
        starts = _repeated_windows(found, distinct, rows, answers.filter(pa.compute.invert(is_anchor)))
        return _without(table, found, starts, width)

    anchors = ask(blocks, ask_anchors, known_keys(earlier=False))
    sent = blocks.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(send_stretches, MESSAGE)
    repeated = sent.groupBy("bucket").applyInArrow(_sort_bucket(width, gram), MESSAGE)
    # Buckets of the second answer are told apart by a negative number.
    both = anchors.unionByName(repeated.withColumn("bucket", -F.col("bucket") - 1))
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return resolve(blocks, both, apply, schema)


def _stretches(table: pa.Table, width: int, gram: int) -> Stretches:
    ids = table["doc_id"].cast(pa.int64()).fill_null(LAST_ID).to_numpy()
    parts: list[tuple[np.ndarray, ...]] = []
    offset = 0
    for buffer in buffers(utf8(table["text"])):
        hashes = PrefixHashes(byte_values(1)[buffer.data])
        smallest = sliding_minimum(mix(hashes.windows(gram)), width - gram + 1)
        last = np.maximum(buffer.ends - width + 1, buffer.starts)
        steps = np.zeros(len(buffer.data) + 1, np.int8)
        np.add.at(steps, buffer.starts, 1)
        np.subtract.at(steps, last, 1)
        inside = np.cumsum(steps[: len(smallest)], dtype=np.int8) > 0
        change = np.r_[True, smallest[1:] != smallest[:-1]] if len(smallest) else inside
        change |= np.r_[True, ~inside[:-1]] if len(smallest) else inside
        change[buffer.starts[buffer.starts < len(change)]] = True
        edges = np.flatnonzero(change)
        counts = np.diff(np.r_[edges, len(smallest)])
        edges, counts = edges[inside[edges]], counts[inside[edges]]
        # A run's last windows may reach over the end of its text.
        text = np.searchsorted(buffer.ends, edges, side="right")
        counts = np.minimum(counts, last[text] - edges)
        pieces = -(-counts // STRETCH)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(edges, pieces) + number * STRETCH
        windows = np.minimum(np.repeat(edges + counts, pieces) - starts, STRETCH)
        contents = mix(hashes.ranges(starts, starts + windows + width - 1))
        owners = ids[buffer.first + np.repeat(text, pieces)]
        parts.append((buffer.data, buffer.starts + offset, buffer.ends + offset, starts + offset, windows, smallest[starts], contents, owners))
        offset += len(buffer.data)
    return Stretches(*(np.concatenate(column) for column in zip(*parts, strict=True)))


def _anchor_keys(found: Stretches, buckets: int) -> BlockKeys:
    return BlockKeys(found.anchors, mix(found.anchors), found.documents, buckets)


def _shared(found: Stretches, answers: pa.Table, buckets: int) -> tuple[BlockKeys, np.ndarray]:
    """Distinct stretches whose anchor another document has too, and the numbers of all such stretches."""
    anchors = _anchor_keys(found, buckets)
    rows = np.flatnonzero((anchors.flags(answers) | anchors.shared)[anchors.place])
    distinct = BlockKeys(found.contents[rows], mix(found.anchors[rows]), found.documents[rows], buckets)
    distinct.example = rows[distinct.example]
    return distinct, rows


def _sort_bucket(width: int, gram: int):
    """Answer, with a bit for each window of each stretch: does it also start in a smaller document?"""

    def answer(sent: pa.Table) -> pa.Table:
        contents: dict[bytes, int] = {}
        anchors, owners, rows, sizes = [], [], [], []
        for payload in sent["payload"].to_pylist():
            cut = 4 + int.from_bytes(payload[:4], "little")
            anchor, owner, windows = unpack(payload[4:cut]).reshape(3, -1)
            text = zstandard.ZstdDecompressor().decompress(payload[cut:])
            ends = np.cumsum(windows.astype(np.int64) + width - 1)
            begins = np.r_[0, ends[:-1]]
            rows.append(np.fromiter((contents.setdefault(text[a:b], len(contents)) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)), np.int64, len(ends)))
            anchors.append(anchor)
            owners.append(owner.view(np.int64))
            sizes.append(len(ends))
        row, owner = np.concatenate(rows), np.concatenate(owners)
        first_owner = np.full(len(contents), LAST_ID)
        np.minimum.at(first_owner, row, owner)
        anchor = np.empty(len(contents), np.uint64)
        anchor[row] = np.concatenate(anchors)
        firsts, offsets = _first_in_windows(list(contents), anchor, first_owner, width, gram)
        result = []
        ends = np.cumsum(sizes)
        for size, end in zip(sizes, ends.tolist(), strict=True):
            own = row[end - size : end]
            counts = offsets[own + 1] - offsets[own]
            repeated = firsts[_ranges(offsets[own], counts)] < np.repeat(owner[end - size : end], counts)
            result.append(np.packbits(repeated).tobytes())
        return messages(sent["block"].to_pylist(), sent["bucket"].to_pylist(), result)

    return answer


def _first_in_windows(contents: list[bytes], anchors: np.ndarray, owners: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest owner of each window of each stretch, and where a stretch's windows begin."""
    lengths = np.fromiter(map(len, contents), np.int64, len(contents))
    offsets = np.r_[0, np.cumsum(lengths - width + 1)]
    firsts = np.repeat(owners, np.diff(offsets))
    # Only an anchor with several different stretches needs sorting.
    order = np.argsort(anchors, kind="stable")
    same = anchors[order][1:] == anchors[order][:-1]
    mixed = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    if not len(mixed):
        return firsts, offsets
    data = np.frombuffer(b"".join(contents[i] for i in mixed.tolist()), np.uint8)
    text_starts = np.r_[0, np.cumsum(lengths[mixed])[:-1]]
    counts = lengths[mixed] - width + 1
    positions = _ranges(text_starts, counts)
    # Equal windows have their anchor at the same distance.
    grams = mix(PrefixHashes(byte_values(1)[data]).windows(gram))
    is_anchor = grams == np.repeat(anchors[mixed], lengths[mixed])[: len(grams)]
    following = np.minimum.accumulate(np.where(is_anchor, np.arange(len(grams)), len(data))[::-1])[::-1]
    distance = following[positions] - positions
    groups = np.repeat(np.cumsum(np.r_[True, anchors[mixed][1:] != anchors[mixed][:-1]]), counts) * (width + 1) + np.minimum(distance, width)
    # They also begin and end alike; this splits the many contexts of a frequent line.
    heads = leading_bytes(data, width)
    groups = mix(mix(groups.astype(np.uint64)) ^ heads[positions])
    groups = mix(groups ^ heads[positions + width - min(8, width)])
    by_group = np.argsort(groups, kind="stable")
    found = first_owners(data, width, positions[by_group], groups[by_group], np.repeat(owners[mixed], counts)[by_group])
    firsts[_ranges(offsets[mixed], counts)[by_group]] = found
    return firsts, offsets


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for all i in turn."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _repeated_windows(found: Stretches, distinct: BlockKeys, rows: np.ndarray, answers: pa.Table) -> np.ndarray:
    """First bytes of the windows that also start in a smaller document."""
    said = {-bucket - 1: bits for bucket, bits in zip(answers["bucket"].to_pylist(), answers["payload"].to_pylist(), strict=True)}
    counts = found.windows[distinct.example]
    offsets = np.r_[0, np.cumsum(counts)]
    flags = np.zeros(offsets[-1], bool)
    for bucket, start, end in distinct.slices():
        size = offsets[end] - offsets[start]
        flags[offsets[start] : offsets[end]] = np.unpackbits(np.frombuffer(said[bucket], np.uint8), count=size)
    content = distinct.place
    repeated = flags[_ranges(offsets[content], counts[content])]
    repeated |= np.repeat(distinct.owners[content] < found.documents[rows], counts[content])
    return _ranges(found.starts[rows], counts[content])[repeated]


def _without(table: pa.Table, found: Stretches, starts: np.ndarray, width: int) -> pa.Table:
    """The documents without the bytes covered by windows from ``starts``."""
    window = np.zeros(len(found.data) + 1, np.int32)
    window[starts + 1] = 1
    before = np.cumsum(window)
    gone = before[1:] > np.r_[np.zeros(min(width - 1, len(found.data)), np.int32), before][: len(found.data)]
    edges = np.diff(gone.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    begins, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # Texts end with a space that no window covers, so intervals stay inside.
    text = np.searchsorted(found.text_ends, begins, side="right")
    spans = [[] for _ in found.text_starts]
    for number, start, end in zip(text.tolist(), (begins - found.text_starts[text]).tolist(), (stops - found.text_starts[text]).tolist(), strict=True):
        spans[number].append({"start": start, "end": end})
    kept_before = np.r_[0, np.cumsum(~gone)]
    rest = found.data[~gone].tobytes()
    kept = [rest[a:b] for a, b in zip(kept_before[found.text_starts].tolist(), kept_before[found.text_ends].tolist(), strict=True)]
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "n_bytes": pa.array(found.text_ends - found.text_starts, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def repeated_bytes_digest(spark, source: str) -> DataFrame:
    """Per document, its bytes, those removed, and a digest of what is kept."""
    result = remove_repeated_bytes(spark.read.parquet(f"{source}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return result.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
