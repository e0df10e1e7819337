"""Remove passages of words that an earlier document already has.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  Spark
groups the hashes over the whole corpus; windows that also start in a document
with a smaller ``doc_id`` are removed, and overlapping ones merge into maximal
intervals.  A window can only repeat if the words inside it do, so the corpus
is first asked for one shorter run of words in each window, which neighbouring
windows mostly share; windows with a run that is unique are left out.  Windows are told apart by 64 bits, so in a corpus of n windows one
is mistaken for another with a chance of n in 2**64.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.exchange import KEYS, OWNED_KEYS, into_blocks, repeated_keys, resolve, shared_keys
from emporium.llm.text_arrays import Buffer, PrefixHashes, Words, buffers, covered, mix, sliding_minimum, utf8, words

#: A missing doc_id counts as larger than any other.
LAST_ID = (1 << 63) - 1


def remove_repeated_windows(documents: DataFrame, width: int = 13, keep: Sequence[str] = ()) -> DataFrame:
    """Drop each word covered by a ``width``-word window that also starts in a smaller ``doc_id``.

    Words are runs of anything but ASCII white space, compared unchanged.
    Windows are judged on the input, not on what is left.  Returns per
    document ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal
    intervals of word numbers, end excluded) and ``kept_text`` (kept words
    joined by one space), and the columns named in ``keep``; other columns are
    ignored.  A NULL, empty or blank text has no words and an empty
    ``kept_text``; a text shorter than a window is kept whole.  Rows with the
    same ``doc_id`` are separate documents that don't remove each other's
    words; a NULL ``doc_id`` counts as larger than any other.
    """
    keep = [name for name in keep if name != "doc_id"]
    blocks, _ = into_blocks(documents, list(dict.fromkeys(["doc_id", "text", *keep])))

    def distinct_anchors(table: pa.Table) -> pa.Table:
        anchors = np.unique(_windows(table, width).anchors)
        return pa.table({"block": _constant(table["block"][0].as_py(), len(anchors)), "key": anchors})

    def distinct_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        found = _windows(table, width)
        asked = np.isin(found.anchors, shared["key"].to_numpy())
        keys, documents = found.keys[asked], found.documents[asked]
        _, example, owners = _first_owners(keys, documents)
        # In the order of the text, neighbours have one document, which compresses well.
        order = np.argsort(example)
        return pa.table({"block": _constant(table["block"][0].as_py(), len(order)), "key": keys[example[order]], "doc_id": owners[order]})

    def apply(table: pa.Table, repeated: pa.Table) -> pa.Table:
        found = _windows(table, width)
        place, example, owners = _first_owners(found.keys, found.documents)
        known = np.isin(found.keys[example], repeated["key"].to_numpy())[place] | (owners[place] < found.documents)
        n_words, n_removed, removed, kept = [], [], [], []
        for buffer, split, starts in found.parts:
            gone = covered(starts[known[: len(starts)]], width, len(split.starts))
            known = known[len(starts) :]
            _append(buffer, split, gone, n_words, n_removed, removed, kept)
        columns = {name: table[name] for name in ["doc_id", *keep]}
        return pa.table(
            columns
            | {
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    kinds = dict(documents.dtypes)
    passed = "".join(f"`{name}` {kinds[name]}, " for name in ["doc_id", *keep])
    schema = passed + "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"
    anchors = shared_keys(blocks.groupBy("block").applyInArrow(distinct_anchors, KEYS))
    return resolve(blocks, repeated_keys(resolve(blocks, anchors, distinct_windows, OWNED_KEYS)), apply, schema)


@dataclass(frozen=True)
class Windows:
    """Hash, anchor and document of all windows, and each buffer with its words and window starts.

    The anchor is the smallest hash among the runs of half as many words in the window.
    """

    keys: np.ndarray
    anchors: np.ndarray
    documents: np.ndarray
    parts: list[tuple[Buffer, Words, np.ndarray]]


def _windows(table: pa.Table, width: int) -> Windows:
    ids = table["doc_id"].cast(pa.int64()).fill_null(LAST_ID).to_numpy()
    half = (width + 1) // 2
    parts, keys, anchors, owners = [], [], [], []
    for buffer in buffers(utf8(table["text"])):
        found = words(buffer)
        inside = found.text[width - 1 :] == found.text[: max(0, len(found.text) - width + 1)]
        starts = np.flatnonzero(inside)
        hashes = PrefixHashes(found.hashes, 2)
        keys.append(mix(hashes.windows(width)[starts]).view(np.int64))
        anchors.append(sliding_minimum(mix(hashes.windows(half)), width - half + 1)[starts].view(np.int64))
        owners.append(ids[buffer.first + found.text[starts]])
        parts.append((buffer, found, starts))
    return Windows(np.concatenate(keys), np.concatenate(anchors), np.concatenate(owners), parts)


def _constant(value: int, size: int) -> np.ndarray:
    return np.full(size, value, np.int64)


def _first_owners(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key its number among the distinct ones; for each of those, one place and the smallest document."""
    distinct, example, place = np.unique(keys, return_index=True, return_inverse=True)
    owners = np.full(len(distinct), LAST_ID)
    np.minimum.at(owners, place, documents)
    return place, example, owners


def _append(buffer: Buffer, found: Words, gone: np.ndarray, n_words: list, n_removed: list, removed: list, kept: list) -> None:
    """Add the results of the buffer's texts to the four lists."""
    texts = len(buffer.starts)
    firsts = np.searchsorted(found.text, np.arange(texts + 1))
    n_words.extend(np.diff(firsts).tolist())
    n_removed.extend(np.bincount(found.text[gone], minlength=texts).tolist())
    edge = np.zeros(len(gone) + 1, bool)
    edge[firsts] = True
    begins = gone & np.r_[True, ~gone[:-1] | edge[1:-1]] if len(gone) else gone
    stops = gone & np.r_[~gone[1:] | edge[1:-1], True] if len(gone) else gone
    spans = [[] for _ in range(texts)]
    for start, end in zip(np.flatnonzero(begins).tolist(), np.flatnonzero(stops).tolist(), strict=True):
        text = int(found.text[start])
        spans[text].append({"start": start - int(firsts[text]), "end": end + 1 - int(firsts[text])})
    removed.extend(spans)
    # Bytes of kept words, and one byte behind each, which becomes a space.
    steps = np.zeros(len(buffer.data) + 1, np.int8)
    steps[found.starts[~gone]] = 1
    behind = found.ends[~gone]
    steps[behind + 1] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8) > 0
    data = buffer.data.copy()
    data[behind] = 32
    data = data[inside].tobytes()
    sizes = np.r_[0, np.cumsum(np.bincount(found.text[~gone], (found.ends - found.starts + 1)[~gone], texts).astype(np.int64))]
    kept.extend(data[a : max(a, b - 1)] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True))


def repeated_window_digest(spark, source: str) -> DataFrame:
    """Per document, its words, those removed, and a digest of what is kept."""
    result = remove_repeated_windows(spark.read.parquet(f"{source}/documents.parquet"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
