"""Byte-level BPE over a corpus, encoding each distinct pre-token once.

Texts split into pre-tokens.  Each block of documents sends its distinct
pre-tokens to buckets, where every word of the corpus is encoded exactly once;
the ids return to the block and are put together by position.  Decoding looks
ids up in the vocabulary's table of bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.exchange import ask, into_blocks, messages, resolve
from emporium.llm.text_arrays import utf8

#: Text bytes in a block; larger blocks repeat fewer words.
BLOCK_BYTES = 8 << 20

#: Texts that a task holds as Python objects at once.
SLICE = 256

#: Characters of a pre-token that pick its bucket.
PREFIX = 5

#: Pre-token pattern of the GPT-2 family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> bytes:
    """Contents of a ``.tiktoken`` file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return lines.read()


@lru_cache(maxsize=2)
def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """Encodes a whole pre-token; the pattern doesn't split it again."""
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=_ranks(vocabulary), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(vocabulary).items()}


def _decoded(ids: bytes, vocabulary: bytes) -> bytes:
    return b"".join(map(_token_bytes(vocabulary).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(documents: DataFrame, vocabulary: bytes, pattern: str = PATTERN, with_decoded: bool = False) -> DataFrame:
    """Token ids of each text: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    ``with_decoded`` adds ``bytes``, what the ids decode to, for checking them
    where they are made.

    Special tokens have no meaning of their own.  A NULL or empty text has no
    ids.  Rows stay apart even where ``doc_id`` repeats or is NULL; other
    columns are ignored.
    """
    blocks, count = into_blocks(documents, ["doc_id", "text"], BLOCK_BYTES)
    # White space by its Unicode property, as in the library that defines the ids.
    split = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")

    def pretokens(table: pa.Table) -> tuple[list[np.ndarray], list[str]]:
        """Each text as numbers of its pre-tokens, and the distinct pre-tokens."""
        find, number = regex.compile(split).findall, {}
        lines = []
        for start in range(0, len(table), SLICE):
            for text in utf8(table["text"].slice(start, SLICE)):
                found = find(text.decode())
                lines.append(np.fromiter((number.setdefault(word, len(number)) for word in found), np.uint32, len(found)))
        return lines, list(number)

    def dealt(distinct: list[str]) -> dict[int, list[str]]:
        """Distinct pre-tokens by bucket, in order; those that begin alike compress well together."""
        by_bucket: dict[int, list[str]] = {}
        for word in sorted(distinct):
            by_bucket.setdefault(zlib.crc32(word[:PREFIX].encode()) % count, []).append(word)
        return by_bucket

    def question(table: pa.Table) -> pa.Table:
        found = dealt(pretokens(table)[1])
        return messages([table["block"][0].as_py()] * len(found), list(found), [_pack([word.encode() for word in part]) for part in found.values()])

    def answer(asked: pa.Table) -> pa.Table:
        encoder, known = _encoder(vocabulary), {}
        replies = []
        for payload in asked["payload"].to_pylist():
            ids = []
            for word in _unpack(payload):
                if (found := known.get(word)) is None:
                    found = known[word] = np.array(encoder.encode_ordinary(word.decode()), "<u4").tobytes()
                ids.append(found)
            replies.append(_pack(ids))
        return messages(asked["block"].to_pylist(), asked["bucket"].to_pylist(), replies)

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        lines, distinct = pretokens(table)
        said = dict(zip(answers["bucket"].to_pylist(), answers["payload"].to_pylist(), strict=True))
        number = {word: i for i, word in enumerate(distinct)}
        by_number = [b""] * len(distinct)
        for bucket, part in dealt(distinct).items():
            for word, found in zip(part, _unpack(said[bucket]), strict=True):
                by_number[number[word]] = found
        del number, distinct
        ids = [b"".join(map(by_number.__getitem__, line.tolist())) for line in lines]
        columns = {"doc_id": table["doc_id"], "ids": pa.array(ids, pa.binary())}
        if with_decoded:
            columns["bytes"] = pa.array([_decoded(line, vocabulary) for line in ids], pa.binary())
        return pa.table(columns)

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, ids binary" + ", bytes binary" * with_decoded
    return resolve(blocks, ask(blocks, question, answer), apply, schema)


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``bytes``, the UTF-8 text that ``ids`` stand for; NULL stays NULL.

    The vocabulary, a fixed table of tens of thousands of tokens, goes to every task.
    """

    def look_up(batches):
        for batch in (whole.slice(start, SLICE) for whole in batches for start in range(0, len(whole), SLICE)):
            found = [None if ids is None else _decoded(ids, vocabulary) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "bytes"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(look_up, f"{kinds}, bytes binary")


def _pack(parts: list[bytes]) -> bytes:
    sizes = np.fromiter(map(len, parts), "<u4", len(parts)).tobytes()
    return zstandard.ZstdCompressor(level=3).compress(len(parts).to_bytes(4, "little") + sizes + b"".join(parts))


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    start = 4 + 4 * int.from_bytes(data[:4], "little")
    ends = np.cumsum(np.frombuffer(data[4:start], "<u4"), dtype=np.int64) + start
    return [data[a:b] for a, b in zip([start, *ends[:-1].tolist()], ends.tolist(), strict=False)]


def token_digests(spark, source: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Encode and decode every document; number of tokens and digests of both directions.

    ``vocabulary_folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return digests(spark.read.parquet(f"{source}/documents.parquet"), vocabulary_folder)


def digests(documents: DataFrame, vocabulary_folder: str | None = None) -> DataFrame:
    """``token_digests`` of the given documents."""
    folder = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return encode(documents, vocabulary, with_decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
