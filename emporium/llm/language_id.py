"""Language of each text, and of its parts where languages mix.

Every word is scored under each language by its short byte strings, trained
on labelled texts.  The word's script leaves only languages written in it.
Viterbi decoding then labels the words, with a penalty for each switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.text_arrays import CHUNK_BYTES, Buffer, PrefixHashes, Words, buffers, byte_values, mix, utf8, words

GRAM = 3
#: Slots that byte strings and whole words are hashed into; the model holds one row of each size per language.
GRAM_SLOTS, WORD_SLOTS = 1 << 15, 1 << 14

#: First and last lead byte in UTF-8 of letters in each script; Latin is everything else.
SCRIPTS = {
    "Greek": (0xCD, 0xCF),
    "Cyrillic": (0xD0, 0xD4),
    "Hebrew": (0xD6, 0xD7),
    "Arabic": (0xD8, 0xDB),
    "Indic and Thai": (0xE0, 0xE0),
    "Kana and Han": (0xE3, 0xE9),
    "Hangul": (0xEA, 0xED),
}


def _script_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for number, (first, last) in enumerate(SCRIPTS.values(), 1):
        table[first : last + 1] = number
    return table


SCRIPT_OF_BYTE = _script_table()


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log-probability of each slot under them, and scripts they are written in."""

    languages: list[str]
    slots: np.ndarray
    scripts: np.ndarray


def _features(buffer: Buffer) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the slot of the byte string at each position, the slot and the script of each word."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    found = words(buffer, fold=lower)
    data = np.r_[np.uint8(32), lower[buffer.data]]
    # The byte string at i starts one byte before, so that a word's first one has the space.
    grams = (mix(PrefixHashes(byte_values(1)[data]).windows(GRAM)) % np.uint64(GRAM_SLOTS)).astype(np.int64)
    grams = np.r_[grams, np.zeros(len(buffer.data) - len(grams), np.int64)] if len(grams) < len(buffer.data) else grams
    whole = (found.hashes % np.uint64(WORD_SLOTS)).astype(np.int64) + GRAM_SLOTS
    scripts = np.maximum.reduceat(SCRIPT_OF_BYTE[buffer.data], found.starts) if len(found.starts) else found.starts
    return found, grams, whole, scripts


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text`` and ``lang``; rows without a language are ignored.

    Tasks count slots per language; the driver gets their sums, whose number
    depends on the languages, not on the texts.
    """
    total = GRAM_SLOTS + WORD_SLOTS + len(SCRIPTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            texts = utf8(batch["text"])
            for language in sorted(set(languages)):
                mine = sums.setdefault(language, np.zeros(total, np.int64))
                for buffer in buffers([texts[i] for i in np.flatnonzero(languages == language)]):
                    found, grams, whole, scripts = _features(buffer)
                    inside = np.repeat(found.starts - np.cumsum(found.ends - found.starts) + found.ends - found.starts, found.ends - found.starts)
                    mine += np.bincount(grams[inside + np.arange(len(inside))], minlength=total)
                    mine += np.bincount(whole, minlength=total) + np.bincount(scripts + GRAM_SLOTS + WORD_SLOTS, minlength=total)
        for language, counts in sums.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(slots), pa.string()), "slot": slots, "n": counts[slots]})

    rows = labelled.select("text", "lang").filter("lang is not null").mapInArrow(count, "lang string, slot long, n long")
    sums = rows.groupBy("lang", "slot").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("counts"))
    languages, counts = [], []
    for row in sums.orderBy("lang").collect():
        languages.append(row["lang"])
        counts.append(np.zeros(total))
        slots, values = zip(*row["counts"], strict=True)
        counts[-1][list(slots)] = values
    table = np.array(counts).reshape(len(languages), total)
    parts = []
    for start, end in ((0, GRAM_SLOTS), (GRAM_SLOTS, GRAM_SLOTS + WORD_SLOTS)):
        part = table[:, start:end] + 0.5
        parts.append(np.log(part / part.sum(1, keepdims=True)))
    scripts = table[:, GRAM_SLOTS + WORD_SLOTS :]
    written = scripts > 0.001 * scripts.sum(1, keepdims=True)
    return LanguageModel(languages, np.concatenate(parts, 1).T.astype(np.float32), written.T)


def word_scores(model: LanguageModel, buffer: Buffer) -> tuple[Words, np.ndarray]:
    """Log-probability of each word under each language; those of another script are ruled out."""
    found, grams, whole, scripts = _features(buffer)
    if not len(found.starts):
        return found, np.zeros((0, len(model.languages)), np.float32)
    by_byte = model.slots[grams]
    by_byte[buffer.data == 32] = 0
    scores = np.add.reduceat(by_byte, found.starts, axis=0) + model.slots[whole]
    possible = model.scripts[scripts]
    return found, np.where(possible | ~possible.any(1, keepdims=True), scores, scores - 1000)


def viterbi(scores: np.ndarray, firsts: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word; text i has the ``counts[i]`` words from ``firsts[i]``.

    All texts advance together, word by word.
    """
    order = np.argsort(-counts, kind="stable")
    firsts, counts = firsts[order], counts[order]
    active = len(counts) - np.searchsorted(counts[::-1], np.arange(counts.max(initial=0)), side="right")
    came_from = np.empty(scores.shape, np.int16)
    state = np.zeros((len(counts), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for step, texts in enumerate(active.tolist()):
        now = state[:texts]
        best = now.argmax(1)
        switched = now[np.arange(texts), best] - penalty
        moves = switched[:, None] > now
        at = firsts[:texts] + step
        came_from[at] = np.where(moves, best[:, None], stay)
        state[:texts] = np.where(moves, switched[:, None], now) + scores[at]
    labels = np.empty(len(scores), np.int16)
    current = state.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        at = firsts[: active[step]] + step
        labels[at] = current[: active[step]]
        current[: active[step]] = came_from[at, labels[at]]
    return labels


def identify(documents: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Main language of each text and the spans of all its languages.

    Returns ``doc_id``, ``lang_pred`` (the language with most letters),
    ``score`` (its share of them) and ``spans`` (``start`` and ``end`` word
    numbers and ``lang``).  A text that is NULL or has no letter is ``und``
    with score 0 and no spans, as is every text if nothing was learned.  Other
    columns are ignored.
    """
    spans = "array<struct<start:long,end:long,lang:string>>"
    if not model.languages:
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))
    chunk = 4 * CHUNK_BYTES // max(4, len(model.languages))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, float, list[dict]]] = []
            for buffer in buffers(utf8(batch["text"]), chunk):
                found, scores = word_scores(model, buffer)
                firsts = np.searchsorted(found.text, np.arange(len(buffer.starts) + 1))
                labels = viterbi(scores, firsts[:-1], np.diff(firsts), penalty)
                rows += _summaries(model, found, labels, firsts)
            known = batch["has_letter"].to_pylist()
            rows = [row if letter else ("und", 0.0, []) for row, letter in zip(rows, known, strict=True)]
            main, share, parts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(main, pa.string()), pa.array(share, pa.float64()), pa.array(parts, span_type)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, lang_pred string, score double, spans {spans}"
    return documents.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(label, schema)


def _summaries(model: LanguageModel, found: Words, labels: np.ndarray, firsts: np.ndarray) -> list[tuple[str, float, list[dict]]]:
    count, texts = len(model.languages), len(firsts) - 1
    sizes = np.bincount(found.text * count + labels, found.ends - found.starts, texts * count).reshape(texts, count)
    best, whole = sizes.argmax(1), np.maximum(sizes.sum(1), 1)
    change = np.r_[True, (labels[1:] != labels[:-1]) | (found.text[1:] != found.text[:-1])] if len(labels) else np.zeros(0, bool)
    starts = np.flatnonzero(change)
    spans: list[list[dict]] = [[] for _ in range(texts)]
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(labels)], strict=False):
        text = int(found.text[start])
        spans[text].append({"start": start - int(firsts[text]), "end": end - int(firsts[text]), "lang": model.languages[labels[start]]})
    return [(model.languages[b], float(sizes[i, b] / whole[i]), spans[i]) for i, b in enumerate(best.tolist())]


def predicted_languages(spark, source: str) -> DataFrame:
    """Every document's language, learned from three quarters of them."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents.filter(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
