"""Held-out accuracy, mixed texts, and Viterbi against all label sequences."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from emporium.llm.language_id import identify, predicted_languages, train, viterbi
from tests.conftest import data_dir
from tests.llm.corpus import by_id, documents

# Made-up training lines in four languages and three scripts.
LINES = {
    "en": "the cat and the dog went with their friends to the house",
    "de": "der hund und die katze gingen mit ihren freunden nach hause",
    "ru": "кошка и собака пошли вместе со своими друзьями домой",
    "ja": "猫と犬は友達と一緒に家に帰りました",
}


def test_spans_of_mixed_texts_and_odd_rows(spark):
    rows = [(text, lang) for lang, text in LINES.items() for _ in range(5)] + [(None, "en"), ("x", None), ("", "de")]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en", "ja", "ru"]
    texts = [LINES["en"] + " " + LINES["de"] + " " + LINES["ru"], None, "", "12 %", LINES["ja"], "кошка", "the " * 30000]
    got = by_id(identify(documents(spark, texts), model))
    assert [s.lang for s in got[0].spans] == ["en", "de", "ru"]
    assert [got[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "ja", "ru", "en"]
    assert got[1].score == 0 and got[6].score == 1


def test_nothing_learned_and_empty_table(spark):
    model = train(spark.createDataFrame([], "text string, lang string"))
    assert identify(documents(spark, ["a b", None]), model).filter("lang_pred = 'und'").count() == 2
    assert identify(documents(spark, ["a"]).filter("doc_id < 0"), model).count() == 0


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 5, 1])
    firsts = np.r_[0, np.cumsum(counts)[:-1]]
    scores = rng.normal(size=(9, 3)).astype(np.float32)
    labels = viterbi(scores, firsts, counts, 0.8)
    value = lambda path, part: sum(part[i, k] for i, k in enumerate(path)) - 0.8 * sum(a != b for a, b in zip(path, path[1:]))
    for first, count in zip(firsts, counts):
        part = scores[first : first + count]
        best = max(value(p, part) for p in itertools.product(range(3), repeat=int(count)))
        assert value(labels[first : first + count], part) == pytest.approx(best, abs=1e-5)


def test_held_out_accuracy(spark):
    source = str(data_dir() / "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in predicted_languages(spark, source).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97
