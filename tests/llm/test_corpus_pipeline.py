"""The pipeline's stages, each on what the one before left."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from emporium.llm.byte_bpe import _token_bytes, read_vocabulary
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, url string, block long, `odd.name` string, row_id string, payload array<int>"


def test_stages_keep_columns_and_decisions_take_effect(spark, scratch):
    source = str(data_dir() / "sf0.01")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    left, columns = [documents.count()], documents.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, documents, source).write.parquet(f"{scratch}/{number}")
        documents = spark.read.parquet(f"{scratch}/{number}")
        assert documents.columns == columns
        left.append(documents.count())
    assert left[0] > left[1] > left[2] == left[3] > left[4] > 0.5 * left[0]
    assert documents.filter("n_chars <> length(text)").count() == 0


@pytest.fixture(scope="module")
def prose(spark):
    """Texts of good quality from the sample, none like another."""
    labelled = spark.read.parquet(f"{data_dir()}/sf0.01/labels.parquet").where("quality = 1")
    texts = spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet").where("lang = 'en' and n_chars between 800 and 3000")
    rows = texts.join(labelled, "doc_id").select("text").distinct().orderBy("text").limit(40).collect()
    rng = random.Random(1)
    # Words of each text in an order of its own, so that no passages are shared.
    shuffled = [" ".join(rng.sample(words, len(words))) for words in (row.text.split() for row in rows)]
    return shuffled


def _row(doc_id, text, url="u"):
    return (doc_id, text, "en", "s", None if text is None else len(text), url, 7, "x", "given", [1, 2])


def _run(spark, scratch, rows, stages, benchmark="no document has this sentence of more than five words"):
    """Rows left by the stages, for a folder with these documents, the sample's labels and one benchmark item."""
    source = f"{scratch}/source"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{source}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").where("false").write.parquet(f"{source}/labels.parquet")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    for number, stage in enumerate(stages):
        stage(spark, documents, source).write.parquet(f"{scratch}/{number}")
        documents = spark.read.parquet(f"{scratch}/{number}")
    return documents


def test_rows_that_share_an_id_are_judged_alone(spark, scratch, prose):
    """Ids repeat, lack or clash with copies; only the copies themselves go."""
    a, b, c, d, leak = prose[:5]
    rows = [_row(1, a), _row(2, a), _row(2, b), _row(None, c), _row(None, a), _row(3, d), _row(3, d), _row(4, leak), _row(4, prose[6]), _row(5, None), _row(6, "")]
    left = _run(spark, scratch, rows, [stage for _, stage in corpus_pipeline.STAGES[:-1]], benchmark=leak)
    assert left.columns == [f.split()[0].strip("`") for f in SCHEMA.split(", ")]
    # The NULL and the empty text are copies of each other.
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame([_row(1, a), _row(2, b), _row(None, c), _row(3, d), _row(4, prose[6]), _row(5, None)], SCHEMA).collect()))


def test_cut_passages_leave_other_columns(spark, scratch, prose):
    a, b, c = prose[:3]
    rows = [_row(1, a), _row(2, f"{b} {a}", url=None), _row(3, f"{c}\n\n end")]
    left = {r.doc_id: r for r in _run(spark, scratch, rows, [corpus_pipeline.cut_repeated_passages]).collect()}
    assert left[2].text == b and left[2].n_chars == len(b) and left[2].url is None and left[2]["odd.name"] == "x"
    assert left[1].text == a and left[3].text == f"{c}\n\n end"


def test_tokens_are_stored_and_decode_to_the_texts(spark, scratch, prose):
    rows = [_row(i % 5, text) for i, text in enumerate(prose)] + [_row(None, None), _row(None, "é 日本")]
    tokens = _run(spark, scratch, rows, [stage for _, stage in corpus_pipeline.STAGES[1:]])
    table = _token_bytes(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    found = []
    for row in tokens.collect():
        text = b"".join(table[i] for i in np.frombuffer(row.ids, "<u4").tolist())
        assert row.n_tokens == len(row.ids) / 4 and row.decoded_sha256 == hashlib.sha256(text).hexdigest()
        found.append((str(row.doc_id), text.decode()))
    assert sorted(found) == sorted((str(r[0]), r[1] or "") for r in rows)


def test_empty_corpus(spark, scratch):
    assert _run(spark, scratch, [], [stage for _, stage in corpus_pipeline.STAGES]).count() == 0
