"""Held-out accuracy, calibrated scores and odd rows."""

from __future__ import annotations

import numpy as np

from emporium.llm.quality_classifier import score_quality, scored_documents
from tests.conftest import data_dir
from tests.llm.corpus import by_id, documents, odd_texts


def test_held_out_accuracy(spark):
    source = str(data_dir() / "sf0.1")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    rows = [(r.score, r.predicted, truth[r.doc_id]) for r in scored_documents(spark, source).collect() if r.held_out and r.doc_id in truth]
    score, predicted, label = map(np.array, zip(*rows))
    good, bad = score[label == 1], score[label == 0]
    print("AUC", (good[:, None] > bad).mean(), "good kept", predicted[label == 1].mean(), "bad kept", predicted[label == 0].mean())
    assert (good[:, None] > bad).mean() > 0.9
    assert predicted[label == 1].mean() > 0.97
    assert abs(score.mean() - label.mean()) < 0.05


def test_odd_rows_and_missing_labels(spark):
    frame = documents(spark, odd_texts())
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (999, 0)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in by_id(score_quality(frame, labels)).values())
    assert {r.score for r in score_quality(frame, labels.limit(0)).collect()} == {0.5}
    assert score_quality(frame.filter("doc_id < 0"), labels).count() == 0
