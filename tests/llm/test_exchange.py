"""Keys that several blocks of documents have."""

from __future__ import annotations

from emporium.llm.exchange import KEYS, OWNED_KEYS, repeated_keys, shared_keys


def test_keys_of_several_blocks(spark):
    rows = [(0, 7, 1), (1, 7, 4), (2, 7, 2), (0, 8, 1), (1, 9, 4), (2, 9, 3)]
    given = spark.createDataFrame(rows, OWNED_KEYS)
    assert {tuple(r) for r in shared_keys(given).collect()} == {(0, 7), (1, 7), (2, 7), (1, 9), (2, 9)}
    assert sorted(tuple(r) for r in repeated_keys(given).collect()) == [(1, 7), (1, 9), (2, 7)]


def test_nothing_given(spark):
    assert not shared_keys(spark.createDataFrame([], KEYS)).collect()
    assert not repeated_keys(spark.createDataFrame([], OWNED_KEYS)).collect()
