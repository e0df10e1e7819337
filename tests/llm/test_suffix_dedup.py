"""Repeated byte strings against a brute-force version."""

from __future__ import annotations

import random

import numpy as np

from emporium.llm.suffix_array import Suffixes, first_owners
from emporium.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import by_id, documents, odd_texts


def expected(texts, width):
    data = [(t or "").encode() for t in texts]
    first = {}
    for i, b in enumerate(data):
        for j in range(len(b) - width + 1):
            first.setdefault(b[j : j + width], i)
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - width + 1):
            if first[b[j : j + width]] < i:
                gone[j : j + width] = True
        edges = np.flatnonzero(np.diff(np.r_[0, gone.astype(int), 0]))
        yield len(b), [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(x for x, g in zip(b, gone) if not g)


def test_equals_brute_force_on_odd_texts(spark):
    texts = odd_texts()
    for width, gram in ((50, 16), (20, 5)):
        got = by_id(remove_repeated_bytes(documents(spark, texts), width, gram))
        assert len(got) == len(texts)
        for i, (n, spans, kept) in enumerate(expected(texts, width)):
            row = got[i]
            assert (row.n_bytes, [tuple(s) for s in row.removed], bytes(row.kept)) == (n, spans, kept), i


def test_empty_table_and_missing_ids(spark):
    assert remove_repeated_bytes(documents(spark, ["a"]).filter("doc_id < 0")).count() == 0
    text = "".join(chr(97 + i * i % 26) for i in range(90))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.removed)) for r in remove_repeated_bytes(rows).collect()) == [("1", 0), ("1", 0), ("None", 1)]


def test_suffix_sort_orders_like_bytes():
    rng = random.Random(5)
    text = bytes(rng.choice(b"ab") for _ in range(3000))
    data, width = np.frombuffer(text, np.uint8), 12
    positions = np.arange(len(text) - width)
    starts = np.array([0, 1, 500])
    sizes = np.diff(np.r_[starts, len(positions)])
    order = Suffixes(data, width, 1).sort(positions, starts, sizes)
    for start, size in zip(starts, sizes):
        got = [text[p : p + width] for p in positions[order[start : start + size]]]
        assert got == sorted(text[p : p + width] for p in positions[start : start + size])
    owners = positions % 97
    groups = np.repeat(np.arange(3), sizes)
    found = first_owners(data, width, positions, groups, owners)
    smallest = {}
    for p, g, o in zip(positions, groups, owners):
        key = (g, text[p : p + width])
        smallest[key] = min(smallest.get(key, o), o)
    assert found.tolist() == [smallest[g, text[p : p + width]] for p, g in zip(positions, groups)]
