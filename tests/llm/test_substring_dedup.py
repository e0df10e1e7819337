"""Repeated word windows against a brute-force version."""

from __future__ import annotations

import re

from emporium.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import by_id, documents, odd_texts


def expected(texts, width):
    found = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, ws in enumerate(found):
        for j in range(len(ws) - width + 1):
            first.setdefault(tuple(ws[j : j + width]), i)
    for i, ws in enumerate(found):
        gone = set()
        for j in range(len(ws) - width + 1):
            if first[tuple(ws[j : j + width])] < i:
                gone.update(range(j, j + width))
        yield len(ws), len(gone), " ".join(w for j, w in enumerate(ws) if j not in gone), gone


def test_equals_brute_force_on_odd_texts(spark):
    texts = odd_texts()
    for width in (2, 13):
        got = by_id(remove_repeated_windows(documents(spark, texts), width))
        assert len(got) == len(texts)
        for i, (n, removed, kept, gone) in enumerate(expected(texts, width)):
            row = got[i]
            assert (row.n_words, row.n_removed, row.kept_text) == (n, removed, kept), i
            assert {j for span in row.removed for j in range(span.start, span.end)} == gone


def test_empty_table_and_kept_columns(spark):
    nothing = documents(spark, ["a"]).filter("doc_id < 0")
    assert remove_repeated_windows(nothing).count() == 0
    row = remove_repeated_windows(documents(spark, ["a b"]), keep=("lang",)).first()
    assert (row.doc_id, row.lang, row.kept_text) == (0, "en", "a b")


def test_rows_without_or_with_equal_ids(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(5, passage), (5, passage), (None, passage), (4, "short")]
    got = remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("4", 0), ("5", 0), ("5", 0), ("None", 20)]
