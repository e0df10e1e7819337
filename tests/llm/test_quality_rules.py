"""Text statistics against plain counting, and outliers among made-up groups."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from emporium.llm.quality_rules import BULK, LEAST_SPREAD, judge, judged_documents, minimum_determinant, text_statistics
from tests.conftest import data_dir
from tests.llm.corpus import by_id, documents, odd_texts


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = text.split("\n")
    dup = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def test_statistics_equal_plain_counting(spark):
    texts = [*odd_texts(), "a # b\r\na # b\r\n\n\n c", "<|x|> $5 & 10% *"]
    got = by_id(text_statistics(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert tuple(got[i][3:]) == expected(text), i


def test_outliers_go_and_the_bulk_stays(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    texts = [" ".join(word() for _ in range(rng.randrange(40, 400))) for _ in range(400)]
    texts += [" ".join(word() + "%%%" for _ in range(100)) for _ in range(9)] + ["too short", None]
    got = by_id(judge(documents(spark, texts)))
    assert sum(got[i].kept for i in range(400)) >= 399
    assert not any(got[i].kept for i in range(400, 411))
    assert [got[i].base_failed for i in (399, 400, 409, 410)] == [False, False, True, True]


def test_determinant_is_near_the_smallest(spark):
    """Of all subsets of a small group, few are packed more densely than the one found."""
    rng = np.random.default_rng(5)
    groups = {}
    for number in range(6):
        bulk, others = rng.normal(0, 1, (9, 5)), rng.normal(6, 1, (3, 5))
        groups[f"g{number}"] = np.concatenate([bulk, others])
    rows = [(cell, x.tolist()) for cell, values in groups.items() for x in values]
    found = {r.cell: r for r in minimum_determinant(spark.createDataFrame(rows, "cell string, x array<double>")).collect()}
    floor = np.diag(np.square(LEAST_SPREAD))
    for cell, values in groups.items():
        size = round(BULK * len(values))
        every = sorted(np.linalg.det(np.cov(values[list(chosen)].T, bias=True) + floor) for chosen in itertools.combinations(range(len(values)), size))
        determinant = np.linalg.det(np.reshape(found[cell].covariance, (5, 5)) + floor)
        assert found[cell].rows == 12 and determinant <= every[len(every) // 20]


def test_verdicts_do_not_jump_with_the_size_of_a_group(spark):
    """The same outlier goes from a small source as from a large one."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(rng.randrange(40, 400)))
    sizes = [1, 2, 10, 48, 49, 50, 51, 200]
    rows = [(i, good(), "en", f"s{size}") for size in sizes for i in range(size)]
    rows += [(-size, " ".join(word() + "%%%" for _ in range(100)), "en", f"s{size}") for size in sizes]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.filter("not kept").collect()} == {-size for size in sizes}


def test_few_rows_are_not_judged_and_empty_table(spark):
    few = documents(spark, [" ".join(f"{c}{i}%%" for i in range(30)) for c in "abc"])
    assert all(r.kept for r in judge(few).collect())
    assert judge(few.filter("doc_id < 0")).count() == 0


def test_labelled_documents_are_told_apart(spark):
    """The labels take no part in the estimate."""
    source = str(data_dir() / "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    judged = judged_documents(spark, source).filter("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] <= 0.05
    assert kept[1] >= 0.995
