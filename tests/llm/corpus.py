"""Small made-up corpora with odd rows, and a helper to read results by document."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, payload string"


def documents(spark, texts, partitions: int = 4):
    """Documents 0, 1, ... with the given texts, and extra columns whose names operators use inside."""
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd_texts(seed: int = 3, count: int = 60) -> list[str | None]:
    """Texts from a tiny vocabulary, so that passages repeat by chance, with copies and edge cases."""
    rng = random.Random(seed)
    vocabulary = ["a", "bb", "ccc", "é", "日本", "x,y", "Zz."]
    texts: list[str | None] = [
        "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "\t ", " ", " "]) for _ in range(rng.choice([1, 3, 20, 60])))
        for _ in range(count)
    ]
    passage = " ".join(f"word{rng.randrange(1000)}" for _ in range(80))
    texts += [None, "", " \n", passage, "before " + passage, passage + " after", passage, None, "", "abab" * 100, "abab" * 90]
    texts += [passage[:200] + " changed " + passage[200:], "long " * 40000, "long " * 30000 + passage]
    return texts


def by_id(frame) -> dict:
    rows = {row["doc_id"]: row for row in frame.collect()}
    return rows
