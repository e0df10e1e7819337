"""SimHash groups against all pairs, on odd texts and on random fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from emporium.llm.simhash import close_pairs, near_duplicates
from tests.llm.corpus import by_id, documents, odd_texts


def roots(values, budget=3):
    parent = list(range(len(values)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= budget:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [find(i) for i in range(len(values))]


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 8)]
    texts = [*odd_texts(), *near]
    got = by_id(near_duplicates(documents(spark, texts)))
    values = [simhash(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i].component_id for i in range(len(texts))] == roots(values)


def test_links_connect_random_clusters(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6)))
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long").withColumn("first", F.lit(0)), 3).collect()
    parent = {v: v for v in signed}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for link in links:
        parent[find(link.a)] = find(link.b)
    expected = roots(values)
    for i in range(len(values)):
        for j in range(i):
            assert (find(signed[i]) == find(signed[j])) == (expected[i] == expected[j])


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(documents(spark, ["a"]).filter("doc_id < 0")).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "A B C D")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(rows).collect()] == [7, 7, 7]
