"""Shards: the smallest capacity by brute force, whole groups, gapless slots."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from emporium.llm.sharding import shard_by_bytes, smallest_capacity_cuts
from tests.llm.corpus import documents, odd_texts


def test_capacity_is_the_smallest():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 5, 40]) for _ in range(rng.randrange(1, 8))]
        shards = rng.randrange(1, 4)
        ends = smallest_capacity_cuts(sizes, shards)
        assert len(ends) == shards and ends[-1] == len(sizes)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
        best = min(largest([*cuts, len(sizes)]) for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert largest(ends) == best


def test_groups_stay_whole_and_slots_have_no_gaps(spark):
    texts = odd_texts(count=400) + ["same text"] * 150
    rows = shard_by_bytes(documents(spark, texts), 4).collect()
    assert len(rows) == len(texts)
    slots, shards, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row["size"] == len(text.encode()) + 1
        slots[row.shard].append(row.slot)
        shards[text].add(row.shard)
        sizes[row.shard] += row["size"]
    assert all(len(found) == 1 for found in shards.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(len((t or "").encode()) + 1 for t in texts)


def test_empty_table_and_repeated_ids(spark):
    assert shard_by_bytes(documents(spark, ["a"]).filter("doc_id < 0")).count() == 0
    same = spark.createDataFrame([(None, None), (None, None), (3, "b"), (3, "b")], "doc_id long, text string")
    assert sorted(r.slot for r in shard_by_bytes(same, 1).collect()) == [0, 1, 2, 3]
