"""Benchmark items are found verbatim and re-parameterised; other texts are not."""

from __future__ import annotations

import random

from emporium.llm.decontamination import find_leaks, telling_windows, template_windows
from tests.conftest import data_dir
from tests.llm.corpus import documents

# Made up for the test.
ITEM = "Yesterday Anna bought 12 apples for 3 dollars at the market, and then Anna gave 5 apples to her friend Tom before the rain began."


def leaks(spark, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}


def test_slots_must_be_consistent(spark):
    changed = ITEM.replace("Anna", "Maria").replace("12", "40").replace("Tom", "Lee").replace("5", "9")
    inconsistent = ITEM.replace("Anna", "Maria", 1).replace("Tom", "Maria").replace("3", "8")
    texts = [ITEM, "Some words. " + changed + " More words.", inconsistent, None, "", "the market and then her friend", "1 2 3 4 5 6 7 8 9", "word " * 50000]
    assert leaks(spark, texts, [ITEM, "", "1 2 3 4 5 6", ITEM[:20], None]) == {(0, 0), (1, 0)}


def test_names_may_open_a_sentence(spark):
    # Made up for the test.
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    changed = "Anna has 7 apples. Anna buys 4 more apples. How many apples does Anna have now?"
    lower = item.replace(". How", ", how")
    other = "Anna sold 7 pears. Then it rained for 4 days. How many pears does she want?"
    assert leaks(spark, [changed, lower, other], [item]) == {(0, 0), (1, 0)}


def test_numbers_and_names_of_any_form(spark):
    # Made up for the test.
    item = "A shop sold 500 lamps to Tom Smith for 3 dollars each. How much more than 20 dollars did Tom Smith pay in Paris?"
    changed = "A shop sold 1,200 lamps to Élodie for 2.5 dollars each. How much more than 1,050 dollars did Élodie pay in New York?"
    other = "A shop bought 1,200 lamps from a friend of Élodie. Nobody knows how much more than 20 dollars they paid for them in New York."
    assert leaks(spark, [changed, other], [item]) == {(0, 0)}


def test_languages_without_spaces(spark):
    # Made up for the test.
    item = "小明有五个苹果，他又买了三个。请问他现在一共有多少个苹果？"
    texts = [f"前言。{item}后记", "今天天气很好，我们去公园散步，然后回家吃饭看书。", item[:9]]
    assert leaks(spark, texts, [item]) == {(0, 0)}


def test_shared_openings_pair_no_items_with_all_documents(spark):
    """Questions that begin alike are looked for by what comes after, and still all found."""
    rng = random.Random(4)
    tail = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(12))
    opening = "which of the following statements about the"
    items = [f"{opening} {tail()}" for _ in range(60)]
    texts = [f"{opening} {tail()}" for _ in range(60)] + items[:30]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = template_windows(benchmark, "item_id", "text", 5)
    spare = benchmark.selectExpr("item_id", "8L AS spare")
    telling = telling_windows(windows, spare).groupBy("window").count()
    assert telling.count() > 0 and telling.agg({"count": "max"}).first()[0] == 1
    assert leaks(spark, texts, items) == {(60 + i, i) for i in range(30)}


def test_one_contradiction_leaves_the_rest(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    words[15], words[45] = "5", "5"
    item = " ".join(words)
    near_copy = " ".join([*words[:45], "6", *words[46:]])
    reparameterised = " ".join([*words[:15], "7", *words[16:45], "9", *words[46:]])
    assert leaks(spark, [near_copy, reparameterised], [item]) == {(0, 0), (1, 0)}


def test_empty_tables(spark):
    assert leaks(spark, ["a b c d e f"], []) == set()
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert find_leaks(documents(spark, [ITEM]).filter("doc_id < 0"), benchmark).count() == 0


def test_finds_all_verbatim_items(spark):
    source = str(data_dir() / "sf0.01")
    texts = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{source}/benchmark.parquet").collect()
    verbatim = {(d.doc_id, i.item_id) for d in texts for i in items if i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet")).collect()}
    assert verbatim and verbatim <= found
    assert len(found - verbatim) <= len(verbatim) / 4, found - verbatim
