"""Raw loading: declared schemas, length limits, and CSV round trips."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emporium.plans import catalog
from emporium.plans import warehouse as wh
from emporium.sources.raw import SchemaViolation, read_source, schema_violations
from emporium.sources.storage import Warehouse, job_folder
from tests.golden import GOLDEN_CSV, frame_from_csv, golden_raw


def _write_sources(raw, folder):
    for table, df in raw.items():
        df.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_load_writes_eight_tables_unchanged(spark, scratch):
    raw = golden_raw(spark)
    _write_sources(raw, f"{scratch}/src")
    warehouse = Warehouse(spark, f"{scratch}/wh")
    counts = {r.table_name: r.row_count for r in wh.load_raw_layer(spark, f"{scratch}/src", warehouse).collect()}
    assert counts["raw.orders"] == 6 and counts["raw.order_items"] == 7
    assert len(counts) == 8
    assert sorted(warehouse.table("raw", "customers").collect()) == sorted(raw["customers"].collect())


def test_overlong_value_fails_the_whole_load(spark, scratch):
    # A 33-character customer id, longer than the declared 32.
    text = GOLDEN_CSV["customers"] + ("x" * 33) + ",u9,somewhere,SP\n"
    raw = golden_raw(spark, {"customers": text})
    _write_sources(raw, f"{scratch}/src")
    warehouse = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(SchemaViolation, match="customers.customer_id"):
        wh.load_raw_layer(spark, f"{scratch}/src", warehouse)
    assert not os.path.exists(f"{scratch}/wh/raw")


def test_violations_count_code_points_not_bytes(spark):
    # Two accented letters in decomposed form are four code points; the
    # composed form of the same letters is two, which fits the two-character limit.
    decomposed, composed = "A\u0301E\u0301", "\u00c1\u00c9"
    text = f"customer_id,customer_unique_id,customer_city,customer_state\nc1,u1,x,{composed}\nc2,u2,y,{decomposed}\n"
    raw = {"customers": frame_from_csv(spark, "customers", text)}
    rows = schema_violations(raw).collect()
    assert [(r.table_name, r.column_name, r.violations) for r in rows] == [("customers", "customer_state", 1)]


def test_csv_review_text_round_trips(spark, scratch):
    # Made-up review text with a comma, quotes, a line break, CRLF, an
    # accent, a trailing backslash and an empty string.
    messages = ['great, "really"', "line one\nline two", "crlf\r\nend", "café", "slash\\", ""]
    rows = [(f"r{i}", f"o{i}", 5, None, m, None, None) for i, m in enumerate(messages)]
    from emporium.sources.schemas import RAW_SCHEMAS

    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    path = f"{scratch}/order_reviews.csv"
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    back = read_source(spark, scratch, "order_reviews", fmt="csv")
    got = {r.review_id: r.review_comment_message for r in back.collect()}
    assert got == {f"r{i}": m for i, m in enumerate(messages)}
    assert back.where(F.col("review_comment_title").isNull()).count() == len(messages)


def test_rerun_replaces_the_tables_of_a_job(spark, sample):
    """Two runs leave one set of tables, and what the first returned still holds."""
    root = Path(job_folder(spark, "build-staging-layer", sample).removeprefix("file:"))
    first = catalog.build_staging_layer(spark, sample)
    tables = sorted(p.name for p in root.parent.iterdir())
    second = catalog.build_staging_layer(spark, sample)
    assert sorted(p.name for p in root.parent.iterdir()) == tables
    assert sorted(first.collect()) == sorted(second.collect())
    stored = {p.name: spark.read.parquet(str(p)).count() for p in (root / "staging").iterdir()}
    assert stored == {r.table_name: r.row_count for r in second.collect()}
