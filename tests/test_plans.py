"""Plan shape: built-in expressions only, pruned scans, partitioning reused
by the fact joins, and results independent of partitioning and time zone."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from emporium.operators import quality
from emporium.plans import catalog
from emporium.plans import warehouse as wh
from emporium.plans.quality import MODEL_ORDER, STAGING_ORDER
from emporium.reference_sql import all_reference_sql
from emporium.sources.storage import Warehouse
from tests.helpers import as_bag

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
READ_ONLY = sorted(
    set(all_reference_sql())
    - {"load_raw_layer", "build_staging_layer", "build_dimensional_model", "refresh_warehouse",
       "stream_daily_completed_sales", "stream_daily_review_scores", "run_quality_suite"}
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Spark has no function that composes accents.
@pytest.mark.parametrize("name", sorted(set(READ_ONLY) - {"complaint_terms"}))
def test_no_python_in_batch_plans(spark, sample, name):
    plan = physical_plan(getattr(catalog, name)(spark, sample))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_scans_read_only_needed_columns(spark, sample):
    plan = physical_plan(catalog.monthly_sales_trend(spark, sample))
    item_scans = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "order_item_id" in s or "price" in s]
    assert item_scans and all("shipping_limit_date" not in s and "freight_value" not in s for s in item_scans)
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


@pytest.mark.parametrize(
    "name, scans, shuffles",
    # Items, orders and reviews; three facts and four dimensions; items and orders.
    [("fact_sales", 3, 3), ("dq_orphan_rows", 11, 17), ("dq_model_summary", 2, 4)],
)
def test_facts_are_built_once(spark, sample, name, scans, shuffles):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = physical_plan(getattr(catalog, name)(spark, sample))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "CartesianProduct" not in plan
    assert plan.count("FileScan") <= scans and plan.count("Exchange hashpartitioning") <= shuffles, plan


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sample):
    base = as_bag(catalog.customers_by_state(spark, sample).collect())
    trend = as_bag(catalog.stg_orders(spark, sample).collect())
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert as_bag(catalog.customers_by_state(spark, sample).collect()) == base
        assert as_bag(catalog.stg_orders(spark, sample).collect()) == trend
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_second_refresh_changes_nothing(spark, sample, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    wh.load_raw_layer(spark, sample, warehouse).collect()
    first = as_bag(wh.refresh_warehouse(warehouse).collect())
    facts = as_bag(warehouse.table("analytics", "fact_sales").collect())
    second = as_bag(wh.refresh_warehouse(warehouse).collect())
    assert first == second
    assert as_bag(warehouse.table("analytics", "fact_sales").collect()) == facts


def test_refresh_counts_each_table_once(spark, sample, scratch, monkeypatch):
    counted = []

    def row_counts(tables, prefix=""):
        counted.extend(tables)
        return quality.row_counts(tables, prefix)

    monkeypatch.setattr(wh, "row_counts", row_counts)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    wh.load_raw_layer(spark, sample, warehouse)
    counted.clear()
    rows = wh.refresh_warehouse(warehouse).collect()
    assert sorted(counted) == sorted([*STAGING_ORDER, *MODEL_ORDER])
    assert [r.table_name for r in rows] == [f"staging.{n}" for n in STAGING_ORDER] + [f"analytics.{n}" for n in MODEL_ORDER]
    assert all(r.row_count == warehouse.table(*r.table_name.split(".")).count() for r in rows)


def test_calendar_has_no_gaps(spark, sample):
    rows = catalog.dim_date(spark, sample).collect()
    days = sorted(r.calendar_date for r in rows)
    assert (days[-1] - days[0]).days + 1 == len(days)


def test_publish_and_quality_suite_run_on_a_stored_warehouse(spark, sample, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    wh.load_raw_layer(spark, sample, warehouse).collect()
    wh.refresh_warehouse(warehouse).collect()
    published = {r.report_name: r.row_count for r in wh.publish_report_datasets(warehouse).collect()}
    assert len(published) == 16 and published["executive_kpis"] == 1
    report = wh.run_quality_suite(warehouse)
    assert report.summary.count() == 26
    assert report.profiles["dq_raw_counts"].count() == 7


def test_measurements_of_a_table_share_a_scan(spark, sample):
    def items():
        return catalog.raw_order_items(spark, sample)

    results = {
        "counts": quality.row_counts({"items": items()}),
        "sums": quality.reconcile_sum(items(), "price", "price", items(), "freight_value", "freight"),
        "range": quality.value_range(items(), "price", "least", "most"),
        "broken": quality.violation_count(items(), F.col("price") < 0, "negative"),
    }
    rows = quality.side_by_side(*[df.agg(F.collect_list(F.struct("*")).alias(name)) for name, df in results.items()])
    found = rows.first()
    assert len(set(re.findall(r"FileScan parquet \[[^]]*\]", physical_plan(rows)))) == 1
    apart = {name: as_bag(df.collect()) for name, df in results.items()}
    assert {name: as_bag(found[name]) for name in results} == apart
    assert {name: as_bag(df.collect()) for name, df in quality.evaluated_together(results).items()} == apart


def test_reports_share_one_shuffle_of_the_orders(spark, sample, scratch):
    plans = {}

    class Watched(Warehouse):
        def replace(self, df, layer, name):
            if layer == "reports":
                plans[name] = physical_plan(df)
            return super().replace(df, layer, name)

    warehouse = Watched(spark, f"{scratch}/wh")
    wh.load_raw_layer(spark, sample, warehouse).collect()
    wh.refresh_warehouse(warehouse).collect()
    wh.publish_report_datasets(warehouse).collect()
    by_order = r"Exchange hashpartitioning\([^)]*\border_id#[^)]*\), ENSURE_REQUIREMENTS"
    assert len(plans) == 16
    assert {name for name, plan in plans.items() if re.search(by_order, plan)} <= {"seller_performance"}


def test_layers_are_catalog_namespaces(spark, sample, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh", namespace_prefix="t_")
    assert warehouse.create_layers() == ["t_raw", "t_staging", "t_analytics"]
    wh.load_raw_layer(spark, sample, warehouse).collect()
    wh.refresh_warehouse(warehouse).collect()
    sales = spark.sql("SELECT count(*) AS n FROM t_analytics.fact_sales").collect()[0].n
    assert sales == warehouse.table("analytics", "fact_sales").count()
    assert spark.sql("SELECT count(*) AS n FROM t_raw.orders").collect()[0].n > 0


def test_partitioned_tables_are_complete_in_sql_after_each_refresh(spark, sample, scratch):
    from emporium.sources.storage import FACT_LAYOUT

    sales = catalog.fact_sales(spark, sample)
    for rows in (sales, sales.where("year(purchase_date) > 2020"), sales):
        warehouse = Warehouse(spark, f"{scratch}/wh", namespace_prefix="p_", layout=FACT_LAYOUT)
        stored = warehouse.replace(rows, "analytics", "fact_sales")
        assert spark.sql("SELECT * FROM p_analytics.fact_sales").count() == stored.count() == rows.count() > 0


def test_partitioned_facts_prune_by_purchase_date(spark, sample, scratch):
    from pyspark.sql import functions as F

    from emporium.sources.storage import FACT_LAYOUT

    plain = Warehouse(spark, f"{scratch}/plain")
    split = Warehouse(spark, f"{scratch}/split", layout=FACT_LAYOUT)
    for store in (plain, split):
        wh.load_raw_layer(spark, sample, store).collect()
        wh.refresh_warehouse(store).collect()
    a = split.table("analytics", "fact_sales")
    b = plain.table("analytics", "fact_sales")
    assert a.columns == b.columns
    assert as_bag(a.collect()) == as_bag(b.collect())
    filtered = a.where(F.year("purchase_date") == 2021)
    plan = physical_plan(filtered)
    assert "PartitionFilters: [isnotnull(purchase_date" in plan and "year(purchase_date" in plan
    assert filtered.count() == b.where(F.year("purchase_date") == 2021).count()


# Windows allowed: per-category aggregates (bounded by the category lookup),
# the k top sellers, per-person histories, days, ranges of distinct values, and a
# seller's rows of one day.
BOUNDED_WINDOWS = {
    "category_concentration", "top_sellers_by_revenue", "customer_cohort_retention",
    "category_cross_sell", "open_orders_by_day", "customer_rfm_scores",
    "seller_score_at_purchase", "seller_backlog_at_purchase",
}


@pytest.mark.parametrize("name", READ_ONLY)
def test_windows_only_over_bounded_or_partitioned_rows(spark, sample, name):
    plan = physical_plan(getattr(catalog, name)(spark, sample))
    if name not in BOUNDED_WINDOWS:
        assert "Window [" not in plan and "WindowGroupLimit" not in plan
    if name.startswith("seller_") and name.endswith("_at_purchase"):
        # Rows are dealt by seller and day, so a seller with many is spread.
        assert re.search(r"hashpartitioning\(seller_id#\d+, __span#", plan)


def test_hot_lookup_key_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from emporium.operators.joins import lookup_join

    # Made-up sales: a third of all rows belong to one seller, and the
    # payload does not compress, so the hot shuffle partition is large.
    fact = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("s"), (F.col("id") % 5000).cast("string")))
        .alias("seller_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    sellers = spark.range(5000).select(
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("seller_id"),
        (F.col("id") % 7).cast("string").alias("seller_state"),
    ).union(spark.createDataFrame([("hot", "XX")], "seller_id string, seller_state string"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = lookup_join(fact, sellers, "seller_id")
        rows = out.collect()
        assert len(rows) == 60000
        assert sum(1 for r in rows if r.seller_state == "XX") == 20000
        assert "SortMergeJoin(skew=true)" in physical_plan(out)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
