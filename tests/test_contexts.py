"""Filters select rows, shares leave out a whole dimension, restrictions add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporium.operators.slicing import Model, evaluate, kept_by_order, restrict
from emporium.plans.layers import read_layers
from emporium.plans.reports import REPORTS
from tests.helpers import as_bag


def _row(frame):
    (row,) = frame.collect()
    return row.asDict()


def test_filter_that_passes_everything_changes_nothing(spark, sample):
    model = read_layers(spark, sample).model
    measures = ["item_revenue", "items_sold", "total_orders"]
    plain = _row(evaluate(model, measures))
    for attribute in ("product_category", "seller_city", "customer_city"):
        everything = {attribute: lambda c: c.isNull() | c.isNotNull()}
        assert _row(evaluate(model, measures, filters=everything)) == plain


def test_revenue_share_by_product_adds_up(spark, sample):
    model = read_layers(spark, sample).model
    shares = [r.revenue_contribution_pct for r in evaluate(model, ["revenue_contribution_pct"], by=["product_id"]).collect()]
    assert abs(sum(s for s in shares if s is not None) - 1) < 1e-6
    assert max(s for s in shares if s is not None) < 1


def test_restrictions_keep_the_measures_own_filter_and_stay_apart(spark, sample):
    model = read_layers(spark, sample).model
    sales = model.view("sales").select("order_id", "customer_id", "order_status")
    states = model.dim_customer.select("customer_id", "customer_state").distinct()
    done = sales.where(F.lower("order_status") == "delivered").join(states, "customer_id").groupBy("customer_state").agg(F.countDistinct("order_id").alias("n"))
    (a, n), (b, m) = [(r.customer_state, r.n) for r in done.where("customer_state is not null").orderBy(F.desc("n")).limit(2).collect()]
    one = restrict("completed_orders", "customer_state", lambda c: c == a)
    two = restrict("completed_orders", "customer_state", lambda c: c == b)
    two = type(two)("second", two.fact, two.leaves, two.formula, two.dtype)
    row = _row(evaluate(model, [one, two]))
    assert (row["completed_orders_restricted"], row["second"]) == (n, m)


def test_facts_kept_by_order_change_no_report(spark, sample):
    tables = dict(read_layers(spark, sample).tables)
    # Made up for the test: customers with several records, some of them
    # without a state or a person, and facts without a customer.
    known = tables["dim_customer"]
    some = F.crc32("customer_id") % 5
    moved = known.where(some < 3).withColumns(
        {
            "customer_state": F.when(some == 0, "XX").when(some == 1, F.col("customer_state")),
            "customer_unique_id": F.when(some != 0, F.concat("customer_unique_id", F.lit("x"))),
        }
    )
    tables["dim_customer"] = known.union(moved).union(moved)
    for fact in ("fact_sales", "fact_reviews"):
        missing = F.crc32("order_id") % 7 == 0
        tables[fact] = tables[fact].withColumn("customer_id", F.when(~missing, F.col("customer_id")))
    model = Model.from_tables({name: tables[name].localCheckpoint() for name in Model.TABLES})
    with kept_by_order(model) as kept:
        for name, report in REPORTS.items():
            assert as_bag(report(kept).collect()) == as_bag(report(model).collect()), name
        by = ["customer_unique_id", "customer_state"]
        measures, filters = ["completed_orders", "completed_unique_customers"], {"customer_state": "XX"}
        assert as_bag(evaluate(kept, measures, by).collect()) == as_bag(evaluate(model, measures, by).collect())
        assert as_bag(evaluate(kept, measures, (), filters).collect()) == as_bag(evaluate(model, measures, (), filters).collect())
    assert not any(rows.is_cached for rows in kept.by_order.values())
