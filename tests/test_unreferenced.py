"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from emporium.operators.slicing import evaluate
from emporium.plans import catalog
from emporium.plans import warehouse as wh
from emporium.plans.layers import read_layers
from emporium.plans.reports import REPORTS, multi_method_share
from emporium.sources.storage import Warehouse
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "sf0.01")


def test_approx_people_within_error_band(spark, folder):
    exact = {r.customer_state: r.completed_unique_customers
             for r in catalog.customers_by_state(spark, folder).collect()
             if r.completed_unique_customers is not None}
    approx = {r.customer_state: r.approx_completed_customers
              for r in catalog.approx_unique_customers_by_state(spark, folder).collect()}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n + 2


def test_approx_quantiles_are_population_values_near_target_rank(spark, folder):
    layers = read_layers(spark, folder)
    orders = layers.staging["orders"].where(F.col("total_delivery_days").isNotNull())
    states = layers.tables["dim_customer"].select("customer_id", "customer_state").distinct()
    # Orders whose customer is unknown (or NULL) count under a NULL state.
    matched = orders.join(states, "customer_id", "left").select("customer_state", "total_delivery_days")
    population: dict = {}
    for r in matched.collect():
        population.setdefault(r.customer_state, []).append(float(r.total_delivery_days))
    rows = catalog.approx_delivery_days_quantiles(spark, folder).collect()
    assert {r.customer_state for r in rows} == set(population)
    for r in rows:
        values = sorted(population[r.customer_state])
        n = len(values)
        assert r.delivered_orders == n
        for got, q in ((r.median_delivery_days, 0.5), (r.p90_delivery_days, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a value of the population"
            assert any(abs(k - q * n) <= max(0.01 * n, 1) for k in ranks)


def test_slice_agrees_with_single_fact_evaluations(spark, folder):
    sliced = {(r.customer_state, r.quarter_name): r for r in catalog.slice_measures(spark, folder, years=[2021, 2022]).collect()}
    model = read_layers(spark, folder).model
    years = {"year": [2021, 2022]}
    sales = evaluate(model, ["completed_item_revenue", "repeat_customers"],
                     by=["customer_state", "quarter_name"], filters=years).collect()
    reviews = evaluate(model, ["late_delivery_pct"], by=["customer_state", "quarter_name"],
                       filters=years).collect()
    assert sales and reviews
    for r in sales:
        s = sliced[(r.customer_state, r.quarter_name)]
        assert s.completed_item_revenue == r.completed_item_revenue
        assert s.repeat_customers == r.repeat_customers
    for r in reviews:
        s = sliced[(r.customer_state, r.quarter_name)]
        assert (s.late_delivery_pct is None) == (r.late_delivery_pct is None)
        if r.late_delivery_pct is not None:
            assert math.isclose(s.late_delivery_pct, r.late_delivery_pct)


def test_multi_method_share_takes_calendar_and_customer_filters(spark, folder):
    model = read_layers(spark, folder).model
    whole = multi_method_share(model).first()
    parts = [multi_method_share(model, {"year": y}).first() for y in (None, *range(2015, 2030))]
    assert sum(r.paid_orders for r in parts) == whole.paid_orders
    assert sum(r.multi_method_orders for r in parts) == whole.multi_method_orders > 0
    assert 0 < multi_method_share(model, {"customer_state": "UN"}).first().paid_orders < whole.paid_orders


def test_published_counts_equal_each_report(spark, sample, scratch):
    store = Warehouse(spark, f"{scratch}/wh")
    wh.load_raw_layer(spark, sample, store).collect()
    wh.refresh_warehouse(store).collect()
    published = {r.report_name: r.row_count for r in wh.publish_report_datasets(store).collect()}
    model = wh.stored_model(store)
    assert published == {name: build(model).count() for name, build in REPORTS.items()}
