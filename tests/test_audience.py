"""People over any range of days, estimated from stored summaries, against exact counts."""

from __future__ import annotations

import datetime

import pytest

from emporium.plans import audience
from emporium.plans.catalog import active_customers_by_day
from emporium.plans.layers import read_layers
from tests.conftest import data_dir


def _purchases(model):
    people = model.dim_customer.select("customer_id", "customer_unique_id").dropna().distinct()
    sales = model.fact_sales.where("order_status_group = 'Completed' and purchase_date is not null")
    days = {r[0] for r in sales.select("purchase_date").distinct().collect()}
    return days, [tuple(r) for r in sales.join(people, "customer_id").select("purchase_date", "customer_unique_id").distinct().collect()]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_active_customers_match_exact_counts(spark, sample):
    source = str(data_dir() / sample)
    if not (data_dir() / sample).exists():
        pytest.skip("no such sample")
    days, purchases = _purchases(read_layers(spark, source).model)
    found = active_customers_by_day(spark, source)
    assert found.columns == ["calendar_date", "active_customers"]
    rows = dict(map(tuple, found.collect()))
    first, last = min(days), max(days)
    assert sorted(rows) == [first + datetime.timedelta(i) for i in range((last - first).days + 1)]
    for day, estimate in rows.items():
        exact = len({p for d, p in purchases if day - datetime.timedelta(365) < d <= day})
        assert abs(estimate - exact) <= 0.02 * exact, day


@pytest.mark.parametrize("days", [1, 2, 7])
def test_short_windows_and_any_range(spark, days):
    start = datetime.date(2021, 1, 1)
    bought = [(i * i % 17, f"p{i % 5}") for i in range(12)] + [(3, None)]
    table = spark.createDataFrame([(start + datetime.timedelta(d), p) for d, p in bought], "purchase_date date, person string")
    buyers = table.groupBy("purchase_date").agg(audience.F.hll_sketch_agg("person", audience.PRECISION).alias("buyers"))
    rows = dict(map(tuple, audience.active_customers_by_day(buyers, days).collect()))
    assert len(rows) == 17
    for day, estimate in rows.items():
        at = (day - start).days
        assert round(estimate) == len({p for d, p in bought if at - days < d <= at and p}), day
    between = audience.people_between(buyers, start + datetime.timedelta(2), start + datetime.timedelta(9)).first()[0]
    assert round(between) == len({p for d, p in bought if 2 <= d <= 9 and p})


def test_no_purchases(spark):
    assert audience.active_customers_by_day(spark.createDataFrame([], "purchase_date date, buyers binary")).count() == 0
