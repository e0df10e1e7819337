"""Forecasts, delivery risks and complaint words against brute-force versions and held-out quality."""

from __future__ import annotations

import bisect
import datetime
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel

from emporium.operators.slicing import Model, count_entities, evaluate
from emporium.plans import catalog, customers, operations
from emporium.plans.layers import read_layers
from tests.conftest import data_dir

WEEK = datetime.timedelta(weeks=1)


def area_under_curve(rows, score) -> float:
    """Share of (late, on-time) pairs in which the late order scores higher; ties count half."""
    late = [score(r) for r in rows if r.is_late_delivery == 1]
    on_time = [score(r) for r in rows if r.is_late_delivery == 0]
    return sum((a > b) + 0.5 * (a == b) for a in late for b in on_time) / (len(late) * len(on_time))


def test_late_risk_ranks_like_the_promise_and_is_calibrated(spark, scratch):
    layers = read_layers(spark, str(data_dir() / "sf0.1"))
    deliveries = operations.past_deliveries(layers.staging, layers.tables).checkpoint()
    rows = operations.late_delivery_risk(deliveries, f"{scratch}/model").collect()
    promised = {r.order_id: r.promised_days for r in deliveries.collect()}
    assert len(promised) * 0.15 < len(rows) <= len(promised) * 0.2
    assert area_under_curve(rows, lambda r: r.late_probability) > area_under_curve(rows, lambda r: -promised[r.order_id]) - 0.02
    assert abs(sum(r.late_probability - r.is_late_delivery for r in rows) / len(rows)) < 0.05
    assert PipelineModel.load(f"{scratch}/model").transform(deliveries.limit(3)).count() == 3


def test_late_risk_of_no_orders(spark, scratch, sample):
    layers = read_layers(spark, sample)
    nothing = operations.past_deliveries(layers.staging, layers.tables).where("false")
    assert operations.late_delivery_risk(nothing, f"{scratch}/model").count() == 0


def test_forecast_carries_on_the_mean_of_the_weeks_before(spark):
    layers = read_layers(spark, str(data_dir() / "sf0.01"))
    states = {r.customer_id: r.customer_state for r in layers.tables["dim_customer"].collect()}
    orders = {(r.order_id, r.customer_id, r.purchase_date) for r in layers.staging["orders"].collect() if r.order_id and r.purchase_date}
    days = [d for _, _, d in orders]
    weeks = [w for w in {d - datetime.timedelta(d.weekday()) for d in days} if min(days) <= w and w + WEEK <= max(days) + datetime.timedelta(1)]
    following = max(weeks) + WEEK
    counts = defaultdict(set)
    for order, customer, day in orders:
        counts[states.get(customer), day - datetime.timedelta(day.weekday())].add(order)
    expected = {}
    for state in {s for s, _ in counts}:
        for i in range(-8, 8):
            end = following - 8 * WEEK if i < 0 else following
            mean = sum(len(counts.get((state, end - k * WEEK), ())) for k in range(1, 9)) / 8
            week = following + i * WEEK
            expected[state, week] = (len(counts.get((state, week), ())) if i < 0 else None, mean)
    got = catalog.weekly_order_forecast(spark, str(data_dir() / "sf0.01")).collect()
    assert {(r.customer_state, r.week_start): (r.orders, r.forecast_orders) for r in got} == expected


@pytest.mark.parametrize("days, rows", [(7 * 9, 16), (7 * 9 - 1, 0)])
def test_forecast_needs_nine_whole_weeks(spark, days, rows):
    orders = spark.range(days).selectExpr("string(id) AS order_id", "'c' AS customer_id", "date_add(date'2024-01-01', int(id)) AS purchase_date")
    customers_ = spark.createDataFrame([("c", "AA")], "customer_id string, customer_state string")
    forecast = operations.weekly_order_forecast(orders, customers_).collect()
    assert [r.forecast_orders for r in forecast] == [7.0] * rows


@pytest.mark.parametrize("by", [[], ["year_month"], ["customer_state"], ["order_status_group"], ["order_status_group", "year"]])
def test_people_with_several_orders_are_the_repeat_customers(spark, sample, by):
    model = read_layers(spark, sample).model
    counted = count_entities(model, "customer_unique_id", "completed_orders", lambda n: n > 1, by=by)
    assert sorted(map(str, counted.collect())) == sorted(
        str(r) for r in evaluate(model, ["repeat_customers"], by=by).withColumnRenamed("repeat_customers", "qualifying_entities").collect()
    )


def test_terms_ignore_case_and_the_way_accents_are_stored(spark):
    # Made-up review messages.
    messages = [("NÃO chegou, não!", 1), ("não 10x́y ́e", 5), ("nao J̌", 2), ("\U0001f600 123", 4), (None, 1), ("", None)]
    rows = customers.complaint_terms(spark.createDataFrame(messages, "review_comment_message string, review_score int")).collect()
    assert {r.term: (r.reviews, r.low_score_reviews) for r in rows} == {
        "não": (2, 1), "chegou": (1, 1), "x́y": (1, 0), "e": (1, 0), "nao": (1, 1), "ǰ": (1, 1)
    }
    assert {r.lift for r in rows if r.term == "chegou"} == {2.0}


def test_scores_of_ties_and_missing_values(spark):
    rows = spark.createDataFrame([(v,) for v in [None, None, 1, 1, 1, 2, 3, 3, 3, 9]], "v int")
    scores = rows.selectExpr("'all' AS score", "v AS value").union(rows.where("v is null").selectExpr("'none'", "v"))
    assert customers.fifth_starts(scores).first().starts == {"all": [1, 2, 3, 9], "none": [None] * 4}


def _ranked_right(scores):
    """Share of pairs of one who came back and one who didn't where the former has the higher score."""
    came = [value for value, again in scores if again]
    stayed = sorted(value for value, again in scores if not again)
    below = [bisect.bisect_left(stayed, v) + bisect.bisect_right(stayed, v) for v in came]
    return sum(below) / 2 / len(came) / len(stayed)


def test_repeat_purchases_are_foreseen(spark):
    source = str(data_dir() / "sf0.1")
    model = read_layers(spark, source).model
    sales = customers._completed_purchases(model).where("purchase_date is not null").select(customers.F.col(customers.PERSON).alias("person"), "order_id", "purchase_date").distinct().collect()
    cut = max(r.purchase_date for r in sales) - datetime.timedelta(180)
    orders, latest = defaultdict(set), {}
    for row in (r for r in sales if r.purchase_date <= cut):
        orders[row.person].add(row.order_id)
        latest[row.person] = max(latest.get(row.person, row.purchase_date), row.purchase_date)
    again = {r.person for r in sales if r.purchase_date > cut}
    rows = catalog.repeat_purchase_chance(spark, source).collect()
    assert {r.customer_unique_id: r.bought_again for r in rows} == {person: person in again for person in latest} and len(rows) == len(latest)
    plain = _ranked_right([((len(orders[p]), latest[p]), p in again) for p in latest])
    assert _ranked_right([(r.repeat_probability, r.bought_again) for r in rows]) > plain - 0.02
    assert 0.7 < sum(r.repeat_probability for r in rows) / sum(r.bought_again for r in rows) < 1.4


def test_nobody_to_foresee(spark, scratch):
    layers = read_layers(spark, str(data_dir() / "sf0.001"))
    empty = {name: layers.tables[name].where("false") for name in Model.TABLES}
    assert customers.repeat_purchase_chance(Model.from_tables(empty), scratch).count() == 0
