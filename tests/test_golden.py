"""Hand-checked values on the golden marketplace (tests/golden.py)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.operators.measures import MEASURES
from emporium.operators.slicing import evaluate, share
from emporium.plans import reports
from emporium.plans.layers import Layers
from emporium.plans.quality import QualityChecks, WarehouseTables
from tests.golden import golden_raw


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(spark, golden_raw(spark))


@pytest.fixture(scope="module")
def model(layers):
    return layers.model


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_table_sizes(layers):
    sizes = {n: df.count() for n, df in layers.tables.items()}
    assert sizes["fact_sales"] == 6
    assert sizes["fact_order_payment"] == 5
    assert sizes["fact_reviews"] == 5
    assert sizes["dim_date"] == 7


def test_delivery_fields_use_calendar_dates(layers):
    rows = {
        r.order_id: (r.total_delivery_days, r.days_vs_estimate, r.is_late_delivery, r.delivery_performance)
        for r in layers.staging["orders"].collect()
    }
    assert rows["o1"][:3] == (6, 0, 0) and rows["o1"][3] == "On time"
    assert rows["o2"][:3] == (10, 2, 1) and rows["o2"][3] == "Late"
    assert rows["o3"][:3] == (2, None, 0) and rows["o3"][3] == "On time"
    for o in ("o4", "o5", "o6"):
        assert rows[o] == (None, None, None, None)


def test_cleaning_and_rollups(layers):
    customers = {r.customer_id: (r.customer_city, r.customer_state) for r in layers.staging["customers"].collect()}
    assert customers["c1"] == ("northport", "AA")
    sellers = {r.seller_id: (r.seller_city, r.seller_state) for r in layers.staging["sellers"].collect()}
    assert sellers["s1"] == ("westfield", "AA")
    volumes = {r.product_id: r.product_volume_cm3 for r in layers.staging["products"].collect()}
    assert volumes == {"p1": 6000, "p2": None, "p3": 1}
    categories = {r.product_id: r.product_category for r in layers.staging["products"].collect()}
    assert categories == {"p1": "furniture", "p2": "books", "p3": "Unknown"}
    methods = {r.order_id: r.payment_methods for r in layers.staging["order_payments"].collect()}
    assert methods["o1"] == "credit_card, voucher" and methods["o4"] == "voucher"
    gross = {(r.order_id, r.order_item_id): r.gross_item_value for r in layers.staging["order_items"].collect()}
    assert float(gross[("o1", 2)]) == 50.0


def test_latest_review_scores(layers):
    from emporium.operators.model import latest_review_per_order

    latest = {r.order_id: r.review_score for r in latest_review_per_order(layers.staging["order_reviews"]).collect()}
    assert latest == {"o1": 5, "o2": 1, "o3": 4, "o4": 1}


def test_reconciliation_checks(layers):
    checks = QualityChecks(WarehouseTables(layers.raw, layers.staging, layers.tables))
    assert _one(checks.dq_items_staging_vs_fact())["difference"] == -1
    assert float(_one(checks.dq_revenue_staging_vs_fact())["difference"]) == -999.0
    assert _one(checks.dq_items_raw_vs_staging())["difference"] == 0
    assert float(_one(checks.dq_payments_raw_vs_staging())["difference"]) == 0
    assert float(_one(checks.dq_payments_staging_vs_fact())["difference"]) == 0


UNGROUPED = {
    "total_orders": 5, "item_revenue": 470, "items_sold": 6, "completed_orders": 4,
    "completed_item_revenue": 400, "completed_items_sold": 5, "average_selling_price": 78.333333,
    "revenue_contribution_pct": 1, "completed_unique_customers": 3, "repeat_customers": 1,
    "repeat_customer_rate": 0.333333, "revenue_per_customer": 133.333333,
    "customer_contribution_pct": 1, "reviewed_orders": 4, "delivered_reviewed_orders": 3,
    "late_delivered_orders": 1, "late_delivery_pct": 0.333333, "on_time_delivery_pct": 0.666667,
    "average_delivery_days": 6, "average_days_vs_estimate": 0.666667, "average_review_score": 2.6,
    "late_delivery_pct_min_100": None, "paid_orders": 5, "total_payment_value": 507,
    "completed_payment_orders": 3, "completed_payment_value": 415,
    "completed_average_payment": 138.333333, "average_installments": 3,
    "multi_payment_orders": 2, "multi_payment_order_pct": 0.666667,
}


def test_catalogue_has_every_measure():
    assert set(UNGROUPED) <= set(MEASURES)


@pytest.mark.parametrize("name", sorted(UNGROUPED))
def test_ungrouped_measure(model, name):
    value = _one(evaluate(model, [name]))[name]
    expected = UNGROUPED[name]
    if expected is None:
        assert value is None
    else:
        assert float(value) == pytest.approx(expected, abs=1e-6)


def test_completed_measure_ignores_status_grouping(model):
    rows = {r.order_status_group: float(r.completed_item_revenue) for r in
            evaluate(model, ["completed_item_revenue"], by=["order_status_group"]).collect()}
    assert rows == {"Completed": 400.0, "Other": 400.0}


def test_revenue_share_by_category(model):
    rows = {r.product_category: r.revenue_contribution_pct for r in
            evaluate(model, ["revenue_contribution_pct"], by=["product_category"]).collect()}
    assert rows == pytest.approx({"furniture": 0.75, "books": 0.175, "Unknown": 0.075})


def test_revenue_share_ignores_category_filter(model):
    row = _one(evaluate(model, ["revenue_contribution_pct"], filters={"product_category": "books"}))
    assert row["revenue_contribution_pct"] == pytest.approx(0.175)


def test_customer_share_by_state_and_blank_groups(model):
    rows = {r.customer_state: r.customer_contribution_pct for r in
            evaluate(model, ["customer_contribution_pct"], by=["customer_state"]).collect()}
    assert rows == pytest.approx({"AA": 2 / 3, "BB": 2 / 3})


def test_repeats_are_judged_within_the_group(model):
    by_state = {r.customer_state: (r.completed_unique_customers, r.repeat_customers) for r in
                evaluate(model, ["completed_unique_customers", "repeat_customers"], by=["customer_state"]).collect()}
    assert by_state == {"AA": (2, None), "BB": (2, None)}
    by_month = evaluate(model, ["repeat_customers"], by=["year_month"], keep_empty=True).collect()
    assert all(r.repeat_customers is None for r in by_month)


def test_late_share_and_on_time_by_state(model):
    rows = {r.customer_state: (r.late_delivery_pct, r.on_time_delivery_pct) for r in
            evaluate(model, ["late_delivery_pct", "on_time_delivery_pct"], by=["customer_state"]).collect()}
    assert rows == {"AA": (None, 1.0), "BB": (1.0, 0.0), "CC": (None, 1.0)}


def test_share_operator_matches_catalogue_measure(model):
    custom = share("completed_item_revenue", dimension="product", name="share")
    a = evaluate(model, [custom], by=["product_category"]).orderBy("product_category").collect()
    b = evaluate(model, ["revenue_contribution_pct"], by=["product_category"]).orderBy("product_category").collect()
    assert [r.share for r in a] == [r.revenue_contribution_pct for r in b]


def test_products_have_no_path_to_payments(model):
    with pytest.raises(ValueError):
        evaluate(model, ["paid_orders"], by=["product_category"]).collect()


def test_category_concentration_laws(model):
    rows = reports.category_concentration(model).orderBy("revenue_rank").collect()
    assert [r.revenue_rank for r in rows] == [1, 2, 3]
    assert sum(r.revenue_share for r in rows) == pytest.approx(1.0)
    assert rows[-1].cumulative_share == pytest.approx(1.0)


def test_drill_across_keeps_each_grain(model):
    rows = {r.year_month: r for r in reports.drill_across_by_month(model).collect()}
    assert float(rows["2017-01"].completed_item_revenue) == 250.0
    assert float(rows["2016-12"].completed_item_revenue) == 150.0
    assert float(rows["2017-01"].completed_payment_value) == 255.0
    assert rows["2016-12"].reviewed_orders == 1
    assert rows["2016-12"].average_review_score == pytest.approx(3.5)


def test_filters_on_values_callables_and_nulls(model):
    a = _one(evaluate(model, ["items_sold"], filters={"order_status": ["delivered", "DELIVERED"]}))
    b = _one(evaluate(model, ["items_sold"], filters={"order_status": lambda c: F.lower(c) == "delivered"}))
    assert a["items_sold"] == b["items_sold"] == 5
    assert _one(evaluate(model, ["items_sold"], filters={"order_status": None}))["items_sold"] is None


def test_restrict_replaces_the_callers_filter_on_its_column(model):
    from emporium.operators.slicing import restrict

    boleto = restrict("paid_orders", "payment_methods", lambda c: c == "boleto", "boleto")
    rows = {r.payment_methods: r.paid_orders_restricted for r in
            evaluate(model, [boleto], by=["payment_methods"]).collect()}
    assert set(rows.values()) == {1}
    assert len(rows) == 4


def test_count_qualifying_counts_people_by_order_count(model):
    from emporium.operators.measures import COMPLETED
    from emporium.operators.slicing import count_qualifying

    any_buyer = count_qualifying(override=COMPLETED, min_orders=1, name="buyers")
    two_orders = count_qualifying(override=COMPLETED, min_orders=2, name="repeaters")
    row = _one(evaluate(model, [any_buyer, two_orders, "completed_unique_customers", "repeat_customers"]))
    assert row["buyers"] == row["completed_unique_customers"] == 3
    assert row["repeaters"] == row["repeat_customers"] == 1
