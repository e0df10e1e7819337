"""Rankings, mixes and scores of the golden marketplace (tests/golden.py), worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from emporium.plans import analyses, customers, operations, reports
from emporium.plans.layers import Layers
from emporium.plans.quality import QualityChecks, WarehouseTables
from tests.golden import golden_raw
from tests.helpers import as_bag


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(spark, golden_raw(spark))


EXPECTED = {
    analyses.top_sellers_by_revenue: [(1, "s2", 250, 3, 0.625), (2, "s1", 150, 1, 0.375)],
    analyses.seller_customer_state_flows: [
        ("AA", "AA", 2, 150, 2, 0, 0.0), ("CC", "BB", 2, 220, 1, 1, 1.0), ("CC", "AA", 1, 30, 1, 0, 0.0)
    ],
    reports.seller_performance: [("CC", "s2", 3, 250, 3), ("AA", "s1", 1, 150, 2)],
    reports.payment_method_mix: [("boleto", 1, 220), ("credit_card", 1, 35), ("credit_card, voucher", 1, 160)],
    reports.installment_distribution: [(1, 1, 220, 220.0), (2, 1, 35, 35.0), (3, 1, 160, 160.0)],
    reports.multi_method_share: [(5, 1, 0.2)],
    customers.category_cross_sell: [("books", "furniture", 2, 1, 1, 1.5)],
    customers.customer_rfm_scores: [
        ("u1", datetime.date(2017, 1, 2), 2, 350, 1, 4, 4),
        ("u2", datetime.date(2017, 1, 2), 1, 30, 1, 1, 2),
        ("u4", datetime.date(2017, 1, 5), 1, 20, 4, 1, 1),
    ],
}
MONEY = {analyses.top_sellers_by_revenue: 2, analyses.seller_customer_state_flows: 3, reports.seller_performance: 3,
         reports.payment_method_mix: 2, reports.installment_distribution: 2, customers.customer_rfm_scores: 3}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(layers, report):
    at = MONEY.get(report)
    expected = [tuple(Decimal(v) if i == at else v for i, v in enumerate(row)) for row in EXPECTED[report]]
    assert as_bag(report(layers.model).collect()) == as_bag(expected)


def test_checks(layers):
    checks = QualityChecks(WarehouseTables(layers.raw, layers.staging, layers.tables))
    assert as_bag(checks.dq_model_summary().collect()) == as_bag([(5, 6, 5, 3, 2, Decimal(470))])
    assert set(checks.dq_orphan_rows().first()) == {0}


def test_open_orders(layers):
    days = {r.calendar_date: (r.open_orders, r.overdue_orders) for r in operations.open_orders_by_day(layers.staging["orders"]).collect()}
    assert len(days) == 14
    january = [days[datetime.date(2017, 1, d)] for d in range(1, 13)]
    assert january == [(1, 0), (3, 0), (3, 0), (2, 0)] + [(1, 0)] * 5 + [(1, 1), (1, 1), (0, 0)]


def test_incomplete_orders(layers):
    rows = {r.order_id: tuple(r)[1:] for r in operations.incomplete_orders(layers.staging, layers.raw).collect()}
    assert rows == {
        "o5": (1, 0, 1, 0, False, None, Decimal(15)),
        "o6": (1, 1, 0, 0, True, Decimal(22), None),
        "o9": (0, 1, 0, 0, None, Decimal(1000), None),
    }
