"""Named business measures over the three facts.

A measure is a formula over one or more *leaf aggregates*.  A leaf is an
aggregate of one fact view (distinct orders or people, a sum, a row count, a
mean, or a count of people qualifying by their order count), optionally
with

* an **override**: a predicate on one column that *replaces* any caller
  filter or grouping on that column (so grouped by completion group, the
  'Other' row of a completed-only measure shows the completed total), and
* **removed context**: columns, or a whole dimension, whose caller filters
  and grouping the leaf ignores, for shares of a total.

Conventions: counts and sums over no qualifying rows are NULL, a distinct
count counts NULL as a value, sums are exact, means skip NULLs, and a ratio
is NULL on a NULL side or a zero divisor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.aggregates import ratio

# Fact views.  "people" is the sales fact with each row's person attached.
SALES, PEOPLE, REVIEWS, PAYMENTS = "sales", "people", "reviews", "payments"
VIEW_FACT = {SALES: SALES, PEOPLE: SALES, REVIEWS: REVIEWS, PAYMENTS: PAYMENTS}
# Column counted by a view's distinct leaves.
PERSON = "__person"
VIEW_ENTITY = {SALES: "order_id", PEOPLE: PERSON, REVIEWS: "order_id", PAYMENTS: "order_id"}


@dataclass(frozen=True)
class Override:
    """A leaf's own filter on ``column``, replacing the caller's on it, and
    ``also`` those on further columns.  Two are equal only if they share the
    condition itself."""

    column: str
    label: str
    predicate: Callable[[Column], Column]
    also: tuple[Override, ...] = ()

    def __call__(self) -> Column:
        return self.predicate(F.col(self.column))


@dataclass(frozen=True)
class Leaf:
    """One aggregate of a fact view; see the module docstring."""

    kind: str  # distinct | sum | count | mean | repeat
    view: str
    column: str | None = None
    override: Override | None = None
    removed: frozenset[str] = frozenset()
    removed_dimension: str | None = None
    # repeat leaves: count entities with more than this many distinct orders
    threshold: int = 1

    @property
    def conditions(self) -> tuple[Override, ...]:
        """All of the leaf's own filters."""
        return () if self.override is None else (self.override, *self.override.also)

    def without(self, *columns: str, dimension: str | None = None) -> Leaf:
        """The same leaf ignoring the caller's filters and grouping on
        ``columns`` or on every attribute of ``dimension``."""
        return replace(
            self,
            removed=self.removed | frozenset(columns),
            removed_dimension=dimension or self.removed_dimension,
        )


@dataclass(frozen=True)
class Measure:
    """A named formula over leaf aggregates of one fact."""

    name: str
    fact: str
    leaves: tuple[Leaf, ...]
    formula: Callable[..., Column] = field(compare=False, hash=False)
    dtype: str = "double"


COMPLETED = Override(
    "order_status_group", "completed", lambda c: c == F.lit("Completed")
)
DELIVERED = Override("is_late_delivery", "delivered", lambda c: c.isNotNull())
LATE = Override("is_late_delivery", "late", lambda c: c == F.lit(1))
MULTI_PAYMENT = Override("payment_count", "multi_payment", lambda c: c > F.lit(1))


def _distinct(view: str, override: Override | None = None) -> Leaf:
    return Leaf("distinct", view, VIEW_ENTITY[view], override)


# Sales leaves.
ORDERS = _distinct(SALES)
REVENUE = Leaf("sum", SALES, "price")
ITEMS = Leaf("count", SALES)
COMPLETED_ORDERS = _distinct(SALES, COMPLETED)
COMPLETED_REVENUE = Leaf("sum", SALES, "price", COMPLETED)
COMPLETED_ITEMS = Leaf("count", SALES, None, COMPLETED)
COMPLETED_PEOPLE = _distinct(PEOPLE, COMPLETED)
REPEAT_PEOPLE = Leaf("repeat", PEOPLE, "order_id", COMPLETED)
# Review leaves.
REVIEWED_ORDERS = _distinct(REVIEWS)
DELIVERED_REVIEWED = _distinct(REVIEWS, DELIVERED)
LATE_REVIEWED = _distinct(REVIEWS, LATE)
DELIVERY_DAYS = Leaf("mean", REVIEWS, "total_delivery_days")
DAYS_VS_ESTIMATE = Leaf("mean", REVIEWS, "days_vs_estimate")
REVIEW_SCORE = Leaf("mean", REVIEWS, "review_score")
# Payment leaves.
PAID_ORDERS = _distinct(PAYMENTS)
PAYMENT_VALUE = Leaf("sum", PAYMENTS, "total_payment_value")
COMPLETED_PAID = _distinct(PAYMENTS, COMPLETED)
COMPLETED_PAYMENT_VALUE = Leaf("sum", PAYMENTS, "total_payment_value", COMPLETED)
INSTALLMENTS = Leaf("mean", PAYMENTS, "max_installments")
MULTI_PAYMENT_ORDERS = Leaf("count", PAYMENTS, None, MULTI_PAYMENT)


def _late_pct(late: Column, delivered: Column) -> Column:
    return ratio(late, delivered)


def same(value: Column) -> Column:
    """The leaf value itself."""
    return value


def _measure(name, fact, leaves, formula=None, dtype=None) -> Measure:
    if formula is None:
        formula = same
        dtype = dtype or {"distinct": "bigint", "count": "bigint", "repeat": "bigint",
                          "sum": "decimal(38,2)", "mean": "double"}[leaves[0].kind]
    return Measure(name, fact, tuple(leaves), formula, dtype or "double")


# The measure catalogue, by name.
MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        # Sales.
        _measure("total_orders", SALES, [ORDERS]),
        _measure("item_revenue", SALES, [REVENUE]),
        _measure("items_sold", SALES, [ITEMS]),
        _measure("completed_orders", SALES, [COMPLETED_ORDERS]),
        _measure("completed_item_revenue", SALES, [COMPLETED_REVENUE]),
        _measure("completed_items_sold", SALES, [COMPLETED_ITEMS]),
        _measure("average_selling_price", SALES, [REVENUE, ITEMS], ratio),
        _measure(
            "revenue_contribution_pct",
            SALES,
            [COMPLETED_REVENUE, COMPLETED_REVENUE.without(dimension="product")],
            ratio,
        ),
        _measure("average_order_value", SALES, [COMPLETED_REVENUE, COMPLETED_ORDERS], ratio),
        # Customers (people behind order-level customer records).
        _measure("completed_unique_customers", SALES, [COMPLETED_PEOPLE]),
        _measure("repeat_customers", SALES, [REPEAT_PEOPLE]),
        _measure("repeat_customer_rate", SALES, [REPEAT_PEOPLE, COMPLETED_PEOPLE], ratio),
        _measure("revenue_per_customer", SALES, [COMPLETED_REVENUE, COMPLETED_PEOPLE], ratio),
        _measure(
            "customer_contribution_pct",
            SALES,
            [COMPLETED_PEOPLE, COMPLETED_PEOPLE.without("customer_state")],
            ratio,
        ),
        # Delivery and reviews.
        _measure("reviewed_orders", REVIEWS, [REVIEWED_ORDERS]),
        _measure("delivered_reviewed_orders", REVIEWS, [DELIVERED_REVIEWED]),
        _measure("late_delivered_orders", REVIEWS, [LATE_REVIEWED]),
        _measure("late_delivery_pct", REVIEWS, [LATE_REVIEWED, DELIVERED_REVIEWED], _late_pct),
        _measure(
            "on_time_delivery_pct",
            REVIEWS,
            [LATE_REVIEWED, DELIVERED_REVIEWED],
            lambda late, delivered: F.lit(1.0) - F.coalesce(_late_pct(late, delivered), F.lit(0.0)),
        ),
        _measure("average_delivery_days", REVIEWS, [DELIVERY_DAYS]),
        _measure("average_days_vs_estimate", REVIEWS, [DAYS_VS_ESTIMATE]),
        _measure("average_review_score", REVIEWS, [REVIEW_SCORE]),
        _measure(
            "late_delivery_pct_min_100",
            REVIEWS,
            [LATE_REVIEWED, DELIVERED_REVIEWED],
            lambda late, delivered: F.when(delivered >= F.lit(100), _late_pct(late, delivered)),
        ),
        # Payments.
        _measure("paid_orders", PAYMENTS, [PAID_ORDERS]),
        _measure("total_payment_value", PAYMENTS, [PAYMENT_VALUE]),
        _measure("completed_payment_orders", PAYMENTS, [COMPLETED_PAID]),
        _measure("completed_payment_value", PAYMENTS, [COMPLETED_PAYMENT_VALUE]),
        _measure(
            "completed_average_payment", PAYMENTS, [COMPLETED_PAYMENT_VALUE, COMPLETED_PAID], ratio
        ),
        _measure("average_installments", PAYMENTS, [INSTALLMENTS]),
        _measure("multi_payment_orders", PAYMENTS, [MULTI_PAYMENT_ORDERS]),
        _measure(
            "multi_payment_order_pct", PAYMENTS, [MULTI_PAYMENT_ORDERS, COMPLETED_PAID], ratio
        ),
    ]
}

SALES_MEASURES = [n for n, m in MEASURES.items() if m.fact == SALES]
DELIVERY_MEASURES = [n for n, m in MEASURES.items() if m.fact == REVIEWS]
PAYMENT_MEASURES = [n for n, m in MEASURES.items() if m.fact == PAYMENTS]
