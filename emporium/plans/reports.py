"""Report datasets and measure views for dashboards.

Each function takes the model (and optional caller filters, as a dashboard
slicer would apply) and returns one dataset.  All of them are calls of
:func:`emporium.operators.slicing.evaluate`, so every figure follows the
measure conventions: blank rather than zero for empty counts and sums,
shares of totals that ignore the right filters, repeats judged within the
group, and no fact multiplied by another.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.aggregates import ratio
from emporium.operators.measures import DELIVERY_MEASURES, PAYMENT_MEASURES, PAYMENTS, Leaf, Measure, Override, same
from emporium.operators.slicing import Model, evaluate

Filters = Mapping[str, Any] | None

SALES_TOTALS = [
    "total_orders",
    "item_revenue",
    "items_sold",
    "completed_orders",
    "completed_item_revenue",
    "completed_items_sold",
    "average_selling_price",
    "revenue_contribution_pct",
    "completed_unique_customers",
    "repeat_customers",
    "repeat_customer_rate",
    "revenue_per_customer",
    "customer_contribution_pct",
]
HEADLINE_SALES = [
    "completed_item_revenue",
    "completed_orders",
    "completed_items_sold",
    "average_order_value",
]
CUSTOMER_KPIS = [
    "completed_unique_customers",
    "repeat_customers",
    "repeat_customer_rate",
    "revenue_per_customer",
]


# ----------------------------------------------------- measure overviews


def sales_measure_totals(model: Model, filters: Filters = None) -> DataFrame:
    """The thirteen sales and customer measures, ungrouped."""
    return evaluate(model, SALES_TOTALS, filters=filters)


def delivery_measure_totals(model: Model, filters: Filters = None) -> DataFrame:
    """The nine delivery and review measures, ungrouped."""
    return evaluate(model, DELIVERY_MEASURES, filters=filters)


def payment_measure_totals(model: Model, filters: Filters = None) -> DataFrame:
    """The eight payment measures, ungrouped."""
    return evaluate(model, PAYMENT_MEASURES, filters=filters)


def sales_measures_by_status_group(model: Model, filters: Filters = None) -> DataFrame:
    """Sales measures per completion group; completed-only measures keep
    their own filter, so every group shows the completed totals."""
    return evaluate(
        model,
        ["items_sold", "item_revenue", "completed_orders", "completed_item_revenue"],
        by=["order_status_group"],
        filters=filters,
    )


def delivery_measures_by_late_flag(model: Model, filters: Filters = None) -> DataFrame:
    """Delivery counts per late flag; the delivered and late counts keep
    their own flag filter."""
    return evaluate(
        model,
        ["reviewed_orders", "delivered_reviewed_orders", "late_delivered_orders", "late_delivery_pct"],
        by=["is_late_delivery"],
        filters=filters,
    )


def payment_measures_by_payment_count(model: Model, filters: Filters = None) -> DataFrame:
    """Payment measures per number of payment records; the multi-payment
    count keeps its own filter."""
    return evaluate(
        model,
        ["paid_orders", "completed_payment_orders", "multi_payment_orders", "multi_payment_order_pct"],
        by=["payment_count"],
        filters=filters,
    )


def category_revenue_share_filtered(
    model: Model, categories: list[str] | None = None, filters: Filters = None
) -> DataFrame:
    """Completed revenue of the selected categories, each as a share of all
    completed revenue (the denominator ignores the category filter).  By
    default every category except 'Unknown' is selected."""
    selection = (
        (lambda c: c != F.lit("Unknown")) if categories is None else list(categories)
    )
    return evaluate(
        model,
        ["completed_item_revenue", "revenue_contribution_pct"],
        by=["product_category"],
        filters={**(filters or {}), "product_category": selection},
    ).where(F.col("completed_item_revenue").isNotNull())


def customer_share_by_state_city(model: Model, filters: Filters = None) -> DataFrame:
    """People with completed orders per (state, city), as a share of the
    city's people across all states."""
    return evaluate(
        model,
        ["completed_unique_customers", "customer_contribution_pct"],
        by=["customer_state", "customer_city"],
        filters=filters,
    )


def repeat_customers_by_month(model: Model, filters: Filters = None) -> DataFrame:
    """Monthly customers and repeat buyers, repeats judged within the month."""
    return evaluate(model, CUSTOMER_KPIS, by=["year_month"], filters=filters)


def drill_across_by_month(model: Model, filters: Filters = None) -> DataFrame:
    """Sales, payment and review measures side by side per month, each
    aggregated on its own fact."""
    return evaluate(
        model,
        [
            "completed_item_revenue",
            "completed_orders",
            "completed_payment_value",
            "paid_orders",
            "reviewed_orders",
            "average_review_score",
        ],
        by=["year_month"],
        filters=filters,
    )


def category_monthly_revenue(model: Model, filters: Filters = None) -> DataFrame:
    """Completed revenue and orders per English category and purchase month."""
    return evaluate(
        model,
        ["completed_item_revenue", "completed_orders"],
        by=["product_category", "year_month"],
        filters=filters,
    )


# ------------------------------------------------------ report datasets


def executive_kpis(model: Model, filters: Filters = None) -> DataFrame:
    """Headline sales: completed revenue, orders, items, average order value."""
    return evaluate(model, HEADLINE_SALES, filters=filters)


def monthly_sales_trend(model: Model, filters: Filters = None) -> DataFrame:
    """The headline sales figures per purchase month."""
    return evaluate(model, HEADLINE_SALES, by=["year_month"], filters=filters)


def revenue_by_state(model: Model, filters: Filters = None) -> DataFrame:
    """Completed revenue and orders per customer state."""
    return evaluate(
        model, ["completed_item_revenue", "completed_orders"], by=["customer_state"], filters=filters
    )


def category_performance(model: Model, filters: Filters = None) -> DataFrame:
    """Per English category: completed revenue and items, average selling
    price and share of all completed revenue."""
    return evaluate(
        model,
        [
            "completed_item_revenue",
            "completed_items_sold",
            "average_selling_price",
            "revenue_contribution_pct",
        ],
        by=["product_category"],
        filters=filters,
    )


def category_concentration(model: Model, filters: Filters = None) -> DataFrame:
    """Categories ranked by completed revenue with their running share.

    The ranking window runs over the per-category aggregate, whose size is
    bounded by the category lookup, never over fact rows.
    """
    per_category = evaluate(
        model, ["completed_item_revenue"], by=["product_category"], filters=filters
    ).where(F.col("completed_item_revenue").isNotNull())
    ranked = Window.orderBy(
        F.desc("completed_item_revenue"), F.asc_nulls_last("product_category")
    )
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("completed_item_revenue").over(everything)
    return per_category.select(
        "product_category",
        "completed_item_revenue",
        F.row_number().over(ranked).alias("revenue_rank"),
        ratio(F.col("completed_item_revenue"), total).alias("revenue_share"),
        ratio(F.sum("completed_item_revenue").over(running), total).alias("cumulative_share"),
    )


def customer_kpis(model: Model, filters: Filters = None) -> DataFrame:
    """Headline customers: people, repeat buyers, repeat rate, revenue per person."""
    return evaluate(model, CUSTOMER_KPIS, filters=filters)


def customers_by_state(model: Model, filters: Filters = None) -> DataFrame:
    """Customer measures per state with each state's share of all people."""
    return evaluate(
        model, [*CUSTOMER_KPIS, "customer_contribution_pct"], by=["customer_state"], filters=filters
    )


def delivery_kpis(model: Model, filters: Filters = None) -> DataFrame:
    """Headline delivery: on-time share, delivery days, days vs estimate, score."""
    return evaluate(
        model,
        ["on_time_delivery_pct", "average_delivery_days", "average_days_vs_estimate", "average_review_score"],
        filters=filters,
    )


def late_delivery_by_state(model: Model, filters: Filters = None) -> DataFrame:
    """Delivered and late reviewed orders per state; the late share only for
    states with at least 100 delivered orders."""
    return evaluate(
        model,
        ["delivered_reviewed_orders", "late_delivered_orders", "late_delivery_pct_min_100"],
        by=["customer_state"],
        filters=filters,
    )


def late_delivery_by_month(model: Model, filters: Filters = None) -> DataFrame:
    """Delivered and late reviewed orders and the late share per month."""
    return evaluate(
        model,
        ["delivered_reviewed_orders", "late_delivered_orders", "late_delivery_pct"],
        by=["year_month"],
        filters=filters,
    )


def reviews_by_delivery(model: Model, filters: Filters = None) -> DataFrame:
    """Reviewed orders and average score for late, on-time and undelivered orders."""
    return evaluate(
        model, ["reviewed_orders", "average_review_score"], by=["delivery_performance"], filters=filters
    )


def payment_kpis(model: Model, filters: Filters = None) -> DataFrame:
    """Headline payments: completed value and average, instalments, multi-payment."""
    return evaluate(
        model,
        [
            "completed_payment_value",
            "completed_average_payment",
            "average_installments",
            "multi_payment_orders",
            "multi_payment_order_pct",
        ],
        filters=filters,
    )


def payment_method_mix(model: Model, filters: Filters = None) -> DataFrame:
    """Completed orders and value per stored combination of payment methods."""
    return evaluate(
        model,
        ["completed_payment_orders", "completed_payment_value"],
        by=["payment_methods"],
        filters=filters,
    )


def installment_distribution(model: Model, filters: Filters = None) -> DataFrame:
    """Completed orders, value and average payment per maximum instalment count."""
    return evaluate(
        model,
        ["completed_payment_orders", "completed_payment_value", "completed_average_payment"],
        by=["max_installments"],
        filters=filters,
    )


def multi_method_share(model: Model, filters: Filters = None) -> DataFrame:
    """Paid orders that used more than one distinct method, and their share.
    Unlike the multi-payment measure this counts methods, not records."""
    several = Override("payment_methods", "several methods", lambda c: c.contains(", "))
    orders = Measure("multi_method_orders", PAYMENTS, (Leaf("distinct", PAYMENTS, "order_id", several),), same, "bigint")
    counts = evaluate(model, ["paid_orders", orders], filters=filters).fillna(0)
    share = ratio(F.col("multi_method_orders"), F.col("paid_orders"))
    return counts.select("paid_orders", "multi_method_orders", share.alias("multi_method_share"))


def seller_performance(model: Model, filters: Filters = None) -> DataFrame:
    """Completed orders, revenue and items per (seller state, seller)."""
    return evaluate(
        model,
        ["completed_orders", "completed_item_revenue", "completed_items_sold"],
        by=["seller_state", "seller_id"],
        filters=filters,
    )


# Report dataset name -> builder, in publishing order.
REPORTS = {
    "executive_kpis": executive_kpis,
    "monthly_sales_trend": monthly_sales_trend,
    "revenue_by_state": revenue_by_state,
    "category_performance": category_performance,
    "category_concentration": category_concentration,
    "customer_kpis": customer_kpis,
    "customers_by_state": customers_by_state,
    "delivery_kpis": delivery_kpis,
    "late_delivery_by_state": late_delivery_by_state,
    "late_delivery_by_month": late_delivery_by_month,
    "reviews_by_delivery": reviews_by_delivery,
    "payment_kpis": payment_kpis,
    "payment_method_mix": payment_method_mix,
    "installment_distribution": installment_distribution,
    "multi_method_share": multi_method_share,
    "seller_performance": seller_performance,
}
