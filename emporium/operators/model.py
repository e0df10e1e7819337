"""Dimensional model: four dimensions and three facts, each at its own grain.

Facts read staging tables only, never a dimension.  All three facts join on
``order_id``: the staged orders, items and the latest-review roll-up are all
hash-partitioned on it once, so the joins reuse that partitioning instead of
shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import CALENDAR_ATTRIBUTES, calendar_attribute
from emporium.operators.joins import lookup_join


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """Distinct customer records over all five columns.  Conflicting records
    of one customer_id both stay (the duplicate-key check reports them)."""
    return stg_customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ).distinct()


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Distinct products once the two source category names are dropped."""
    return stg_products.select(
        "product_id",
        "product_category",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_volume_cm3",
    ).distinct()


def dim_seller(stg_sellers: DataFrame) -> DataFrame:
    """Distinct seller records over all four columns."""
    return stg_sellers.select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    ).distinct()


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase date, inclusive.

    One global min/max aggregate (map-side partial, one row shuffled) feeds a
    generator; the calendar is bounded by the purchase span, not by the data
    volume, and nothing is collected to the driver.  No purchase dates give
    no rows.
    """
    bounds = stg_orders.agg(
        F.min("purchase_date").alias("first_day"), F.max("purchase_date").alias("last_day")
    )
    days = bounds.where(F.col("first_day").isNotNull()).select(
        F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias(
            "calendar_date"
        )
    )
    d = F.col("calendar_date")
    return days.select(
        d, *[calendar_attribute(name, d).alias(name) for name in CALENDAR_ATTRIBUTES]
    )


def latest_review_per_order(stg_reviews: DataFrame) -> DataFrame:
    """Score of each order's most recently answered review.

    Unanswered reviews rank after answered ones; ties fall to the largest
    review_id, then the largest score.  Written as a max over a struct, this
    combines map-side, so an order with many reviews (or many NULL-order
    reviews) never lands whole in one task.
    """
    ts = F.col("review_answer_timestamp")
    best = F.max(
        F.struct(
            ts.isNotNull().alias("answered"),
            ts.alias("answered_at"),
            F.col("review_id").alias("review_id"),
            F.col("review_score").alias("review_score"),
        )
    )
    return stg_reviews.groupBy("order_id").agg(best.alias("best")).select(
        "order_id", F.col("best.review_score").alias("review_score")
    )


def fact_sales(
    stg_items: DataFrame, stg_orders: DataFrame, stg_reviews: DataFrame
) -> DataFrame:
    """Item-grain sales: each staged item with its order's fields and the
    order's latest review score.  Items without an order drop out; an order
    repeated in raw data repeats its items; unreviewed items keep a NULL
    score."""
    orders = stg_orders.select(
        "order_id",
        "customer_id",
        "purchase_date",
        "order_status",
        "order_status_group",
        "total_delivery_days",
        "days_vs_estimate",
        "delivery_performance",
        "is_late_delivery",
    )
    items = stg_items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "gross_item_value",
    )
    latest = latest_review_per_order(stg_reviews).where(F.col("order_id").isNotNull())
    return (
        items.join(orders, on="order_id", how="inner")
        .join(latest, on="order_id", how="left")
        .select(
            "order_id",
            "order_item_id",
            "customer_id",
            "product_id",
            "seller_id",
            "purchase_date",
            "order_status",
            "order_status_group",
            "price",
            "freight_value",
            "gross_item_value",
            "total_delivery_days",
            "days_vs_estimate",
            "delivery_performance",
            "is_late_delivery",
            "review_score",
        )
    )


def fact_order_payment(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Order-grain payments: each paid order with its payment roll-up."""
    orders = stg_orders.select(
        "order_id", "customer_id", "purchase_date", "order_status", "order_status_group"
    )
    return orders.join(stg_payments, on="order_id", how="inner").select(
        "order_id",
        "customer_id",
        "purchase_date",
        "order_status",
        "order_status_group",
        "payment_count",
        "total_payment_value",
        "max_installments",
        "payment_methods",
    )


def fact_reviews(stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Review-grain fact: every review of a known order with the order's
    delivery fields; all reviews of an order stay."""
    orders = stg_orders.select(
        "order_id",
        "customer_id",
        "purchase_date",
        "order_status",
        "order_status_group",
        "total_delivery_days",
        "days_vs_estimate",
        "delivery_performance",
        "is_late_delivery",
    )
    return stg_reviews.join(orders, on="order_id", how="inner").select(
        "review_id",
        "order_id",
        "customer_id",
        "purchase_date",
        "order_status",
        "order_status_group",
        "total_delivery_days",
        "days_vs_estimate",
        "delivery_performance",
        "is_late_delivery",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )


def sales_customer_identity(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Each sales row with the person (customer_unique_id) of every customer
    record sharing its customer_id; NULL when there is none.  Rows with a
    NULL customer_id skip the join instead of crowding one task."""
    lookup = dim_cust.select("customer_id", "customer_unique_id")
    return lookup_join(
        fact.select("order_id", "order_item_id", "customer_id"), lookup, "customer_id", distinct=False
    )


# Model table name -> builder over the staging tables (keyed by staging name).
MODEL_BUILDERS = {
    "dim_customer": lambda s: dim_customer(s["customers"]),
    "dim_product": lambda s: dim_product(s["products"]),
    "dim_seller": lambda s: dim_seller(s["sellers"]),
    "dim_date": lambda s: dim_date(s["orders"]),
    "fact_sales": lambda s: fact_sales(s["order_items"], s["orders"], s["order_reviews"]),
    "fact_order_payment": lambda s: fact_order_payment(s["orders"], s["order_payments"]),
    "fact_reviews": lambda s: fact_reviews(s["orders"], s["order_reviews"]),
}
