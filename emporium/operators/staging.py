"""Staging layer: one cleaned table per raw table.

Each function reads raw tables only and keeps every raw row (repeats
included) except where a roll-up is the point (payments to one row per
order).  Only :func:`stg_order_payments` shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import month_name
from emporium.functions.text import clean_city, clean_state

# Label given to products whose category has no English name.
UNKNOWN_CATEGORY = "Unknown"
CATEGORY_LABEL_LENGTH = 100
COMPLETED = "Completed"
OTHER = "Other"


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customer records with city lower-cased and state upper-cased, both
    stripped of surrounding spaces."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        clean_city(F.col("customer_city")).alias("customer_city"),
        clean_state(F.col("customer_state")).alias("customer_state"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Seller records with the same city and state clean-up as customers."""
    return sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        clean_city(F.col("seller_city")).alias("seller_city"),
        clean_state(F.col("seller_state")).alias("seller_state"),
    )


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category label and package volume.

    A product matches every translation row of its exact category name, so a
    category with two English names yields two rows per product.  The label
    is cut to 100 characters and is 'Unknown' when there is no English name.
    Volume is computed in decimals so it cannot overflow.
    """
    lookup = translation.select("product_category_name", "product_category_name_english")
    joined = products.join(lookup, on="product_category_name", how="left")
    english = F.col("product_category_name_english")
    dims = [
        F.col(c).cast("decimal(10,0)")
        for c in ("product_length_cm", "product_height_cm", "product_width_cm")
    ]
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        F.coalesce(
            F.substring(english, 1, CATEGORY_LABEL_LENGTH), F.lit(UNKNOWN_CATEGORY)
        ).alias("product_category"),
        (dims[0] * dims[1] * dims[2]).cast("decimal(20,0)").alias("product_volume_cm3"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Items with gross value = price + freight, each NULL taken as 0."""
    zero = F.lit(0).cast("decimal(10,2)")
    return order_items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        (F.coalesce("price", zero) + F.coalesce("freight_value", zero))
        .cast("decimal(11,2)")
        .alias("gross_item_value"),
    )


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    """Payments rolled up to one row per order (NULL order ids form one row).

    payment_methods lists the distinct payment types in code-point order,
    joined by ', ', or NULL when the order has no typed payment.  The set is
    built with map-side combining, so an order with many records stays cheap.
    """
    methods = F.array_sort(F.collect_set("payment_type"))
    return order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.when(F.size(methods) > 0, F.array_join(methods, ", ")).alias("payment_methods"),
    )


def stg_order_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews passed through unchanged, without de-duplication."""
    return order_reviews.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )


def order_calendar_fields(purchase_ts: F.Column) -> list[F.Column]:
    """Purchase date, year, month number, quarter and full month name."""
    d = F.to_date(purchase_ts)
    return [
        d.alias("purchase_date"),
        F.year(d).alias("purchase_year"),
        F.month(d).alias("purchase_month_number"),
        F.quarter(d).alias("purchase_quarter"),
        month_name(d).alias("purchase_month_name"),
    ]


def order_status_group(status: F.Column) -> F.Column:
    """'Completed' for a status that lower-cases to 'delivered' (padding is
    not removed); every other status, NULL included, is 'Other'."""
    return F.when(F.lower(status) == F.lit("delivered"), F.lit(COMPLETED)).otherwise(
        F.lit(OTHER)
    )


def order_delivery_fields(
    purchased: F.Column, delivered: F.Column, estimated: F.Column
) -> list[F.Column]:
    """Delivery days, days against the estimate, label and late flag, all on
    calendar dates.  All four are NULL for an undelivered order; a delivery
    with no estimate is on time."""
    p, d, e = F.to_date(purchased), F.to_date(delivered), F.to_date(estimated)
    is_late = e.isNotNull() & (d > e)
    undelivered = d.isNull()
    return [
        F.datediff(d, p).cast("decimal(10,2)").alias("total_delivery_days"),
        F.when(~undelivered, F.when(is_late, F.lit("Late")).otherwise(F.lit("On time"))).alias(
            "delivery_performance"
        ),
        F.datediff(d, e).alias("days_vs_estimate"),
        F.when(~undelivered, F.when(is_late, F.lit(1)).otherwise(F.lit(0))).alias(
            "is_late_delivery"
        ),
    ]


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with calendar fields, completion group and delivery performance.
    No row is dropped; this is a single narrow projection."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        *order_calendar_fields(F.col("order_purchase_timestamp")),
        order_status_group(F.col("order_status")).alias("order_status_group"),
        *order_delivery_fields(
            F.col("order_purchase_timestamp"),
            F.col("order_delivered_customer_date"),
            F.col("order_estimated_delivery_date"),
        ),
    )


# Staging table name -> builder over the raw tables (keyed by source name).
STAGING_BUILDERS = {
    "customers": lambda raw: stg_customers(raw["customers"]),
    "sellers": lambda raw: stg_sellers(raw["sellers"]),
    "products": lambda raw: stg_products(raw["products"], raw["category_translation"]),
    "order_items": lambda raw: stg_order_items(raw["order_items"]),
    "order_payments": lambda raw: stg_order_payments(raw["order_payments"]),
    "order_reviews": lambda raw: stg_order_reviews(raw["order_reviews"]),
    "orders": lambda raw: stg_orders(raw["shop_orders"]),
}
