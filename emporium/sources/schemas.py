"""Declared schemas of the eight raw source tables.

Every column is nullable: nothing is enforced at load time except the text
length limits below, which mirror the bounded character columns of the
source system.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Source table name -> declared schema, in column order.
RAW_SCHEMAS: dict[str, StructType] = {
    "category_translation": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
    "customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", DateType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "shop_orders": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
}

# Declared maximum lengths, in characters (Unicode code points), of the
# bounded text columns: source table -> {column: limit}.  Columns not listed
# are unbounded.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "customers": {
        "customer_id": 32,
        "customer_unique_id": 32,
        "customer_city": 100,
        "customer_state": 2,
    },
    "shop_orders": {"order_id": 32, "customer_id": 32, "order_status": 20},
    "order_items": {"order_id": 32, "product_id": 32, "seller_id": 32},
    "order_payments": {"order_id": 32, "payment_type": 20},
}

# Name of each source table inside the raw layer.  The orders export is
# called shop_orders at the source and orders in the warehouse.
RAW_TABLE_NAMES: dict[str, str] = {
    "shop_orders": "orders",
    "customers": "customers",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "category_translation": "category_translation",
}

SOURCE_TABLES: tuple[str, ...] = tuple(RAW_TABLE_NAMES)
