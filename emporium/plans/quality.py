"""The data-quality and reconciliation suite.

Checks are grouped as the warehouse is validated: row-count profiles, key
uniqueness, referential integrity (orphans), reconciliation of rows and
money between layers, re-derivation of staged fields, and profiles of
ranges, statuses, NULL keys and distinct counts.  Each check is a lazy
DataFrame; :func:`run_quality_suite` evaluates all of them and reports,
for each check with an expectation, its deviation and whether it passed.
A failed check never stops the run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.quality import (
    distinct_count,
    distribution,
    duplicate_keys,
    null_key_count,
    orphan_counts,
    reconcile_count,
    reconcile_sum,
    row_counts,
    side_by_side,
    value_range,
    violation_count,
)
from emporium.sources.schemas import RAW_TABLE_NAMES

STAGING_ORDER = (
    "customers",
    "sellers",
    "products",
    "order_items",
    "order_payments",
    "order_reviews",
    "orders",
)
MODEL_ORDER = (
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_date",
    "fact_sales",
    "fact_order_payment",
    "fact_reviews",
)
ORPHAN_CHECKS = (
    ("sales_rows_without_customer", "fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("payment_rows_without_customer", "fact_order_payment", "customer_id", "dim_customer", "customer_id"),
    ("review_rows_without_customer", "fact_reviews", "customer_id", "dim_customer", "customer_id"),
    ("sales_rows_without_product", "fact_sales", "product_id", "dim_product", "product_id"),
    ("sales_rows_without_seller", "fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("sales_rows_without_date", "fact_sales", "purchase_date", "dim_date", "calendar_date"),
    ("payment_rows_without_date", "fact_order_payment", "purchase_date", "dim_date", "calendar_date"),
    ("review_rows_without_date", "fact_reviews", "purchase_date", "dim_date", "calendar_date"),
)


@dataclass
class WarehouseTables:
    """Raw (by source name), staging (by staging name) and model tables."""

    raw: Mapping[str, DataFrame]
    staging: Mapping[str, DataFrame]
    model: Mapping[str, DataFrame]


class QualityChecks:
    """Every check and profile over one set of warehouse tables."""

    def __init__(self, tables: WarehouseTables):
        self.raw = tables.raw
        self.stg = tables.staging
        self.m = tables.model

    # Row-count profiles.
    def dq_raw_counts(self) -> DataFrame:
        names = sorted(t for t in RAW_TABLE_NAMES if t != "category_translation")
        tables = {RAW_TABLE_NAMES[t]: self.raw[t] for t in names}
        return row_counts(dict(sorted(tables.items())), "raw.")

    def dq_staging_counts(self) -> DataFrame:
        return row_counts({t: self.stg[t] for t in STAGING_ORDER}, "staging.")

    def dq_analytics_counts(self) -> DataFrame:
        return row_counts({t: self.m[t] for t in MODEL_ORDER}, "analytics.")

    # Uniqueness of dimension keys and fact grains.
    def dq_dup_customer(self) -> DataFrame:
        return duplicate_keys(self.m["dim_customer"], ["customer_id"])

    def dq_dup_product(self) -> DataFrame:
        return duplicate_keys(self.m["dim_product"], ["product_id"])

    def dq_dup_seller(self) -> DataFrame:
        return duplicate_keys(self.m["dim_seller"], ["seller_id"])

    def dq_dup_date(self) -> DataFrame:
        return duplicate_keys(self.m["dim_date"], ["calendar_date"])

    def dq_sales_grain(self) -> DataFrame:
        return duplicate_keys(self.m["fact_sales"], ["order_id", "order_item_id"])

    def dq_payment_grain(self) -> DataFrame:
        return duplicate_keys(self.m["fact_order_payment"], ["order_id"])

    def dq_review_grain(self) -> DataFrame:
        return duplicate_keys(self.m["fact_reviews"], ["order_id", "review_id"])

    # Referential integrity.
    def dq_orphan_rows(self) -> DataFrame:
        return orphan_counts(self.m, ORPHAN_CHECKS)

    # Reconciliation between layers.
    def dq_items_raw_vs_staging(self) -> DataFrame:
        return reconcile_count(
            self.raw["order_items"], "raw_order_items", self.stg["order_items"], "staging_order_items"
        )

    def dq_items_staging_vs_fact(self) -> DataFrame:
        return reconcile_count(
            self.stg["order_items"], "staging_order_items", self.m["fact_sales"], "fact_sales_rows"
        )

    def dq_payments_raw_vs_staging(self) -> DataFrame:
        return reconcile_sum(
            self.raw["order_payments"], "payment_value", "raw_payment_value",
            self.stg["order_payments"], "total_payment_value", "staging_payment_value",
        )

    def dq_payments_staging_vs_fact(self) -> DataFrame:
        return reconcile_sum(
            self.stg["order_payments"], "total_payment_value", "staging_payment_value",
            self.m["fact_order_payment"], "total_payment_value", "fact_payment_value",
        )

    def dq_revenue_staging_vs_fact(self) -> DataFrame:
        return reconcile_sum(
            self.stg["order_items"], "price", "staging_item_revenue",
            self.m["fact_sales"], "price", "fact_item_revenue",
        )

    # Staged fields re-derived.
    def dq_gross_value(self) -> DataFrame:
        zero = F.lit(0).cast("decimal(10,2)")
        gross = F.col("gross_item_value")
        rule = gross.isNotNull() & (
            gross != F.coalesce("price", zero) + F.coalesce("freight_value", zero)
        )
        return violation_count(self.stg["order_items"], rule, "inconsistent_gross_item_rows")

    def dq_late_flag(self) -> DataFrame:
        dve, late = F.col("days_vs_estimate"), F.col("is_late_delivery")
        rule = ((dve > 0) & late.isNotNull() & (late != 1)) | (
            (dve <= 0) & late.isNotNull() & (late != 0)
        )
        return violation_count(self.stg["orders"], rule, "inconsistent_late_delivery_rows")

    def dq_delivery_label(self) -> DataFrame:
        late, label = F.col("is_late_delivery"), F.col("delivery_performance")
        rule = ((late == 1) & label.isNotNull() & (label != "Late")) | (
            (late == 0) & label.isNotNull() & (label != "On time")
        )
        return violation_count(self.stg["orders"], rule, "inconsistent_delivery_classification")

    # Profiles.
    def dq_purchase_range(self) -> DataFrame:
        return value_range(
            self.stg["orders"], "purchase_date", "first_purchase_date", "last_purchase_date"
        )

    def dq_calendar_range(self) -> DataFrame:
        return value_range(
            self.m["dim_date"], "calendar_date", "first_calendar_date", "last_calendar_date"
        )

    def dq_status_distribution(self) -> DataFrame:
        return distribution(
            self.stg["orders"], ["order_status", "order_status_group"], "order_count"
        ).orderBy(F.asc_nulls_last("order_status_group"), F.asc_nulls_last("order_status"))

    def dq_null_keys(self) -> DataFrame:
        return side_by_side(
            null_key_count(
                self.m["fact_sales"],
                ["order_id", "order_item_id", "customer_id", "product_id", "seller_id"],
                "fact_sales_missing_keys",
            ),
            null_key_count(
                self.m["fact_order_payment"], ["order_id", "customer_id"], "payment_fact_missing_keys"
            ),
            null_key_count(
                self.m["fact_reviews"], ["order_id", "customer_id"], "review_fact_missing_keys"
            ),
        )

    def dq_completed_orders(self) -> DataFrame:
        return distinct_count(
            self.m["fact_sales"], "order_id", "completed_orders",
            F.col("order_status_group") == "Completed",
        )

    def dq_completed_payment_orders(self) -> DataFrame:
        return distinct_count(
            self.m["fact_order_payment"], "order_id", "completed_payment_orders",
            F.col("order_status_group") == "Completed",
        )

    def dq_customer_identity(self) -> DataFrame:
        dim = self.m["dim_customer"]
        return side_by_side(
            distinct_count(dim, "customer_id", "customer_records"),
            distinct_count(dim, "customer_unique_id", "unique_customers"),
        )

    def dq_model_summary(self) -> DataFrame:
        ids = {"orders": "order_id", "customer_records": "customer_id", "products": "product_id", "sellers": "seller_id"}
        return self.m["fact_sales"].agg(
            *[F.count_distinct(column).alias(name) for name, column in ids.items()],
            F.count(F.lit(1)).alias("item_rows"),
            F.round(F.sum("price").cast("decimal(38,2)"), 2).cast("decimal(38,2)").alias("item_revenue"),
        ).select("orders", "item_rows", "customer_records", "products", "sellers", "item_revenue")

    # ------------------------------------------------------------ suite

    PROFILES = (
        "dq_raw_counts",
        "dq_staging_counts",
        "dq_analytics_counts",
        "dq_purchase_range",
        "dq_calendar_range",
        "dq_status_distribution",
        "dq_completed_orders",
        "dq_completed_payment_orders",
        "dq_customer_identity",
        "dq_model_summary",
    )
    # Those of a few rows that come from plain counts and ranges.
    TOTALS = ("dq_raw_counts", "dq_staging_counts", "dq_analytics_counts", "dq_purchase_range", "dq_calendar_range")

    def deviations(self) -> DataFrame:
        """``check, deviation, passed`` for the 26 checks with an expectation."""
        dev = "decimal(38,2)"
        parts: list[DataFrame] = []

        def rows_of(name: str) -> DataFrame:
            return getattr(self, name)().agg(F.count(F.lit(1)).cast(dev).alias("deviation")).select(
                F.lit(name).alias("check"), "deviation"
            )

        for name in (
            "dq_dup_customer", "dq_dup_product", "dq_dup_seller", "dq_dup_date",
            "dq_sales_grain", "dq_payment_grain", "dq_review_grain",
        ):
            parts.append(rows_of(name))
        orphans = self.dq_orphan_rows()
        stack = ", ".join(f"'{a}', cast(`{a}` as {dev})" for a, *_ in ORPHAN_CHECKS)
        parts.append(orphans.selectExpr(f"stack({len(ORPHAN_CHECKS)}, {stack}) as (check, deviation)"))
        for name, col in (
            ("dq_gross_value", "inconsistent_gross_item_rows"),
            ("dq_late_flag", "inconsistent_late_delivery_rows"),
            ("dq_delivery_label", "inconsistent_delivery_classification"),
        ):
            parts.append(getattr(self, name)().select(F.lit(name).alias("check"), F.col(col).cast(dev).alias("deviation")))
        nulls = self.dq_null_keys()
        cols = ["fact_sales_missing_keys", "payment_fact_missing_keys", "review_fact_missing_keys"]
        stack = ", ".join(f"'{c}', cast(`{c}` as {dev})" for c in cols)
        parts.append(nulls.selectExpr(f"stack(3, {stack}) as (check, deviation)"))
        for name in (
            "dq_items_raw_vs_staging", "dq_items_staging_vs_fact", "dq_payments_raw_vs_staging",
            "dq_payments_staging_vs_fact", "dq_revenue_staging_vs_fact",
        ):
            parts.append(getattr(self, name)().select(
                F.lit(name).alias("check"), F.abs(F.col("difference")).cast(dev).alias("deviation")
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(
            "check", "deviation", F.coalesce(F.col("deviation") == 0, F.lit(False)).alias("passed")
        )

    def profiles(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name)() for name in self.PROFILES}
