"""Runnable jobs, one per query, each taking ``(spark, source)``.

``source`` is the folder holding the raw exports (``{table}.parquet``).
Read-only queries build their plan over the raw files lazily, so Catalyst
prunes every column and join they do not use.  Jobs that write tables keep
them under the cluster's shared folder (``spark.checkpoint.dir``), in a folder
of their own for each source, and replace them on a rerun.  Streams start
afresh in a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import model as model_ops
from emporium.operators.sequences import step_losses, steps_reached
from emporium.operators.slicing import count_entities, evaluate
from emporium.plans import analyses, audience, customers, operations, profile, reports, sellers
from emporium.plans import warehouse as wh
from emporium.plans.layers import read_layers
from emporium.plans.quality import QualityChecks, WarehouseTables
from emporium.sources.raw import read_source, read_sources, schema_violations
from emporium.sources.schemas import RAW_TABLE_NAMES, TEXT_LIMITS
from emporium.sources.storage import Warehouse, job_folder, new_run_folder
from emporium.streaming.daily_reviews import run_daily_review_scores
from emporium.streaming.daily_sales import run_daily_completed_sales
from emporium.streaming.late_orders import run_late_order_alerts
from emporium.streaming.sessions import EVENTS, run_user_visits


def _checks(spark: SparkSession, source: str) -> QualityChecks:
    layers = read_layers(spark, source)
    return QualityChecks(WarehouseTables(layers.raw, layers.staging, layers.tables))


def _model(spark: SparkSession, source: str):
    return read_layers(spark, source).model


def _loaded_warehouse(spark: SparkSession, source: str, job: str) -> Warehouse:
    """The job's warehouse, whose raw layer is the source itself."""
    raw = {RAW_TABLE_NAMES[t]: df for t, df in read_sources(spark, source).items()}
    return Warehouse(spark, job_folder(spark, job, source), raw_tables=raw)


# ---------------------------------------------------------- warehouse jobs


def load_raw_layer(spark: SparkSession, source: str) -> DataFrame:
    return wh.load_raw_layer(spark, source, Warehouse(spark, job_folder(spark, "load-raw-layer", source)))


def build_staging_layer(spark: SparkSession, source: str) -> DataFrame:
    return wh.build_staging_layer(_loaded_warehouse(spark, source, "build-staging-layer"))


def build_dimensional_model(spark: SparkSession, source: str) -> DataFrame:
    warehouse = _loaded_warehouse(spark, source, "build-dimensional-model")
    wh.build_staging_layer(warehouse)
    return wh.build_dimensional_model(warehouse)


def refresh_warehouse(spark: SparkSession, source: str) -> DataFrame:
    return wh.refresh_warehouse(_loaded_warehouse(spark, source, "refresh-warehouse"))


def run_quality_suite(spark: SparkSession, source: str) -> DataFrame:
    warehouse = _loaded_warehouse(spark, source, "run-quality-suite")
    wh.refresh_warehouse(warehouse)
    return wh.run_quality_suite(warehouse).summary


def publish_report_datasets(spark: SparkSession, source: str) -> DataFrame:
    warehouse = _loaded_warehouse(spark, source, "publish-report-datasets")
    wh.refresh_warehouse(warehouse)
    return wh.publish_report_datasets(warehouse)


def raw_schema_violations(spark: SparkSession, source: str) -> DataFrame:
    return schema_violations(read_sources(spark, source, tables=list(TEXT_LIMITS)))


def profile_raw_columns(spark: SparkSession, source: str) -> DataFrame:
    return profile.profile_columns(read_sources(spark, source))


def purchase_path(spark: SparkSession, source: str) -> DataFrame:
    """When each user signed up, then viewed, clicked and bought, as far as they got."""
    events = spark.read.schema(EVENTS).parquet(f"{source}/events.parquet")
    return steps_reached(events, ("signup", "view", "click", "purchase"))


def purchase_path_losses(spark: SparkSession, source: str) -> DataFrame:
    """How many users reach each step from signing up to buying."""
    return step_losses(purchase_path(spark, source))


def _raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    return read_source(spark, source, table)


def raw_category_translation(spark: SparkSession, source: str) -> DataFrame:
    """The category_translation export under its declared schema."""
    return _raw(spark, source, "category_translation")


def raw_customers(spark: SparkSession, source: str) -> DataFrame:
    """The customers export under its declared schema."""
    return _raw(spark, source, "customers")


def raw_order_items(spark: SparkSession, source: str) -> DataFrame:
    """The order_items export under its declared schema."""
    return _raw(spark, source, "order_items")


def raw_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """The order_payments export under its declared schema."""
    return _raw(spark, source, "order_payments")


def raw_order_reviews(spark: SparkSession, source: str) -> DataFrame:
    """The order_reviews export under its declared schema."""
    return _raw(spark, source, "order_reviews")


def raw_orders(spark: SparkSession, source: str) -> DataFrame:
    """The shop_orders export under its declared schema."""
    return _raw(spark, source, "shop_orders")


def raw_products(spark: SparkSession, source: str) -> DataFrame:
    """The products export under its declared schema."""
    return _raw(spark, source, "products")


def raw_sellers(spark: SparkSession, source: str) -> DataFrame:
    """The sellers export under its declared schema."""
    return _raw(spark, source, "sellers")


# ---------------------------------------------------------------- streams


def stream_daily_completed_sales(spark: SparkSession, source: str) -> DataFrame:
    return run_daily_completed_sales(spark, source, new_run_folder(spark, "daily-sales"))


def stream_daily_review_scores(spark: SparkSession, source: str) -> DataFrame:
    return run_daily_review_scores(spark, source, new_run_folder(spark, "daily-reviews"))


def stream_late_order_alerts(spark: SparkSession, source: str) -> DataFrame:
    return run_late_order_alerts(spark, source, new_run_folder(spark, "late-order-alerts"))


def stream_user_visits(spark: SparkSession, source: str) -> DataFrame:
    """Visits of each user: events less than half an hour apart, with late events counted apart."""
    return run_user_visits(spark, source, new_run_folder(spark, "user-visits"))


# ----------------------------------------------------------------- staging


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).staging["customers"]


def stg_sellers(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).staging["sellers"]


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).staging["products"]


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).staging["order_items"]


def stg_order_payments(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).staging["order_payments"]


def stg_order_reviews(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).staging["order_reviews"]


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).staging["orders"]


# ------------------------------------------------------------------- model


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).tables["dim_customer"]


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).tables["dim_product"]


def dim_seller(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).tables["dim_seller"]


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).tables["dim_date"]


def latest_review_per_order(spark: SparkSession, source: str) -> DataFrame:
    return model_ops.latest_review_per_order(read_layers(spark, source).staging["order_reviews"])


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).tables["fact_sales"]


def fact_order_payment(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).tables["fact_order_payment"]


def fact_reviews(spark: SparkSession, source: str) -> DataFrame:
    return read_layers(spark, source).tables["fact_reviews"]


def sales_customer_identity(spark: SparkSession, source: str) -> DataFrame:
    tables = read_layers(spark, source).tables
    return model_ops.sales_customer_identity(tables["fact_sales"], tables["dim_customer"])


# ------------------------------------------------------------ data quality


def dq_raw_counts(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_raw_counts()


def dq_staging_counts(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_staging_counts()


def dq_analytics_counts(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_analytics_counts()


def dq_dup_customer(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_dup_customer()


def dq_dup_product(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_dup_product()


def dq_dup_seller(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_dup_seller()


def dq_dup_date(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_dup_date()


def dq_sales_grain(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_sales_grain()


def dq_payment_grain(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_payment_grain()


def dq_review_grain(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_review_grain()


def dq_orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_orphan_rows()


def dq_items_raw_vs_staging(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_items_raw_vs_staging()


def dq_items_staging_vs_fact(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_items_staging_vs_fact()


def dq_payments_raw_vs_staging(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_payments_raw_vs_staging()


def dq_payments_staging_vs_fact(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_payments_staging_vs_fact()


def dq_revenue_staging_vs_fact(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_revenue_staging_vs_fact()


def dq_gross_value(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_gross_value()


def dq_late_flag(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_late_flag()


def dq_delivery_label(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_delivery_label()


def dq_purchase_range(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_purchase_range()


def dq_calendar_range(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_calendar_range()


def dq_status_distribution(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_status_distribution()


def dq_null_keys(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_null_keys()


def dq_completed_orders(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_completed_orders()


def dq_completed_payment_orders(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_completed_payment_orders()


def dq_customer_identity(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_customer_identity()


def dq_model_summary(spark: SparkSession, source: str) -> DataFrame:
    return _checks(spark, source).dq_model_summary()


# ---------------------------------------------------------------- measures


def sales_measure_totals(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_measure_totals(_model(spark, source))


def delivery_measure_totals(spark: SparkSession, source: str) -> DataFrame:
    return reports.delivery_measure_totals(_model(spark, source))


def payment_measure_totals(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_measure_totals(_model(spark, source))


def sales_measures_by_status_group(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_measures_by_status_group(_model(spark, source))


def delivery_measures_by_late_flag(spark: SparkSession, source: str) -> DataFrame:
    return reports.delivery_measures_by_late_flag(_model(spark, source))


def payment_measures_by_payment_count(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_measures_by_payment_count(_model(spark, source))


def category_revenue_share_filtered(spark: SparkSession, source: str) -> DataFrame:
    return reports.category_revenue_share_filtered(_model(spark, source))


def customer_share_by_state_city(spark: SparkSession, source: str) -> DataFrame:
    return reports.customer_share_by_state_city(_model(spark, source))


def repeat_customers_by_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.repeat_customers_by_month(_model(spark, source))


def drill_across_by_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.drill_across_by_month(_model(spark, source))


def category_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.category_monthly_revenue(_model(spark, source))


def slice_measures(spark: SparkSession, source: str, years: Sequence[int] | None = None) -> DataFrame:
    """A dashboard-style slice: measures of all three facts by customer
    state and quarter, of all purchase years or the given ones."""
    return evaluate(
        _model(spark, source),
        [
            "completed_item_revenue",
            "completed_orders",
            "revenue_contribution_pct",
            "repeat_customers",
            "customer_contribution_pct",
            "late_delivery_pct",
            "average_review_score",
            "completed_payment_value",
            "multi_payment_order_pct",
        ],
        by=["customer_state", "quarter_name"],
        filters=None if years is None else {"year": list(years)},
    )


# ----------------------------------------------------------------- reports


def executive_kpis(spark: SparkSession, source: str) -> DataFrame:
    return reports.executive_kpis(_model(spark, source))


def monthly_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_sales_trend(_model(spark, source))


def revenue_by_state(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_state(_model(spark, source))


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    return reports.category_performance(_model(spark, source))


def category_concentration(spark: SparkSession, source: str) -> DataFrame:
    return reports.category_concentration(_model(spark, source))


def customer_kpis(spark: SparkSession, source: str) -> DataFrame:
    return reports.customer_kpis(_model(spark, source))


def customers_by_state(spark: SparkSession, source: str) -> DataFrame:
    return reports.customers_by_state(_model(spark, source))


def delivery_kpis(spark: SparkSession, source: str) -> DataFrame:
    return reports.delivery_kpis(_model(spark, source))


def late_delivery_by_state(spark: SparkSession, source: str) -> DataFrame:
    return reports.late_delivery_by_state(_model(spark, source))


def late_delivery_by_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.late_delivery_by_month(_model(spark, source))


def reviews_by_delivery(spark: SparkSession, source: str) -> DataFrame:
    return reports.reviews_by_delivery(_model(spark, source))


def payment_kpis(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_kpis(_model(spark, source))


def payment_method_mix(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_method_mix(_model(spark, source))


def installment_distribution(spark: SparkSession, source: str) -> DataFrame:
    return reports.installment_distribution(_model(spark, source))


def multi_method_share(spark: SparkSession, source: str) -> DataFrame:
    return reports.multi_method_share(_model(spark, source))


def seller_performance(spark: SparkSession, source: str) -> DataFrame:
    return reports.seller_performance(_model(spark, source))


# ---------------------------------------------------------------- analyses


def top_sellers_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    return analyses.top_sellers_by_revenue(_model(spark, source))


def seller_customer_state_flows(spark: SparkSession, source: str) -> DataFrame:
    return analyses.seller_customer_state_flows(_model(spark, source))


def review_score_by_delay_days(spark: SparkSession, source: str) -> DataFrame:
    return analyses.review_score_by_delay_days(_model(spark, source))


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return analyses.customer_cohort_retention(_model(spark, source))


def seller_shipping_sla(spark: SparkSession, source: str) -> DataFrame:
    return analyses.seller_shipping_sla(read_layers(spark, source).staging)


def approx_unique_customers_by_state(spark: SparkSession, source: str) -> DataFrame:
    return analyses.approx_unique_customers_by_state(_model(spark, source))


def approx_delivery_days_quantiles(spark: SparkSession, source: str) -> DataFrame:
    layers = read_layers(spark, source)
    return analyses.approx_delivery_days_quantiles(layers.model, layers.staging)


def category_delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    return analyses.category_delivery_performance(_model(spark, source))


def payment_item_gap_by_month(spark: SparkSession, source: str) -> DataFrame:
    return analyses.payment_item_gap_by_month(read_layers(spark, source).staging)


def seller_monthly_performance(spark: SparkSession, source: str) -> DataFrame:
    return analyses.seller_monthly_performance(read_layers(spark, source).staging)


def review_response_time(spark: SparkSession, source: str) -> DataFrame:
    return analyses.review_response_time(_model(spark, source))


def freight_share_by_state(spark: SparkSession, source: str) -> DataFrame:
    return analyses.freight_share_by_state(_model(spark, source))


def category_size_vs_freight(spark: SparkSession, source: str) -> DataFrame:
    return analyses.category_size_vs_freight(_model(spark, source))


# --------------------------------------------------------------- customers


def category_cross_sell(spark: SparkSession, source: str) -> DataFrame:
    return customers.category_cross_sell(_model(spark, source))


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_rfm_scores(_model(spark, source))


def repeat_purchase_chance(spark: SparkSession, source: str) -> DataFrame:
    folder = job_folder(spark, "repeat-purchase-chance", source)
    return customers.repeat_purchase_chance(_model(spark, source), folder)


def complaint_terms(spark: SparkSession, source: str) -> DataFrame:
    return customers.complaint_terms(read_source(spark, source, "order_reviews"))


def count_qualifying_entities(spark: SparkSession, source: str) -> DataFrame:
    """Sellers with over 500 of completed revenue in a month, per month."""
    return count_entities(
        _model(spark, source), "seller_id", "completed_item_revenue", lambda v: v > 500, by=["year_month"]
    )


# -------------------------------------------------------------- operations


def open_orders_by_day(spark: SparkSession, source: str) -> DataFrame:
    return operations.open_orders_by_day(read_layers(spark, source).staging["orders"])


def seller_state_delivery_delay(spark: SparkSession, source: str) -> DataFrame:
    layers = read_layers(spark, source)
    return operations.seller_state_delivery_delay(layers.staging, layers.tables)


def reconcile_orders(spark: SparkSession, source: str) -> DataFrame:
    """Store incomplete orders as the table ``incomplete_orders``, replacing an earlier one."""
    layers = read_layers(spark, source)
    warehouse = Warehouse(spark, job_folder(spark, "reconcile-orders", source))
    return warehouse.replace(operations.incomplete_orders(layers.staging, layers.raw), "quality", "incomplete_orders")


def weekly_order_forecast(spark: SparkSession, source: str) -> DataFrame:
    layers = read_layers(spark, source)
    return operations.weekly_order_forecast(layers.staging["orders"], layers.tables["dim_customer"])


def late_delivery_risk(spark: SparkSession, source: str) -> DataFrame:
    layers = read_layers(spark, source)
    folder = job_folder(spark, "late-delivery-risk", source)
    # Stored, since the joined orders are read to find the cut, to learn and to score.
    deliveries = operations.past_deliveries(layers.staging, layers.tables).checkpoint()
    return operations.late_delivery_risk(deliveries, folder)


# ----------------------------------------------------------------- sellers


def seller_score_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    return sellers.seller_score_at_purchase(read_layers(spark, source).raw)


def seller_backlog_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    return sellers.seller_backlog_at_purchase(read_layers(spark, source).raw)


# ---------------------------------------------------------------- audience


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Store the cube as the table ``sales_cube``, replacing an earlier one."""
    warehouse = Warehouse(spark, job_folder(spark, "sales-cube", source))
    return warehouse.replace(audience.sales_cube(_model(spark, source)), "reports", "sales_cube")


def active_customers_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Store a summary of buyers per purchase date as the table ``daily_buyers``, and count from it."""
    warehouse = Warehouse(spark, job_folder(spark, "active-customers", source))
    return audience.active_customers_by_day(warehouse.replace(audience.daily_buyers(_model(spark, source)), "reports", "daily_buyers"))
