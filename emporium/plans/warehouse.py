"""Warehouse jobs: load the raw layer, rebuild staging and the model, run
the quality suite and publish report datasets, all into one
:class:`~emporium.sources.storage.Warehouse`.

Every table is replaced in full, never appended, so rerunning a job -- or
restarting it after a stop at any point -- converges to the same tables.
Each layer is built from the *stored* tables of the layer below, which
cuts the lineage and lets a lost executor recompute only its own stage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.quality import evaluated_together, row_counts
from emporium.operators.slicing import Model, kept_by_order
from emporium.plans.layers import model_layer, staging_layer
from emporium.plans.quality import MODEL_ORDER, STAGING_ORDER, QualityChecks, WarehouseTables
from emporium.plans.reports import REPORTS
from emporium.sources.raw import assert_within_limits, read_sources
from emporium.sources.schemas import RAW_TABLE_NAMES
from emporium.sources.storage import Warehouse

SOURCE_BY_RAW_NAME = {v: k for k, v in RAW_TABLE_NAMES.items()}


def _counts(warehouse: Warehouse, layer: str, names, prefix: str = "", label: str = "table_name") -> DataFrame:
    """Rows of each stored table, counted now: a later run replaces the tables."""
    counts = row_counts({n: warehouse.table(layer, n) for n in names}, prefix).withColumnRenamed("table_name", label)
    return warehouse.spark.createDataFrame(counts.collect(), counts.schema)


def load_raw_layer(
    spark: SparkSession,
    source: str | Mapping[str, str],
    warehouse: Warehouse,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the eight sources under their declared schemas, check the text
    length limits of all of them, and only then replace the raw tables.

    Raises :class:`~emporium.sources.raw.SchemaViolation` (and writes
    nothing) when any value is too long.  Returns ``table_name, row_count``
    for the eight raw tables.
    """
    raw = read_sources(spark, source, fmt=fmt)
    assert_within_limits(raw)
    warehouse.replace_all({RAW_TABLE_NAMES[t]: df for t, df in raw.items()}, "raw")
    return _counts(warehouse, "raw", list(RAW_TABLE_NAMES.values()), "raw.")


def raw_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The stored raw layer, keyed by source name."""
    return {SOURCE_BY_RAW_NAME[n]: warehouse.table("raw", n) for n in RAW_TABLE_NAMES.values()}


def build_staging_layer(warehouse: Warehouse) -> DataFrame:
    """Rebuild the seven staging tables from the stored raw layer."""
    warehouse.replace_all(staging_layer(raw_tables(warehouse)), "staging")
    return _counts(warehouse, "staging", STAGING_ORDER, "")


def staging_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {n: warehouse.table("staging", n) for n in STAGING_ORDER}


def build_dimensional_model(warehouse: Warehouse) -> DataFrame:
    """Rebuild the four dimensions and three facts from stored staging."""
    warehouse.replace_all(model_layer(staging_tables(warehouse)), "analytics")
    return _counts(warehouse, "analytics", MODEL_ORDER, "")


def model_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {n: warehouse.table("analytics", n) for n in MODEL_ORDER}


def refresh_warehouse(warehouse: Warehouse) -> DataFrame:
    """Full rebuild of staging, then analytics, from the raw layer; returns
    the row count of each of the fourteen rebuilt tables."""
    staging, analytics = build_staging_layer(warehouse), build_dimensional_model(warehouse)

    def named(counts: DataFrame, layer: str) -> DataFrame:
        return counts.withColumn("table_name", F.concat(F.lit(f"{layer}."), "table_name"))

    return named(staging, "staging").unionByName(named(analytics, "analytics"))


def stored_model(warehouse: Warehouse) -> Model:
    return Model.from_tables(model_tables(warehouse))


@dataclass
class QualityReport:
    """Outcome of the suite: one row per check with an expectation, and the
    profiles, stored as quality tables."""

    summary: DataFrame
    profiles: dict[str, DataFrame]


def run_quality_suite(warehouse: Warehouse) -> QualityReport:
    """Run every check and profile over the stored warehouse.  Results are
    written to the quality layer, so the run itself never fails on a
    failed check, and callers can read every profile afterwards."""
    checks = QualityChecks(
        WarehouseTables(raw_tables(warehouse), staging_tables(warehouse), model_tables(warehouse))
    )
    profiles = checks.profiles()
    totals = {name: profiles[name] for name in checks.TOTALS}
    totals = evaluated_together({**totals, "check_summary": checks.deviations()})
    written = warehouse.replace_all({**profiles, **totals}, "quality")
    # The rows themselves, not the table: a later run replaces it.
    del written["check_summary"]
    return QualityReport(totals["check_summary"], written)


def publish_report_datasets(warehouse: Warehouse) -> DataFrame:
    """Compute the sixteen report datasets from the stored model, replace
    each report table, and return ``report_name, row_count``."""
    with kept_by_order(stored_model(warehouse)) as model:
        warehouse.replace_all({name: build(model) for name, build in REPORTS.items()}, "reports")
    return _counts(warehouse, "reports", REPORTS, label="report_name")
