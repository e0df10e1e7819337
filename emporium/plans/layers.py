"""Lazy staging and model layers over raw tables.

These build plans without writing anything; :mod:`emporium.plans.warehouse`
stores them.  A single report run over raw data stays one Spark plan, in
which Catalyst prunes the columns and joins the report does not use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from emporium.operators.model import MODEL_BUILDERS
from emporium.operators.slicing import Model
from emporium.operators.staging import STAGING_BUILDERS
from emporium.sources.raw import read_source
from emporium.sources.schemas import SOURCE_TABLES


class LazyTables(Mapping[str, DataFrame]):
    """Tables built from ``inputs`` on first access, then kept.  A job that
    reads two staging tables never plans (or runs the size checks of) the
    other five."""

    def __init__(
        self,
        builders: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]],
        inputs: Mapping[str, DataFrame],
    ):
        self._builders = dict(builders)
        self._inputs = inputs
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name](self._inputs)
        return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def staging_layer(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven staging tables, keyed by staging name (orders, customers, ...)."""
    return {name: build(raw) for name, build in STAGING_BUILDERS.items()}


def model_layer(staging: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four dimensions and three facts, keyed by model table name."""
    return {name: build(staging) for name, build in MODEL_BUILDERS.items()}


class Layers:
    """Raw, staging and model DataFrames for one source location; each table
    is built on first use."""

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame]):
        self.spark = spark
        self.raw = raw
        self.staging: Mapping[str, DataFrame] = LazyTables(STAGING_BUILDERS, raw)
        self.tables: Mapping[str, DataFrame] = LazyTables(MODEL_BUILDERS, self.staging)

    @property
    def model(self) -> Model:
        return Model.from_tables(self.tables)


def read_layers(
    spark: SparkSession, source: str | Mapping[str, str], fmt: str = "parquet"
) -> Layers:
    """Layers over the raw exports stored at ``source``."""
    readers = {
        table: (lambda _inputs, table=table: read_source(spark, source, table, fmt))
        for table in SOURCE_TABLES
    }
    return Layers(spark, LazyTables(readers, {}))
