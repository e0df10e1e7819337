"""Warehouse storage: layered Parquet tables under one root folder.

A table lives at ``{root}/{layer}/{name}``.  Replacing a table overwrites it
in full, so a rerun -- including one after a stop at any point -- converges
to the same tables; nothing is ever appended.  Downstream steps read the
written table back, which also cuts the lineage between layers.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "staging", "analytics", "reports", "quality", "streams")

# Partitioned layout for large warehouses: facts by purchase date, so date
# filters prune whole folders.
FACT_LAYOUT: dict[str, tuple[str, ...]] = {
    "fact_sales": ("purchase_date",),
    "fact_order_payment": ("purchase_date",),
    "fact_reviews": ("purchase_date",),
}
COLUMN_ORDER_FILE = "_columns"


class Warehouse:
    """Layered table store rooted at ``root`` (any Hadoop-compatible URI).

    With ``namespace_prefix`` set, each layer is also a catalog namespace
    (``{prefix}raw``, ``{prefix}staging``, ...) and every written table is
    registered there, so SQL users can query ``analytics.fact_sales``.
    ``raw_tables`` serve as the raw layer where they are, without a copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace_prefix: str | None = None,
        layout: Mapping[str, Sequence[str]] | None = None,
        raw_tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace_prefix = namespace_prefix
        self.layout = dict(layout or {})
        self.raw_tables = dict(raw_tables or {})

    def namespace(self, layer: str) -> str:
        return f"{self.namespace_prefix or ''}{layer}"

    def create_layers(self, layers: tuple[str, ...] = ("raw", "staging", "analytics")) -> list[str]:
        """Create the layer namespaces if absent; returns their names."""
        for layer in layers:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace(layer)}` "
                f"LOCATION '{self.root}/{layer}'"
            )
        return [self.namespace(layer) for layer in layers]

    def _register(self, layer: str, name: str) -> None:
        table = f"`{self.namespace(layer)}`.`{name}`"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace(layer)}`")
        # The definition is made anew, as columns and partitions may have
        # changed; dropping a table with its own location keeps its files.
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{self.path(layer, name)}'")
        if self.layout.get(name):
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` as ``layer.name``, replacing any earlier version, and
        return the stored table."""
        path = self.path(layer, name)
        columns = self.layout.get(name)
        if columns:
            # Rows of a partition value meet in one writer, unless they are
            # many: adaptive execution splits those.  The column order is
            # recorded, since partition columns come back last.
            df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite").partitionBy(*columns).parquet(path)
            self.spark.createDataFrame([(json.dumps(df.columns),)], "value string").coalesce(1).write.mode(
                "overwrite"
            ).text(f"{path}/{COLUMN_ORDER_FILE}")
        else:
            df.write.mode("overwrite").parquet(path)
        if self.namespace_prefix is not None:
            self._register(layer, name)
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        if layer == "raw" and name in self.raw_tables:
            return self.raw_tables[name]
        path = self.path(layer, name)
        df = self.spark.read.parquet(path)
        if self.layout.get(name):
            order = json.loads(self.spark.read.text(f"{path}/{COLUMN_ORDER_FILE}").first()[0])
            df = df.select(*order)
        return df

    def replace_all(
        self, tables: Mapping[str, DataFrame], layer: str, parallelism: int = 8
    ) -> dict[str, DataFrame]:
        """Replace several independent tables of one layer.

        Each write is its own Spark job; submitting them from a few driver
        threads lets the scheduler run them side by side, so small tables
        do not leave most of the cluster idle.  The first failure is raised
        after all writes have finished.
        """
        workers = max(1, min(parallelism, len(tables)))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = {
                name: pool.submit(self.replace, df, layer, name) for name, df in tables.items()
            }
            return {name: future.result() for name, future in futures.items()}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh local folder
    is created and registered as the checkpoint directory.  On a cluster the
    setting is required: a machine-local folder would not survive the loss of
    an executor.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="emporium-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job over one source, under the shared scratch folder.

    It is the same on every run, so a rerun replaces the tables of the last one.
    """
    return f"{shared_folder(spark)}/emporium/{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run has used, under the shared scratch folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/emporium/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"
