"""Reading the raw exports under their declared schemas.

Types are never inferred.  Parquet exports are read with the declared
schema; CSV exports are read with a header, doubled-quote escaping and
``FAILFAST`` so a malformed value stops the load instead of becoming NULL.
Review text may span lines, so only that table is read in multi-line mode
(which cannot split a file); every other CSV file splits freely.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import exceeds_length
from emporium.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES, TEXT_LIMITS

RawTables = Mapping[str, DataFrame]


def source_path(location: str | Mapping[str, str], table: str, fmt: str = "parquet") -> str:
    """Path of one source table: ``{location}/{table}.{fmt}``, or an explicit
    per-table path when ``location`` is a mapping."""
    if isinstance(location, Mapping):
        return location[table]
    return f"{location.rstrip('/')}/{table}.{fmt}"


def read_source(
    spark: SparkSession,
    location: str | Mapping[str, str],
    table: str,
    fmt: str = "parquet",
) -> DataFrame:
    """One raw source table under its declared schema."""
    schema = RAW_SCHEMAS[table]
    path = source_path(location, table, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("multiLine", table == "order_reviews")
            # An unused null marker keeps a quoted empty string apart from NULL.
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path)
        )
    raise ValueError(f"unsupported source format {fmt!r}")


def read_sources(
    spark: SparkSession,
    location: str | Mapping[str, str],
    tables: Iterable[str] = SOURCE_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Source table name -> DataFrame for the requested tables."""
    return {t: read_source(spark, location, t, fmt) for t in tables}


def schema_violations(raw: RawTables) -> DataFrame:
    """Per (table_name, column_name), the number of rows whose value is longer
    than the declared limit; only columns with at least one violation.

    One aggregation pass per bounded table, reading only its bounded columns.
    """
    parts = []
    for table, limits in TEXT_LIMITS.items():
        if table not in raw:
            continue
        counts = raw[table].agg(
            *[
                F.count(F.when(exceeds_length(F.col(c), n), 1)).alias(c)
                for c, n in limits.items()
            ]
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in limits)
        parts.append(
            counts.selectExpr(f"stack({len(limits)}, {pairs}) as (column_name, violations)")
            .select(F.lit(table).alias("table_name"), "column_name", "violations")
        )
    spark = next(iter(raw.values())).sparkSession
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


class SchemaViolation(ValueError):
    """A raw value is longer than its column's declared limit."""


def assert_within_limits(raw: RawTables) -> None:
    """Raise :class:`SchemaViolation` naming every table and column with an
    over-long value.  Only the small per-column summary reaches the driver."""
    bad = schema_violations(raw).collect()
    if bad:
        detail = ", ".join(
            f"{r['table_name']}.{r['column_name']} ({r['violations']} rows)" for r in bad
        )
        raise SchemaViolation(f"values exceed declared text length: {detail}")
