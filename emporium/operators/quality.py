"""Generic data-quality and reconciliation operators.

Each returns a small DataFrame (one row, or one row per offending key).
They follow plain SQL semantics rather than report conventions: counts over
no rows are 0, comparisons with NULL are skipped, and a NULL fact key never
matches a dimension.  All are built from aggregations with map-side
combining, so a hot key costs one row per task before the shuffle.

Counts and sums of a whole table are scalar subqueries.  Spark merges those of
one query that read the same table, so any number of them cost a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.aggregates import count_where


def row_counts(tables: Mapping[str, DataFrame], prefix: str = "") -> DataFrame:
    """``table_name, row_count`` for each table, in the given order."""
    counts = [
        F.struct(F.lit(prefix + name).alias("table_name"), df.agg(F.count(F.lit(1))).scalar().alias("row_count"))
        for name, df in tables.items()
    ]
    return _single_row(next(iter(tables.values()))).select(F.inline(F.array(*counts)))


def _single_row(df: DataFrame) -> DataFrame:
    """One row to attach values to, in the session of ``df``."""
    return df.sparkSession.range(0, 1, 1, 1)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations on more than one row, with ``duplicate_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def orphan_counts(
    tables: Mapping[str, DataFrame], checks: Sequence[tuple[str, str, str, str, str]]
) -> DataFrame:
    """One row with, for each check (name, fact, fact key, dimension, dimension
    key), the number of fact rows whose key has no equal key in the dimension.

    Each fact is read once: its keys are stacked and counted, so the anti-join
    sees one row per distinct key however hot the key is.  NULL keys stay as
    one group that never matches.
    """
    facts, dimensions = [], []
    for fact in dict.fromkeys(check[1] for check in checks):
        keys = [
            F.struct(F.lit(name).alias("check"), F.lit(dim).alias("dimension"), F.col(key).cast("string").alias("key"))
            for name, table, key, dim, _ in checks
            if table == fact
        ]
        facts.append(tables[fact].select(F.inline(F.array(*keys))))
    for dim, key in dict.fromkeys((check[3], check[4]) for check in checks):
        dimensions.append(tables[dim].select(F.lit(dim).alias("dimension"), F.col(key).cast("string").alias("key")))
    counted = reduce(DataFrame.union, facts).groupBy("check", "dimension", "key").agg(F.count(F.lit(1)).alias("rows"))
    orphans = counted.join(reduce(DataFrame.union, dimensions), ["dimension", "key"], "left_anti")
    return orphans.agg(
        *[F.coalesce(F.sum(F.when(F.col("check") == c[0], F.col("rows"))), F.lit(0)).cast("bigint").alias(c[0]) for c in checks]
    )


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Combine one-row results into one row."""
    return _single_row(rows[0]).select(*[r.select(c).scalar().alias(c) for r in rows for c in r.columns])


def evaluated_together(results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The same results, computed now by one query, in which they share scans.
    Only for results of a few rows, since they pass through the driver."""
    rows = {name: df.agg(F.collect_list(F.struct("*")).alias(name)) for name, df in results.items()}
    found = side_by_side(*rows.values()).first()
    return {name: df.sparkSession.createDataFrame(found[name], df.schema) for name, df in results.items()}


def reconcile_count(
    source: DataFrame, source_name: str, target: DataFrame, target_name: str
) -> DataFrame:
    """Row counts of both sides and ``difference`` = target - source."""
    s = source.agg(F.count(F.lit(1)).alias(source_name))
    t = target.agg(F.count(F.lit(1)).alias(target_name))
    return side_by_side(s, t).select(
        source_name, target_name, (F.col(target_name) - F.col(source_name)).alias("difference")
    )


def reconcile_sum(
    source: DataFrame,
    source_col: str,
    source_name: str,
    target: DataFrame,
    target_col: str,
    target_name: str,
) -> DataFrame:
    """Exact sums of both sides rounded to 2 places (halves away from zero),
    and ``difference``: the unrounded target minus the unrounded source,
    then rounded.  A side with no values gives NULL sums and difference."""
    s = source.agg(F.sum(source_col).cast("decimal(38,2)").alias("__s"))
    t = target.agg(F.sum(target_col).cast("decimal(38,2)").alias("__t"))
    return side_by_side(s, t).select(
        F.round("__s", 2).cast("decimal(38,2)").alias(source_name),
        F.round("__t", 2).cast("decimal(38,2)").alias(target_name),
        F.round(F.col("__t") - F.col("__s"), 2).cast("decimal(38,2)").alias("difference"),
    )


def violation_count(df: DataFrame, rule: Column, alias: str) -> DataFrame:
    """Number of rows breaking ``rule`` (rows where it is NULL are skipped)."""
    return side_by_side(df.agg(count_where(rule).cast("bigint").alias(alias)))


def value_range(df: DataFrame, col: str, first: str, last: str) -> DataFrame:
    """Minimum and maximum of a column; NULL for an empty input."""
    return side_by_side(df.agg(F.min(col).alias(first), F.max(col).alias(last)))


def distribution(df: DataFrame, cols: Sequence[str], alias: str) -> DataFrame:
    """Row count per distinct combination of ``cols`` (NULL is a value)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(alias))


def null_key_count(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Number of rows where any of ``keys`` is NULL."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.agg(count_where(any_null).cast("bigint").alias(alias))


def distinct_count(df: DataFrame, col: str, alias: str, where: Column | None = None) -> DataFrame:
    """Number of distinct non-NULL values of ``col``, optionally over the
    rows satisfying ``where``; 0 when there are none.  The values are told
    apart first: merged into one scan, several such counts would hold the
    values of all their columns at once."""
    rows = df if where is None else df.where(where)
    return rows.select(col).distinct().agg(F.count(col).cast("bigint").alias(alias))
