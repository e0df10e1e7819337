"""Rows that two versions of a table don't share, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_groups(before: DataFrame, after: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` whose rows may differ between the two tables, NULL being a value.

    Compares the number of rows and two sums of row hashes, so only one row per
    value is shuffled.  Equal groups are never returned.
    """

    def prints(table: DataFrame, sign: int) -> DataFrame:
        hashes = {"rows": F.lit(1), "first": F.xxhash64(*table.columns), "second": F.hash(*table.columns)}
        return table.select(by, *[(c.cast("decimal(38,0)") * sign).alias(name) for name, c in hashes.items()])

    both = prints(before, -1).union(prints(after.select(*before.columns), 1))
    sums = both.groupBy(by).agg(*[F.sum(name).alias(name) for name in ("rows", "first", "second")])
    return sums.where("rows <> 0 or first <> 0 or second <> 0").select(by)


def count_changes(before: DataFrame, after: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` with any difference: rows added and removed, and all rows after.

    Each table is a bag: a row that occurs three times instead of once was
    added twice.  NULLs are equal.  Both tables are counted in one shuffle.
    """
    both = before.withColumn("__side", F.lit(-1)).union(after.select(*before.columns).withColumn("__side", F.lit(1)))
    rows = both.groupBy(*before.columns).agg(F.sum("__side").alias("__net"), F.count(F.when(F.col("__side") == 1, 1)).alias("__after"))
    counted = rows.groupBy(by).agg(
        F.sum(F.greatest("__net", F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-F.col("__net"), F.lit(0))).alias("rows_removed"),
        F.sum("__after").alias("row_count"),
    )
    return counted.where("rows_added > 0 or rows_removed > 0")
