"""All subtotals of a table in one pass, each counted on its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.aggregates import MONEY_TOTAL


def subtotals(rows: DataFrame, by: Sequence[str], flags: Sequence[str], amount: str, entities: dict[str, Column]) -> DataFrame:
    """Sum of ``amount`` and distinct ``entities`` for every combination of ``by`` and every subset of it.

    Each of ``by`` is an array column with the distinct values that a row has
    there (NULL being a value), so a row counts once under each, and once where
    the column is summed over.  ``flags`` names a result column for each of
    ``by`` that tells whether the level has it; columns it lacks are NULL.
    ``entities`` maps result columns to arrays of ids; the first one's ids
    carry the amount, and each row must have exactly one of them.

    Every level counts its own distinct ids, none is added up from finer rows.
    Each id meets all of its rows in one task before they are repeated for the
    levels, so the repeated rows are never shuffled.  An id has at most one row
    for each combination there, and the grand total is no single task's work.
    """
    money = rows.schema[amount].dataType

    def ids(number: int, name: str) -> Column:
        value = F.col(amount) if number == 0 else F.lit(None).cast(money)
        return F.transform(entities[name], lambda id: F.struct(F.lit(number).alias("kind"), id.alias("id"), value.alias("amount")))

    seen = rows.select(*by, F.inline(F.concat(*[ids(n, name) for n, name in enumerate(entities)])))
    seen = seen.groupBy(*by, "kind", "id").agg(F.sum("amount").alias("amount"))
    # With a number given, Spark doesn't merge partitions whose rows have yet to multiply.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = seen.repartition(partitions, "kind", "id")
    for column, flag in zip(by, flags, strict=True):
        alone = F.transform(column, lambda value: F.struct(F.lit(True).alias("has"), value.alias("value")))
        kind = rows.schema[column].dataType.elementType
        levels = levels.withColumn("__part", F.explode(F.concat(alone, F.array(F.struct(F.lit(False).alias("has"), F.lit(None).cast(kind).alias("value"))))))
        levels = levels.withColumns({flag: F.col("__part.has"), column: F.col("__part.value")}).drop("__part")
    groups = [*flags, *by]
    counted = levels.groupBy(*groups, "kind", "id").agg(F.sum("amount").alias("amount"))
    totals = [F.count(F.when(F.col("kind") == n, 1)).alias(name) for n, name in enumerate(entities)]
    return counted.groupBy(*groups).agg(F.sum("amount").cast(MONEY_TOTAL).alias(amount), *totals)
