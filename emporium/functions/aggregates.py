"""Aggregate and ratio helpers with business-measure conventions.

Measures follow report-tool semantics: a count or sum over no qualifying
rows is NULL rather than 0, and a ratio is NULL when either side is NULL or
the divisor is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"


def blank_if_zero(col: Column) -> Column:
    """NULL instead of 0, as an empty count is blank in a report."""
    return F.when(col != F.lit(0), col)


def ratio(numerator: Column, divisor: Column) -> Column:
    """numerator / divisor as a double; NULL on a NULL side or a zero divisor."""
    return F.when(
        divisor != F.lit(0), numerator.cast("double") / divisor.cast("double")
    )


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (NULL counts as false)."""
    return F.count(F.when(predicate, F.lit(1)))


def flag(predicate: Column) -> Column:
    """1 when ``predicate`` holds, else 0 (NULL counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count of non-NULL values, as a double."""
    return F.when(count > F.lit(0), total.cast("double") / count.cast("double"))
