"""What was known at a moment: facts of a key up to a point in time.

:func:`known_at` answers for each question row (a key and a time) with totals
over the key's earlier facts.  Facts and questions are sorted together, so no
pair of them is ever formed.  A key's rows are worked on in spans of time: the
totals of earlier spans are added up per span first, and each span then only
sorts its own rows.  A key with a third of all rows is spread over its spans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How a total over all facts follows from the totals of two parts.
COMBINE = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "max": lambda a, b: F.greatest(a, b),
}
AGGREGATE = {"sum": F.sum, "max": F.max}


def known_at(
    questions: DataFrame,
    facts: DataFrame,
    key: str,
    at: str,
    totals: Mapping[str, tuple[str, Column]],
    same_moment: bool = False,
    span: str = "day",
) -> DataFrame:
    """``questions`` with totals over the ``facts`` of the same ``key`` before ``at``.

    ``totals`` maps a result column to ``("sum" or "max", column of facts)``;
    it is NULL if no fact is known.  Facts of the very moment count only with
    ``same_moment``.  Rows of ``facts`` without key or time are never known;
    questions without either know nothing.  ``span`` is the unit of time whose
    rows of one key are sorted together.
    """
    values = {name: column.alias(f"__{name}") for name, (_, column) in totals.items()}
    known = facts.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, F.lit(False).alias("__asks"), *values.values())
    asked = questions.withColumn("__asks", F.lit(True))
    rows = asked.unionByName(known, allowMissingColumns=True).withColumn("__span", F.date_trunc(span, at))

    spans = rows.groupBy(key, "__span").agg(*[AGGREGATE[how](f"__{name}").alias(f"__{name}") for name, (how, _) in totals.items()])
    before = Window.partitionBy(key).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(
        F.col(key).alias("__key"), F.col("__span").alias("__in"), *[AGGREGATE[how](f"__{name}").over(before).alias(f"__{name}_carried") for name, (how, _) in totals.items()]
    )

    # Among rows of one moment, those that come first are known to the others.
    first = F.col("__asks") if same_moment else ~F.col("__asks")
    so_far = Window.partitionBy(key, "__span").orderBy(at, first).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({f"__{name}": AGGREGATE[how](f"__{name}").over(so_far) for name, (how, _) in totals.items()}).where("__asks")
    joined = within.join(carried, within[key].eqNullSafe(carried["__key"]) & within["__span"].eqNullSafe(carried["__in"]), "left")
    known_totals = [COMBINE[how](F.col(f"__{name}"), F.col(f"__{name}_carried")).alias(name) for name, (how, _) in totals.items()]
    return joined.select(*questions.columns, *known_totals)
