"""Join helpers that stay safe when keys are NULL, hot or the small side grows.

* :func:`lookup_join` left-joins a fact to a dimension lookup.  Rows with a
  NULL key can never match, so they are scattered over the shuffle instead
  of piling into one task; hot non-NULL keys are split by AQE's skew-join
  handling.
* :func:`join_on_groups` null-safely joins small aggregated results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows whose lookup key is NULL are spread over this many hash buckets, so
# even a third of all rows with a NULL key never lands in one task.
NULL_KEY_SPREAD = 256
JOIN_KEY = "__join_key"


def lookup_join(
    fact: DataFrame, lookup: DataFrame, key: str, distinct: bool = True
) -> DataFrame:
    """Left join ``fact`` to ``lookup`` on ``key``.

    Every fact row appears once per matching lookup row (per *distinct*
    lookup row when ``distinct``), or once with NULL lookup columns when
    nothing matches.  The join runs on a derived key: 'k' + key for a real
    key, and 'n' + a hash bucket of the whole row for a NULL key.  The two
    ranges never meet, so the result is exact, and NULL keys scatter over
    the shuffle instead of piling into one task.  Both join inputs are
    shuffles the planner inserts itself, so adaptive execution can split a
    hot non-NULL key (a seller with a tenth of all rows) across tasks.
    """
    extra = [c for c in lookup.columns if c != key]
    real = F.concat(F.lit("k"), F.col(key).cast("string"))
    # Spread by one column that facts need anyway, so columns the caller
    # never reads (and the joins that produce them) can still be pruned.
    others = [c for c in fact.columns if c != key]
    spread_by = ["order_id"] if "order_id" in others else [c for c in others if c.endswith("_id")] or fact.columns
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(NULL_KEY_SPREAD))
    left = fact.withColumn(
        JOIN_KEY,
        F.when(F.col(key).isNull(), F.concat(F.lit("n"), bucket.cast("string"))).otherwise(real),
    )
    right = lookup.where(F.col(key).isNotNull()).select(real.alias(JOIN_KEY), *extra)
    if distinct:
        right = right.dropDuplicates()
    return left.join(right, on=JOIN_KEY, how="left").select(*fact.columns, *extra)


def join_on_groups(
    left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregated results on group columns, NULL matching NULL.

    With no group columns the right side is a single row and is attached to
    every left row.
    """
    right_values = [c for c in right.columns if c not in cols]
    if not cols:
        # Both sides of an ungrouped result are single rows: a proven bound.
        return left.crossJoin(F.broadcast(right.select(*right_values)))
    r = right.select(*[F.col(c).alias(f"__k_{c}") for c in cols], *right_values)
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r[f"__k_{c}"])
    joined = left.join(r, on=cond, how=how)
    if how == "full":
        keys = [F.coalesce(left[c], r[f"__k_{c}"]).alias(c) for c in cols]
    else:
        keys = [left[c] for c in cols]
    left_values = [left[c] for c in left.columns if c not in cols]
    return joined.select(*keys, *left_values, *[r[c] for c in right_values])
