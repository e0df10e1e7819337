"""How far each user gets along a sequence of events."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.storage import shared_folder


def steps_reached(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """When each user reached each step: ``user_id, step`` (from 1), ``event_type, ts, event_id``.

    A step is reached by the first event of its type behind the step before;
    other events may lie between.  Of events at one time, that with the
    smaller ``event_id`` comes first.  An event serves one step, so a type may
    stand in ``steps`` more than once.  Events without user, time or id are
    ignored.

    Each step reads only events of its type and keeps one row per user, so a
    user with very many events is reduced before the shuffle, or split by the
    join.
    """
    shared_folder(events.sparkSession)
    placed = events.where("user_id is not null and ts is not null and event_id is not null")
    found: list[DataFrame] = []
    for number, kind in enumerate(steps, 1):
        moments = placed.where(F.col("event_type") == kind).select("user_id", F.struct("ts", "event_id").alias("moment"))
        if found:
            before = found[-1].select("user_id", F.col("moment").alias("reached"))
            moments = moments.join(before, "user_id").where("moment > reached")
        first = moments.groupBy("user_id").agg(F.min("moment").alias("moment"))
        found.append(first.select("user_id", F.lit(number).alias("step"), F.lit(kind).alias("event_type"), "moment").checkpoint())
    return reduce(DataFrame.unionByName, found).select("user_id", "step", "event_type", "moment.ts", "moment.event_id")


def step_losses(reached: DataFrame) -> DataFrame:
    """Users who reach each step, as a percentage of the first step too, and those who get no further."""
    last = reached.groupBy("user_id").agg(F.max("step").alias("step")).groupBy("step").agg(F.count("*").alias("n_stopped"))
    users = reached.groupBy("step", "event_type").agg(F.count("*").alias("n_users"))
    first = users.where("step = 1").select(F.col("n_users").alias("n_first"))
    # One row: how many users there are at the first step.
    losses = users.join(last, "step", "left").crossJoin(F.broadcast(first))
    return losses.select(
        "step", "event_type", "n_users", F.coalesce("n_stopped", F.lit(0)).alias("n_stopped"), F.round(100 * F.col("n_users") / F.col("n_first"), 2).alias("pct_of_first")
    )
