"""Visits of each user, from events that arrive as a stream.

A visit ends when a user does nothing for ``gap`` seconds.  Events may arrive
out of order, up to ``delay`` seconds behind the latest one seen in earlier
batches; older ones are late.  They change no visit and are counted apart.

A visit that no event can reach any more is closed: it is written once and
forgotten.  Only open visits are carried from batch to batch, so what is kept
depends on the users active within ``gap`` and ``delay``, not on the length of
the stream.  What a batch writes lies in folders of its own, which a replay
after a stop overwrites.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.streaming.sources import read_stream

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
VISITS = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, n_events long"
CLOCK = "latest timestamp_ntz"


def _later(moment: Column, seconds: int) -> Column:
    return moment + F.make_dt_interval(secs=F.lit(seconds))


def active_spells(events: DataFrame, gap: int) -> DataFrame:
    """Events of a user within the same ``gap`` seconds of the clock as one row.

    They always belong to one visit.  However busy a user is, what is left of
    them grows with time only.
    """
    spell = events.groupBy("user_id", F.window("ts", f"{gap} seconds"))
    return spell.agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("n_events")).drop("window")


def joined_visits(spells: DataFrame, gap: int) -> DataFrame:
    """Join spells of a user that are less than ``gap`` seconds apart; a gap of just that length parts them."""
    before = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started_at") >= _later(F.col("reached"), gap), F.lit(True))
    numbered = spells.withColumn("reached", reached).withColumn("visit", F.sum(begins.cast("long")).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    visits = numbered.groupBy("user_id", "visit").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_events").alias("n_events"))
    return visits.drop("visit")


def start_user_visits(
    spark: SparkSession,
    source: str | Mapping[str, str],
    folder: str,
    gap: int = 1800,
    delay: int = 7200,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream writing under ``folder``, each with a folder per batch: ``closed/`` and ``open/``
    (visits), ``late/`` (late and undated events per user), ``clock/`` and ``_checkpoint/``."""

    def publish(events: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")

        latest, visits = None, spark.createDataFrame([], VISITS)
        if batch_id:
            latest = spark.read.schema(CLOCK).parquet(f"{folder}/clock/batch={batch_id - 1}").first()[0]
            visits = spark.read.schema(VISITS).parquet(f"{folder}/open/batch={batch_id - 1}")
        events = events.persist()
        in_time = F.col("ts").isNotNull()
        if latest is not None:
            in_time = in_time & (_later(F.col("ts"), delay) >= F.lit(latest).cast("timestamp_ntz"))
        write(events.where(~in_time).groupBy("user_id").agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("n_events")), "late")

        now = max((moment for moment in (latest, events.agg(F.max("ts")).first()[0]) if moment), default=None)
        visits = joined_visits(visits.unionByName(active_spells(events.where(in_time), gap)), gap).persist()
        # The next events in time are at most ``delay`` older than the latest.
        is_closed = F.coalesce(_later(F.col("ended_at"), gap + delay) <= F.lit(now).cast("timestamp_ntz"), F.lit(False))
        write(visits.where(is_closed), "closed")
        write(visits.where(~is_closed), "open")
        write(spark.createDataFrame([(now,)], CLOCK).coalesce(1), "clock")
        visits.unpersist()
        events.unpersist()

    stream = read_stream(spark, source, "events", max_files_per_trigger, EVENTS)
    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_user_visits(spark: SparkSession, source: str | Mapping[str, str], folder: str, **options) -> DataFrame:
    """Process everything available, then return all visits and the events left out.

    ``status`` is ``closed`` or ``open`` for a visit.  For ``late``, a row
    counts a user's late or undated events of one batch.
    """
    start_user_visits(spark, source, folder, **options).awaitTermination()
    stored = f"{VISITS}, batch long"
    closed, is_open, late = (
        spark.read.schema(stored).parquet(f"{folder}/{name}").withColumn("status", F.lit(name)) for name in ("closed", "open", "late")
    )
    last = spark.read.schema(f"{CLOCK}, batch long").parquet(f"{folder}/clock").agg(F.max("batch")).first()[0]
    return closed.union(is_open.where(F.col("batch") == last)).union(late).select("user_id", "status", "started_at", "ended_at", "n_events")
