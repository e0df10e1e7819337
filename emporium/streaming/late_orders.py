"""One alert for each order whose promised date passes without delivery.

Orders arrive as a stream, in any order and possibly corrected later.  Each
row's purchase, hand-over and delivery also tell how far time has moved on:
the latest of these dates is *today*.

The streaming aggregate keeps what is known of each order.  Every micro-batch
gets the orders that changed, and judges them at once.  Orders whose promise
lies ahead are also noted in a calendar, one folder per promised date, which
works as a timer: when today passes a date, only its folder is read, so orders
that nobody touches again still raise their alert, without a look at all
others.  A later record can move or withdraw an alert.

What a batch writes lies in folders of its own, which a replay after a stop
overwrites, so no alert is repeated.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.streaming.sources import read_stream

STATE = "order_id string, due date, handed date, delivered date, stopped boolean"
PROMISES = f"{STATE}, batch long, promised date"
ALERTS = "order_id string, alert_date date, handed_over boolean, raised boolean, batch long"
CLOCK = "today date, batch long"


def order_states(orders: DataFrame) -> DataFrame:
    """What is known of each order, as a batch or a stream: the latest promise, the first hand-over and delivery."""
    day = {name: F.to_date(f"order_{column}") for name, column in {
        "promised": "estimated_delivery_date", "bought": "purchase_timestamp", "handed": "delivered_carrier_date", "delivered": "delivered_customer_date",
    }.items()}
    stopped = F.lower(F.trim("order_status")).isin("canceled", "unavailable")
    return orders.groupBy("order_id").agg(
        F.max(day["promised"]).alias("due"),
        F.min(day["handed"]).alias("handed"),
        F.min(day["delivered"]).alias("delivered"),
        F.coalesce(F.max(stopped), F.lit(False)).alias("stopped"),
        F.collect_set(day["promised"]).alias("promises"),
        F.max(F.greatest(day["bought"], day["handed"], day["delivered"])).alias("seen"),
    )


def judged(states: DataFrame, today: date) -> DataFrame:
    """Each order's alert, and whether it is ``raised`` today."""
    undelivered = F.col("delivered").isNull() | (F.col("delivered") > F.col("due"))
    return states.select(
        "order_id",
        F.date_add("due", 1).alias("alert_date"),
        F.coalesce(F.col("handed") <= F.col("due"), F.lit(False)).alias("handed_over"),
        F.coalesce((F.col("due") < F.lit(today)) & undelivered & ~F.col("stopped"), F.lit(False)).alias("raised"),
    )


def latest_alerts(log: DataFrame) -> DataFrame:
    """Each order's last entry in the log of alerts."""
    entry = F.struct("alert_date", "handed_over", "raised")
    return log.groupBy("order_id").agg(F.max_by(entry, "batch").alias("last")).select("order_id", "last.*")


def start_late_order_alerts(
    spark: SparkSession,
    source: str | Mapping[str, str],
    folder: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream writing under ``folder``: ``alerts/`` (the log of alerts raised, moved and withdrawn),
    ``calendar/`` (orders by promised date), ``clock/`` and ``_checkpoint/``."""

    def stored(name: str, schema: str, batch_id: int) -> DataFrame:
        """What earlier batches wrote; a batch that is repeated doesn't see its own traces."""
        if not batch_id:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{folder}/{name}").where(F.col("batch") < batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = stored("clock", CLOCK, batch_id).agg(F.max("today")).first()[0]
        seen = batch.agg(F.max("seen")).first()[0]
        today = max((day for day in (before, seen) if day), default=None)
        changed = batch.where("order_id is not null")
        states = changed.select(*[part.split()[0] for part in STATE.split(", ")], F.lit(batch_id).cast("long").alias("batch"))

        calendar = stored("calendar", PROMISES, batch_id)
        passed = F.col("promised") < F.lit(today)
        if before is not None:
            passed = passed & (F.col("promised") >= F.lit(before))
        known = calendar.where(passed).drop("promised").union(states)
        latest = known.groupBy("order_id").agg(F.max_by(F.struct("due", "handed", "delivered", "stopped"), "batch").alias("state")).select("order_id", "state.*")

        last = latest_alerts(stored("alerts", ALERTS, batch_id)).select("order_id", F.struct("alert_date", "handed_over", "raised").alias("last"))
        now = F.struct("alert_date", "handed_over", "raised")
        news = judged(latest, today).join(last, "order_id", "left").where(F.when(F.col("last").isNull(), F.col("raised")).otherwise(~F.col("last").eqNullSafe(now)))
        news.drop("last").write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")

        ahead = changed.withColumn("promised", F.explode("promises")).where(F.col("promised") >= F.lit(today)).drop("promises", "seen")
        ahead.hint("rebalance", "promised").write.mode("overwrite").partitionBy("promised").parquet(f"{folder}/calendar/batch={batch_id}")
        spark.createDataFrame([(today,)], "today date").coalesce(1).write.mode("overwrite").parquet(f"{folder}/clock/batch={batch_id}")
        batch.unpersist()

    stream = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    writer = order_states(stream).writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_late_order_alerts(spark: SparkSession, source: str | Mapping[str, str], folder: str, **options) -> DataFrame:
    """Process everything available, then return the alerts that stand."""
    start_late_order_alerts(spark, source, folder, **options).awaitTermination()
    log = spark.read.schema(ALERTS).parquet(f"{folder}/alerts")
    return latest_alerts(log).where("raised").select("order_id", "alert_date", "handed_over")
