"""Daily completed revenue, orders and items, kept current while orders and
their items arrive as two independent streams.

Items may arrive before their order or long after it, so no watermark can
close a day.  The two streams are joined with a stream-stream inner join on
order_id without a watermark: the join keeps every completed order row and
every item row once in the state store (spread across tasks by order_id) and
emits each (order row, item row) pair exactly once, whenever the later of
the two arrives.  Repeated order rows therefore repeat their items, as the
sales fact does.

Each side of that one join carries two kinds of rows, which only match their own:

* item rows and order rows: every pair contributes its price (in whole
  cents), a priced-row count and an item count to its purchase day;
* the first row of each order id with items, and of each order id and
  purchase day: every pair contributes one order, so an order counts once per
  day however many items or repeats it has.

Contributions are exact integers, so they add up in any arrival order.  Each
micro-batch sums its contributions per day into its own partition of a
change table (overwritten on a replay), so a restart from the checkpoint
never double counts.  Batches are grouped into epochs of
``batches_per_epoch``; the first batch of an epoch also writes the totals of
the previous epoch, whose batches are all committed by then.  The small
per-day result table is rebuilt from the closed-epoch totals plus the
current epoch's batches, so a long-running stream reads a bounded number of
small files per batch.  Everything runs in the JVM; nothing is collected on
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.operators.staging import COMPLETED, order_status_group
from emporium.streaming.sources import read_stream

CONTRIBUTIONS = ("revenue_cents", "priced_items", "items", "orders")
CHANGE_SCHEMA = (
    "purchase_date date, revenue_cents long, priced_items long, items long, orders long"
)
BATCHES_PER_EPOCH = 100


def completed_order_rows(orders: DataFrame) -> DataFrame:
    """Completed order rows with a known id and their purchase day."""
    return orders.where(
        F.col("order_id").isNotNull() & (order_status_group(F.col("order_status")) == COMPLETED)
    ).select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))


def item_rows(items: DataFrame) -> DataFrame:
    """Item rows with a known order id and their price."""
    return items.where(F.col("order_id").isNotNull()).select("order_id", "price")


def daily_contributions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per (order row, item row) pair and per new (day, order): integer
    contributions to a purchase day.  Works on streams and on batches."""
    sold, bought = completed_order_rows(orders), item_rows(items)
    # The kind is part of the key, not a column of its own: when a batch has no
    # new items, Spark would infer from such a column that no order matches.
    item_key, first_key = F.concat(F.lit("item "), "order_id"), F.concat(F.lit("first "), "order_id")
    first_sold = sold.dropDuplicates(["order_id", "purchase_date"])
    sold = sold.select(item_key.alias("sold_key"), "purchase_date").unionByName(
        first_sold.select(first_key.alias("sold_key"), "purchase_date")
    )
    no_price = F.lit(None).cast(bought.schema["price"].dataType).alias("price")
    first_bought = bought.select("order_id").dropDuplicates(["order_id"])
    bought = bought.select(item_key.alias("item_key"), "price").unionByName(
        first_bought.select(first_key.alias("item_key"), no_price)
    )
    is_item = F.col("item_key").startswith("item ")
    return sold.join(bought, F.col("sold_key") == F.col("item_key"), "inner").select(
        "purchase_date",
        F.coalesce((F.col("price") * 100).cast("long"), F.lit(0).cast("long")).alias("revenue_cents"),
        F.col("price").isNotNull().cast("long").alias("priced_items"),
        is_item.cast("long").alias("items"),
        (~is_item).cast("long").alias("orders"),
    )


def sum_per_day(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("purchase_date").agg(
        *[F.sum(c).alias(c) for c in CONTRIBUTIONS]
    )


def daily_from_changes(changes: DataFrame) -> DataFrame:
    """The per-day result from accumulated contributions."""
    totals = sum_per_day(changes)
    return totals.where(F.col("items") > 0).select(
        "purchase_date",
        F.when(
            F.col("priced_items") > 0,
            (F.col("revenue_cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"),
        ).alias("completed_item_revenue"),
        F.col("orders").cast("bigint").alias("completed_orders"),
        F.col("items").cast("bigint").alias("completed_items_sold"),
    )


def _epoch_size(spark: SparkSession, folder: str, wanted: int) -> int:
    """The job's number of batches per epoch: fixed by its first start, since
    stored changes are found by it."""
    path = f"{folder}/epoch_size"
    try:
        stored = spark.read.schema("size int").parquet(path).first()
    except AnalysisException:
        stored = None
    if stored is None:
        spark.range(1).selectExpr(f"{wanted} AS size").write.mode("overwrite").parquet(path)
        return wanted
    return stored["size"]


def start_daily_completed_sales(
    spark: SparkSession,
    source: str | Mapping[str, str],
    folder: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    batches_per_epoch: int = BATCHES_PER_EPOCH,
) -> StreamingQuery:
    """Start the stream writing under ``folder``: ``changes/`` (one
    partition per micro-batch, grouped by epoch), ``epochs/`` (totals of
    closed epochs), ``daily_completed_sales/`` (the result) and
    ``_checkpoint_sales/`` (progress and state).  A restarted job keeps the
    ``batches_per_epoch`` of its first start."""
    batches_per_epoch = _epoch_size(spark, folder, batches_per_epoch)
    orders = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    items = read_stream(spark, source, "order_items", max_files_per_trigger)
    change_root = f"{folder}/changes"
    epoch_root = f"{folder}/epochs"
    result = f"{folder}/daily_completed_sales"

    columns = ["purchase_date", *CONTRIBUTIONS]

    def changes_of(epoch: int) -> DataFrame:
        return spark.read.schema(CHANGE_SCHEMA).parquet(f"{change_root}/epoch={epoch}").select(*columns)

    def publish(batch: DataFrame, batch_id: int) -> None:
        epoch = batch_id // batches_per_epoch
        sum_per_day(batch).write.mode("overwrite").parquet(
            f"{change_root}/epoch={epoch}/batch={batch_id}"
        )
        if epoch > 0 and batch_id % batches_per_epoch == 0:
            sum_per_day(changes_of(epoch - 1)).write.mode("overwrite").parquet(
                f"{epoch_root}/epoch={epoch - 1}"
            )
        totals = changes_of(epoch)
        if epoch > 0:
            closed = spark.read.schema(CHANGE_SCHEMA).parquet(epoch_root).select(*columns)
            totals = totals.unionByName(closed)
        daily_from_changes(totals).write.mode("overwrite").parquet(result)

    writer = (
        daily_contributions(orders, items)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{folder}/_checkpoint_sales")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_daily_completed_sales(
    spark: SparkSession, source: str | Mapping[str, str], folder: str, **options
) -> DataFrame:
    """Process everything available, then return the result table."""
    query = start_daily_completed_sales(spark, source, folder, **options)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/daily_completed_sales")
