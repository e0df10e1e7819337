"""Streaming jobs converge to the batch result whatever the arrival order,
and a restart from saved progress does not double count."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporium.plans.layers import read_layers
from emporium.streaming.daily_reviews import run_daily_review_scores
from emporium.streaming.daily_sales import run_daily_completed_sales
from tests.helpers import as_bag


def _write_chunks(df, folder, chunks, order_col):
    """Append ``df`` to ``folder`` in ``chunks`` files, in order of ``order_col``."""
    ranked = df.withColumn("__chunk", F.ntile(chunks).over(_window(order_col)))
    for i in range(1, chunks + 1):
        ranked.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.mode("append").parquet(folder)


def _window(order_col):
    from pyspark.sql import Window

    return Window.orderBy(F.col(order_col).asc_nulls_first())


def _batch_daily_sales(spark, sample):
    fact = read_layers(spark, sample).tables["fact_sales"]
    return fact.where(F.col("order_status_group") == "Completed").groupBy("purchase_date").agg(
        F.sum("price").cast("decimal(38,2)").alias("completed_item_revenue"),
        F.count_distinct("order_id").alias("completed_orders"),
        F.count(F.lit(1)).alias("completed_items_sold"),
    )


def test_daily_sales_with_late_orders_and_restart(spark, sample, scratch):
    orders = spark.read.parquet(f"{sample}/shop_orders.parquet")
    items = spark.read.parquet(f"{sample}/order_items.parquet")
    src = f"{scratch}/src"
    # Items arrive first and in full; orders arrive in two halves, newest
    # purchases first, so many items wait for their order.
    _write_chunks(items, f"{src}/order_items.parquet", 2, "order_id")
    newest_first = orders.withColumn("__rev", -F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp")))
    half = newest_first.approxQuantile("__rev", [0.5], 0.0)[0]
    first, second = newest_first.where(F.col("__rev") <= half), newest_first.where(
        (F.col("__rev") > half) | F.col("__rev").isNull()
    )
    first.drop("__rev").coalesce(1).write.mode("append").parquet(f"{src}/shop_orders.parquet")
    folder = f"{scratch}/job"
    # Two batches per epoch, so epochs close and are summed during the test.
    options = {"max_files_per_trigger": 1, "batches_per_epoch": 2}
    partial = run_daily_completed_sales(spark, src, folder, **options).count()
    for chunk in range(2):
        second.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == chunk).drop("__rev").coalesce(1).write.mode(
            "append"
        ).parquet(f"{src}/shop_orders.parquet")
    # Another epoch size on restart must not lose closed batches.
    final = run_daily_completed_sales(spark, src, folder, **(options | {"batches_per_epoch": 3}))
    expected = _batch_daily_sales(spark, sample)
    assert partial < final.count()
    assert as_bag(final.collect()) == as_bag(expected.collect())
    import os

    assert len(os.listdir(f"{folder}/epochs")) >= 1


def test_daily_review_scores_restart(spark, sample, scratch):
    reviews = spark.read.parquet(f"{sample}/order_reviews.parquet")
    src = f"{scratch}/src"
    _write_chunks(reviews, f"{src}/order_reviews.parquet", 2, "review_creation_date")
    folder = f"{scratch}/job"
    run_daily_review_scores(spark, src, folder, max_files_per_trigger=1)
    reviews.limit(5).coalesce(1).write.mode("append").parquet(f"{src}/order_reviews.parquet")
    final = run_daily_review_scores(spark, src, folder, max_files_per_trigger=1)
    everything = spark.read.parquet(f"{src}/order_reviews.parquet")
    expected = everything.groupBy("review_creation_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored_reviews"),
        F.avg("review_score").alias("average_score"),
    )
    assert as_bag(final.collect()) == as_bag(expected.collect())
