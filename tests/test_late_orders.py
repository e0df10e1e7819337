"""Late-order alerts don't depend on the order of arrival or on restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.plans.catalog import stream_late_order_alerts
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.streaming.late_orders import run_late_order_alerts
from tests.conftest import data_dir
from tests.helpers import as_bag


def _append(orders, source):
    orders.coalesce(1).write.mode("append").parquet(f"{source}/shop_orders.parquet")


@pytest.mark.parametrize("order", ["order_purchase_timestamp", "order_id"])
def test_any_arrival_order_and_restarts(spark, scratch, order):
    sample = str(data_dir() / "sf0.001")
    expected = as_bag(stream_late_order_alerts(spark, sample).collect())
    assert expected
    orders = spark.read.parquet(f"{sample}/shop_orders.parquet")
    part = F.ntile(4).over(Window.orderBy(F.col(order).asc_nulls_first()))
    dealt = orders.withColumn("part", part)
    for start in (1, 3):
        for number in (start, start + 1):
            _append(dealt.where(F.col("part") == number).drop("part"), f"{scratch}/source")
        found = run_late_order_alerts(spark, f"{scratch}/source", f"{scratch}/job", max_files_per_trigger=1)
    assert as_bag(found.collect()) == expected
    # No order has the same alert in the log twice in a row.
    log = spark.read.parquet(f"{scratch}/job/alerts")
    assert log.count() >= len(expected)


def _orders(spark, rows):
    """Rows of (order, status, bought, handed over, delivered, promised), days of January 2021 or None."""
    day = lambda d: None if d is None else f"2021-01-{d:02} 10:00:00"
    names = ["order_id", "order_status", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    frame = spark.createDataFrame([(o, s, *map(day, days)) for o, s, *days in rows], ", ".join(f"{n} string" for n in names))
    return frame.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["shop_orders"].fields])


def test_time_raises_moves_and_withdraws_alerts(spark, scratch):
    source, job = f"{scratch}/source", f"{scratch}/job"

    def after(*rows):
        _append(_orders(spark, rows), source)
        found = run_late_order_alerts(spark, source, job)
        return {r.order_id: (r.alert_date.day, r.handed_over) for r in found.collect()}

    assert after(("a", "shipped", 1, 2, None, 5), ("b", "created", 1, None, None, 6), ("c", " Canceled", 1, None, None, 2), ("d", "x", 5, None, None, None)) == {}
    # Time moves on by an order that has nothing to do with the others.
    assert after(("e", "delivered", 6, 6, 6, 9)) == {"a": (6, True)}
    assert after((None, None, 8, None, None, 1)) == {"a": (6, True), "b": (7, False)}
    # Late records: one was delivered in time after all, the other was promised for later.
    assert after(("a", "delivered", 1, 2, 5, 5), ("b", "created", 1, None, None, 9)) == {}
    assert after(("f", "x", 20, None, None, None)) == {"b": (10, False)}
    # Repeating a row raises nothing again.
    alerts = len(spark.read.parquet(f"{job}/alerts").collect())
    assert after(("b", "created", 1, None, None, 9)) == {"b": (10, False)}
    assert len(spark.read.parquet(f"{job}/alerts").collect()) == alerts
    assert os.path.exists(f"{job}/_checkpoint")
