"""Orders under way: workload per day, delays between regions, missing records, demand to come and late deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.aggregates import MONEY_TOTAL
from emporium.operators.joins import lookup_join
from emporium.operators.staging import COMPLETED

#: Weeks that are forecast, that past forecasts are compared with, and whose mean is carried on.
WEEKS = 8
#: Share of past orders that the late-delivery model learns from.
LEARNED_SHARE = 0.8
#: What is known of an order when it is bought.
RISK_FACTORS = ["promised_days", "log_promised_days", "log_items", "other_state"]


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders placed, delivered, still open and overdue on each day.

    Every order gives a few changes to a day's counts; summed per day, they
    add up from the first day on, so no order is repeated for each day it is open.
    """
    p, d, e = F.col("purchase_date"), F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    spans = orders.select("order_id", p.alias("p"), d.alias("d"), e.alias("e")).where("p is not null and d is not null").distinct()

    def change(day: str, placed: int = 0, delivered: int = 0, opened: int = 0, overdue: int = 0):
        counts = {"placed": placed, "delivered": delivered, "opened": opened, "overdue": overdue}
        return F.struct(F.expr(day).alias("day"), *[F.lit(n).cast("long").alias(name) for name, n in counts.items()])

    changes = F.array(
        change("p", placed=1),
        change("d", delivered=1),
        change("if(p < d, p, null)", opened=1),
        change("if(p < d, d, null)", opened=-1),
        change("if(greatest(p, e) < d and e is not null, greatest(p, e), null)", overdue=1),
        change("if(greatest(p, e) < d and e is not null, d, null)", overdue=-1),
    )
    names = ["placed", "delivered", "opened", "overdue"]
    per_day = spans.select(F.inline(changes)).where("day is not null").groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    days = per_day.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(per_day, "day", "left").fillna(0, names)
    return filled.select(
        F.col("day").alias("calendar_date"),
        F.col("placed").alias("orders_placed"),
        F.col("delivered").alias("orders_delivered"),
        F.sum("opened").over(so_far).alias("open_orders"),
        F.sum("overdue").over(so_far).alias("overdue_orders"),
    )


def seller_state_delivery_delay(staging: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Average days with the seller and with the carrier, per seller state and customer state.

    An order counts once in each pair of states that its items connect.
    """
    orders = staging["orders"].select(
        "order_id",
        "customer_id",
        F.col("purchase_date").alias("p"),
        F.to_date("order_delivered_carrier_date").alias("h"),
        F.to_date("order_delivered_customer_date").alias("d"),
    )
    orders = orders.where("order_id is not null and h is not null and d is not null").distinct()
    orders = lookup_join(orders, tables["dim_customer"].select("customer_id", "customer_state"), "customer_id")
    sellers = staging["order_items"].select("order_id", "seller_id").where("order_id is not null").distinct()
    sellers = lookup_join(sellers, tables["dim_seller"].select("seller_id", "seller_state"), "seller_id")
    routes = orders.join(sellers, "order_id").select("order_id", "seller_state", "customer_state", "p", "h", "d").distinct()
    return routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(F.datediff("d", "h")).alias("average_carrier_days"),
        F.avg(F.datediff("h", "p")).alias("average_seller_days"),
    )


def incomplete_orders(staging: Mapping[str, DataFrame], raw: Mapping[str, DataFrame]) -> DataFrame:
    """Order ids missing from orders, items, payments or reviews, with the money at stake.

    The four tables are stacked and counted per id in one shuffle.  A NULL id
    matches nothing, so it is always incomplete.
    """
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    tables = {
        "order_rows": staging["orders"].select("order_id", (F.col("order_status_group") == COMPLETED).alias("completed")),
        "item_rows": raw["order_items"].select("order_id", value.alias("item_value")),
        "payment_rows": raw["order_payments"].select("order_id", "payment_value"),
        "review_rows": raw["order_reviews"].select("order_id"),
    }
    stacked = None
    for name, table in tables.items():
        table = table.withColumn("kind", F.lit(name))
        stacked = table if stacked is None else stacked.unionByName(table, allowMissingColumns=True)
    counted = stacked.groupBy("order_id").agg(
        *[F.count(F.when(F.col("kind") == name, 1)).alias(name) for name in tables],
        F.max("completed").alias("completed"),
        F.sum("item_value").cast(MONEY_TOTAL).alias("item_value"),
        F.sum("payment_value").cast(MONEY_TOTAL).alias("payment_value"),
    )
    return counted.where(F.col("order_id").isNull() | (F.least(*tables) == 0))


def weekly_order_forecast(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per customer state in the last eight whole weeks and the eight to come, with forecasts.

    A state's forecast carries on its weekly mean of the eight whole weeks
    before, or of as many as there are.  Fewer than nine whole weeks give no rows.
    """
    placed = orders.where("order_id is not null and purchase_date is not null").select("order_id", "customer_id", "purchase_date")
    # The first Monday from the first purchase on, and the one after the last whole week.
    monday = F.expr("date_add(min(purchase_date), pmod(-weekday(min(purchase_date)), 7))")
    after = F.expr("date_sub(date_add(max(purchase_date), 1), weekday(date_add(max(purchase_date), 1)))")
    span = placed.agg(monday.alias("first"), after.alias("next")).select("first", "next", F.date_sub("next", 7 * WEEKS).alias("recent")).where("recent > first")
    week = F.expr("date_sub(purchase_date, weekday(purchase_date))")
    weekly = placed.select("order_id", "customer_id", week.alias("week")).distinct()
    weekly = lookup_join(weekly, customers.select("customer_id", "customer_state"), "customer_id").select("customer_state", "week", "order_id").distinct()
    weekly = weekly.groupBy("customer_state", "week").agg(F.count(F.lit(1)).alias("orders")).crossJoin(F.broadcast(span))

    def mean_before(end: str):
        start = F.greatest("first", F.date_sub(end, 7 * WEEKS))
        inside = (F.col("week") >= start) & (F.col("week") < F.col(end))
        return F.coalesce(F.sum(F.when(inside, F.col("orders"))), F.lit(0)) / F.max(F.datediff(end, start) / 7)

    actual = [F.coalesce(F.sum(F.when(F.col("week") == F.date_add("recent", 7 * i), F.col("orders"))), F.lit(0)) for i in range(WEEKS)]
    states = weekly.groupBy("customer_state").agg(
        F.max("recent").alias("recent"), F.array(*actual, *[F.lit(None).cast("long")] * WEEKS).alias("actual"), mean_before("recent").alias("past"), mean_before("next").alias("future")
    )
    return states.select("customer_state", "recent", "past", "future", F.posexplode("actual").alias("at", "orders")).select(
        "customer_state",
        F.expr("date_add(recent, 7 * at)").alias("week_start"),
        "orders",
        F.when(F.col("at") < WEEKS, F.col("past")).otherwise(F.col("future")).alias("forecast_orders"),
    )


def past_deliveries(staging: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered orders with ``RISK_FACTORS`` and whether they were late; orders with contradicting rows are left out."""
    promise = F.to_date("order_estimated_delivery_date")
    orders = staging["orders"].select("order_id", "customer_id", "purchase_date", promise.alias("promise"), "is_late_delivery").dropna(subset=["order_id", "purchase_date", "promise", "is_late_delivery"])
    facts = F.struct("purchase_date", "promise", "is_late_delivery")
    known = orders.groupBy("order_id").agg(F.min(facts).alias("fact"), F.max(facts).alias("other"), F.min("customer_id").alias("customer_id"))
    known = known.where("fact = other").select("order_id", "customer_id", "fact.*")
    homes = tables["dim_customer"].groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    places = tables["dim_seller"].groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    items = lookup_join(staging["order_items"].select("order_id", "seller_id"), places, "seller_id", distinct=False)
    items = items.where("order_id is not null").groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), F.min("seller_state").alias("seller_state"))
    joined = lookup_join(known, homes, "customer_id", distinct=False).join(items, "order_id", "left")
    days = F.datediff("promise", "purchase_date")
    return joined.select(
        "order_id",
        "purchase_date",
        "is_late_delivery",
        days.cast("double").alias("promised_days"),
        F.log1p(F.greatest(days, F.lit(0))).alias("log_promised_days"),
        F.log1p(F.coalesce("items", F.lit(0))).alias("log_items"),
        F.coalesce(F.col("seller_state") != F.col("customer_state"), F.lit(True)).cast("double").alias("other_state"),
    )


def train_late_risk(deliveries: DataFrame) -> PipelineModel:
    """Logistic regression of late deliveries.  Orders alike in all factors are one weighted row, so training stays small."""
    alike = deliveries.groupBy(*RISK_FACTORS, "is_late_delivery").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    model = LogisticRegression(labelCol="is_late_delivery", weightCol="orders", regParam=1e-4)
    return Pipeline(stages=[VectorAssembler(inputCols=RISK_FACTORS, outputCol="features"), model]).fit(alike)


def late_delivery_risk(deliveries: DataFrame, model_folder: str) -> DataFrame:
    """Risk of a late delivery for the latest orders, by a model that learned from the earlier ones.

    The model is stored in ``model_folder``; ``PipelineModel.load`` reads it to
    score new orders.  It learns from all orders up to the first day by which
    80 % had been bought, and the result has those bought later.
    """
    per_day = deliveries.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders"))
    so_far = F.sum("orders").over(Window.orderBy("purchase_date"))
    total = F.sum("orders").over(Window.partitionBy())
    cut = per_day.select("purchase_date", (so_far >= LEARNED_SHARE * total).alias("enough")).where("enough").agg(F.min("purchase_date")).first()[0]
    if cut is None:
        return deliveries.select("order_id", "purchase_date", "is_late_delivery", F.lit(0.0).alias("late_probability"))
    train_late_risk(deliveries.where(F.col("purchase_date") <= F.lit(cut))).write().overwrite().save(model_folder)
    scored = PipelineModel.load(model_folder).transform(deliveries.where(F.col("purchase_date") > F.lit(cut)))
    return scored.select("order_id", "purchase_date", "is_late_delivery", vector_to_array("probability")[1].alias("late_probability"))
