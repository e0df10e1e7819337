"""What sellers were like when an order came in: their reputation and their backlog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.aggregates import ratio
from emporium.operators.moments import known_at


def seller_score_at_purchase(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Each purchase from a seller with the review scores the seller had by then.

    A review counts for every seller of its order, from the moment it was
    answered.  Reviews that came later never change a row, so the result can
    be used to study how reputation affects sales.
    """
    sales = raw["order_items"].select("order_id", "seller_id").dropna().distinct()
    reviews = raw["order_reviews"].select("review_id", "order_id", "review_score", F.col("review_answer_timestamp").alias("at"))
    reviews = reviews.dropna(subset=["order_id", "review_score", "at"]).distinct()
    purchases = raw["shop_orders"].groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at")).dropna()
    # Of reviews answered at the same time, the lowest score is the latest.
    latest = F.struct("at", (-F.col("review_score")).alias("score"))
    known = known_at(
        sales.join(purchases, "order_id"),
        sales.join(reviews, "order_id"),
        key="seller_id",
        at="at",
        totals={"reviews": ("sum", F.lit(1)), "total": ("sum", F.col("review_score")), "latest": ("max", latest)},
    )
    return known.select(
        "order_id",
        "seller_id",
        F.col("at").alias("purchased_at"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("known_reviews"),
        ratio(F.col("total"), F.col("reviews")).alias("average_score"),
        (-F.col("latest.score")).alias("last_score"),
    )


def seller_backlog_at_purchase(raw: Mapping[str, DataFrame]) -> DataFrame:
    """How many other orders a seller had yet to hand over when an order came in, and whether that one missed its deadline.

    An order waits from its purchase until it is handed to the carrier.
    Purchases add one to the seller's waiting orders and hand-overs take one
    away, so the orders that overlap are counted without pairing them.
    """
    orders = raw["shop_orders"].groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"), F.max("order_delivered_carrier_date").alias("handed_over"))
    items = raw["order_items"].where("seller_id is not null and order_id is not null")
    sales = items.groupBy("seller_id", "order_id").agg(F.min("shipping_limit_date").alias("deadline")).join(orders.where("handed_over > at"), "order_id")
    came = sales.select("seller_id", "at", F.lit(1).alias("change"))
    left = sales.select("seller_id", F.col("handed_over").alias("at"), F.lit(-1).alias("change"))
    known = known_at(sales, came.union(left), key="seller_id", at="at", totals={"waiting": ("sum", F.col("change"))}, same_moment=True)
    return known.select(
        "seller_id",
        "order_id",
        # The order itself is one of them.
        (F.col("waiting") - 1).alias("waiting_orders"),
        (F.col("handed_over") > F.col("deadline")).alias("missed_deadline"),
    )
