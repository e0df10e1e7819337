"""Analyses beyond the report datasets: seller rankings and shipping,
trade flows between regions, review scores against delivery delay, cohort
retention, and approximate figures for fast dashboards at scale.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.aggregates import count_where, ratio
from emporium.functions.calendar import month_index, year_month
from emporium.operators.joins import lookup_join
from emporium.operators.slicing import Model, evaluate

# Relative standard deviation of the distinct-count sketch: ~1% keeps the
# estimate well inside a 5% error band with high probability.
DISTINCT_SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error is about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def top_sellers_by_revenue(model: Model, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest completed item revenue.

    Per-seller revenue is a partial aggregate (a hot seller is one row per
    task); the top k are taken with a per-partition top-k and merge, never
    a global sort of all sellers.
    """
    sales = model.fact_sales
    done = F.col("order_status_group") == "Completed"
    per_seller = evaluate(
        model,
        ["completed_item_revenue", "completed_orders"],
        by=["seller_id"],
        filters={"seller_id": lambda c: c.isNotNull()},
    ).where(F.col("completed_item_revenue").isNotNull())
    top = per_seller.orderBy(F.desc("completed_item_revenue"), F.asc("seller_id")).limit(k)
    total = sales.agg(F.sum(F.when(done, F.col("price"))).cast("decimal(38,2)").alias("__total"))
    rank = Window.orderBy(F.desc("completed_item_revenue"), F.asc("seller_id"))
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(rank).alias("seller_rank"),
        "seller_id",
        "completed_item_revenue",
        "completed_orders",
        ratio(F.col("completed_item_revenue"), F.col("__total")).alias("revenue_share"),
    )


def seller_customer_state_flows(model: Model) -> DataFrame:
    """Completed items, revenue and late share per (seller state, customer
    state) route.

    Completed rows are summed per (seller, customer record) first, then per
    (seller, customer state) after the customer lookup, and only then looked
    up by seller, so each join sees pre-aggregated rows.
    """
    done = model.fact_sales.where(F.col("order_status_group") == "Completed")
    parts = [
        F.count(F.lit(1)).alias("completed_items"),
        F.sum("price").alias("revenue"),
        F.count("is_late_delivery").alias("delivered_items"),
        count_where(F.col("is_late_delivery") == 1).alias("late_items"),
    ]
    merged = [F.sum(c).alias(c) for c in ("completed_items", "revenue", "delivered_items", "late_items")]
    step = done.groupBy("seller_id", "customer_id").agg(*parts)
    customers = model.dim_customer.select("customer_id", "customer_state")
    step = lookup_join(step, customers, "customer_id").groupBy("seller_id", "customer_state").agg(*merged)
    sellers = model.dim_seller.select("seller_id", "seller_state")
    step = lookup_join(step, sellers, "seller_id").groupBy("seller_state", "customer_state").agg(*merged)
    return step.select(
        "seller_state",
        "customer_state",
        F.col("completed_items").cast("bigint").alias("completed_items"),
        F.col("revenue").cast("decimal(38,2)").alias("completed_item_revenue"),
        F.col("delivered_items").cast("bigint").alias("delivered_items"),
        F.col("late_items").cast("bigint").alias("late_items"),
        ratio(F.col("late_items"), F.col("delivered_items")).alias("late_item_share"),
    )


def review_score_by_delay_days(model: Model) -> DataFrame:
    """Review counts, mean score and low-score share per days against the
    delivery estimate (NULL for undelivered or unestimated orders)."""
    score = F.col("review_score")
    return model.fact_reviews.groupBy("days_vs_estimate").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(score).alias("scored_reviews"),
        ratio(F.sum(score), F.count(score)).alias("average_review_score"),
        ratio(count_where(score.isin(1, 2)), F.count(score)).alias("low_score_share"),
    )


def customer_cohort_retention(model: Model) -> DataFrame:
    """Share of each first-purchase cohort active in each later month.

    People are reduced to distinct (person, month) pairs, the cohort month
    is a windowed minimum per person, and the counts per (cohort, distance)
    combine map-side; nothing gathers one person's history on the driver.
    """
    people = model.view("people").where(
        (F.col("order_status_group") == "Completed")
        & F.col("purchase_date").isNotNull()
        & F.col("__person").isNotNull()
    )
    months = people.select(
        F.col("__person").alias("person"),
        month_index(F.col("purchase_date")).alias("month"),
        year_month(F.col("purchase_date")).alias("activity_month"),
    ).distinct()
    first = Window.partitionBy("person")
    with_cohort = months.select(
        "person",
        "month",
        F.min("month").over(first).alias("cohort_index"),
        F.min("activity_month").over(first).alias("cohort_month"),
    )
    active = with_cohort.groupBy("cohort_month", (F.col("month") - F.col("cohort_index")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = with_cohort.where(F.col("month") == F.col("cohort_index")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return active.join(sizes, on="cohort_month").select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"),
    )


def seller_shipping_sla(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Per seller, items handed to the carrier after the shipping deadline."""
    items = staging["order_items"].select("order_id", "seller_id", "shipping_limit_date")
    orders = staging["orders"].select("order_id", "order_delivered_carrier_date")
    pairs = items.where(F.col("seller_id").isNotNull()).join(orders, on="order_id", how="inner")
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    both = carrier.isNotNull() & limit.isNotNull()
    counts = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        count_where(both).alias("items_with_both"),
        count_where(both & (carrier > limit)).alias("items_shipped_late"),
    )
    return counts.select(
        "seller_id",
        F.col("items").cast("bigint").alias("items"),
        F.col("items_with_both").cast("bigint").alias("items_with_both"),
        F.col("items_shipped_late").cast("bigint").alias("items_shipped_late"),
        ratio(F.col("items_shipped_late"), F.col("items_with_both")).alias("late_shipping_share"),
    )


def approx_unique_customers_by_state(model: Model) -> DataFrame:
    """Estimated people with completed orders per customer state.

    A HyperLogLog sketch per state replaces the exact (state, person)
    shuffle; a NULL person counts as one value, as in the exact measure.
    """
    people = model.view("people").where(F.col("order_status_group") == "Completed")
    customers = model.dim_customer.select("customer_id", "customer_state")
    rows = lookup_join(people.select("customer_id", "__person"), customers, "customer_id")
    person = F.col("__person")
    return rows.groupBy("customer_state").agg(
        (
            F.approx_count_distinct(person, DISTINCT_SKETCH_RSD)
            + F.max(person.isNull().cast("int"))
        ).cast("double").alias("approx_completed_customers")
    )


def approx_delivery_days_quantiles(model: Model, staging: Mapping[str, DataFrame]) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state,
    from mergeable quantile sketches (no per-state sort)."""
    orders = staging["orders"].where(F.col("total_delivery_days").isNotNull()).select(
        "customer_id", "total_delivery_days"
    )
    customers = model.dim_customer.select("customer_id", "customer_state")
    rows = lookup_join(orders, customers, "customer_id")
    q = F.percentile_approx(
        F.col("total_delivery_days").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY
    )
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("q")
    ).select(
        "customer_state",
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        F.col("q")[0].alias("median_delivery_days"),
        F.col("q")[1].alias("p90_delivery_days"),
    )


def category_delivery_performance(model: Model) -> DataFrame:
    """Late deliveries per English product category, from the sales fact.

    Each order counts once per category it bought from (categories looked
    up through dim_product; none gives NULL).  delivered_orders and
    late_orders are distinct orders with a delivery and with a late one;
    late_order_share is their ratio; average_delivery_days averages the
    delivered orders' largest delivery-day value, each order once.  Orders
    are first reduced per (product, order), so a hot product is one row per
    order by the time it is looked up.
    """
    late = F.col("is_late_delivery")
    per_product_order = model.fact_sales.groupBy("product_id", "order_id").agg(
        F.max(late.isNotNull().cast("int")).alias("delivered"),
        F.max((late == 1).cast("int")).alias("late"),
        F.max(F.when(late.isNotNull(), F.col("total_delivery_days"))).alias("days"),
    )
    categories = model.dim_product.select("product_id", "product_category")
    per_order = lookup_join(per_product_order, categories, "product_id").groupBy(
        "product_category", "order_id"
    ).agg(F.max("delivered").alias("delivered"), F.max("late").alias("late"), F.max("days").alias("days"))
    totals = per_order.groupBy("product_category").agg(
        count_where(F.col("delivered") == 1).alias("delivered_orders"),
        count_where(F.col("late") == 1).alias("late_orders"),
        F.sum(F.when(F.col("delivered") == 1, F.col("days"))).alias("days_total"),
        count_where((F.col("delivered") == 1) & F.col("days").isNotNull()).alias("days_count"),
    )
    return totals.select(
        "product_category",
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        F.col("late_orders").cast("bigint").alias("late_orders"),
        ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_order_share"),
        ratio(F.col("days_total"), F.col("days_count")).alias("average_delivery_days"),
    )


def payment_item_gap_by_month(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Per purchase month, what customers paid against the value of what
    they bought (price plus freight), over orders that have both items and
    payments.

    Items are rolled up per order with map-side combining, then joined with
    the per-order payment roll-up and the orders on order_id (all three
    partitioned on it once); months are summed last.  An order repeated in
    raw data counts once per raw row, as in the facts.
    """
    items = staging["order_items"].where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("gross_item_value").alias("item_value")
    )
    payments = staging["order_payments"].where(F.col("order_id").isNotNull()).select(
        "order_id", "total_payment_value"
    )
    orders = staging["orders"].select("order_id", year_month(F.col("purchase_date")).alias("year_month"))
    rows = orders.join(items, on="order_id", how="inner").join(payments, on="order_id", how="inner")
    paid, bought = F.col("total_payment_value"), F.col("item_value")
    totals = rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(bought).alias("item_value"),
        F.sum(paid).alias("payment_value"),
        count_where(paid > bought).alias("overpaid_orders"),
        count_where(paid < bought).alias("underpaid_orders"),
    )
    return totals.select(
        "year_month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("item_value").cast("decimal(38,2)").alias("item_value"),
        F.col("payment_value").cast("decimal(38,2)").alias("payment_value"),
        (F.col("payment_value") - F.col("item_value")).cast("decimal(38,2)").alias("payment_gap"),
        F.col("overpaid_orders").cast("bigint").alias("overpaid_orders"),
        F.col("underpaid_orders").cast("bigint").alias("underpaid_orders"),
    )


def seller_monthly_performance(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Seller scorecard per purchase month: completed orders, revenue and
    items next to shipping against the seller's deadline.

    Built from staged item and order pairs (equal, non-NULL order_id; items
    with a seller only), the same pairs as the sales fact.  One row per
    (seller_id, year_month) with at least one pair.  Completed counts are 0
    when there are none; completed_item_revenue is NULL when no completed
    pair has a price; late_shipping_share is NULL when no pair has both a
    carrier date and a deadline.  Orders are first reduced per (seller,
    month, order), so a hot seller spreads over the shuffle by order.
    """
    items = staging["order_items"].where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", "price", "shipping_limit_date"
    )
    orders = staging["orders"].select(
        "order_id",
        year_month(F.col("purchase_date")).alias("year_month"),
        (F.col("order_status_group") == "Completed").alias("done"),
        "order_delivered_carrier_date",
    )
    pairs = items.join(orders, on="order_id", how="inner")
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    both = carrier.isNotNull() & limit.isNotNull()
    per_order = pairs.groupBy("seller_id", "year_month", "order_id").agg(
        F.max(F.col("done").cast("int")).alias("completed"),
        F.sum(F.when(F.col("done"), F.col("price"))).alias("revenue"),
        count_where(F.col("done")).alias("completed_items"),
        count_where(both).alias("with_both"),
        count_where(both & (carrier > limit)).alias("late"),
    )
    totals = per_order.groupBy("seller_id", "year_month").agg(
        F.sum("completed").alias("completed_orders"),
        F.sum("revenue").alias("completed_item_revenue"),
        F.sum("completed_items").alias("completed_items_sold"),
        F.sum("with_both").alias("items_with_both"),
        F.sum("late").alias("items_shipped_late"),
    )
    return totals.select(
        "seller_id",
        "year_month",
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
        F.col("completed_item_revenue").cast("decimal(38,2)").alias("completed_item_revenue"),
        F.col("completed_items_sold").cast("bigint").alias("completed_items_sold"),
        F.col("items_with_both").cast("bigint").alias("items_with_both"),
        F.col("items_shipped_late").cast("bigint").alias("items_shipped_late"),
        ratio(F.col("items_shipped_late"), F.col("items_with_both")).alias("late_shipping_share"),
    )


def review_response_time(model: Model) -> DataFrame:
    """How quickly customers answer the review survey, per customer state and
    score.

    Over fact_reviews rows (each review of a known order); a row's state
    comes from the dim_customer lookup (each distinct state once, NULL for
    no match).  reviews counts rows; answered_reviews those with both a
    creation date and an answer time; average_response_days is the mean of
    whole days from creation to the answer's date over answered rows (NULL
    when none).  Reviews are summed per customer record before the lookup.
    """
    answered = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    days = F.datediff(F.to_date("review_answer_timestamp"), F.col("review_creation_date"))
    per_customer = model.fact_reviews.groupBy("customer_id", "review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        count_where(answered).alias("answered"),
        F.sum(F.when(answered, days)).alias("days"),
    )
    states = model.dim_customer.select("customer_id", "customer_state")
    totals = lookup_join(per_customer, states, "customer_id").groupBy("customer_state", "review_score").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("answered").alias("answered"),
        F.sum("days").alias("days"),
    )
    return totals.select(
        "customer_state",
        "review_score",
        F.col("reviews").cast("bigint").alias("reviews"),
        F.col("answered").cast("bigint").alias("answered_reviews"),
        ratio(F.col("days"), F.col("answered")).alias("average_response_days"),
    )


def freight_share_by_state(model: Model) -> DataFrame:
    """Shipping-cost burden by region: freight as a share of gross item value
    (price plus freight) per customer state and purchase month, over all
    sales rows.

    A row's state comes from the dim_customer lookup (each distinct state
    once, NULL for no match).  Sums are exact and skip NULLs; freight_share
    is NULL when the gross value is 0 or NULL.  Rows are summed per customer
    record and month before the lookup.
    """
    per_customer = model.fact_sales.groupBy(
        "customer_id", year_month(F.col("purchase_date")).alias("year_month")
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_value").alias("freight"),
        F.sum("gross_item_value").alias("gross"),
    )
    states = model.dim_customer.select("customer_id", "customer_state")
    totals = lookup_join(per_customer, states, "customer_id").groupBy("customer_state", "year_month").agg(
        F.sum("items").alias("items"), F.sum("freight").alias("freight"), F.sum("gross").alias("gross")
    )
    return totals.select(
        "customer_state",
        "year_month",
        F.col("items").cast("bigint").alias("items"),
        F.col("freight").cast("decimal(38,2)").alias("freight_value"),
        F.col("gross").cast("decimal(38,2)").alias("gross_item_value"),
        ratio(F.col("freight"), F.col("gross")).alias("freight_share"),
    )


def category_size_vs_freight(model: Model) -> DataFrame:
    """Freight per litre of package volume per English product category, to
    spot mispriced shipping.

    A sales row counts once in each category of its product, with the largest
    volume recorded there (no match gives NULL, NULL).  Per category:
    items counts rows; sized_items those with both a volume and a freight
    value; freight_value and volume_litres sum over sized rows;
    freight_per_litre is their ratio (NULL when the volume is 0 or there
    are none).  Rows are summed per product first, so a hot product is a
    single row at the lookup.
    """
    per_product = model.fact_sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        count_where(F.col("freight_value").isNotNull()).alias("with_freight"),
        F.sum("freight_value").alias("freight"),
    )
    sizes = model.dim_product.groupBy("product_id", "product_category").agg(F.max("product_volume_cm3").alias("product_volume_cm3"))
    rows = lookup_join(per_product, sizes, "product_id", distinct=False)
    sized = F.col("product_volume_cm3").isNotNull()
    totals = rows.groupBy("product_category").agg(
        F.sum("items").alias("items"),
        F.sum(F.when(sized, F.col("with_freight"))).alias("sized_items"),
        F.sum(F.when(sized, F.col("freight"))).alias("freight"),
        F.sum(F.when(sized & (F.col("with_freight") > 0), F.col("product_volume_cm3") * F.col("with_freight"))).alias(
            "volume_cm3"
        ),
    )
    return totals.select(
        "product_category",
        F.col("items").cast("bigint").alias("items"),
        F.coalesce(F.col("sized_items"), F.lit(0)).cast("bigint").alias("sized_items"),
        F.col("freight").cast("decimal(38,2)").alias("freight_value"),
        (F.col("volume_cm3") / F.lit(1000)).cast("decimal(38,3)").alias("volume_litres"),
        ratio(F.col("freight"), F.col("volume_cm3") / F.lit(1000)).alias("freight_per_litre"),
    )
