"""Who bought, in tables that answer many questions: all subtotals of sales, and people over any range of days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.cube import subtotals
from emporium.operators.joins import lookup_join
from emporium.operators.slicing import Model
from emporium.operators.staging import COMPLETED

#: Log2 of a summary's registers: a standard error of 0.3 %, also for merged summaries.
PRECISION = 17


def sales_cube(model: Model) -> DataFrame:
    """Completed revenue, orders and people by month, customer state and product category, with all subtotals.

    A customer or product with several records counts under each of their
    values, and once in the totals above.
    """
    states = model.dim_customer.groupBy("customer_id").agg(
        F.collect_set(F.struct("customer_state")).alias("states"), F.collect_set("customer_unique_id").alias("people")
    )
    categories = model.dim_product.groupBy("product_id").agg(F.collect_set(F.struct("product_category")).alias("categories"))
    sales = model.fact_sales.where(F.col("order_status_group") == COMPLETED)
    month = F.date_format("purchase_date", "yyyy-MM").alias("year_month")
    sales = sales.groupBy("order_id", "customer_id", "product_id", month).agg(F.sum("price").alias("completed_item_revenue"))
    sales = lookup_join(lookup_join(sales, states, "customer_id", distinct=False), categories, "product_id", distinct=False)

    def values(sets: str, field: str):
        """Values of a dimension's records; one NULL if there are none."""
        return F.coalesce(F.transform(sets, lambda record: record[field]), F.array(F.lit(None).cast("string")))

    rows = sales.select(
        F.array("year_month").alias("year_month"),
        values("states", "customer_state").alias("customer_state"),
        values("categories", "product_category").alias("product_category"),
        "completed_item_revenue",
        "order_id",
        F.coalesce("people", F.array().cast("array<string>")).alias("people"),
    )
    cube = subtotals(
        rows,
        by=["year_month", "customer_state", "product_category"],
        flags=["by_month", "by_state", "by_category"],
        amount="completed_item_revenue",
        entities={"completed_orders": F.array("order_id"), "completed_customers": F.col("people")},
    )
    return cube


def daily_buyers(model: Model) -> DataFrame:
    """A summary of the people who bought on each purchase date, as ``purchase_date``, ``buyers``.

    The summaries are sketches: merged, they count each person once.
    """
    people = model.dim_customer.select("customer_id", "customer_unique_id").dropna().distinct()
    sales = model.fact_sales.where((F.col("order_status_group") == COMPLETED) & F.col("purchase_date").isNotNull())
    bought = sales.select("purchase_date", "customer_id").distinct().join(people, "customer_id")
    # Days without a known person still are purchase dates.
    days = sales.select("purchase_date", F.lit(None).cast("string").alias("customer_unique_id")).distinct()
    everyone = bought.select("purchase_date", "customer_unique_id").union(days)
    return everyone.groupBy("purchase_date").agg(F.hll_sketch_agg("customer_unique_id", PRECISION).alias("buyers"))


def people_between(buyers: DataFrame, first: date, last: date) -> DataFrame:
    """About how many people bought from ``first`` to ``last``, both included, by the stored summaries alone."""
    inside = buyers.where(F.col("purchase_date").between(F.lit(first), F.lit(last)))
    return inside.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("people"))


def active_customers_by_day(buyers: DataFrame, days: int = 365) -> DataFrame:
    """About how many people bought in the ``days`` days up to each calendar day.

    The calendar is cut into blocks of ``days`` days.  Any window is the end of
    one block and the start of the next, so running merges from both ends of
    each block answer every day with a single further merge.
    """
    # Days without sales get an empty summary of the same precision.
    nobody = F.hll_sketch_agg(F.lit(None).cast("string"), PRECISION)
    span = buyers.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"), nobody.alias("nobody")).where("first is not null")
    calendar = span.select("first", "nobody", F.explode(F.sequence("first", "last")).alias("purchase_date"))
    number = F.datediff("purchase_date", "first")
    filled = calendar.join(buyers, "purchase_date", "left").select("purchase_date", F.coalesce("buyers", "nobody").alias("buyers"), number.alias("number"), F.floor(number / days).alias("block"))
    block = Window.partitionBy("block")
    merged = F.hll_union_agg("buyers")
    up_to = filled.select("purchase_date", "number", merged.over(block.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)).alias("started"))
    onwards = filled.select(
        # The day whose window begins here, unless that window is the block itself.
        (F.col("number") + days - 1).alias("number"),
        F.when(F.col("number") % days != 0, merged.over(block.orderBy(F.desc("number")).rowsBetween(Window.unboundedPreceding, 0))).alias("ended"),
    )
    joined = up_to.join(onwards, "number", "left")
    both = F.when(F.col("ended").isNull(), F.col("started")).otherwise(F.hll_union("started", "ended"))
    return joined.select(F.col("purchase_date").alias("calendar_date"), F.hll_sketch_estimate(both).cast("double").alias("active_customers"))
