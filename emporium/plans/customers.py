"""What customers buy together, how valuable each is, and what they complain about."""

from __future__ import annotations

import unicodedata
from datetime import date, timedelta

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from emporium.functions.aggregates import MONEY_TOTAL, count_where, ratio
from emporium.operators.measures import PEOPLE, PERSON
from emporium.operators.slicing import Model

#: Ranges of values that are ranked side by side.
RANK_PARTS = 256
#: Within how many days a repeat purchase is predicted, and from what.
REPEAT_DAYS = 180
REPEAT_FACTORS = ["more_orders", "log_days_since", "days_since"]
#: A letter and the letters and combining marks behind it.
TERM = r"\p{L}[\p{L}\p{M}]*"


def _completed_purchases(model: Model) -> DataFrame:
    """Completed sales rows with the person behind them; rows without one drop out."""
    return model.view(PEOPLE).where((F.col("order_status_group") == "Completed") & F.col(PERSON).isNotNull())


def category_cross_sell(model: Model) -> DataFrame:
    """Pairs of product categories that the same people have bought.

    People with the same set of categories are counted together before any
    pair is formed, so the pairs grow with the number of different sets, not
    with sales.  A category paired with itself gives its own buyers.
    """
    categories = model.dim_product.select("product_id", "product_category").dropna().distinct()
    bought = _completed_purchases(model).select(PERSON, "product_id").distinct().join(categories, "product_id")
    baskets = bought.groupBy(PERSON).agg(F.sort_array(F.collect_set("product_category")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("people"))
    pairs = baskets.select("people", F.posexplode("basket").alias("at", "category_a"), "basket")
    pairs = pairs.select("people", "category_a", F.explode(F.slice("basket", F.col("at") + 1, F.size("basket"))).alias("category_b"))
    pairs = pairs.groupBy("category_a", "category_b").agg(F.sum("people").alias("people_both"))

    def buyers_of(category: str):
        itself = F.when(F.col("category_a") == F.col("category_b"), F.col("people_both"))
        return F.max(itself).over(Window.partitionBy(category))

    counted = pairs.withColumns({"people_a": buyers_of("category_a"), "people_b": buyers_of("category_b")})
    everyone = baskets.agg(F.sum("people").alias("everyone"))
    lift = F.col("people_both").cast("double") * F.col("everyone") / (F.col("people_a").cast("double") * F.col("people_b"))
    return (
        counted.where(F.col("category_a") != F.col("category_b"))
        .crossJoin(F.broadcast(everyone))
        .select("category_a", "category_b", "people_a", "people_b", "people_both", lift.alias("lift"))
    )


def customer_rfm_scores(model: Model) -> DataFrame:
    """Each buyer's last purchase, orders and revenue, graded 1 to 5 against all buyers."""
    per_order = _completed_purchases(model).groupBy(PERSON, "order_id").agg(
        F.max("purchase_date").alias("purchase_date"), F.sum("price").alias("price")
    )
    people = per_order.groupBy(F.col(PERSON).alias("customer_unique_id")).agg(
        F.max("purchase_date").alias("last_purchase_date"),
        F.count("order_id").alias("completed_orders"),
        F.sum("price").cast(MONEY_TOTAL).alias("completed_item_revenue"),
    )
    values = {
        "recency_score": F.unix_date("last_purchase_date"),
        "frequency_score": F.col("completed_orders"),
        "monetary_score": F.col("completed_item_revenue"),
    }
    values = {score: value.cast(MONEY_TOTAL) for score, value in values.items()}
    stacked = people.select(F.inline(F.array(*[F.struct(F.lit(score).alias("score"), value.alias("value")) for score, value in values.items()])))

    def grade(score: str, value: Column) -> Column:
        reached = [F.coalesce(value >= F.col("starts")[score][i], F.lit(False)).cast("int") for i in range(4)]
        return (F.lit(1) + sum(reached)).alias(score)

    return people.crossJoin(F.broadcast(fifth_starts(stacked))).select(*people.columns, *[grade(score, value) for score, value in values.items()])


def fifth_starts(rows: DataFrame) -> DataFrame:
    """One row with ``starts``: for each ``score``, the smallest values that at least 1, 2, 3 and 4 fifths of its rows lie strictly below.

    NULL is below every ``value``; a start is NULL if no value reaches it.  Rows
    are counted per value first, all scores at once.  Estimated quantiles only
    deal the values into ranges that are ranked side by side; the result is exact.
    """
    counted = rows.groupBy("score", "value").agg(F.count(F.lit(1)).alias("rows"))
    cuts = counted.groupBy("score").agg(F.percentile_approx("value", [i / RANK_PARTS for i in range(1, RANK_PARTS)], 10_000).alias("cuts"))
    part = F.coalesce(F.size(F.filter("cuts", lambda cut: cut <= F.col("value"))), F.lit(0))
    # There is one row per score to send along.
    dealt = counted.join(F.broadcast(cuts), "score").select("score", "value", "rows", part.alias("part"))
    earlier = Window.partitionBy("score").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("score", "part").agg(F.sum("rows").alias("in_part"))
    parts = parts.select("score", "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"), F.sum("in_part").over(Window.partitionBy("score")).alias("total"))
    within = Window.partitionBy("score", "part").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce("rows_before", F.lit(0))
    ranked = dealt.withColumn("rows_before", F.sum("rows").over(within)).join(F.broadcast(parts), ["score", "part"])
    starts = ranked.groupBy("score").agg(F.array(*[F.min(F.when(5 * below >= k * F.col("total"), F.col("value"))) for k in range(1, 5)]).alias("starts"))
    return starts.agg(F.map_from_entries(F.collect_list(F.struct("score", "starts"))).alias("starts"))


@F.pandas_udf(ArrayType(StringType()))
def _composed(terms: pd.Series) -> pd.Series:
    """Distinct terms with accents in composed form."""
    return terms.map(lambda found: sorted({unicodedata.normalize("NFC", term) for term in found}))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Each word of review messages with its share of low scores, and how far that exceeds the overall share.

    Messages in plain ASCII, the most, never leave the JVM.
    """
    low = F.col("review_score").isin(1, 2)
    used = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    overall = used.agg(ratio(count_where(low), F.count(F.lit(1))).alias("overall"))
    message = F.col("review_comment_message")
    found = used.select(low.alias("low"), F.array_distinct(F.regexp_extract_all(F.lower(message), F.lit(TERM), 0)).alias("terms"), message.rlike(r"^\p{ASCII}*$").alias("plain"))
    terms = found.where("plain").select("low", "terms").unionByName(found.where("not plain").select("low", _composed("terms").alias("terms")))
    counted = terms.select("low", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), count_where(F.col("low")).alias("low_score_reviews")
    )
    share = ratio(F.col("low_score_reviews"), F.col("reviews"))
    return counted.crossJoin(F.broadcast(overall)).select(
        "term", "reviews", "low_score_reviews", share.alias("low_score_share"), ratio(share, F.col("overall")).alias("lift")
    )


def repeat_purchase_chance(model: Model, model_folder: str) -> DataFrame:
    """Each buyer's chance of buying again within ``REPEAT_DAYS`` days, and whether they did.

    The last ``REPEAT_DAYS`` days of sales only tell who came back; nothing
    else reads them.  The model learns from the same question asked as many
    days earlier, and is stored in ``model_folder``; ``PipelineModel.load``
    reads it to score buyers on later days, described by ``buyers_until``.
    """
    days = _completed_purchases(model).where("purchase_date is not null").select(PERSON, "order_id", "purchase_date").distinct()
    # Stored, since the days are read to find the cut, to learn and to score.
    days = days.checkpoint()
    cut = days.agg(F.date_sub(F.max("purchase_date"), REPEAT_DAYS)).first()[0]
    known = days.where(F.col("purchase_date") <= F.lit(cut))
    returned = days.where(F.col("purchase_date") > F.lit(cut)).select(PERSON).distinct()
    train_repeat_chance(known, cut).write().overwrite().save(model_folder)
    scored = PipelineModel.load(model_folder).transform(buyers_until(known, cut))
    return scored.join(returned.withColumn("returned", F.lit(True)), PERSON, "left").select(
        F.col(PERSON).alias("customer_unique_id"),
        F.coalesce("returned", F.lit(False)).alias("bought_again"),
        vector_to_array("probability")[1].alias("repeat_probability"),
    )


def buyers_until(days: DataFrame, day: date | None) -> DataFrame:
    """What is known on ``day`` of each person who had bought by then, from their orders with purchase dates."""
    people = days.where(F.col("purchase_date") <= F.lit(day)).groupBy(PERSON).agg(
        F.countDistinct("order_id").alias("orders"), F.datediff(F.lit(day), F.max("purchase_date")).alias("days_since")
    )
    return people.select(PERSON, (F.col("orders") - 1).cast("double").alias("more_orders"), F.log1p("days_since").alias("log_days_since"), F.col("days_since").cast("double"))


def train_repeat_chance(days: DataFrame, day: date | None) -> PipelineModel:
    """Logistic regression of who buys again, asked ``REPEAT_DAYS`` days before ``day``.

    Buyers alike in all factors are one weighted row, so training stays small.
    One buyer of each outcome is added, so a few sales without any repeat
    purchase give a small chance, not none.
    """
    earlier = None if day is None else day - timedelta(REPEAT_DAYS)
    came_back = days.where(F.col("purchase_date") > F.lit(earlier)).select(PERSON).distinct().withColumn("label", F.lit(1.0))
    asked = buyers_until(days, earlier).join(came_back, PERSON, "left").fillna(0.0, ["label"])
    alike = asked.groupBy(*REPEAT_FACTORS, "label").agg(F.count("*").cast("double").alias("people"))
    either = days.sparkSession.range(2).select(*[F.lit(0.0).alias(f) for f in REPEAT_FACTORS], F.col("id").cast("double").alias("label"), F.lit(1.0).alias("people"))
    model = LogisticRegression(weightCol="people", regParam=1e-4)
    return Pipeline(stages=[VectorAssembler(inputCols=REPEAT_FACTORS, outputCol="features"), model]).fit(alike.union(either))
