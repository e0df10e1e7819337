"""Per-day review counts and average score, kept current as reviews arrive.

The streaming aggregate is keyed by review creation date, so its state and
its complete output are bounded by the number of days, not by the number of
reviews.  Each micro-batch replaces the result table with the complete
aggregate; replaying a batch after a failure rewrites the same table, so a
restart from the checkpoint never double counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.aggregates import ratio
from emporium.streaming.sources import read_stream


def daily_review_scores(reviews: DataFrame) -> DataFrame:
    """Reviews, scored reviews and mean score per creation date (batch or
    stream); a NULL date is its own row and every review row counts."""
    score = F.col("review_score")
    return reviews.groupBy("review_creation_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(score).alias("scored_reviews"),
        F.sum(score).alias("score_total"),
    )


def _finish(agg: DataFrame) -> DataFrame:
    return agg.select(
        "review_creation_date",
        F.col("reviews").cast("bigint").alias("reviews"),
        F.col("scored_reviews").cast("bigint").alias("scored_reviews"),
        ratio(F.col("score_total"), F.col("scored_reviews")).alias("average_score"),
    )


def start_daily_review_scores(
    spark: SparkSession,
    source: str | Mapping[str, str],
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; the result table at ``result_path`` is replaced
    after every micro-batch."""
    stream = read_stream(spark, source, "order_reviews", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _finish(batch).write.mode("overwrite").parquet(result_path)

    writer = (
        daily_review_scores(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_daily_review_scores(
    spark: SparkSession, source: str | Mapping[str, str], folder: str, **options
) -> DataFrame:
    """Process everything available, then return the result table."""
    result = f"{folder}/daily_review_scores"
    query = start_daily_review_scores(spark, source, result, f"{folder}/_checkpoint_reviews", **options)
    query.awaitTermination()
    return spark.read.parquet(result)
