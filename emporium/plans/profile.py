"""Profile of every column of the raw tables, to see gaps, odd spellings and dominant values before a build."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMN = ["table_name", "column_name"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, the most frequent value's rows, and extremes.

    ``cleaned_values`` counts the distinct texts that are left without spaces
    around them and in lower case: if it is below ``distinct_values``, a value
    is written in several ways.

    The columns of all tables are turned into rows of column and value and
    counted together, so there are two shuffles however many columns there
    are, and a frequent value is one row per task.
    """
    values, extremes = [], []
    for name, table in tables.items():
        texts = {column for column, kind in table.dtypes if kind == "string"}
        cells = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(c in texts).alias("is_text"), F.col(c).cast("string").alias("value")
            )
            for c in table.columns
        ]
        values.append(table.select(F.inline(F.array(*cells))))
        # Numbers and times are compared as such, and written as text afterwards.
        ends = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count("*").alias("row_count"),
                         F.min(c).cast("string").alias("lowest_value"), F.max(c).cast("string").alias("highest_value")) for c in table.columns]
        extremes.append(table.agg(F.array(*ends).alias("ends")).select(F.inline("ends")))
    counted = reduce(DataFrame.union, values).groupBy(*COLUMN, "is_text", "value").agg(F.count("*").alias("rows"))
    cleaned = F.lower(F.trim("value"))
    spellings = counted.where("value is not null").groupBy(*COLUMN, "is_text", F.when(F.col("is_text"), cleaned).otherwise(F.col("value")).alias("cleaned")).agg(
        F.count("*").alias("values"), F.max("rows").alias("top"), F.sum("rows").alias("filled")
    )
    columns = spellings.groupBy(*COLUMN).agg(
        F.sum("values").alias("distinct_values"), F.count("*").alias("cleaned_values"), F.max("top").alias("top_value_rows"), F.sum("filled").alias("filled")
    )
    texts = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name")) for name, table in tables.items() for c, kind in table.dtypes if kind == "string"]
    none = F.lit(0).cast("long")
    return reduce(DataFrame.union, extremes).join(columns, COLUMN, "left").select(
        *COLUMN,
        "row_count",
        (F.col("row_count") - F.coalesce("filled", none)).alias("null_rows"),
        F.coalesce("distinct_values", none).alias("distinct_values"),
        F.when(F.struct(*COLUMN).isin(*texts), F.coalesce("cleaned_values", none)).alias("cleaned_values"),
        F.coalesce("top_value_rows", none).alias("top_value_rows"),
        "lowest_value",
        "highest_value",
    )
