"""Streaming reads of the raw exports under their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.schemas import RAW_SCHEMAS


def stream_path(location: str | Mapping[str, str], table: str) -> str:
    """Where new files of a table arrive.  Under a shared folder this is a
    pattern matching ``{table}.parquet`` (a file or a folder of parts); an
    explicit mapping gives one folder per table."""
    if isinstance(location, Mapping):
        return location[table]
    return f"{location.rstrip('/')}/{{{table}.parquet}}"


def read_stream(
    spark: SparkSession,
    location: str | Mapping[str, str],
    table: str,
    max_files_per_trigger: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """A table as a stream of its files, oldest first; ``schema`` is for tables that aren't raw exports."""
    reader = spark.readStream.schema(schema or RAW_SCHEMAS[table]).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(location, table))
