"""Spark settings for running the warehouse at scale.

The jobs rely on adaptive query execution: runtime broadcast of sides that
turn out small, coalescing of small shuffle partitions, and splitting of
skewed join partitions (a hot seller, product or region).  Shuffle
partitions are sized from the input volume so that each starts near the
advisory size and fits executor memory without spilling.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024
# Shuffled bytes per input byte in the widest stage (the fact build):
# Parquet input expands when decoded into rows.
SHUFFLE_EXPANSION = 3.0
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Enough partitions for ~128 MiB each, and at least three waves of the
    cluster's cores so stragglers overlap."""
    by_size = math.ceil(input_bytes * SHUFFLE_EXPANSION / ADVISORY_PARTITION_BYTES)
    return max(3 * cores, by_size)


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for an input of ``input_bytes`` on ``cores`` cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * ADVISORY_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores)),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    }


def build_session(app_name: str, input_bytes: int, cores: int, **extra: str) -> SparkSession:
    """A session configured by :func:`scale_settings`, plus ``extra``."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**scale_settings(input_bytes, cores), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
