"""Session settings for large runs.

The plans rely on adaptive execution: shuffles start with enough partitions
for the input and are coalesced at run time, skewed join partitions are split,
and a join side is broadcast only when its measured size is small. These
values are a starting point for feed volumes in the tens of terabytes.
"""

import math

from pyspark.sql import SparkSession

ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict:
    """Settings for a run reading about ``input_bytes`` of feed data on ``cores`` cores."""
    shuffle_partitions = max(2 * cores, math.ceil(input_bytes / ADVISORY_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        # Static broadcasts only for small sides; adaptive execution may still
        # broadcast a side whose measured size is below its own threshold.
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict) -> None:
    """Sets runtime SQL settings on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
