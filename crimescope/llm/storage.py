"""Disk use of long jobs."""

import gc
import time

from pyspark.sql import DataFrame, SparkSession

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame) -> DataFrame:
    """``rows``, read back from a checkpoint. Spark deletes the shuffle files of
    the steps before it as soon as it is written; the session's own setting is
    left as it was."""
    spark = rows.sparkSession
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        # A new DataFrame, since the setting is read when one is made.
        return rows.select("*").checkpoint()
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)


def free_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps whose results are written.

    Its cleaner follows the garbage collection of the JVM, where the DataFrames
    of Python are let go first, then the plans, then the shuffles."""
    for _ in range(3):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.4)
