"""Streams of delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def delivered_files(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 50) -> DataFrame:
    """Rows of the Parquet files delivered to ``folder``, oldest file first.

    Files are taken in order of modification time, ``files_per_batch`` at a
    time. Age does not exclude a file: a late delivery is still read.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


# Settings read once when a streaming query starts; the number of shuffle
# partitions also fixes the number of state partitions in its checkpoint.
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_until_caught_up(writer, checkpoint: str, spark: SparkSession = None, state_partitions: int = None):
    """Starts ``writer`` with ``checkpoint``, processes all delivered data, and waits.

    ``state_partitions`` sets the shuffle (and state) partitions of a query's
    first run; a restarted query keeps the count stored in its checkpoint. The
    session's own setting is restored as soon as the query has started.
    """
    previous = None
    if state_partitions is not None:
        previous = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(_SHUFFLE_PARTITIONS, previous)
    query.awaitTermination()
    return query
