"""Tables kept as a log of batches.

Each batch's rows go to their own ``batchId=<n>`` partition, written with
dynamic partition overwrite: writing batch n again (after a stop, or when a
stream replays a batch) replaces exactly what batch n wrote before, so a
retried batch never doubles rows. Readers resolve the current state from the
log: the sum of all batches for additive tables, or each key's rows from its
latest batch for tables of replaced values.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crimescope.sources.sinks import COMPRESSION

BATCH = "batchId"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Stores ``df`` as batch ``batch_id`` of the log at ``path``, replacing any earlier copy."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path, compression=COMPRESSION)
    )


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches of the log (``schema`` plus ``batchId``); empty if nothing was written yet."""
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_rows(log: DataFrame, keys) -> DataFrame:
    """For each key, the rows written by the latest batch that wrote the key."""
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return log.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest", BATCH)
