"""A current-status table of incident outcomes, merged one month at a time.

The table is a batch log (``plans.logtable``) whose batch number is the
merged month's number: merging a month writes the keys it inserts or
changes, reading only months merged before it, so merging the same month
again replaces its own batch and changes nothing. The status of a key is its
row from the latest batch that wrote it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crimescope.functions.months import is_valid_month
from crimescope.operators.reconcile import JOIN_KEYS
from crimescope.plans.logtable import BATCH, latest_rows, read_log, write_batch
from crimescope.plans.workspace import new_work_dir

STATUS_SCHEMA = StructType([
    StructField("crimeId", StringType()), StructField("districtName", StringType()),
    StructField("latestMonth", StringType()), StructField("latestOutcome", StringType()),
    StructField("updates", LongType()),
])


def considered(outcomes: DataFrame) -> DataFrame:
    """Feed-shaped outcome rows with an id, an outcome and a valid month."""
    return outcomes.where(
        F.col("crimeId").isNotNull() & F.col("lastOutcome").isNotNull() & is_valid_month(F.col("month"))
    )


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*JOIN_KEYS).agg(
        F.max(F.struct(F.col("month").alias("m"), F.col("lastOutcome").alias("o"))).alias("_s")
    ).select(*JOIN_KEYS, F.col("_s.m").alias("latestMonth"), F.col("_s.o").alias("latestOutcome"))


def load_history(outcomes: DataFrame, table: str, through_month: str) -> None:
    """Builds the table from all outcomes up to ``through_month`` as one batch."""
    history = _latest(considered(outcomes).where(F.col("month") <= through_month))
    write_batch(history.withColumn("updates", F.lit(0).cast("long")), table, _batch_of(through_month))


def _batch_of(month: str) -> int:
    year, mon = month.split("-")
    return int(year) * 12 + int(mon) - 1


def merge_month(outcomes: DataFrame, table: str, month: str) -> None:
    """Merges one month's outcomes: new keys inserted, keys whose new month is
    at least the stored month updated; every key with rows counts an update."""
    spark = outcomes.sparkSession
    batch = _batch_of(month)
    incoming = _latest(considered(outcomes).where(F.col("month") == month)).select(
        *JOIN_KEYS, F.col("latestMonth").alias("newMonth"), F.col("latestOutcome").alias("newOutcome")
    )
    # Only the stored rows of the incoming keys are resolved, not the whole table.
    earlier = read_log(spark, table, STATUS_SCHEMA).where(F.col(BATCH) < batch)
    stored = latest_rows(earlier.join(incoming.select(*JOIN_KEYS), JOIN_KEYS, "left_semi"), JOIN_KEYS)
    merged = incoming.join(stored, JOIN_KEYS, "left")
    take_new = F.col("latestMonth").isNull() | (F.col("newMonth") >= F.col("latestMonth"))
    changed = merged.select(
        *JOIN_KEYS,
        F.when(take_new, F.col("newMonth")).otherwise(F.col("latestMonth")).alias("latestMonth"),
        F.when(take_new, F.col("newOutcome")).otherwise(F.col("latestOutcome")).alias("latestOutcome"),
        (F.coalesce(F.col("updates"), F.lit(0).cast("long")) + 1).alias("updates"),
    )
    write_batch(changed, table, batch)


def read_status(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(read_log(spark, table, STATUS_SCHEMA), JOIN_KEYS)


def by_month(outcomes: DataFrame) -> DataFrame:
    """The considered outcomes, written once with a folder per month, so that
    each merge reads its own month alone. A busy month is written by several tasks."""
    rows = considered(outcomes).select(*JOIN_KEYS, "lastOutcome", "month")
    path = new_work_dir(outcomes.sparkSession, "outcomes-by-month")
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return outcomes.sparkSession.read.schema(rows.schema).parquet(path)


def merge_outcome_status(outcomes: DataFrame, table: str, history_through: str) -> DataFrame:
    """Builds the status table from outcomes up to ``history_through``, then
    merges every later month that has outcomes, in order; returns the final table."""
    staged = by_month(outcomes)
    load_history(staged, table, history_through)
    for row in staged.where(F.col("month") > history_through).select("month").distinct().orderBy("month").collect():
        merge_month(staged, table, row.month)
    return read_status(outcomes.sparkSession, table)
