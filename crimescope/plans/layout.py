"""The crimes table laid out by incident month and district for pruned reads.

Rows are stored under ``monthPartition=<month>/districtPartition=<district>``
folders. The partition columns are copies: Spark stores a null or empty
partition value in one default folder and reads it back as null, so the true
``month`` and ``districtName`` stay in the files, and the folder values only
serve pruning. Writing replaces only the partitions present in the new rows.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crimescope.schemas import CRIMES_COLUMNS

CRIMES_BY_MONTH_COLUMNS = CRIMES_COLUMNS + ["month"]
PARTITIONS = ["monthPartition", "districtPartition"]
CRIMES_BY_MONTH_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in CRIMES_BY_MONTH_COLUMNS + PARTITIONS]
)


def write_crimes_by_month(crimes: DataFrame, path: str) -> None:
    """Stores crimes rows (with ``month``) partitioned by month and district.

    Rows are clustered by their partition before writing, so each task writes
    few partitions and each partition gets few files. Adaptive execution cuts
    large partitions (a busy district's month) and merges small ones to its
    advisory size, from the sizes of the shuffle itself: the crimes are computed
    once.
    """
    laid = crimes.select(
        *CRIMES_BY_MONTH_COLUMNS,
        F.col("month").alias("monthPartition"), F.col("districtName").alias("districtPartition"),
    )
    (
        laid.hint("rebalance", *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def read_crimes_by_month(spark: SparkSession, path: str, month: Optional[str] = None,
                         district: Optional[str] = None) -> DataFrame:
    """Reads the table back as text, optionally for one month and/or district.

    The filters on the folder values prune partitions; the filters on the
    stored values keep the answer exact.
    """
    df = spark.read.schema(CRIMES_BY_MONTH_SCHEMA).option("basePath", path).parquet(path)
    if month is not None:
        df = df.where((F.col("monthPartition") == month) & (F.col("month") == month))
    if district is not None:
        df = df.where((F.col("districtPartition") == district) & (F.col("districtName") == district))
    return df.select(*CRIMES_BY_MONTH_COLUMNS)
