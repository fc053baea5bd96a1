"""The landed feed tables.

Feeds that have already been landed as Parquet keep one row per CSV data line,
every field as text, plus ``source_file`` (the file's path below the feed root)
and ``published_at``. These helpers give them the same shape as the CSV reader
returns, so every operator works on either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.functions.district import district_from_path
from crimescope.schemas import OUTCOME_RENAMES, STREET_RENAMES

STREET_TABLE = "street_reports"
OUTCOME_TABLE = "outcome_reports"
FEED_FILES_TABLE = "feed_files"
FORCES_TABLE = "forces"
LSOA_TABLE = "lsoa_areas"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_district(df: DataFrame, path_column: str = "source_file") -> DataFrame:
    """Adds ``districtName``, derived from the file path column."""
    return df.withColumn("districtName", district_from_path(F.col(path_column)))


def _renamed(df: DataFrame, renames: dict, extra) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in renames.items()]
    return df.select(*cols, *extra)


def street_from_table(df: DataFrame, keep_source: bool = False) -> DataFrame:
    """Street table rows in the feed shape: twelve feed columns plus ``districtName``."""
    extra = [district_from_path(F.col("source_file")).alias("districtName")]
    if keep_source:
        extra += [F.col("source_file"), F.col("published_at")]
    return _renamed(df, STREET_RENAMES, extra)


def outcomes_from_table(df: DataFrame, keep_source: bool = False) -> DataFrame:
    """Outcome table rows in the feed shape: ten feed columns plus ``districtName``."""
    extra = [district_from_path(F.col("source_file")).alias("districtName")]
    if keep_source:
        extra += [F.col("source_file"), F.col("published_at")]
    return _renamed(df, OUTCOME_RENAMES, extra)


def load_street(spark: SparkSession, root: str) -> DataFrame:
    """The landed street feed in the feed shape."""
    return street_from_table(read_table(spark, root, STREET_TABLE))


def load_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The landed outcomes feed in the feed shape."""
    return outcomes_from_table(read_table(spark, root, OUTCOME_TABLE))
