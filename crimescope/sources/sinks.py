"""Sinks: the crimes table and single-file JSON Lines reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crimescope.schemas import CRIMES

#: Incident ids, random hexadecimal digits, fill most of a stored feed row. This
#: codec halves them; Spark's default for Parquet stores them as they are.
COMPRESSION = "zstd"


def write_crimes(crimes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Stores the crimes table as unpartitioned Parquet.

    By default a second write to the same path fails, so an existing table is
    never silently replaced. The table is written by as many tasks as the plan
    has partitions; it is never funnelled through one writer.
    """
    crimes.write.mode(mode).parquet(path, compression=COMPRESSION)


def read_crimes(spark: SparkSession, path: str) -> DataFrame:
    """Opens a stored crimes table with its fixed all-text schema."""
    return spark.read.schema(CRIMES).parquet(path)


def write_single_json(report: DataFrame, path: str) -> None:
    """Writes a report as one JSON Lines part file in the folder ``path``.

    Earlier output at the path is replaced. Null fields are left out of each
    object, so a row whose only field is null is written as ``{}``. Row order is
    kept, since the report's partitions are concatenated in order. Only reports,
    whose size is bounded by the number of districts and crime types, go
    through this single writer.
    """
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", True).json(path)


def read_single_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a JSON Lines report back with an explicit schema, nulls included."""
    return spark.read.schema(schema).json(path)
