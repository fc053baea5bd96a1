"""The monthly CSV feeds.

A feed root holds one folder per month, ``<root>/<YYYY-MM>/<YYYY-MM>-<slug>-<feed>.csv``.
Only files exactly one folder below the root whose names end in ``-street.csv``
or ``-outcomes.csv`` are read. Columns are bound by position to a fixed all-text
schema, the header line of each file is skipped (its names are not checked), and
Spark's permissive parsing is kept on purpose: short rows are padded with nulls,
long rows are cut, blank lines are skipped, and empty fields become null.

The district comes from ``_metadata.file_name``, a column of the file scan
itself, so filters on the district can prune files and nothing but native
expressions is evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.functions.district import district_from_file_name
from crimescope.schemas import OUTCOME_COLUMNS, OUTCOMES, STREET, STREET_COLUMNS

STREET_FEED = "street"
OUTCOMES_FEED = "outcomes"


def feed_glob(root: str, feed: str) -> str:
    """Glob of one feed's files: one folder below ``root``, named ``*-<feed>.csv``."""
    return f"{root.rstrip('/')}/*/*-{feed}.csv"


def _month_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly below ``root``; files there are no feed files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [entry.getPath().toString() for entry in found or [] if entry.isDirectory()]


def _csv(spark: SparkSession, root: str, feed: str, files=None) -> DataFrame:
    """One feed's files. Spark is given the month folders, tens of them, and
    picks the files by name; given thousands of files it would first look each
    one up in a job of its own."""
    schema = STREET if feed == STREET_FEED else OUTCOMES
    reader = lambda: spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    if files is not None:
        return reader().csv(files)
    folders = _month_folders(spark, root)
    if folders:
        found = reader().option("pathGlobFilter", f"*-{feed}.csv").csv(folders)
        if found.inputFiles():
            return found
    # Without a file this raises Spark's own error.
    return reader().csv(feed_glob(root, feed))


def _read_feed(spark: SparkSession, root: str, feed: str, columns, files=None, with_source: bool = False) -> DataFrame:
    extra = []
    if with_source:
        # The file's path below the feed root: its month folder and its name.
        extra.append(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("source_file"))
    return _csv(spark, root, feed, files).select(
        *columns, district_from_file_name(F.col("_metadata.file_name")).alias("districtName"), *extra
    )


def list_feed_files(spark: SparkSession, root: str, feed: str) -> list:
    """Full paths of one feed's files below ``root`` (the files a read would take)."""
    return list(_csv(spark, root, feed).inputFiles())


def read_street_csv(spark: SparkSession, root: str, files=None, with_source: bool = False) -> DataFrame:
    """Street feed: the twelve feed columns plus ``districtName``.

    ``files`` restricts the read to the given file paths; ``with_source``
    adds ``source_file``, the file's path below the root.
    """
    return _read_feed(spark, root, STREET_FEED, STREET_COLUMNS, files, with_source)


def read_outcomes_csv(spark: SparkSession, root: str, files=None, with_source: bool = False) -> DataFrame:
    """Outcomes feed: the ten feed columns plus ``districtName``.

    Raises Spark's ``PATH_NOT_FOUND`` error when the root holds no outcomes file.
    """
    return _read_feed(spark, root, OUTCOMES_FEED, OUTCOME_COLUMNS, files, with_source)
