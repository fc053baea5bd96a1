"""The batch jobs: ingest the CSV feeds, export the reports, refresh everything.

Only the sinks trigger Spark actions. Exports return what they wrote, read back
with an explicit schema, so a caller sees exactly what a consumer of the files
will see.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crimescope.operators import reports
from crimescope.operators.reconcile import build_crimes
from crimescope.sources.csv_feeds import read_outcomes_csv, read_street_csv
from crimescope.sources.sinks import read_crimes, read_single_json, write_crimes, write_single_json

CRIME_TYPES_SCHEMA = StructType([StructField("crimeType", StringType(), True)])
DISTRICTS_SCHEMA = StructType([StructField("districtName", StringType(), True)])
COUNTS_BY_DISTRICT_SCHEMA = StructType([
    StructField("districtName", StringType(), True),
    StructField("crimeType", StringType(), True),
    StructField("count", LongType(), True),
])
COUNTS_BY_TYPE_SCHEMA = StructType([
    StructField("crimeType", StringType(), True),
    StructField("count", LongType(), True),
])

# Report names and the file names they are written under.
REPORT_FILES = {
    "crimeTypes": "crimeTypes.json",
    "districts": "districts.json",
    "crimesByDistrict": "crimesByDistrict.json",
    "crimesByCrimeType": "crimesByCrimeType.json",
}


def ingest_crimes(spark: SparkSession, feed_root: str, crimes_path: str,
                  mode: str = "errorifexists") -> DataFrame:
    """Reads both CSV feeds below ``feed_root``, reconciles them and stores the
    crimes table at ``crimes_path``; returns the stored table.

    Fails if ``crimes_path`` exists unless another save ``mode`` is given.
    """
    crimes = build_crimes(read_street_csv(spark, feed_root), read_outcomes_csv(spark, feed_root))
    write_crimes(crimes, crimes_path, mode)
    return read_crimes(spark, crimes_path)


def _export(report: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Writes a report as one JSON Lines file; returns it read back."""
    write_single_json(report, path)
    return read_single_json(report.sparkSession, path, schema)


def export_crime_types(crimes: DataFrame, path: str) -> DataFrame:
    """Writes the distinct crime types as one JSON Lines file; returns it read back."""
    return _export(reports.crime_types(crimes), path, CRIME_TYPES_SCHEMA)


def export_districts(crimes: DataFrame, path: str) -> DataFrame:
    """Writes the distinct districts as one JSON Lines file; returns it read back."""
    return _export(reports.districts(crimes), path, DISTRICTS_SCHEMA)


def export_counts_by_district(crimes: DataFrame, path: str) -> DataFrame:
    """Writes counts per district and type, in report order; returns them read back."""
    return _export(reports.district_crime_report(crimes), path, COUNTS_BY_DISTRICT_SCHEMA)


def export_counts_by_type(crimes: DataFrame, path: str) -> DataFrame:
    """Writes counts per type, most frequent first; returns them read back."""
    return _export(reports.crime_type_report(crimes), path, COUNTS_BY_TYPE_SCHEMA)


def export_district_reports(crimes: DataFrame, path: str) -> DataFrame:
    """Writes each district's counts to its own folder with one part file.

    Folders are ``<path>/districtName=<name>``; each holds the district's rows
    ordered by count descending. Districts are distributed over tasks by a
    range shuffle on the district, and inside a task each district's rows are
    written by one writer, so each folder gets exactly one part file and no
    single task has to hold all districts. Rewriting replaces only the folders
    of the districts written (dynamic partition overwrite).

    Spark writes an empty partition value to its default-partition folder and
    reads that folder back as null. District names are never null (every file
    name yields a text, possibly empty), so a null read back is the empty
    district and is restored as such.

    Returns every file read back, the district taken from its folder as text.
    """
    counts = reports.count_by_district_type(crimes)
    laid_out = counts.repartitionByRange("districtName").sortWithinPartitions(
        "districtName", F.col("count").desc(), F.col("crimeType").asc_nulls_first()
    )
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", True)
        .partitionBy("districtName")
        .json(path)
    )
    return read_district_reports(crimes.sparkSession, path)


def read_district_reports(spark: SparkSession, path: str) -> DataFrame:
    """Reads per-district report folders back, keeping district names as text."""
    schema = StructType([
        StructField("crimeType", StringType(), True),
        StructField("count", LongType(), True),
        StructField("districtName", StringType(), True),
    ])
    back = spark.read.schema(schema).option("basePath", path).json(path)
    return back.select(
        F.coalesce(F.col("districtName"), F.lit("")).alias("districtName"), "crimeType", "count"
    )


def refresh_all_reports(spark: SparkSession, feed_root: str, out_dir: str,
                        run_id: Optional[str] = None) -> DataFrame:
    """Rebuilds the crimes table from the feeds, then writes the four reports.

    The table goes to a new folder, ``<out_dir>/crimes-<run_id>-<attempt>``, and is
    complete before any report is written; the reports come from one scan of that
    table, never from the CSV feeds. Each report replaces its earlier file, and the
    one-row table ``<out_dir>/current`` names the run the reports come from,
    written last. A rerun after a stop therefore leaves no duplicate or
    partial output in the reports; a stopped run's table folder is simply
    never named current. Returns one row per report with the rows it holds.
    """
    import uuid

    run_id = run_id or uuid.uuid4().hex[:12]
    out = out_dir.rstrip("/")
    # A name of its own per attempt, so a stopped run can start again under its id.
    crimes_path = f"{out}/crimes-{run_id}-{uuid.uuid4().hex[:6]}"
    crimes = ingest_crimes(spark, feed_root, crimes_path)
    # Every report follows from the counts per district and type.
    counts_path = f"{crimes_path}-counts"
    reports.count_by_district_type(crimes).write.parquet(counts_path)
    counts = spark.read.schema(COUNTS_BY_DISTRICT_SCHEMA).parquet(counts_path)
    by_type = counts.groupBy("crimeType").agg(F.sum("count").alias("count"))
    made = {
        "crimeTypes": (reports.crime_types(counts), CRIME_TYPES_SCHEMA),
        "districts": (reports.districts(counts), DISTRICTS_SCHEMA),
        "crimesByDistrict": (reports.sort_district_counts(counts), COUNTS_BY_DISTRICT_SCHEMA),
        "crimesByCrimeType": (reports.sort_type_counts(by_type), COUNTS_BY_TYPE_SCHEMA),
    }
    written = {name: _export(report, f"{out}/{REPORT_FILES[name]}", schema) for name, (report, schema) in made.items()}
    spark.range(1).select(F.lit(run_id).alias("runId"), F.lit(crimes_path).alias("crimesPath")).coalesce(1).write.mode(
        "overwrite"
    ).json(f"{out}/current")
    sizes = [
        df.agg(F.count(F.lit(1)).alias("rowCount")).select(F.lit(name).alias("report"), "rowCount")
        for name, df in written.items()
    ]
    result = sizes[0]
    for more in sizes[1:]:
        result = result.unionByName(more)
    return result


def current_crimes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The crimes table of the last completed refresh under ``out_dir``."""
    pointer = spark.read.schema("runId string, crimesPath string").json(f"{out_dir.rstrip('/')}/current").first()
    return read_crimes(spark, pointer.crimesPath)


def quarantine_feed(rows: DataFrame, checks, out: str) -> DataFrame:
    """Checks every row once and writes passing rows to ``<out>/checked=clean``
    and failing rows, with their reasons, to ``<out>/checked=quarantine``.

    Both tables come from one scan and one write, partitioned by the check's
    result; each partition folder reads as a table of its own. Earlier output
    at ``out`` is replaced. The rows per reason go to ``<out>-reasons``.
    Returns the quarantine read back.
    """
    from crimescope.operators import quality

    checked = quality.with_reasons(rows, checks)
    labelled = checked.withColumn(
        "checked", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    labelled.write.mode("overwrite").partitionBy("checked").parquet(out)
    quarantine = read_checked(rows.sparkSession, out, "quarantine", checked.schema)
    quality.reason_counts(quarantine).coalesce(1).write.mode("overwrite").parquet(f"{out.rstrip('/')}-reasons")
    return quarantine


def read_checked(spark: SparkSession, out: str, part: str, schema: StructType) -> DataFrame:
    """One side of a checked feed (``clean`` or ``quarantine``); empty if it has no rows."""
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.schema(schema).parquet(f"{out}/checked={part}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    return df if part == "quarantine" else df.drop("reasons")


def repair_street_feed(street: DataFrame, forces: DataFrame, out: str) -> DataFrame:
    """Writes a repaired copy of the street feed to ``<out>/rows`` and the rows
    per repair to ``<out>/counts``; returns the copy. The feed itself stays."""
    from crimescope.operators import repair

    repaired = repair.repair_street(street, forces)
    repaired.write.mode("overwrite").parquet(f"{out}/rows")
    written = street.sparkSession.read.schema(repaired.schema).parquet(f"{out}/rows")
    repair.repair_counts(written).coalesce(1).write.mode("overwrite").parquet(f"{out}/counts")
    return written


def export_case_files(street: DataFrame, outcomes: DataFrame, path: str) -> DataFrame:
    """Writes one JSON document per incident and line, in place of earlier ones
    at ``path``; returns them read back."""
    from crimescope.operators.case_files import incident_case_files

    documents = incident_case_files(street, outcomes)
    documents.write.mode("overwrite").json(path)
    return street.sparkSession.read.schema(documents.schema).json(path)
