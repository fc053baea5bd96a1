"""Counts and profiles over the landed street feed (and its lookups).

Inputs are the landed tables as read, with ``districtName`` added where a
district is needed (see ``sources.tables.with_district``). Every profile is an
aggregation with map-side combining; lookups are joined after aggregating, so
a join sees one row per group rather than feed rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions.geo import cell_index
from crimescope.functions.months import is_valid_month
from crimescope.functions.text import canonical_text, is_blank, is_plain_decimal
from crimescope.operators.topk import top_k_with_ties



def monthly_counts(street: DataFrame) -> DataFrame:
    """Street rows per district, month and crime type, values as given."""
    return street.groupBy("districtName", "month", F.col("crime_type").alias("crimeType")).agg(
        F.count(F.lit(1)).alias("count")
    )


def distinct_incident_counts(street: DataFrame) -> DataFrame:
    """Rows and distinct incidents per district and crime type.

    An incident is a distinct non-null id; every row without an id counts as
    an incident of its own.
    """
    return street.groupBy("districtName", F.col("crime_type").alias("crimeType")).agg(
        F.count(F.lit(1)).alias("streetRows"),
        (F.count_distinct("crime_id") + F.count(F.when(F.col("crime_id").isNull(), F.lit(1)))).alias("incidents"),
    )


def count_cube(street: DataFrame) -> DataFrame:
    """Row counts with subtotals over every subset of district, crime type and year.

    ``groupingId`` has bit 4 for a rolled-up district, 2 for crime type and 1
    for year, so a subtotal's null is told apart from a real null.
    """
    year = F.when(is_valid_month(F.col("month")), F.substring("month", 1, 4).cast("int"))
    # Counted first, so that only counts are repeated for each subtotal.
    base = street.groupBy("districtName", F.col("crime_type").alias("crimeType"), year.alias("year")).agg(F.count(F.lit(1)).alias("n"))
    return base.cube("districtName", "crimeType", "year").agg(
        F.grouping_id().cast("int").alias("groupingId"), F.sum("n").alias("count")
    ).select("districtName", "crimeType", "year", "groupingId", "count")


def top_crime_types_per_district(street: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent non-null crime types of each district, ties kept."""
    counts = (
        street.where(F.col("crime_type").isNotNull())
        .groupBy("districtName", F.col("crime_type").alias("crimeType")).agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_with_ties(counts, ["districtName"], ["crimeType"], "count", k).select(
        "districtName", "crimeType", "count", "rank"
    )


def top_lsoa_hotspots(street: DataFrame, k: int = 10) -> DataFrame:
    """The k small areas with most rows of each crime type, ties kept."""
    counts = (
        street.where(F.col("crime_type").isNotNull() & F.col("lsoa_code").isNotNull())
        .groupBy(F.col("crime_type").alias("crimeType"), F.col("lsoa_code").alias("lsoaCode"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_with_ties(counts, ["crimeType"], ["lsoaCode"], "count", k).select(
        "crimeType", "lsoaCode", "count", "rank"
    )


def lsoa_crime_counts(street: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows per small-area code and crime type, with the code's listed name."""
    counts = street.groupBy(F.col("lsoa_code").alias("lsoaCode"), F.col("crime_type").alias("crimeType")).agg(
        F.count(F.lit(1)).alias("count")
    )
    names = areas.select(F.col("lsoa_code").alias("lsoaCode"), F.col("lsoa_name").alias("listedName"))
    names = names.dropDuplicates(["lsoaCode"])
    return counts.join(names, "lsoaCode", "left").select(
        "lsoaCode", "crimeType", "count", "listedName"
    )


def unknown_lsoa_codes(street: DataFrame, outcomes: DataFrame, areas: DataFrame) -> DataFrame:
    """Feed rows per small-area code that the area list does not hold."""
    known = areas.select(F.col("lsoa_code").alias("lsoaCode")).distinct()

    def per_feed(df, feed):
        return (
            df.where(F.col("lsoa_code").isNotNull())
            .groupBy(F.col("lsoa_code").alias("lsoaCode")).agg(F.count(F.lit(1)).alias("rowCount"))
            .select(F.lit(feed).alias("feed"), "lsoaCode", "rowCount")
        )

    counts = per_feed(street, "street").unionByName(per_feed(outcomes, "outcomes"))
    return counts.join(known, "lsoaCode", "left_anti").select("feed", "lsoaCode", "rowCount")


def lsoa_name_conflicts(street: DataFrame, outcomes: DataFrame, areas: DataFrame) -> DataFrame:
    """Small-area codes seen with two or more names in the feeds or the area list."""
    pairs = (
        street.select("lsoa_code", "lsoa_name").distinct()
        .unionByName(outcomes.select("lsoa_code", "lsoa_name").distinct())
        .unionByName(areas.select("lsoa_code", "lsoa_name"))
        .where(F.col("lsoa_code").isNotNull() & F.col("lsoa_name").isNotNull())
        .distinct()
    )
    conflicts = pairs.groupBy(F.col("lsoa_code").alias("lsoaCode")).agg(
        F.sort_array(F.collect_list("lsoa_name")).alias("names")
    ).where(F.size("names") >= 2)
    listed = areas.select(F.col("lsoa_code").alias("lsoaCode"), F.col("lsoa_name").alias("listedName"))
    listed = listed.dropDuplicates(["lsoaCode"])
    return conflicts.join(listed, "lsoaCode", "left").select("lsoaCode", "names", "listedName")


def crime_type_variants(street: DataFrame) -> DataFrame:
    """Each raw crime type spelling with its canonical form and row count."""
    raw = street.where(F.col("crime_type").isNotNull()).groupBy(F.col("crime_type").alias("crimeType")).agg(
        F.count(F.lit(1)).alias("rowCount")
    )
    with_canon = raw.withColumn("canonicalType", canonical_text(F.col("crimeType")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonicalType"))
    return with_canon.select("crimeType", "canonicalType", "rowCount", variants.alias("variants"))


def column_null_profile(tables: dict) -> DataFrame:
    """Nulls, blank texts and distinct values of every column of every table.

    ``tables`` maps a table name to its DataFrame. Each table is read once: one
    aggregation computes all columns' figures (Spark expands the distinct
    counts into one shuffle keyed by column and value).
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("rowCount")]
        for field in df.schema.fields:
            c = F.col(field.name)
            text = field.dataType.typeName() == "string"
            aggs += [
                F.count(F.when(c.isNull(), F.lit(1))).alias(f"n::{field.name}"),
                (F.count(F.when(is_blank(c), F.lit(1))) if text else F.lit(0).cast("long")).alias(f"b::{field.name}"),
                F.count_distinct(c).alias(f"d::{field.name}"),
            ]
        wide = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(f.name).alias("columnName"),
                F.col(f"`n::{f.name}`").alias("nullCount"),
                F.col(f"`b::{f.name}`").alias("blankCount"),
                F.col(f"`d::{f.name}`").alias("distinctCount"),
            )
            for f in df.schema.fields
        ])
        long = wide.select(F.lit(name).alias("tableName"), "rowCount", F.explode(rows).alias("c")).select(
            "tableName", "c.columnName", "rowCount", "c.nullCount", "c.blankCount", "c.distinctCount"
        )
        out = long if out is None else out.unionByName(long)
    return out


def grid_cell_counts(street: DataFrame) -> DataFrame:
    """Rows per district, crime type and 0.01-degree cell of plain decimal points."""
    located = street.where(is_plain_decimal(F.col("latitude")) & is_plain_decimal(F.col("longitude")))
    return located.groupBy(
        "districtName", F.col("crime_type").alias("crimeType"),
        cell_index(F.col("latitude")).alias("cellRow"), cell_index(F.col("longitude")).alias("cellCol"),
    ).agg(F.count(F.lit(1)).alias("count"))


def repeat_locations(street: DataFrame, min_rows: int = 5) -> DataFrame:
    """Points with at least ``min_rows`` rows in one month of a district."""
    located = street.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        located.groupBy("districtName", "month", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("rowCount"), F.count_distinct("crime_type").alias("crimeTypes"))
        .where(F.col("rowCount") >= min_rows)
    )


def crime_type_first_seen(street: DataFrame) -> DataFrame:
    """When each crime type spelling appears: first and last valid month,
    rows and districts, with its canonical form.

    Shows when a new category or a stray spelling entered the feed, and
    whether a variant is confined to a few districts.
    """
    from crimescope.functions.months import is_valid_month

    rows = street.where(F.col("crime_type").isNotNull())
    valid_month = F.when(is_valid_month(F.col("month")), F.col("month"))
    return rows.groupBy(F.col("crime_type").alias("crimeType")).agg(
        F.min(valid_month).alias("firstMonth"),
        F.max(valid_month).alias("lastMonth"),
        F.count(F.lit(1)).alias("rowCount"),
        F.count_distinct("districtName").alias("districts"),
    ).select(
        "crimeType", canonical_text(F.col("crimeType")).alias("canonicalType"),
        "firstMonth", "lastMonth", "rowCount", "districts",
    )
