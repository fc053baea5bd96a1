"""Reports over the crimes table.

Counts are counts of crimes rows: an incident that matched n outcomes counts n
times. A null crime type is a group of its own; combinations without rows do
not appear. Sorted reports break ties by crime type (nulls first) so that the
order is repeatable.
"""

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.plans.workspace import stored


def crime_types(crimes: DataFrame) -> DataFrame:
    """Each crime type once, compared exactly; null is a value of its own."""
    return crimes.select("crimeType").distinct()


def districts(crimes: DataFrame) -> DataFrame:
    """Each district once, compared exactly."""
    return crimes.select("districtName").distinct()


def filter_district(crimes: DataFrame, district: Optional[str]) -> DataFrame:
    """Keeps one district, matched exactly, when one is given; otherwise all rows.

    An empty string is a real filter value; only ``None`` means no filter.
    """
    if district is None:
        return crimes
    return crimes.where(F.col("districtName") == F.lit(district))


def count_by_district_type(crimes: DataFrame) -> DataFrame:
    """Rows per district and crime type."""
    return crimes.groupBy("districtName", "crimeType").count()


def count_by_type(crimes: DataFrame) -> DataFrame:
    """Rows per crime type over all districts."""
    return crimes.groupBy("crimeType").count()


def sort_district_counts(counts: DataFrame) -> DataFrame:
    """District ascending, then count descending, ties by crime type."""
    return counts.orderBy(
        F.col("districtName").asc(), F.col("count").desc(), F.col("crimeType").asc_nulls_first()
    )


def sort_type_counts(counts: DataFrame) -> DataFrame:
    """Count descending, ties by crime type."""
    return counts.orderBy(F.col("count").desc(), F.col("crimeType").asc_nulls_first())


def district_crime_report(crimes: DataFrame, district: Optional[str] = None) -> DataFrame:
    """Crime types by frequency, for one district or for each."""
    return sort_district_counts(count_by_district_type(filter_district(crimes, district)))


def crime_type_report(crimes: DataFrame) -> DataFrame:
    """Crime types by frequency over all districts."""
    return sort_type_counts(count_by_type(crimes))


def outcome_category_counts(crimes: DataFrame) -> DataFrame:
    """Rows per resolved outcome, most frequent first."""
    return (
        crimes.groupBy("lastOutcome").count()
        .orderBy(F.col("count").desc(), F.col("lastOutcome").asc_nulls_first())
    )


def crime_share_by_district(crimes: DataFrame) -> DataFrame:
    """Each crime type's share of its district's rows.

    The district totals come from a window over the already aggregated counts,
    so the feed is aggregated once and the window sees only districts x types rows.
    """
    counts = count_by_district_type(crimes)
    total = F.sum("count").over(Window.partitionBy("districtName"))
    return counts.withColumn("share", F.col("count") / total)


def outcome_distribution_by_type(crimes: DataFrame) -> DataFrame:
    """How each crime type's rows split across resolved outcomes."""
    counts = crimes.groupBy("crimeType", "lastOutcome").count()
    total = F.sum("count").over(Window.partitionBy("crimeType"))
    return counts.withColumn("share", F.col("count") / total)


def district_type_rank(crimes: DataFrame) -> DataFrame:
    """Districts ranked within each crime type by row count (dense rank)."""
    counts = count_by_district_type(crimes)
    by_type = Window.partitionBy("crimeType")
    return counts.select(
        "crimeType", "districtName", "count",
        F.dense_rank().over(by_type.orderBy(F.col("count").desc())).cast("int").alias("denseRank"),
        (F.col("count") / F.sum("count").over(by_type)).alias("shareOfType"),
    )


def district_type_pivot(crimes: DataFrame, crime_type_values: Optional[list] = None) -> DataFrame:
    """One row per district, one count column per crime type (0 where none).

    Pass ``crime_type_values`` to fix the columns; otherwise the counts are
    stored and the distinct types are read from them first (a short list, as
    for any pivot), so that the crimes are read once. Each column is a
    conditional sum over the aggregated counts. Its name is the type text;
    types that differ only in case or trailing space would clash as column
    names in a case-insensitive session, so later ones get a ``#2``, ``#3``
    suffix, and a null type is the column ``null``.
    """
    counts = count_by_district_type(crimes)
    if crime_type_values is None:
        counts = stored(counts, "typeCounts")
        crime_type_values = sorted(
            (r[0] for r in counts.select("crimeType").distinct().collect()), key=lambda v: (v is not None, v or "")
        )
    seen: dict = {}
    columns = []
    for value in crime_type_values:
        label = "null" if value is None else value
        key = label.strip().lower()
        seen[key] = seen.get(key, 0) + 1
        if seen[key] > 1:
            label = f"{label}#{seen[key]}"
        match = F.col("crimeType").eqNullSafe(F.lit(value).cast("string"))
        columns.append(F.sum(F.when(match, F.col("count")).otherwise(F.lit(0))).alias(label))
    return counts.groupBy("districtName").agg(*columns)


def region_crime_counts(crimes: DataFrame, forces: DataFrame) -> DataFrame:
    """Rows per wider region and crime type.

    A row's force is the one whose slug, hyphens turned into spaces, equals its
    district. The crimes rows are aggregated per district and type before the
    join, so the join sees districts x types rows whatever the feed's size.
    """
    lookup = forces.select(
        F.translate("slug", "-", " ").alias("districtName"), F.col("region_name").alias("regionName")
    ).dropDuplicates(["districtName"])
    counts = count_by_district_type(crimes)
    joined = counts.join(lookup, "districtName", "left")
    return joined.groupBy("regionName", "crimeType").agg(F.sum("count").alias("count"))
