"""Checks of the landed feeds: quarantine with reasons, copies, late rows,
force and box mismatches, and the delivery listing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.district import base_name, district_from_path, slug_from_path
from crimescope.functions.geo import degrees
from crimescope.functions.months import is_valid_month, month_index
from crimescope.functions.stats import lower_median
from crimescope.functions.text import is_blank, is_plain_decimal



def bad_coordinates(lat, lon):
    """One of the pair missing, a non-decimal value, or a value out of range."""
    one_missing = lat.isNull() != lon.isNull()
    not_decimal = (lat.isNotNull() & ~is_plain_decimal(lat)) | (lon.isNotNull() & ~is_plain_decimal(lon))
    lat_d, lon_d = degrees(lat), degrees(lon)
    out_of_range = (
        (is_plain_decimal(lat) & ((lat_d < -90) | (lat_d > 90)))
        | (is_plain_decimal(lon) & ((lon_d < -180) | (lon_d > 180)))
    )
    return F.coalesce(one_missing | not_decimal | out_of_range, F.lit(False))


def _reasons(checks):
    """Array of the codes whose check holds; codes are given in sorted order."""
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())


def street_checks():
    c = F.col
    return [
        ("bad_coordinates", bad_coordinates(c("latitude"), c("longitude"))),
        ("bad_file", district_from_path(c("source_file")) == F.lit("")),
        ("bad_month", ~is_valid_month(c("month"))),
        ("missing_crime_type", c("crime_type").isNull() | is_blank(c("crime_type"))),
    ]


def outcome_checks():
    c = F.col
    return [
        ("bad_coordinates", bad_coordinates(c("latitude"), c("longitude"))),
        ("bad_file", district_from_path(c("source_file")) == F.lit("")),
        ("bad_month", ~is_valid_month(c("month"))),
        ("missing_crime_id", c("crime_id").isNull() | is_blank(c("crime_id"))),
        ("missing_outcome", c("outcome_type").isNull() | is_blank(c("outcome_type"))),
    ]


def with_reasons(df: DataFrame, checks) -> DataFrame:
    """All columns unchanged plus ``reasons``, the sorted codes of failed checks."""
    return df.withColumn("reasons", F.coalesce(_reasons(checks), F.array().cast("array<string>")))


def split_valid(df: DataFrame, checks):
    """(passing rows, failing rows with reasons); together they are the input."""
    checked = with_reasons(df, checks)
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    return passing, failing


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per failure reason."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rowCount")
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of two or more equal whole rows (nulls equal), with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_street_rows(street: DataFrame) -> DataFrame:
    """Rows whose month is null or differs from the month their file covers."""
    period = F.substring(base_name(F.col("source_file")), 1, 7)
    rows = street.select(
        F.col("crime_id").alias("crimeId"), "month", period.alias("filePeriod"),
        F.col("source_file").alias("sourceFile"),
    )
    late = rows.where(F.col("month").isNull() | (F.col("month") != F.col("filePeriod")))
    months_late = (month_index(F.col("filePeriod")) - month_index(F.col("month"))).cast("int")
    return late.select("crimeId", "month", "filePeriod", months_late.alias("monthsLate"), "sourceFile")


def _force_lookup(forces: DataFrame) -> DataFrame:
    return forces.select(
        F.col("slug").alias("forceSlug"), "force_name", "min_latitude", "max_latitude",
        "min_longitude", "max_longitude",
    ).dropDuplicates(["forceSlug"])


def force_name_mismatch(street: DataFrame, forces: DataFrame) -> DataFrame:
    """Rows per force file and ``falls_within`` value naming another force (or none)."""
    rows = street.select(slug_from_path(F.col("source_file")).alias("forceSlug"), "falls_within")
    joined = rows.join(_force_lookup(forces), "forceSlug")
    mismatched = joined.where(F.col("falls_within").isNull() | (F.col("falls_within") != F.col("force_name")))
    return mismatched.groupBy("forceSlug", F.col("falls_within").alias("fallsWithin")).agg(
        F.count(F.lit(1)).alias("rowCount")
    )


def coordinates_outside_force(street: DataFrame, forces: DataFrame) -> DataFrame:
    """Rows whose point lies outside the box of the force named in their file.

    ``swapped`` tells whether exchanging latitude and longitude puts the point
    inside the box. Bounds are inclusive.
    """
    located = street.where(is_plain_decimal(F.col("latitude")) & is_plain_decimal(F.col("longitude")))
    rows = located.select(
        "crime_id", "latitude", "longitude", "source_file",
        slug_from_path(F.col("source_file")).alias("forceSlug"),
    )
    joined = rows.join(_force_lookup(forces), "forceSlug")
    lat, lon = degrees(F.col("latitude")), degrees(F.col("longitude"))

    def inside(y, x):
        return (
            (y >= F.col("min_latitude")) & (y <= F.col("max_latitude"))
            & (x >= F.col("min_longitude")) & (x <= F.col("max_longitude"))
        )

    return joined.where(~inside(lat, lon)).select(
        F.col("crime_id").alias("crimeId"),
        F.translate("forceSlug", "-", " ").alias("districtName"),
        "latitude", "longitude", F.col("source_file").alias("sourceFile"),
        inside(lon, lat).alias("swapped"),
    )


def neighbouring_boxes(forces: DataFrame) -> DataFrame:
    """For every force, the boxes of other forces that share a point with its own.

    Boxes are cut into cells of a tenth of a degree, and only boxes with a cell
    in common are compared."""
    cells = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) * 10), F.floor(F.col(high) * 10)))
    box = F.struct("min_latitude", "max_latitude", "min_longitude", "max_longitude").alias("_box")
    placed = forces.select("force_id", box, cells("min_latitude", "max_latitude").alias("_y"), "min_longitude", "max_longitude").select(
        "force_id", "_box", "_y", cells("min_longitude", "max_longitude").alias("_x")
    )
    other = placed.withColumnsRenamed({"force_id": "_other", "_box": "_near"})
    a, b = F.col("_box"), F.col("_near")
    touching = (
        (F.col("force_id") != F.col("_other")) & (a.min_latitude <= b.max_latitude) & (b.min_latitude <= a.max_latitude)
        & (a.min_longitude <= b.max_longitude) & (b.min_longitude <= a.max_longitude)
    )
    pairs = placed.join(other, ["_y", "_x"]).where(touching).select("force_id", "_other", "_near").distinct()
    return pairs.groupBy("force_id").agg(F.collect_list("_near").alias("_neighbours"))


def force_boundary_report(street: DataFrame, forces: DataFrame) -> DataFrame:
    """Per force, where its incidents lie: only in its own box, also in a
    neighbour's, only in a neighbour's, or elsewhere.

    Neighbours are forces whose box shares a point with its own; bounds are
    inclusive. Incidents belong to the force named in their file and need plain
    decimal coordinates. Equal points are counted first. Forces without
    incidents have counts of 0 and null shares.
    """
    located = street.where(is_plain_decimal(F.col("latitude")) & is_plain_decimal(F.col("longitude")))
    points = located.groupBy(
        slug_from_path(F.col("source_file")).alias("slug"),
        degrees(F.col("latitude")).alias("_lat"), degrees(F.col("longitude")).alias("_lon"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    inside = lambda b: F.col("_lat").between(b.min_latitude, b.max_latitude) & F.col("_lon").between(b.min_longitude, b.max_longitude)
    known = forces.join(neighbouring_boxes(forces), "force_id", "left")
    placed = points.join(known, "slug").select(
        "force_id", "_n", (F.col("_lat").between(F.col("min_latitude"), F.col("max_latitude"))
                           & F.col("_lon").between(F.col("min_longitude"), F.col("max_longitude"))).alias("_own"),
        F.coalesce(F.exists("_neighbours", inside), F.lit(False)).alias("_near"),
    )
    own, near = F.col("_own"), F.col("_near")
    parts = {"ownOnly": own & ~near, "shared": own & near, "neighbourOnly": ~own & near, "elsewhere": ~own & ~near}
    counts = placed.groupBy("force_id").agg(
        F.sum("_n").alias("incidents"), *[F.sum(F.when(rule, F.col("_n")).otherwise(0)).alias(name) for name, rule in parts.items()]
    )
    return forces.select("force_id", "slug").join(counts, "force_id", "left").select(
        F.col("force_id").alias("forceId"), F.col("slug").alias("forceSlug"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("incidents", *parts)],
        ((F.col("ownOnly") + F.col("shared")) / F.col("incidents")).alias("ownShare"),
        ((F.col("neighbourOnly") + F.col("shared")) / F.col("incidents")).alias("neighbourShare"),
    )


def file_profile(feed_rows: DataFrame, feed: str) -> DataFrame:
    """Per source file of one feed: rows, rows without id, distinct ids, repeated rows.

    Whole rows are counted first (copies collapse map-side); every figure is
    then derived from those counts in one aggregation per file.
    """
    whole = feed_rows.groupBy(*feed_rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = whole.groupBy("source_file").agg(
        F.sum("_copies").alias("rowCount"),
        F.sum(F.when(F.col("crime_id").isNull(), F.col("_copies")).otherwise(0)).alias("nullIdRows"),
        F.count_distinct("crime_id").alias("distinctIds"),
        F.count(F.lit(1)).alias("distinctRows"),
    )
    return per_file.select(
        F.col("source_file").alias("filePath"), F.lit(feed).alias("feed"),
        "rowCount", "nullIdRows", "distinctIds",
        (F.col("rowCount") - F.col("distinctRows")).alias("repeatedRows"),
    )


def feed_file_profile(feed_files: DataFrame, street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every listed file and every unlisted file found in a feed, profiled."""
    found = file_profile(street, "street").unionByName(file_profile(outcomes, "outcomes"))
    listed = feed_files.select(F.col("file_path").alias("filePath"), "feed").distinct().withColumn("listed", F.lit(True))
    joined = listed.join(found, ["filePath", "feed"], "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "filePath", "feed", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("rowCount", "nullIdRows", "distinctIds", "repeatedRows")],
    )


def missing_feed_months(feed_files: DataFrame, forces: DataFrame) -> DataFrame:
    """Force, month and feed combinations for which no file was delivered.

    Months run over the whole span of the listing. The calendar is generated
    per force with ``sequence`` over the listing's first and last month, read
    as scalar subqueries, so no cross join is planned.
    """
    span = feed_files.select(month_index(F.col("period")).alias("m"))
    first = span.select(F.min("m")).scalar()
    last = span.select(F.max("m")).scalar()
    expected = forces.select(
        F.col("slug").alias("forceSlug"),
        F.explode(F.sequence(first, last)).alias("m"),
    ).select(
        "forceSlug",
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int")).alias("period"),
        F.explode(F.array(F.lit("street"), F.lit("outcomes"))).alias("feed"),
    )
    delivered = feed_files.select(F.col("force_slug").alias("forceSlug"), "period", "feed").distinct()
    return expected.join(delivered, ["forceSlug", "period", "feed"], "left_anti")


def delivery_delay_days(period, published_at):
    """Whole days from 00:00 UTC on the first day of the month after ``period``."""
    next_month = F.add_months(F.to_date(F.concat(period, F.lit("-01"))), 1)
    seconds = F.unix_seconds(published_at) - F.unix_date(next_month).cast("long") * 86400
    return F.floor(seconds / 86400).cast("int")


def force_delivery_delays(feed_files: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per force and feed: files, median and largest delay, files later than the limit."""
    delays = feed_files.select(
        F.col("force_slug").alias("forceSlug"), "feed",
        delivery_delay_days(F.col("period"), F.col("published_at")).alias("delayDays"),
    )
    return delays.groupBy("forceSlug", "feed").agg(
        F.count(F.lit(1)).alias("files"),
        lower_median("delayDays").cast("int").alias("medianDelay"),
        F.max("delayDays").alias("maxDelay"),
        F.count(F.when(F.col("delayDays") > late_after_days, F.lit(1))).alias("lateFiles"),
    )
