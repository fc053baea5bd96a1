"""Repairs of the street feed that can be made without guessing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.district import slug_from_path
from crimescope.functions.geo import degrees
from crimescope.functions.text import canonical_text, is_plain_decimal
from crimescope.plans.workspace import stored

SLASHED_MONTH = r"^[0-9]{4}/(0[1-9]|1[0-2])\z"


def usual_spellings(street: DataFrame) -> DataFrame:
    """For every crime type as given, the most frequent spelling that differs
    from it in case or white space only; of equally frequent ones the least."""
    raw = street.where(F.col("crime_type").isNotNull()).groupBy("crime_type").agg(F.count(F.lit(1)).alias("_rows"))
    named = raw.withColumn("_canonical", canonical_text(F.col("crime_type")))
    most = named.groupBy("_canonical").agg(F.max("_rows").alias("_rows"))
    usual = named.join(most, ["_canonical", "_rows"]).groupBy("_canonical").agg(F.min("crime_type").alias("_usual"))
    return named.join(usual, "_canonical").select("crime_type", "_usual")


def repair_street(street: DataFrame, forces: DataFrame) -> DataFrame:
    """Every street row with its month, crime type spelling and exchanged
    coordinates put right, and ``repairs``, the sorted names of what changed.

    A month with a slash gets a hyphen. A crime type takes its usual spelling.
    Latitude and longitude change places if only the exchanged point lies in a
    box of the force that the file names. Everything else stays as it is, and a
    repaired feed has nothing left to repair.

    The spellings are few beside the rows, and a handful of them covers most
    rows. They are written first, so that Spark knows their size and brings
    them to the rows, instead of all rows of one crime type to one task.
    """
    boxes = forces.groupBy(F.col("slug").alias("_slug")).agg(
        F.collect_list(F.struct("min_latitude", "max_latitude", "min_longitude", "max_longitude")).alias("_boxes")
    )
    joined = (
        street.withColumn("_slug", slug_from_path(F.col("source_file")))
        .join(stored(usual_spellings(street), "spellings"), "crime_type", "left").join(boxes, "_slug", "left")
    )
    lat, lon = degrees(F.col("latitude")), degrees(F.col("longitude"))
    inside = lambda y, x: F.exists("_boxes", lambda b: y.between(b.min_latitude, b.max_latitude) & x.between(b.min_longitude, b.max_longitude))
    exchanged = F.coalesce(
        is_plain_decimal(F.col("latitude")) & is_plain_decimal(F.col("longitude")) & ~inside(lat, lon) & inside(lon, lat), F.lit(False)
    )
    slashed = F.coalesce(F.col("month").rlike(SLASHED_MONTH), F.lit(False))
    respelt = F.coalesce(F.col("_usual") != F.col("crime_type"), F.lit(False))
    checked = joined.withColumn("_exchanged", exchanged)
    exchanged = F.col("_exchanged")
    names = {"coordinates": exchanged, "crime_type": respelt, "month": slashed}
    repaired = {
        "month": F.when(slashed, F.translate("month", "/", "-")).otherwise(F.col("month")),
        "crime_type": F.coalesce("_usual", "crime_type"),
        "latitude": F.when(exchanged, F.col("longitude")).otherwise(F.col("latitude")),
        "longitude": F.when(exchanged, F.col("latitude")).otherwise(F.col("longitude")),
    }
    return checked.select(
        *[repaired.get(c, F.col(c)).alias(c) for c in street.columns],
        F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in names.items()])).alias("repairs"),
    )


def repair_counts(repaired: DataFrame) -> DataFrame:
    """Rows per repair."""
    return repaired.select(F.explode("repairs").alias("repair")).groupBy("repair").agg(F.count(F.lit(1)).alias("rowCount"))
