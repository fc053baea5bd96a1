"""Estimates and samples that stay cheap on very large feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.plans.workspace import stored

# A sketch keeps up to 2 ** 14 hashes: exact below that, within 0.8 per cent (one standard deviation) above.
SKETCH_LOG_SIZE = 14
# Slices of the random line on which the rows of a district are counted.
SAMPLE_SLICES = 1000


def approx_distinct_incidents(street: DataFrame) -> DataFrame:
    """Distinct incident ids per district and month, estimated with theta sketches.

    One pass with one sketch of bounded size per group. The ids are hashed
    first, since sketches of texts leave out the empty text.
    """
    keyed = street.where(F.col("crime_id").isNotNull())
    sketch = F.theta_sketch_agg(F.xxhash64("crime_id"), SKETCH_LOG_SIZE)
    return keyed.groupBy("districtName", "month").agg(F.theta_sketch_estimate(sketch).alias("approxIncidents"))


def top_locations(street: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least ``min_share`` of their district's located rows.

    Counts per (district, location) are exact and come from a map-side combined
    aggregation; the district totals are summed from those counts and joined
    back (one row per district), so no task has to hold all locations of a busy
    district.
    """
    located = street.where(F.col("location").isNotNull())
    counts = located.groupBy("districtName", "location").agg(F.count(F.lit(1)).alias("approxCount"))
    totals = counts.groupBy("districtName").agg(F.sum("approxCount").alias("_n"))
    joined = counts.join(totals, "districtName")
    return joined.where(F.col("approxCount") >= F.lit(min_share) * F.col("_n")).select(
        "districtName", "location", "approxCount"
    )


def sample_by_district(street: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of each district's rows, drawn at random.

    ``street`` comes from Parquet files. Every row has a place on a line from 0
    to 1, hashed from the seed, its file's name and its number in that file, so
    the sample does not depend on how the files are split between tasks. A first
    pass counts each district's rows per slice of the line and finds the place
    up to which it holds ``fraction`` of them; a second keeps the rows before
    that place. With N rows in a district, the sample misses its target by about
    sqrt(N / SAMPLE_SLICES) / 2 rows. Whole rows are never shuffled.
    """
    number = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    placed = street.select("*", (F.shiftrightunsigned(number, 11) * F.lit(2.0**-53)).alias("_place"))
    slices = placed.groupBy("districtName", F.floor(F.col("_place") * SAMPLE_SLICES).alias("_slice")).agg(F.count(F.lit(1)).alias("_n"))
    district = Window.partitionBy("districtName")
    summed = slices.withColumns({
        "_upto": F.sum("_n").over(district.orderBy("_slice")), "_wanted": F.sum("_n").over(district) * F.lit(fraction),
    })
    # Inside the slice where the target is reached, rows are taken to lie evenly.
    ends = summed.where((F.col("_upto") >= F.col("_wanted")) & (F.col("_upto") - F.col("_n") < F.col("_wanted"))).select(
        F.col("districtName").alias("_district"),
        ((F.col("_slice") + 1 - (F.col("_upto") - F.col("_wanted")) / F.col("_n")) / SAMPLE_SLICES).alias("_end"),
    )
    kept = placed.join(stored(ends, "sampleEnds"), (F.col("districtName") == F.col("_district")) & (F.col("_place") < F.col("_end")))
    return kept.select(*street.columns)
