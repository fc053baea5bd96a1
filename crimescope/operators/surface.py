"""A smoothed density map of incidents on the 0.01-degree grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.geo import cell_index, degrees
from crimescope.functions.text import is_plain_decimal

REACH = 3


def density_surface(street: DataFrame, reach: int = REACH) -> DataFrame:
    """Spreads every incident over the cells up to ``reach`` rows and columns
    away, less with distance in either direction, so that densities of a crime
    type sum to its incidents.

    Cells are counted first. Rows and columns are smoothed one after the other
    with whole-number weights, so sums are exact and each cell is copied twice
    2 ``reach`` + 1 times, not that number squared. Rows without a point on
    Earth are left out; districts play no part.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    located = street.where(
        is_plain_decimal(lat) & is_plain_decimal(lon) & degrees(lat).between(-90, 90) & degrees(lon).between(-180, 180)
    )
    cells = located.groupBy(
        F.col("crime_type").alias("crimeType"), cell_index(lat).alias("cellRow"), cell_index(lon).alias("cellCol")
    ).agg(F.count(F.lit(1)).alias("incidents")).withColumn("_weight", F.col("incidents"))
    for axis in ("cellRow", "cellCol"):
        spread = cells.withColumn("_step", F.explode(F.sequence(F.lit(-reach), F.lit(reach)))).select(
            "crimeType", *[(F.col(c) + F.col("_step") if c == axis else F.col(c)).alias(c) for c in ("cellRow", "cellCol")],
            F.when(F.col("_step") == 0, F.col("incidents")).otherwise(0).alias("incidents"),
            (F.col("_weight") * (reach + 1 - F.abs("_step"))).alias("_weight"),
        )
        cells = spread.groupBy("crimeType", "cellRow", "cellCol").agg(F.sum("incidents").alias("incidents"), F.sum("_weight").alias("_weight"))
    return cells.select("crimeType", "cellRow", "cellCol", (F.col("_weight") / (reach + 1) ** 4).alias("density"), "incidents")
