"""Areas whose latest months stand out against their own past."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimescope.functions.geo import cell_index, degrees
from crimescope.functions.months import month_index
from crimescope.functions.text import is_plain_decimal
from crimescope.plans.workspace import stored

SIDES = 5
MONTHS = 6
# Scores closer than this share of the best one tie.
TIE = 1e-6


def _spread(cells: DataFrame, axis: str, sums: list[Column]) -> DataFrame:
    """Adds every cell to the squares that begin up to ``side`` - 1 cells before it on ``axis``."""
    moved = cells.withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("side") - 1))).withColumn(axis, F.col(axis) - F.col("_step"))
    return moved.groupBy("districtName", "crimeType", "side", "cellRow", "cellCol").agg(*sums)


def emerging_hotspots(street: DataFrame, sides: int = SIDES, months: int = MONTHS) -> DataFrame:
    """Per district and crime type, the square of grid cells and the number of
    latest months that hold most incidents beyond what to expect (a space-time
    scan statistic).

    A square has up to ``sides`` cells a side; its months end with the latest
    of the district. Expected are the square's incidents of all months times
    the share of these months in the group, so neither a place that is always
    busy nor a general rise stands out. The score is the log-likelihood ratio.
    Of tied windows the smallest, then shortest, then that of the least cell
    counts. Groups without a window above expectation give no row. Rows
    without a valid month or a point on Earth are left out.

    Cells are reduced to running counts first: all months and the latest one,
    two and so on. Squares are sums over rows, then columns, so the work
    follows the number of busy cells, not that of incidents.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    considered = street.withColumn("_m", month_index(F.col("month"))).where(
        F.col("_m").isNotNull() & is_plain_decimal(lat) & is_plain_decimal(lon)
        & degrees(lat).between(-90, 90) & degrees(lon).between(-180, 180)
    )
    group = ["districtName", "crimeType"]
    counts = considered.groupBy(
        "districtName", F.col("crime_type").alias("crimeType"), cell_index(lat).alias("cellRow"), cell_index(lon).alias("cellCol"), "_m"
    ).agg(F.count(F.lit(1)).alias("_n"))
    latest = considered.groupBy("districtName").agg(F.max("_m").alias("_last"))
    recent = [F.sum(F.when(F.col("_m") > F.col("_last") - k, F.col("_n")).otherwise(0)).alias(f"_{k}") for k in range(1, months + 1)]
    names = ["_n", *[f"_{k}" for k in range(1, months + 1)]]
    sums = [F.sum(c).alias(c) for c in names]
    cells = stored(counts.join(latest, "districtName").groupBy(*group, "cellRow", "cellCol").agg(F.sum("_n").alias("_n"), *recent), "busy-cells")

    squares = _spread(_spread(cells.withColumn("side", F.explode(F.sequence(F.lit(1), F.lit(sides)))), "cellRow", sums), "cellCol", sums)
    totals = cells.groupBy(*group).agg(*[F.sum(c).alias(f"_all{c}") for c in names])
    same = F.col("districtName").eqNullSafe(F.col("_d")) & F.col("crimeType").eqNullSafe(F.col("_c"))
    named = totals.withColumnsRenamed({"districtName": "_d", "crimeType": "_c"})
    windows = squares.where(f"_{months} > 0").join(named, same).select(
        *group, "cellRow", "cellCol", "side", F.col("_all_n").alias("_rows"),
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("months"), F.col(f"_{k}").alias("incidents"), (F.col("_n").cast("double") * F.col(f"_all_{k}") / F.col("_all_n")).alias("expected"))
            for k in range(1, months + 1)
        ])).alias("_w"),
    ).select(*group, "cellRow", "cellCol", "side", "_rows", "_w.*").where("incidents > expected")
    rest = F.col("_rows") - F.col("incidents")
    score = F.col("incidents") * F.ln(F.col("incidents") / F.col("expected")) + F.when(
        rest > 0, rest * F.ln(rest / (F.col("_rows") - F.col("expected")))
    ).otherwise(0.0)
    scored = windows.withColumn("score", score).drop("_rows")
    best = scored.groupBy(F.col("districtName").alias("_d"), F.col("crimeType").alias("_c")).agg(F.max("score").alias("_best"))
    place = F.struct("side", "months", "cellRow", "cellCol")
    tied = scored.join(best, same).where(F.col("score") >= F.col("_best") * (1 - TIE))
    chosen = tied.groupBy(*group).agg(F.min_by(F.struct("cellRow", "cellCol", "side", "months", "incidents", "expected", "score"), place).alias("_w"))
    return chosen.select(*group, "_w.*")
