"""Monthly series per district and crime type: gaps filled, rolling totals,
changes, anomalies and forecasts.

Series are built from aggregated counts (districts x types x months rows),
never from feed rows, so the windows below partition small inputs. Calendars
are generated with ``sequence`` over month numbers read as scalar subqueries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions.months import month_from_index, month_index



def valid_month_rows(street: DataFrame) -> DataFrame:
    """Street rows with a valid month, as district, crime type and month number."""
    return street.select(
        "districtName", F.col("crime_type").alias("crimeType"), month_index(F.col("month")).alias("m")
    ).where(F.col("m").isNotNull())


def filled_monthly_counts(street: DataFrame) -> DataFrame:
    """Every (district, crime type) pair present and every month of the global
    range, with ``monthCount`` (0 for empty months) and month number ``m``."""
    rows = valid_month_rows(street)
    counts = rows.groupBy("districtName", "crimeType", "m").agg(F.count(F.lit(1)).alias("monthCount"))
    # Read from the counts, so the subqueries reuse the counts' shuffle.
    first = counts.select(F.min("m")).scalar()
    last = counts.select(F.max("m")).scalar()
    pairs = counts.select("districtName", "crimeType").distinct()
    grid = pairs.select("districtName", "crimeType", F.explode(F.sequence(first, last)).alias("m"))
    found = counts.select(
        F.col("districtName").alias("_d"), F.col("crimeType").alias("_t"), F.col("m").alias("_m"), "monthCount"
    )
    # Null crime types are a group of their own, so join with null-safe equality.
    joined = grid.join(
        found,
        (F.col("districtName") == F.col("_d")) & F.col("crimeType").eqNullSafe(F.col("_t")) & (F.col("m") == F.col("_m")),
        "left",
    )
    return joined.select(
        "districtName", "crimeType", "m",
        F.coalesce(F.col("monthCount"), F.lit(0).cast("long")).alias("monthCount"),
    )


def rolling_twelve_month_counts(street: DataFrame) -> DataFrame:
    """Monthly count and trailing twelve-month total per district and type."""
    filled = filled_monthly_counts(street)
    trailing = Window.partitionBy("districtName", "crimeType").orderBy("m").rowsBetween(-11, 0)
    return filled.select(
        "districtName", "crimeType", month_from_index(F.col("m")).alias("month"), "monthCount",
        F.sum("monthCount").over(trailing).alias("trailing12"),
    )


def anomalous_months(street: DataFrame, threshold: int = 3) -> DataFrame:
    """Months whose count is more than ``threshold`` standard deviations from
    the mean of the twelve months before it (population deviation, sd > 0).

    The test is done in exact integer arithmetic on the window's sum S and sum
    of squares Q: |x - S/12| > t * sd  <=>  (12x - S)^2 > t^2 * (12Q - S^2),
    so counts lying exactly on the limit are never flagged by rounding.
    """
    filled = filled_monthly_counts(street)
    previous = Window.partitionBy("districtName", "crimeType").orderBy("m").rowsBetween(-12, -1)
    x = F.col("monthCount")
    stats = filled.select(
        "districtName", "crimeType", "m", "monthCount",
        F.count(F.lit(1)).over(previous).alias("_n"),
        F.sum(x).over(previous).cast("decimal(38,0)").alias("_s"),
        F.sum(x * x).over(previous).cast("decimal(38,0)").alias("_q"),
    )
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    gap = F.col("_n") * x - F.col("_s")
    flagged = stats.where((F.col("_n") == 12) & (spread > 0) & (gap * gap > threshold * threshold * spread))
    mean = F.col("_s").cast("double") / 12
    sd = F.sqrt(spread.cast("double")) / 12
    return flagged.select(
        "districtName", "crimeType", month_from_index(F.col("m")).alias("month"), "monthCount",
        mean.alias("mean"), sd.alias("sd"), ((x - mean) / sd).alias("zScore"),
    )


def month_over_month_change(street: DataFrame) -> DataFrame:
    """Per district, every month from its first to its last: count and change."""
    rows = valid_month_rows(street)
    counts = rows.groupBy("districtName", "m").agg(F.count(F.lit(1)).alias("count"))
    spans = counts.groupBy("districtName").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = spans.select("districtName", F.explode(F.sequence("lo", "hi")).alias("m"))
    filled = grid.join(counts, ["districtName", "m"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0).cast("long"))
    )
    prev = F.lag("count").over(Window.partitionBy("districtName").orderBy("m"))
    out = filled.withColumn("previousCount", prev).withColumn("change", F.col("count") - F.col("previousCount"))
    pct = F.when(F.col("previousCount") != 0, F.col("change") / F.col("previousCount"))
    return out.select(
        "districtName", month_from_index(F.col("m")).alias("month"), "count", "previousCount", "change",
        pct.alias("changePct"),
    )


def year_over_year_change(street: DataFrame) -> DataFrame:
    """Per district, crime type and year with rows: count and change from the year before."""
    rows = valid_month_rows(street).withColumn("year", F.floor(F.col("m") / 12).cast("int"))
    counts = rows.groupBy("districtName", "crimeType", "year").agg(F.count(F.lit(1)).alias("count"))
    pair = Window.partitionBy("districtName", "crimeType").orderBy("year")
    ordered = counts.select(
        "*",
        F.lag("year").over(pair).alias("_prevYear"),
        F.lag("count").over(pair).alias("_prevCount"),
    )
    previous = (
        F.when(F.col("_prevYear").isNull(), F.lit(None).cast("long"))
        .when(F.col("_prevYear") == F.col("year") - 1, F.col("_prevCount"))
        .otherwise(F.lit(0).cast("long"))
    )
    out = ordered.withColumn("previousCount", previous)
    pct = F.when(F.col("previousCount") != 0, (F.col("count") - F.col("previousCount")) / F.col("previousCount"))
    return out.select("districtName", "crimeType", "year", "count", "previousCount", pct.alias("changePct"))
