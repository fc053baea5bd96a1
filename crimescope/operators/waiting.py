"""How long incidents wait for an outcome, with open cases allowed for."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions.months import month_index


def outcome_waiting_curve(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of each crime type's incidents still without an outcome after each
    number of months (the product-limit estimate).

    A case is an id, district and crime type, from its earliest valid month. It
    is resolved in the month of its earliest outcome, if not before. A case
    without one is open and counts as waiting up to the latest month of its
    district's outcomes, so incidents too recent to have an outcome do not pass
    for unsolved ones. Returns crimeType, months, atRisk (cases that waited at
    least as long), resolved (in exactly that month) and waitingShare.
    """
    dated = lambda feed: feed.withColumn("_m", month_index(F.col("month"))).where(F.col("_m").isNotNull())
    cases = dated(street).where(F.col("crime_id").isNotNull()).groupBy("crime_id", "districtName", "crime_type").agg(F.min("_m").alias("_start"))
    recorded = dated(outcomes)
    first = recorded.where(F.col("crime_id").isNotNull() & F.col("outcome_type").isNotNull()).groupBy("crime_id", "districtName").agg(
        F.min("_m").alias("_first")
    )
    last = recorded.groupBy("districtName").agg(F.max("_m").alias("_last"))
    waited = cases.join(first, ["crime_id", "districtName"], "left").join(last, "districtName", "left").select(
        F.col("crime_type").alias("crimeType"), F.col("_first").isNotNull().alias("_resolved"),
        F.when(F.col("_first").isNotNull(), F.greatest(F.col("_first") - F.col("_start"), F.lit(0)))
        .otherwise(F.col("_last") - F.col("_start")).cast("int").alias("months"),
    )
    counts = waited.where("months >= 0").groupBy("crimeType", "months").agg(
        F.count(F.lit(1)).alias("_cases"), F.count_if("_resolved").alias("resolved")
    )
    # Windows over at most one row per type and month.
    ahead = Window.partitionBy("crimeType").orderBy("months").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    past = Window.partitionBy("crimeType").orderBy("months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("atRisk", F.sum("_cases").over(ahead)).select(
        "crimeType", "months", "atRisk", "resolved", F.product(1 - F.col("resolved") / F.col("atRisk")).over(past).alias("waitingShare")
    )
