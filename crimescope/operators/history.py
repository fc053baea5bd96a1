"""Each incident's outcomes over time: latest, as of a month, history, lags.

Outcomes are reduced to one row per incident key (or per key and month)
before they meet the street rows, so the joins are one-to-few and no
incident's outcomes are gathered into one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions.months import is_valid_month, month_index
from crimescope.functions.stats import lower_median
from crimescope.operators.reconcile import JOIN_KEYS



def _keys(df: DataFrame) -> DataFrame:
    return df.where(F.col("crime_id").isNotNull()).withColumnRenamed("crime_id", "crimeId")


def considered_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome rows with an id, an outcome and a valid month."""
    return _keys(outcomes).where(F.col("outcome_type").isNotNull() & is_valid_month(F.col("month")))


def latest_entry():
    """Greatest (month, outcome) pair: the latest month and, among outcomes
    recorded in it, the greatest text, so that ties resolve the same way on
    every run."""
    return F.max(F.struct(F.col("month").alias("m"), F.col("outcome_type").alias("o")))


def latest_per_key(outcomes: DataFrame) -> DataFrame:
    """Per (crimeId, districtName): outcome rows, greatest month and an outcome at it."""
    return outcomes.groupBy(*JOIN_KEYS).agg(
        F.count(F.lit(1)).alias("outcomeRows"), latest_entry().alias("_latest")
    ).select(*JOIN_KEYS, "outcomeRows", F.col("_latest.m").alias("latestMonth"), F.col("_latest.o").alias("latestOutcome"))


def latest_outcome_per_incident(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per incident key with its most recent recorded outcome."""
    incidents = _keys(street).select(*JOIN_KEYS).distinct()
    latest = latest_per_key(considered_outcomes(outcomes))
    joined = incidents.join(latest, JOIN_KEYS, "left")
    return joined.select(
        *JOIN_KEYS, F.coalesce(F.col("outcomeRows"), F.lit(0).cast("long")).alias("outcomeRows"),
        "latestMonth", "latestOutcome",
    )


def incident_status_as_of(street: DataFrame, outcomes: DataFrame, as_of: str = "2021-12") -> DataFrame:
    """Each incident row's status as known at the end of month ``as_of``."""
    rows = _keys(street).where(is_valid_month(F.col("month")) & (F.col("month") <= F.lit(as_of)))
    known = considered_outcomes(outcomes).where(F.col("month") <= F.lit(as_of))
    latest = known.groupBy(*JOIN_KEYS).agg(latest_entry().alias("_latest")).select(
        *JOIN_KEYS, F.col("_latest.m").alias("statusMonth"), F.col("_latest.o").alias("_status")
    )
    joined = rows.join(latest, JOIN_KEYS, "left")
    return joined.select(
        *JOIN_KEYS, "month", "statusMonth",
        F.when(F.col("statusMonth").isNotNull(), F.col("_status"))
        .otherwise(F.col("last_outcome_category")).alias("status"),
    )


def outcome_history(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Validity intervals of each incident's recorded outcomes, by month."""
    incidents = _keys(street).select(*JOIN_KEYS).distinct()
    entries = (
        considered_outcomes(outcomes)
        .select(*JOIN_KEYS, F.col("month").alias("validFrom"), F.col("outcome_type").alias("outcomeType"))
        .distinct()
        .join(incidents, JOIN_KEYS, "left_semi")
    )
    months = entries.select(*JOIN_KEYS, "validFrom").distinct()
    months = months.withColumn(
        "validTo", F.lead("validFrom").over(Window.partitionBy(*JOIN_KEYS).orderBy("validFrom"))
    )
    return entries.join(months, JOIN_KEYS + ["validFrom"]).select(
        *JOIN_KEYS, "validFrom", "validTo", "outcomeType", F.col("validTo").isNull().alias("isCurrent")
    )


def first_outcome_lags(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per street row with a valid month and a matching outcome: months to the first outcome."""
    first = (
        _keys(outcomes).where(is_valid_month(F.col("month")))
        .groupBy(*JOIN_KEYS).agg(F.min(month_index(F.col("month"))).alias("firstIdx"))
    )
    rows = _keys(street).where(is_valid_month(F.col("month"))).select(
        *JOIN_KEYS, month_index(F.col("month")).alias("idx")
    )
    return rows.join(first, JOIN_KEYS).select(
        "districtName", (F.col("firstIdx") - F.col("idx")).cast("int").alias("lag")
    )


def first_outcome_lag_by_district(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per district: incidents with an outcome, exact median and mean lag in months."""
    return first_outcome_lags(street, outcomes).groupBy("districtName").agg(
        F.count(F.lit(1)).alias("incidents"),
        lower_median("lag").cast("int").alias("medianLag"),
        F.avg("lag").alias("meanLag"),
    )


def approx_outcome_lag_quantiles(street: DataFrame, outcomes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: incidents with an outcome, approximate median and 90th percentile lag.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return first_outcome_lags(street, outcomes).groupBy("districtName").agg(
        F.count(F.lit(1)).alias("incidents"), q.alias("_q")
    ).select("districtName", "incidents", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
