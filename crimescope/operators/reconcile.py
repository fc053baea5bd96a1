"""Reconciling the street feed with the outcomes feed into the crimes table.

Each street row with an id is left-joined to the outcome rows that have the
same id **and** the same district; the month plays no part. Every match gives
one row, so an incident with n outcomes becomes n rows, and m street rows that
share a key with n outcomes give m * n rows. ``lastOutcome`` is the outcome's
value, or the street row's own when that is null or nothing matches. Outcomes
that reach no incident give nothing.

Street rows without an id never match and keep their own outcome. They are a
large share of the feed (every anti-social behaviour report), and in a
shuffled join every null key would hash to the same partition. Two plans
keep them from piling up:

* ``"salted"`` (default): one scan of the street feed. A row without an id
  joins on a key no outcome can carry (a flag that is true only for such
  rows, plus a per-row number), so it never matches and its rows spread
  evenly over the join's partitions. When the outcome side is broadcast,
  nothing is shuffled at all.
* ``"separate"``: two filters and a union. Rows without an id skip the join
  and any shuffle, at the price of a second scan of the street feed; cheap
  for columnar input, costly for CSV, where every scan parses the text again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.schemas import CRIMES_COLUMNS

JOIN_KEYS = ["crimeId", "districtName"]


def split_null_keys(street: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Street rows with an id, and those without."""
    return street.where(F.col("crimeId").isNotNull()), street.where(F.col("crimeId").isNull())


def resolve_outcome(feed_outcome, street_outcome):
    """The outcomes feed's value, or the incident's own when that is null."""
    return F.coalesce(feed_outcome, street_outcome)


def join_outcomes(keyed: DataFrame, outcomes: DataFrame, extra=()) -> DataFrame:
    """Left outer equi-join on id and district, one row per match, six columns
    (plus any ``extra`` street columns)."""
    right = outcomes.select(*JOIN_KEYS, F.col("lastOutcome").alias("_feedOutcome"))
    joined = keyed.join(right, JOIN_KEYS, "left")
    return joined.select(
        "crimeId", "districtName", "latitude", "longitude", "crimeType",
        resolve_outcome(F.col("_feedOutcome"), F.col("lastOutcome")).alias("lastOutcome"), *extra,
    )


def project_crime_columns(df: DataFrame, extra=()) -> DataFrame:
    """The six columns of the crimes table, in order (plus any ``extra``)."""
    return df.select(*CRIMES_COLUMNS, *extra)


def union_unkeyed(joined: DataFrame, unkeyed: DataFrame, extra=()) -> DataFrame:
    """Appends the rows without an id, with their own outcome, to the joined rows."""
    return project_crime_columns(joined, extra).unionByName(project_crime_columns(unkeyed, extra))


def join_outcomes_salted(street: DataFrame, outcomes: DataFrame, extra=()) -> DataFrame:
    """The whole reconciliation as one left join over one scan of the street feed."""
    # The key carries the id through the join, so that rows hold it only once.
    left = street.select(
        "*",
        F.col("crimeId").isNull().alias("_noId"),
        F.coalesce(F.col("crimeId"), F.monotonically_increasing_id().cast("string")).alias("_key"),
    ).drop("crimeId")
    right = outcomes.where(F.col("crimeId").isNotNull()).select(
        F.lit(False).alias("_noId"), F.col("crimeId").alias("_key"), "districtName",
        F.col("lastOutcome").alias("_feedOutcome"),
    )
    joined = left.join(right, ["_noId", "_key", "districtName"], "left")
    return joined.select(
        F.when(~F.col("_noId"), F.col("_key")).alias("crimeId"), "districtName", "latitude", "longitude", "crimeType",
        resolve_outcome(F.col("_feedOutcome"), F.col("lastOutcome")).alias("lastOutcome"), *extra,
    )


def build_crimes(street: DataFrame, outcomes: DataFrame, extra=(), null_ids: str = "salted") -> DataFrame:
    """The crimes table for a street feed and an outcomes feed in the feed shape.

    ``extra`` names street columns to carry along unchanged (such as ``month``).
    ``null_ids`` picks how rows without an id are kept out of one partition
    (see the module notes): ``"salted"`` or ``"separate"``.
    """
    if null_ids == "salted":
        return join_outcomes_salted(street, outcomes, extra)
    if null_ids == "separate":
        keyed, unkeyed = split_null_keys(street)
        return union_unkeyed(join_outcomes(keyed, outcomes, extra), unkeyed, extra)
    raise ValueError(f"unknown null_ids plan: {null_ids}")
