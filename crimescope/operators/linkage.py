"""How the two feeds link: fan-out, orphans, repeated and shared ids.

These diagnose the join of the crimes table. All of them aggregate before
joining wherever the result allows it, so that joins see per-key or
per-district counts instead of feed rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.functions.district import base_name
from crimescope.functions.months import is_valid_month, month_index
from crimescope.operators.reconcile import JOIN_KEYS


def outcome_rows_per_key(outcomes: DataFrame) -> DataFrame:
    """Outcome rows per (crimeId, districtName), null ids left out."""
    return outcomes.where(F.col("crimeId").isNotNull()).groupBy(*JOIN_KEYS).agg(
        F.count(F.lit(1)).alias("outcomeRows")
    )


def fanout_by_district(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Street rows, crimes rows and the ratio between them per district.

    A street row with an id and n >= 1 outcomes gives n crimes rows, otherwise
    one. Both feeds are first counted per key (map-side combined, so a hot key
    or the null ids of a district collapse to one row per task), and the join
    pairs the two counts: the crimes rows are never materialised.
    """
    per_key = outcome_rows_per_key(outcomes)
    street_keys = street.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("streetRows"))
    linked = street_keys.join(per_key, JOIN_KEYS, "left")
    per_district = linked.groupBy("districtName").agg(
        F.sum("streetRows").alias("streetRows"),
        F.sum(F.col("streetRows") * F.coalesce(F.col("outcomeRows"), F.lit(1))).alias("crimesRows"),
    )
    return per_district.select(
        "districtName", "streetRows", "crimesRows",
        (F.col("crimesRows") - F.col("streetRows")).alias("extraRows"),
        (F.col("crimesRows") / F.col("streetRows")).alias("ratio"),
    )


# The operators below take the landed tables with ``districtName`` added.

def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("crime_id").isNotNull())


def cross_district_ids(street: DataFrame) -> DataFrame:
    """Ids that occur under two or more districts, with those districts and rows."""
    return (
        _keyed(street).groupBy(F.col("crime_id").alias("crimeId"))
        .agg(F.sort_array(F.collect_set("districtName")).alias("districts"), F.count(F.lit(1)).alias("rowCount"))
        .where(F.size("districts") >= 2)
    )


def repeated_crime_ids(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ids repeated within a district and the crimes rows they multiply into.

    Whole rows are counted once (a map-side combined aggregation collapses
    copies before the shuffle); the per-key totals and distinct-row counts
    are then summed from those counts.
    """
    keyed = _keyed(street)
    whole = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(F.col("crime_id").alias("crimeId"), "districtName").agg(
        F.sum("_copies").alias("streetRows"), F.count(F.lit(1)).alias("distinctRows")
    ).where(F.col("streetRows") >= 2)
    outs = _keyed(outcomes).groupBy(F.col("crime_id").alias("crimeId"), "districtName").agg(
        F.count(F.lit(1)).alias("outcomeRows")
    )
    joined = per_key.join(outs, JOIN_KEYS, "left")
    outcome_rows = F.coalesce(F.col("outcomeRows"), F.lit(0).cast("long"))
    return joined.select(
        "crimeId", "districtName", "streetRows", "distinctRows", outcome_rows.alias("outcomeRows"),
        (F.col("streetRows") * F.when(outcome_rows > 0, outcome_rows).otherwise(1)).alias("crimesRows"),
    )


def orphan_outcomes(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcome rows that reach no incident, each with why.

    ``null_id`` rows never enter a join. The others meet one row per street id,
    which holds the districts it was reported in.
    """
    cols = [
        F.col("crime_id").alias("crimeId"), "districtName", "month",
        F.col("outcome_type").alias("outcomeType"), F.col("source_file").alias("sourceFile"),
    ]
    null_ids = outcomes.where(F.col("crime_id").isNull()).select(*cols, F.lit("null_id").alias("reason"))
    keyed = _keyed(outcomes).select(*cols)
    known = _keyed(street).groupBy(F.col("crime_id").alias("crimeId")).agg(F.collect_set("districtName").alias("_districts"))
    reasoned = keyed.join(known, "crimeId", "left").where(
        F.col("_districts").isNull() | ~F.array_contains("_districts", F.col("districtName"))
    ).select(
        "crimeId", "districtName", "month", "outcomeType", "sourceFile",
        F.when(F.col("_districts").isNull(), F.lit("no_incident")).otherwise(F.lit("other_district")).alias("reason"),
    )
    return reasoned.unionByName(null_ids)


def incidents_without_outcome(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Street rows with an id whose id and district appear in no outcome row."""
    outcome_keys = _keyed(outcomes).select(F.col("crime_id").alias("crimeId"), "districtName").distinct()
    rows = _keyed(street).select(
        F.col("crime_id").alias("crimeId"), "districtName", "month",
        F.col("crime_type").alias("crimeType"), F.col("last_outcome_category").alias("lastOutcome"),
    )
    return rows.join(outcome_keys, JOIN_KEYS, "left_anti")


def _pair_counts(street: DataFrame, outcomes: DataFrame, street_attr, outcome_attr, extra_filter=None):
    """Street x outcome pairs on (id, district), counted per attribute pair.

    Each side is first counted per key and attribute value, then the counts
    are joined and multiplied: the m x n pairs are never materialised.
    """
    s = _keyed(street)
    o = _keyed(outcomes)
    if extra_filter is not None:
        s, o = extra_filter(s, o)
    s = s.groupBy(F.col("crime_id").alias("crimeId"), "districtName", street_attr.alias("sAttr")).agg(
        F.count(F.lit(1)).alias("sRows")
    )
    o = o.groupBy(F.col("crime_id").alias("crimeId"), "districtName", outcome_attr.alias("oAttr")).agg(
        F.count(F.lit(1)).alias("oRows")
    )
    return s.join(o, JOIN_KEYS).withColumn("pairs", F.col("sRows") * F.col("oRows"))


def outcome_change_counts(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pairs per district, street status and later recorded outcome."""
    pairs = _pair_counts(street, outcomes, F.col("last_outcome_category"), F.col("outcome_type"))
    return pairs.groupBy(
        "districtName", F.col("sAttr").alias("streetOutcome"), F.col("oAttr").alias("feedOutcome")
    ).agg(F.sum("pairs").alias("pairs"))


def location_text_conflicts(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per district: pairs whose location texts are equal, equal but for case, or different."""
    def both_located(s, o):
        return s.where(F.col("location").isNotNull()), o.where(F.col("location").isNotNull())

    pairs = _pair_counts(street, outcomes, F.col("location"), F.col("location"), both_located)
    same = F.col("sAttr") == F.col("oAttr")
    case_only = ~same & (F.lower("sAttr") == F.lower("oAttr"))
    return pairs.groupBy("districtName").agg(
        F.sum("pairs").alias("pairs"),
        F.sum(F.when(same, F.col("pairs")).otherwise(0)).alias("same"),
        F.sum(F.when(case_only, F.col("pairs")).otherwise(0)).alias("caseOnly"),
        F.sum(F.when(~same & ~case_only, F.col("pairs")).otherwise(0)).alias("other"),
    )


def outcome_lag_histogram(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pairs per district and months from incident to outcome (valid months only)."""
    def valid(s, o):
        return s.where(month_index(F.col("month")).isNotNull()), o.where(month_index(F.col("month")).isNotNull())

    pairs = _pair_counts(street, outcomes, month_index(F.col("month")), month_index(F.col("month")), valid)
    return pairs.groupBy(
        "districtName", (F.col("oAttr") - F.col("sAttr")).cast("int").alias("lagMonths")
    ).agg(F.sum("pairs").alias("pairs"))


def outcome_coverage_by_district(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per district and month: distinct incidents and those with any outcome."""
    incidents = _keyed(street).select(F.col("crime_id").alias("crimeId"), "districtName", "month").distinct()
    covered_keys = _keyed(outcomes).select(F.col("crime_id").alias("crimeId"), "districtName").distinct()
    flagged = incidents.join(covered_keys.withColumn("_covered", F.lit(1)), JOIN_KEYS, "left")
    return flagged.groupBy("districtName", "month").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("_covered").alias("covered")
    ).withColumn("share", F.col("covered") / F.col("incidents"))


def stale_incident_status(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Incidents whose street-feed status never changed although outcomes were
    recorded after the last file that holds them.

    A street row counts from the month in its file's name. Returns crimeId,
    districtName, status (the one value that all its rows print, null included),
    laterOutcomes, latestMonth and contradicted (some later outcome differs
    from the status). Rows without an id or a valid month are left out.
    """
    key = [F.col("crime_id").alias("crimeId"), "districtName"]
    file_month = F.substring(base_name(F.col("source_file")), 1, 7)
    status = F.struct(F.col("last_outcome_category").alias("s"))
    printed = _keyed(street).where(is_valid_month(file_month)).groupBy(*key).agg(
        F.max(file_month).alias("_seen"), F.min(status).alias("_low"), F.max(status).alias("_high")
    ).where(F.col("_low") == F.col("_high")).select("crimeId", "districtName", "_seen", F.col("_low.s").alias("status"))
    # Equal outcomes of a month are counted before the join.
    later = _keyed(outcomes).where(is_valid_month(F.col("month")) & F.col("outcome_type").isNotNull()).groupBy(
        *key, "month", "outcome_type"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return printed.join(later, ["crimeId", "districtName"]).where(F.col("month") > F.col("_seen")).groupBy(
        "crimeId", "districtName", "status"
    ).agg(
        F.sum("_n").alias("laterOutcomes"), F.max("month").alias("latestMonth"),
        F.max(~F.col("outcome_type").eqNullSafe(F.col("status"))).alias("contradicted"),
    )


def stale_incident_counts(stale: DataFrame) -> DataFrame:
    """Incidents with a stale status per district."""
    return stale.groupBy("districtName").agg(F.count(F.lit(1)).alias("incidents"))
