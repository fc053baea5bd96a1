"""Named queries over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(``street_reports``, ``outcome_reports``, ``feed_files``, ``forces``,
``lsoa_areas``, one Parquet table each) and returns a lazy DataFrame. They are
thin compositions of the operators; the operators hold the logic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.functions.district import base_name, district_from_path
from crimescope.operators import (
    approx, changes, emerging, hierarchy, history, learn, linkage, name_variants, profiles, quality, reports, segments, spatial, surface,
    timeseries, waiting,
)
from crimescope.operators.reconcile import build_crimes
from crimescope.plans import jobs, layout, status
from crimescope.plans.workspace import new_work_dir, stored
from crimescope.sources.tables import (
    FEED_FILES_TABLE,
    FORCES_TABLE,
    LSOA_TABLE,
    OUTCOME_TABLE,
    STREET_TABLE,
    load_outcomes,
    load_street,
    outcomes_from_table,
    read_table,
    street_from_table,
    with_district,
)


def crimes_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The crimes table computed from the landed feeds."""
    return build_crimes(load_street(spark, root), load_outcomes(spark, root), null_ids="separate")


# ---------------------------------------------------------------- file names

def district_from_file(spark: SparkSession, root: str) -> DataFrame:
    """Every feed file path once, with its base name and the district it yields."""
    paths = (
        read_table(spark, root, STREET_TABLE).select(F.col("source_file").alias("filePath"))
        .unionByName(read_table(spark, root, OUTCOME_TABLE).select(F.col("source_file").alias("filePath")))
        .unionByName(read_table(spark, root, FEED_FILES_TABLE).select(F.col("file_path").alias("filePath")))
        .where(F.col("filePath").isNotNull())
        .distinct()
    )
    return paths.select(
        "filePath",
        base_name(F.col("filePath")).alias("fileName"),
        district_from_path(F.col("filePath")).alias("districtName"),
    )


# ---------------------------------------------------------- crimes reports

def crime_types(spark: SparkSession, root: str) -> DataFrame:
    """Each crime type once, compared exactly; null is a value of its own."""
    return reports.crime_types(crimes_from_tables(spark, root))


def districts(spark: SparkSession, root: str) -> DataFrame:
    """Each district once, compared exactly."""
    return reports.districts(crimes_from_tables(spark, root))


def district_crime_report(spark: SparkSession, root: str, district=None) -> DataFrame:
    """Crime types by frequency, for one district or for each."""
    return reports.district_crime_report(crimes_from_tables(spark, root), district)


def crime_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Crime types by frequency over all districts."""
    return reports.crime_type_report(crimes_from_tables(spark, root))


def outcome_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per resolved outcome, most frequent first."""
    return reports.outcome_category_counts(crimes_from_tables(spark, root))


def crime_share_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Each crime type's share of its district's rows."""
    return reports.crime_share_by_district(crimes_from_tables(spark, root))


def outcome_distribution_by_type(spark: SparkSession, root: str) -> DataFrame:
    """How each crime type's rows split across resolved outcomes."""
    return reports.outcome_distribution_by_type(crimes_from_tables(spark, root))


def district_type_rank(spark: SparkSession, root: str) -> DataFrame:
    """Districts ranked within each crime type by row count (dense rank)."""
    return reports.district_type_rank(crimes_from_tables(spark, root))


def district_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per district, one count column per crime type (0 where none)."""
    return reports.district_type_pivot(crimes_from_tables(spark, root))


def region_crime_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per wider region and crime type."""
    forces = read_table(spark, root, FORCES_TABLE)
    return reports.region_crime_counts(crimes_from_tables(spark, root), forces)


# ------------------------------------------------------------------ exports

def export_crime_types(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Writes the distinct crime types as one JSON Lines file; returns it read back."""
    out = out or new_work_dir(spark, "crimeTypes.json")
    return jobs.export_crime_types(crimes_from_tables(spark, root), out)


def export_districts(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Writes the distinct districts as one JSON Lines file; returns it read back."""
    out = out or new_work_dir(spark, "districts.json")
    return jobs.export_districts(crimes_from_tables(spark, root), out)


def export_counts_by_district(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Writes counts per district and type, in report order; returns them read back."""
    out = out or new_work_dir(spark, "crimesByDistrict.json")
    return jobs.export_counts_by_district(crimes_from_tables(spark, root), out)


def export_counts_by_type(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Writes counts per type, most frequent first; returns them read back."""
    out = out or new_work_dir(spark, "crimesByCrimeType.json")
    return jobs.export_counts_by_type(crimes_from_tables(spark, root), out)


def export_district_reports(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Writes each district's counts to its own folder with one part file."""
    out = out or new_work_dir(spark, "districtReports")
    return jobs.export_district_reports(crimes_from_tables(spark, root), out)


# ------------------------------------------------------------------ linkage

def fanout_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Street rows, crimes rows and the ratio between them per district."""
    return linkage.fanout_by_district(load_street(spark, root), load_outcomes(spark, root))


def _street(spark, root):
    """Landed street rows with their district."""
    return with_district(read_table(spark, root, STREET_TABLE))


def _outcomes(spark, root):
    """Landed outcome rows with their district."""
    return with_district(read_table(spark, root, OUTCOME_TABLE))


def repeated_crime_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids repeated within a district and the crimes rows they multiply into."""
    return linkage.repeated_crime_ids(_street(spark, root), _outcomes(spark, root))


def cross_district_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that occur under two or more districts, with those districts and rows."""
    return linkage.cross_district_ids(_street(spark, root))


def orphan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows that reach no incident, each with why."""
    return linkage.orphan_outcomes(_street(spark, root), _outcomes(spark, root))


def incidents_without_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Street rows with an id whose id and district appear in no outcome row."""
    return linkage.incidents_without_outcome(_street(spark, root), _outcomes(spark, root))


def outcome_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per district, street status and later recorded outcome."""
    return linkage.outcome_change_counts(_street(spark, root), _outcomes(spark, root))


def location_text_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per district: pairs whose location texts are equal, equal but for case, or different."""
    return linkage.location_text_conflicts(_street(spark, root), _outcomes(spark, root))


def outcome_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per district and months from incident to outcome (valid months only)."""
    return linkage.outcome_lag_histogram(_street(spark, root), _outcomes(spark, root))


def outcome_coverage_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Per district and month: distinct incidents and those with any outcome."""
    return linkage.outcome_coverage_by_district(_street(spark, root), _outcomes(spark, root))


# ------------------------------------------------------------------ history

def latest_outcome_per_incident(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident key with its most recent recorded outcome."""
    return history.latest_outcome_per_incident(_street(spark, root), _outcomes(spark, root))


def incident_status_as_of(spark: SparkSession, root: str, as_of: str = "2021-12") -> DataFrame:
    """Each incident row's status as known at the end of month ``as_of``."""
    return history.incident_status_as_of(_street(spark, root), _outcomes(spark, root), as_of)


def outcome_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each incident's recorded outcomes, by month."""
    return history.outcome_history(_street(spark, root), _outcomes(spark, root))


def first_outcome_lag_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Per district: incidents with an outcome, exact median and mean lag in months."""
    return history.first_outcome_lag_by_district(_street(spark, root), _outcomes(spark, root))


def approx_outcome_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per district: incidents with an outcome, approximate median and 90th percentile lag."""
    return history.approx_outcome_lag_quantiles(_street(spark, root), _outcomes(spark, root))


# ----------------------------------------------------------------- profiles

def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Street rows per district, month and crime type, values as given."""
    return profiles.monthly_counts(_street(spark, root))


def distinct_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct incidents per district and crime type."""
    return profiles.distinct_incident_counts(_street(spark, root))


def count_cube(spark: SparkSession, root: str) -> DataFrame:
    """Row counts with subtotals over every subset of district, crime type and year."""
    return profiles.count_cube(_street(spark, root))


def top_crime_types_per_district(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most frequent non-null crime types of each district, ties kept."""
    return profiles.top_crime_types_per_district(_street(spark, root), k)


def top_lsoa_hotspots(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k small areas with most rows of each crime type, ties kept."""
    return profiles.top_lsoa_hotspots(_street(spark, root), k)


def lsoa_crime_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per small-area code and crime type, with the code's listed name."""
    return profiles.lsoa_crime_counts(_street(spark, root), read_table(spark, root, LSOA_TABLE))


def unknown_lsoa_codes(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per small-area code that the area list does not hold."""
    return profiles.unknown_lsoa_codes(
        read_table(spark, root, STREET_TABLE), read_table(spark, root, OUTCOME_TABLE),
        read_table(spark, root, LSOA_TABLE),
    )


def lsoa_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Small-area codes seen with two or more names in the feeds or the area list."""
    return profiles.lsoa_name_conflicts(
        read_table(spark, root, STREET_TABLE), read_table(spark, root, OUTCOME_TABLE),
        read_table(spark, root, LSOA_TABLE),
    )


def crime_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each raw crime type spelling with its canonical form and row count."""
    return profiles.crime_type_variants(read_table(spark, root, STREET_TABLE))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blank texts and distinct values of every column of every table."""
    return profiles.column_null_profile({
        STREET_TABLE: read_table(spark, root, STREET_TABLE),
        OUTCOME_TABLE: read_table(spark, root, OUTCOME_TABLE),
    })


def grid_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per district, crime type and 0.01-degree cell of plain decimal points."""
    return profiles.grid_cell_counts(_street(spark, root))


def repeat_locations(spark: SparkSession, root: str, min_rows: int = 5) -> DataFrame:
    """Points with at least ``min_rows`` rows in one month of a district."""
    return profiles.repeat_locations(_street(spark, root), min_rows)


# ------------------------------------------------------------------ quality

def validate_street_feed(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Writes clean and quarantined street rows; returns the quarantine."""
    out = out or new_work_dir(spark, "validateStreet")
    return jobs.quarantine_feed(read_table(spark, root, STREET_TABLE), quality.street_checks(), out)


def validate_outcome_feed(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Writes clean and quarantined outcome rows; returns the quarantine."""
    out = out or new_work_dir(spark, "validateOutcomes")
    return jobs.quarantine_feed(read_table(spark, root, OUTCOME_TABLE), quality.outcome_checks(), out)


def duplicate_street_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more equal whole rows (nulls equal), with ``copies``."""
    return quality.duplicate_rows(read_table(spark, root, STREET_TABLE))


def late_street_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose month is null or differs from the month their file covers."""
    return quality.late_street_rows(read_table(spark, root, STREET_TABLE))


def force_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows per force file and ``falls_within`` value naming another force (or none)."""
    return quality.force_name_mismatch(read_table(spark, root, STREET_TABLE), read_table(spark, root, FORCES_TABLE))


def coordinates_outside_force(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose point lies outside the box of the force named in their file."""
    return quality.coordinates_outside_force(
        read_table(spark, root, STREET_TABLE), read_table(spark, root, FORCES_TABLE)
    )


def feed_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file and every unlisted file found in a feed, profiled."""
    return quality.feed_file_profile(
        read_table(spark, root, FEED_FILES_TABLE), read_table(spark, root, STREET_TABLE),
        read_table(spark, root, OUTCOME_TABLE),
    )


def missing_feed_months(spark: SparkSession, root: str) -> DataFrame:
    """Force, month and feed combinations for which no file was delivered."""
    return quality.missing_feed_months(read_table(spark, root, FEED_FILES_TABLE), read_table(spark, root, FORCES_TABLE))


def force_delivery_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per force and feed: files, median and largest delay, files later than the limit."""
    return quality.force_delivery_delays(read_table(spark, root, FEED_FILES_TABLE))


# --------------------------------------------------------------- time series

def rolling_twelve_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and trailing twelve-month total per district and type."""
    return timeseries.rolling_twelve_month_counts(_street(spark, root))


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Per district, every month from its first to its last: count and change."""
    return timeseries.month_over_month_change(_street(spark, root))


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Per district, crime type and year with rows: count and change from the year before."""
    return timeseries.year_over_year_change(_street(spark, root))


def anomalous_months(spark: SparkSession, root: str) -> DataFrame:
    """Months whose count lies more than ``threshold`` standard deviations from the mean."""
    return timeseries.anomalous_months(_street(spark, root))


# ------------------------------------------------------------------ estimates

def approx_distinct_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incident ids per district and month, estimated with theta sketches."""
    return approx.approx_distinct_incidents(_street(spark, root))


def approx_top_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations holding at least ``min_share`` of their district's located rows."""
    return approx.top_locations(_street(spark, root))


def sample_incidents_by_district(spark: SparkSession, root: str) -> DataFrame:
    """About ``fraction`` of each district's rows, drawn at random."""
    return approx.sample_by_district(_street(spark, root))


def crimes_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The crimes table after dropping feed rows delivered twice as exact copies."""
    street = read_table(spark, root, STREET_TABLE).distinct()
    outcomes = read_table(spark, root, OUTCOME_TABLE).distinct()
    # Row numbers could change if a task after this shuffle is run again, so they salt nothing here.
    return build_crimes(street_from_table(street), outcomes_from_table(outcomes), null_ids="separate")


# ------------------------------------------------------------------- spatial

def nearest_lsoa_for_points(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid point with the small area whose centre is nearest."""
    return spatial.nearest_lsoa_for_points(read_table(spark, root, STREET_TABLE), read_table(spark, root, LSOA_TABLE))


def hot_cell_regions(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Busy 0.01-degree cells joined into connected regions per district."""
    return spatial.hot_cell_regions(_street(spark, root), min_rows)


def hotspot_density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Density-based clusters of incident points per district and month."""
    return spatial.hotspot_density_clusters(_street(spark, root))


def kmeans_hotspots(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k centres per district that summarise where its incidents happen."""
    return spatial.kmeans_hotspots(_street(spark, root), k)


def duplicate_incident_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different ids whose reports look like the same event."""
    return spatial.duplicate_incident_candidates(_street(spark, root))


# -------------------------------------------------------------------- models

def predict_outcome_category(spark: SparkSession, root: str) -> DataFrame:
    """Predicts each test incident's latest outcome from its features."""
    return learn.predict_outcome_category(_street(spark, root), _outcomes(spark, root))


def area_crime_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups small areas by the mix of their crime types (k-means on shares)."""
    return learn.area_crime_profile_clusters(read_table(spark, root, STREET_TABLE), read_table(spark, root, LSOA_TABLE))


def forecast_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of the next ``horizon`` months per district and crime type."""
    return learn.forecast_monthly_counts(_street(spark, root))


# --------------------------------------------------------- stored layouts

def write_crimes_by_month(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Reconciles the feeds with each street row's month, stores the rows
    partitioned by month and district, and returns the table read back."""
    out = out or new_work_dir(spark, "crimesByMonth")
    crimes = build_crimes(load_street(spark, root), load_outcomes(spark, root), extra=["month"])
    layout.write_crimes_by_month(crimes, out)
    return layout.read_crimes_by_month(spark, out)


def merge_outcome_status(spark: SparkSession, root: str, history_through: str = "2021-12",
                         out: str = None) -> DataFrame:
    """Status table built from outcomes up to ``history_through``, then merged month by month."""
    out = out or new_work_dir(spark, "outcomeStatus")
    return status.merge_outcome_status(load_outcomes(spark, root), out, history_through).drop("batchId")


def crime_type_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each crime type spelling first and last appears, in how many rows and districts."""
    return profiles.crime_type_first_seen(_street(spark, root))


def stale_incident_status(spark: SparkSession, root: str) -> DataFrame:
    """Incidents whose printed status never changed although outcomes followed."""
    return linkage.stale_incident_status(_street(spark, root), _outcomes(spark, root))


def force_boundary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per force, the share of its incidents in its own and in a neighbour's box."""
    return quality.force_boundary_report(read_table(spark, root, STREET_TABLE), read_table(spark, root, FORCES_TABLE))


def outcome_waiting_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of incidents still without an outcome after each number of months."""
    return waiting.outcome_waiting_curve(_street(spark, root), _outcomes(spark, root))


def density_surface(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed density of incidents per crime type."""
    return surface.density_surface(read_table(spark, root, STREET_TABLE))


def location_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Place names of one district that differ by one character."""
    return name_variants.location_name_variants(_street(spark, root), _outcomes(spark, root))


def count_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady monthly counts per district and crime type."""
    return segments.count_change_points(_street(spark, root), read_table(spark, root, FEED_FILES_TABLE))


def crimes_change_feed(spark: SparkSession, root: str, cutoff: str = "2022-01-01 00:00:00+00:00") -> DataFrame:
    """Rows that the crimes table gained or lost since ``cutoff``, from the table they are written to."""
    street = street_from_table(read_table(spark, root, STREET_TABLE), keep_source=True)
    outcomes = outcomes_from_table(read_table(spark, root, OUTCOME_TABLE), keep_source=True)
    return stored(changes.crimes_changes(street, outcomes, cutoff), "crimes-changes")


def repair_street_feed(spark: SparkSession, root: str) -> DataFrame:
    """The street feed with repairable faults put right, from the table it is written to."""
    street, forces = read_table(spark, root, STREET_TABLE), read_table(spark, root, FORCES_TABLE)
    return jobs.repair_street_feed(street, forces, new_work_dir(spark, "repaired-street"))


def incident_case_files(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per incident, from the JSON Lines they are written to."""
    return jobs.export_case_files(_street(spark, root), _outcomes(spark, root), new_work_dir(spark, "case-files"))


def emerging_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The area of each district and crime type whose latest months stand out most."""
    return emerging.emerging_hotspots(_street(spark, root))


def consistent_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of districts, regions and the whole that add up."""
    return hierarchy.consistent_forecasts(_street(spark, root), read_table(spark, root, FORCES_TABLE))
