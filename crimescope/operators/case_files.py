"""One nested document per incident."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = {
    "month": "month", "crime_type": "crimeType", "latitude": "latitude", "longitude": "longitude", "location": "location",
    "lsoa_code": "lsoaCode", "last_outcome_category": "status",
}
OUTCOME = {"month": "month", "outcome_type": "outcomeType"}
KEY = ["crimeId", "districtName"]


def _listed(feed: DataFrame, fields: dict, name: str) -> DataFrame:
    """Distinct combinations of ``fields`` per incident, ascending, nulls first."""
    rows = feed.where(F.col("crime_id").isNotNull()).select(
        F.col("crime_id").alias("crimeId"), "districtName", F.struct(*[F.col(c).alias(a) for c, a in fields.items()]).alias("_one")
    )
    return rows.distinct().groupBy(*KEY).agg(F.sort_array(F.collect_list("_one")).alias(name))


def incident_case_files(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Everything both feeds report about each incident: ``reports`` and
    ``outcomes``, lists without repeats. Outcomes without an incident in their
    district and rows without an id are left out."""
    found = _listed(outcomes, OUTCOME, "outcomes")
    documents = _listed(street, REPORT, "reports").join(found, KEY, "left")
    return documents.withColumn("outcomes", F.coalesce("outcomes", F.array().cast(found.schema["outcomes"].dataType)))
