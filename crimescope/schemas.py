"""Fixed schemas of the two feeds and of the reconciled ``crimes`` table.

The CSV feeds are bound by position, never by header name: the files say
``Crime ID`` and ``Outcome type`` where the schemas say ``crimeId`` and
``lastOutcome``. Every column is nullable text; coordinates and months are kept
as text so that values such as ``-2.588930`` survive unchanged.
"""

from pyspark.sql.types import StringType, StructField, StructType, TimestampType


def _text_schema(names):
    return StructType([StructField(n, StringType(), True) for n in names])


# Street feed columns, in file order.
STREET_COLUMNS = [
    "crimeId", "month", "reportedBy", "fallsWithin", "longitude", "latitude",
    "location", "LSOACode", "LSOAName", "crimeType", "lastOutcome", "context",
]

# Outcomes feed columns, in file order.
OUTCOME_COLUMNS = [
    "crimeId", "month", "reportedBy", "fallsWithin", "longitude", "latitude",
    "location", "LSOACode", "LSOAName", "lastOutcome",
]

# The reconciled table; latitude comes before longitude, the reverse of the feeds.
CRIMES_COLUMNS = [
    "crimeId", "districtName", "latitude", "longitude", "crimeType", "lastOutcome",
]

STREET = _text_schema(STREET_COLUMNS)
OUTCOMES = _text_schema(OUTCOME_COLUMNS)
CRIMES = _text_schema(CRIMES_COLUMNS)

# Column names of the landed feed tables (snake case), in file order, and how
# they map onto the feed schemas above.
STREET_TABLE_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude",
    "location", "lsoa_code", "lsoa_name", "crime_type", "last_outcome_category",
    "context",
]
OUTCOME_TABLE_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude",
    "location", "lsoa_code", "lsoa_name", "outcome_type",
]
STREET_RENAMES = dict(zip(STREET_TABLE_COLUMNS, STREET_COLUMNS))
OUTCOME_RENAMES = dict(zip(OUTCOME_TABLE_COLUMNS, OUTCOME_COLUMNS))

# The landed tables as stored: every feed field as text, plus the file each
# row came in and when that file was published.

STREET_TABLE_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in STREET_TABLE_COLUMNS]
    + [StructField("source_file", StringType(), True), StructField("published_at", TimestampType(), True)]
)
OUTCOME_TABLE_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in OUTCOME_TABLE_COLUMNS]
    + [StructField("source_file", StringType(), True), StructField("published_at", TimestampType(), True)]
)
FEED_FILES_SCHEMA = StructType([
    StructField("file_path", StringType(), True),
    StructField("feed", StringType(), True),
    StructField("period", StringType(), True),
    StructField("force_slug", StringType(), True),
    StructField("published_at", TimestampType(), True),
])
