"""The district of a feed row, taken from the name of the file it came in.

Files are named ``<YYYY-MM>-<district-slug>-<feed>.csv``. The district is the
base name cut at its first dot, split on hyphens, with the first two tokens
(year and month) and the last one (the feed) dropped and the rest joined with
spaces: ``2018-01-avon-and-somerset-street.csv`` gives ``avon and somerset``.
Case is kept; empty tokens between two hyphens are kept (two spaces); trailing
hyphens are ignored; a name with fewer than four tokens gives the empty string.

The rule is one native expression, so it is evaluated in generated code and a
filter on the district can be pushed towards the scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything between the second hyphen and the last one of the trimmed stem.
_MIDDLE_TOKENS = r"^[^-]*-[^-]*-(.*)-[^-]*$"


def base_name(path: Column) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def _slug_from_file_name(file_name: Column) -> Column:
    stem = F.substring_index(file_name, ".", 1)
    trimmed = F.regexp_replace(stem, r"-+$", "")
    return F.regexp_extract(trimmed, _MIDDLE_TOKENS, 1)


def district_from_file_name(file_name: Column) -> Column:
    """District for a base file name such as ``2020-01-upper-caskdale-street.csv``."""
    return F.translate(_slug_from_file_name(file_name), "-", " ")


def district_from_path(path: Column) -> Column:
    """District for a file path; only its base name counts."""
    return district_from_file_name(base_name(path))


def slug_from_path(path: Column) -> Column:
    """The district slug of a file path, hyphens kept (``upper-caskdale``)."""
    return _slug_from_file_name(base_name(path))


# The same rule for DuckDB, used by the SQL statements that state what the
# queries return. ``{path}`` is replaced by a column expression.
DUCKDB_DISTRICT_SQL = (
    "translate(regexp_extract(regexp_replace(regexp_extract(regexp_extract({path}, "
    "'[^/]*$', 0), '^[^.]*', 0), '-+$', ''), '^[^-]*-[^-]*-(.*)-[^-]*$', 1), '-', ' ')"
)


def duckdb_district(path_sql: str) -> str:
    """DuckDB text of the district rule applied to ``path_sql``."""
    return DUCKDB_DISTRICT_SQL.format(path=path_sql)
