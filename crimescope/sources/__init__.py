"""Sources and sinks: the CSV feed tree, the landed feed tables, the crimes table."""

from crimescope.sources.csv_feeds import feed_glob, read_outcomes_csv, read_street_csv
from crimescope.sources.tables import (
    load_outcomes,
    load_street,
    outcomes_from_table,
    read_table,
    street_from_table,
)
from crimescope.sources.sinks import read_crimes, read_single_json, write_crimes, write_single_json

__all__ = [
    "feed_glob",
    "read_street_csv",
    "read_outcomes_csv",
    "read_table",
    "load_street",
    "load_outcomes",
    "street_from_table",
    "outcomes_from_table",
    "write_crimes",
    "read_crimes",
    "write_single_json",
    "read_single_json",
]
