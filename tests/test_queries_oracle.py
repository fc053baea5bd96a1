"""Every named query against its DuckDB statement, as bags of rows."""

import os

import pytest

from crimescope import queries as q
from crimescope import queries_sql as sql
from tests.helpers import assert_same_bag


def table_dirs(data_dir):
    dirs = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("district", ["city of brackmoor", "City of Brackmoor", "city-of-brackmoor", ""])
def test_district_filter_matches_sql(spark, data_dir, district):
    tables = os.path.join(data_dir, "sf0.01")
    statement = sql.CRIMES_CTE + """
    SELECT districtName, crimeType, count(*) AS count FROM crimes WHERE districtName = $district
    GROUP BY districtName, crimeType
    """
    from tests.helpers import duckdb_connection

    con = duckdb_connection(tables)
    try:
        cur = con.execute(statement, {"district": district})
        names, rows = [d[0] for d in cur.description], cur.fetchall()
    finally:
        con.close()
    got = q.district_crime_report(spark, tables, district)
    assert_same_bag(got, names, rows)
    assert (len(rows) > 0) == (district == "city of brackmoor")
    counts = [r["count"] for r in got.collect()]
    assert counts == sorted(counts, reverse=True)
