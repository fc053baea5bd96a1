"""The district rule for file names, in Spark and in DuckDB."""

import duckdb
import pytest
from pyspark.sql import functions as F

from crimescope.functions.district import district_from_file_name, district_from_path, duckdb_district, slug_from_path

CASES = [
    ("2018-01-avon-and-somerset-street.csv", "avon and somerset"),
    ("2018-01-kent-outcomes.csv", "kent"),
    ("2018-01-Kent-street.csv", "Kent"),
    ("2018-01-street.csv", ""),
    ("x-street.csv", ""),
    ("2018-01-north-st.-x-street.csv", "north"),
    ("2018-01-a-b-.x-street.csv", "a"),
    ("2018-01-a--b-street.csv", "a  b"),
    ("2018-01-béziers-street.csv", "béziers"),
    ("2018-01-kent-street--.csv", "kent"),
    ("", ""),
]


@pytest.mark.parametrize("name,expected", CASES)
def test_spark_rule(spark, name, expected):
    df = spark.createDataFrame([(name,)], "f string")
    got = df.select(district_from_file_name(F.col("f"))).first()[0]
    assert got == expected


def test_path_uses_base_name_only(spark):
    df = spark.createDataFrame([("2020-01/2020-01-upper-caskdale-street.csv",), ("a-b-c/2020-01-x-street.csv",)], "p string")
    rows = df.select(district_from_path(F.col("p")), slug_from_path(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("upper caskdale", "upper-caskdale"), ("x", "x")]


@pytest.mark.parametrize("name,expected", CASES)
def test_duckdb_rule_agrees(name, expected):
    con = duckdb.connect()
    got = con.execute(f"SELECT {duckdb_district('$1')} AS d", [name]).fetchone()[0]
    con.close()
    assert got == expected


def test_null_path_gives_null(spark):
    df = spark.createDataFrame([(None,)], "f string")
    assert df.select(district_from_path(F.col("f"))).first()[0] is None
