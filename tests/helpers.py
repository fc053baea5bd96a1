"""Shared test helpers: DuckDB over the landed tables, bag comparison."""

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_connection(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(tables_dir, sql):
    con = duckdb_connection(tables_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_df, names, expected_rows):
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalise(spark_df.collect())
    want = normalise(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} rows e.g. {list(extra)[:3]}"
    )


def stored_size(write, spark, folder) -> int:
    """Bytes that ``write(df, path)`` stores for 20,000 random ids of 64 characters."""
    from pyspark.sql import functions as F

    path = os.path.join(folder, "ids")
    write(spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("crimeId")), path)
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(path) for name in names)
