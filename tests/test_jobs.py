"""Sinks and jobs: single-file JSON reports, refresh, reopening a rewritten table."""

import glob
import json
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from crimescope.operators import reports
from crimescope.plans import jobs
from crimescope.sources.sinks import read_crimes, write_crimes
from crimescope.schemas import CRIMES


def crimes_frame(spark, rows):
    return spark.createDataFrame(rows, CRIMES)


# Made-up crimes rows for the test.
ROWS = [
    ("a", "kent", "51.0", "-1.0", "Drugs", "x"),
    ("b", "kent", "51.0", "-1.0", "Drugs", "y"),
    ("c", "kent", "51.0", "-1.0", None, "y"),
    ("d", "avon", "51.0", "-1.0", "Burglary", None),
    (None, "avon", "51.0", "-1.0", "Burglary", None),
]


def part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_export_crime_types_single_file_with_null(spark, tmp_root):
    out = os.path.join(tmp_root, "crimeTypes.json")
    back = jobs.export_crime_types(crimes_frame(spark, ROWS), out)
    files = part_files(out)
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert sorted(lines) == sorted(['{"crimeType":"Drugs"}', '{"crimeType":"Burglary"}', "{}"])
    assert sorted([r[0] for r in back.collect()], key=str) == sorted(["Drugs", "Burglary", None], key=str)


def test_export_counts_keep_order_and_replace(spark, tmp_root):
    out = os.path.join(tmp_root, "crimesByDistrict.json")
    jobs.export_counts_by_district(crimes_frame(spark, ROWS * 3), out)
    back = jobs.export_counts_by_district(crimes_frame(spark, ROWS), out)
    files = part_files(out)
    assert len(files) == 1
    lines = [json.loads(x) for x in open(files[0]).read().splitlines()]
    assert lines == [
        {"districtName": "avon", "crimeType": "Burglary", "count": 2},
        {"districtName": "kent", "crimeType": "Drugs", "count": 2},
        {"districtName": "kent", "count": 1},
    ]
    assert [tuple(r) for r in back.collect()] == [("avon", "Burglary", 2), ("kent", "Drugs", 2), ("kent", None, 1)]


def test_empty_report_leaves_one_empty_file(spark, tmp_root):
    out = os.path.join(tmp_root, "districts.json")
    back = jobs.export_districts(crimes_frame(spark, []), out)
    files = part_files(out)
    assert len(files) == 1 and open(files[0]).read() == ""
    assert back.count() == 0


def test_export_district_reports_keeps_empty_and_spaced_names(spark, tmp_root):
    rows = ROWS + [("e", "", "1", "1", "Drugs", None), ("f", "city of x", "1", "1", "Drugs", None)]
    out = os.path.join(tmp_root, "byDistrict")
    back = jobs.export_district_reports(crimes_frame(spark, rows), out)
    got = sorted((tuple(r) for r in back.collect()), key=str)
    want = sorted((tuple(r) for r in reports.count_by_district_type(crimes_frame(spark, rows)).collect()), key=str)
    assert got == want
    folders = [d for d in os.listdir(out) if d.startswith("districtName=")]
    assert all(len(part_files(os.path.join(out, d))) == 1 for d in folders)


def test_reopen_after_rewrite(spark, tmp_root):
    path = os.path.join(tmp_root, "crimes")
    write_crimes(crimes_frame(spark, ROWS), path)
    assert read_crimes(spark, path).count() == 5
    write_crimes(crimes_frame(spark, ROWS[:2]), path, mode="overwrite")
    assert read_crimes(spark, path).count() == 2


def test_refresh_all_reports(spark, tmp_root):
    from tests.test_feeds_and_ingest import OUT_HEAD, STREET_HEAD, outcome_line, street_line, write

    root = os.path.join(tmp_root, "feeds")
    write(root, "2018-01/2018-01-kent-street.csv", [STREET_HEAD, street_line("a", "Drugs", "x"),
                                                    street_line("", "Anti-social behaviour", ""),
                                                    street_line("b", "", "z")])
    write(root, "2018-01/2018-01-kent-outcomes.csv", [OUT_HEAD, outcome_line("a", "y"), outcome_line("a", "w")])
    out = os.path.join(tmp_root, "reports")
    first = {r[0]: r[1] for r in jobs.refresh_all_reports(spark, root, out, run_id="one").collect()}
    assert first == {"crimeTypes": 3, "districts": 1, "crimesByDistrict": 3, "crimesByCrimeType": 3}
    again = {r[0]: r[1] for r in jobs.refresh_all_reports(spark, root, out, run_id="two").collect()}
    assert again == first
    for name in jobs.REPORT_FILES.values():
        assert len(part_files(os.path.join(out, name))) == 1
    assert jobs.current_crimes(spark, out).count() == 4


def test_quarantine_splits_the_input(spark, data_dir, tmp_root):
    from crimescope.operators import quality
    from crimescope.sources.tables import STREET_TABLE, read_table

    rows = read_table(spark, os.path.join(data_dir, "odd"), STREET_TABLE)
    out = os.path.join(tmp_root, "checked")
    quarantined = jobs.quarantine_feed(rows, quality.street_checks(), out)
    kept = jobs.read_checked(spark, out, "clean", quarantined.schema)
    assert kept.columns == rows.columns
    assert kept.count() + quarantined.count() == rows.count()
    assert kept.unionByName(quarantined.drop("reasons")).exceptAll(rows).count() == 0
    counts = {r[0]: r[1] for r in quality.reason_counts(quarantined).collect()}
    assert set(counts) <= {"bad_coordinates", "bad_file", "bad_month", "missing_crime_type"}
    assert all(list(r.reasons) == sorted(set(r.reasons)) for r in quarantined.collect())
