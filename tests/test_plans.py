"""Physical plans: native expressions only, filters and columns pushed to the
scans, and no shuffle for incidents without an id."""

import os

import pytest

from crimescope import queries as q
from crimescope.operators import reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


NAMES = [
    "crime_types", "district_crime_report", "crime_type_report", "fanout_by_district", "orphan_outcomes",
    "latest_outcome_per_incident", "rolling_twelve_month_counts", "validate_street_feed", "grid_cell_counts",
    "top_lsoa_hotspots", "count_cube", "outcome_change_counts",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, data_dir, name):
    plan = plan_text(getattr(q, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_district_filter_and_columns_reach_the_scan(spark, data_dir):
    crimes = q.crimes_from_tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(reports.district_crime_report(crimes, "city of brackmoor"))
    assert "PushedFilters: [IsNotNull(crime_id)]" in plan or "IsNotNull(crime_id)" in plan
    # Only the columns the report needs are read from the street table.
    assert "ReadSchema: struct<crime_id:string,crime_type:string,source_file:string>" in plan


def test_separate_plan_keeps_null_ids_out_of_the_join(spark, data_dir):
    from crimescope.operators.reconcile import build_crimes
    from crimescope.sources.tables import load_outcomes, load_street

    tables = os.path.join(data_dir, "sf0.001")
    crimes = build_crimes(load_street(spark, tables), load_outcomes(spark, tables), null_ids="separate")
    text = crimes._jdf.queryExecution().executedPlan().toString()
    assert "isnull(crime_id" in text
    assert text.count("street_reports.parquet") == 2


def test_salted_plan_scans_street_once(spark, data_dir):
    from crimescope.operators.reconcile import build_crimes
    from crimescope.sources.tables import load_outcomes, load_street

    tables = os.path.join(data_dir, "sf0.001")
    crimes = build_crimes(load_street(spark, tables), load_outcomes(spark, tables), null_ids="salted")
    text = crimes._jdf.queryExecution().executedPlan().toString()
    assert text.count("street_reports.parquet") == 1
    assert "_noId" in text and "_key" in text


def test_both_null_id_plans_agree(spark, data_dir):
    from crimescope.operators.reconcile import build_crimes
    from crimescope.sources.tables import load_outcomes, load_street

    tables = os.path.join(data_dir, "odd")
    street, outcomes = load_street(spark, tables), load_outcomes(spark, tables)
    a = build_crimes(street, outcomes, null_ids="salted")
    b = build_crimes(street, outcomes, null_ids="separate")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sampling_never_shuffles_whole_rows(spark, data_dir):
    text = plan_text(q.sample_incidents_by_district(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_repaired_rows_are_not_dealt_out_by_crime_type(spark, data_dir):
    from crimescope.operators.repair import repair_street
    from crimescope.schemas import STREET_TABLE_SCHEMA
    from crimescope.sources.tables import FORCES_TABLE, read_table

    # Rows of unknown number, nearly all of one crime type.
    rows = spark.createDataFrame([(None,) * len(STREET_TABLE_SCHEMA)], STREET_TABLE_SCHEMA)
    text = plan_text(repair_street(rows, read_table(spark, os.path.join(data_dir, "sf0.001"), FORCES_TABLE)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
