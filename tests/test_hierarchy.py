"""Forecasts that add up over districts, regions and the whole."""

import os

import numpy as np
import pytest

from crimescope import queries as q
from crimescope.operators.hierarchy import consistent_forecasts, reconcile
from crimescope.sources.tables import FORCES_TABLE, STREET_TABLE, read_table, with_district


def test_no_other_values_are_closer():
    rng = np.random.default_rng(6)
    for _ in range(60):
        region = np.sort(rng.integers(0, 3, 7))
        region = np.unique(region, return_inverse=True)[1]
        districts, regions, total = rng.exponential(5, 7) * (rng.random(7) > 0.3), rng.exponential(9, region.max() + 1), rng.exponential(30)

        def miss(x):
            return ((x - districts) ** 2).sum() + ((np.bincount(region, x) - regions) ** 2).sum() + (x.sum() - total) ** 2

        found = reconcile(districts, region, regions, total)
        assert (found >= 0).all()
        for _ in range(200):
            other = np.maximum(found + rng.normal(0, 10 ** rng.uniform(-4, 1), 7) * (rng.random(7) > 0.5), 0)
            assert miss(found) <= miss(other) + 1e-9


def test_parts_add_up(spark, data_dir):
    rows = q.consistent_forecasts(spark, os.path.join(data_dir, "sf0.01")).collect()
    sums = {}
    for r in rows:
        assert r.base >= 0 and r.forecast >= 0
        sums.setdefault((r.crimeType, r.month), {"district": 0, "region": 0, "total": 0})[r.level] += r.forecast
    assert all(s["district"] == pytest.approx(s["total"]) and s["region"] == pytest.approx(s["total"]) for s in sums.values())
    plain = {(r.districtName, r.crimeType, r.month) for r in q.forecast_monthly_counts(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert {(r.name, r.crimeType, r.month) for r in rows if r.level == "district"} == plain


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_district_errors_stay_near_those_of_last_year(spark, data_dir, size):
    tables = os.path.join(data_dir, size)
    street = with_district(read_table(spark, tables, STREET_TABLE))
    actual = {}
    for r in q.rolling_twelve_month_counts(spark, tables).collect():
        if r.crimeType is not None:
            actual[r.districtName, r.crimeType, r.month] = r.monthCount
    months = sorted({k[2] for k in actual})
    found = consistent_forecasts(street.where(f"month < '{months[-3]}'"), read_table(spark, tables, FORCES_TABLE)).where("level = 'district'").collect()
    assert {r.month for r in found} == set(months[-3:])
    year_before = lambda m: f"{int(m[:4]) - 1}{m[4:]}"
    error = sum(abs(r.forecast - actual.get((r.name, r.crimeType, r.month), 0)) for r in found)
    repeated = sum(abs(actual.get((r.name, r.crimeType, year_before(r.month)), 0) - actual.get((r.name, r.crimeType, r.month), 0)) for r in found)
    print(size, error, repeated)
    assert error <= 1.1 * repeated
