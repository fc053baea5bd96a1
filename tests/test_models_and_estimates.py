"""Queries whose answers are not one fixed table: estimates, samples, models.

Each is checked against the law it promises, computed here by brute force.
"""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crimescope import queries as q
from crimescope.functions.months import month_index
from crimescope.operators.approx import approx_distinct_incidents
from crimescope.operators.learn import area_crime_profile_clusters, predict_outcome_category
from crimescope.operators.reports import district_type_pivot
from crimescope.operators.spatial import _crowded, located_points
from crimescope.sources.tables import STREET_TABLE, read_table, with_district


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


def test_approx_distinct_incidents(spark, tables):
    est = {(r[0], r[1]): r[2] for r in q.approx_distinct_incidents(spark, tables).collect()}
    street = with_district(read_table(spark, tables, STREET_TABLE)).where("crime_id IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in street.groupBy("districtName", "month").agg(F.count_distinct("crime_id")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_approx_outcome_lag_quantiles(spark, tables):
    from crimescope.operators.history import first_outcome_lags
    from crimescope.queries import _outcomes, _street

    lags = {}
    for d, lag in first_outcome_lags(_street(spark, tables), _outcomes(spark, tables)).collect():
        lags.setdefault(d, []).append(lag)
    rows = q.approx_outcome_lag_quantiles(spark, tables).collect()
    assert {r.districtName for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r.districtName])
        n = len(values)
        assert r.incidents == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.districtName, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_top_locations(spark, tables):
    street = with_district(read_table(spark, tables, STREET_TABLE)).where("location IS NOT NULL")
    counts = Counter((r[0], r[1]) for r in street.select("districtName", "location").collect())
    totals = Counter()
    for (d, _), n in counts.items():
        totals[d] += n
    got = {(r[0], r[1]): r[2] for r in q.approx_top_locations(spark, tables).collect()}
    for (d, loc), n in counts.items():
        if n >= 0.01 * totals[d]:
            assert (d, loc) in got
        if n < 0.005 * totals[d]:
            assert (d, loc) not in got
    for (d, loc), approx in got.items():
        assert abs(approx - counts[(d, loc)]) <= 0.001 * totals[d] + 1


def test_sample_incidents_by_district(spark, tables):
    sample = q.sample_incidents_by_district(spark, tables)
    rows = sample.collect()
    again = sample.collect()
    assert Counter(rows) == Counter(again)
    street = with_district(read_table(spark, tables, STREET_TABLE))
    full = Counter(street.collect())
    drawn = Counter(rows)
    assert all(drawn[r] <= full[r] for r in drawn)
    sizes = Counter(r.districtName for r in full.elements())
    got = Counter(r.districtName for r in rows)
    for d, n in sizes.items():
        assert abs(got[d] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, d


def test_predict_outcome_beats_majority(spark, tables):
    pred = q.predict_outcome_category(spark, tables).collect()
    assert pred
    accuracy = sum(r.predictedOutcome == r.actualOutcome for r in pred) / len(pred)
    from crimescope.operators.learn import incident_features
    from crimescope.operators.history import latest_outcome_per_incident
    from crimescope.queries import _outcomes, _street

    labels = latest_outcome_per_incident(_street(spark, tables), _outcomes(spark, tables)).where("latestOutcome IS NOT NULL")
    feats = incident_features(_street(spark, tables)).where("validMonth")
    data = feats.join(labels, ["crimeId", "districtName"])
    train = Counter(r.latestOutcome for r in data.where("month < '2022-07'").collect())
    majority = train.most_common(1)[0][0]
    baseline = sum(r.actualOutcome == majority for r in pred) / len(pred)
    assert len({(r.crimeId, r.districtName) for r in pred}) == len(pred)
    assert accuracy >= baseline, (accuracy, baseline)


def test_forecast_beats_seasonal_naive(spark, tables):
    street = with_district(read_table(spark, tables, STREET_TABLE))
    idx = month_index(F.col("month"))
    last = street.select(F.max(idx)).first()[0]
    history = street.where(idx.isNull() | (idx <= last - 3))
    from crimescope.operators.learn import forecast_monthly_counts
    from crimescope.operators.timeseries import filled_monthly_counts

    fc = {(r.districtName, r.crimeType, r.month): r.forecast for r in forecast_monthly_counts(history).collect()}
    assert all(v >= 0 for v in fc.values())
    filled = filled_monthly_counts(street).where("crimeType IS NOT NULL").collect()
    series = {}
    for r in filled:
        series[(r.districtName, r.crimeType, r.m)] = r.monthCount
    pairs = {(d, t) for d, t, _ in fc}
    err = base = 0.0
    for d, t in pairs:
        for h in (1, 2, 3):
            m = last - 3 + h
            actual = series.get((d, t, m), 0)
            label = f"{m // 12:04d}-{m % 12 + 1:02d}"
            err += abs(fc[(d, t, label)] - actual)
            base += abs(series.get((d, t, m - 12), 0) - actual)
    assert err <= 1.1 * base, (err, base)


def test_forecast_shape(spark, tables):
    rows = q.forecast_monthly_counts(spark, tables).collect()
    per_pair = Counter((r.districtName, r.crimeType) for r in rows)
    assert set(per_pair.values()) == {3}
    assert all(r.crimeType is not None and r.forecast >= 0 for r in rows)


def test_kmeans_centres_are_the_means_of_their_points(spark, tables):
    centres = defaultdict(list)
    for r in q.kmeans_hotspots(spark, tables).collect():
        centres[r.districtName].append(r)
    street = located_points(with_district(read_table(spark, tables, STREET_TABLE))).select("districtName", "latitude", "longitude")
    rows = defaultdict(list)
    for d, y, x in street.collect():
        if abs(float(y)) <= 90 and abs(float(x)) <= 180:
            rows[d].append((float(y), float(x)))
    assert centres.keys() == rows.keys()
    for d, found in centres.items():
        assert len(found) <= 5
        at = np.array([(c.latitude, c.longitude) for c in found])
        points = np.array(rows[d])
        nearest = ((points[:, None] - at[None]) ** 2).sum(axis=2).argmin(axis=1)
        for k, c in enumerate(found):
            own = points[nearest == k]
            assert abs(len(own) - c.rows) <= 1
            assert not len(own) or np.abs(own.mean(axis=0) - at[k]).max() <= 2e-5


def test_sample_does_not_depend_on_file_splits(spark, tables):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = Counter(q.sample_incidents_by_district(spark, tables).collect())
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert Counter(q.sample_incidents_by_district(spark, tables).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_estimate_counts_an_empty_id(spark):
    rows = spark.createDataFrame([("x", "2021-01", i) for i in ("", "a", "a", None)], "districtName string, month string, crime_id string")
    assert approx_distinct_incidents(rows).collect() == [("x", "2021-01", 2)]


def test_pivot_has_a_column_per_type(spark):
    rows = [("x", "Drugs"), ("x", "Drugs"), ("x", None), ("y", "drugs"), ("", "Drugs")]
    crimes = spark.createDataFrame(rows, "districtName string, crimeType string")
    wide = district_type_pivot(crimes)
    assert wide.columns == ["districtName", "null", "Drugs", "drugs#2"]
    assert {tuple(r) for r in wide.collect()} == {("x", 1, 2, 0), ("y", 0, 0, 1), ("", 0, 1, 0)}


def test_prediction_learns_what_a_crime_type_leads_to(spark):
    # Made-up incidents: drugs end in a caution, all other types in no suspect.
    street, outcomes = [], []
    for month in ("2022-05", "2022-08"):
        for n in range(90):
            kind = ("Drugs", "Burglary", "Robbery")[n % 3]
            street.append((f"{month}/{n}", month, kind, f"area {n % 7}", "x"))
            outcomes.append((f"{month}/{n}", month, "caution" if kind == "Drugs" else "no suspect", "x"))
    street = spark.createDataFrame(street, "crime_id string, month string, crime_type string, lsoa_code string, districtName string")
    outcomes = spark.createDataFrame(outcomes, "crime_id string, month string, outcome_type string, districtName string")
    found = predict_outcome_category(street, outcomes).collect()
    assert len(found) == 90
    assert all(r.predictedOutcome == r.actualOutcome for r in found)


def test_areas_with_the_same_mix_share_a_cluster(spark):
    # Made-up areas: six have mostly drugs, six mostly burglaries.
    rows = [(f"area {a}", ("Drugs", "Burglary")[(a % 2) ^ (n == 0)]) for a in range(12) for n in range(10 + a)]
    street = spark.createDataFrame(rows, "lsoa_code string, crime_type string")
    names = spark.createDataFrame([(f"area {a}", f"name {a}") for a in range(12)], "lsoa_code string, lsoa_name string")
    found = {int(r.lsoaCode[5:]): r for r in area_crime_profile_clusters(street, names, k=2).collect()}
    assert len(found) == 12
    assert len({found[a].cluster for a in range(0, 12, 2)}) == len({found[a].cluster for a in range(1, 12, 2)}) == 1
    assert found[0].cluster != found[1].cluster
    assert all(r.rows == 10 + a and r.listedName == f"name {a}" for a, r in found.items())


def test_area_profile_clusters(spark, tables):
    rows = q.area_crime_profile_clusters(spark, tables).collect()
    codes = [r.lsoaCode for r in rows]
    assert len(codes) == len(set(codes))
    assert all(0 <= r.cluster < 6 and r.rows > 0 for r in rows)


def test_only_crowded_tiles_are_searched_for_clusters(spark):
    # Tiles are 4 wide. 3.5 reaches over to 4.5; nobody is near 20.5.
    points = spark.createDataFrame([("a", "3.5", "1.5", 2), ("a", "4.5", "1.5", 1), ("a", "20.5", "1.5", 2), ("b", "4.5", "1.5", 1)],
                                   "g string, latitude string, longitude string, weight long")
    found = _crowded(points, ["g"], 1.0, 3).collect()
    assert sorted((r.g, r.latitude, r._tx, r._home) for r in found) == [
        ("a", "3.5", 0, True), ("a", "3.5", 1, False), ("a", "4.5", 0, False), ("a", "4.5", 1, True)]
