"""Reports that look for patterns in counts, on small made-up feeds with known answers."""

import itertools
import math
import random

import pytest

from crimescope.operators import changes, emerging, linkage, quality, repair, segments, waiting
from crimescope.operators.reconcile import build_crimes
from crimescope.sources.tables import outcomes_from_table, street_from_table, with_district
from tests.helpers import normalise

STREET = (
    "crime_id string, month string, reported_by string, falls_within string, longitude string, latitude string, location string, "
    "lsoa_code string, lsoa_name string, crime_type string, last_outcome_category string, context string, source_file string, published_at timestamp"
)
OUTCOMES = (
    "crime_id string, month string, reported_by string, falls_within string, longitude string, latitude string, location string, "
    "lsoa_code string, lsoa_name string, outcome_type string, source_file string, published_at timestamp"
)
FORCES = "force_id long, slug string, force_name string, region_name string, min_latitude double, max_latitude double, min_longitude double, max_longitude double"


def street(spark, rows):
    """Made-up street rows from dictionaries; the file is that of ``file`` (month) and ``slug``."""
    names = [f.split()[0] for f in STREET.split(", ")]
    full = []
    for row in rows:
        month = row.get("month", "2021-01")
        file = f"x/{row.get('file', month)}-{row.get('slug', 'port-ash')}-street.csv"
        full.append(tuple({**dict.fromkeys(names), "month": month, "source_file": file, **row}.get(n) for n in names))
    return spark.createDataFrame(full, STREET)


def outcomes(spark, rows):
    names = [f.split()[0] for f in OUTCOMES.split(", ")]
    full = [
        tuple({**dict.fromkeys(names), "source_file": f"x/{r.get('month')}-{r.get('slug', 'port-ash')}-outcomes.csv", **r}.get(n) for n in names)
        for r in rows
    ]
    return spark.createDataFrame(full, OUTCOMES)


def rows(df, key=0):
    return {r[key]: tuple(r) for r in df.collect()}


def test_stale_status(spark):
    s = street(spark, [
        {"crime_id": "a", "last_outcome_category": "open"}, {"crime_id": "a", "last_outcome_category": "open", "file": "2021-02"},
        {"crime_id": "b"}, {"crime_id": "c", "last_outcome_category": "open"}, {"crime_id": "c"},
        {"crime_id": "d", "last_outcome_category": "shut"}, {"crime_id": "e", "last_outcome_category": "shut", "file": "2021-00"},
    ])
    o = outcomes(spark, [
        {"crime_id": "a", "month": "2021-02", "outcome_type": "early"}, {"crime_id": "a", "month": "2021-03", "outcome_type": "open"},
        {"crime_id": "a", "month": "2021-03", "outcome_type": "open"}, {"crime_id": "b", "month": "2021-05", "outcome_type": "shut"},
        {"crime_id": "c", "month": "2021-05", "outcome_type": "shut"}, {"crime_id": "d", "month": "2021-05"},
        {"crime_id": "d", "month": "2021-06", "outcome_type": "shut", "slug": "far-away"}, {"crime_id": "e", "month": "2021-06", "outcome_type": "x"},
    ])
    stale = linkage.stale_incident_status(with_district(s), with_district(o))
    assert rows(stale) == {"a": ("a", "port ash", "open", 2, "2021-03", False), "b": ("b", "port ash", None, 1, "2021-05", True)}
    assert rows(linkage.stale_incident_counts(stale)) == {"port ash": ("port ash", 2)}


def test_force_boundaries(spark):
    forces = spark.createDataFrame([
        (1, "port-ash", "", "", 50.0, 51.0, 0.0, 1.0), (2, "elm", "", "", 51.0, 52.0, 1.0, 2.0),  # touch in one corner
        (3, "far", "", "", 60.0, 61.0, 0.0, 1.0), (4, "over", "", "", 50.5, 50.6, 0.5, 0.6),
    ], FORCES)
    point = lambda y, x, **more: {"latitude": y, "longitude": x, **more}
    s = street(spark, [
        point("50.1", "0.1"), point("50.55", "0.55"), point("50.55", "0.55"), point("51", "1"), point("51.5", "1.5"),
        point("60.5", "0.5"), point("50.1", None), point("1e1", "0.1"), point("50.1", "0.1", slug="unknown"), point("60.5", "0.5", slug="elm"),
    ])
    assert rows(quality.force_boundary_report(s, forces)) == {
        1: (1, "port-ash", 6, 1, 3, 1, 1, 4 / 6, 4 / 6), 2: (2, "elm", 1, 0, 0, 0, 1, 0.0, 0.0),
        3: (3, "far", 0, 0, 0, 0, 0, None, None), 4: (4, "over", 0, 0, 0, 0, 0, None, None),
    }


def test_changes_turn_the_old_table_into_the_new_one(spark):
    r = random.Random(8)
    when = lambda: f"2021-0{r.randrange(1, 6)}-01"
    s = [{"crime_id": r.choice(["a", "b", "c", None]), "crime_type": r.choice("xy"), "published_at": when()} for _ in range(60)]
    o = [{"crime_id": r.choice(["a", "b", "d", None]), "month": "2021-01", "outcome_type": r.choice(["p", None]), "published_at": when()} for _ in range(25)]
    import datetime

    for row in s + o:
        row["published_at"] = datetime.datetime.fromisoformat(row["published_at"])
    s = street_from_table(street(spark, s), keep_source=True)
    o = outcomes_from_table(outcomes(spark, o), keep_source=True)
    for cutoff in ("2021-03-01", "2020-01-01", "2022-01-01"):
        early = lambda df: df.where(f"published_at < '{cutoff}'")
        table = normalise(build_crimes(early(s), early(o)).collect())
        found = changes.crimes_changes(s, o, cutoff).collect()
        for row in found:
            key = next(iter(normalise([tuple(row)[:6]])))
            table[key] += row.copies if row.change == "added" else -row.copies
        assert +table == normalise(build_crimes(s, o).collect()) and min(table.values()) >= 0
        assert (cutoff == "2022-01-01") == (not found)


def test_waiting_curve_counts_open_cases(spark):
    s = street(spark, [{"crime_id": i, "crime_type": "theft", "month": m} for i, m in (
        ("a", "2021-01"), ("a", "2021-01"), ("a", "2021-02"), ("b", "2021-01"), ("c", "2021-03"), ("d", "2021-03"), ("e", "2021-06"), ("f", "2021/01"),
    )])
    o = outcomes(spark, [{"crime_id": i, "month": m, "outcome_type": "x"} for i, m in (("a", "2021-02"), ("a", "2021-04"), ("b", "2021-04"), ("c", "2021-02"))])
    # a after 1 month, b after 3, c at once; d is open after 1; e is too recent.
    found = [tuple(r)[1:] for r in waiting.outcome_waiting_curve(with_district(s), with_district(o)).orderBy("months").collect()]
    assert found == [(0, 4, 1, 0.75), (1, 3, 1, pytest.approx(0.5)), (3, 1, 1, 0.0)]


def test_repairs_leave_nothing_to_repair(spark):
    forces = spark.createDataFrame([(1, "port-ash", "", "", 50.0, 51.0, 0.0, 1.0), (2, "port-ash", "", "", 52.0, 53.0, 0.0, 1.0)], FORCES)
    s = street(spark, [
        {"month": "2021/02", "file": "2021-02", "crime_type": "Theft", "latitude": "0.5", "longitude": "52.5"}, {"month": "2021/13", "crime_type": "theft "},
        {"crime_type": "Theft", "latitude": "0.5", "longitude": "99"}, {"crime_type": "b", "slug": "unknown", "latitude": "0.5", "longitude": "50.5"},
        {"crime_type": "B", "latitude": "50.5", "longitude": "0.5"}, {"crime_type": None, "month": None},
    ])
    once = repair.repair_street(s, forces)
    assert sorted((tuple(r.repairs), r.month, r.crime_type, r.latitude or "") for r in once.collect() if r.month and r.repairs) == [
        (("coordinates", "month"), "2021-02", "Theft", "52.5"), (("crime_type",), "2021-01", "B", "0.5"),
        (("crime_type",), "2021/13", "Theft", ""),
    ]
    assert once.count() == 6
    again = repair.repair_street(once.drop("repairs"), forces)
    assert {len(r.repairs) for r in again.collect()} == {0}
    assert rows(repair.repair_counts(once)) == {"coordinates": ("coordinates", 1), "crime_type": ("crime_type", 2), "month": ("month", 1)}


def all_splits(counts, penalty, least=3):
    n = len(counts)
    cost = lambda a, b: -2 * sum(counts[a:b]) * math.log(sum(counts[a:b]) / (b - a)) if sum(counts[a:b]) else 0.0
    found = []
    for k in range(n // least + 1):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [0, *cuts, n]
            parts = list(itertools.pairwise(ends))
            if not k or all(b - a >= least for a, b in parts):
                found.append((sum(cost(a, b) for a, b in parts) + k * penalty, len(parts), ends[1:]))
    low = min(f[0] for f in found)
    return min(f[1:] for f in found if f[0] <= low + 1e-6)[1]


def test_segments_match_all_splits():
    r = random.Random(5)
    for _ in range(150):
        n = r.randrange(1, 14)
        counts = [r.choice([0, 1, 5, 20]) if r.random() < 0.5 else 3 for _ in range(n)]
        assert segments.best_segments(counts, 2 * math.log(n)) == all_splits(counts, 2 * math.log(n)), counts


def test_level_shift_is_found_and_missing_deliveries_are_not(spark):
    months = [f"{y}-{m:02}" for y in (2020, 2021) for m in range(1, 13)]
    delivered = [m for m in months if m != "2020-05"]
    files = spark.createDataFrame([(f"f{m}", "street", m, "port-ash", None) for m in delivered], "file_path string, feed string, period string, force_slug string, published_at timestamp")
    s = street(spark, [{"month": m, "crime_type": "theft"} for m in months for _ in range(4 if m < "2021-03" else 15)])
    found = segments.count_change_points(with_district(s), files).orderBy("firstMonth").collect()
    assert [tuple(r)[2:] for r in found] == [("2020-01", "2021-02", 13, 52, 4.0), ("2021-03", "2021-12", 10, 150, 15.0)]


def test_planted_hotspot_is_found(spark):
    """Everywhere equally busy, but for two cells in the last two months."""
    months = [f"2021-{m:02}" for m in range(1, 13)]
    at = lambda y, x, m: {"latitude": f"{50 + y / 100:.4f}1", "longitude": f"{x / 100:.4f}1", "month": m, "crime_type": "theft"}
    s = [at(y, x, m) for y in range(8) for x in range(8) for m in months]
    s += [at(y, 4, m) for y in (2, 3) for m in months[-2:] for _ in range(9)]
    found = emerging.emerging_hotspots(with_district(street(spark, s))).first()
    assert (found.cellRow, found.cellCol, found.side, found.months) == (5002, 3, 2, 2)
    assert found.incidents == 2 * 2 * 2 + 36
