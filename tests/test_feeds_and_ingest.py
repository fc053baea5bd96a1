"""CSV feeds, district names, reconciliation and the ingest job on small invented trees."""

import os

import pytest
from pyspark.errors import AnalysisException

from crimescope.operators import reports
from crimescope.plans import jobs
from crimescope.sources.csv_feeds import read_outcomes_csv, read_street_csv

STREET_HEAD = ("Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,"
               "LSOA name,Crime type,Last outcome category,Context")
OUT_HEAD = ("Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,"
            "LSOA name,Outcome type")


def write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))


def street_line(cid, crime_type, outcome, lat="51.0", lon="-2.0", month="2018-01", fields=12):
    vals = [cid, month, "Force", "Force", lon, lat, "On or near X", "E01", "Area 001A", crime_type, outcome, ""]
    return ",".join(vals[:fields])


def outcome_line(cid, outcome, month="2018-01"):
    return ",".join([cid, month, "Force", "Force", "-2.0", "51.0", "On or near X", "E01", "Area 001A", outcome])


# Invented for these tests: two districts with matched and unmatched incidents
# and outcomes that differ from the incident's own status.
# (id, district, latitude, longitude, type, own status, outcome recorded or None)
SAMPLE = [
    ("inc-a1", "north-fenmoor", "50.100000", "-1.250000", "Robbery", "Under investigation", "Suspect charged"),
    ("inc-a2", "north-fenmoor", "50.110500", "-1.260000", "Burglary", "Under investigation", None),
    ("inc-a3", "north-fenmoor", "50.120000", "-1.270000", "Burglary", "Awaiting court outcome", "Awaiting court outcome"),
    ("inc-a4", "north-fenmoor", "50.130000", "-1.280500", "Shoplifting", "Under investigation", "Local resolution"),
    ("inc-b1", "oxmere", "52.400000", "0.300000", "Drugs", "Formal action not in the public interest", None),
    ("inc-b2", "oxmere", "52.410000", "0.310000", "Drugs", "Under investigation", "Offender given a drugs possession warning"),
    ("inc-b3", "oxmere", "52.420000", "0.320000", "Drugs", "Local resolution", "Local resolution"),
    ("inc-b4", "oxmere", "52.430000", "0.330000", "Burglary", "Under investigation", None),
    ("inc-b5", "oxmere", "52.440000", "0.340000", "Bicycle theft", "Under investigation", "Suspect charged"),
]


@pytest.fixture()
def sample_tree(tmp_root):
    root = os.path.join(tmp_root, "feeds")
    for slug in ("north-fenmoor", "oxmere"):
        rows = [r for r in SAMPLE if r[1] == slug]
        lines = [STREET_HEAD]
        for i, (cid, _, lat, lon, ctype, own, _) in enumerate(rows):
            lines.append(street_line(cid, ctype, own, lat, lon, fields=11 if i == len(rows) - 1 else 12))
        write(root, f"2018-01/2018-01-{slug}-street.csv", lines)
        outs = [OUT_HEAD] + [outcome_line(r[0], r[6]) for r in rows if r[6] is not None]
        if slug == "oxmere":
            outs += [outcome_line("no-incident-1", "Suspect charged"), outcome_line("no-incident-2", "")]
        write(root, f"2018-01/2018-01-{slug}-outcomes.csv", outs)
    return root


def test_sample_crimes_table(spark, sample_tree, tmp_root):
    crimes = jobs.ingest_crimes(spark, sample_tree, os.path.join(tmp_root, "crimes"))
    got = sorted(tuple(r) for r in crimes.collect())
    want = sorted(
        (cid, slug.replace("-", " "), lat, lon, ctype, feed if feed is not None else own)
        for cid, slug, lat, lon, ctype, own, feed in SAMPLE
    )
    assert got == want
    assert crimes.columns == ["crimeId", "districtName", "latitude", "longitude", "crimeType", "lastOutcome"]


def test_sample_reports(spark, sample_tree, tmp_root):
    crimes = jobs.ingest_crimes(spark, sample_tree, os.path.join(tmp_root, "crimes"))
    counts = [tuple(r) for r in reports.district_crime_report(crimes).collect()]
    assert sorted(counts) == sorted([
        ("north fenmoor", "Burglary", 2), ("north fenmoor", "Robbery", 1), ("north fenmoor", "Shoplifting", 1),
        ("oxmere", "Drugs", 3), ("oxmere", "Burglary", 1), ("oxmere", "Bicycle theft", 1),
    ])
    # Order: district ascending, count descending.
    keys = [(d, -c) for d, _, c in counts]
    assert keys == sorted(keys)
    one = [tuple(r) for r in reports.district_crime_report(crimes, "oxmere").collect()]
    assert one == [("oxmere", "Drugs", 3), ("oxmere", "Bicycle theft", 1), ("oxmere", "Burglary", 1)]
    for value in ("Oxmere", "north-fenmoor", "", "nowhere"):
        assert reports.district_crime_report(crimes, value).count() == 0
    types = {"Burglary": 3, "Drugs": 3, "Robbery": 1, "Shoplifting": 1, "Bicycle theft": 1}
    assert {r[0] for r in reports.crime_types(crimes).collect()} == set(types)
    assert {r[0] for r in reports.districts(crimes).collect()} == {"north fenmoor", "oxmere"}
    by_type = [tuple(r) for r in reports.crime_type_report(crimes).collect()]
    assert [n for _, n in by_type] == [3, 3, 1, 1, 1]
    assert dict(by_type) == types


def test_file_selection(spark, tmp_root):
    root = os.path.join(tmp_root, "feeds")
    write(root, "2018-01/2018-01-kent-street.csv", [STREET_HEAD, street_line("a", "Drugs", "x")])
    write(root, "2018-01/2018-01-kent-outcomes.csv", [OUT_HEAD, outcome_line("a", "y")])
    # Ignored: in the root, two levels down, another suffix.
    write(root, "2018-01-kent-street.csv", [STREET_HEAD, street_line("b", "Drugs", "x")])
    write(root, "2018-01/deeper/2018-01-kent-street.csv", [STREET_HEAD, street_line("c", "Drugs", "x")])
    write(root, "2018-01/2018-01-kent-street.txt", [STREET_HEAD, street_line("d", "Drugs", "x")])
    ids = [r[0] for r in read_street_csv(spark, root).collect()]
    assert ids == ["a"]


def test_no_outcomes_file_raises(spark, tmp_root):
    root = os.path.join(tmp_root, "feeds")
    write(root, "2018-01/2018-01-kent-street.csv", [STREET_HEAD, street_line("a", "Drugs", "x")])
    with pytest.raises(AnalysisException):
        read_outcomes_csv(spark, root).collect()


def test_permissive_parsing(spark, tmp_root):
    root = os.path.join(tmp_root, "feeds")
    write(root, "2018-01/2018-01-kent-street.csv", [
        STREET_HEAD,
        "short,2018-01",
        street_line("long", "Drugs", "x") + ",extra,fields",
        "",
        'quoted,2018-01,F,F,-2.0,51.0,"On or near A, B",E01,A,Drugs,x,',
        ',2018-01,F,F,-2.0,51.0,L,E01,A,Drugs,x,',
        '"",2018-01,F,F,-2.0,51.0,L,E01,A,Drugs,x,',
        ' ,2018-01,F,F,-2.0,51.0,L,E01,A,Drugs,x,',
    ])
    rows = read_street_csv(spark, root).collect()
    assert len(rows) == 6
    short = [r for r in rows if r.crimeId == "short"][0]
    assert short.month == "2018-01" and short.reportedBy is None and short.context is None
    assert short.districtName == "kent"
    long = [r for r in rows if r.crimeId == "long"][0]
    assert long.context is None and long.crimeType == "Drugs"
    quoted = [r for r in rows if r.crimeId == "quoted"][0]
    assert quoted.location == "On or near A, B"
    assert sorted([r.crimeId for r in rows if r.crimeId in (None, " ")], key=str) == [" ", None, None]


def test_join_semantics(spark, tmp_root):
    root = os.path.join(tmp_root, "feeds")
    write(root, "2018-01/2018-01-kent-street.csv", [
        STREET_HEAD,
        street_line("two", "Drugs", "own"),                  # two outcomes, different months
        street_line("nullout", "Drugs", "own"),              # its outcome value is null
        street_line("nomatch", "Drugs", None or ""),          # no outcome, own outcome empty
        street_line("elsewhere", "Drugs", "own"),            # outcome filed under another district
        street_line("", "Anti-social behaviour", ""),        # null id, twice
        street_line("", "Anti-social behaviour", ""),
        street_line("rep", "Drugs", "own"), street_line("rep", "Drugs", "own"),  # m = 2
    ])
    write(root, "2018-01/2018-01-kent-outcomes.csv", [
        OUT_HEAD,
        outcome_line("two", "first", "2018-01"),
        outcome_line("two", "second", "2018-03"),
        outcome_line("nullout", ""),
        outcome_line("", "null id outcome"),
        outcome_line("rep", "r1"), outcome_line("rep", "r2"), outcome_line("rep", "r3"),  # n = 3
    ])
    write(root, "2018-02/2018-02-sussex-outcomes.csv", [OUT_HEAD, outcome_line("elsewhere", "not mine")])
    crimes = jobs.ingest_crimes(spark, root, os.path.join(tmp_root, "crimes"))
    got = sorted((tuple(r) for r in crimes.select("crimeId", "lastOutcome").collect()), key=str)
    want = sorted([
        ("two", "first"), ("two", "second"), ("nullout", "own"), ("nomatch", None), ("elsewhere", "own"),
        (None, None), (None, None),
    ] + [("rep", o) for o in ("r1", "r2", "r3") for _ in range(2)], key=str)
    assert got == want


def test_second_ingest_fails(spark, sample_tree, tmp_root):
    path = os.path.join(tmp_root, "crimes")
    jobs.ingest_crimes(spark, sample_tree, path)
    with pytest.raises(AnalysisException):
        jobs.ingest_crimes(spark, sample_tree, path)


def test_text_kept_as_given(spark, sample_tree, tmp_root):
    crimes = jobs.ingest_crimes(spark, sample_tree, os.path.join(tmp_root, "crimes"))
    row = crimes.where("crimeId = 'inc-a4'").first()
    assert row.longitude == "-1.280500"


def test_random_ids_in_the_crimes_table_take_little_more_than_half_their_length(spark, tmp_path):
    from crimescope.sources.sinks import write_crimes
    from tests.helpers import stored_size

    assert stored_size(write_crimes, spark, str(tmp_path)) < 0.75 * 64 * 20000
