"""Reconciliation against a nested-loop reading of its rules, on random feeds
with null ids, null outcomes, repeated keys and ids shared across districts."""

import random

import pytest

from crimescope.operators.reconcile import build_crimes
from crimescope.schemas import OUTCOME_COLUMNS, STREET_COLUMNS


def random_feeds(seed):
    rng = random.Random(seed)
    ids = [None, "a", "b", "c", "d", " "]
    districts = ["kent", "avon", ""]
    street, outcomes = [], []
    for _ in range(rng.randint(5, 40)):
        row = dict.fromkeys(STREET_COLUMNS)
        row.update(crimeId=rng.choice(ids), crimeType=rng.choice([None, "Drugs", "drugs "]),
                   lastOutcome=rng.choice([None, "own1", "own2"]), latitude=rng.choice(["51.0", None]),
                   longitude="-1.000100", districtName=rng.choice(districts))
        street.append(row)
        if rng.random() < 0.2:
            street.append(dict(row))  # an exact copy
    for _ in range(rng.randint(0, 40)):
        row = dict.fromkeys(OUTCOME_COLUMNS)
        row.update(crimeId=rng.choice(ids), lastOutcome=rng.choice([None, "out1", "out2"]),
                   districtName=rng.choice(districts))
        outcomes.append(row)
    return street, outcomes


def expected(street, outcomes):
    rows = []
    for s in street:
        matches = [o for o in outcomes
                   if s["crimeId"] is not None and o["crimeId"] == s["crimeId"] and o["districtName"] == s["districtName"]]
        base = (s["crimeId"], s["districtName"], s["latitude"], s["longitude"], s["crimeType"])
        if not matches:
            rows.append(base + (s["lastOutcome"],))
        for o in matches:
            rows.append(base + (o["lastOutcome"] if o["lastOutcome"] is not None else s["lastOutcome"],))
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("plan", ["salted", "separate"])
def test_random_feeds(spark, seed, plan):
    street, outcomes = random_feeds(seed)
    s_cols, o_cols = STREET_COLUMNS + ["districtName"], OUTCOME_COLUMNS + ["districtName"]
    s_df = spark.createDataFrame([tuple(r[c] for c in s_cols) for r in street], ", ".join(f"{c} string" for c in s_cols))
    o_df = spark.createDataFrame([tuple(r[c] for c in o_cols) for r in outcomes], ", ".join(f"{c} string" for c in o_cols))
    got = sorted((tuple(r) for r in build_crimes(s_df, o_df, null_ids=plan).collect()), key=str)
    assert got == expected(street, outcomes)
