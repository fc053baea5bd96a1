"""Column functions and generic operators against brute force on invented rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from crimescope.functions.months import is_valid_month, month_from_index, month_index
from crimescope.functions.text import canonical_text, is_blank, is_plain_decimal
from crimescope.operators.graph import connected_components
from crimescope.operators.topk import top_k_with_ties


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("text,ok", [("-2.5", True), ("51", True), ("5.", False), (".5", False), ("1e3", False), ("", False), (" 1", False), (None, False)])
def test_plain_decimal(spark, text, ok):
    assert one(spark, is_plain_decimal, text) is ok


@pytest.mark.parametrize("text,idx", [("2021-01", 2021 * 12), ("2021-12", 2021 * 12 + 11), ("2021-13", None), ("2021/03", None), (None, None), ("21-01", None)])
def test_month_index(spark, text, idx):
    assert one(spark, month_index, text) == idx
    assert one(spark, is_valid_month, text) is (idx is not None)
    if idx is not None:
        assert one(spark, month_from_index, idx, "int") == text


def test_text_forms(spark):
    assert one(spark, canonical_text, "  Anti-social   Behaviour ") == "anti-social behaviour"
    assert one(spark, is_blank, "   ") is True
    assert one(spark, is_blank, "") is True
    assert one(spark, is_blank, " a ") is False
    assert one(spark, is_blank, None) is False


def test_top_k_with_ties_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in range(4):
        # Group 0 is much larger than the others, and counts repeat so ties occur at the boundary.
        for m in range(400 if g == 0 else rng.randint(1, 30)):
            rows.append((f"g{g}", f"m{m}", rng.randint(1, 6)))
    df = spark.createDataFrame(rows, "g string, m string, v long")
    got = {(r.g, r.m, r.rank) for r in top_k_with_ties(df, ["g"], ["m"], "v", 3, buckets=8).collect()}
    want = set()
    by_group = defaultdict(list)
    for g, m, v in rows:
        by_group[g].append((m, v))
    for g, members in by_group.items():
        for m, v in members:
            rank = 1 + sum(1 for _, w in members if w > v)
            if rank <= 3:
                want.add((g, m, rank))
    assert got == want


def test_connected_components_match_brute_force(spark):
    rng = random.Random(11)
    vertices = [("a", i) for i in range(60)] + [("b", i) for i in range(10)]
    edges = [("a", rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [("b", 1, 2), ("b", 2, 3)]
    v = spark.createDataFrame(vertices, "g string, id int")
    e = spark.createDataFrame(edges, "g string, src int, dst int")
    got = {(r.g, r.id): r.label for r in connected_components(v, e, ["g"]).collect()}
    parent = {x: x for x in vertices}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for g, a, b in edges:
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in vertices:
        members[find(x)].append(x)
    for root, xs in members.items():
        smallest = min(i for _, i in xs)
        assert all(got[x] == smallest for x in xs)


def test_connected_components_on_a_long_chain(spark):
    n = 200
    v = spark.createDataFrame([("c", i) for i in range(n)], "g string, id int")
    e = spark.createDataFrame([("c", i + 1, i) for i in range(n - 1)], "g string, src int, dst int")
    labels = {r.id: r.label for r in connected_components(v, e, ["g"]).collect()}
    assert set(labels.values()) == {0} and len(labels) == n


def test_rounds_do_not_inflate_the_estimated_size_of_components(spark):
    from crimescope.llm.components import star_components

    n = 200
    v = spark.createDataFrame([("c", i) for i in range(n)], "g string, id long")
    e = spark.createDataFrame([("c", i + 1, i) for i in range(n - 1)], "g string, src long, dst long")
    for found in (connected_components(v, e, ["g"]), star_components(e)):
        size = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        # No more than one join of two tables of unknown size.
        assert int(str(size)) < 10**40


def test_scale_settings_size_shuffles_from_input(spark):
    from crimescope.plans.settings import ADVISORY_PARTITION_BYTES, apply_settings, scale_settings

    big = scale_settings(100 * 10**12, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == math.ceil(100 * 10**12 / ADVISORY_PARTITION_BYTES)
    small = scale_settings(10**6, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_settings(spark, {"spark.sql.shuffle.partitions": before})
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_text_forms_treat_unicode_space_as_space(spark):
    assert one(spark, canonical_text, "\u00a0Burglary\u2003 ") == "burglary"
    assert one(spark, canonical_text, "Theft\u00a0\u00a0(other)") == "theft (other)"
    assert one(spark, is_blank, "\u00a0\u2003") is True
