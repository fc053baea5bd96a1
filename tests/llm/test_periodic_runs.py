"""Periodic runs against a search over all periods, on made-up words."""

import random

import numpy as np
import pytest

from crimescope.llm.periodic_runs import collapse_runs, find_periods


def all_runs(words, least=24):
    """(start, end, smallest period) of every run, by comparing at every lag."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            same = i + lag < len(words) and words[i] == words[i + lag]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + lag - start >= max(least, 3 * lag):
                    found.setdefault((start, i + lag), lag)
                start = None
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def looped(r):
    words = [r.randrange(r.choice([2, 3, 40])) for _ in range(r.randrange(300))]
    for _ in range(r.randrange(3)):
        loop = [r.randrange(r.choice([2, 40])) for _ in range(r.randrange(1, 60))]
        at = r.randrange(len(words) + 1)
        words[at:at] = (loop * 9)[: int(len(loop) * r.uniform(2.5, 8))]
    return words


def test_batches_match_a_search_over_all_periods():
    r = random.Random(4)
    for _ in range(60):
        texts = [looped(r) for _ in range(r.randrange(1, 8))]
        first = np.cumsum([0, *map(len, texts)])
        expected = [(a + first[k], b + first[k], p) for k, t in enumerate(texts) for a, b, p in all_runs(t)]
        assert [tuple(x) for x in find_periods(np.array(sum(texts, []), np.int64), first).tolist()] == expected


@pytest.mark.parametrize("words", [
    [bin(i).count("1") % 2 for i in range(4000)],  # no three equal neighbours of any length
    [0] * 4000,
    [bin(i).count("1") % 2 for i in range(700)] * 4,
    [int(i * 0.6180339887) - int((i - 1) * 0.6180339887) for i in range(1, 2500)],
], ids=["overlap-free", "constant", "long loop", "golden"])
def test_words_that_mislead_hashes(words):
    assert [tuple(x) for x in find_periods(np.array(words), np.array([0, len(words)])).tolist()] == all_runs(words)


def test_collapsed_texts(spark):
    loop = " ".join(f"w{k}" for k in range(10))
    texts = {
        1: None, 2: "", 3: " \t\n", 4: "one", 5: f"start x\t{loop}  {loop}\n{loop} end", 6: "é " * 30, 7: "a b " * 11,
        8: " ".join(f"q{k}" for k in range(30_000)) + " tail" * 50_000,
    }
    rows = [(i, t, 0, "runs") for i, t in texts.items()] + [(4, "one", 1, "x"), (None, "b " * 24, 1, "x")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, n_words int, id string")).collect()
    by_id = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert len(found) == len(rows)
    assert by_id[1] == by_id[2] == by_id[3] == (0, [], "")
    assert by_id[4] == (1, [], "one")
    assert by_id[5] == (32, [(1, 30, 10)], f"start x {loop} end")
    assert by_id[6] == (30, [(0, 30, 1)], "é")
    assert by_id[7] == (22, [], " ".join("a b".split() * 11))
    assert by_id[8][:2] == (80_000, [(30_000, 50_000, 1)]) and by_id[8][2].endswith("q29999 tail")
    assert by_id[None] == (24, [(0, 24, 1)], "b")
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
