"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import itertools
import random
import re

from crimescope.llm.conversation_repair import cheapest_edits, conversation_hashes, repair_conversations


def all_repairs(turns):
    """The least (cost, audit) of all edits with up to three insertions at each place."""
    best = (float("inf"), "")
    places = [turns[i : i + 2] for i in range(0, len(turns), 2)]
    options = []
    for role, fault in places:
        more = 3 if fault == "t" else 0
        own = [(4, "D", "")]
        if fault != "x":
            own += [(more, "K", role), (more + 3, "R", "u"), (more + 3, "R", "a")]
        options.append(own)
    inserted = [(3 * n, "I" * n, "".join(x)) for n in range(3) for x in itertools.product("ua", repeat=n)]
    steps = [inserted]
    for own in options:
        steps += [own, inserted]
    for chosen in itertools.product(*steps):
        cost = sum(c[0] for c in chosen)
        if cost <= best[0] and re.fullmatch("(s?(ua)+)?", "".join(c[2] for c in chosen)):
            best = min(best, (cost, "".join(c[1] for c in chosen)))
    return best


def test_edits_match_a_search_over_all():
    every = ["".join(x) for n in range(3) for x in itertools.product(["u ", "a ", "s ", "? ", "ux", "at"], repeat=n)]
    r = random.Random(2)
    longer = ["".join(r.choice(["u ", "a ", "s ", "ux", "at", "st"]) for _ in range(3)) for _ in range(12)]
    for turns in every + longer:
        assert cheapest_edits(turns) == all_repairs(turns), turns


def test_long_conversations_take_linear_time():
    assert cheapest_edits("u a " * 50_000) == (0, "K" * 100_000)
    assert cheapest_edits("u " * 20_000)[0] == 30_000


def test_turns_and_summaries(spark):
    rows = [
        # A gap, a blank turn, a repeated turn and one that is cut off.
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "assistant", " \n"), (1, 5, "assistant", "Well, I"),
        (2, None, None, None), (2, None, "user", "Why?"),
        (None, 3, "assistant", "Yes. \t"), (None, 4, "user", "No?"),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, audit string")
    summaries, repaired = repair_conversations(turns.repartition(4))
    assert {r[0]: tuple(r)[1:] for r in summaries.collect()} == {
        1: (2, 1, 1, 1, 2, 11, "KKDDK"),
        2: (0, 1, 0, 0, 1, 7, "DKI"),
        None: (0, 0, 0, 0, 0, 6, "IKKI"),
    }
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {
        1: ["system:Be brief.", "user:Hi!", "assistant:Well, I"], 2: ["user:Why?", "assistant:"],
        None: ["user:", "assistant:Yes. \t", "user:No?", "assistant:"],
    }
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    summaries, repaired = repair_conversations(turns.limit(0))
    assert summaries.collect() == repaired.collect() == []
