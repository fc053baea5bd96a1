"""Repair of conversations whose turns are damaged or out of order.

A sound conversation follows the grammar

    conversation = nothing | rounds | system rounds
    rounds = user assistant | rounds user assistant

Turns are parsed with a graph-structured stack: a node is a turn with one of
the grammar's parser stacks, and edits lead from node to node. A turn is kept,
given another role or deleted, and empty turns are inserted where one is
missing. Equal stacks merge by the least (cost, audit), where the audit names
each edit by its initial. The graph is settled from the last turn to the first.
From there every stack accepts just one of user and assistant, so edits with
equal initials never lead to different nodes, and comparing the initial alone
compares whole audits. Time and memory grow in line with the number of turns.
"""

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.plans.workspace import checkpoint_root

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")


def _stacks() -> dict[str, dict[str, str]]:
    """Every parser stack, and the stack that each role leads to from there.
    R stands for one round or more."""
    found, open_ = {}, [""]
    while open_:
        stack = open_.pop()
        after = {role: re.sub("R?ua$", "R", stack + role) for role in "sua"}
        found[stack] = {role: new for role, new in after.items() if re.fullmatch("s?R?u?", new)}
        open_ += [new for new in found[stack].values() if new not in found]
    return found


STACKS = _stacks()
COMPLETE = ("", "R", "sR")


def _insert(level: dict) -> dict:
    """Lets stacks reach cheaper ones of the same turn by inserted turns."""
    while True:
        better = {}
        for stack, moves in STACKS.items():
            for role in ROLES:
                if role in moves and (level[moves[role]][0] + INSERT, "I") < level[stack][:2]:
                    better[stack] = (level[moves[role]][0] + INSERT, "I", moves[role])
        if not better:
            return level
        level = level | better


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the least text.

    Each turn is two characters: its role's initial, and ``x`` if it has to go,
    ``t`` if it is cut off, else a space. K keeps, R changes the role, D deletes
    and I inserts."""
    far = (float("inf"), "")
    level = _insert({s: (0, "", None) if s in COMPLETE else (*far, None) for s in STACKS})
    graph = [level]
    for at in range(len(turns) - 2, -1, -2):
        role, fault = turns[at], turns[at + 1]
        here = {}
        for stack, moves in STACKS.items():
            edits = [(level[stack][0] + DELETE, "D", stack)]
            if fault != "x":
                more = TRUNCATED if fault == "t" else 0
                if role in moves:
                    edits.append((level[moves[role]][0] + more, "K", moves[role]))
                edits += [(level[moves[r]][0] + more + REROLE, "R", moves[r]) for r in ROLES if r in moves]
            here[stack] = min(edits)
        level = _insert(here)
        graph.append(level)
    cost, stack, audit = level[""][0], "", []
    while graph:
        _, edit, after = graph[-1][stack]
        if edit != "I":
            graph.pop()
        audit.append(edit)
        stack = after
    return cost, "".join(audit)


_frequent_edits = lru_cache(maxsize=1 << 14)(cheapest_edits)


def _edits(turns: str) -> tuple[int, str]:
    return _frequent_edits(turns) if len(turns) <= 64 else cheapest_edits(turns)


def _ordered(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their place in the conversation, from 1, and their first fault."""
    rows = conversations.select(
        F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
    )
    alike = Window.partitionBy("conv", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    whole = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*ENDINGS), "truncated")
    return rows.withColumn("copy", F.row_number().over(alike)).select(
        "conv", "turn", "role", "text", fault.alias("fault"), F.row_number().over(whole).cast("long").alias("place")
    )


def _summaries(batches):
    """One row per conversation from its turns in order."""
    here, held = object(), None

    def row():
        cost, audit = _edits("".join(held["turns"]))
        gaps = held["last"] - held["first"] + 1 - held["distinct"] if held["distinct"] else 0
        return (here, gaps, held["blank"], held["duplicate"], held["truncated"], held["illegal"], cost, audit)

    for batch in batches:
        rows = []
        for conv, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held is None or conv != here:
                if held is not None:
                    rows.append(row())
                here = conv
                held = {"turns": [], "first": turn, "last": None, "distinct": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "role": None}
            if turn is not None and turn != held["last"]:
                held["first"] = turn if held["last"] is None else held["first"]
                held["last"] = turn
                held["distinct"] += 1
            if fault:
                held[fault] += 1
            if held["role"] is not None and held["role"] + initial not in ("su", "ua", "au"):
                held["illegal"] += 1
            held["role"] = initial
            held["turns"].append((initial or " ") + {"blank": "x", "duplicate": "x", "truncated": "t", None: " "}[fault])
        yield from _summary_batch(rows, batch)
    if held is not None:
        yield from _summary_batch([row()], batch)


def _summary_batch(rows: list, batch: pa.RecordBatch):
    if rows:
        kinds = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=SUMMARY)


SUMMARY = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _apply(batches):
    """The repaired turns of each conversation, whose first row holds its audit."""
    conv, audit, edit, role_before = None, "", 0, ""

    def inserted(rows):
        nonlocal edit, role_before
        while edit < len(audit) and audit[edit] == "I":
            role_before = "assistant" if role_before == "u" else "user"
            rows.append((conv, edit, None, role_before, "", "I"))
            role_before, edit = role_before[0], edit + 1

    for batch in batches:
        rows = []
        for own, place, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 0:
                conv, audit, edit, role_before = own, text, 0, ""
            else:
                if audit[edit] == "R":
                    role = "assistant" if role_before == "u" else "user"
                if audit[edit] != "D":
                    rows.append((conv, edit, turn, role, text, audit[edit]))
                    role_before = role[:1]
                edit += 1
            inserted(rows)
        if rows:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["conv", "place", "turn", "role", "text", "edit"])


def repair_conversations(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Repairs every conversation by its cheapest edits.

    Turns are taken in the order of their number, nulls first; turns of equal
    number by role and text. A null role or text counts as one space. A turn is
    blank, a duplicate of an earlier one in role and text, truncated (its last
    character that is not white space ends no sentence) or sound; blank turns
    and duplicates have to go. Rows without a conversation id are one
    conversation.

    Returns two DataFrames. Summaries, one row per conversation: ``conv_col``,
    gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbouring roles that may not follow each other), cost and audit.
    Repaired turns: ``conv_col``, place (ascending), ``turn_col`` (null if
    inserted), ``role_col``, ``text_col`` and edit (K, R or I). An empty table
    gives none of either.

    No task holds the texts of a conversation, only two characters a turn.
    """
    checkpoint_root(conversations.sparkSession)
    turns = _ordered(conversations, conv_col, turn_col, role_col, text_col).checkpoint()
    kind = turns.schema["conv"].dataType.simpleString()
    summaries = (
        turns.select("conv", "turn", F.left("role", F.lit(1)).alias("role"), "fault", "place")
        .repartition("conv").sortWithinPartitions("conv", "place").select("conv", "turn", "role", "fault")
        .mapInArrow(_summaries, f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
        .checkpoint()
    )
    audits = summaries.select("conv", F.lit(0).cast("long").alias("place"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    repaired = (
        turns.select("conv", "place", "turn", "role", "text").unionByName(audits)
        .repartition("conv").sortWithinPartitions("conv", "place")
        .mapInArrow(_apply, f"conv {kind}, place long, turn long, role string, text string, edit string")
    )
    return (
        summaries.withColumnRenamed("conv", conv_col),
        repaired.select(F.col("conv").alias(conv_col), "place", F.col("turn").alias(turn_col), F.col("role").alias(role_col), F.col("text").alias(text_col), "edit"),
    )


def conversation_hashes(turns: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text`` by place, parted by newlines."""
    kind = turns.schema[conv_col].dataType.simpleString()

    def hashes(batches):
        here, digest = None, None
        for batch in batches:
            done = []
            for conv, _, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or conv != here:
                    if digest is not None:
                        done.append((here, digest.hexdigest()))
                    here, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            if done:
                yield out(done, batch)
        if digest is not None:
            yield out([(here, digest.hexdigest())], batch)

    def out(rows, batch):
        ids, digests = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests)], names=["conv", "sha256"])

    lines = turns.select(F.col(conv_col).alias("conv"), "place", F.concat(role_col, F.lit(":"), text_col).alias("line"))
    return lines.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(hashes, f"conv {kind}, sha256 string").withColumnRenamed("conv", conv_col)
