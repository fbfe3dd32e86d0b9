"""Repair the turns of damaged conversations at the least cost, by a parallel Viterbi search.

A repaired conversation has an optional system turn, then pairs of a user and
an assistant turn.  Each row is kept, given another role or deleted, and empty
turns may be inserted.  Which of these is cheapest depends on all later rows,
through four numbers: the cost of finishing from the state before a row (at
the start, or after a system, user or assistant turn).

Rows are searched in chunks, all at once.  A chunk first assumes that nothing
follows it.  Fix-up passes then rerun it from the other cost vectors that can
stand at its end, each only until the vector differs by nothing but a constant
from the first pass: from there on, both choose the same edits.  Putting the
chunks' results together gives the true costs after each chunk, and with them
the edits.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.tables import written
from loadscope.llm.turns import EMPTY_SHA256, joined_digests, ordered_turns

#: Rows of a conversation that one search step covers.
CHUNK_ROWS = 1 << 16

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that an edit adds or changes: a user's, unless a user's turn came last.
ADDED = (USER, USER, ASSISTANT, USER)
#: The states in which a turn may stand, by the first letter of its role, and the state after it.
KEPT = {"s": {START: SYSTEM}, "u": dict.fromkeys((START, SYSTEM, ASSISTANT), USER), "a": {USER: ASSISTANT}}
LEGAL_PAIRS = {"su", "ua", "au"}
CHANGE_COST, DELETE_COST, TRUNCATED_COST = 2, 3, 1

#: One letter for each row: its role's first letter (o: any other) among sound, truncated and unusable rows.
SOUND, TRUNCATED, UNUSABLE, END = "suao", "SUAO", "0123", "$"
ROLE_LETTERS = str.maketrans(TRUNCATED + UNUSABLE, SOUND * 2)

#: Edits with the new role: u, a change it; U, A insert a turn.  As printed: Keep, Delete, Rerole, Insert.
PRINTED = ("uaUA", "RRII")

Costs = tuple[float, float, float, float]


@cache
def _choices(row: str, state: int) -> list[tuple[str, float, int]]:
    """What can be done with a row in a state: the edit, its cost and the next state."""
    if row == END:
        return [("", 0, state)] if state in (START, ASSISTANT) else []
    found = [("D", DELETE_COST, state)]
    if row not in UNUSABLE:
        extra = TRUNCATED_COST if row in TRUNCATED else 0
        found.append(("R", CHANGE_COST + extra, ADDED[state]))
        if state in KEPT.get(row.lower(), {}):
            found.append(("K", extra, KEPT[row.lower()][state]))
    return found


@cache
def _full_costs(row: str, after: Costs) -> Costs:
    """The least cost of finishing from each state before ``row``, given the costs after it."""
    costs = [min((cost + after[to] for _, cost, to in _choices(row, state)), default=float("inf")) for state in range(4)]
    for _ in range(2):  # more than two inserted turns in a row are never cheapest
        costs = [min(cost, CHANGE_COST + costs[ADDED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def costs_before(row: str, after: Costs) -> Costs:
    """As ``_full_costs``, less the smallest of them, so vectors that differ by a constant are equal."""
    costs = _full_costs(row, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def edit(row: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The cheapest edits at ``row`` whose printed letters come first: edits, their cost, next state."""
    costs = _full_costs(row, after)
    cheapest = [(letter, cost, to) for letter, cost, to in _choices(row, state) if cost + after[to] == costs[state]]
    if CHANGE_COST + costs[ADDED[state]] == costs[state]:
        cheapest.append(("I", CHANGE_COST, ADDED[state]))
    letter, cost, to = min(cheapest)
    if letter == "R":
        letter = "u" if to == USER else "a"
    if letter == "I":
        more, added, end = edit(row, after, to)
        return ("U" if to == USER else "A") + more, cost + added, end
    return letter, int(cost), to


def _possible_costs() -> list[Costs]:
    """All cost vectors that can stand between two rows; the first stands after the end."""
    found = [(0, 0, 0, 0)]
    for after in found:
        found += sorted({costs_before(row, after) for row in SOUND + TRUNCATED + UNUSABLE + END}.difference(found))
    return found


BORDERS = _possible_costs()


def search_chunk(rows: str) -> list[int]:
    """For each vector of ``BORDERS`` after the chunk: the number of the one before it, and the state after it for each state before it."""
    n = len(rows)
    guess = [BORDERS[0]]
    for row in reversed(rows):
        guess.append(costs_before(row, guess[-1]))
    guess.reverse()
    reached = [(START, SYSTEM, USER, ASSISTANT)]
    for row, after in zip(rows, guess[1:], strict=True):
        reached.append(tuple(edit(row, after, state)[2] for state in reached[-1]))
    found = []
    for border in BORDERS:
        fixed, at = [border], n
        while at and fixed[-1] != guess[at]:
            at -= 1
            fixed.append(costs_before(rows[at], fixed[-1]))
        states = reached[at]
        for i in range(at, n):
            states = tuple(edit(rows[i], fixed[n - 1 - i], state)[2] for state in states)
        found += [BORDERS.index(guess[0] if at else fixed[-1]), *states]
    return found


def _stitch(chunks: pd.DataFrame) -> pd.DataFrame:
    """What stands before and after each chunk of one conversation, from all its chunks' searches."""
    chunks = chunks.sort_values("chunk")
    border, after = 0, []
    for search in reversed(chunks["search"].tolist()):
        after.append(border)
        border = int(search[5 * border])
    after.reverse()
    state, before = START, []
    for search, border in zip(chunks["search"], after, strict=True):
        before.append(state)
        state = int(search[5 * border + 1 + state])
    return chunks[["conv_id", "chunk"]].assign(after=after, state=before, prior=chunks["last_row"].shift(fill_value=""))


def trace(rows: str, after: int = 0, state: int = START, prior: str = "") -> tuple[str, int, int]:
    """A chunk's edits, their cost, and how many neighbouring rows have roles that may not follow each other."""
    costs = [BORDERS[after]]
    for row in reversed(rows):
        costs.append(costs_before(row, costs[-1]))
    edits, total = [], 0
    for i, row in enumerate(rows):
        letters, cost, state = edit(row, costs[len(rows) - 1 - i], state)
        edits.append(letters)
        total += cost
    roles = (prior + rows.removesuffix(END)).translate(ROLE_LETTERS)
    return "".join(edits), total, sum(a + b not in LEGAL_PAIRS for a, b in pairwise(roles))


def _search(rows: pa.Array) -> pa.Array:
    return pa.array([search_chunk(r) for r in rows.to_pylist()], pa.list_(pa.int32()))


def _trace(rows: pa.Array, after: pa.Array, state: pa.Array, prior: pa.Array) -> pa.Array:
    found = [trace(*r) for r in zip(*(c.to_pylist() for c in (rows, after, state, prior)), strict=True)]
    kinds = {"edits": pa.string(), "cost": pa.int64(), "illegal": pa.int64()}
    return pa.StructArray.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def _faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, place, fault``: each row's first fault (``blank``, ``duplicate``, ``truncated`` or null), without its text."""
    read = turns.select(
        "conv_id",
        "turn",
        "role",
        "place",
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("same"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("unfinished"),
    )
    repeated = read.groupBy("conv_id", "same").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = read.join(written(repeated, "repeated-turns"), ["conv_id", "same"], "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first_place"), "duplicate").when(F.col("unfinished"), "truncated")
    return found.select("conv_id", "turn", "role", "place", fault.alias("fault"))


def _row_letter() -> Column:
    """The letter for a row's role and fault."""
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    role = F.when(F.col("role") == "", 4).otherwise(role)
    letters = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(UNUSABLE)
    return F.substr(letters, role, F.lit(1))


def repair_conversations(conversations: DataFrame, chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and an account of each conversation's faults and repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Null roles and texts count as empty, and rows
    without a turn come first.

    Turns: ``conv_id, place, step, role, text``; the first three give the order.
    Account: ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the rows whose first fault is that they are ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no final mark),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``,
    and ``audit``: the edits in order, K(eep), D(elete), R(erole) and I(nsert).
    Of equally cheap repairs, the one whose audit sorts first is taken.
    """
    turns = ordered_turns(conversations)
    checked = written(_faults(turns), "checked-turns")
    chunk = F.floor(F.col("place") / chunk_rows)
    letters = checked.select("conv_id", "place", chunk.alias("chunk"), _row_letter().alias("row"))
    rows = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "row"))), lambda r: r["row"]), "")
    chunks = written(letters.groupBy("conv_id", "chunk").agg(F.min("place").alias("first_place"), rows.alias("rows")), "turn-chunks")

    # Conversations in several chunks: at most one for each border between chunks.
    spans = chunks.groupBy("conv_id").agg(F.min("chunk").alias("first"), F.max("chunk").alias("last")).where("first < last")
    parts = chunks.join(written(spans.drop("first"), "long-conversations"), "conv_id", "left")
    ended = F.when(F.col("chunk") < F.col("last"), F.col("rows")).otherwise(F.concat("rows", F.lit(END)))
    parts = parts.withColumn("ended", ended)
    searched = parts.where("last is not null").select("conv_id", "chunk", F.right("rows", F.lit(1)).alias("last_row"), F.arrow_udf(_search, "array<int>")("ended").alias("search"))
    borders = searched.groupBy("conv_id").applyInPandas(_stitch, "conv_id long, chunk long, after int, state int, prior string")
    parts = parts.join(written(borders, "chunk-borders"), ["conv_id", "chunk"], "left")
    around = [F.coalesce("after", F.lit(0)), F.coalesce("state", F.lit(START)), F.coalesce("prior", F.lit(""))]
    edits = F.arrow_udf(_trace, "edits string, cost long, illegal long")("ended", *around)
    traced = written(parts.select("conv_id", "chunk", "first_place", edits.alias("t")).select("*", "t.*").drop("t"), "turn-edits")
    return _repaired(turns, traced), _account(checked, traced)


def _repaired(turns: DataFrame, traced: DataFrame) -> DataFrame:
    """Apply the edits: each row's come with the turns inserted before it; those after the last row stand alone."""
    steps = F.posexplode(F.regexp_extract_all("edits", F.lit("[UA]*[KDua]|[UA]+$"), F.lit(0))).alias("at", "step")
    edits = traced.select("conv_id", "first_place", steps).select("conv_id", (F.col("first_place") + F.col("at")).alias("place"), "step")
    applied = edits.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    letters = applied.select("conv_id", "place", "role", "text", F.posexplode(F.split("step", "")).alias("step", "letter")).where("letter not in ('D', '')")
    role = F.when(F.col("letter") == "K", F.col("role")).when(F.lower("letter") == "u", "user").otherwise("assistant")
    return letters.select("conv_id", "place", "step", role.alias("role"), F.when(F.col("letter").isin("U", "A"), "").otherwise(F.col("text")).alias("text"))


def _account(checked: DataFrame, traced: DataFrame) -> DataFrame:
    counted = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "edits"))), lambda c: c["edits"]), "")
    costs = traced.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.translate(audit, *PRINTED).alias("audit"))
    return counted.join(costs, "conv_id")


def audit_conversations(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """The account of every conversation in ``expected`` (``conv_id``), with the SHA-256 of its repaired ``role:text`` lines.

    A conversation without rows has no faults, costs nothing and stays empty.
    """
    turns, account = repair_conversations(conversations)
    lines = turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_digests(lines, "conv_id", ["place", "step"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    found = expected.select("conv_id").distinct().join(account, "conv_id", "left").join(digests, "conv_id", "left")
    return found.fillna(0).fillna("", ["audit"]).fillna({"repaired_sha256": EMPTY_SHA256})
