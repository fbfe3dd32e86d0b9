"""Conversation repair and the trie of openings, against plain versions over small rows.

All chat turns here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from loadscope.llm.conversation_repair import audit_conversations, repair_conversations
from loadscope.llm.conversation_trie import conversation_trie
from loadscope.llm.turns import joined_digests

TURNS = "conv_id long, turn long, role string, text string, place long, depth long"  # the last two clash with names in use


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in found.items()}


def faults(turns):
    seen, found = set(), []
    for *_, role, text in turns:
        last = text.strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, audit and lines of the best repair, by trying every edit."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    wrong = faults(turns)

    @cache
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def add(cost, letter, role, text, j, inserts):
            to = last if role is None else after.get((last, role[:1]))
            rest = to is not None and best(j, to, inserts)
            if rest:
                options.append((cost + rest[0], letter + rest[1], (() if role is None else (f"{role}:{text}",)) + rest[2]))

        if inserted < 2:
            add(2, "I", "user", "", i, inserted + 1)
            add(2, "I", "assistant", "", i, inserted + 1)
        if i < len(turns):
            *_, role, text = turns[i]
            add(3, "D", None, None, i + 1, 0)
            if wrong[i] in (None, "truncated"):
                extra = wrong[i] == "truncated"
                add(extra, "K", role, text, i + 1, 0)
                add(2 + extra, "R", "user", text, i + 1, 0)
                add(2 + extra, "R", "assistant", text, i + 1, 0)
        return min(options, default=None)

    return best(0, "", 0)


def made_up_turns(seed, conversations=60):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "And then", "", " \n", None, "Why?", "Yes. ", "ß…", "long " * 50 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for c in range(conversations) for _ in range(rng.randint(0, 9))]
    return rows + rows[:20]


@pytest.mark.parametrize("chunk_rows", [1 << 16, 3, 1])
def test_repair_is_the_cheapest(spark, chunk_rows):
    rows = made_up_turns(1)
    turns, account = repair_conversations(spark.createDataFrame([(*r, 0, 0) for r in rows], TURNS), chunk_rows)
    lines = defaultdict(list)
    for r in turns.orderBy("conv_id", "place", "step").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    expected = {}
    for conv, own in in_order(rows).items():
        numbers = [t[1] for t in own if t[0]]
        roles = [t[2][:1] for t in own]
        cost, audit, repaired = cheapest(tuple(own))
        expected[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults(own).count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
            cost,
            audit,
        )
        assert lines[conv] == list(repaired)
    assert {r.conv_id: tuple(r)[1:] for r in account.collect()} == expected


def test_a_long_regular_conversation_in_many_chunks(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1, 402)]  # begins and ends with the assistant
    _, account = repair_conversations(spark.createDataFrame([(*r, 0, 0) for r in rows], TURNS), chunk_rows=7)
    (row,) = account.collect()
    assert (row.cost, row.audit, row.illegal) == (2, "I" + "K" * 401, 0)


def test_conversations_without_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert audit_conversations(none, none).count() == 0
    (row,) = audit_conversations(none, spark.createDataFrame([(5,), (5,)], "conv_id long")).collect()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", sha(""))


def openings(turns, ids):
    """Every opening by (smallest member, depth), straight from the definition."""
    whole = {c: tuple(t[2:] for t in turns.get(c, [])) for c in ids}
    members = defaultdict(list)
    for conv, own in whole.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
    found = {}
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = sum(len(m) == len(node) + 1 for m in below)
        leaves = sum(not any(len(k) == len(m) + 1 and k[:-1] == m for k in below) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        found[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), children, leaves, saved, sha(ends))
    return found


def test_trie_matches_the_definition(spark):
    rng = random.Random(3)
    texts = ["Hi.", "Hello", "", None, "ß"]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(texts)) for c in range(150) for t in range(rng.choice([0, 1, 2, 3, 5, 8, 13]))]
    rows += [(c, None, "user", "Hi.") for c in range(200, 260)]  # one large group of equal conversations
    rows += [(300, t, "user", "Hi.") for t in range(40)] + [(301, t, "user", "Hi.") for t in range(33)]
    ids = [*range(150), *range(200, 260), 300, 301, 302]
    turns = spark.createDataFrame([(*r, 0, 0) for r in rows], TURNS)
    nodes = conversation_trie(turns, spark.createDataFrame([(i,) for i in ids + ids[:5]], "conv_id long")).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes} == openings(in_order(rows), ids)
    assert len({(r.conv_id, r.depth) for r in nodes}) == len(nodes)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie(none, none).count() == 0
    (root,) = conversation_trie(none, spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert tuple(root) == (9, 0, None, 2, 0, 1, 0, sha("9,10"))


def test_digests_of_groups_longer_than_a_batch(spark):
    rows = spark.range(25_000).selectExpr("id % 2 as k", "id", "cast(id as string) as v")
    found = {r.k: r.sha256 for r in joined_digests(rows, "k", ["id"], "v", ",").collect()}
    assert found == {k: sha(",".join(map(str, range(k, 25_000, 2)))) for k in (0, 1)}
