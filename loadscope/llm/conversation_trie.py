"""A trie of conversation prefixes: which opening turns conversations share, and what sharing them saves.

The trie is a z-fast trie.  Only nodes where conversations part or end are
stored, each with the turns between it and the node above.  A node is found by
a hash of one prefix on that stretch: the one whose length is divisible by the
highest power of two.  A conversation then finds where it leaves the trie by
binary search over its length, with few look-ups however long it is.

Conversations enter in batches.  Each takes, for every place where some leave
the trie by the same next turn, the smallest ``conv_id`` of them.  So a
conversation brings in exactly the nodes whose smallest member it is.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.tables import written
from loadscope.llm.turns import EMPTY_SHA256, joined_digests

#: What a node holds of the conversations that end or branch off there.
TOTALS = ("members", "leaves", "saved_tokens", "children")


def _prefix_digests(turns: pa.Array) -> pa.Array:
    """For each list of turn digests, the digests of its first one, two and more turns."""
    paths = []
    for digests in turns.to_pylist():
        path, last = [], b""
        for digest in digests:
            last = blake2b(last + digest, digest_size=16).digest()
            path.append(last)
        paths.append(path)
    return pa.array(paths, pa.list_(pa.binary()))


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path, chars, whole``: prefix digests, text lengths in code points, and the digest of all turns.

    Turns go by ``turn`` (null first), then role and text checksum; null roles
    and texts count as empty.  A conversation becomes one row of 50 bytes for
    each turn, without its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), role, digest.alias("digest"), F.length(text).alias("chars"))
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    paths = listed.select("conv_id", F.arrow_udf(_prefix_digests, "array<binary>")(F.col("turns.digest")).alias("path"), F.col("turns.chars").alias("chars"))
    empty = {"path": F.array().cast("array<binary>"), "chars": F.array().cast("array<int>")}
    every = conversations.select("conv_id").distinct().join(paths, "conv_id", "left").withColumns({k: F.coalesce(k, v) for k, v in empty.items()})
    return every.withColumn("whole", F.coalesce(F.hex(F.try_element_at("path", F.lit(-1))), F.lit("")))


def _fattest(low: str, high: str) -> Column:
    """The number in (``low``, ``high``] that is divisible by the highest power of two."""
    bit = f"(length(bin({low} ^ {high})) - 1)"
    return F.expr(f"shiftleft(shiftright({high}, {bit}), {bit})")


def _nodes(inserted: DataFrame, cuts: DataFrame) -> DataFrame:
    """The stored nodes: each inserted conversation's own turns, cut where others leave or end.

    ``top`` and ``end`` are the depths of the node above and of the node;
    ``handle`` and ``name`` the digests by which it is found, ``edge`` those
    of all its prefixes.
    """
    inner = cuts.groupBy("owner").agg(F.collect_set("depth").alias("inner")).withColumnRenamed("owner", "conv_id")
    own = F.filter("inner", lambda d: (d > F.col("depth")) & (d < F.size("path")))
    ends = F.array_sort(F.concat(F.coalesce(own, F.array().cast("array<int>")), F.array(F.size("path"))))
    stretches = inserted.join(inner, "conv_id", "left").select("conv_id", "batch", "path", "depth", ends.alias("ends"))
    nodes = stretches.select("*", F.posexplode("ends").alias("at", "end")).withColumn("top", F.coalesce(F.get("ends", F.col("at") - 1), F.col("depth")))
    return nodes.select(
        F.col("conv_id").alias("node_owner"),
        F.col("batch").alias("node_batch"),
        "top",
        "end",
        F.get("path", _fattest("top", "end") - 1).alias("handle"),
        F.get("path", F.col("top")).alias("name"),
        F.slice("path", F.col("top") + 1, F.col("end") - F.col("top")).alias("edge"),
    )


def locate(waiting: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Move ``depth``, ``owner`` and ``owner_batch`` of each conversation to the place where it leaves the trie."""
    same = F.transform("edge", lambda e, i: e.eqNullSafe(F.get("path", F.col("top") + i)))
    shared = F.col("top") + F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size("edge")).cast("int")
    columns = [*waiting.columns, "high"]

    def step(rows: DataFrame, key: Column, by: str) -> DataFrame:
        key = F.coalesce(key, F.encode(F.col("conv_id").cast("string"), "UTF-8"))  # no node has it, and such rows stay spread out
        found = rows.withColumn("key", key).join(nodes.withColumn("key", F.col(by)), "key", "left").withColumn("shared", shared)
        inside = F.col("shared") < F.col("end")
        moved = {
            "high": F.when(F.col("end").isNull(), F.greatest("depth", F.when(F.col("depth") < F.col("high"), _fattest("depth", "high") - 1)))
            .when(inside, F.col("shared"))
            .otherwise(F.col("high")),
            "depth": F.coalesce("shared", "depth"),
            "owner": F.coalesce("node_owner", "owner"),
            "owner_batch": F.coalesce("node_batch", "owner_batch"),
        }
        return found.withColumns(moved).select(*columns)

    rows = waiting.withColumn("high", F.size("path"))
    for _ in range(longest.bit_length() + 1):
        rows = step(rows, F.when(F.col("depth") < F.col("high"), F.get("path", _fattest("depth", "high") - 1)), "handle")
    return step(rows, F.get("path", F.col("depth")), "name").drop("high")


def _insert_all(paths: DataFrame, longest: int) -> tuple[DataFrame, DataFrame, int]:
    """Build the trie: the inserted conversations, where every conversation ends, and the number of batches.

    ``depth``, ``owner`` and ``owner_batch`` say where a conversation branches
    off or, if it brings in no turn, ends; the owner is null at the root.
    """
    no_one = {"depth": F.lit(0), "owner": F.lit(None).cast("long"), "owner_batch": F.lit(0)}
    waiting = paths.select("conv_id", "path").withColumns(no_one)
    inserted, ended, batch = [], [waiting.where(F.size("path") == 0)], 0
    waiting = waiting.where(F.size("path") > 0)
    while True:
        batch += 1
        rows = written(waiting.withColumn("next", F.get("path", F.col("depth"))), "waiting-conversations")
        first = rows.groupBy("next").agg(F.min("conv_id").alias("conv_id")).select("conv_id", F.lit(True).alias("enters"))
        marked = written(rows.join(first, "conv_id", "left").drop("next"), "conversation-batch")
        inserted.append(marked.where("enters").drop("enters").withColumn("batch", F.lit(batch)))
        rest = marked.where("enters is null").drop("enters")
        if rest.isEmpty():
            return reduce(DataFrame.union, inserted), reduce(DataFrame.union, ended), batch
        entered = reduce(DataFrame.union, inserted)
        cuts = reduce(DataFrame.union, [entered.drop("batch"), *ended]).where("owner is not null").select("owner", "depth").distinct()
        found = written(locate(rest, written(_nodes(entered, cuts), "trie-nodes"), longest), "located-conversations")
        ended.append(found.where(F.col("depth") == F.size("path")))
        waiting = found.where(F.col("depth") < F.size("path"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of ``conversations``, from none of their turns to all.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` has every ``conv_id``, those without turns too.

    ``conv_id`` is the smallest member and ``depth`` the number of turns;
    together they name the node.  ``parent_conv_id`` is that of the node
    above, null at the root.  ``n_convs`` counts members, ``n_children`` and
    ``n_leaves`` nodes below, ``saved_tokens`` the code points saved in the
    subtree by keeping each last turn once, and ``ends_sha256`` digests the
    ids of the members that end there.  No conversations give no rows.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    ids = paths.select("whole", "conv_id", F.col("conv_id").cast("string").alias("id"))
    ends = joined_digests(ids, "whole", ["conv_id"], "id", ",")
    same = paths.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("members")).join(ends, "whole").drop("whole")
    distinct = written(paths.join(same, "conv_id").drop("whole"), "distinct-conversations")
    root, longest = distinct.agg(F.min("conv_id"), F.max(F.size("path"))).first()
    inserted, ended, batches = _insert_all(distinct, longest or 0)

    own = inserted.select("conv_id", "batch", F.col("conv_id").alias("at"), F.size("path").alias("at_depth"), F.col("batch").alias("at_batch"))
    elsewhere = ended.select("conv_id", F.lit(0).alias("batch"), F.col("owner").alias("at"), F.col("depth").alias("at_depth"), F.col("owner_batch").alias("at_batch"))
    last = distinct.select("conv_id", "members", "sha256").join(own.union(elsewhere), "conv_id")
    none = {name: F.lit(0).cast("long") for name in TOTALS[1:]}
    below = last.withColumns(none).select("at", "at_depth", "at_batch", *TOTALS, "sha256")

    levels = []
    for batch in range(batches, 0, -1):
        entered = inserted.where(F.col("batch") == batch).drop("path").join(distinct.select("conv_id", "chars"), "conv_id")
        level = written(_expanded(entered, below.where(F.col("at_batch") == batch)), "trie-level")
        levels.append(level)
        top = level.where(F.col("at_depth") == F.col("depth") + 1)
        passed = top.select("owner", "depth", "owner_batch", "members", "leaves", "saved_tokens", F.lit(1).cast("long"), F.lit(None).cast("string"))
        below = below.where(F.col("at_batch") < batch).union(passed)
    return _as_nodes(reduce(DataFrame.union, levels), below, F.lit(root).cast("long"))


def _summed(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS), F.max("sha256").alias("sha256"))


def _expanded(entered: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes that conversations brought in, one for each turn, with the totals of all below them."""
    turns = entered.select("*", F.posexplode("chars").alias("turn", "last_chars")).where("turn >= depth").drop("chars")
    joined = turns.withColumn("at_depth", F.col("turn") + 1).join(_summed(below, "at", "at_depth").withColumnRenamed("at", "conv_id"), ["conv_id", "at_depth"], "left")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("at_depth")).rowsBetween(Window.unboundedPreceding, 0)
    has_next = F.lag("at_depth").over(Window.partitionBy("conv_id").orderBy(F.desc("at_depth"))).isNotNull()
    counted = joined.fillna(0, TOTALS).withColumn("children", F.col("children") + has_next.cast("long"))
    counted = counted.withColumn("leaves", F.sum(F.col("leaves") + (F.col("children") == 0).cast("long")).over(upwards))
    counted = counted.withColumn("members", F.sum("members").over(upwards))
    saved = F.sum(F.col("saved_tokens") + (F.col("members") - 1) * F.col("last_chars")).over(upwards)
    return counted.withColumn("saved_tokens", saved).select("conv_id", "at_depth", "depth", "owner", "owner_batch", *TOTALS, "sha256")


def _as_nodes(levels: DataFrame, below_root: DataFrame, root_id: Column) -> DataFrame:
    parent = F.when(F.col("at_depth") > F.col("depth") + 1, F.col("conv_id")).otherwise(F.coalesce("owner", root_id))
    root = {"conv_id": root_id, "at_depth": F.lit(0), "parent": F.lit(None).cast("long"), "leaves": F.greatest("leaves", F.lit(1))}
    nodes = levels.withColumn("parent", parent).unionByName(_summed(below_root).where("members > 0").withColumns(root), allowMissingColumns=True)
    return nodes.select(
        "conv_id",
        F.col("at_depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        "saved_tokens",
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )
