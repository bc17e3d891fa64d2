"""Prefix trie of conversations: which beginnings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns.  Sums over the subtree of every
node come from a centroid decomposition of the parent edges.  A component is
split at its centroid, the node below which more than half of its weight hangs
and whose children each hold at most half.  What hangs on the centroid is
totalled once and added to the nodes on the path from it to the component's
top.  Components halve each time, so a chain of thousands of turns takes no more
rounds than a bush.

The weight of a node is the number of conversations that hold it.  A subtree's
weight is then the turns its conversations have left, which each of them knows
without looking at the tree.  More than half of a component's weight hangs
exactly on the centroid and the nodes above it, so no path is ever walked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from casetally.llm import tables

#: The node without turns, on which every conversation's first turn hangs.
ROOT = -1
#: Components of at most so many nodes are finished within one task.
SMALL = 50_000


def number_turns(turns: DataFrame, key: str, *order: str) -> DataFrame:
    """`turns` with the `position`, from 1, of each row among those of its `key`; missing values come first.

    Rows are sorted over all keys at once and numbered from where each sorted
    part begins, so a conversation with a third of all rows spreads over many
    tasks.  Adds `sorted_part`, the part that holds the row.
    """
    ordered = turns.orderBy(key, *[F.col(c).asc_nulls_first() for c in order])
    rows = tables.saved(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered-turns")
    rows = rows.withColumn("sorted_part", F.shiftright("_row", 33))
    before = W.partitionBy(key).orderBy("sorted_part").rowsBetween(W.unboundedPreceding, -1)
    runs = rows.groupBy(key, "sorted_part").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    runs = runs.select(key, "sorted_part", shift.alias("shift"))
    return rows.join(runs, [key, "sorted_part"]).withColumn("position", F.col("_row") + F.col("shift")).drop("_row", "shift")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every first d turns of every conversation: conv_id, depth d, a 128-bit key (k1, k2), that of the first
    d - 1 turns (p1, p2), chars of the last text, and `turns` of the conversation.

    A key is the exclusive or of the hashes of (position, role, text), so parts of a conversation combine.
    """
    t = number_turns(turns, "conv_id", "turn", "role", "text")
    hashed = lambda seed: F.xxhash64(F.lit(seed), "position", "role", "text")
    t = t.select("conv_id", "sorted_part", "position", F.length("text").cast("long").alias("chars"), hashed(1).alias("h1"), hashed(2).alias("h2"))
    here = W.partitionBy("conv_id", "sorted_part").orderBy("position")
    t = tables.saved(t.withColumns({"k1": F.bit_xor("h1").over(here), "k2": F.bit_xor("h2").over(here)}), "turn-keys")
    before = W.partitionBy("conv_id").orderBy("sorted_part").rowsBetween(W.unboundedPreceding, -1)
    runs = t.groupBy("conv_id", "sorted_part").agg(
        F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"), F.max("position").alias("last")
    )
    runs = runs.select(
        "conv_id", "sorted_part", F.max("last").over(W.partitionBy("conv_id")).alias("turns"),
        *[F.coalesce(F.bit_xor(f"x{i}").over(before), F.lit(0)).alias(f"b{i}") for i in (1, 2)],
    )
    t = t.join(runs, ["conv_id", "sorted_part"])
    key = {i: F.col(f"k{i}").bitwiseXOR(F.col(f"b{i}")) for i in (1, 2)}
    keys = [key[i].alias(f"k{i}") for i in (1, 2)] + [key[i].bitwiseXOR(F.col(f"h{i}")).alias(f"p{i}") for i in (1, 2)]
    return tables.saved(t.select("conv_id", F.col("position").alias("depth"), *keys, "chars", "turns"), "prefixes")


def _tops(up: np.ndarray) -> np.ndarray:
    """Where following `up` ends for every node; tops point to themselves."""
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return up
        up = further


def sums_below(node: np.ndarray, parent: np.ndarray, weight: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Sum of each row of `measures` over every node's subtree, by centroid decomposition.

    A node whose parent isn't among the nodes is the top of a component.
    `weight` holds the weight of each subtree and falls from parent to child.
    """
    order = np.argsort(node)
    at = np.minimum(np.searchsorted(node[order], parent), len(node) - 1)
    every = np.arange(len(node))
    parent = np.where(node[order[at]] == parent, order[at], every)
    weight, found, left = weight.copy(), np.zeros_like(measures), np.ones(len(node), bool)
    up = parent.copy()
    top = _tops(up)
    while left.any():
        heavy = np.flatnonzero(left & (2 * weight > weight[top]))
        heavy = heavy[np.lexsort((weight[heavy], top[heavy]))]
        centre = np.zeros(len(node), np.int64)
        lightest = heavy[np.r_[True, top[heavy][1:] != top[heavy][:-1]]]
        centre[top[lightest]] = lightest
        of_path = centre[top[heavy]]
        cut = np.zeros(len(node), bool)
        cut[lightest] = True
        hanging = left & cut[parent] & (parent != every)
        up[lightest], up[hanging] = lightest, every[hanging]
        top = _tops(up)
        per_part = np.zeros_like(measures)
        here = np.flatnonzero(left)
        for row, total in zip(measures, per_part):
            np.add.at(total, top[here], row[here])
            # A centroid is now a part of its own, and the parts on it have their tops there.
            np.add.at(total, parent[hanging], total[hanging])
        found[:, heavy] += per_part[:, of_path]
        above = heavy != of_path
        weight[heavy[above]] -= weight[of_path[above]]
        left[lightest] = False
    return found


def subtree_sums(nodes: DataFrame, paths: DataFrame, measures: list[str], small: int = SMALL) -> DataFrame:
    """node and the sum of each of `measures` over its subtree.

    `nodes` has node, parent, conv_id (a conversation that holds the node),
    depth, part (its component), weight and the measures; `paths` has conv_id,
    depth, node and parent for every conversation.  Components above `small`
    nodes are split at their centroids by joins.  The others are dealt out to
    tasks of about that many nodes.
    """
    sums = [f"sum_{m}" for m in measures]
    state = tables.saved(nodes.select("node", "parent", "conv_id", "depth", "part", "weight", *measures, *[F.lit(0).cast("long").alias(s) for s in sums]), "trie-parts")
    rest, done = [], []
    while True:
        sizes = state.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("whole")).where(F.col("n") > small)
        sizes = tables.saved(sizes.drop("n"), "trie-sizes")
        if sizes.isEmpty():
            break
        rest.append(state.join(sizes, "part", "left_anti"))
        big = state.join(sizes, "part").withColumn("heavy", 2 * F.col("weight") > F.col("whole"))
        lightest = F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centre")
        centres = tables.saved(big.where("heavy").groupBy("part").agg(lightest), "trie-centres")
        branches = paths.select("conv_id", (F.col("depth") - 1).alias("_at"), F.col("node").alias("branch"), F.col("parent").alias("branch_of"))
        split = big.join(centres, "part").withColumn("_at", F.col("centre.depth")).join(branches, ["conv_id", "_at"], "left")
        below = (F.col("depth") > F.col("centre.depth")) & F.col("branch_of").eqNullSafe(F.col("centre.node"))
        split = tables.saved(split.withColumn("below", below).drop("whole", "branch_of", "_at"), "trie-split")
        hanging = split.where(F.col("below") | (F.col("node") == F.col("centre.node"))).groupBy("part")
        hanging = hanging.agg(*[F.sum(m).cast("long").alias(f"all_{m}") for m in measures])
        split = split.join(hanging, "part")
        of_centre = F.col("node") == F.col("centre.node")
        lighter = F.col("weight") - F.when(F.col("heavy"), F.col("centre.weight")).otherwise(0)
        moved = split.select(
            "node", "parent", "conv_id", "depth", F.when(F.col("below"), F.col("branch")).otherwise(F.col("part")).alias("part"),
            lighter.alias("weight"), *measures,
            *[(F.col(s) + F.when(F.col("heavy"), F.col(f"all_{m}")).otherwise(0)).alias(s) for m, s in zip(measures, sums)],
            of_centre.alias("is_centre"),
        )
        moved = tables.saved(moved, "trie-parts")
        done.append(moved.where("is_centre").select("node", *sums))
        state = moved.where("not is_centre").drop("is_centre")
    rest = reduce(DataFrame.unionByName, [*rest, state])
    tasks = rest.count() // small + 1

    def finish(group: pa.Table) -> pa.Table:
        column = lambda name: group.column(name).to_numpy()
        own, known = np.array([column(m) for m in measures]), np.array([column(s) for s in sums])
        found = known + sums_below(column("node"), column("parent"), column("weight"), own)
        return pa.table([group.column("node"), *found], names=["node", *sums])

    bins = rest.withColumn("bin", F.pmod(F.xxhash64("part"), F.lit(tasks))).drop("conv_id", "depth")
    finished = bins.groupBy("bin").applyInArrow(finish, "node long, " + ", ".join(f"{s} long" for s in sums))
    return reduce(DataFrame.unionByName, [finished, *done]).withColumnsRenamed(dict(zip(sums, measures)))


def id_list_hashes(groups: DataFrame) -> DataFrame:
    """For each value of the first column: sha256 of the second column's values, ascending and joined by commas.

    The list of a group is hashed as it streams by, so its length doesn't matter for memory.
    """
    group, member = groups.columns

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for b in batches:
            keys = b.column(0).to_numpy()
            if not len(keys):
                continue
            names = b.column(1).cast(pa.string())
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            found = []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                text = ",".join(names.slice(start, end - start).to_pylist()).encode()
                if digest is not None and keys[start] == current:
                    digest.update(b"," + text)
                    continue
                if digest is not None:
                    found.append((current, digest.hexdigest()))
                current, digest = keys[start], hashlib.sha256(text)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([d for _, d in found])], [group, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], [group, "sha256"])

    return groups.repartition(group).sortWithinPartitions(group, member).mapInArrow(hashed, f"{group} long, sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    small: int = SMALL,
) -> DataFrame:
    """One row for every distinct sequence of first turns (role and text) of the conversations.

    Columns: conv_id (the smallest conversation that begins so), depth,
    parent_conv_id (conv_id of the node one turn shorter, null for the root),
    n_convs, n_children, n_leaves (childless nodes in its subtree, itself
    included), saved_tokens (characters that needn't be processed again in its
    subtree when each shared beginning is processed once) and ends_sha256, a
    hash of the ascending, comma-joined ids of the conversations that end here.

    `conversations` lists ids that may have no turns; they belong to the root.
    Turns are taken in order of `turn_col`, missing values first, equal ones by
    role and text; a repeated row is a further turn.  Missing roles and texts
    count as empty, rows without a conversation are left out, and without any
    conversation there are no rows.  Further columns are ignored.
    """
    t = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    prefixes = _prefixes(t)
    key = ["depth", "k1", "k2"]
    nodes = prefixes.groupBy(key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
    )
    nodes = tables.saved(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = nodes.join(parents, ["depth", "p1", "p2"], "left").fillna(ROOT, ["parent"])
    nodes = tables.saved(nodes, "trie-nodes")
    paths = prefixes.join(nodes.select(*key, "node", "parent"), key).select("conv_id", "depth", "turns", "node", "parent")
    paths = tables.saved(paths, "trie-paths")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    firsts = paths.where("depth = 1").select("conv_id", F.col("node").alias("part"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).join(firsts, "conv_id")
    nodes = nodes.withColumns({
        "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars"),
    })
    nodes = tables.saved(nodes, "trie-nodes")
    sums = subtree_sums(nodes, paths, ["n_leaves", "saved_tokens"], small)

    ids = t.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id is not null"))
    ids = tables.saved(ids.distinct(), "conversation-ids")
    last = paths.where(F.col("depth") == F.col("turns")).select("conv_id", "node")
    ends = ids.join(last, "conv_id", "left").select(F.coalesce("node", F.lit(ROOT)).alias("node"), "conv_id")
    hashes = id_list_hashes(ends).withColumnRenamed("sha256", "ends_sha256")

    shape = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children"]
    smallest = ids.agg(F.min("conv_id")).first()[0]
    tree = nodes.agg(F.count(F.when(F.col("parent") == ROOT, 1)), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    own = {"node": ROOT, "conv_id": smallest, "depth": 0, "parent_conv_id": None, "n_children": tree[0], "n_leaves": tree[1] or 1, "saved_tokens": tree[2] or 0}
    root = ids.agg(F.count("*").alias("n_convs")).where("n_convs > 0").withColumns({c: F.lit(v).cast("long") for c, v in own.items()})
    parent = F.when(F.col("parent") == ROOT, F.lit(smallest)).otherwise(F.col("parent_conv_id"))
    inner = nodes.select(*shape, "parent").join(sums, "node").withColumn("parent_conv_id", parent)
    columns = [*shape, "n_leaves", "saved_tokens"]
    found = inner.select(columns).unionByName(root.select(columns)).join(hashes, "node", "left")
    empty = hashlib.sha256(b"").hexdigest()
    return found.select(*columns[1:], F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
