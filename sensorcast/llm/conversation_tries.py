"""A trie of conversations: which beginnings they share, and what is saved by storing or computing those once.

A node is a distinct sequence of first turns; its members are the conversations that start with it. Totals over
subtrees are gathered by centroid decomposition, whose rounds grow with the logarithm of the number of turns and not
with the length of conversations:

1. Every component of the forest has a centroid: the deepest node with at least half of the component's turns below it.
2. The centroid is taken out. What hangs below it and what lies above it become components of their own.
3. The totals of the components below are added up, and added to the nodes on the path from the centroid to the top.

Components of more than `TASK_TURNS` turns are split with joins; smaller ones are dealt to tasks and finished there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.storage import stored

#: Turns of the components that one task finishes.
TASK_TURNS = 50_000
#: Turns of a conversation are ordered and added up in blocks of about this many, so that a long one is spread over tasks.
BLOCK_TURNS = 4096

NODE = ["conv_id", "depth"]
TOTALS = ["n_leaves", "saved_tokens"]


def numbered(turns: DataFrame) -> DataFrame:
    """Add the place of each turn in its conversation (pos, from 1), ordered by turn with null first.

    turns: conv_id, turn, role and text. Equal turn numbers are ordered by role and text.
    """
    blocks = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))))
    order = [F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")]
    before = _before(blocks.groupBy("conv_id", "block").agg(F.count("*").alias("n")), F.sum("n"))
    own = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(*order))
    return blocks.withColumn("own", own).join(before, ["conv_id", "block"]).withColumn("pos", F.col("own") + F.coalesce("before", F.lit(0))).drop("own", "before", "block")


def _before(blocks: DataFrame, total: Column) -> DataFrame:
    """Total of the earlier blocks of the same conversation, null for the first."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("conv_id", "block", total.over(earlier).alias("before"))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth (0 for no turns yet): a digest of all turns so far, the length of the last
    one (chars) and of the whole conversation (turns).

    The digest is 128 bits wide: two hashes of each turn and its place, combined by exclusive or.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = numbered(turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))).select(
        "conv_id",
        F.col("pos").alias("depth"),
        F.floor(F.col("pos") / BLOCK_TURNS).alias("block"),
        F.xxhash64("pos", "role", "text").alias("x"),
        F.xxhash64("text", "role", "pos", F.lit("second")).alias("y"),
        F.length("text").cast("bigint").alias("chars"),
    )
    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    x, y = (_before(blocks, F.bit_xor(c)).withColumnRenamed("before", f"{c}_before") for c in "xy")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = placed.withColumns({c: F.bit_xor(c).over(so_far) for c in "xy"}).join(x.join(y, ["conv_id", "block"]), ["conv_id", "block"])
    rows = rows.select("conv_id", "depth", *(F.col(c).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in "xy"), "chars")
    everyone = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    start = everyone.select("conv_id", *(F.lit(0).cast(kind).alias(c) for c, kind in (("depth", "bigint"), ("x", "bigint"), ("y", "bigint"), ("chars", "bigint"))))
    rows = stored(start.unionByName(rows.withColumn("depth", F.col("depth").cast("bigint"))), "conversation_tries")
    return rows.join(rows.groupBy("conv_id").agg(F.max("depth").alias("turns")), "conv_id")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """The trie of all conversations, one row per node.

    turns: conv_id (bigint), turn, role and text. Turns are ordered by turn, null first; a null role or text is an
    empty one. Repeated rows are repeated turns; rows without a conv_id are left out; other columns are ignored.
    conversations: conv_id of conversations that may have no turns at all.

    Returns conv_id (smallest member), depth, parent_conv_id (the parent's conv_id, null for the root), n_convs
    (members), n_children, n_leaves (nodes without children in the subtree, the node included), saved_tokens (over the
    subtree, characters of each node's last text times its members but one) and ends_sha256 (SHA-256 of the ids of the
    members that end here, ascending, with commas between). Empty tables give no rows.
    """
    turns = turns.select(F.col("conv_id").cast("bigint"), "turn", F.col("role").cast("string"), F.col("text").cast("string")).where("conv_id IS NOT NULL")
    named = turns.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("bigint")).where("conv_id IS NOT NULL")
    prefixes = _prefixes(turns, named)
    nodes = prefixes.groupBy("depth", "x", "y").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight")
    )
    nodes = stored(nodes, "conversation_tries")
    #: The node that each conversation passes at each depth.
    places = stored(prefixes.join(nodes.select("depth", "x", "y", "node"), ["depth", "x", "y"]).select("conv_id", "depth", "node", (F.col("depth") == F.col("turns")).alias("ends")), "conversation_tries")

    parents = places.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["node", "depth"], "left").withColumnRenamed("node", "conv_id")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").select(*NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "chars", "weight")
    nodes = stored(nodes, "conversation_tries")
    own = nodes.select(*NODE, "parent_conv_id", "weight", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    return (
        nodes.select(*NODE, "parent_conv_id", "n_convs", "n_children")
        .join(subtree_totals(own, places, task_turns), NODE)
        .join(_digest_ends(places), NODE, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    )


def subtree_totals(nodes: DataFrame, places: DataFrame, task_turns: int) -> DataFrame:
    """Sums of the columns in TOTALS over the subtree of each node of a tree.

    nodes: conv_id, depth, parent_conv_id, the node's own values, and weight: the known total over its subtree of some
    measure that is positive everywhere. places: the node that each conversation passes at each depth.
    """
    component = ["top", "top_depth"]
    root = nodes.where("depth = 0").first()
    if root is None:
        return nodes.select(*NODE, *TOTALS)
    #: A component is named by its highest node. more_* holds what was taken out below a node.
    forest = nodes.withColumns({"top": F.lit(root.conv_id), "top_depth": F.lit(0).cast("bigint"), **{f"more_{c}": F.lit(0).cast("bigint") for c in TOTALS}})
    small, done = [], []
    while True:
        large = forest.where(f"conv_id = top AND depth = top_depth AND weight > {task_turns}").select(*component, F.col("weight").alias("whole"))
        small.append(forest.join(large, component, "left_anti"))
        if large.isEmpty():
            break
        split = stored(_split(forest.join(large, component), places, component), "conversation_tries")
        centroids = split.where("conv_id = c AND depth = c_depth")
        parts = split.where("below OR (conv_id = c AND depth = c_depth)").groupBy("c", "c_depth").agg(*(F.sum(c).alias(f"part_{c}") for c in TOTALS))
        parts = stored(centroids.join(parts, ["c", "c_depth"]), "conversation_tries")
        done.append(parts.select(*NODE, *((F.col(f"part_{c}") + F.col(f"more_{c}")).alias(c) for c in TOTALS)))

        path = parts.select(F.col("c").alias("conv_id"), "c_depth", "top_depth", F.col("weight").alias("taken"), *(f"part_{c}" for c in TOTALS))
        path = path.join(places, "conv_id").where("depth >= top_depth AND depth < c_depth").select(F.col("node").alias("conv_id"), "depth", "taken", *(f"part_{c}" for c in TOTALS))
        rest = split.where("NOT (conv_id = c AND depth = c_depth)").join(path, NODE, "left")
        forest = stored(
            rest.select(
                *NODE,
                "parent_conv_id",
                (F.col("weight") - F.coalesce("taken", F.lit(0))).alias("weight"),
                *TOTALS,
                F.when(F.col("below"), F.col("under")).otherwise(F.col("top")).alias("top"),
                F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
                *((F.col(f"more_{c}") + F.coalesce(f"part_{c}", F.lit(0))).alias(f"more_{c}") for c in TOTALS),
            ),
            "conversation_tries",
        )
    rest = reduce(DataFrame.unionByName, small)
    tasks = rest.count() // task_turns + 1
    finished = rest.groupBy(F.pmod(F.xxhash64(*component), F.lit(tasks)).alias("task")).applyInArrow(_finish, "conv_id bigint, depth bigint, n_leaves bigint, saved_tokens bigint")
    return reduce(DataFrame.unionByName, [finished, *done])


def _split(nodes: DataFrame, places: DataFrame, component: list[str]) -> DataFrame:
    """Find the centroid (c, c_depth) of each component, and which nodes are below it and under which of its children."""
    candidates = nodes.where("2 * weight >= whole").groupBy(*component).agg(F.min_by(F.struct(*NODE), "weight").alias("centroid"))
    centroids = candidates.select(*component, F.col("centroid.conv_id").alias("c"), F.col("centroid.depth").alias("c_depth"))
    at = places.select("conv_id", F.col("depth").alias("c_depth"), F.col("node").alias("at"))
    under = places.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("node").alias("under"))
    placed = nodes.join(centroids, component).join(at, ["conv_id", "c_depth"], "left").join(under, ["conv_id", "c_depth"], "left")
    return placed.withColumn("below", (F.col("depth") > F.col("c_depth")) & (F.col("at") == F.col("c"))).drop("at", "whole")


def _finish(nodes: pa.Table) -> pa.Table:
    """Subtree totals of small components."""
    column = {name: nodes.column(name).to_numpy() for name in nodes.column_names if name not in ("parent_conv_id", "task")}
    at = {node: i for i, node in enumerate(zip(column["conv_id"].tolist(), column["depth"].tolist(), strict=True))}
    highest = (column["conv_id"] == column["top"]) & (column["depth"] == column["top_depth"])
    above = zip(nodes.column("parent_conv_id").to_pylist(), (column["depth"] - 1).tolist(), highest.tolist(), strict=True)
    parent = np.array([-1 if top else at[conv, depth] for conv, depth, top in above], np.int64)
    sums = centroid_sums(parent, column["weight"], np.stack([column[c] for c in TOTALS], axis=1))
    return pa.table({**{c: column[c] for c in NODE}, **{c: sums[:, i] + column[f"more_{c}"] for i, c in enumerate(TOTALS)}})


def _tops(up: np.ndarray) -> np.ndarray:
    """The highest node above each node, where up is the parent or -1."""
    top = np.where(up < 0, np.arange(len(up)), up)
    while not np.array_equal(top, top[top]):
        top = top[top]
    return top


def centroid_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values over each node's subtree in a forest (parent: index or -1), by centroid decomposition.

    weight: total of a positive measure over each node's subtree. All components are split at once in each round.
    """
    up, weight, sums, left = parent.copy(), weight.copy(), values.copy(), np.ones(len(parent), bool)
    while left.any():
        top = _tops(up)
        nodes = np.flatnonzero(left & (2 * weight >= weight[top]))
        nodes = nodes[np.lexsort((weight[nodes], top[nodes]))]
        centroid = nodes[np.append(True, top[nodes[1:]] != top[nodes[:-1]])]
        left[centroid] = False

        # Take the centroids out; what hangs below them are components of their own.
        taken = np.zeros(len(up), bool)
        taken[centroid] = True
        child = np.flatnonzero(left & (up >= 0) & taken[up])
        above, held_by = up[centroid], up[child]
        up[child] = up[centroid] = -1
        totals = np.zeros_like(sums)
        np.add.at(totals, _tops(up), values * left[:, None])
        part = np.zeros_like(sums)
        np.add.at(part, held_by, totals[child])
        sums[centroid] += part[centroid]
        part, gone = part[centroid] + values[centroid], weight[centroid]

        # Walk from each centroid to its component's top; the paths of different components never meet.
        while len(above):
            on = above >= 0
            above, part, gone = above[on], part[on], gone[on]
            sums[above] += part
            weight[above] -= gone
            above = up[above]
    return sums


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each run of rows of the same node, in the order they come in."""
    for batch in batches:
        if not batch.num_rows:
            continue
        node, depth = batch.column("node").to_numpy(), batch.column("depth").to_numpy()
        begins = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (depth[1:] != depth[:-1])))
        ids = batch.column("conv_id").to_pylist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(begins, [*begins[1:], len(ids)], strict=True)]
        yield pa.record_batch([pa.array(node[begins]), pa.array(depth[begins]), pa.array([ids[i] for i in begins], pa.int64()), pa.array(texts)], ["conv_id", "depth", "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of rows sorted by node; only the current node's state is held."""
    current, state = None, hashlib.sha256()
    for batch in batches:
        out = []
        for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
            if current == (conv, depth):
                state.update(b",")
            else:
                if current:
                    out.append((*current, state.hexdigest()))
                current, state = (conv, depth), hashlib.sha256()
            state.update(ids.encode())
        yield _digests(out)
    if current:
        yield _digests([(*current, state.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "ends_sha256"])


def _digest_ends(places: DataFrame) -> DataFrame:
    """Digest of the sorted ids of the conversations that end at each node.

    The ids are sorted and joined in ranges, so that those of a very common conversation are spread over tasks.
    """
    ends = places.where("ends").select("node", "depth", "conv_id")
    joined = ends.repartitionByRange("node", "depth", "conv_id").sortWithinPartitions("node", "depth", "conv_id").mapInArrow(_join_ids, "conv_id bigint, depth bigint, first bigint, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digest, "conv_id bigint, depth bigint, ends_sha256 string")
