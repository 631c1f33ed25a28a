"""Conversation prefix trie with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns. A
node is named by its depth and the smallest conversation that passes through it.

Subtree totals come from a centroid decomposition of the parent edges. A tree is
split at its centroid: the deepest node below which lies at least half of the
tree. What the centroid's part adds up to is added to the nodes on the way from the
centroid to the tree's top, and the remaining trees are split in turn. The number
of splits along any node is the logarithm of the tree's size, however deep or wide
it is. Large trees are split by joins; trees of bounded size go to tasks whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.cells import whole_runs
from firmlink.operators.running import running_totals
from firmlink.session import run_folder

# Trees of at most this many nodes are taken apart inside one task.
TASK_NODES = 50_000
# A node's conversations are joined in so many parts, as one node may hold most of them.
SPREAD = 16
IDS_AT_ONCE = 1_000


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def conversation_paths(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, above, bytes, length) for depth 0 to each conversation's end.

    ``key`` stands for the first ``depth`` turns and ``above`` for one turn less:
    128 bits, combined from hashes of each turn and its place.
    """
    marks = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))]
    placed = turns.select("conv_id", F.col("position").alias("depth"), *marks, F.octet_length("text").cast("long").alias("bytes"))
    keyed = running_totals(placed, ["depth"], {"key_a": (F.bit_xor, "a"), "key_b": (F.bit_xor, "b")}, ["conv_id"])
    key, above = F.struct("key_a", "key_b"), F.struct(F.expr("key_a ^ a").alias("key_a"), F.expr("key_b ^ b").alias("key_b"))
    start = F.struct(F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"))
    zero = F.lit(0).cast("long")
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("length"))
    all_lengths = conversations.join(lengths, "conv_id", "left").select("conv_id", F.coalesce("length", zero).alias("length"))
    below = keyed.join(all_lengths, "conv_id").select("conv_id", "depth", key.alias("key"), above.alias("above"), "bytes", "length")
    return below.unionByName(all_lengths.select("conv_id", zero.alias("depth"), start.alias("key"), start.alias("above"), zero.alias("bytes"), "length"))


def _named(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """(conv_id, depth, node, length): ``node`` is the smallest conversation with the same first turns."""
    parts = nodes.select("depth", "key", F.col("conv_id").alias("node"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    dealt = paths.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)).cast("int"))
    return dealt.join(parts, ["depth", "key", "part"]).select("conv_id", "depth", "node", "length")


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256): SHA-256 of the comma-joined ``conv_id`` of each (node, depth), ascending.

    Ids are joined in ranges first; one digest then reads its ranges in order, a few at a time.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = (batch[["node", "depth"]].diff().fillna(1) != 0).any(axis=1).cumsum()
            groups = batch.groupby([run, np.arange(len(batch)) // IDS_AT_ONCE], sort=False)
            yield groups.agg(node=("node", "first"), depth=("depth", "first"), first=("conv_id", "first"), ids=("conv_id", lambda s: ",".join(map(str, s))))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state = None, None
        for batch in batches:
            out = []
            for node, depth, ids in zip(batch["node"], batch["depth"], batch["ids"]):
                if (node, depth) == at:
                    state.update(b"," + ids.encode())
                    continue
                if at is not None:
                    out.append((*at, state.hexdigest()))
                at, state = (node, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=["node", "depth", "ends_sha256"])
        if at is not None:
            yield pd.DataFrame([(*at, state.hexdigest())], columns=["node", "depth", "ends_sha256"])

    ranges = ends.select("node", "depth", "conv_id").repartitionByRange("node", "depth", "conv_id").sortWithinPartitions("node", "depth", "conv_id")
    joined = ranges.mapInPandas(join, "node long, depth long, first long, ids string")
    return joined.repartition("node", "depth").sortWithinPartitions("node", "depth", "first").mapInPandas(digest, "node long, depth long, ends_sha256 string")


# ------------------------------------------------- centroid decomposition


def split_trees(parent: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (nodes x measures) over each node's subtree.

    ``parent`` holds the row of each node's parent, or -1 at the top of a tree.
    ``size`` is any measure of the subtrees that grows strictly towards the top.
    """
    result, sums = np.zeros_like(values), np.zeros_like(values)
    parent, size = parent.copy(), size.copy()
    alive = np.arange(len(parent))
    top = _tops(parent, alive)
    while len(alive):
        half = alive[2 * size[alive] >= size[top[alive]]]
        half = half[np.lexsort((size[half], top[half]))]
        centroid = half[np.append(True, top[half][1:] != top[half][:-1])]
        removed = np.zeros(len(parent), bool)
        removed[centroid] = True
        # Children of a centroid become tops; what is below them adds up to its total.
        cut = alive[(parent[alive] >= 0) & removed[parent[alive]]]
        centroid_of = np.full(len(parent), -1)
        centroid_of[cut] = parent[cut]
        centroid_of[centroid] = centroid
        climb, base = parent[centroid], centroid
        parent[cut] = -1
        parent[centroid] = -1
        top = _tops(parent, alive)
        owner = centroid_of[top[alive]]
        inside = owner >= 0
        total = np.zeros_like(values)
        for m in range(values.shape[1]):
            total[:, m] = np.bincount(owner[inside], values[alive[inside], m], len(parent)).astype(values.dtype)
        result[centroid] = sums[centroid] + total[centroid]
        while len(on := np.flatnonzero(climb >= 0)):
            climb, base = climb[on], base[on]
            sums[climb] += total[base]
            size[climb] -= size[base]
            climb = parent[climb]
        alive = alive[~removed[alive]]
    return result


def _tops(parent: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """The top of each living node's tree, by doubling the steps upwards."""
    up = np.arange(len(parent))
    up[alive] = np.where(parent[alive] >= 0, parent[alive], alive)
    while not np.array_equal(further := up[up[alive]], up[alive]):
        up[alive] = further
    return up


def _in_tasks(trees: DataFrame) -> DataFrame:
    """(conv_id, depth, leaves, saved) of trees that fit in a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "tree"):
            place = pd.Series(np.arange(len(rows)), pd.MultiIndex.from_frame(rows[["conv_id", "depth"]]))
            above = pd.MultiIndex.from_arrays([rows["parent"].fillna(-1).astype("int64"), rows["depth"] - 1])
            parent = place.reindex(above).fillna(-1).to_numpy(dtype=np.int64)
            at_top = (rows["conv_id"] == rows["top"]) & (rows["depth"] == rows["top_depth"])
            parent[at_top.to_numpy()] = -1
            summed = split_trees(parent, rows["size"].to_numpy(), rows[["leaf", "saves"]].to_numpy(dtype=np.int64))
            yield pd.DataFrame({
                "conv_id": rows["conv_id"], "depth": rows["depth"],
                "leaves": rows["leaves"] + summed[:, 0], "saved": rows["saved"] + summed[:, 1],
            })

    keyed = trees.withColumn("tree", F.xxhash64("top", "top_depth"))
    return keyed.repartition("tree").sortWithinPartitions("tree").mapInPandas(run, "conv_id long, depth long, leaves long, saved long")


def subtree_totals(nodes: DataFrame, paths: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """(conv_id, depth, leaves, saved): ``leaf`` and ``saves`` summed over each node's subtree.

    ``nodes``: conv_id, depth, parent, size, leaf, saves; ``paths``: conv_id, depth,
    node, above. Each round splits all trees of more than ``task_nodes`` nodes.
    """
    folder, step = run_folder(nodes.sparkSession, "trees"), 0
    tree = ["top", "top_depth"]
    zero = F.lit(0).cast("long")
    # All conversations share the root, which the smallest of them names.
    root = nodes.agg(F.min("conv_id")).first()[0]
    state = nodes.withColumns({"top": F.lit(root).cast("long"), "top_depth": zero, "leaves": zero, "saved": zero})
    finished = None
    while True:
        state = _stored(state, f"{folder}/trees/{step}")
        sizes = state.groupBy(*tree).agg(F.count("*").alias("nodes"), F.max("size").alias("whole"))
        large = sizes.where(F.col("nodes") > task_nodes)
        small = _in_tasks(state.join(large, tree, "left_anti"))
        finished = small if finished is None else finished.unionByName(small)
        if large.isEmpty():
            return finished
        trees = state.join(large.select(*tree, "whole"), tree)
        centre = trees.where(F.col("size") * 2 >= F.col("whole")).groupBy(*tree).agg(F.min(F.struct("size", "conv_id", "depth")).alias("c"))
        centre = centre.select(*tree, F.col("c.conv_id").alias("c_id"), F.col("c.depth").alias("c_depth"), F.col("c.size").alias("c_size"))
        # The node one step below the centroid on the way to each node, and that node's parent.
        steps = paths.select(F.col("conv_id").alias("s_id"), F.col("depth").alias("s_depth"), F.col("node").alias("step"), F.col("above").alias("s_above"))
        seen = trees.drop("whole").join(centre, tree).join(
            steps, (F.col("conv_id") == F.col("s_id")) & (F.col("c_depth") + 1 == F.col("s_depth")) & (F.col("depth") > F.col("c_depth")), "left"
        )
        is_centre = (F.col("conv_id") == F.col("c_id")) & (F.col("depth") == F.col("c_depth"))
        below = F.coalesce(F.col("s_above") == F.col("c_id"), F.lit(False))
        seen = _stored(seen.withColumns({"is_centre": is_centre, "below": below}).drop("s_id", "s_depth", "s_above"), f"{folder}/seen/{step}")
        total = seen.where("is_centre or below").groupBy(*tree, "c_id", "c_depth", "c_size").agg(F.sum("leaf").alias("t_leaf"), F.sum("saves").alias("t_saves"))
        way = total.join(paths.select(F.col("conv_id").alias("c_id"), F.col("depth").alias("p_depth"), "node"), "c_id")
        way = way.where("p_depth >= top_depth and p_depth <= c_depth").select(
            F.col("node").alias("conv_id"), F.col("p_depth").alias("depth"), "t_leaf", "t_saves", F.col("c_size").alias("less")
        )
        moved = seen.join(way, ["conv_id", "depth"], "left").withColumns({
            "leaves": F.col("leaves") + F.coalesce("t_leaf", zero),
            "saved": F.col("saved") + F.coalesce("t_saves", zero),
            "size": F.col("size") - F.coalesce("less", zero),
            "top": F.when(F.col("below"), F.col("step")).otherwise(F.col("top")),
            "top_depth": F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")),
        })
        moved = _stored(moved, f"{folder}/moved/{step}")
        finished = finished.unionByName(moved.where("is_centre").select("conv_id", "depth", "leaves", "saved"))
        state, step = moved.where("not is_centre").select(*nodes.columns, *tree, "leaves", "saved"), step + 1


def prefix_trie(conversations: DataFrame, turns: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``conversations`` lists every conv_id once, ``turns`` has conv_id, position (1, 2, ...
    without gaps), role and text, none of them null; other columns are ignored. A
    conversation without turns ends at the root. Columns: conv_id (the smallest
    conversation through the node), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves, saved_tokens (bytes of text that the subtree's conversations
    share instead of repeating) and ends_sha256 (digest of the conversations that end
    at the node). Without conversations there is no node.
    """
    folder = run_folder(turns.sparkSession, "trie")
    ids = conversations.select("conv_id")
    keyed = _stored(conversation_paths(ids, turns.select("conv_id", "position", "role", "text")), f"{folder}/keyed")
    nodes = keyed.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("size"),
    )
    nodes = _stored(nodes, f"{folder}/nodes")
    named = _stored(_named(keyed, nodes), f"{folder}/named")
    up = named.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("above"))
    paths = _stored(named.join(up, ["conv_id", "depth"], "left"), f"{folder}/paths")
    # A node's smallest conversation also passes through its parent.
    nodes = nodes.join(paths.select("conv_id", "depth", F.col("above").alias("parent")), ["conv_id", "depth"])
    children = nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    nodes = _stored(nodes.drop("key"), f"{folder}/tree")
    measured = nodes.select(
        "conv_id", "depth", "parent", "size", (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saves"),
    )
    totals = subtree_totals(measured, paths, task_nodes)
    ends = digest_of_ids(paths.where("depth = length")).withColumnRenamed("node", "conv_id")
    return nodes.join(totals, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
