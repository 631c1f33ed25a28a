"""Connected components of a graph, as alternating star contraction.

The graph of a match run has one node per record ('c:<client id>' and
'r:<bilid>') and one edge per match; ``component_labels`` takes edges between
any comparable ids. Every round hooks each node's neighbours to the smallest
node it knows, first its larger neighbours, then its smaller ones. Chains
halve and stars stay, so rounds grow with the logarithm of a component's
width. Edges are written once per round to the session's shared folder: the
plan never grows, and a lost executor recomputes one round. Per-node minima
are combined before they are shuffled, and the edges of one node are joined in
``SPREAD`` parts, so that no task gets all edges of a node with very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.prepare import CLIENT_ID, REGISTRY_ID
from firmlink.session import run_folder


SPREAD = 16


def match_edges(*links: DataFrame) -> DataFrame:
    """Distinct edges (src, dst) from clients to companies of match tables."""
    pairs = None
    for df in links:
        e = df.where(F.col(CLIENT_ID).isNotNull() & F.col(REGISTRY_ID).isNotNull()).select(
            F.concat(F.lit("c:"), F.col(CLIENT_ID)).alias("src"),
            F.concat(F.lit("r:"), F.col(REGISTRY_ID)).alias("dst"),
        )
        pairs = e if pairs is None else pairs.unionByName(e)
    return pairs.distinct()


def _join_nearest(edges: DataFrame, nearest: DataFrame, node: str, other: str) -> DataFrame:
    """Give every edge the ``root`` of its ``node``; its ``other`` end decides the part."""
    parts = nearest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return edges.withColumn("part", F.pmod(F.xxhash64(other), F.lit(SPREAD)).cast("int")).join(parts, [node, "part"])


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest node near it."""
    both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "near")
    nearest = both.groupBy("node").agg(F.min("near").alias("near"))
    nearest = nearest.select(F.col("node").alias("low"), F.least("node", "near").alias("root"))
    return _join_nearest(edges, nearest, "low", "high").select("high", F.col("root").alias("low")).distinct()


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    nearest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = _join_nearest(edges, nearest, "high", "low").where(F.col("low") != F.col("root")).select(F.col("low").alias("high"), "root")
    return moved.unionByName(nearest).select("high", F.col("root").alias("low")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, cluster) for every node on an edge of ``edges`` (src, dst).

    cluster is the smallest node of the component. Direction, repeated edges
    and edges of a node with itself make no difference; edges with a null end
    are ignored.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    given = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    given.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct().write.parquet(f"{folder}/0")
    start = spark.read.parquet(f"{folder}/0")
    current, state, step = start.where("high != low"), None, 0
    while True:
        step += 1
        _hook_smaller(_hook_larger(current)).write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        before, state = state, current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
    roots = current.select("low").union(start.where("high = low").select("low")).distinct()
    alone = roots.join(current, roots.low == current.high, "left_anti")
    return current.select(F.col("high").alias("node"), F.col("low").alias("cluster")).union(alone.select("low", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, cluster, size): ``component_labels`` with each component's node count."""
    labels = component_labels(edges)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "size")


def follow_clusters(batches: list[tuple[str, DataFrame]], folder: str) -> DataFrame:
    """Keep component labels up to date as links arrive; (batch, node, cluster, old_cluster) of every change.

    ``batches`` are named edges (src, dst) in order of arrival. Each batch starts from the
    clusters stored under ``folder`` and stores its changes there: nodes that are new
    (old_cluster is null) or whose label changed. Labels are those of ``component_labels``
    for all edges so far. They only ever fall, so a node's smallest stored label is its
    current one. Only the clusters that a batch touches are searched.
    """
    stored: list[str] = []
    spark = batches[0][1].sparkSession
    for i, (batch, links) in enumerate(batches):
        links = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
        ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        if stored:
            known = spark.read.parquet(*stored).groupBy("node").agg(F.min("cluster").alias("old_cluster"))
            ends = ends.join(known, "node", "left")
        else:
            ends = ends.withColumn("old_cluster", F.lit(None).cast("string"))
        ends = ends.withColumn("label", F.coalesce("old_cluster", "node"))
        ends.write.parquet(f"{folder}/ends/{i}")
        ends = spark.read.parquet(f"{folder}/ends/{i}")
        between = links.join(ends.select(F.col("node").alias("src"), F.col("label").alias("from")), "src")
        between = between.join(ends.select(F.col("node").alias("dst"), F.col("label").alias("to")), "dst")
        merged = component_labels(between.select(F.col("from").alias("src"), F.col("to").alias("dst")))
        merged = merged.withColumnRenamed("node", "label")
        changed = ends.where("old_cluster is null").join(merged, "label").select("node", "cluster", "old_cluster")
        if stored:
            moved = known.withColumn("label", F.col("old_cluster")).join(merged.where("label != cluster"), "label")
            changed = changed.unionByName(moved.select("node", "cluster", "old_cluster"))
        changed.select(F.lit(batch).alias("batch"), "node", "cluster", "old_cluster").write.parquet(f"{folder}/changes/{i}")
        stored.append(f"{folder}/changes/{i}")
    return spark.read.parquet(*stored)


def links_by_month(history: DataFrame, new: DataFrame) -> list[tuple[str, DataFrame]]:
    """Batches for ``follow_clusters``: old matches by calendar month (UTC) of ``match_time``, then
    the ``new`` matches with any undated old ones as batch 'new'."""
    month = F.date_format(F.to_utc_timestamp("match_time", F.current_timezone()), "yyyy-MM")
    dated = history.withColumn("month", month)
    months = sorted(r.month for r in dated.where("month is not null").select("month").distinct().collect())
    batches = [(m, match_edges(dated.where(F.col("month") == m))) for m in months]
    return [*batches, ("new", match_edges(new, dated.where("month is null")))]
