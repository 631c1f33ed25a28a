"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated pseudo-randomly (three rounds of random signs and a fast
Hadamard transform) and hashed to the axis it then lies closest to, of both
directions of every axis. Several rotations together name a bucket, and several
such tables are kept. Each vector also enters the buckets it would fall into if
its least certain axis, or the next one, had come second (multiprobe). Pairs
that share a bucket are verified by their cosine in double precision.

The search runs on distinct vectors, so a vector with very many copies costs one
row. Only vectors that share a bucket travel, a crowded bucket is dealt into
cells of bounded size, and a task returns link counts and one connecting link
per vector rather than pairs. A pair that meets in several buckets is counted in
the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.cells import deal_into_cells, join_roots, whole_runs
from firmlink.operators.clusters import component_labels
from firmlink.session import run_folder

SEED = 17
PROBES = 2
# Rows whose rotations are held at once.
ROTATED_ROWS = 512


@dataclass(frozen=True)
class BucketIndex:
    """width: vector length, a power of two. rotations: per table. tables."""

    width: int
    rotations: int
    tables: int

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Bucket ids, one row per vector; depends on the vector alone."""
        parts = [self._buckets(unit[i : i + ROTATED_ROWS]) for i in range(0, len(unit), ROTATED_ROWS)]
        return np.concatenate(parts) if parts else np.empty((0, 0), np.int64)

    def _buckets(self, unit: np.ndarray) -> np.ndarray:
        shape = (self.tables, self.rotations, self.width)
        signs = np.random.default_rng(SEED).choice([-1.0, 1.0], size=(3, *shape))
        turned = np.broadcast_to(unit[:, None, None, :], (len(unit), *shape))
        for flips in signs:
            turned = _hadamard(turned * flips)
        size = np.abs(turned)
        best = size.argmax(axis=-1)[..., None]
        best_size = np.take_along_axis(size, best, -1)
        np.put_along_axis(size, best, -1.0, -1)
        second = size.argmax(axis=-1)[..., None]
        doubt = (best_size - np.take_along_axis(size, second, -1))[..., 0].argsort(axis=-1, kind="stable")
        axis = (2 * best + (np.take_along_axis(turned, best, -1) < 0))[..., 0]
        other = (2 * second + (np.take_along_axis(turned, second, -1) < 0))[..., 0]
        weight = (2 * self.width) ** np.arange(self.rotations, dtype=np.int64)
        whole = (axis * weight).sum(axis=-1)
        swap = np.take_along_axis((other - axis) * weight, doubt[..., :PROBES], -1)
        keys = np.concatenate([whole[..., None], whole[..., None] + swap], axis=-1)
        return (keys * self.tables + np.arange(self.tables)[:, None]).reshape(len(unit), -1)


def _hadamard(values: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform over the last axis."""
    width, step = values.shape[-1], 1
    while step < width:
        pairs = values.reshape(*values.shape[:-1], width // (2 * step), 2, step)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        values = np.stack([a + b, a - b], axis=-2).reshape(values.shape)
        step *= 2
    return values / math.sqrt(width)


def choose_index(length: int, count: int, min_cosine: float, recall: float) -> BucketIndex:
    """The index that keeps buckets of ``count`` unrelated vectors small and finds ``recall`` of the links.

    The chance that a pair at exactly ``min_cosine`` shares a bucket of one
    table is measured on random pairs; closer pairs meet more often.
    """
    width = max(2, 1 << (length - 1).bit_length())
    rotations = max(2, math.ceil(math.log(8 * max(count, 1), 2 * width)))
    rng = np.random.default_rng(SEED)
    a, b = rng.normal(size=(2, 2000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = min_cosine * a + math.sqrt(1 - min_cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    one = BucketIndex(width, rotations, 1)
    met = (one.buckets(a)[:, :, None] == one.buckets(b)[:, None, :]).any(axis=(1, 2)).mean()
    return BucketIndex(width, rotations, max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(max(met, 0.01), 0.999)))))


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as double-precision rows of length one, zeros behind the shorter ones."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _enter_buckets(index: BucketIndex):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = index.buckets(unit_rows(batch["vector"], index.width))
            if len(keys):
                # Vectors of different lengths are not compared.
                keys = keys * 8191 + batch["vector"].map(len).to_numpy()[:, None]
                yield pd.DataFrame({"number": np.repeat(batch["number"].to_numpy(), keys.shape[1]), "bucket": keys.ravel()})

    return run


def _links_in_cells(index: BucketIndex, min_cosine: float):
    """Per cell and linked vector: its links, counted in their first bucket, and a vector it is connected to."""

    def links(rows: pd.DataFrame) -> pd.DataFrame | None:
        unit = unit_rows(rows["vector"], index.width)
        side, copies, ids = (rows[c].to_numpy() for c in ("side", "copies", "number"))
        near = np.triu(unit @ unit.T >= min_cosine, 1)
        if side[0] >= 0:
            near &= side[:, None] != side
        i, j = np.nonzero(near)
        if not len(i):
            return None
        keep = np.unique(np.concatenate([i, j]))
        keys = index.buckets(unit[keep]) * 8191 + rows["vector"].map(len).to_numpy()[keep, None]
        # Earlier buckets that two linked vectors share: the pair is counted there.
        values, column = np.unique(keys, return_inverse=True)
        column = column.reshape(keys.shape)
        entered = np.zeros((len(keep), len(values)), dtype=np.float32)
        np.put_along_axis(entered, column, 1.0, axis=1)
        entered = entered[:, (values < rows["bucket"].iloc[0]) & (entered.sum(axis=0) > 1)]
        at_i, at_j = np.searchsorted(keep, i), np.searchsorted(keep, j)
        here = (entered @ entered.T)[at_i, at_j] == 0
        count = np.bincount(i[here], copies[j[here]], len(rows)) + np.bincount(j[here], copies[i[here]], len(rows))
        root = join_roots(np.arange(len(rows)), i, j)
        return pd.DataFrame({"src": ids[keep], "dst": ids[root[keep]], "n_links": count[keep].astype(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "cell"):
            found = [links(cell) for _, cell in rows.groupby(["cell", "bucket"], sort=False)]
            if found := [f for f in found if f is not None]:
                yield pd.concat(found)

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = 0.995,
    cell_rows: int = 1024,
) -> DataFrame:
    """(id, n_links, component_id, kept) per row.

    Rows whose vectors have a cosine of at least ``min_cosine`` are linked;
    component_id is the smallest id reachable by links, and kept marks the row
    that has it. ``recall`` is the share of links at exactly ``min_cosine`` that
    the index is built to find. Vectors that are null, empty or zero, or hold
    null or non-finite components, and rows without an id link with nothing.
    Rows that repeat an id count as vectors of their own. Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # 128 bits name a vector's content.
    named = rows.withColumn("name", F.when(F.col("usable"), F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(SEED), vector).alias("b"))))
    named.where("usable").groupBy("name").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    ).withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    count, length = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    index = choose_index(length or 1, count, min_cosine, recall)

    entries = distinct.select("number", "vector").mapInPandas(_enter_buckets(index), "number long, bucket long")
    cells = deal_into_cells(entries.distinct(), ["bucket"], "number", cell_rows)
    cells = cells.join(distinct.select("number", "copies", "vector"), "number")
    cells = cells.repartition("cell").sortWithinPartitions("cell", "bucket")
    cells.mapInPandas(_links_in_cells(index, min_cosine), "src long, dst long, n_links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    counted = links.groupBy(F.col("src").alias("number")).agg(F.sum("n_links").alias("linked"))
    groups = component_labels(links).withColumnRenamed("node", "number")
    members = distinct.select("name", "number", "first_id", "copies").join(counted, "number", "left").join(groups, "number", "left")
    members = members.select(
        "name", "first_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("cluster", "number").alias("cluster")
    )
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    smallest = members.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    found = members.join(smallest, "cluster").select("name", "n_links", "component_id")
    # Written, so that the join shuffles both sides and can split a very common vector.
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    return named.select("id", "name").join(found, "name", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"),
    )
