"""Shards of bounded size by extendible hashing, in DataFrame functions only.

Rows are hashed to 64 bits. A directory is indexed by the first bits of the
hash; each entry points to a bucket, and several entries share a bucket that is
small. Only buckets over the byte limit split, on one more bit, until every
bucket fits. Adding data later splits only the buckets that outgrow the limit;
all other shards stay as they are.

The directory is computed from bytes summed by hash prefix, which are combined
before they are shuffled. Prefixes that hold too much are summed again on more
bits, from their own rows alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.session import run_folder

BITS = 64
# Bits added to a crowded prefix at a time.
MORE_BITS = 4


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of the hash as a number."""
    return F.shiftrightunsigned("hash", BITS - depth) if depth else F.lit(0).cast("long")


def _hashed(id_columns: list[str], text_column: str) -> tuple[Column, Column]:
    """A row's hash, and its text's size in UTF-8 bytes (0 for null)."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return F.xxhash64(*id_columns, text_column).alias("hash"), size.alias("bytes")


def build_directory(hashed: DataFrame, limit: int, folder: str) -> tuple[DataFrame, int]:
    """The directory over rows of (hash, bytes), and the number of bits that index it.

    It has (entry, buckets) for every entry in use. ``buckets`` lists the shard, its
    depth and its shard_bytes: one bucket as a rule, more where an entry's rows do
    not fit one. ``shard`` is the bucket's prefix written in bits ('' when nothing was split).
    A bucket whose rows all have one hash cannot split and may exceed the limit:
    that is a single row larger than a shard, or repeats of one row. The sums are
    kept in ``folder``.
    """
    read = hashed.sparkSession.read
    total = hashed.agg(F.sum("bytes")).first()[0] or 0
    index_bits = depth = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit))) + 1))
    crowded = (F.col("bytes") > limit) & (F.col("low") != F.col("high"))
    rows, sums = hashed, []
    while True:
        sums.append(f"{folder}/sums_{depth}")
        summed = rows.groupBy(_prefix(depth).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        summed.withColumn("cell_depth", F.lit(depth)).write.parquet(sums[-1])
        again = read.parquet(sums[-1]).where(crowded).select("prefix")
        if not again.take(1):
            break
        # Repeats of a row are summed here, so that no hash is frequent from now on.
        within = rows.withColumn("prefix", _prefix(depth)).join(again, "prefix", "left_semi")
        within.groupBy("hash").agg(F.sum("bytes").alias("bytes")).write.parquet(f"{folder}/rows_{depth}")
        rows, depth = read.parquet(f"{folder}/rows_{depth}"), min(BITS, depth + MORE_BITS)
    cells = read.parquet(*sums).where(~crowded)
    # Bytes of every bucket that a cell could belong to, from the whole table down.
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.col("cell_depth"))))
    levels = levels.withColumn("shard", F.substring(_bits("low"), F.lit(1), F.col("depth")))
    buckets = levels.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
    fitting = buckets.where((F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))).select("shard", "shard_bytes")
    # A cell's bucket is the first on its way down that need not split.
    found = levels.select(F.col("low").alias("hash"), "depth", "shard").join(fitting, "shard")
    found = found.groupBy("hash").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("bucket"))
    found.groupBy(_prefix(index_bits).alias("entry")).agg(F.collect_set("bucket").alias("buckets")).write.parquet(f"{folder}/directory")
    return read.parquet(f"{folder}/directory"), index_bits


def _bits(column: str) -> Column:
    """A hash as 64 binary digits."""
    return F.lpad(F.bin(column), BITS, "0")


def _place(hashed: DataFrame, directory: DataFrame, index_bits: int) -> DataFrame:
    """``hashed`` with each row's ``bucket``."""
    own = F.filter("buckets", lambda b: F.startswith(_bits("hash"), b["shard"]))[0]
    return hashed.withColumn("entry", _prefix(index_bits)).join(directory, "entry").withColumn("bucket", own)


def assign_shards(rows: DataFrame, limit: int, id_columns: list[str], text_column: str = "text") -> DataFrame:
    """(ids, bytes, shard, depth, shard_bytes) per row.

    Each shard holds at most ``limit`` bytes of text (see ``build_directory``).
    Rows are hashed by their ids and text, so rows without an id spread too. Null
    texts count no bytes. Other columns are ignored.
    """
    folder = run_folder(rows.sparkSession, "shards")
    ids = F.struct(*id_columns).alias("ids")
    rows.select(ids, *_hashed(id_columns, text_column)).write.parquet(f"{folder}/rows")
    hashed = rows.sparkSession.read.parquet(f"{folder}/rows")
    placed = _place(hashed, *build_directory(hashed.select("hash", "bytes"), limit, folder))
    return placed.select("ids.*", "bytes", "bucket.shard", "bucket.depth", "bucket.shard_bytes")


def write_shards(rows: DataFrame, folder: str, limit: int, id_columns: list[str], text_column: str = "text") -> None:
    """Write ``rows`` as Parquet, one folder ``shard=b<bits>`` per shard.

    Each row is stored whole, as the struct column ``row``: rows with null ids or
    texts, empty texts and repeated rows too. Without rows nothing but an empty
    table is written. Shards are those of ``assign_shards``.
    """
    scratch = run_folder(rows.sparkSession, "shards")
    rows.select(*_hashed(id_columns, text_column)).write.parquet(f"{scratch}/rows")
    directory, index_bits = build_directory(rows.sparkSession.read.parquet(f"{scratch}/rows"), limit, scratch)
    shards = directory.select(F.explode("buckets.shard")).distinct().count()
    hashed = rows.select(F.struct("*").alias("row"), *_hashed(id_columns, text_column))
    placed = _place(hashed, directory, index_bits).select("row", F.concat(F.lit("b"), "bucket.shard").alias("shard"))
    # As many tasks as shards, so that a task's share does not grow with the table.
    placed.repartition(max(1, shards), "shard").write.partitionBy("shard").parquet(folder)
