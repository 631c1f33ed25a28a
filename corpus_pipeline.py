"""Prepare a corpus for training: drop toxic documents and copies, mask personal
data, pack what is left.

``STAGES`` lists the steps. Each takes the documents its predecessor kept and the
folder of the source tables, and all but the last return documents again. ``run``
writes every stage's result to the session's shared folder before the next one
reads it, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm import exact_dedup, packing, pii, simhash, toxicity
from firmlink.session import run_folder
from firmlink.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic."""
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    tagger = toxicity.train_tagger(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return toxicity.keep_clean(docs, tagger)


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored ``_key`` that no two rows share, ordered by doc_id with null last.

    A doc_id may be null or repeated, so it does not tell which row is a copy.
    """
    folder = run_folder(spark, "keyed")
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    docs.withColumn("_key", key).write.parquet(folder)
    return spark.read.parquet(folder)


def _without(keyed: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is not among ``copies``, without the key."""
    rows = keyed.withColumn("_row", F.col("_key.row"))
    return rows.join(copies.select(F.col("_key.row").alias("_row")), "_row", "left_anti").drop("_row", "_key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    keyed = _with_keys(spark, docs)
    return _without(keyed, exact_dedup.exact_duplicates(keyed, "_key").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    keyed = _with_keys(spark, docs)
    return _without(keyed, simhash.near_duplicates(keyed, "_key", shingle_words=4, max_bits=4).where("_key != component_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    masked = pii.mask_documents(docs, pii.train_field(docs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, "n_chars")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
