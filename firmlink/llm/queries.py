"""Corpus queries: each takes a session and the folder that holds the tables
and returns a DataFrame over every row of the table it reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlink.llm import encoding, exact_dedup, language, ngrams, packing, phrases, pii, quality, sharding, simhash, toxicity, vectors
from firmlink.session import busy_tasks, run_folder
from firmlink.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as training sequences of at most 1024 tokens, one row per piece."""
    # A file is read by no more tasks than it has row groups, so documents are dealt to all tasks first.
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("place"))
    pieces = packing.pack_documents(docs.repartition(busy_tasks(spark), "place"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    ranker = quality.train_ranker(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    scored = quality.score_documents(docs, ranker)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.95)


def drop_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints (16 hex digits) and near-duplicate groups of the documents."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the SHA-256 of the text decoded from them."""
    encoded = encoding.encode_documents(read_table(spark, folder, "documents"))
    # The ids travel with the document, so that no join is needed.
    decoded = encoding.decode_documents(encoded.select(F.struct("doc_id", "ids").alias("document"), "ids"), "document")
    return decoded.select("document.*", F.sha2("text", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity and toxic spans of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    tagger = toxicity.train_tagger(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    tagged = toxicity.tag_documents(docs, tagger)
    return tagged.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    known = language.learn_languages(docs.where(_fold(4) != 2).select("text", "lang"))
    found = language.identify_documents(docs, known)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    The counts and ``base_sha256`` cover what the rules found, ``spans`` lists all
    findings; both write a span as kind:start:end.
    """
    docs = read_table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.train_field(docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text, and return each one's shard as read from the files."""
    docs = read_table(spark, folder, "documents")
    written = run_folder(spark, "sharded")
    sharding.write_shards(docs, written, 64 << 20, ["doc_id"])
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    rows = spark.read.schema(StructType().add("row", docs.schema).add("shard", "string")).parquet(written)
    rows = rows.select("row.doc_id", size.alias("bytes"), F.expr("substring(shard, 2)").alias("shard"))
    totals = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return rows.join(totals, "shard").select("doc_id", "bytes", "shard", F.length("shard").alias("depth"), "shard_bytes")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the documents outside the held-out fold."""
    scored = ngrams.score_documents(read_table(spark, folder, "documents"), _fold(5) != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, among phrases that occur 30 times or more."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"), least=30, best=2000)
