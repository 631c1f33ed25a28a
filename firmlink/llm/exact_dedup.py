"""Exact deduplication by content-defined chunk recipes, in SQL functions only.

A text is first stripped of white space, then cut into chunks at places that
its own content marks: after at least ``MIN_CHUNK`` characters, the next
sentence end closes a chunk. The same passage is therefore cut alike wherever
it stands. A chunk is named by a 64-bit hash. One pass over (hash, SHA-256)
pairs, which repeated chunks enter once, verifies that no hash names two
different chunks. A document's recipe is its ordered list of identifiers, and
documents are equal when their recipes are. Texts are read once and not
shuffled; what moves is a recipe of a few bytes per thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.session import run_folder

WHITE_SPACE = "\x20\t\n\x0b\x0c\r"
MIN_CHUNK = 512
MAX_CHUNK = 4096
CHUNK_PATTERN = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK - 1}}}?[.!?。！？]|.{{1,{MAX_CHUNK}}}"


def without_white_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null gives ''."""
    stripped = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        stripped = F.replace(stripped, F.lit(character), F.lit(""))
    return stripped


def chunks(normalised: Column) -> Column:
    """The content-defined chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(normalised, F.lit(CHUNK_PATTERN), F.lit(0))


def recipes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_points, text_sha256, recipe) per document.

    n_points counts the code points of the original text. recipe lists the
    chunks as structs of ``id`` (64-bit hash) and ``proof`` (SHA-256).
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.length(F.coalesce(text_column, F.lit(""))).alias("n_points"),
        without_white_space(F.col(text_column)).alias("normalised"),
    )
    named = F.transform(chunks(F.col("normalised")), lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("proof")))
    return texts.select("id", "n_points", F.sha2("normalised", 256).alias("text_sha256"), named.alias("recipe"))


def ambiguous_identifiers(recipe_rows: DataFrame) -> DataFrame:
    """Chunk identifiers that name more than one chunk (none, short of a hash collision)."""
    chunk = recipe_rows.select(F.explode("recipe").alias("c")).select("c.id", "c.proof").distinct()
    return chunk.groupBy("id").count().where("count > 1").select("id")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) per document.

    Texts are equal when they are identical after deleting white space; null
    counts as empty. Of equal texts the one with the most code points stays,
    then the smallest id; a null id comes last. Exactly one row of a group is
    kept, also when ids are null or repeated; keep_id is null when it has no id.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "recipes")
    # Rows are told apart by a stored number, since ids may be null or repeated.
    recipes(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    names = "recipe.proof" if ambiguous_identifiers(rows).take(1) else "recipe.id"
    rows = rows.select("id", "row", "n_points", "text_sha256", F.col(names).alias("recipe"))
    groups = rows.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_points")).alias("shorter"), F.isnull("id").alias("no_id"), "id", "row")).alias("keep"),
    )
    # Written, so that the join shuffles both sides and can split a very large group.
    groups.where("group_size > 1").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    return rows.join(repeated, "recipe", "left").select(
        F.col("id").alias(id_column),
        F.when(F.isnull("keep"), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
