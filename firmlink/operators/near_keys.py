"""Links between identifiers that differ by one typing error.

Two texts are one edit apart when they become equal after one character is taken out
of one of them, or out of both at the same place. So every key is entered with all its
shortened forms, an equi-join brings near keys together, and the distance is verified.
Only distinct keys are compared; rows are attached afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions.text import jaccard_distance, name_features
from firmlink.operators.prepare import CLIENT_ID, REGISTRY_ID, usable_key_filter

SHORTEST_KEY = 10


def _forms(key: str) -> Column:
    """A key and the key without each one of its characters."""
    text = F.col(key)
    places = F.sequence(F.lit(1), F.length(text))
    shortened = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shortened))


def near_key_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """(key_left, key_right, edits) for all keys at most one inserted, deleted or changed character apart.

    Both inputs have a column ``key``; nulls and repeats make no difference.
    """
    a = left.where("key is not null").select(F.col("key").alias("key_left")).distinct()
    b = right.where("key is not null").select(F.col("key").alias("key_right")).distinct()
    met = a.withColumn("form", F.explode(_forms("key_left"))).join(b.withColumn("form", F.explode(_forms("key_right"))), "form")
    edits = F.levenshtein("key_left", "key_right", 1)
    return met.select("key_left", "key_right", edits.alias("edits")).where("edits >= 0").distinct()


def near_identifier_matches(clients: DataFrame, registry: DataFrame, labelled: DataFrame, column: str = "ice") -> DataFrame:
    """Standardized clients and companies whose identifiers are equal or one digit apart, many-to-many.

    Keys are compared without leading zeros, and only when at least ``SHORTEST_KEY``
    digits and nothing else remain. jaccardDist is the smallest name distance of the
    linked rows (null without usable names); is_true tells whether ``labelled`` lists
    the pair, and is null for clients it lacks.
    """
    def keyed(rows: DataFrame, id_column: str) -> DataFrame:
        found = usable_key_filter(rows, column).withColumn("key", F.regexp_replace("key", "^0+", ""))
        found = found.where(F.col(id_column).isNotNull() & F.col("key").rlike(f"^[0-9]{{{SHORTEST_KEY},}}$"))
        return found.select(id_column, "key", name_features("raison_sociale").alias("grams")).distinct()

    left = keyed(clients, CLIENT_ID).withColumnsRenamed({"key": "key_client", "grams": "a"})
    right = keyed(registry, REGISTRY_ID).withColumnsRenamed({"key": "key_registry", "grams": "b"})
    pairs = near_key_pairs(left.select(F.col("key_client").alias("key")), right.select(F.col("key_registry").alias("key")))
    pairs = pairs.withColumnsRenamed({"key_left": "key_client", "key_right": "key_registry"})
    distance = F.when((F.size("a") > 0) & (F.size("b") > 0), jaccard_distance("a", "b"))
    linked = left.join(pairs, "key_client").join(right, "key_registry").groupBy(CLIENT_ID, REGISTRY_ID, "key_client", "key_registry").agg(
        F.min("edits").alias("edits"), F.min(distance).alias("jaccardDist")
    )
    known = labelled.select(CLIENT_ID).distinct().withColumn("known", F.lit(True))
    true = labelled.select(CLIENT_ID, REGISTRY_ID).distinct().withColumn("true", F.lit(True))
    judged = linked.join(known, CLIENT_ID, "left").join(true, [CLIENT_ID, REGISTRY_ID], "left")
    return judged.select(
        CLIENT_ID, REGISTRY_ID, "key_client", "key_registry", "edits", "jaccardDist", F.when(F.col("known"), F.coalesce("true", F.lit(False))).alias("is_true")
    )
