"""Text quality by Bradley-Terry ranking.

Every text is measured by a few figures that do not depend on its language. All
documents labelled good or poor are put into pairs of one each, and the good one is
to win: a logistic loss on the difference of the two texts' figures gives the
weight of each figure, and with it a score for any text. The threshold is a
quantile of the scores of all labelled documents, by default the share of poor ones.

Texts are measured where they are read, so only their figures are shuffled. Spark adds
up the loss over all pairs; the driver gets sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.running import running_totals
from firmlink.session import stored

BYTES = np.arange(256)
LETTERS = ((BYTES | 32) >= ord("a")) & ((BYTES | 32) <= ord("z")) | (BYTES >= 128)
KINDS = np.array([
    (BYTES >= ord("A")) & (BYTES <= ord("Z")),
    (BYTES >= ord("0")) & (BYTES <= ord("9")),
    np.isin(BYTES, list(b".,;:?'-")),
    np.isin(BYTES, list(b"!")),
    (BYTES > 32) & (BYTES < 127) & ~LETTERS & ~np.isin(BYTES, list(b".,;:?'-!0123456789")),
    BYTES == ord("\n"),
]).T.astype(float)


@dataclass(frozen=True)
class Ranking:
    """rounds: pairs that each document of the more frequent label takes part in.
    poor_share: quantile of the threshold, None for the share of poor documents
    among the labelled ones. ridge: weight of the penalty on large weights, as a
    share of the mean loss."""

    rounds: int = 5
    poor_share: float | None = None
    ridge: float = 2e-4


@dataclass(frozen=True)
class Ranker:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, measured: np.ndarray) -> np.ndarray:
        return ((measured - self.centre) / self.spread) @ self.weights


def measure(text: str | None) -> np.ndarray:
    """Shares of character kinds and of repeated words, and the length, on log scales."""
    data = (text or "").encode()
    words = data.split()
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ KINDS / max(1, len(data))
    follow = sum(map(eq, words, words[1:])) / max(1, len(words))
    again = 1 - len(set(words)) / max(1, len(words))
    bare = sum(not w.isalnum() for w in set(words) if len(w) == 1 and w[0] < 128) / max(1, len(set(words)))
    return np.concatenate([np.log1p(100 * np.array([*kinds, follow, bare])), [again, np.log1p(len(words)), np.log1p(len(data) / max(1, len(words)))]])


def measure_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, label, measured) of every labelled document with a text.

    Null ids, labels and texts are left out, and repeated labels count once. Of several
    documents with one id, the one with the smallest figures is used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = pa.array([measure(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), measured], names=["id", "measured"])

    known = labels.select("id", F.col("label").cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    texts = docs.select("id", F.col("text").cast("string").alias("text")).where("id is not null and text is not null")
    measured = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, measured array<double>")
    return measured.join(known, "id").groupBy("id", "label").agg(F.min("measured").alias("measured"))


def opposed_pairs(measured: DataFrame, sizes: dict[int, int], rounds: int) -> DataFrame:
    """(difference, label) of pairs of a good and a poor document of ``measured`` (id, label, measured).

    Documents are numbered by a hash of their id. Each one of the more frequent label meets ``rounds`` of
    the other, which are taken in turn, so every document takes part. Label 1 marks good minus poor, 0 the
    reverse; both say the same.
    """
    many, few = (1, 0) if sizes[1] >= sizes[0] else (0, 1)
    hashed = measured.select("label", "measured", F.xxhash64("id").alias("hash"), "id", F.lit(1).alias("one"))
    placed = stored(running_totals(hashed, ["hash", "id"], {"place": (F.sum, "one")}, ["label"]), "placed")
    others = placed.where(F.col("label") == few).select((F.col("place") - 1).alias("partner"), F.col("measured").alias("other"))
    turns = placed.where(F.col("label") == many).select("place", "measured", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("turn"))
    pairs = turns.withColumn("partner", (F.col("place") + F.col("turn")) % sizes[few]).join(others, "partner")
    label = (F.col("place") + F.col("turn")) % 2
    ahead = F.when(label == many, 1.0).otherwise(-1.0)
    return pairs.select(
        F.zip_with("measured", "other", lambda x, y: (x - y) * ahead).alias("difference"), label.cast("double").alias("label")
    )


def train_ranker(docs: DataFrame, labels: DataFrame, ranking: Ranking = Ranking()) -> Ranker | None:
    """Learn from all of ``docs`` (id, text) that ``labels`` (id, label: 1 good, 0 poor) name; None without both labels."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    measured = stored(measure_labelled(docs, labels), "measured")
    sizes = {r.label: r["count"] for r in measured.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    figures = [F.col("measured")[i] for i in range(len(measure("")))]
    found = measured.agg(F.array(*map(F.avg, figures)), F.array(*map(F.stddev_pop, figures))).first()
    centre, spread = np.array(found[0]), np.array(found[1]) + 1e-6
    scale = F.array(*map(F.lit, spread.tolist()))
    pairs = opposed_pairs(measured, sizes, ranking.rounds)
    pairs = pairs.select("label", array_to_vector(F.zip_with("difference", scale, lambda x, y: x / y)).alias("features"))
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=ranking.ridge).fit(pairs)
    weights = fitted.coefficients.toArray()
    score = sum((c - F.lit(float(m))) * F.lit(float(w)) for c, m, w in zip(figures, centre, weights / spread))
    poor_share = ranking.poor_share if ranking.poor_share is not None else sizes[0] / sum(sizes.values())
    threshold = measured.agg(F.percentile_approx(score, F.lit(float(poor_share)), 100_000)).first()[0]
    # Rounding must not put the document at the threshold below it.
    return Ranker(centre, spread, weights, threshold - 1e-9)


def score_documents(docs: DataFrame, ranker: Ranker | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) per document; 0.5 is the threshold, higher is better.

    A null text counts as empty, and an empty text is measured like any other.
    Without a ranker every score is 0.5. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.full(len(batch), 0.5)
            if ranker and len(batch):
                above = ranker.scores(np.stack([measure(t.as_py()) for t in batch.column("text")])) - ranker.threshold
                score = 1 / (1 + np.exp(-np.clip(above, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], names=["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
