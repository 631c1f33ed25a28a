"""Drawing labelled documents and fitting logistic functions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.session import run_folder


def draw_labelled(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[DataFrame, dict[int, int], dict[int, float]]:
    """Documents (text, label) of at most ``per_label`` ids per label, drawn by a hash of the id.

    ``docs`` has id and text, ``labels`` id and label (1 or 0). Also returns how
    many documents of each label were drawn, and how many labelled ids each of
    them stands for. Null ids, labels and texts are left out. Repeated
    labels count once; of several documents with one id, the text that sorts first is used.
    """
    known = labels.select("id", F.col("label").cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    draw = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(per_label) for v in (0, 1)]
    folder = run_folder(docs.sparkSession, "labelled")
    # The broadcast side holds at most twice ``per_label`` ids.
    chosen = docs.select("id", "text").where("text is not null").join(F.broadcast(draw[0].unionByName(draw[1])), "id")
    chosen.groupBy("id", "label").agg(F.min("text").alias("text")).select("text", "label").write.parquet(folder)
    chosen = docs.sparkSession.read.parquet(folder)
    used = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    return chosen, used, {v: sizes[v] / n for v, n in used.items()}


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, constant: bool = True, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic function, the constant last, by Newton's method."""
    x = np.column_stack([inputs, np.ones(len(inputs))]) if constant else inputs
    at, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - keep @ at
        at = at + np.linalg.solve((x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + keep, slope)
    return at
