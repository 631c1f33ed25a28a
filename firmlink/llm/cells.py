"""Deal the rows of search buckets into cells of bounded size.

Near-duplicate search compares rows that share a bucket. A bucket may hold a
large part of all rows, so it is never handled as one group: its rows are
dealt into slices of about ``cell_rows`` rows, and each pair of slices (a
slice with itself included) becomes one cell. Any two rows of the bucket meet
in exactly one cell, and a task never holds more than two slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_into_cells(rows: DataFrame, bucket: list[str], member: str, cell_rows: int) -> DataFrame:
    """``rows`` with ``cell`` (long) and ``side`` (-1, 0 or 1), once per cell.

    Rows alone in their bucket are left out, as they have nothing to compare.
    In a cell with sides 0 and 1 only rows of different sides are to be
    compared; in one with side -1 all are. ``cell`` is a 64-bit hash: callers
    compare ``bucket`` too, or verify pairs by content.
    """
    full = rows.groupBy(*bucket).agg(F.count("*").alias("_n")).where("_n > 1")
    slices = F.ceil(F.col("_n") / cell_rows)
    dealt = rows.join(full, bucket).withColumn("_slices", slices).withColumn(
        "_slice", F.pmod(F.xxhash64(F.lit("slice"), member), "_slices")
    )
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)))
    return dealt.select(
        *rows.columns,
        F.xxhash64(*bucket, F.least("_slice", "_other"), F.greatest("_slice", "_other")).alias("cell"),
        F.when(F.col("_slice") == F.col("_other"), -1).when(F.col("_slice") < F.col("_other"), 0).otherwise(1).alias("side"),
    )


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no run of equal ``key`` values is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (held and held[-1][key].iloc[-1] != keys[0]):
            if not cut:
                yield pd.concat(held, ignore_index=True)
                held = [batch]
                continue
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = [batch.iloc[cut:]]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the sets of ``i`` and ``j``; ``root`` maps each row to its set's first row."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(nxt := root[root], root):
            root = nxt
