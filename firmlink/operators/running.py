"""Running totals and previous rows along an order, without sending a group to one task.

Rows are dealt to slices by ranges of the order. Each slice adds up its own
rows; what earlier slices hold is added from a table with one row per slice
(and key). A key that holds a large part of all rows spans many slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlink.session import run_folder


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, tuple], keys: list[str] | None = None) -> DataFrame:
    """``rows`` with running totals up to and including each row.

    ``totals`` maps a new column to (aggregate function, column), such as
    ``(F.sum, "n")``; the function must also add up its own results, as sums, maxima
    and xor do. Totals run from the smallest ``order`` value upwards (nulls first)
    and start anew for each value of ``keys``. Rows with equal order take part
    together: all of them get the total including all of them.
    """
    keys = keys or []
    dealt = _dealt(rows, [*keys, *order])
    within = Window.partitionBy(*keys, "_slice").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = dealt.withColumns({f"_own_{name}": f(c).over(within) for name, (f, c) in totals.items()})
    joined = _with_earlier_slices(local, dealt, keys, totals)
    return joined.select(*rows.columns, *[_combined(f, f"_before_{name}", f"_own_{name}").alias(name) for name, (f, _) in totals.items()])


def previous_values(rows: DataFrame, keys: list[str], order: str, columns: list[str], name: str = "previous") -> DataFrame:
    """``rows`` with a struct of ``columns`` of the row before, null for the first row of each key.

    ``order`` is one column, never null, without repeats within a key.
    """
    dealt = _dealt(rows, [*keys, order])
    state = F.struct(order, F.struct(*columns).alias("values"))
    dealt = dealt.withColumn("_state", state)
    local = dealt.withColumn("_own", F.lag("_state").over(Window.partitionBy(*keys, "_slice").orderBy(order)))
    joined = _with_earlier_slices(local, dealt, keys, {"last": (F.max, "_state")})
    return joined.select(*rows.columns, F.coalesce("_own", "_before_last")["values"].alias(name))


def _dealt(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` dealt to slices by ranges of ``order``; written once, so that a repeated task finds every row in the same slice."""
    folder = run_folder(rows.sparkSession, "running")
    rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _with_earlier_slices(local: DataFrame, dealt: DataFrame, keys: list[str], totals: dict[str, tuple]) -> DataFrame:
    """``local`` with the totals of each key's earlier slices, as ``_before_`` columns, null without any.

    A key that goes on in a later slice is the last one of its slice, so at most one key per
    slice is added up here, and the result is small.
    """
    if keys:
        last = dealt.groupBy("_slice").agg(F.max(F.struct(*[F.col(k).alias(f"_last_{k}") for k in keys])).alias("_last")).select("_last.*").distinct()
        going_on: Column = F.lit(True)
        for k in keys:
            going_on = going_on & F.col(k).eqNullSafe(F.col(f"_last_{k}"))
        dealt = dealt.join(F.broadcast(last), going_on, "left_semi")
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = dealt.groupBy(*keys, "_slice").agg(*[f(c).alias(name) for name, (f, c) in totals.items()])
    slices = slices.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_slice").alias("_part"),
                           *[f(name).over(before).alias(f"_before_{name}") for name, (f, _) in totals.items()])
    same: Column = F.col("_slice") == F.col("_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return local.join(F.broadcast(slices), same, "left")


def _combined(aggregate, before: str, own: str) -> Column:
    """The aggregate of two partial results, of which the first may be missing."""
    both = {F.sum: lambda a, b: a + b, F.max: F.greatest, F.min: F.least, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}[aggregate]
    return F.when(F.col(before).isNull(), F.col(own)).when(F.col(own).isNull(), F.col(before)).otherwise(both(F.col(before), F.col(own)))
