"""Running totals against a plain loop."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from firmlink.operators.running import running_totals


def test_running_totals_match_a_plain_loop(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]) if i % 3 else "a", rnd.choice([None, *range(40)]), rnd.randint(-5, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, at int, n long")

    def before(a, b):
        return a is None or (b is not None and a <= b)

    for keys in ([], ["k"]):
        got = running_totals(df, ["at"], {"total": (F.sum, "n"), "most": (F.max, "n")}, keys).collect()
        expected = []
        for k, at, n in rows:
            earlier = [m for j, other, m in rows if before(other, at) and (not keys or j == k)]
            expected.append((k, at, n, sum(earlier), max(earlier)))
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_running_totals_of_no_rows(spark):
    empty = spark.createDataFrame([], "at int, n long")
    assert running_totals(empty, ["at"], {"total": (F.sum, "n")}).collect() == []
