"""Where jobs keep intermediate and output tables.

Jobs cut lineage and stage tables in the shared folder named by the session's
``spark.checkpoint.dir``. Where that is unset, they use a folder of the SQL
warehouse, which the cluster's machines share too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for the session's intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{name}/{uuid.uuid4().hex}"


def busy_tasks(spark: SparkSession) -> int:
    """How many tasks to deal work to that is heavy for its size.

    Spark merges small partitions unless their number is given, and would leave such
    work to a few tasks.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """The rows of ``df``, computed once, written to a fresh folder, or over ``folder``, and read back."""
    path = folder or run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_database(spark: SparkSession, name: str) -> str:
    """A fresh catalog database whose tables live under the scratch root."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    location = run_folder(spark, "warehouse") + f"/{db}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db
