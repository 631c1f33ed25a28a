"""Streaming jobs that keep a table per key up to date.

Every micro-batch appends what it changes to a log: one folder of Parquet files
per batch, never altered later. The current table is a reduction of the log
(a client's latest version, its smallest identifier, its newest matches) that
does not depend on how rows were dealt into batches. A batch that stopped midway
is written anew under the same number when the stream resumes from its
checkpoint, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from firmlink.functions.text import parse_client_time
from firmlink.operators import enrich, matching, prepare
from firmlink.operators.prepare import CLIENT_ID, REGISTRY_ID

BATCH = "batch"


class BatchLog:
    """Rows of ``schema`` appended batch by batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        # An empty first batch, so that the log can be read before any data arrived.
        self.write(spark.createDataFrame([], schema), -1)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, replacing what an earlier attempt at it left."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self) -> DataFrame:
        """All rows with the number of their ``batch``."""
        return self.spark.read.schema(StructType([*self.schema.fields, StructField(BATCH, LongType())])).parquet(self.path)

    def rows(self) -> DataFrame:
        return self.read().drop(BATCH)


def table_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Stream a Parquet table, one file or a folder of part files, oldest first."""
    # Spark takes a plain path for a folder; as a pattern it may be a file too.
    either = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(either)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _each_batch(stream: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None]) -> None:
    """Run ``step`` on every micro-batch of the rows that are there, then stop."""
    _run(stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ------------------------------------------------------------ the jobs


def latest_client_versions_stream(stream: DataFrame, state_path: str, checkpoint: str) -> DataFrame:
    """Every client's latest version rows after all arrived rows, late ones included."""
    log = BatchLog(stream.sparkSession, state_path, stream.schema)
    _each_batch(stream, checkpoint, lambda rows, n: log.write(prepare.latest_client_versions(rows), n))
    return prepare.latest_client_versions(log.rows())


def client_ice_stream(stream: DataFrame, state_path: str, checkpoint: str) -> DataFrame:
    """Every client's smallest company identifier after all arrived rows."""
    log = BatchLog(stream.sparkSession, state_path, prepare.one_ice_per_client(stream).schema)
    _each_batch(stream, checkpoint, lambda rows, n: log.write(prepare.one_ice_per_client(rows), n))
    return log.rows().groupBy(CLIENT_ID).agg(F.min("ice").alias("ice"))


def change_bursts_stream(stream: DataFrame, state_path: str, checkpoint: str, gap: str = "30 days") -> DataFrame:
    """Clients whose record changed again and again: one row per burst of two or more times.

    Neighbouring times of a client belong to one burst when they are at most ``gap`` apart.
    The log keeps every client's times, so a late row extends or joins bursts as if it
    had come in time, and repeated rows change nothing.
    """
    def times(rows: DataFrame) -> DataFrame:
        read = rows.select(CLIENT_ID, parse_client_time("time").alias("at"))
        return read.where(F.col(CLIENT_ID).isNotNull() & F.col("at").isNotNull()).distinct()

    log = BatchLog(stream.sparkSession, state_path, times(stream).schema)
    _each_batch(stream, checkpoint, lambda rows, n: log.write(times(rows), n))
    # A session ends before its last time plus the gap; one microsecond more takes in times exactly that far apart.
    bursts = log.rows().distinct().groupBy(CLIENT_ID, F.session_window("at", f"{gap} 1 microsecond"))
    found = bursts.agg(F.min("at").alias("burst_start"), F.max("at").alias("burst_end"), F.count("*").alias("changes"))
    return found.where("changes > 1").select(CLIENT_ID, "burst_start", "burst_end", "changes")


def cards_stream(stream: DataFrame, out_path: str, checkpoint: str) -> str:
    """Append the cards of arriving pages to a Parquet table (exactly once,
    through the file sink's commit log). Returns the table's folder."""
    cards = enrich.extract_cards(stream)
    _run(
        cards.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(out_path)
    )
    return out_path


class StreamMatches:
    """Exact matches of streamed client versions against a fixed registry.

    A batch looks up the current versions of the clients it changes and logs
    their matches by identifier and by register key, with the clients themselves:
    a client's newest batch replaces its earlier matches, also by none. Whether
    a register match counts depends on all identifier matches, so that is decided
    when the matches are read.
    """

    def __init__(self, spark: SparkSession, root: str, identifiers: DataFrame, registry_std: DataFrame, as_of) -> None:
        self.spark, self.root, self.identifiers, self.as_of = spark, root, identifiers, as_of
        registry_std.write.mode("overwrite").parquet(f"{root}/registry")
        self.registry = spark.read.parquet(f"{root}/registry")
        self.changed = BatchLog(spark, f"{root}/changed", StructType([StructField(CLIENT_ID, StringType())]))
        no_clients = spark.createDataFrame([], ", ".join(f"{c} string" for c in (CLIENT_ID, "raison_sociale", *matching.EVIDENCE)))
        self.found = BatchLog(spark, f"{root}/found", self._match(no_clients).schema)

    def _match(self, clients: DataFrame) -> DataFrame:
        stages = (("ice", "ice"), ("rc", "rc_and_ct"))
        by_ice, by_rc = (matching.with_stage(matching.exact_match(clients, self.registry, c, self.as_of), s) for s, c in stages)
        return by_ice.unionByName(by_rc)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        versions = BatchLog(self.spark, f"{self.root}/versions", stream.schema)

        def step(rows: DataFrame, batch_id: int) -> None:
            versions.write(prepare.latest_client_versions(rows), batch_id)
            arrived = versions.read().where(F.col(BATCH) == batch_id).select(CLIENT_ID).distinct()
            self.changed.write(arrived, batch_id)
            current = prepare.latest_client_versions(versions.rows().join(arrived, CLIENT_ID, "left_semi"))
            self.found.write(self._match(prepare.standardize_clients(current, self.identifiers)), batch_id)

        _each_batch(stream, checkpoint, step)

    def matches(self) -> DataFrame:
        """The current matches of all clients, with stage."""
        newest = self.changed.read().groupBy(CLIENT_ID).agg(F.max(BATCH).alias(BATCH))
        current = self.found.read().join(newest, [CLIENT_ID, BATCH], "left_semi").drop(BATCH)
        ice = current.where("stage = 'ice'")
        clients, companies = matching.matched_ids(ice)
        rc = current.where("stage = 'rc'").join(clients, CLIENT_ID, "left_anti").join(companies, REGISTRY_ID, "left_anti")
        return ice.unionByName(rc)
