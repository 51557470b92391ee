"""Exactly-once keyed reduction of a stream into a log of per-batch deltas.

Each micro-batch is reduced by key (for instance: the latest delivery of each file line) and
written to ``<log>/batch=<id>``, overwriting that batch's own folder. A batch replayed after a
failure therefore replaces its earlier output instead of adding to it, and the streaming
checkpoint guarantees every input file is read by exactly one committed batch. Because the
reduction is associative (max or min by an ordering), reducing the whole log again gives the same
answer as reducing the whole input at once; that final reduction is the query's result, and a
compaction job can rewrite the log with it at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatlab.sources import store

Reducer = Callable[[DataFrame], DataFrame]


def file_stream(spark: SparkSession, pattern: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` (a folder or a glob), read as they land."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def run_to_log(stream: DataFrame, reduce: Reducer, log: str, checkpoint: str, available_now: bool = True):
    """Runs the stream, writing each batch's reduction to the log. With ``available_now`` it stops
    once all files present at start are processed; otherwise it keeps running and the caller owns
    the returned query handle."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{log.rstrip('/')}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_log(spark: SparkSession, log: str, schema: StructType | None = None) -> DataFrame:
    """All batches written so far (the ``batch`` column names the micro-batch)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(log)


def folders(spark: SparkSession, name: str, root: str | None = None) -> tuple[str, str]:
    """(log, checkpoint) folders of a stream under ``root`` or a fresh folder of the shared root."""
    base = root or store.fresh_folder(spark, name)
    return base.rstrip("/") + "/log", base.rstrip("/") + "/_checkpoint"
