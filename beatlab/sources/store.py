"""Where jobs write their tables: a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder of a cluster. Nothing stored is
ever overwritten; a replaceable table gets a new version instead."""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which driver and executors share.

    A session within one process may name none; it then gets a temporary one. On a cluster a missing
    folder is an error, since executors would write to their own disks.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="beatlab-"))
    return context.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one job's output."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def version_folder(path: str) -> str:
    """A new folder path under ``path`` for the next version of its tables; the last by name is current."""
    return f"{path.rstrip('/')}/version-{time.time_ns():020d}"


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Writes Parquet, partitioned by ``partition_by``, to a path that does not exist yet. A rerun
    needs a new path, so it can neither leave rows of the earlier run behind nor destroy them."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Makes ``df`` the current version of the table at ``path`` and returns it as stored.

    Each version has its own folder, which counts only once Spark has marked it complete. Until then, and
    after a run that stopped halfway, readers see the version before. ``df`` may read the current version.
    One job at a time may replace a table.
    """
    version = version_folder(path)
    write_table(df, version, partition_by)
    return stored(df, version)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a replaceable table; None if there is none yet."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((mark.getPath().getParent().toString() for mark in found or []), default=None)


def current_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The current version of a replaceable table; an empty one before the first."""
    version = current_version(spark, path)
    empty = spark.createDataFrame([], schema)
    return empty if version is None else stored(empty, version)


def write_bucketed(df: DataFrame, path: str, keys: tuple[str, ...], buckets: int) -> DataFrame:
    """Writes a table in ``buckets`` files by the hash of ``keys``. Tables written with the same keys and
    buckets are joined on them without a shuffle. Rows already dealt by ``repartition(buckets, *keys)``
    give one file a bucket. The table is known to the session's catalogue under the name of its folder."""
    name = re.sub(r"\W", "_", os.path.basename(path.rstrip("/")))
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name, format="parquet", mode="errorifexists")
    return df.sparkSession.table(name)


def stored(like: DataFrame, path: str) -> DataFrame:
    """A written table, read with the columns of the frame it was written from, also when it is empty."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(like.columns)
