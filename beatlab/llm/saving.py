"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_path(spark: SparkSession) -> str:
    """An unused path in the shared checkpoint folder.

    The folder is the session's (spark.checkpoint.dir). A session within one process may have none; it
    then gets a temporary one. On a cluster a missing folder is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoint-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


#: Spark removes a job's shuffle files at its end, not when the driver's memory is next cleaned.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stored:
    """A table written to the shared checkpoint folder, whole or in parts by a column's values.

    Later steps start from its files. What no later step reads can be dropped.
    """

    def __init__(self, table: DataFrame, by: str | None = None, compression: str | None = None):
        self.spark, self.schema, self.by = table.sparkSession, table.schema, by
        self.path = new_path(self.spark)
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            table.write.parquet(self.path, partitionBy=by, compression=compression)
        finally:
            self.spark.conf.set(_CLEANUP, before)

    def read(self, value: int | None = None) -> DataFrame:
        """The table, or the part with this value, without the column that tells the parts apart."""
        table = self.spark.read.schema(self.schema).parquet(self.path)
        return table if self.by is None else table.where(F.col(self.by) == value).drop(self.by)

    def drop(self, value: int | None = None) -> None:
        """Removes the files of the table, or of the part with this value."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path if value is None else f"{self.path}/{self.by}={value}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(table: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read back, so later steps start from the files."""
    return Stored(table).read()
