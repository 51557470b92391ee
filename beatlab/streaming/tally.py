"""Live tallies: how many keys currently have each value, kept up to date as rows arrive.

Every key holds its newest row in the stream's keyed state. When a newer one arrives, the value of the
row before is taken back (-1) and the new value counts (+1). A batch therefore reads and writes only the
pages of keys in it, and what it adds to the log is the change of the tally, not the rows. The sum of all changes
is the tally, whatever the order in which rows arrived.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from beatlab.streaming import log as L

CHANGES = "value string, n bigint"
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Stands for a missing part of a place; any known one is newer.
_OLDEST = -(2**63)
#: Most numbered items on a page.
PAGE_ITEMS = 256


def state_session(spark: SparkSession) -> SparkSession:
    """A session of the same application for streams with keyed state. The caller's settings stay as they
    are. State is dealt once, at a stream's first start, to as many parts as tasks can run at a time."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    session.conf.set("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


class NewestValue(StatefulProcessor):
    """Holds the newest (place, value) of each key on a page and returns how the tally of values changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._page = handle.getValueState("page", "held string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = json.loads(self._page.get()[0]) if self._page.exists() else {}
        changes: Counter[str] = Counter()
        newer = False
        for frame in rows:
            for item, place, value in zip(frame["item"], frame["place"], frame["value"]):
                place = [int(part) for part in place]
                before, old = held.get(item, (None, None))
                if before is None or place > before:
                    held[item] = (place, value)
                    newer = True
                    changes[old] -= 1
                    changes[value] += 1
        if newer:
            self._page.update((json.dumps(held),))
        changed = [(value, n) for value, n in changes.items() if n and value is not None]
        if changed:
            yield pd.DataFrame(changed, columns=["value", "n"])

    def close(self) -> None:
        pass


def page(number: Column) -> Column:
    """The page that a numbered item is on."""
    return F.floor(number / PAGE_ITEMS)


def changes(rows: DataFrame, pages: dict[str, Column], item: Column, place: list[Column], value: Column) -> DataFrame:
    """Changes of the tally of ``value`` (a struct; null counts nothing) over the newest row of each key.

    A key is an ``item`` on one of the ``pages``. State is read and written by page, since each access costs far
    more than a row; so a page should hold many items, but a bounded number.

    ``place`` orders the rows of a key by whole numbers, the highest last. Rows in the same place are
    copies. Values travel as JSON text, so that one state layout serves every stream."""
    parts = [F.coalesce(part.cast("bigint"), F.lit(_OLDEST)) for part in place]
    keyed = rows.select(
        *[column.alias(name) for name, column in pages.items()],
        item.cast("string").alias("item"),
        F.array(*parts).alias("place"),
        F.when(value.isNotNull(), F.to_json(value)).alias("value"),
    )
    return keyed.groupBy(*pages).transformWithStateInPandas(NewestValue(), CHANGES, outputMode="Update", timeMode="None")


def run(spark: SparkSession, stream: DataFrame, schema: str, log: str, checkpoint: str) -> DataFrame:
    """Counts all files present and returns the tally so far: the fields of ``schema`` and ``n``."""

    def net(batch: DataFrame) -> DataFrame:
        return batch.groupBy("value").agg(F.sum("n").alias("n")).where("n != 0")

    L.run_to_log(stream, net, log, checkpoint)
    total = net(L.read_log(spark, log, CHANGES))
    return total.select(F.from_json("value", schema).alias("v"), "n").select("v.*", "n")
