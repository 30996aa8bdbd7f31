"""An append-only record of what was stored in a warehouse folder.

Each entry is one small Parquet file, which Spark's commit moves into place in a single step. An entry
is thus there or not, whatever stops a job, and a restarted job reads from it what is left to do.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from ledgerline.sources.storage import list_children

_COLUMNS = "number long, event string, subject string, folder string"


class Entry(NamedTuple):
    number: int
    event: str
    subject: str
    folder: str | None


class Journal:
    """The entries under ``root``, oldest first. One job at a time may write to a root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.path = spark, f"{root}/journal"
        # One row per build or batch: few enough for the driver, whatever the size of the tables.
        stored = spark.read.schema(_COLUMNS).parquet(self.path).collect() if list_children(spark, self.path) else []
        self.entries = sorted(Entry(*row) for row in stored)

    def add(self, event: str, subject: str, folder: str | None = None) -> None:
        entry = Entry(self.entries[-1].number + 1 if self.entries else 1, event, subject, folder)
        self.spark.createDataFrame([entry], _COLUMNS).coalesce(1).write.mode("append").parquet(self.path)
        self.entries.append(entry)

    def last(self, event: str) -> Entry | None:
        return next((e for e in reversed(self.entries) if e.event == event), None)

    def since(self, start: Entry, event: str) -> list[Entry]:
        return [e for e in self.entries if e.number > start.number and e.event == event]
