"""Stored tables whose changes are staged whole before they are put in place."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.journal import Entry, Journal
from ledgerline.sources.storage import CODEC, remove_own_folder


class StagedTables:
    """Tables under ``root``, a folder that all executors reach and one job at a time works on.

    A change first writes the whole new content of the partitions it touches to a folder of its own. From then on it
    can be put in place again and again with the same result: opening the tables finishes the change of a run that
    stopped part way. Staged rows are deleted once they are in place; those of a run that stopped stay under ``staged``
    for their owner to remove.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.journal = Journal(spark, self.root)
        self._finish_changes()

    def _beginning(self) -> Entry | None:
        """The entry since which changes count, None where there is no table yet."""
        raise NotImplementedError

    def _put_in_place(self, change: Entry) -> None:
        """Replace what the rows in the folder of ``change`` stand for; may be repeated."""
        raise NotImplementedError

    def applied(self) -> list[str]:
        """The ids of the changes in place, oldest first."""
        return [e.subject for e in self.journal.since(self._beginning(), "applied")]

    def change(self, change_id: str, content: Callable[[], DataFrame]) -> bool:
        """Put ``content`` in place, unless a change of this id already is; says whether anything was done."""
        if change_id in self.applied():
            return False
        staged = f"{self.root}/staged/{uuid.uuid4().hex[:12]}"
        content().write.option("compression", CODEC).parquet(staged)
        self.journal.add("staged", change_id, staged)
        self._finish_changes()
        remove_own_folder(self.spark, staged)
        return True

    def _finish_changes(self) -> None:
        if self._beginning():
            for change in self.journal.since(self._beginning(), "staged"):
                if change.subject not in self.applied():
                    self._put_in_place(change)
                    self.journal.add("applied", change.subject)
