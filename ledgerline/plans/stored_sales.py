"""The stored sales tables ``gold.fact_transactions`` and ``gold.mv_daily_sales``, kept current by batches.

Both are Parquet tables with one folder per day. A full build writes to the one of two places that is not in
use and then switches to it with one journal entry, so readers and restarts never meet a half-written table.
A build thus replaces the table of the build before the last one; the last one stays until the next build.

A batch replaces the days it touches in both tables, and an interrupted batch is finished by the next run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.gold import FACT_SCHEMA, with_transaction_date
from ledgerline.plans.daily import DAILY_SCHEMA, daily_sales
from ledgerline.sources.journal import Entry
from ledgerline.sources.staged import StagedTables
from ledgerline.sources.storage import create_layers, name_table, write_day_partitioned, write_tasks

FACT, DAILY = "fact_transactions", "mv_daily_sales"
_TABLES = {FACT: (FACT_SCHEMA, "transaction_date"), DAILY: (DAILY_SCHEMA, "date_of_sales")}  # columns and the one of the day


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class SalesStore(StagedTables):
    """The fact table and the daily table; the latter is optional."""

    # ------------------------------------------------------------ reading

    def _built(self, name: str) -> Entry | None:
        """The build in use; a daily table older than the fact table counts as none."""
        built, fact = self.journal.last(f"built {name}"), self.journal.last(f"built {FACT}")
        return built if built and built.number >= fact.number else None

    def read(self, name: str) -> DataFrame:
        schema = _TABLES[name][0]
        # A folder read by its days has their column last.
        return self.spark.read.schema(schema).parquet(self._built(name).folder).select(*_columns(schema))

    def fact_of_days(self, days: list[date | None]) -> DataFrame:
        """The fact rows of these days, None for those without one; only the folders of the days are opened."""
        day = F.col("transaction_date")
        listed = day.isin([d for d in days if d is not None])
        return self.read(FACT).where(listed | day.isNull() if None in days else listed)

    def named(self, name: str) -> DataFrame:
        """The table under its name ``gold.<name>``, which from now on stands for the one of this store."""
        schema, day = _TABLES[name]
        create_layers(self.spark, self.root)
        name_table(self.spark, "gold", name, self._built(name).folder, schema, day)
        return self.spark.table(f"gold.{name}").select(*_columns(schema))

    def holds(self, source: str) -> bool:
        """Whether the fact table was built from ``source``, a text that names its rows."""
        built = self._built(FACT)
        return built is not None and built.subject == source

    # ------------------------------------------------------------ full builds

    def _switch(self, name: str, subject: str, rows: DataFrame, cluster: tuple[str | None, str | None], tasks: int | None) -> None:
        last = self.journal.last(f"built {name}")
        folder = f"{self.root}/gold/{name}-{'b' if last and last.folder.endswith('-a') else 'a'}"
        write_day_partitioned(rows, folder, _TABLES[name][1], *cluster, num_partitions=tasks)
        self.journal.add(f"built {name}", subject, folder)

    def build_fact(self, transactions: DataFrame, source: str, size: int = 0) -> None:
        """Replace the fact table by clean ``transactions``; ``size`` is the size of their files in bytes."""
        self._switch(FACT, source, with_transaction_date(transactions), ("business_id", "transaction_id"), write_tasks(self.spark, size))

    def build_daily(self) -> None:
        """Replace the daily table by the totals of the stored fact table, unless it is current."""
        if not self._built(DAILY):
            self._switch(DAILY, self._built(FACT).subject, daily_sales(self.read(FACT)), (None, None), None)

    # ------------------------------------------------------------ batches

    def apply_batch(self, batch: DataFrame, batch_id: str) -> bool:
        """Add clean transactions to the fact table and bring the daily table up to date.

        Only the folders of the days that the batch touches are read and replaced. A batch whose id was applied
        since the last build changes nothing and gives False.
        """
        rows = with_transaction_date(batch)

        def content() -> DataFrame:
            days = [row[0] for row in rows.select("transaction_date").distinct().collect()]  # at most those of the calendar
            return self.fact_of_days(days).unionByName(rows)

        return self.change(batch_id, content)

    def _beginning(self) -> Entry | None:
        return self._built(FACT)

    def _put_in_place(self, change: Entry) -> None:
        rows, tasks = self.spark.read.schema(FACT_SCHEMA).parquet(change.folder), write_tasks(self.spark, change.folder)
        write_day_partitioned(rows, self._built(FACT).folder, "transaction_date", "business_id", "transaction_id", tasks, dynamic=True)
        if self._built(DAILY):
            write_day_partitioned(daily_sales(rows), self._built(DAILY).folder, "date_of_sales", dynamic=True)
