"""Erasure of personal data from all stored tables that hold it, with a log of what was erased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.silver import CLEAN_TRANSACTION_COLUMNS
from ledgerline.sources.journal import Entry
from ledgerline.sources.staged import StagedTables
from ledgerline.sources.storage import create_layers, move_files, name_table, table_path, write_day_partitioned, write_tasks

PERSONS = ("silver.users_combined", "silver.credit_cards_clean")
PAYMENTS = ("bronze.transactions_raw_native", "silver.transactions_clean", "gold.fact_transactions")
PERSONAL = ("user_id", "card_id", "lat", "longitude")  # columns of payments that lead to a person
_LOG = "user_id bigint, user_rows bigint, card_rows bigint, transaction_rows bigint"


class StoredPersons(StagedTables):
    """The stored tables under ``root`` that hold personal data.

    The users to erase are stored before the first table is touched. A run that stopped part way is finished with the
    same users by the next call, so all tables agree in the end. Tables keep their place, and Spark deletes their
    old files, so nothing that was erased stays in them. Copies outside ``root`` are to be built anew from these tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        if not self._beginning():
            self.journal.add("created", "erasures")

    def _beginning(self) -> Entry | None:
        return self.journal.last("created")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, *table.split(".")))

    def _put_in_place(self, change: Entry) -> None:
        table = change.subject.split()[-1]
        path = table_path(self.root, *table.split("."))
        if table == "gold.fact_transactions":
            rows = self.spark.read.parquet(change.folder)
            write_day_partitioned(rows, path, "transaction_date", "business_id", "transaction_id", write_tasks(self.spark, change.folder), dynamic=True)
        else:
            # The staged files become the table's files, so its rows are written once.
            if not any(e.subject == change.subject for e in self.journal.since(change, "emptied")):
                self.spark.read.parquet(change.folder).limit(0).write.mode("overwrite").parquet(path)
                self.journal.add("emptied", change.subject)
            move_files(self.spark, change.folder, path)
        self.spark.catalog.refreshByPath(path)

    def erase_inactive(self, as_of: str, days: int) -> DataFrame:
        """Erase the users without a payment in the ``days`` days before ``as_of`` or later, declined ones included.

        Their rows in the user and card tables are deleted, and their payments lose the user, the card and the place;
        sales figures stay. Gives the log of this run: per erased user the number of rows deleted or changed. The logs
        of all runs are the table ``gold.erasure_log``. Erasing again finds nobody.
        """
        open_ = self.journal.last("listed")
        if open_ is None or self._is_done(open_):
            folder = f"{table_path(self.root, 'gold', 'erasure_log')}/run={self.journal.entries[-1].number + 1}"
            self._inactive(as_of, days).write.mode("overwrite").parquet(folder)
            self.journal.add("listed", f"erasure-{self.journal.entries[-1].number + 1}", folder)
            open_ = self.journal.last("listed")
        log = self.spark.read.schema(_LOG).parquet(open_.folder)
        if not log.isEmpty():
            erased = log.select(F.col("user_id").alias("erased"))
            for table in PERSONS:
                rows = self._read(table)
                self.change(f"{open_.subject} {table}", lambda rows=rows: rows.join(erased, rows.user_id == erased.erased, "left_anti"))
            for table in PAYMENTS:
                self.change(f"{open_.subject} {table}", lambda table=table: self._without_persons(table, erased))
        self.journal.add("erased", open_.subject)
        create_layers(self.spark, self.root)
        name_table(self.spark, "gold", "erasure_log", table_path(self.root, "gold", "erasure_log"), f"{_LOG}, run int", "run")
        return log

    def _is_done(self, listed: Entry) -> bool:
        return any(e.subject == listed.subject for e in self.journal.since(listed, "erased"))

    def _inactive(self, as_of: str, days: int) -> DataFrame:
        users, cards, payments = (self._read(t) for t in (*PERSONS, "silver.transactions_clean"))
        since = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp")
        seen = payments.groupBy("user_id").agg(F.count("*").alias("transaction_rows"), F.max("timestamp").alias("last"))
        owned = cards.groupBy("user_id").agg(F.count("*").alias("card_rows"))
        listed = users.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("user_rows"))
        found = listed.join(seen, "user_id", "left").join(owned, "user_id", "left").where(F.col("last").isNull() | (F.col("last") < since))
        return found.select("user_id", "user_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("card_rows", "transaction_rows")])

    def _without_persons(self, table: str, erased: DataFrame) -> DataFrame:
        rows = self._read(table)
        columns = rows.columns
        if table == "gold.fact_transactions":  # only the days on which an erased user paid
            touched = rows.join(erased, rows.user_id == erased.erased, "left_semi").select("transaction_date").distinct().collect()
            day, days = F.col("transaction_date"), [row[0] for row in touched]
            listed = day.isin([d for d in days if d is not None])
            rows = rows.where(listed | day.isNull() if None in days else listed)
            columns = [*CLEAN_TRANSACTION_COLUMNS, "transaction_date"]
        joined = rows.join(erased, rows.user_id == erased.erased, "left")
        return joined.select(*[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in columns])
