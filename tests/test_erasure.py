"""Erased users are gone from every stored table, also where a run stopped, and sales stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import normalize
from ledgerline import jobs
from ledgerline.plans import erasure
from ledgerline.plans.daily import daily_sales
from ledgerline.plans.erasure import PAYMENTS, PERSONAL, PERSONS, StoredPersons
from ledgerline.session import storage_root
from ledgerline.sources.staged import StagedTables
from ledgerline.sources.storage import list_children, table_path


class Stopped(Exception):
    """A job that is ended from outside."""


def test_erasure_of_all_tables(spark, small_dir, monkeypatch):
    """A run stops after two tables; the next one finishes it, and a third one finds nobody."""
    root, raw = storage_root(spark), jobs._raw(spark, small_dir, "transactions_raw")
    monkeypatch.setattr(jobs, "_root", lambda _: root)
    jobs.erase_inactive_users(spark, small_dir)
    sales = normalize(daily_sales(StoredPersons(spark, root)._read("gold.fact_transactions")).collect())
    change, calls = StagedTables.change, []

    def stopping(self, *args):
        if len(calls) == 2:
            raise Stopped
        calls.append(args[0])
        return change(self, *args)

    monkeypatch.setattr(StagedTables, "change", stopping)
    with pytest.raises(Stopped):
        StoredPersons(spark, root).erase_inactive("2025-01-01", 60)
    monkeypatch.undo()

    store = StoredPersons(spark, root)
    erased = [row.user_id for row in store.erase_inactive("2025-01-01", 60).collect()]
    assert len(erased) > 3
    for table in (*PERSONS, *PAYMENTS):
        assert store._read(table).where(F.col("user_id").isin(erased)).count() == 0
    theirs = raw.where(F.col("user_id").isin(erased))
    for table in PAYMENTS:
        rows = store._read(table)
        assert rows.count() == raw.count()
        own = rows.withColumnRenamed("transaction_id", "id").join(theirs.select("id").distinct(), "id", "left_semi")
        assert own.count() >= theirs.count() > 0
        assert own.where(" OR ".join(f"{c} IS NOT NULL" for c in PERSONAL)).count() <= own.count() - theirs.count()
    assert normalize(daily_sales(store._read("gold.fact_transactions")).collect()) == sales
    assert store.erase_inactive("2025-01-01", 60).count() == 0
    assert {row.user_id for row in spark.table("gold.erasure_log").collect()} >= set(erased)


def test_changed_table_takes_the_staged_files(spark, monkeypatch):
    """Rows are written once. A run stops when one file has moved; the next one moves the others."""
    root = storage_root(spark)
    path = table_path(root, "silver", "users_combined")
    spark.range(100).repartition(4).write.parquet(path)
    store, move, staged = StoredPersons(spark, root), erasure.move_files, []

    def stopping(spark, source, target):
        staged.extend(name for name in list_children(spark, source) if name.startswith("part-"))
        monkeypatch.setattr("ledgerline.sources.storage.list_children", lambda *_: staged[:1])
        move(spark, source, target)
        raise Stopped

    monkeypatch.setattr(erasure, "move_files", stopping)
    with pytest.raises(Stopped):
        store.change("first silver.users_combined", lambda: store._read("silver.users_combined").where("id < 60").repartition(3))
    monkeypatch.undo()
    store = StoredPersons(spark, root)
    assert sorted(row.id for row in store._read("silver.users_combined").collect()) == list(range(60))
    assert len(staged) == 3 and set(staged) <= set(list_children(spark, path))
