"""The stored fact and daily tables: batches, repeated and interrupted runs, and names."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import normalize
from ledgerline import jobs
from ledgerline.operators.gold import with_transaction_date
from ledgerline.operators.silver import CLEAN_TRANSACTION_COLUMNS
from ledgerline.plans import stored_sales
from ledgerline.plans.daily import daily_sales
from ledgerline.plans.stored_sales import DAILY, FACT, SalesStore
from ledgerline.sources.storage import write_tasks

COLUMNS = (
    "transaction_id string, amount double, timestamp timestamp, lat double, longitude double, product_ids array<bigint>, "
    "user_id bigint, card_id string, business_id string, declined bigint"
)


def payments(spark, start, n, days):
    """Made-up payments, dealt over ``days``; None is a payment without a time."""
    rows = []
    for i in range(start, start + n):
        day = days[i % len(days)]
        time = day and dt.datetime(2024, 1, day, i % 24, 30)
        rows.append((f"t{i}", i + 0.25, time, None, 1.5, [i, 7], i % 5, f"c{i % 3}", f"b-{i % 4}", i % 6 == 0))
    return spark.createDataFrame([(*r[:-1], int(r[-1])) for r in rows], COLUMNS)


def contents(store):
    return normalize(store.named(FACT).collect()), normalize(store.named(DAILY).collect())


def expected(rows):
    return normalize(with_transaction_date(rows).collect()), normalize(daily_sales(rows).collect())


def files(root, below="gold"):
    """Every data file with the time it was written."""
    found = {}
    for folder, _, names in os.walk(f"{root}/{below}"):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


@pytest.fixture
def first(spark):
    return payments(spark, 0, 60, [1, 2, 3, 4, None])


@pytest.fixture
def late(spark):
    return payments(spark, 100, 20, [2, 9, None])


@pytest.fixture
def store(spark, tmp_path, first):
    store = SalesStore(spark, str(tmp_path))
    store.build_fact(first, "first")
    store.build_daily()
    return store


def test_batch_rewrites_its_days_only(store, first, late, tmp_path):
    before = files(tmp_path)
    assert store.apply_batch(late, "late")
    assert contents(store) == expected(first.union(late))
    after = files(tmp_path)
    days = [f"={d}" for d in ("2024-01-01", "2024-01-03", "2024-01-04")]
    kept = {path: time for path, time in before.items() if any(day in path for day in days)}
    assert len(kept) >= 6 and kept.items() <= after.items()


def test_repeated_batch_writes_nothing(spark, store, late, tmp_path):
    store.apply_batch(late, "late")
    before = files(tmp_path, "")
    assert not store.apply_batch(late, "late")
    assert not SalesStore(spark, str(tmp_path)).apply_batch(late, "late")
    assert files(tmp_path, "") == before


def test_late_batch_opens_only_its_days(store):
    rows = store.fact_of_days([dt.date(2024, 1, 2), None])
    assert {row.transaction_date for row in rows.collect()} == {dt.date(2024, 1, 2), None}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "transaction_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


class Stopped(Exception):
    """A job that is ended from outside."""


@pytest.mark.parametrize("point", range(5))
def test_stopped_batch_can_be_repeated(spark, store, first, late, tmp_path, monkeypatch, point):
    """The job stops before or after one of its writes; the next one finishes it, whichever batch it brings."""
    write, add, calls = stored_sales.write_day_partitioned, store.journal.add, []

    def stopping(step):
        def run(*args, **kwargs):
            if len(calls) == point:
                raise Stopped
            calls.append(step)
            return step(*args, **kwargs)

        return run

    monkeypatch.setattr(stored_sales, "write_day_partitioned", stopping(write))
    monkeypatch.setattr(store.journal, "add", stopping(add))
    if point < 4:  # staged, fact table, daily table, applied
        with pytest.raises(Stopped):
            store.apply_batch(late, "late")
    else:
        store.apply_batch(late, "late")
    monkeypatch.undo()
    if point == 2:  # a day that was removed for its new version, which never came
        rows = [path for path in files(tmp_path) if FACT in path and "2024-01-02" in path]
        assert rows
        for path in rows:
            os.remove(path)
    again = SalesStore(spark, str(tmp_path))
    more = payments(spark, 200, 10, [2, 4])
    again.apply_batch(more, "more")
    again.apply_batch(late, "late")
    assert contents(again) == expected(first.union(late).union(more))


def test_build_switches_in_one_step(spark, store, first, late, tmp_path, monkeypatch):
    """A failed build leaves the old tables; later builds use two places in turn."""
    monkeypatch.setattr(store.journal, "add", lambda *entry: (_ for _ in ()).throw(Stopped()))
    with pytest.raises(Stopped):
        store.build_fact(late, "second")
    monkeypatch.undo()
    store = SalesStore(spark, str(tmp_path))
    assert store.holds("first") and contents(store) == expected(first)
    for rows, name in ((late, "second"), (first, "third"), (late, "fourth")):
        store.build_fact(rows, name)
        store.build_daily()
        assert contents(store) == expected(rows)
    assert len(os.listdir(tmp_path / "gold")) == 4


def test_empty_batch_and_empty_table(spark, tmp_path, late):
    store = SalesStore(spark, str(tmp_path))
    store.build_fact(late.limit(0), "empty")
    store.build_daily()
    assert contents(store) == ({}, {})
    assert store.apply_batch(late.limit(0), "none")
    store.apply_batch(late, "late")
    assert contents(store) == expected(late)


def test_reports_read_the_stored_table(spark, small_dir, tmp_path):
    root = str(tmp_path)
    whole = normalize(jobs.materialize_daily_sales(spark, small_dir, root).collect())
    before = files(tmp_path, "")
    trend = jobs.daily_sales_trend(spark, small_dir, root)
    assert all("/gold/mv_daily_sales" in path for path in trend.inputFiles())
    day = max(row[0] for row in whole if row[0])
    assert normalize(jobs.sales_on_day(spark, small_dir, str(day), root).collect()) == {row: 1 for row in whole if row[0] == day}
    assert jobs.sales_on_day(spark, small_dir, "1999-01-01", root).count() == 0
    assert files(tmp_path, "") == before


def test_nightly_update_with_other_cutoffs(spark, small_dir, tmp_path):
    whole = normalize(jobs.materialize_daily_sales(spark, small_dir, str(tmp_path / "whole")).collect())
    for cutoff in ("2014-01-01 00:00:00", "2024-12-30 12:00:00", "2030-01-01 00:00:00"):
        report = jobs.nightly_sales_update(spark, small_dir, cutoff, str(tmp_path / "nightly"))
        assert normalize(report.select("date_of_sales", "total_sales", "num_transactions").collect()) == whole
    assert len(CLEAN_TRANSACTION_COLUMNS) + 1 == len(spark.table("gold.fact_transactions").columns)


def test_large_tables_are_sorted_in_small_parts(spark):
    """A task sorts few enough rows to hold them in memory, whatever the size of the table."""
    gigabyte = 1 << 30
    assert write_tasks(spark, gigabyte) >= 32 and write_tasks(spark, 6 * gigabyte) >= 6 * 32


def test_stored_tables_are_compressed(store, late, tmp_path):
    store.apply_batch(late, "late")
    assert {pq.ParquetFile(path).metadata.row_group(0).column(0).compression for path in files(tmp_path)} == {"ZSTD"}
