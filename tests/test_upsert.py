"""The latest-version table: merged batches, repeated runs, ties, and buckets left alone."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import normalize
from ledgerline.plans.upsert import COLUMNS, LatestTransactions, latest_versions
from test_stored_sales import files


def versions(spark, *rows):
    """Made-up versions of payments: id, amount and the day they arrived."""
    full = [(i, amount, None, None, None, [1], 1, "c", "b", 0, dt.datetime(2024, 1, day, 3)) for i, amount, day in rows]
    return spark.createDataFrame(full, COLUMNS)


def amounts(table):
    return {row.transaction_id: row.amount for row in table.read().collect()}


def test_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    table = LatestTransactions(spark, str(tmp_path))
    table.merge(versions(spark, *[(f"t{i}", float(i), 1) for i in range(200)]), "first")
    before = files(tmp_path, "rows")
    assert table.merge(versions(spark, ("t7", -7.0, 2), ("new", 1.0, 2)), "second")
    after = files(tmp_path, "rows")
    assert len(before.items() - after.items()) <= 2 < len(before)
    assert amounts(table) == {f"t{i}": float(i) for i in range(200)} | {"t7": -7.0, "new": 1.0}
    assert not LatestTransactions(spark, str(tmp_path)).merge(versions(spark, ("t7", 0.0, 3)), "second")
    assert files(tmp_path, "rows") == after


def test_tied_rows_wait_for_a_later_one(spark, tmp_path):
    table = LatestTransactions(spark, str(tmp_path), buckets=2)
    table.merge(versions(spark, ("a", 1.0, 2), ("a", 2.0, 2), ("b", 5.0, 2), ("b", 5.0, 2)), "1")
    with pytest.raises(Exception, match="conflicting rows for transaction id a"):
        table.read().collect()
    table.merge(versions(spark, ("a", 9.0, 1)), "2")
    with pytest.raises(Exception, match="conflicting rows"):
        table.read().collect()
    table.merge(versions(spark, ("a", 3.0, 3), ("b", 4.0, 1)), "3")
    assert amounts(table) == {"a": 3.0, "b": 5.0}


def test_nights_go_on_after_the_last_one(spark, tmp_path):
    rows = versions(spark, ("a", 1.0, 1), ("b", 1.0, 2), ("a", 2.0, 3), ("c", 1.0, 5))
    assert LatestTransactions(spark, str(tmp_path)).merge_nights(rows, "2024-01-02") == "2024-01-02"
    assert amounts(LatestTransactions(spark, str(tmp_path))) == {"a": 1.0, "b": 1.0}
    table = LatestTransactions(spark, str(tmp_path))
    assert table.merge_nights(rows) == "2024-01-05" == table.merge_nights(rows)
    assert normalize(table.read().collect()) == normalize(versions(spark, ("b", 1.0, 2), ("a", 2.0, 3), ("c", 1.0, 5)).collect())


def test_rows_are_shuffled_once(spark):
    plan = latest_versions(versions(spark, ("a", 1.0, 1), ("a", 2.0, 2)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_empty_table(spark, tmp_path):
    table = LatestTransactions(spark, str(tmp_path))
    assert table.merge_nights(versions(spark)) is None and table.read().count() == 0
