"""Every report with a plain-SQL statement gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, normalize
from conftest import RAW_TABLES
from ledgerline import jobs
from ledgerline.sql import all_queries

# Jobs that store many day-partitioned tables; they are compared on the larger tables
# in the slow pass only.
HEAVY = {"build_warehouse", "materialize_daily_sales", "refresh_daily_sales", "append_fact_transactions",
         "build_fact_transactions", "nightly_sales_update"}
SQL = {name: sql for name, sql in all_queries().items() if hasattr(jobs, name)}


def _check(spark, name: str, data_dir: str) -> None:
    got = normalize([tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect()], 4)
    want = normalize(duckdb_rows(SQL[name], data_dir, RAW_TABLES), 4)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_small(spark, small_dir, name):
    _check(spark, name, small_dir)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in HEAVY))
def test_matches_sql_medium(spark, medium_dir, name):
    _check(spark, name, medium_dir)


# Jobs built on the latest version of each transaction, which must refuse an id whose
# newest rows disagree rather than pick one of them.
LATEST_VERSION_JOBS = {"upsert_transactions_latest", "card_geo_velocity", "decline_streaks_per_card"}


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in HEAVY | LATEST_VERSION_JOBS))
def test_matches_sql_odd_rows(spark, odd_dir, name):
    """Tables with nulls, repeated rows and repeated keys give the same rows as well."""
    _check(spark, name, odd_dir)
