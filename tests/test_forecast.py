"""Forecasts beat last year's sales and do not look ahead."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.forecast import forecast_weekly_sales

START = dt.date(2024, 9, 30)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_error_against_last_year(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = jobs.forecast_weekly_sales(spark, folder).toArrow()
    # The same 13 weeks a year before, forecast in the same way, give the sales to compare with.
    before = forecast_weekly_sales(jobs._tx(spark, folder), jobs._raw(spark, folder, "companies_raw"), START - dt.timedelta(weeks=52)).toArrow()
    ours, last_year, rows = duckdb.sql("""
        SELECT sum((f.forecast - f.actual) ** 2), sum((coalesce(b.actual, 0) - f.actual) ** 2), count(*)
        FROM found f LEFT JOIN before b ON b.country = f.country AND b.week_start = f.week_start - INTERVAL 364 DAY""").fetchall()[0]
    assert rows == found.num_rows == 13 * len(set(found.column("country").to_pylist()))
    assert ours <= 0.8 * last_year


def test_later_payments_change_no_forecast(spark, small_dir):
    tx, companies = jobs._tx(spark, small_dir), jobs._raw(spark, small_dir, "companies_raw")
    later = F.col("timestamp") >= F.lit(START)
    changed = tx.withColumn("amount", F.when(later, F.lit(1e6)).otherwise(F.col("amount")))
    one, two = (forecast_weekly_sales(rows, companies).orderBy("country", "week_start").collect() for rows in (tx, changed))
    assert [r.forecast for r in one] == [r.forecast for r in two] and [r.actual for r in one] != [r.actual for r in two]
