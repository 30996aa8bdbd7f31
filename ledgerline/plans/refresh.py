"""The daily aggregate as a stored table, one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.plans.daily import daily_sales
from ledgerline.sources.storage import write_day_partitioned


def materialize_daily_sales(fact: DataFrame, path: str) -> None:
    """Store the daily accepted-sales aggregate, replacing any earlier one at ``path``.

    It has one row per day, so its size is bounded by the calendar. The days are spread over a fixed number of
    tasks, which adaptive execution does not merge into one, so that the many small files are written in parallel.
    """
    write_day_partitioned(daily_sales(fact), path, "date_of_sales")
