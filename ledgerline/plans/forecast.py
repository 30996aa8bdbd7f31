"""Weekly sales of each country, forecast from its own past."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money_sum
from ledgerline.plans.analytics import with_country
from ledgerline.plans.stored import stored

WAVES = 2  # yearly ones: a high and a low season, and one more of each
CAUTION = 5.0  # holds trend and seasons near zero where the past says little
WEEKS_A_YEAR = 365.25 / 7


def _patterns(weeks: np.ndarray) -> np.ndarray:
    """Level, trend and yearly waves at weeks counted from the first forecast one."""
    years = weeks / WEEKS_A_YEAR
    waves = [wave(2 * np.pi * k * years) for k in range(1, WAVES + 1) for wave in (np.sin, np.cos)]
    return np.stack([np.ones(len(weeks)), years, *waves], axis=1)


def forecast_weekly_sales(tx: DataFrame, companies: DataFrame, first_week: date = date(2024, 9, 30), weeks: int = 13) -> DataFrame:
    """Per country and week from ``first_week`` (a Monday) on: the forecast and what was sold, 0 where nothing was.

    Each country with an accepted payment before ``first_week`` gets a level, a trend and yearly seasons, fitted to its
    weekly totals up to then; weeks without sales count as 0. Later payments are not seen. A task holds the weekly totals
    of one country, so its size is bounded by the calendar.
    """
    paid = with_country(tx.where("declined = 0 AND timestamp IS NOT NULL"), companies).where("country IS NOT NULL")
    week = F.date_trunc("week", "timestamp").cast("date")
    sales = stored(paid.groupBy("country", week.alias("week_start")).agg(money_sum("amount").alias("sold")), "weekly-sales")

    def predict(past: pa.Table) -> pa.Table:
        at = np.array([(day - first_week).days // 7 for day in past.column("week_start").to_pylist()])
        history = np.zeros(-at.min())
        history[at - at.min()] = past.column("sold").to_numpy()
        known, ahead = _patterns(np.arange(at.min(), 0)), _patterns(np.arange(weeks))
        penalty = np.diag([0.0] + [CAUTION] * (known.shape[1] - 1))
        found = ahead @ np.linalg.solve(known.T @ known + penalty, known.T @ history)
        days = [first_week + timedelta(days=7 * i) for i in range(weeks)]
        return pa.table({"country": [past.column("country")[0].as_py()] * weeks, "week_start": days, "forecast": np.maximum(found, 0)})

    forecasts = sales.where(F.col("week_start") < F.lit(first_week)).groupBy("country").applyInArrow(predict, "country string, week_start date, forecast double")
    return forecasts.join(sales, ["country", "week_start"], "left").select("country", "week_start", "forecast", F.coalesce("sold", F.lit(0.0)).alias("actual"))
