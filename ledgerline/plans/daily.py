"""The daily accepted-sales aggregate and the reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import as_money, round_money

DAILY_SCHEMA = "date_of_sales date, total_sales double, num_transactions bigint"


def accepted(declined: str = "declined") -> Column:
    """True for accepted payments; a NULL flag counts as not accepted."""
    return F.coalesce(F.col(declined) == 0, F.lit(False))


def day_of(df: DataFrame) -> Column:
    return F.col("transaction_date") if "transaction_date" in df.columns else F.to_date("timestamp")


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per UTC day: accepted total (exact, rounded to cents) and count.

    Every day with any row appears, so a day of only declined payments gives (0, 0);
    NULL timestamps form one row with a NULL date.  Partial aggregation runs before
    the shuffle, so only one small row per day and task crosses the network.
    """
    ok = accepted()
    return (
        fact.groupBy(day_of(fact).alias("date_of_sales"))
        .agg(
            F.sum(F.when(ok, as_money("amount")).otherwise(F.lit(0).cast("decimal(18,6)"))).alias("_total"),
            F.count(F.when(ok, F.lit(1))).alias("num_transactions"),
        )
        .select("date_of_sales", round_money(F.col("_total")).alias("total_sales"), "num_transactions")
    )


def sales_on_day(daily: DataFrame, day: str | Column | None = None) -> DataFrame:
    """The stored row of one day (default today), or no row."""
    target = F.current_date() if day is None else (day if isinstance(day, Column) else F.lit(day).cast("date"))
    return daily.where(F.col("date_of_sales") == target).select(
        "date_of_sales", "total_sales", "num_transactions"
    )


def daily_sales_trend(daily: DataFrame) -> DataFrame:
    """Day-on-day change on the previous listed day (gaps are not filled).

    The input has one row per day, so the single ordered window is small.
    """
    w = Window.orderBy(F.col("date_of_sales").asc_nulls_first())
    prev = F.lag("total_sales").over(w)
    staged = daily.select("date_of_sales", F.col("total_sales").alias("today_sales"),
                          prev.alias("yesterday_sales"))
    today = F.col("today_sales").cast("decimal(20,2)")
    yesterday = F.nullif(F.col("yesterday_sales").cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))
    return staged.withColumn(
        "diff_percentual", round_money((today - yesterday) * F.lit(100) / yesterday)
    )


def year_to_date_sales(daily: DataFrame) -> DataFrame:
    """Running total of daily totals restarting each calendar year (NULL date alone)."""
    w = (
        Window.partitionBy(F.year("date_of_sales"))
        .orderBy("date_of_sales")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "date_of_sales",
        "total_sales",
        round_money(F.sum(F.col("total_sales").cast("decimal(20,2)")).over(w)).alias("ytd_sales"),
    )


def daily_sales_report(daily: DataFrame) -> DataFrame:
    """Every stored day with its change on the previous day and the year's running total."""
    report = daily.select("date_of_sales", "total_sales", "num_transactions")
    for more in (daily_sales_trend(daily).drop("today_sales"), year_to_date_sales(daily).drop("total_sales")):
        more = more.withColumnRenamed("date_of_sales", "day")
        report = report.join(more, F.col("date_of_sales").eqNullSafe(F.col("day"))).drop("day")
    return report


def rolling_7_day_sales(daily: DataFrame) -> DataFrame:
    """Accepted sales over the seven calendar days ending each listed day."""
    w = Window.orderBy(F.unix_date("date_of_sales")).rangeBetween(-6, 0)
    return daily.where(F.col("date_of_sales").isNotNull()).select(
        "date_of_sales",
        round_money(F.sum(F.col("total_sales").cast("decimal(20,2)")).over(w)).alias("rolling_7d_sales"),
        F.sum("num_transactions").over(w).alias("rolling_7d_transactions"),
    )
