"""Ordered payments of a user or card, worked on in periods, so that no task holds all rows of a busy one.

Each period is ordered by itself. What passes from one period to the next is then carried over a small summary, which
has at most one row per period and user or card, however many payments there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 30


def _with_period(rows: DataFrame) -> DataFrame:
    return rows.withColumn("period", F.floor(F.unix_seconds("timestamp") / F.lit(PERIOD_DAYS * 86_400)))


def with_previous(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with ``previous``: the ``values`` of the row before it with the same ``key``, NULL for the first one.

    ``order`` starts with ``timestamp``, which must not be NULL.
    """
    rows, value = _with_period(rows), F.struct(*values)
    inside = rows.withColumn("previous", F.lag(value).over(Window.partitionBy(key, "period").orderBy(*order)))
    ends = rows.groupBy(key, "period").agg(F.max_by(value, F.struct(*order)).alias("end"))
    carried = ends.select(key, "period", F.lag("end").over(Window.partitionBy(key).orderBy("period")).alias("carried"))
    return inside.join(carried, [key, "period"]).withColumn("previous", F.coalesce("previous", "carried")).drop("carried", "period")


def longest_runs(rows: DataFrame, key: str, order: list[str], flag: str) -> DataFrame:
    """Per ``key``, the largest number of successive rows whose ``flag`` is 1; ``order`` starts with ``timestamp``."""
    own = [key, "period"]
    placed = _with_period(rows).withColumn("place", F.row_number().over(Window.partitionBy(*own).orderBy(*order)))
    # Along a run, a row's place among all rows and among the flagged ones grow alike.
    nth = F.row_number().over(Window.partitionBy(*own).orderBy("place"))
    runs = placed.where(F.col(flag) == 1).withColumn("run", F.col("place") - nth).groupBy(*own, "run").agg(
        F.count("*").alias("length"), F.min("place").alias("start"), F.max("place").alias("end")
    )
    periods = (
        runs.join(placed.groupBy(*own).agg(F.count("*").alias("n")), own, "right").groupBy(*own, "n").agg(
            F.coalesce(F.max("length"), F.lit(0)).alias("best"),
            F.coalesce(F.max(F.when(F.col("start") == 1, F.col("length"))), F.lit(0)).alias("head"),
            F.coalesce(F.max(F.when(F.col("end") == F.col("n"), F.col("length"))), F.lit(0)).alias("tail"),
        )
    )
    in_order = F.sort_array(F.collect_list(F.struct("period", "n", "best", "head", "tail")))  # one per period
    start = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("open"))

    def go_on(so_far, period):
        return F.struct(
            F.greatest(so_far["best"], period["best"], so_far["open"] + period["head"]).alias("best"),
            F.when(period["head"] == period["n"], so_far["open"] + period["n"]).otherwise(period["tail"]).alias("open"),
        )

    return periods.groupBy(key).agg(in_order.alias("periods")).select(key, F.aggregate("periods", start, go_on)["best"].alias("longest_run"))
