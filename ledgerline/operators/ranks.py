"""Ranks of all rows of a table against each other, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.stored import stored


def rank_score(rows: DataFrame, value: str, groups: int = 5) -> Column:
    """A score from 1 to ``groups`` by how many rows have a smaller ``value``: ``1 + floor(groups * smaller / all)``.

    The distinct values are dealt to tasks by ranges. Each task adds up its own counts, and the totals of the ranges in
    front are added to them. That gives the smallest value of each score, and the scores of the rows need no join.
    ``rows`` is read twice; its values must not be NULL.
    """
    counted = rows.groupBy(value).agg(F.count("*").alias("n")).repartitionByRange(value)
    # Stored, so that each value keeps its range.
    ranges = stored(counted.withColumn("range", F.spark_partition_id()), "ranges")
    totals = {row[0]: row[1] for row in ranges.groupBy("range").agg(F.sum("n")).collect()}  # one per task
    every, ahead, starts = sum(totals.values()), 0, []
    for number in sorted(totals):
        starts.append((number, ahead))
        ahead += totals[number]
    if not every:
        return F.lit(1)
    within = F.sum("n").over(Window.partitionBy("range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    smaller = F.coalesce(within, F.lit(0)) + F.col("ahead")
    score = F.call_function("div", groups * smaller, F.lit(every)).cast("int") + 1
    ranked = ranges.join(rows.sparkSession.createDataFrame(starts, "range int, ahead long"), "range").select(value, score.alias("score"))
    least = ranked.groupBy("score").agg(F.min(value)).collect()  # at most ``groups`` rows
    return F.greatest(F.lit(1), *[F.when(F.col(value) >= F.lit(cut), F.lit(number)) for number, cut in least])
