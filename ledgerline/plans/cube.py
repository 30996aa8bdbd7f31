"""Sales totals at every level of the dashboard's dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import as_money, round_money
from ledgerline.operators.relational import company_country, user_origin

DIMENSIONS = ("year", "country", "origin")


def sales_cube(tx: DataFrame, companies: DataFrame, users: DataFrame, tasks: int | None = None) -> DataFrame:
    """Accepted sales for each subset of year, company country and payer origin.

    ``level`` names the subset, e.g. ``year,origin``, and is empty for the grand total; the other dimensions are NULL,
    as are missing values. ``num_users`` is exact at each level, so it does not add up over rows.

    The raw rows are first reduced to one per user and finest combination. Only these are copied to the eight levels,
    where each user becomes one row before users are counted, so a user with very many payments costs no more than others.
    All levels of a user are made in one of ``tasks`` tasks, by default as many as the session shuffles with.
    """
    tasks = tasks or int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paid = (
        tx.where("declined = 0").groupBy(F.year("timestamp").alias("year"), "business_id", "user_id")
        .agg(F.count("*").alias("n"), F.sum(as_money("amount")).alias("total"))
        .join(company_country(companies), "business_id", "left").join(user_origin(users), "user_id", "left")
        .groupBy("year", "country", F.coalesce("origin", F.lit("UNKNOWN")).alias("origin"), "user_id")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .repartition(tasks, "user_id")
    )
    subsets = [level for size in range(len(DIMENSIONS) + 1) for level in combinations(DIMENSIONS, size)]
    levels = [F.struct(F.lit(",".join(s)).alias("level"), *[F.when(F.lit(name in s), F.col(name)).alias(name) for name in DIMENSIONS]) for s in subsets]
    per_user = paid.select("user_id", "n", "total", F.inline(F.array(*levels))).groupBy("level", *DIMENSIONS, "user_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return per_user.groupBy("level", *DIMENSIONS).agg(
        F.sum("n").alias("num_transactions"), round_money(F.sum("total")).alias("total_sales"), F.count("user_id").alias("num_users")
    )
