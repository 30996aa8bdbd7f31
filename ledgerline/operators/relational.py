"""Reusable relational building blocks shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def accepted(declined: str = "declined") -> Column:
    """True for accepted payments; a NULL flag counts as not accepted."""
    return F.coalesce(F.col(declined) == 0, F.lit(False))


def utc_date(ts: str = "timestamp") -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(F.col(ts))


def month_start(ts: str = "timestamp") -> Column:
    return F.trunc(F.col(ts), "month")


def full_name(name: str = "name", surname: str = "surname") -> Column:
    """Given name, a space and family name; NULL when either part is NULL."""
    return F.concat(F.col(name), F.lit(" "), F.col(surname))


def distinct_elements(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """One row per (row, distinct element): the hash-join form of ``x IN UNNEST(arr)``.

    A membership join written with ``array_contains`` plans a nested-loop join; exploding
    the distinct elements and joining on equality gives the same matches through a hash join.
    """
    return df.select("*", F.explode(F.array_distinct(F.col(array_col))).alias(alias))


def company_country(companies: DataFrame) -> DataFrame:
    """One row per company id: its country trimmed and upper-cased, the smallest of several.

    The result has one row per distinct company id, so joining it never multiplies
    transactions.  Blank-only or NULL countries give NULL.
    """
    return companies.groupBy(F.col("company_id").alias("business_id")).agg(
        F.min(F.nullif(F.upper(F.trim("country")), F.lit(""))).alias("country")
    )


def user_origin(users: DataFrame) -> DataFrame:
    """One row per user id: the user file that lists it, or BOTH.

    Joining it never multiplies transactions, however often a user is listed.
    """
    return users.groupBy("user_id").agg(F.when(F.min("origin") != F.max("origin"), F.lit("BOTH")).otherwise(F.min("origin")).alias("origin"))


def nth_in_group(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """Rows numbered from 1 within each key group by ``order``; keep row ``n``.

    Spark pushes the rank filter below the shuffle (WindowGroupLimit), so each task sends
    at most ``n`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("row_num", F.row_number().over(w)).where(F.col("row_num") == n)
