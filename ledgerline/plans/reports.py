"""Reporting jobs over the silver and gold tables.

Each report is a function of DataFrames and parameters returning a DataFrame, so
Catalyst sees the whole plan: filters reach the Parquet scans, aggregates run
partially before every shuffle, and joins pick their strategy from measured sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY_TYPE, as_money, mean_in_cents, money_avg, money_sum, round_money
from ledgerline.operators.relational import (
    accepted,
    distinct_elements,
    full_name,
    nth_in_group,
    utc_date,
)


def _as_date(value: str | dt.date | Column | None, default: Column) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def _day_range(day: Column, ts: str = "timestamp") -> Column:
    """``to_date(ts) == day`` written as a half-open timestamp range the scan can push down."""
    start = day.cast("timestamp")
    return (F.col(ts) >= start) & (F.col(ts) < F.date_add(day, 1).cast("timestamp"))


def top_revenue_days(tx: DataFrame, year: int = 2021, k: int = 5) -> DataFrame:
    """The ``k`` UTC days of ``year`` with the highest summed amount, declined included.

    The year is a half-open timestamp range, so Parquet row groups outside it are skipped.
    Ties go to the earlier date.
    """
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp")
    return (
        tx.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        .groupBy(utc_date().alias("transaction_date"))
        .agg(money_sum("amount").alias("total"))
        .orderBy(F.col("total").desc(), F.col("transaction_date").asc())
        .limit(k)
    )


DEFAULT_BAND_DATES = ("2015-04-29", "2018-07-20", "2024-03-13")


def company_transactions_in_band(
    tx: DataFrame,
    companies: DataFrame,
    dates: Sequence[str] = DEFAULT_BAND_DATES,
    lo: float = 100,
    hi: float = 200,
) -> DataFrame:
    """Accepted transactions with ``lo <= amount <= hi`` on the given UTC dates, with
    their company's name and country, latest date first; one row per company match."""
    on_dates = None
    for d in dates:
        cond = _day_range(F.lit(str(d)).cast("date"))
        on_dates = cond if on_dates is None else on_dates | cond
    picked = tx.where(
        (F.col("declined") == 0) & F.col("amount").between(lo, hi) & on_dates
    ).select("business_id", utc_date().alias("transaction_date"))
    comp = companies.select("company_id", "company_name", "country")
    return (
        picked.join(comp, picked["business_id"] == comp["company_id"], "inner")
        .select("company_name", "country", "transaction_date")
        .orderBy(F.col("transaction_date").desc())
    )


def marketing_kpis(companies: DataFrame, tx: DataFrame, threshold: float = 260) -> DataFrame:
    """Average transaction amount per (company_name, phone, country) and a tier.

    Semantically every company row is left-joined to its transactions and the joined
    rows are grouped.  The plan aggregates the transactions per company id first, so
    only one partial row per id and task is shuffled and a hot company cannot skew the
    join; sums and counts then add up per group exactly as the row-level join would.
    The tier compares the unrounded mean; a group without transactions is Standard.
    """
    per_company = tx.groupBy("business_id").agg(
        F.sum(as_money("amount")).alias("_sum"), F.count("amount").alias("_n")
    )
    joined = companies.join(
        per_company, companies["company_id"] == per_company["business_id"], "left"
    )
    grouped = joined.groupBy("company_name", "phone", "country").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )
    above = F.col("_sum") > F.lit(Decimal(str(threshold))) * F.col("_n").cast("decimal(20,0)")
    return grouped.select(
        "company_name",
        "phone",
        "country",
        mean_in_cents(F.col("_sum"), F.col("_n")).alias("average_amount"),
        F.when(above, F.lit("Premium")).otherwise(F.lit("Standard")).alias("client_tier"),
    )


MARKETING_KPIS_VIEW_SQL = """
CREATE OR REPLACE VIEW {database}.v_marketing_kpis AS
WITH per_company AS (
  SELECT business_id, SUM(CAST(amount AS DECIMAL(28,10))) AS s, COUNT(amount) AS n
  FROM {companies_db}.transactions_clean GROUP BY business_id
), grouped AS (
  SELECT c.company_name, c.phone, c.country, SUM(p.s) AS s, SUM(p.n) AS n
  FROM {companies_db}.companies_clean c
  LEFT JOIN per_company p ON c.company_id = p.business_id
  GROUP BY c.company_name, c.phone, c.country
)
SELECT company_name, phone, country,
       SIGN(s) * ((CAST(ABS(s) AS DECIMAL(34,10)) + CAST(NULLIF(n, 0) AS DECIMAL(20,0)) * 0.005)
         DIV (CAST(NULLIF(n, 0) AS DECIMAL(20,0)) * 0.01)) / 100D AS average_amount,
       CASE WHEN s > {threshold} * CAST(n AS DECIMAL(20,0)) THEN 'Premium'
            ELSE 'Standard' END AS client_tier
FROM grouped
"""


def marketing_kpis_report(kpis: DataFrame) -> DataFrame:
    """The marketing view ordered by tier then average amount, both descending.

    ``client_tier DESC`` puts Standard before Premium; NULL averages come last.
    """
    return kpis.orderBy(F.col("client_tier").desc(), F.col("average_amount").desc_nulls_last())


def product_sales_ranking(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Per product, the number of transaction rows whose list contains it (0 if none).

    Each row's distinct list elements are exploded and counted (partial aggregation
    before the shuffle), then joined to the catalog by equality, so no nested-loop join
    is planned.  Unknown ids fall away in the left join from the catalog.
    """
    counts = (
        distinct_elements(tx.select("product_ids"), "product_ids", "product_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return products.select("product_id", "name", "price", "colour").join(
        counts, "product_id", "left"
    ).select(
        "product_id", "name", "price", "colour",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_sold"),
    )


def country_day_transactions(
    tx: DataFrame, companies: DataFrame, country: str = "Germany", day: str = "2022-03-12"
) -> DataFrame:
    """Transactions of one UTC day with companies of one country (exact match), largest first."""
    d = F.lit(day).cast("date")
    picked = tx.where(_day_range(d)).select(
        "business_id", "transaction_id", "amount", utc_date().alias("transaction_date")
    )
    comp = companies.where(F.col("country") == F.lit(country)).select("company_id", "country")
    return (
        picked.join(comp, picked["business_id"] == comp["company_id"], "inner")
        .select("country", "transaction_date", "transaction_id", "amount")
        .orderBy(F.col("amount").desc())
    )


def recent_transactions(
    tx: DataFrame, days: int = 30, as_of: str | dt.date | Column | None = None
) -> DataFrame:
    """Rows dated ``as_of - days`` or later (31 dates for 30 days), no upper bound."""
    cut = F.date_sub(_as_date(as_of, F.current_date()), days)
    return tx.where(F.col("timestamp") >= cut.cast("timestamp"))


def recent_transactions_pruned(
    fact: DataFrame, days: int = 30, as_of: str | dt.date | Column | None = None
) -> DataFrame:
    """The same rows from the day-partitioned fact table, filtered on the partition
    column so only the needed date folders are listed and read."""
    cut = F.date_sub(_as_date(as_of, F.current_date()), days)
    return fact.where(F.col("transaction_date") >= cut).drop("transaction_date")


def vip_customers(fact: DataFrame, users: DataFrame, min_total: float = 500) -> DataFrame:
    """Users whose rounded total amount exceeds ``min_total``, highest total first.

    Transactions are aggregated per user before the join, so only qualifying users
    meet the user table.  The count is of distinct transaction ids; sum and mean count
    repeated rows again.
    """
    per_user = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            money_sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            money_avg("amount").alias("ticket_average"),
            F.count_distinct("transaction_id").alias("num_transactions"),
        )
        .where(F.col("total_amount") > F.lit(min_total))
    )
    people = users.select("user_id", full_name().alias("name"), "email")
    return (
        per_user.join(people, "user_id", "inner")
        .select("user_id", "name", "email", "total_amount", "max_amount", "ticket_average",
                "num_transactions")
        .orderBy(F.col("total_amount").desc())
    )


def nth_purchase(tx: DataFrame, users: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n``-th accepted purchase and the mean of the first ``n``.

    Rows are joined to the users before they are numbered (an id in both user files
    doubles its rows).  No user needs more than the first ``n`` payments for that, and each
    task passes on at most ``n`` per user, so a busy user costs no more than others.
    Numbering and the running mean share one ordering: timestamp with NULLs first, then
    transaction id.
    """
    first = Window.partitionBy("user_id").orderBy(F.col("timestamp").asc_nulls_first(), "transaction_id")
    joined = tx.where(F.col("declined") == 0).select(
        "user_id", "transaction_id", "timestamp", "amount", F.row_number().over(first).alias("_nth")
    ).where(F.col("_nth") <= n).drop("_nth").join(users.select("user_id", full_name().alias("name"), "email"), "user_id", "inner")
    # Name and e-mail only separate the two persons of an id found in both user files,
    # so the chosen row is the same on every run.
    order = [F.col("timestamp").asc_nulls_first(), F.col("transaction_id").asc(),
             F.col("name").asc_nulls_first(), F.col("email").asc_nulls_first()]
    w = (
        Window.partitionBy("user_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_avg = joined.withColumn("_avg", F.avg(as_money("amount")).over(w))
    return (
        nth_in_group(with_avg, ["user_id"], order, n)
        .select(
            "user_id", "name", "email",
            F.col("timestamp").alias("date_of_sale"),
            "amount",
            round_money(F.col("_avg")).alias("avg_3_sales"),
            F.col("row_num").cast("int").alias("row_num"),
        )
        .orderBy(F.col("avg_3_sales").desc())
    )


def top_products(flat: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most flattened rows (every listed occurrence counts)."""
    return (
        flat.groupBy("product_name", "product_sku", "product_price")
        .agg(F.count(F.lit(1)).alias("total_sold"))
        .orderBy(F.col("total_sold").desc(), F.col("product_sku").asc())
        .limit(k)
        .select("product_name", "product_price", "product_sku", "total_sold")
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look; the scan stops once ``n`` rows are found."""
    return df.limit(n)


def tax_included_prices(products: DataFrame, rate: float = 0.21) -> DataFrame:
    from ledgerline.functions.tax import calculate_tax

    return products.select("product_id", "price", calculate_tax("price", rate).alias("tax_included_price"))


__all__ = [
    "MONEY_TYPE",
    "company_transactions_in_band",
    "country_day_transactions",
    "marketing_kpis",
    "marketing_kpis_report",
    "MARKETING_KPIS_VIEW_SQL",
    "nth_purchase",
    "preview",
    "product_sales_ranking",
    "recent_transactions",
    "recent_transactions_pruned",
    "tax_included_prices",
    "top_products",
    "top_revenue_days",
    "vip_customers",
]
