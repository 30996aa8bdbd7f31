"""Sales analytics over clean transactions: by country, company, user, card, product,
time and place.

Every job is a grouped aggregate (partial aggregation before the shuffle, so a hot
company, user or product costs one partial row per task) or a window over a small,
already aggregated input.  Payments of a card or user are put in order period by period
(see :mod:`ledgerline.operators.sequences`), so a busy one is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import as_money, money_avg, money_sum, round_money, times
from ledgerline.operators.ranks import rank_score
from ledgerline.operators.relational import accepted, company_country, month_start, utc_date
from ledgerline.operators.sequences import longest_runs, with_previous
from ledgerline.plans.stored import stored


def _accepted_sum(amount: str = "amount") -> Column:
    return round_money(F.sum(F.when(accepted(), as_money(amount)).otherwise(F.lit(0).cast("decimal(18,6)"))))


def _accepted_count() -> Column:
    return F.count(F.when(accepted(), F.lit(1)))


def with_country(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Transactions with their company's normalized country (NULL when none matches).

    The lookup has one row per company id, so the left join never multiplies rows.
    """
    return tx.join(company_country(companies), "business_id", "left")


def monthly_sales_by_country(tx: DataFrame, companies: DataFrame) -> DataFrame:
    ok = tx.where((F.col("declined") == 0) & F.col("timestamp").isNotNull())
    return (
        with_country(ok, companies)
        .groupBy("country", month_start().alias("month"))
        .agg(money_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("num_transactions"))
    )


def country_sales_share(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Each country's accepted total and its share of the grand total (unrounded)."""
    per_country = (
        with_country(tx.where(F.col("declined") == 0), companies)
        .groupBy("country")
        .agg(F.sum(as_money("amount")).alias("_sum"), F.count(F.lit(1)).alias("num_transactions"))
    )
    grand = F.sum("_sum").over(Window.partitionBy())
    return per_country.select(
        "country",
        round_money(F.col("_sum")).alias("total_sales"),
        "num_transactions",
        (F.col("_sum").cast("double") / F.nullif(grand, F.lit(0)).cast("double")).alias("share"),
    )


def top_companies_per_country(tx: DataFrame, companies: DataFrame, k: int = 3) -> DataFrame:
    per_company = (
        with_country(tx.where(F.col("declined") == 0), companies)
        .where(F.col("country").isNotNull())
        .groupBy("country", "business_id")
        .agg(F.sum(as_money("amount")).alias("_sum"))
    )
    w = Window.partitionBy("country").orderBy(F.col("_sum").desc(), F.col("business_id").asc())
    return (
        per_company.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "business_id", round_money(F.col("_sum")).alias("total_sales"),
                F.col("rank").cast("int"))
    )


def amount_percentiles_by_country(
    tx: DataFrame, companies: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted amounts per country.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so memory per
    country is bounded and the rank error is at most 1/``accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        with_country(tx.where(F.col("declined") == 0), companies)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("num_transactions"), q.alias("_q"))
        .select("country", "num_transactions", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def company_daily_sales(tx: DataFrame) -> DataFrame:
    return tx.groupBy("business_id", utc_date().alias("sales_date")).agg(
        _accepted_sum().alias("total_sales"),
        _accepted_count().alias("num_transactions"),
        F.count(F.when(F.col("declined") == 1, F.lit(1))).alias("num_declined"),
    )


def decline_rate_by_company(tx: DataFrame) -> DataFrame:
    return tx.groupBy("business_id").agg(
        F.count("declined").alias("num_rows"),
        F.count(F.when(F.col("declined") == 1, F.lit(1))).alias("num_declined"),
    ).withColumn(
        "decline_rate",
        F.col("num_declined").cast("double") / F.nullif(F.col("num_rows"), F.lit(0)).cast("double"),
    )


def user_spend_summary(tx: DataFrame) -> DataFrame:
    ok = accepted()
    return tx.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        _accepted_count().alias("num_transactions"),
        _accepted_sum().alias("total_amount"),
        F.min(F.when(ok, F.col("timestamp"))).alias("first_purchase"),
        F.max(F.when(ok, F.col("timestamp"))).alias("last_purchase"),
        F.count(F.when(F.col("declined") == 1, F.lit(1))).alias("num_declined"),
    )


def user_rfm_scores(tx: DataFrame) -> DataFrame:
    """Every buying user with scores from 1 to 5 for how recently, how often and how much they bought, against all others."""
    buyers = stored(
        user_spend_summary(tx).where("num_transactions > 0 AND last_purchase IS NOT NULL").select("user_id", "last_purchase", "num_transactions", "total_amount"),
        "buyers",
    )
    scores = {"recency_score": "last_purchase", "frequency_score": "num_transactions", "monetary_score": "total_amount"}
    return buyers.select("*", *[rank_score(buyers, value).alias(name) for name, value in scores.items()])


def card_usage_summary(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Per card used in payments: smallest registered holder, payments, payers, accepted total."""
    usage = tx.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.count_distinct("user_id").alias("num_users"),
        _accepted_sum().alias("total_amount"),
    )
    holders = cards.groupBy(F.col("id").alias("card_id")).agg(F.min("user_id").alias("holder_user_id"))
    return usage.join(holders, "card_id", "left").select(
        "card_id", "holder_user_id", "num_transactions", "num_users", "total_amount"
    )


def product_revenue_by_category(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Units and list-price revenue per category.

    Units are counted per product first (partial aggregation shrinks a hot product to
    one row per task), then joined to the catalog and rolled up per category, so the
    join sees one row per product instead of one per listed element.
    """
    per_product = _units_per_product(tx)
    joined = per_product.join(products.select("product_id", "price", "category"), "product_id")
    return joined.groupBy("category").agg(
        F.sum("units").alias("units"),
        round_money(F.sum(times(as_money("price"), F.col("units")))).alias("revenue"),
        F.count_distinct("product_id").alias("num_products"),
    )


def _units_per_product(tx: DataFrame) -> DataFrame:
    return (
        tx.where(F.col("declined") == 0)
        .select(F.explode("product_ids").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def brand_sales_ranking(tx: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _units_per_product(tx)
    per_brand = (
        per_product.join(products.select("product_id", "price", "brand"), "product_id")
        .groupBy("brand")
        .agg(F.sum("units").alias("units"), F.sum(times(as_money("price"), F.col("units"))).alias("_rev"))
    )
    # One row per brand: a small input, so a single ordered window is cheap.
    w = Window.orderBy(F.col("_rev").desc_nulls_last())
    return per_brand.select(
        "brand", "units", round_money(F.col("_rev")).alias("revenue"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def product_margin_ranking(tx: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _units_per_product(tx)
    joined = per_product.join(products.select("product_id", "price", "cost"), "product_id")
    price, units = as_money("price"), F.col("units")
    return joined.select(
        "product_id",
        "units",
        round_money(times(price, units)).alias("revenue"),
        round_money(times(price - as_money("cost"), units)).alias("margin"),
    ).orderBy(F.col("margin").desc_nulls_last(), F.col("product_id"))


def weekly_sales(tx: DataFrame) -> DataFrame:
    d = utc_date()
    return (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("week", F.col("timestamp")).cast("date").alias("week_start"))
        .agg(
            _accepted_sum().alias("total_sales"),
            _accepted_count().alias("num_transactions"),
            F.count_distinct(d).cast("int").alias("active_days"),
        )
    )


def hourly_sales_profile(tx: DataFrame) -> DataFrame:
    ok = accepted()
    return (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(F.hour("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            _accepted_count().alias("num_accepted"),
            _accepted_sum().alias("total_accepted"),
            money_avg(F.when(ok, F.col("amount"))).alias("avg_accepted"),
        )
    )


def basket_size_distribution(tx: DataFrame) -> DataFrame:
    per_size = tx.groupBy(F.size("product_ids").cast("int").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("num_transactions")
    )
    total = F.sum("num_transactions").over(Window.partitionBy())
    return per_size.withColumn("share", F.col("num_transactions") / total)


def geo_grid_sales(tx: DataFrame) -> DataFrame:
    return (
        tx.where(F.col("lat").between(-90, 90) & F.col("longitude").between(-180, 180))
        .groupBy(
            F.floor("lat").cast("int").alias("cell_lat"),
            F.floor("longitude").cast("int").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("num_rows"), _accepted_sum().alias("total_accepted"))
    )


def late_arrivals_report(raw: DataFrame, max_delay_hours: float = 48) -> DataFrame:
    delay = (F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / F.lit(3.6e9)
    return (
        raw.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date().alias("transaction_date"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count(F.when(delay > F.lit(max_delay_hours), F.lit(1))).alias("num_late"),
            F.max(delay).alias("max_delay_hours_seen"),
        )
    )


def monthly_active_users(tx: DataFrame) -> DataFrame:
    """Exact distinct users and cards per month, and users whose first purchase is in it."""
    ok = tx.where(F.col("timestamp").isNotNull() & (F.col("declined") == 0))
    active = ok.groupBy(month_start().alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("card_id").alias("active_cards"),
    )
    first = (
        ok.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("_first"))
        .groupBy(F.trunc("_first", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return active.join(first, "month", "left").select(
        "month", "active_users", "active_cards",
        F.coalesce(F.col("new_users"), F.lit(0)).cast("long").alias("new_users"),
    )


def monthly_cohort_retention(tx: DataFrame) -> DataFrame:
    """Users by month of first accepted purchase and their activity in later months.

    Work is on distinct (user, month) pairs, so a heavy user costs one row per month.
    """
    ok = tx.where(
        (F.col("declined") == 0) & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    user_months = ok.select("user_id", month_start().alias("month")).distinct()
    cohorts = user_months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        user_months.join(cohorts, "user_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_users", "cohort_size"
    )


def days_between_purchases(tx: DataFrame) -> DataFrame:
    ok = tx.where(
        (F.col("declined") == 0) & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    gap = (F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")) / F.lit(86400e6)
    in_turn = with_previous(ok.select("user_id", "timestamp"), "user_id", ["timestamp"], ["timestamp"])
    return in_turn.select("user_id", gap.alias("_gap")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_purchases"),
        F.avg("_gap").alias("avg_gap_days"),
        F.max("_gap").alias("max_gap_days"),
    )


def repeat_customer_rate_by_company(tx: DataFrame) -> DataFrame:
    """Customers per company and the share with two or more distinct transactions.

    Distinct (company, user, transaction) triples are counted per (company, user)
    first; the hot company is spread over many (company, user) keys.
    """
    per_pair = (
        tx.where((F.col("declined") == 0) & F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .groupBy("business_id", "user_id")
        .agg(F.count_distinct("transaction_id").alias("_n"))
    )
    return per_pair.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.count(F.when(F.col("_n") >= 2, F.lit(1))).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("num_customers"))


def monthly_sales_by_user_origin(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted sales per month by the payer's user file: USA, EU, BOTH or UNKNOWN.

    Users are reduced to one origin row per id before the join, so repeated user rows
    cannot multiply transactions.
    """
    origins = users.groupBy("user_id").agg(
        F.when(F.count_distinct("origin") > 1, F.lit("BOTH")).otherwise(F.first("origin")).alias("_origin")
    )
    ok = accepted()
    return (
        tx.where(F.col("timestamp").isNotNull())
        .join(origins, "user_id", "left")
        .groupBy(month_start().alias("month"), F.coalesce("_origin", F.lit("UNKNOWN")).alias("origin"))
        .agg(
            _accepted_count().alias("num_transactions"),
            _accepted_sum().alias("total_sales"),
            F.count_distinct(F.when(ok, F.col("user_id"))).alias("num_users"),
        )
    )


def warehouse_sales(flat: DataFrame, products: DataFrame) -> DataFrame:
    per_product = flat.groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("_units"),
        F.sum(as_money("product_price")).alias("_value"),
    )
    wh = products.select(F.col("product_id").alias("product_sku"), "warehouse_id")
    units = per_product.join(wh, "product_sku", "left").groupBy("warehouse_id").agg(
        F.sum("_units").alias("units_sold"),
        F.count(F.lit(1)).alias("num_products"),
        round_money(F.sum("_value")).alias("listed_value"),
    )
    tx_count = (
        flat.select("transaction_id", "product_sku")
        .join(wh, "product_sku", "left")
        .groupBy("warehouse_id")
        .agg(F.count_distinct("transaction_id").alias("num_transactions"))
    )
    return units.join(tx_count, units["warehouse_id"].eqNullSafe(tx_count["warehouse_id"])).select(
        units["warehouse_id"], "units_sold", "num_transactions", "num_products", "listed_value"
    )


def amount_outliers_by_company(tx: DataFrame, z: float = 3, min_rows: int = 10) -> DataFrame:
    """Accepted payments more than ``z`` population standard deviations above their
    company's mean.  Statistics are aggregated per company (partial aggregation handles
    the hot company) and joined back by company id."""
    ok = tx.where((F.col("declined") == 0) & F.col("business_id").isNotNull())
    stats = ok.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("amount").alias("company_mean"),
        F.stddev_pop("amount").alias("company_std"),
    ).where((F.col("_n") >= min_rows) & (F.col("company_std") > 0))
    return ok.join(stats, "business_id").where(
        F.col("amount") > F.col("company_mean") + F.lit(z) * F.col("company_std")
    ).select("transaction_id", "business_id", "amount", "company_mean", "company_std")


def decline_streaks_per_card(latest: DataFrame) -> DataFrame:
    """Per card: payments, declines and the longest run of consecutive declines."""
    rows = latest.where(
        F.col("card_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("declined").isNotNull()
    ).select("card_id", "transaction_id", "timestamp", "declined")
    summary = rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("num_payments"),
        F.count(F.when(F.col("declined") == 1, F.lit(1))).alias("num_declined"),
        F.max("timestamp").alias("last_payment"),
    )
    runs = longest_runs(rows, "card_id", ["timestamp", "transaction_id"], "declined")
    return summary.join(runs, "card_id").select(
        "card_id", "num_payments", "num_declined", F.col("longest_run").alias("longest_decline_streak"), "last_payment",
    )


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def card_geo_velocity(
    latest: DataFrame, min_distance_km: float = 500, max_speed_kmh: float = 900
) -> DataFrame:
    """Successive payments of one card too far apart for the time between them."""
    rows = latest.where(
        F.col("card_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("longitude").between(-180, 180)
    )
    here = ["transaction_id", "timestamp", "lat", "longitude"]
    paired = with_previous(rows.select("card_id", *here), "card_id", ["timestamp", "transaction_id"], here).where("previous IS NOT NULL")
    dist = great_circle_km(F.col("previous.lat"), F.col("previous.longitude"), F.col("lat"), F.col("longitude"))
    hours = (F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")) / F.lit(3.6e9)
    out = paired.select(
        "card_id", "transaction_id", F.col("previous.transaction_id").alias("prev_transaction_id"),
        dist.alias("distance_km"), hours.alias("hours_between"),
    ).withColumn(
        "speed_kmh",
        F.when(F.col("hours_between") != 0, F.col("distance_km") / F.col("hours_between")),
    )
    return out.where(
        (F.col("distance_km") > min_distance_km)
        & ((F.col("hours_between") == 0) | (F.col("speed_kmh") > max_speed_kmh))
    )
