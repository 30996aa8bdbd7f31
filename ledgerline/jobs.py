"""Runnable jobs: one function per report or pipeline step, taking ``(spark, source_dir)``.

``source_dir`` holds the six raw exports as Parquet (``<name>.parquet``).  Each job reads
what it needs, runs the library functions and returns a DataFrame.  Jobs that store
tables write them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
where every executor can read them. The stored sales tables keep their place between runs,
in a folder per export or in ``root``; other tables get a fresh folder in each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.tax import register_calculate_tax
from ledgerline.ml import company_segments as _company_segments
from ledgerline.ml import decline_risk_model as _decline_risk_model
from ledgerline.operators import gold, quality, silver
from ledgerline.plans import analytics, cube, daily, erasure, forecast, graph, pipeline, reports, sampling, upsert
from ledgerline.plans.stored_sales import DAILY, FACT, SalesStore
from ledgerline.session import configure_session, storage_root, warehouse_root
from ledgerline.sources.raw import RAW_TABLES, read_raw, read_text
from ledgerline.sources.storage import create_layers, export_csv, folder_state, replace_table, table_path, write_tasks


# ---------------------------------------------------------------- inputs

def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return read_raw(spark, source_dir, name)


def _tx(spark: SparkSession, source_dir: str, keep_ingested_at: bool = False) -> DataFrame:
    return silver.clean_transactions(_raw(spark, source_dir, "transactions_raw"), keep_ingested_at)


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.combine_users(
        _raw(spark, source_dir, "american_users_raw"), _raw(spark, source_dir, "european_users_raw")
    )


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_products(_raw(spark, source_dir, "products_raw"))


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert.latest_versions(_tx(spark, source_dir, keep_ingested_at=True))


def _root(spark: SparkSession) -> str:
    return storage_root(spark)


def _late_cutoff(raw: DataFrame, quantile: float = 0.9) -> str:
    """A split point for the late-batch jobs: the approximate ``quantile`` of ingested_at."""
    micros = raw.select(F.percentile_approx(F.unix_micros("ingested_at"), quantile, 1000).alias("m"))
    return micros.select(F.timestamp_micros("m").cast("string").alias("t")).first()["t"]


# ---------------------------------------------------------------- bronze and silver

def load_transactions_native(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the transaction export into the native bronze table, replacing any earlier copy."""
    root = _root(spark)
    create_layers(spark, root)
    return replace_table(_raw(spark, source_dir, "transactions_raw"), spark, root, "bronze",
                         "transactions_raw_native")


def load_companies_declared(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company export read by name with its six declared text columns, as bronze.companies_raw."""
    root = _root(spark)
    create_layers(spark, root)
    return replace_table(_raw(spark, source_dir, "companies_raw"), spark, root, "bronze", "companies_raw")


def transaction_id_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id column of the native copy; the scan reads that one column only."""
    native = load_transactions_native(spark, source_dir)
    return native.select("id")


def preview_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.preview(_raw(spark, source_dir, "transactions_raw"), 10)


def _silver(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = _root(spark)
    create_layers(spark, root)
    return replace_table(df, spark, root, "silver", name)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, _products(spark, source_dir), "products_clean")


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, _tx(spark, source_dir), "transactions_clean")


def combine_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, _users(spark, source_dir), "users_combined")


def clean_credit_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, silver.clean_credit_cards(_raw(spark, source_dir, "credit_cards_raw")),
                   "credit_cards_clean")


def clean_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, silver.clean_companies(_raw(spark, source_dir, "companies_raw")),
                   "companies_clean")


def redate_transactions(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Store silver transactions_recent so the random day shift is drawn once."""
    return _silver(spark, silver.redate_transactions(_tx(spark, source_dir), as_of), "transactions_recent")


# ---------------------------------------------------------------- gold layout

def _sales_store(spark: SparkSession, source_dir: str, root: str | None = None) -> SalesStore:
    """The stored fact table of this export; it is built where it is missing or the export has changed."""
    configure_session(spark)
    source, size = folder_state(spark, f"{source_dir.rstrip('/')}/transactions_raw.parquet")
    store = SalesStore(spark, root or warehouse_root(spark, source_dir))
    if not store.holds(source):
        store.build_fact(_tx(spark, source_dir), source, size)
    return store


def _stored_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The stored daily aggregate of this export, brought up to date where needed."""
    store = _sales_store(spark, source_dir, root)
    store.build_daily()
    return store.read(DAILY)


def build_fact_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build gold.fact_transactions anew from the export, replacing the table of that name."""
    configure_session(spark)
    source, size = folder_state(spark, f"{source_dir.rstrip('/')}/transactions_raw.parquet")
    store = SalesStore(spark, root or warehouse_root(spark, source_dir))
    store.build_fact(_tx(spark, source_dir), source, size)
    return store.named(FACT)


def _flat_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    root = _root(spark)
    create_layers(spark, root)
    return replace_table(df, spark, root, "gold", "dim_transactions_flat")


def flatten_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = gold.with_transaction_date(_tx(spark, source_dir))
    return _flat_table(spark, gold.flatten_transactions(fact, _products(spark, source_dir)))


def flatten_with_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _root(spark)
    create_layers(spark, root)
    name = register_calculate_tax(spark, "gold")
    fact = gold.with_transaction_date(_tx(spark, source_dir))
    flat = gold.flatten_with_tax(fact, _products(spark, source_dir), tax_function=name)
    return replace_table(flat, spark, root, "gold", "dim_transactions_flat")


def tax_included_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog price through the stored ``gold.calculate_tax`` function."""
    root = _root(spark)
    create_layers(spark, root)
    name = register_calculate_tax(spark, "gold")
    return _products(spark, source_dir).select(
        "product_id", "price", F.call_function(name, F.col("price")).alias("tax_included_price")
    )


def _with_late_batch(spark: SparkSession, source_dir: str, cutoff: str | None, root: str | None) -> SalesStore:
    """The sales tables built from the rows ingested before ``cutoff``, with the others applied as one batch.

    What is stored already is not done again, so a run that stopped can be repeated. ``cutoff`` defaults to a
    time after which about a tenth of the rows arrived.
    """
    raw = _raw(spark, source_dir, "transactions_raw")
    cutoff = cutoff or _late_cutoff(raw)
    cut = F.lit(cutoff).cast("timestamp")
    source, size = folder_state(spark, f"{source_dir.rstrip('/')}/transactions_raw.parquet")
    store = SalesStore(spark, root or warehouse_root(spark, f"{source_dir} in batches"))
    if not store.holds(f"{source} before {cutoff}"):
        store.build_fact(silver.clean_transactions(raw.where(F.col("ingested_at") < cut)), f"{source} before {cutoff}", size)
    store.build_daily()
    store.apply_batch(silver.clean_transactions(raw.where(F.col("ingested_at") >= cut)), f"from {cutoff}")
    return store


def append_fact_transactions(spark: SparkSession, source_dir: str, cutoff: str | None = None, root: str | None = None) -> DataFrame:
    """gold.fact_transactions after a late batch, which rewrites only the days it touches."""
    return _with_late_batch(spark, source_dir, cutoff, root).named(FACT)


def refresh_daily_sales(spark: SparkSession, source_dir: str, cutoff: str | None = None, root: str | None = None) -> DataFrame:
    """gold.mv_daily_sales after a late batch, which recomputes only the days it touches."""
    return _with_late_batch(spark, source_dir, cutoff, root).named(DAILY)


def nightly_sales_update(spark: SparkSession, source_dir: str, cutoff: str | None = None, root: str | None = None) -> DataFrame:
    """Take in the rows that arrived since ``cutoff``, then report all days from the stored daily table."""
    store = _with_late_batch(spark, source_dir, cutoff, root)
    store.named(FACT)
    return daily.daily_sales_report(store.named(DAILY))


def materialize_daily_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store gold.mv_daily_sales from the stored fact table, which is built first where it is missing."""
    store = _sales_store(spark, source_dir, root)
    store.build_daily()
    return store.named(DAILY)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = {name: _raw(spark, source_dir, name) for name in RAW_TABLES}
    return pipeline.build_warehouse(spark, sources, _root(spark))


def product_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _root(spark)
    create_layers(spark, root)
    ranking = reports.product_sales_ranking(_products(spark, source_dir), _tx(spark, source_dir))
    stored = replace_table(ranking, spark, root, "gold", "product_sales_ranking")
    return stored.orderBy(F.col("total_sold").desc(), F.col("product_id"))


def export_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product ranking as a CSV folder with a header and read it back."""
    ranking = reports.product_sales_ranking(_products(spark, source_dir), _tx(spark, source_dir))
    path = f"{_root(spark)}/exports/product_sales_ranking"
    export_csv(ranking, path, [F.col("total_sold").desc(), F.col("product_id").asc()])
    written = read_text(spark, path, ranking.columns)
    return written.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ranking.schema.fields])


# ---------------------------------------------------------------- views and reports

def _marketing_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver companies_clean and transactions_clean and define gold.v_marketing_kpis."""
    root = _root(spark)
    create_layers(spark, root)
    replace_table(silver.clean_companies(_raw(spark, source_dir, "companies_raw")), spark, root,
                  "silver", "companies_clean")
    replace_table(_tx(spark, source_dir), spark, root, "silver", "transactions_clean")
    spark.sql(reports.MARKETING_KPIS_VIEW_SQL.format(database="gold", companies_db="silver",
                                                     threshold=260.0))
    return spark.table("gold.v_marketing_kpis")


def marketing_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marketing_view(spark, source_dir)


def marketing_kpis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.marketing_kpis_report(_marketing_view(spark, source_dir))


def top_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_revenue_days(_tx(spark, source_dir))


def company_transactions_in_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.company_transactions_in_band(_tx(spark, source_dir), _raw(spark, source_dir, "companies_raw"))


def country_day_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_day_transactions(
        _tx(spark, source_dir), silver.clean_companies(_raw(spark, source_dir, "companies_raw"))
    )


def _recent_table(spark: SparkSession, source_dir: str, as_of: str | None) -> tuple[DataFrame, str]:
    root = _root(spark)
    create_layers(spark, root)
    recent = replace_table(silver.redate_transactions(_tx(spark, source_dir), as_of), spark, root,
                           "silver", "transactions_recent")
    return recent, root


def recent_transactions(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """The last 30 days of the re-dated transactions, from the plain silver table."""
    recent, _ = _recent_table(spark, source_dir, as_of)
    day = None if as_of is None else as_of[:10]
    return reports.recent_transactions(recent, 30, day).select(*silver.CLEAN_TRANSACTION_COLUMNS)


def recent_transactions_pruned(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """The same rows from the day-partitioned fact table; only the last 31 date folders are read."""
    recent, root = _recent_table(spark, source_dir, as_of)
    path = table_path(root, "gold", "fact_transactions")
    gold.build_fact_transactions(recent, path, write_tasks(spark, table_path(root, "silver", "transactions_recent")))
    day = None if as_of is None else as_of[:10]
    return reports.recent_transactions_pruned(gold.read_fact(spark, path), 30, day).select(
        *silver.CLEAN_TRANSACTION_COLUMNS
    )


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_sales(_tx(spark, source_dir))


def sales_on_day(spark: SparkSession, source_dir: str, day: str | None = None, root: str | None = None) -> DataFrame:
    """The stored total of one day, by default today; no row where the table lacks the day."""
    return daily.sales_on_day(_stored_daily(spark, source_dir, root), day)


def daily_sales_trend(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return daily.daily_sales_trend(_stored_daily(spark, source_dir, root))


def year_to_date_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return daily.year_to_date_sales(_stored_daily(spark, source_dir, root))


def rolling_7_day_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return daily.rolling_7_day_sales(_stored_daily(spark, source_dir, root))


def vip_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vip_customers(_tx(spark, source_dir), _users(spark, source_dir))


def nth_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.nth_purchase(_tx(spark, source_dir), _users(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = gold.with_transaction_date(_tx(spark, source_dir))
    return reports.top_products(gold.flatten_transactions(fact, _products(spark, source_dir)))


# ---------------------------------------------------------------- quality

def card_owner_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.card_owner_mismatch(_raw(spark, source_dir, "transactions_raw"),
                                       _raw(spark, source_dir, "credit_cards_raw"))


def expired_card_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.expired_card_transactions(_raw(spark, source_dir, "transactions_raw"),
                                             _raw(spark, source_dir, "credit_cards_raw"))


def users_without_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.users_without_purchases(_users(spark, source_dir), _raw(spark, source_dir, "transactions_raw"))


def companies_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.companies_without_transactions(_raw(spark, source_dir, "companies_raw"),
                                                  _raw(spark, source_dir, "transactions_raw"))


def mask_credit_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.mask_credit_cards(_raw(spark, source_dir, "credit_cards_raw"))


def users_sharing_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.users_sharing_email(_raw(spark, source_dir, "american_users_raw"),
                                       _raw(spark, source_dir, "european_users_raw"))


def merged_company_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.merged_company_groups(_raw(spark, source_dir, "companies_raw"))


def quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of failing raw rows and their reasons, and read it back."""
    failed = quality.quarantine_transactions(
        _raw(spark, source_dir, "transactions_raw"),
        _raw(spark, source_dir, "companies_raw"),
        _users(spark, source_dir),
        _raw(spark, source_dir, "products_raw"),
    )
    root = _root(spark)
    create_layers(spark, root)
    return replace_table(failed, spark, root, "bronze", "transactions_quarantine")


def dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dedupe_transactions(_raw(spark, source_dir, "transactions_raw"))


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_transaction_ids(_raw(spark, source_dir, "transactions_raw"))


def unknown_product_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_product_references(_tx(spark, source_dir), _raw(spark, source_dir, "products_raw"))


def transactions_unknown_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.transactions_unknown_company(_raw(spark, source_dir, "transactions_raw"),
                                                _raw(spark, source_dir, "companies_raw"))


def users_in_both_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.users_in_both_files(_raw(spark, source_dir, "american_users_raw"),
                                       _raw(spark, source_dir, "european_users_raw"),
                                       _raw(spark, source_dir, "transactions_raw"))


def upsert_transactions_latest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the nightly batches that the table under ``root`` lacks, and read it; by default it is a new table."""
    table = upsert.LatestTransactions(spark, root or f"{_root(spark)}/silver/transactions_latest")
    table.merge_nights(_tx(spark, source_dir, keep_ingested_at=True))
    return table.read()


def erase_inactive_users(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Erase users without payments since 2023 from all stored tables under ``root``; by default these are built first."""
    if root is None:
        root = _root(spark)
        tables = {
            "bronze.transactions_raw_native": _raw(spark, source_dir, "transactions_raw"),
            "silver.transactions_clean": _tx(spark, source_dir),
            "silver.users_combined": _users(spark, source_dir),
            "silver.credit_cards_clean": silver.clean_credit_cards(_raw(spark, source_dir, "credit_cards_raw")),
        }
        create_layers(spark, root)
        stored = {name: replace_table(rows, spark, root, *name.split(".")) for name, rows in tables.items()}
        tasks = write_tasks(spark, table_path(root, "silver", "transactions_clean"))
        gold.build_fact_transactions(stored["silver.transactions_clean"], table_path(root, "gold", "fact_transactions"), tasks)
    return erasure.StoredPersons(spark, root).erase_inactive("2025-01-01", 730)


# ---------------------------------------------------------------- analytics

def monthly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_sales_by_country(_tx(spark, source_dir), _raw(spark, source_dir, "companies_raw"))


def country_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.country_sales_share(_tx(spark, source_dir), _raw(spark, source_dir, "companies_raw"))


def top_companies_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_companies_per_country(_tx(spark, source_dir), _raw(spark, source_dir, "companies_raw"))


def amount_percentiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.amount_percentiles_by_country(_tx(spark, source_dir),
                                                   _raw(spark, source_dir, "companies_raw"))


def company_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.company_daily_sales(_tx(spark, source_dir))


def decline_rate_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.decline_rate_by_company(_raw(spark, source_dir, "transactions_raw"))


def user_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.user_spend_summary(_tx(spark, source_dir))


def card_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_usage_summary(_tx(spark, source_dir), _raw(spark, source_dir, "credit_cards_raw"))


def product_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_revenue_by_category(_tx(spark, source_dir), _products(spark, source_dir))


def brand_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.brand_sales_ranking(_tx(spark, source_dir), _products(spark, source_dir))


def product_margin_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_margin_ranking(_tx(spark, source_dir), _products(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store gold.sales_cube for the sales dashboard, replacing the earlier one."""
    root = warehouse_root(spark, source_dir)
    create_layers(spark, root)
    _, size = folder_state(spark, f"{source_dir.rstrip('/')}/transactions_raw.parquet")
    tasks = write_tasks(spark, size * 2 ** len(cube.DIMENSIONS))  # each payment counts at every level
    rows = cube.sales_cube(_tx(spark, source_dir), _raw(spark, source_dir, "companies_raw"), _users(spark, source_dir), tasks)
    return replace_table(rows, spark, root, "gold", "sales_cube")


def forecast_weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_weekly_sales(_tx(spark, source_dir), _raw(spark, source_dir, "companies_raw"))


def user_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.user_rfm_scores(_tx(spark, source_dir))


def weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekly_sales(_tx(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hourly_sales_profile(_tx(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(_tx(spark, source_dir))


def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_pair_counts(_tx(spark, source_dir), _raw(spark, source_dir, "products_raw"))


def geo_grid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.geo_grid_sales(_tx(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_arrivals_report(_raw(spark, source_dir, "transactions_raw"))


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_active_users(_tx(spark, source_dir))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_cohort_retention(_tx(spark, source_dir))


def days_between_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.days_between_purchases(_tx(spark, source_dir))


def repeat_customer_rate_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_customer_rate_by_company(_tx(spark, source_dir))


def monthly_sales_by_user_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_sales_by_user_origin(_tx(spark, source_dir), _users(spark, source_dir))


def warehouse_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    products = _products(spark, source_dir)
    flat = gold.flatten_transactions(gold.with_transaction_date(_tx(spark, source_dir)), products)
    return analytics.warehouse_sales(flat, products)


def amount_outliers_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.amount_outliers_by_company(_tx(spark, source_dir))


def decline_streaks_per_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.decline_streaks_per_card(_latest(spark, source_dir))


def card_geo_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_geo_velocity(_latest(spark, source_dir))


def shared_card_user_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.shared_card_user_groups(_raw(spark, source_dir, "transactions_raw"),
                                         _raw(spark, source_dir, "credit_cards_raw"))


def sample_transactions_by_company(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    return sampling.sample_by_group(_raw(spark, source_dir, "transactions_raw"), "business_id", 0.01, seed)


def approx_distinct_users_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.approx_distinct_users_per_day(_raw(spark, source_dir, "transactions_raw"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.approx_top_products(_tx(spark, source_dir))


def decline_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on ids not ending in 0-3, store the model, score the held-out ids."""
    model_path = f"{_root(spark)}/models/decline_risk"
    return _decline_risk_model(_latest(spark, source_dir), model_path)


def company_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    model_path = f"{_root(spark)}/models/company_segments"
    return _company_segments(_tx(spark, source_dir), model_path)
