"""The whole warehouse build: bronze, silver and gold from the six raw exports.

Each relation is one Spark write that replaces its folder.  A journal entry per finished
relation names the build, so a build that stopped part way can be repeated under its id:
its finished relations are kept, the others and those of older builds are written whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.tax import register_calculate_tax
from ledgerline.operators.gold import build_fact_transactions, flatten_with_tax, read_fact
from ledgerline.operators.silver import (
    clean_companies,
    clean_credit_cards,
    clean_products,
    clean_transactions,
    combine_users,
    redate_transactions,
)
from ledgerline.plans.refresh import materialize_daily_sales
from ledgerline.plans.reports import MARKETING_KPIS_VIEW_SQL, product_sales_ranking
from ledgerline.sources.journal import Journal
from ledgerline.sources.storage import create_layers, table_path, write_tasks

TAX_FUNCTION = "gold.calculate_tax"


def _register(spark: SparkSession, layer: str, name: str, path: str, partitioned: bool) -> None:
    """Name a stored folder ``<layer>.<name>`` in the session catalog."""
    qualified = f"{layer}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(qualified)


def build_warehouse(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    as_of: str | None = None,
    redate: bool = False,
    build_id: str | None = None,
    kpi_threshold: float = 260,
    stop_after: str | None = None,
) -> DataFrame:
    """Build every relation in order and return ``(table_name, row_count)`` per relation.

    ``sources`` maps each raw export name to its DataFrame.  ``as_of`` and the keyed
    draw make the re-dated table repeatable.  A relation that an earlier run finished under
    the same ``build_id`` is kept, so a restart after a stop gives the tables of a clean run;
    without an id, everything is built.  ``stop_after`` ends the build after the named relation (to exercise a
    restart).
    """
    create_layers(spark, root)
    register_calculate_tax(spark, "gold")
    counts: list[tuple[str, int]] = []
    journal, build_id = Journal(spark, root), build_id or uuid.uuid4().hex
    finished = {e.folder for e in journal.entries if e.event == "relation" and e.subject == build_id}

    def step(layer: str, name: str, write: Callable[[str], None], partitioned: bool = False) -> DataFrame:
        path = table_path(root, layer, name)
        if path not in finished:
            write(path)
            journal.add("relation", build_id, path)
        stored = spark.read.parquet(path)
        _register(spark, layer, name, path, partitioned)
        counts.append((name, stored.count()))
        if stop_after == name:
            raise _Stopped(name)
        return stored

    def overwrite(df: DataFrame) -> Callable[[str], None]:
        return lambda path: df.write.mode("overwrite").parquet(path)

    try:
        step("bronze", "transactions_raw_native", overwrite(sources["transactions_raw"]))
        products = step("silver", "products_clean", overwrite(clean_products(sources["products_raw"])))
        tx = step("silver", "transactions_clean", overwrite(clean_transactions(sources["transactions_raw"])))
        step("silver", "users_combined", overwrite(
            combine_users(sources["american_users_raw"], sources["european_users_raw"])))
        step("silver", "credit_cards_clean", overwrite(clean_credit_cards(sources["credit_cards_raw"])))
        step("silver", "companies_clean", overwrite(clean_companies(sources["companies_raw"])))
        fact_source = tx
        if redate:
            fact_source = step("silver", "transactions_recent", overwrite(redate_transactions(tx, as_of)))
        fact_path = table_path(root, "gold", "fact_transactions")
        tasks = write_tasks(spark, table_path(root, "silver", "transactions_recent" if redate else "transactions_clean"))
        step("gold", "fact_transactions", lambda p: build_fact_transactions(fact_source, p, tasks), partitioned=True)
        fact = read_fact(spark, fact_path)
        step("gold", "mv_daily_sales", lambda p: materialize_daily_sales(fact, p), partitioned=True)
        step("gold", "product_sales_ranking", overwrite(product_sales_ranking(products, tx)))
        step("gold", "dim_transactions_flat", overwrite(
            flatten_with_tax(fact, products, tax_function=TAX_FUNCTION)))
        spark.sql(MARKETING_KPIS_VIEW_SQL.format(
            database="gold", companies_db="silver", threshold=float(kpi_threshold)))
        counts.append(("v_marketing_kpis", spark.table("gold.v_marketing_kpis").count()))
    except _Stopped:
        pass
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


class _Stopped(Exception):
    """Raised to end a build early after a named relation."""
