"""Gold-layer layout jobs: the day-partitioned fact table and the flattened product rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.tax import DEFAULT_TAX_RATE, calculate_tax
from ledgerline.operators.silver import CLEAN_TRANSACTION_COLUMNS
from ledgerline.sources.storage import write_day_partitioned

FACT_COLUMNS = CLEAN_TRANSACTION_COLUMNS + ("transaction_date",)
FACT_SCHEMA = (
    "transaction_id string, amount double, timestamp timestamp, lat double, longitude double, product_ids array<bigint>, "
    "user_id bigint, card_id string, business_id string, declined bigint, transaction_date date"
)


def with_transaction_date(tx: DataFrame) -> DataFrame:
    """The clean columns plus ``transaction_date`` = UTC date of ``timestamp``."""
    return tx.select(*CLEAN_TRANSACTION_COLUMNS, F.to_date("timestamp").alias("transaction_date"))


def build_fact_transactions(tx: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Store the fact table: one folder per ``transaction_date``, rows sorted by
    ``business_id`` inside each date, replacing any earlier table at ``path``."""
    write_day_partitioned(
        with_transaction_date(tx), path, "transaction_date", "business_id", "transaction_id",
        num_partitions=num_partitions,
    )


def read_fact(spark, path: str) -> DataFrame:
    """The fact table's public columns."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def flatten_transactions(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per listed product of each transaction that exists in the catalog.

    Repeated elements give repeated rows; unknown product ids and empty lists give no
    row.  ``total_ticket`` repeats the transaction amount on each of its rows.  The
    join strategy is left to Spark: the catalog is broadcast only when its measured
    size is under the broadcast threshold, and AQE splits the hot product's partition
    in a shuffled join.
    """
    if "transaction_date" not in fact.columns:
        fact = fact.withColumn("transaction_date", F.to_date("timestamp"))
    items = fact.select(
        "transaction_id",
        "transaction_date",
        F.col("amount").alias("total_ticket"),
        F.explode("product_ids").alias("product_sku"),
    )
    catalog = products.select(
        F.col("product_id").alias("product_sku"),
        F.col("name").alias("product_name"),
        F.col("price").alias("product_price"),
    )
    return items.join(catalog, "product_sku", "inner").select(
        "transaction_id", "transaction_date", "total_ticket", "product_sku", "product_name",
        "product_price",
    )


def flatten_with_tax(
    fact: DataFrame,
    products: DataFrame,
    rate: float = DEFAULT_TAX_RATE,
    tax_function: str | None = None,
) -> DataFrame:
    """:func:`flatten_transactions` plus ``tax_included_price``.

    With ``tax_function`` (a stored SQL function such as ``gold.calculate_tax``) the
    price goes through that function by name; Spark inlines its SQL body, so no Python
    runs per row.  Otherwise the same expression is built directly for ``rate``.
    """
    flat = flatten_transactions(fact, products)
    if tax_function:
        taxed = F.call_function(tax_function, F.col("product_price"))
    else:
        taxed = calculate_tax("product_price", rate)
    return flat.withColumn("tax_included_price", taxed)
