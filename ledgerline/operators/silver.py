"""Silver-layer cleaning jobs: typed, renamed, one output row per raw row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.draws import keyed_uniform
from ledgerline.functions.parsing import (
    parse_plain_number,
    parse_product_ids,
    strict_number,
    strict_warehouse_code,
)

CLEAN_TRANSACTION_COLUMNS = (
    "transaction_id", "amount", "timestamp", "lat", "longitude", "product_ids",
    "user_id", "card_id", "business_id", "declined",
)


def clean_products(raw: DataFrame) -> DataFrame:
    """products_raw → products_clean.

    Renames ``id``/``product_name``, reads warehouse codes as integers and prices as
    numbers.  Both reads are strict: an unreadable non-NULL value fails the job.
    """
    return raw.select(
        F.col("id").cast("long").alias("product_id"),
        F.col("product_name").alias("name"),
        strict_warehouse_code("warehouse_id").alias("warehouse_id"),
        strict_number("price", "price").alias("price"),
        "weight", "colour", "category", "brand", "cost", "launch_date",
    )


def clean_transaction_columns(raw: DataFrame, keep_ingested_at: bool = False) -> list[Column]:
    cols = [
        F.col("id").alias("transaction_id"),
        F.coalesce(parse_plain_number("amount"), F.lit(0.0)).alias("amount"),
        F.col("timestamp"),
        parse_plain_number("lat").alias("lat"),
        parse_plain_number("longitude").alias("longitude"),
        parse_product_ids("product_ids").alias("product_ids"),
        F.col("user_id"),
        F.col("card_id"),
        F.col("business_id"),
        F.col("declined"),
    ]
    if keep_ingested_at:
        cols.append(F.col("ingested_at"))
    return cols


def clean_transactions(raw: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    """transactions_raw → transactions_clean.

    Unreadable or NULL amounts become 0, unreadable coordinates NULL, and the product
    list an ``array<bigint>`` (a malformed element fails the job).  Repeated rows and
    corrections are kept; this is a pure projection, no shuffle.
    """
    return raw.select(clean_transaction_columns(raw, keep_ingested_at))


def combine_users(american: DataFrame, european: DataFrame) -> DataFrame:
    """Stack both user files by position, ``id`` renamed ``user_id``, tagged with origin."""

    def tagged(df: DataFrame, origin: str) -> DataFrame:
        rest = [c for c in df.columns if c != "id"]
        return df.select(F.col("id").alias("user_id"), *rest, F.lit(origin).alias("origin"))

    return tagged(american, "USA").union(tagged(european, "EU"))


def clean_credit_cards(raw: DataFrame) -> DataFrame:
    """credit_cards_raw → credit_cards_clean, ``id`` renamed ``card_id``.

    Card numbers, security codes and track data are copied unmasked, as delivered;
    use :func:`ledgerline.operators.quality.mask_credit_cards` for a shareable copy.
    """
    return raw.select(
        F.col("id").alias("card_id"), "user_id", "iban", "pan", "cvv", "track1", "track2",
        "expiring_date",
    )


def clean_companies(raw: DataFrame) -> DataFrame:
    """companies_raw → companies_clean: the six columns unchanged, nothing deduplicated."""
    return raw.select("company_id", "company_name", "phone", "email", "country", "website")


def redate_transactions(
    clean: DataFrame,
    as_of: str | Column | None = None,
    max_days: int = 50,
    seed: int = 0,
    draw: Column | None = None,
) -> DataFrame:
    """Move every transaction to ``as_of`` minus a random whole number of days.

    ``n = round(draw * max_days)`` with halves up, so ``n`` is 0..max_days and every
    new timestamp has ``as_of``'s time of day.  The default draw hashes ``seed`` with the
    row's values other than the timestamp, so it is repeatable, independent of the old
    timestamp and of how rows are partitioned.  ``timestamp`` moves to the last column.
    """
    if as_of is None:
        ref = F.current_timestamp()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(as_of).cast("timestamp")
    keyed = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
             ("transaction_id", "amount", "declined", "user_id", "card_id", "business_id")]
    u = draw if draw is not None else keyed_uniform(F.concat_ws("|", *keyed), seed)
    days = F.floor(u * F.lit(max_days) + F.lit(0.5)).cast("int")
    rest = [c for c in clean.columns if c != "timestamp"]
    return clean.select(*rest, F.timestamp_add("DAY", -days, ref).alias("timestamp"))
