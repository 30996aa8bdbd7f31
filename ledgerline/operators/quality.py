"""Data-quality, reconciliation and privacy jobs over the raw exports.

Lookups against other tables are semi/anti joins on exact keys (the small side is
reduced to its distinct keys first), so a hot key on the large side never fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import PLAIN_NUMBER, parse_plain_number, readable_product_ids


# ---------------------------------------------------------------- privacy

def mask_pan(col: Column) -> Column:
    """Replace every digit except the last four digits by ``*``; spaces stay in place.

    Digits followed by at least four more digits are exactly the ones to hide.
    """
    return F.regexp_replace(col, r"[0-9](?=(?:[^0-9]*[0-9]){4})", "*")


def mask_all_but_last4(col: Column) -> Column:
    """Replace every character except the last four by ``*``."""
    n = F.length(col)
    return F.when(
        n > 4, F.concat(F.repeat(F.lit("*"), n - 4), F.substring(col, -4, 4))
    ).otherwise(col)


def mask_credit_cards(cards: DataFrame) -> DataFrame:
    """A shareable card table: card and account numbers masked, security code and
    track data dropped.  Masking a masked value changes nothing."""
    return cards.select(
        F.col("id").alias("card_id"),
        "user_id",
        mask_pan(F.col("pan")).alias("pan_masked"),
        mask_all_but_last4(F.col("iban")).alias("iban_masked"),
        "expiring_date",
    )


# ---------------------------------------------------------------- deduplication

def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns, NULLs equal); corrections stay."""
    return raw.dropDuplicates()


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once, with copies, distinct versions and arrival times."""
    per_version = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
        .select("id", F.col("copies").cast("long"), "versions", "first_ingested_at", "last_ingested_at")
    )


# ---------------------------------------------------------------- reference checks

def unknown_product_references(tx: DataFrame, products: DataFrame) -> DataFrame:
    """List elements that match no catalog id, with occurrences and transaction rows.

    Elements are counted per (row, id) first, so each id costs one partial row per task
    before the anti join with the catalog's ids.
    """
    per_row = row_numbered(tx).select("_row", F.explode("product_ids").alias("product_id"))
    counts = per_row.groupBy("product_id", "_row").agg(F.count(F.lit(1)).alias("_n")).groupBy(
        "product_id"
    ).agg(F.sum("_n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("transactions"))
    known = products.select(F.col("id").alias("product_id")).distinct()
    return counts.join(known, "product_id", "left_anti")


def transactions_unknown_company(raw: DataFrame, companies: DataFrame) -> DataFrame:
    known = companies.select(F.col("company_id").alias("business_id")).distinct()
    per_id = raw.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    # A NULL business_id matches nothing in an anti join, so it is kept.
    return per_id.join(known, "business_id", "left_anti")


def users_in_both_files(american: DataFrame, european: DataFrame, raw: DataFrame) -> DataFrame:
    a = american.groupBy(F.col("id").alias("user_id")).agg(F.count(F.lit(1)).alias("american_rows"))
    e = european.groupBy(F.col("id").alias("user_id")).agg(F.count(F.lit(1)).alias("european_rows"))
    both = a.join(e, "user_id")
    tx = raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    return both.join(tx, "user_id", "left").select(
        "user_id", "american_rows", "european_rows",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
    )


def users_sharing_email(american: DataFrame, european: DataFrame) -> DataFrame:
    ids = american.select("id", "email").union(european.select("id", "email"))
    norm = ids.select("id", F.lower(F.trim("email")).alias("email")).where(F.col("email").isNotNull())
    return (
        norm.groupBy("email")
        .agg(F.array_sort(F.collect_set("id")).alias("user_ids"))
        .select("email", F.size("user_ids").cast("long").alias("num_users"), "user_ids")
        .where(F.col("num_users") >= 2)
    )


def merged_company_groups(companies: DataFrame) -> DataFrame:
    return (
        companies.groupBy("company_name", "phone", "country")
        .agg(F.array_sort(F.collect_set("company_id")).alias("company_ids"))
        .select("company_name", "phone", "country",
                F.size("company_ids").cast("long").alias("num_ids"), "company_ids")
        .where(F.col("num_ids") >= 2)
    )


def card_owner_mismatch(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Payments with a registered card by a user who is none of its holders."""
    holders = cards.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("card_id"), F.col("user_id").alias("_holder")
    ).distinct()
    smallest = holders.groupBy("card_id").agg(F.min("_holder").alias("holder_user_id"))
    pay = raw.where(F.col("user_id").isNotNull() & F.col("card_id").isNotNull()).select(
        "id", "card_id", "user_id"
    )
    not_holder = pay.join(
        holders,
        (pay["card_id"] == holders["card_id"]) & (pay["user_id"] == holders["_holder"]),
        "left_anti",
    )
    return not_holder.join(smallest, "card_id", "inner").select("id", "card_id", "user_id", "holder_user_id")


def parse_expiry(text: Column) -> Column:
    """``MM/DD/YY`` → the date 20YY-MM-DD; other text or impossible dates → NULL."""
    ok = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$")
    iso = F.concat(F.lit("20"), F.substring(text, 7, 2), F.lit("-"), F.substring(text, 1, 2),
                   F.lit("-"), F.substring(text, 4, 2))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def expired_card_transactions(raw: DataFrame, cards: DataFrame) -> DataFrame:
    expiry = cards.select(F.col("id").alias("card_id"), parse_expiry(F.col("expiring_date")).alias("_exp")) \
        .where(F.col("_exp").isNotNull()).groupBy("card_id").agg(F.max("_exp").alias("expiry_date"))
    pay = raw.where(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "id", "card_id", F.to_date("timestamp").alias("transaction_date")
    )
    return pay.join(expiry, "card_id").where(F.col("transaction_date") > F.col("expiry_date")).select(
        "id", "card_id", "transaction_date", "expiry_date"
    )


def users_without_purchases(users: DataFrame, raw: DataFrame) -> DataFrame:
    payers = raw.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.join(payers, "user_id", "left_anti").select("user_id", "origin")


def companies_without_transactions(companies: DataFrame, raw: DataFrame) -> DataFrame:
    paid = raw.select(F.col("business_id").alias("company_id")).where(
        F.col("company_id").isNotNull()
    ).distinct()
    return companies.join(paid, "company_id", "left_anti").select("company_id", "company_name", "country")


# ---------------------------------------------------------------- validation

CHECKS = (
    "bad_amount", "bad_coordinates", "missing_timestamp", "missing_declined", "missing_user",
    "unknown_user", "missing_business", "unknown_business", "unknown_product",
)


def _readable(text: Column) -> Column:
    t = F.trim(text)
    return F.coalesce(t.rlike(PLAIN_NUMBER) & parse_plain_number(text).isNotNull(), F.lit(False))


def quarantine_transactions(
    raw: DataFrame, companies: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Raw rows failing at least one check, with the sorted names of the failed checks.

    Each reference check is a left join against the distinct keys of the other table,
    flagged through a marker column.  The product check explodes each distinct list once
    and joins its verdict back on the list's text; a malformed element matches no product.
    """
    user_keys = users.select("user_id").distinct().withColumn("_user_ok", F.lit(True))
    company_keys = companies.select(F.col("company_id").alias("business_id")).distinct() \
        .withColumn("_company_ok", F.lit(True))
    catalog = products.select(F.col("id").alias("_pid")).distinct().withColumn("_pid_ok", F.lit(True))

    lists = raw.select("product_ids").where(F.col("product_ids").isNotNull()).distinct()
    elems = lists.select("product_ids", F.explode(F.array_distinct(readable_product_ids("product_ids"))).alias("_pid"))
    unknown_lists = (
        elems.join(catalog, "_pid", "left").where(F.col("_pid_ok").isNull())
        .select("product_ids").distinct().withColumn("_unknown_product", F.lit(True))
    )
    checked = (
        raw.join(user_keys, "user_id", "left")
        .join(company_keys, "business_id", "left")
        .join(unknown_lists, "product_ids", "left")
    )
    flags = [
        (~_readable(F.col("amount")), "bad_amount"),
        (~(_readable(F.col("lat")) & _readable(F.col("longitude"))), "bad_coordinates"),
        (F.col("timestamp").isNull(), "missing_timestamp"),
        (F.col("declined").isNull(), "missing_declined"),
        (F.col("user_id").isNull(), "missing_user"),
        (F.col("user_id").isNotNull() & F.col("_user_ok").isNull(), "unknown_user"),
        (F.col("business_id").isNull(), "missing_business"),
        (F.col("business_id").isNotNull() & F.col("_company_ok").isNull(), "unknown_business"),
        (F.col("_unknown_product").isNotNull(), "unknown_product"),
    ]
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in flags]), lambda x: x.isNotNull()
    ))
    return checked.select("id", "ingested_at", reasons.alias("reasons")).where(F.size("reasons") > 0)


# ---------------------------------------------------------------- baskets

def product_pair_counts(tx: DataFrame, products: DataFrame, min_support: int = 2) -> DataFrame:
    """Pairs of distinct catalog products listed in one transaction, with support.

    Each row's list is reduced to its distinct catalog ids (a semi join on exploded
    elements, then regrouped per row), and only then expanded to pairs, so a row
    repeating one id many times emits no extra pairs.  Pair counts aggregate partially
    before the shuffle.
    """
    catalog = products.select(F.col("id").alias("product_id")).distinct()
    elems = distinct_rows_elements(tx)
    kept = elems.join(catalog, "product_id", "left_semi")
    baskets = kept.groupBy("_row").agg(F.array_sort(F.collect_list("product_id")).alias("_ids"))
    indexed = baskets.select("_row", F.posexplode("_ids").alias("_i", "product_a"), "_ids")
    pairs = indexed.select(
        "product_a",
        F.explode(F.slice("_ids", F.col("_i") + 2, F.size("_ids"))).alias("product_b"),
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_support)
    )


def row_numbered(tx: DataFrame) -> DataFrame:
    """The rows with a unique ``_row`` id, assigned before any explode so that all
    elements of one row share it."""
    return tx.select("product_ids", F.monotonically_increasing_id().alias("_row"))


def distinct_rows_elements(tx: DataFrame) -> DataFrame:
    """One row per (transaction row, distinct list element)."""
    return row_numbered(tx).select("_row", F.explode(F.array_distinct("product_ids")).alias("product_id"))
