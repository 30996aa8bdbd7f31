"""Column helpers on small made-up rows, including the dirty forms the exports carry."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from ledgerline.functions import calculate_tax, keyed_uniform, parse_plain_number, parse_product_ids
from ledgerline.operators import quality, silver
from ledgerline.sources.raw import read_export
from ledgerline.sources.storage import export_csv


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_plain_numbers(spark):
    # Made-up amount texts covering the dirty forms.
    texts = ["123.45", " 85.5 ", "-12.00", "123.4567", None, "", "n/a", "NaN", "1.234,56", "Infinity", "+7", ".5", "1e3"]
    got = [r[0] for r in _one_col(spark, texts).select(parse_plain_number("v")).collect()]
    assert got == [123.45, 85.5, -12.0, 123.4567, None, None, None, None, None, None, 7.0, 0.5, None]


def test_clean_amount_defaults_to_zero(spark):
    raw = spark.createDataFrame(
        [("a", "n/a", None, "12", "x"), ("b", None, "1,5", " 3 ,4", None), ("c", "9.99", "2.5", None, "7")],
        "id string, amount string, lat string, product_ids string, longitude string",
    ).select("id", F.lit(None).cast("string").alias("card_id"), F.lit(None).cast("string").alias("business_id"),
             F.lit(None).cast("timestamp").alias("timestamp"), "amount", F.lit(0).cast("long").alias("declined"),
             "product_ids", F.lit(1).cast("long").alias("user_id"), "lat", "longitude")
    rows = {r["transaction_id"]: r for r in silver.clean_transactions(raw).collect()}
    assert rows["a"]["amount"] == 0.0 and rows["b"]["amount"] == 0.0 and rows["c"]["amount"] == 9.99
    assert rows["b"]["lat"] is None and rows["c"]["lat"] == 2.5 and rows["a"]["longitude"] is None
    assert rows["a"]["product_ids"] == [12] and rows["b"]["product_ids"] == [3, 4] and rows["c"]["product_ids"] == []


def test_product_list_keeps_order_and_repeats(spark):
    df = _one_col(spark, ["12, 7, 7", "3,1", " 5 , 6 ", None])
    assert [r[0] for r in df.select(parse_product_ids("v")).collect()] == [[12, 7, 7], [3, 1], [5, 6], []]


@pytest.mark.parametrize("bad", ["1,,2", "1, x", ""])
def test_malformed_product_list_fails(spark, bad):
    with pytest.raises(CapturedException):
        _one_col(spark, [bad]).select(parse_product_ids("v")).collect()


def test_clean_products_strict(spark):
    good = spark.createDataFrame(
        [(1, "A", "WH-007", " 85.5 "), (2, "B", "WH--3", "10"), (3, "C", None, None)],
        "id long, product_name string, warehouse_id string, price string",
    )
    extra = [F.lit(None).cast(t).alias(c) for c, t in
             (("weight", "double"), ("colour", "string"), ("category", "string"), ("brand", "string"),
              ("cost", "double"), ("launch_date", "date"))]
    rows = silver.clean_products(good.select("*", *extra)).orderBy("product_id").collect()
    assert [(r.warehouse_id, r.price) for r in rows] == [(7, 85.5), (-3, 10.0), (None, None)]
    for wh, price in (("WH-x", "1"), ("WH-1", "$5")):
        bad = spark.createDataFrame([(9, "Z", wh, price)], good.schema).select("*", *extra)
        with pytest.raises(CapturedException):
            silver.clean_products(bad).collect()


def test_tax_rounds_half_away_from_zero(spark):
    df = _one_col(spark, [10.50, 20.00, None, 0.005, 1.0], "double")
    assert [r[0] for r in df.select(calculate_tax("v")).collect()] == [12.71, 24.2, None, 0.01, 1.21]


def test_keyed_draw_is_uniform_and_repeatable(spark):
    df = spark.range(20000).select(keyed_uniform(F.col("id").cast("string"), 5).alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.02
    assert df.collect() == df.collect()


def test_masking_is_idempotent(spark):
    # Made-up card data: not real numbers.
    cards = spark.createDataFrame(
        [("c1", 1, "ZZ00123456789", "1234 5678 9012 3456"), ("c2", 2, None, "1234567890123456"), ("c3", 3, "ZZ1", "12")],
        "id string, user_id long, iban string, pan string",
    ).select("*", F.lit("01/01/30").alias("expiring_date"))
    once = quality.mask_credit_cards(cards)
    rows = {r.card_id: r for r in once.collect()}
    assert rows["c1"].pan_masked == "**** **** **** 3456" and rows["c1"].iban_masked == "*********6789"
    assert rows["c2"].pan_masked == "************3456" and rows["c2"].iban_masked is None
    assert rows["c3"].pan_masked == "12" and rows["c3"].iban_masked == "ZZ1"
    again = once.select(quality.mask_pan(F.col("pan_masked")), quality.mask_all_but_last4(F.col("iban_masked")))
    assert [tuple(r) for r in again.collect()] == [(r.pan_masked, r.iban_masked) for r in once.collect()]


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up rows with commas, quotes and a line break in text.
    df = spark.createDataFrame(
        [(1, 'Lamp, "big"', 2.5, "#aabbcc", 3), (2, "two\nlines", None, None, 0), (3, "plain", 1.0, "#000000", 7)],
        "product_id long, name string, price double, colour string, total_sold long",
    )
    path = str(tmp_path / "ranking")
    export_csv(df, path, [F.col("total_sold").desc(), F.col("product_id")])
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.orderBy(F.col("total_sold").desc()).collect()]


def test_company_export_keeps_text(spark, tmp_path):
    # Made-up export file with columns in a different order from the declared schema.
    path = tmp_path / "companies.csv"
    path.write_text('website,company_id,company_name,phone,email,country\n'
                    'x.example,007," Acme, Ltd ",555,A@EXAMPLE.COM, Germany\n'
                    ',b-2,Beta,,,\n')
    rows = read_export(spark, str(path), "companies_raw").collect()
    assert rows[0].company_id == "007" and rows[0].company_name == " Acme, Ltd " and rows[0].country == " Germany"
    assert rows[1].phone is None and rows[1].website is None
