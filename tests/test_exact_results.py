"""Results where a digit, a tie or an unreadable value decides; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ledgerline.functions import parse_product_ids
from ledgerline.functions.parsing import strict_number, strict_warehouse_code
from ledgerline.operators.quality import quarantine_transactions
from ledgerline.plans import reports
from ledgerline.sources.storage import export_csv


def payments(spark, rows):
    return spark.createDataFrame(rows, "business_id string, timestamp timestamp, amount double")


@pytest.mark.parametrize(("amounts", "mean", "tier"), [
    ([260.0, 260.0, 260.000001], 260.0, "Premium"),
    ([260.0, 260.0], 260.0, "Standard"),
    ([1.0049998] * 3, 1.0, "Standard"),
    ([1.0, 1.01], 1.01, "Standard"),
    ([-1.0, -1.01], -1.01, "Standard"),
    ([2e13, 1.0], 10000000000000.5, "Premium"),
])
def test_company_means(spark, amounts, mean, tier):
    companies = spark.createDataFrame([("b", "B", "1", "X"), ("c", "C", "1", "X")], "company_id string, company_name string, phone string, country string")
    tx = payments(spark, [("b", None, a) for a in amounts])
    rows = {r.company_name: (r.average_amount, r.client_tier) for r in reports.marketing_kpis(companies, tx).collect()}
    assert rows == {"B": (mean, tier), "C": (None, "Standard")}
    companies.createOrReplaceTempView("companies_made_up")
    tx.createOrReplaceTempView("payments_made_up")
    view = reports.MARKETING_KPIS_VIEW_SQL.split("AS\n", 1)[1].replace("{companies_db}.transactions_clean", "payments_made_up")
    view = view.replace("{companies_db}.companies_clean", "companies_made_up").replace("{threshold}", "260")
    assert {r.company_name: (r.average_amount, r.client_tier) for r in spark.sql(view).collect()} == rows


def test_days_with_equal_rounded_totals_are_in_date_order(spark):
    days = [dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 2), dt.datetime(2021, 3, 3)]
    tx = payments(spark, [("b", days[0], 10.001), ("b", days[1], 10.004), ("b", days[2], 11.0)])
    found = [(r.transaction_date.day, r.total) for r in reports.top_revenue_days(tx, 2021, 5).collect()]
    assert found == [(3, 11.0), (1, 10.0), (2, 10.0)]


@pytest.mark.parametrize(("read", "text"), [
    (parse_product_ids, "7,12345678901234567890"),
    (strict_warehouse_code, "WH-12345678901234567890"),
    (lambda c: strict_number(c, "price"), "9" * 400),
])
def test_values_too_large_to_read_fail(spark, read, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "v string").select(read("v")).collect()


def test_malformed_lists_are_set_aside(spark):
    raw = spark.createDataFrame(
        [(k, "1", "1", "1", dt.datetime(2021, 1, 1), 0, 1, "b", ids, None) for k, ids in [("good", "1, 2"), ("none", None), ("odd", "1,,x"), ("new", "3")]],
        "id string, amount string, lat string, longitude string, timestamp timestamp, declined long, user_id long, business_id string, product_ids string, ingested_at timestamp",
    )
    tables = [spark.createDataFrame([("b",)], "company_id string"), spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(1,), (2,)], "id long")]
    found = {r.id: r.reasons for r in quarantine_transactions(raw, *tables).collect()}
    assert found == {"odd": ["unknown_product"], "new": ["unknown_product"]}


def test_exported_text_keeps_its_blanks(spark, tmp_path):
    names = [" Lamp ", "Lamp", "a,\"b\" "]
    export_csv(spark.createDataFrame([(n,) for n in names], "name string"), f"{tmp_path}/out", ["name"])
    assert sorted(r.name for r in spark.read.csv(f"{tmp_path}/out", header=True, escape='"').collect()) == sorted(names)
