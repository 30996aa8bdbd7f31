"""Text exports as typed tables, and the profile of their columns."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import normalize
from ledgerline.operators.ranks import rank_score
from ledgerline.plans.analytics import product_margin_ranking
from ledgerline.plans.ingest import ingest_text_exports, profile_columns
from ledgerline.sources.raw import RAW_SCHEMAS, read_export, read_text
from ledgerline.sources.storage import export_csv

# Made-up rows: empty and missing text, quotes, commas, line breaks, blanks and leading zeros.
COMPANIES = '''company_name,company_id,phone,country,email,website,extra
"Ünal, ""Best"" GmbH",b-1,007," Spain ","",,x
"two
lines\r
more",b-2,,"",a@example.com,\tw,
"two
lines\r
more",b-2,,"",a@example.com,\tw,
'''
LOADED = [
    ("b-1", 'Ünal, "Best" GmbH', "007", "", " Spain ", None),
    ("b-2", "two\nlines\r\nmore", None, "a@example.com", "", "\tw"),
    ("b-2", "two\nlines\r\nmore", None, "a@example.com", "", "\tw"),
]


def headers(folder):
    for name, schema in RAW_SCHEMAS.items():
        (folder / f"{name}.csv").write_text(",".join(schema.names) + "\n")


def test_exports_become_tables_with_profiles(spark, tmp_path):
    headers(tmp_path)
    (tmp_path / "companies_raw.csv").write_bytes(COMPANIES.encode())
    for _ in range(2):
        found = ingest_text_exports(spark, str(tmp_path), str(tmp_path / "tables")).collect()
        assert normalize(spark.table("bronze.companies_raw").collect()) == normalize(LOADED)
    assert len(found) == sum(len(schema) for schema in RAW_SCHEMAS.values())
    profile = {(r[0], r[1]): tuple(r[2:]) for r in found}
    assert profile["companies_raw", "company_name"] == (3, 3, 2, sum(len(row[1]) for row in LOADED))
    assert profile["companies_raw", "phone"] == (3, 1, 1, 3)
    assert profile["companies_raw", "country"] == (3, 3, 2, 7)
    assert profile["transactions_raw", "amount"] == (0, 0, 0, 0)
    assert profile["transactions_raw", "user_id"] == (0, 0, 0, None)


def test_types_and_unreadable_values(spark, tmp_path):
    path = tmp_path / "transactions_raw.csv"
    names = ",".join(RAW_SCHEMAS["transactions_raw"].names)
    path.write_text(f"{names}\nA,,,2024-02-03 04:05:06.000007,01.50,1,\"1, 2\",9,n/a,,2024-01-01 00:00:00\n")
    row = read_export(spark, str(path), "transactions_raw").first()
    assert (row.timestamp, row.amount, row.declined, row.product_ids) == (dt.datetime(2024, 2, 3, 4, 5, 6, 7), "01.50", 1, "1, 2")
    path.write_text(f"{names}\nA,,,yesterday,1,1,,9,,,\n")
    with pytest.raises(Exception, match="yesterday"):
        read_export(spark, str(path), "transactions_raw").collect()


def test_profile_of_numbers(spark):
    rows = spark.createDataFrame([(0.0, 1), (-0.0, 1), (float("nan"), None), (None, 2)], "x double, y long")
    assert {tuple(r) for r in profile_columns(rows, "t").collect()} == {("t", "x", 4, 3, 2, None), ("t", "y", 4, 3, 2, None)}


def test_exported_text_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, ' a,"b"\r\nc ')], "id long, name string")
    export_csv(rows, str(tmp_path / "out"), ["id"])
    assert [tuple(r) for r in read_text(spark, str(tmp_path / "out"), ["id", "name"]).collect()] == [("1", ""), ("2", None), ("3", ' a,"b"\r\nc ')]


def test_half_cents_of_products(spark):
    """1.0049999 is below the half cent, 1.005 on it."""
    payments = spark.createDataFrame([(0, [1, 2, 2])], "declined long, product_ids array<long>")
    products = spark.createDataFrame([(1, 1.0049999, 0.0), (2, 0.5025, 0.5)], "product_id long, price double, cost double")
    assert {r.product_id: (r.revenue, r.margin) for r in product_margin_ranking(payments, products).collect()} == {1: (1.0, 1.0), 2: (1.01, 0.01)}


@pytest.mark.parametrize("values", [[], [3], [1, 1, 1, 1], [5, 1, 4, 2, 3, 3, 3, 9, 8, 8, 8, 8], list(range(57)), [0] * 90 + list(range(10))])
def test_rank_scores(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    found = sorted(tuple(r) for r in rows.select("v", rank_score(rows, "v").alias("score")).collect())
    assert found == sorted((v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values)
