"""Checks for results that SQL cannot state exactly: brute force, laws and error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import normalize
from ledgerline import jobs
from ledgerline.ml import company_segments, is_test_row
from ledgerline.operators.gold import build_fact_transactions, read_fact
from ledgerline.plans import cube, daily, graph, reports, sampling
from ledgerline.session import storage_root

AS_OF = "2025-01-15 10:30:00"


def test_recent_rows_same_from_plain_and_partitioned_table(spark, small_dir):
    plain = jobs.recent_transactions(spark, small_dir, AS_OF)
    pruned = jobs.recent_transactions_pruned(spark, small_dir, AS_OF)
    a, b = normalize(plain.collect()), normalize(pruned.collect())
    assert a == b and sum(a.values()) > 0
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_date" in plan


def test_redate_is_repeatable_and_within_window(spark, small_dir):
    one = jobs.redate_transactions(spark, small_dir, AS_OF)
    two = jobs.redate_transactions(spark, small_dir, AS_OF)
    assert one.columns[-1] == "timestamp"
    assert normalize(one.collect()) == normalize(two.collect())
    ref = F.lit(AS_OF).cast("timestamp")
    days = one.select(F.datediff(ref, F.col("timestamp")).alias("n"),
                      (F.unix_seconds(ref) - F.unix_seconds("timestamp")).alias("s"))
    stats = days.agg(F.min("n"), F.max("n"), F.max(F.col("s") % 86400)).first()
    assert stats[0] >= 0 and stats[1] <= 50 and stats[2] == 0


def test_sample_takes_exact_share_of_each_group(spark):
    # Made-up rows: one group holds most rows, one group is NULL, one has a single row.
    rows = [("hot", i % 7) for i in range(2500)] + [(None, i) for i in range(150)] + [("one", 1)]
    rows += [("mid", i % 3) for i in range(349)]
    df = spark.createDataFrame(rows, "g string, v int")
    sample = sampling.sample_by_group(df, "g", 0.01, seed=3, rows_per_bucket=100)
    got = Counter(r["g"] for r in sample.collect())
    sizes = Counter(r[0] for r in rows)
    for g, n in sizes.items():
        assert got[g] == max(1, math.floor(0.01 * n + 0.5))
    assert not (Counter(map(tuple, sample.collect())) - Counter(rows))
    again = sampling.sample_by_group(df, "g", 0.01, seed=3, rows_per_bucket=100)
    assert normalize(again.collect()) == normalize(sample.collect())


def test_sample_of_transactions_matches_group_sizes(spark, small_dir):
    raw = jobs._raw(spark, small_dir, "transactions_raw")
    sample = jobs.sample_transactions_by_company(spark, small_dir)
    sizes = {r[0]: r[1] for r in raw.groupBy("business_id").count().collect()}
    got = Counter(r[0] for r in sample.select("business_id").collect())
    assert got == Counter({g: max(1, math.floor(0.01 * n + 0.5)) for g, n in sizes.items()})


def test_approx_distinct_users_within_bound(spark, medium_dir):
    raw = jobs._raw(spark, medium_dir, "transactions_raw").where(
        F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    exact = {r[0]: r[1] for r in raw.groupBy(F.to_date("timestamp")).agg(F.countDistinct("user_id")).collect()}
    for r in jobs.approx_distinct_users_per_day(spark, medium_dir).collect():
        e = exact[r["transaction_date"]]
        assert abs(r["approx_users"] - e) <= max(2, 0.05 * e) and r["approx_users"] <= r["num_rows"]


def test_approx_top_products_within_bound(spark, medium_dir):
    tx = jobs._tx(spark, medium_dir)
    counts = Counter(r[0] for r in tx.select(F.explode("product_ids")).collect())
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    got = jobs.approx_top_products(spark, medium_dir).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["est_count"] - counts[r["product_id"]]) <= 0.001 * n
        assert counts[r["product_id"]] >= kth - 0.002 * n


def test_misra_gries_bound_with_few_counters(spark):
    # Made-up stream: many distinct ids force counter evictions with capacity 20.
    ids = [[7] * 40 + [i, i + 1000, 3, 3] for i in range(300)]
    df = spark.createDataFrame([(x,) for x in ids], "product_ids array<bigint>").repartition(4)
    truth = Counter(v for lst in ids for v in lst)
    n = sum(truth.values())
    for r in sampling.approx_top_products(df, k=2, capacity=20).collect():
        assert truth[r["product_id"]] - r["est_count"] <= 4 * n / 21
        assert r["est_count"] <= truth[r["product_id"]]


def test_percentiles_rank_error(spark, small_dir):
    tx = jobs._tx(spark, small_dir).where(F.col("declined") == 0)
    from ledgerline.plans.analytics import with_country

    per = {}
    for r in with_country(tx, jobs._raw(spark, small_dir, "companies_raw")).select("country", "amount").collect():
        per.setdefault(r[0], []).append(r[1])
    for r in jobs.amount_percentiles_by_country(spark, small_dir).collect():
        values = sorted(per[r["country"]])
        assert r["num_transactions"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v) / len(values)
            hi = sum(1 for x in values if x <= v) / len(values)
            assert v in values and lo - 0.01 <= q <= hi + 0.01


def _groups_by_union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, c in links:
        parent[find(("u", u))] = find(("c", c))
    members = {}
    for node in list(parent):
        if node[0] == "u":
            members.setdefault(find(node), []).append(node[1])
    out = {}
    for users in members.values():
        if len(set(users)) >= 2:
            for u in users:
                out[u] = (min(users), len(set(users)))
    return out


def test_shared_card_groups_match_union_find(spark):
    # Made-up links: a chain 1-a-2-b-3, a pair 4-c-5 through a card registration, a loner 6.
    tx = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (6, "d"), (None, "a"), (7, None)],
        "user_id bigint, card_id string")
    cards = spark.createDataFrame([("c", 5), ("d", None)], "id string, user_id bigint")
    got = {r[0]: (r[1], r[2]) for r in graph.shared_card_user_groups(tx, cards).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_shared_card_groups_on_tables(spark, small_dir):
    raw = jobs._raw(spark, small_dir, "transactions_raw")
    cards = jobs._raw(spark, small_dir, "credit_cards_raw")
    links = [tuple(r) for r in graph.user_card_links(raw, cards).collect()]
    want = _groups_by_union_find(links)
    got = {r[0]: (r[1], r[2]) for r in jobs.shared_card_user_groups(spark, small_dir).collect()}
    assert got == want


def test_decline_model_beats_chance_on_held_out_rows(spark, medium_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.decline_risk_model(spark, medium_dir)
    assert scored.where(~is_test_row()).count() == 0
    assert all("/transactions_raw" not in path for path in scored.inputFiles())  # the export is read once, not per pass
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.select("score", F.col("declined").cast("double").alias("label")))
    assert auc >= 0.65


def test_company_segments_cover_every_company_once(spark, small_dir):
    seg = jobs.company_segments(spark, small_dir)
    rows = seg.collect()
    assert len({r["business_id"] for r in rows}) == len(rows)
    assert {r["segment"] for r in rows} <= {0, 1, 2, 3}


def test_company_segments_with_refunds(spark):
    # Made-up payments: the first company paid back more than it took, the second took nothing.
    amounts = [-50.0, 0.0, 5.0, 60.0, 700.0, 8000.0]
    tx = spark.createDataFrame([(f"b-{i}", amount, 0) for i, amount in enumerate(amounts)], "business_id string, amount double, declined bigint")
    rows = company_segments(tx, f"{storage_root(spark)}/model").orderBy("avg_ticket").collect()
    assert [r["avg_ticket"] for r in rows] == amounts
    segments = [r["segment"] for r in rows]
    assert segments == sorted(segments) and set(segments) == {0, 1, 2, 3}


def test_preview_has_ten_table_rows(spark, small_dir):
    raw = jobs._raw(spark, small_dir, "transactions_raw")
    got = Counter(map(tuple, jobs.preview_transactions(spark, small_dir).collect()))
    assert sum(got.values()) == 10 and not (got - Counter(map(tuple, raw.collect())))


def test_fact_partition_filter_reads_only_those_dates(spark, small_dir):
    path = f"{storage_root(spark)}/fact"
    tx = jobs._tx(spark, small_dir)
    build_fact_transactions(tx, path)
    day = tx.where(F.col("timestamp").isNotNull()).select(F.to_date("timestamp")).first()[0]
    got = read_fact(spark, path).where(F.col("transaction_date") == F.lit(day))
    want = tx.where(F.to_date("timestamp") == F.lit(day)).withColumn("transaction_date", F.to_date("timestamp"))
    assert normalize(got.collect()) == normalize(want.collect())


def test_cube_levels_are_made_where_a_user_lies(spark, small_dir):
    """The eight copies of a row are added up within one of as many tasks as asked for, not shuffled."""
    rows = cube.sales_cube(jobs._tx(spark, small_dir), jobs._raw(spark, small_dir, "companies_raw"), jobs._users(spark, small_dir), tasks=37)
    lines = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    copied = next(i for i, line in enumerate(lines) if "Generate" in line)
    above, below = ([line for line in part if "Exchange" in line] for part in (lines[:copied], lines[copied:]))
    assert len(above) == 1 and "user_id" not in above[0]
    assert "hashpartitioning(user_id" in below[0] and ", 37)" in below[0]


def test_product_ranking_plans_no_nested_loop(spark, small_dir):
    plan = reports.product_sales_ranking(jobs._products(spark, small_dir), jobs._tx(spark, small_dir))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_conflicting_versions_fail(spark):
    # Made-up export: one id twice at the same ingest time with different amounts.
    from pyspark.sql.utils import CapturedException

    from ledgerline.plans.upsert import latest_versions

    rows = spark.createDataFrame(
        [("t1", 1.0, "2024-01-01 00:00:00"), ("t1", 2.0, "2024-01-01 00:00:00")],
        "transaction_id string, amount double, ingested_at string",
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    with pytest.raises(CapturedException):
        latest_versions(rows).collect()
