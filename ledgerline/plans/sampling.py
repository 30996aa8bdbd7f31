"""Stratified sampling and bounded-memory frequency estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.draws import keyed_uniform
from ledgerline.operators.relational import utc_date


def sample_by_group(
    df: DataFrame,
    group: str,
    fraction: float = 0.01,
    seed: int = 0,
    rows_per_bucket: int = 200_000,
) -> DataFrame:
    """Exactly ``max(1, round(fraction * n))`` rows (halves up) from every group of ``n`` rows.

    Each row gets a repeatable draw ``u`` (a hash of its values and the seed).  The
    sample is the ``k`` smallest draws of each group.  To stay distributed when one group
    holds a large share of the table, draws are cut into buckets of about
    ``rows_per_bucket`` rows per group: bucket sizes are counted with partial
    aggregation, the bucket holding the ``k``-th draw is found per group from those
    counts, and only that one bucket is ranked row by row.  No task ever holds a whole
    group.  Identical rows share a draw; the ranking still takes an exact number of
    them, and since they are identical the sample is the same multiset on every run.
    """
    cols = df.columns
    row_key = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])
    drawn = df.withColumn("_u", keyed_uniform(row_key, seed))

    sizes = drawn.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(group).alias("_g"),
        F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))).cast("long").alias("_k"),
        F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket))).cast("long").alias("_m"),
    )
    bucketed = (
        drawn.join(sizes, drawn[group].eqNullSafe(sizes["_g"]))
        .drop("_g")
        .withColumn("_b", F.least(F.floor(F.col("_u") * F.col("_m")).cast("long"), F.col("_m") - 1))
    )
    bucket_counts = bucketed.groupBy(group, "_b", "_k").agg(F.count(F.lit(1)).alias("_c"))
    cw = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = bucket_counts.withColumn("_cum", F.sum("_c").over(cw)).withColumn(
        "_before", F.col("_cum") - F.col("_c")
    )
    # Per group: the bucket where the running count first reaches k, and how many rows it gives.
    cut = cum.where((F.col("_before") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        F.col(group).alias("_g"), F.col("_b").alias("_cut_b"), (F.col("_k") - F.col("_before")).alias("_need")
    )
    with_cut = bucketed.join(cut, bucketed[group].eqNullSafe(cut["_g"]))
    below = with_cut.where(F.col("_b") < F.col("_cut_b"))
    edge = with_cut.where(F.col("_b") == F.col("_cut_b"))
    rw = Window.partitionBy(group, "_b").orderBy("_u")
    edge_taken = edge.withColumn("_r", F.row_number().over(rw)).where(F.col("_r") <= F.col("_need"))
    return below.select(*cols).unionByName(edge_taken.select(*cols))


def approx_distinct_users_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying users per UTC day, at fixed memory per day.

    The estimate is capped by the exact row count of the day, which it can never exceed.
    """
    rows = raw.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy(utc_date().alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.approx_count_distinct("user_id", rsd).alias("_approx"),
    ).select(
        "transaction_date", "num_rows", F.least("_approx", "num_rows").alias("approx_users")
    )


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over Arrow batches: at most ``capacity`` counters.

    Each batch is counted with pandas, added to the running counters, and when more
    than ``capacity`` ids are held, the (capacity+1)-th largest count is subtracted from
    all and non-positive counters are dropped.  Every id's count is then under its true
    count by at most (elements seen) / (capacity + 1).
    """
    import pandas as pd

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        for batch in batches:
            vc = batch["product_id"].value_counts()
            counters = counters.add(vc, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"product_id": counters.index.astype("int64"),
                            "est_count": counters.values.astype("int64")})

    return summarize


def approx_top_products(tx: DataFrame, k: int = 10, capacity: int = 2000) -> DataFrame:
    """The ``k`` most listed product ids from one pass with bounded memory per task.

    Each task folds its list elements into a Misra-Gries summary of ``capacity``
    counters; summaries merge by adding counters per id, which keeps the total
    undercount under N / (capacity + 1) for N elements.  Only the summaries (at most
    ``capacity`` rows per task) are shuffled.
    """
    elems = tx.select(F.explode("product_ids").alias("product_id")).where(F.col("product_id").isNotNull())
    summaries = elems.mapInPandas(_misra_gries(capacity), "product_id long, est_count long")
    merged = summaries.groupBy("product_id").agg(F.sum("est_count").cast("long").alias("est_count"))
    top = merged.orderBy(F.col("est_count").desc(), F.col("product_id")).limit(k)
    w = Window.orderBy(F.col("est_count").desc(), F.col("product_id"))
    return top.select("product_id", "est_count", F.row_number().over(w).cast("int").alias("rank"))
