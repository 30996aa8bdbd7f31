"""Models over the transaction table, trained and applied with Spark MLlib.

Features are built with DataFrame expressions and grouped aggregates; fitting runs
distributed in MLlib (tree-aggregated gradients for the logistic model, distributed
Lloyd iterations for k-means), so neither the rows nor a group of them pass through
one task or the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.stored import stored

# Held-out payments: transaction ids whose last character is one of these.
TEST_ID_ENDINGS = ("0", "1", "2", "3")


def is_test_row(transaction_id: str = "transaction_id") -> Column:
    return F.substring(F.col(transaction_id), -1, 1).isin(*TEST_ID_ENDINGS)


def _payment_features(rows: DataFrame) -> DataFrame:
    """What is known when a payment is made: amount, time of day and week, basket, place."""
    amount = F.greatest(F.col("amount"), F.lit(0.0))
    return rows.select(
        "transaction_id",
        "business_id",
        "declined",
        F.log1p(amount).alias("log_amount"),
        (amount / F.lit(100.0)).alias("amount_100"),
        F.coalesce(F.hour("timestamp"), F.lit(24)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("timestamp"), F.lit(0)).cast("double").alias("weekday"),
        F.log1p(F.size("product_ids").cast("double")).alias("log_basket"),
        F.col("lat").isNull().cast("double").alias("no_place"),
        (F.col("amount") == 0).cast("double").alias("zero_amount"),
    )


def _company_rates(train: DataFrame, prior: float, prior_weight: float = 20.0) -> DataFrame:
    """Smoothed decline rate per company from the training rows only."""
    per = train.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("declined").alias("_d")
    )
    return per.select(
        "business_id",
        ((F.col("_d") + F.lit(prior_weight * prior)) / (F.col("_n") + F.lit(prior_weight)))
        .alias("company_rate"),
        F.log1p("_n").alias("company_volume"),
    )


def decline_risk_model(latest: DataFrame, model_path: str) -> DataFrame:
    """Fit a logistic model of ``declined`` on the training rows and score the held-out rows.

    Company decline rates are target statistics, so they come from training rows only;
    a held-out row of an unseen company gets the overall rate.  The fitted pipeline is
    saved to ``model_path``.  Output: ``transaction_id, declined, score``.

    Fitting reads the rows several times, so they are stored once their features are known.
    """
    labelled = latest.where(F.col("declined").isNotNull())
    feats = stored(_payment_features(labelled), "payment_features")
    train_rows = feats.where(~is_test_row())
    prior = float(train_rows.agg(F.avg("declined")).first()[0] or 0.0)
    rates = _company_rates(train_rows, prior)
    enriched = (
        feats.join(rates, "business_id", "left")
        .select(
            "*",
            F.coalesce("company_rate", F.lit(prior)).alias("rate"),
            F.coalesce("company_volume", F.lit(0.0)).alias("volume"),
            F.col("declined").cast("double").alias("label"),
        )
    )
    encoder = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_amount", "amount_100", "hour_vec", "weekday_vec", "log_basket", "no_place",
                   "zero_amount", "rate", "volume"],
        outputCol="features",
    )
    lr = LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0)
    model = Pipeline(stages=[encoder, assembler, lr]).fit(enriched.where(~is_test_row()))
    model.write().overwrite().save(model_path)
    scored = model.transform(enriched.where(is_test_row()))
    return scored.select(
        "transaction_id",
        F.col("declined").cast("long").alias("declined"),
        vector_to_array("probability")[1].alias("score"),
    )


def company_profiles(tx: DataFrame) -> DataFrame:
    """Per company: accepted ticket size, payment volume and decline rate."""
    return (
        tx.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.avg(F.when(F.col("declined") == 0, F.col("amount"))).alias("avg_ticket"),
            F.count(F.lit(1)).alias("num_payments"),
            F.avg(F.col("declined").cast("double")).alias("decline_rate"),
        )
    )


def company_segments(tx: DataFrame, model_path: str, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster companies by log ticket size, log volume and decline rate (standardized k-means).

    Output: ``business_id, avg_ticket, num_payments, decline_rate, segment``; segments
    are numbered by increasing mean ticket size so the labels read the same across runs.
    Refunds can make a ticket negative; its log is then that of its size, with the sign kept.
    """
    profiles = company_profiles(tx)
    ticket = F.coalesce("avg_ticket", F.lit(0.0))
    feats = profiles.select(
        "*",
        (F.signum(ticket) * F.log1p(F.abs(ticket))).alias("_t"),
        F.log1p("num_payments").alias("_v"),
        F.coalesce("decline_rate", F.lit(0.0)).alias("_d"),
    )
    assembler = VectorAssembler(inputCols=["_t", "_v", "_d"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    model.write().overwrite().save(model_path)
    clustered = model.transform(feats)
    order = clustered.groupBy("_cluster").agg(F.avg("_t").alias("_ct"))
    # One row per cluster (k rows), so the single ordered window is tiny.
    ranked = order.select(
        "_cluster", F.row_number().over(Window.orderBy("_ct", "_cluster")).alias("segment")
    )
    return clustered.join(F.broadcast(ranked), "_cluster").select(
        "business_id", "avg_ticket", "num_payments", "decline_rate",
        (F.col("segment") - 1).cast("int").alias("segment"),
    )
