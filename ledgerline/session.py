"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

# Dates are taken in UTC throughout: a payment at 23:30 UTC belongs to that UTC day.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Day-partitioned tables have one folder per calendar day; list them with a few
    # hundred tasks rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse jobs depend on (UTC dates, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    ``spark.checkpoint.dir`` wins; otherwise it is the SparkContext's checkpoint folder. Spark
    on a single machine needs neither and gets a temporary folder for the session.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base and (context.master == "local" or context.master.startswith("local[")):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        base = context.getCheckpointDir()
    if not base:
        raise ValueError("no shared folder: set spark.checkpoint.dir")
    return base


def storage_root(spark: SparkSession) -> str:
    """A fresh folder for one run's tables under the cluster's shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/ledgerline-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession, source: str) -> str:
    """The folder of the stored tables that come from ``source``, the same in every run."""
    return f"{shared_folder(spark).rstrip('/')}/ledgerline-warehouse/{sha256(source.encode()).hexdigest()[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Make the shared folder the SparkContext's checkpoint folder, so
    ``DataFrame.checkpoint()`` can cut long lineages, and return it."""
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    base = shared_folder(spark)
    spark.sparkContext.setCheckpointDir(base)
    return base
