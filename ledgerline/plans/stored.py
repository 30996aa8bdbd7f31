"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import storage_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a fresh folder of the shared storage and read them back.

    Later steps then start from the files: nothing before them is computed again, also when an executor
    is lost.
    """
    path = f"{storage_root(rows.sparkSession)}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
