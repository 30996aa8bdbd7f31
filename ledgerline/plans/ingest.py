"""Text exports as bronze tables, with a profile of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.raw import RAW_SCHEMAS, read_export
from ledgerline.sources.storage import create_layers, replace_table


def profile_columns(rows: DataFrame, name: str) -> DataFrame:
    """Per column of ``rows``: number of rows, of values, of distinct values, and of characters in text columns.

    One scan makes a row of each value; equal ones are added up before they are shuffled, so all columns are counted
    exactly at once, and a value that fills a column is one row per task.
    """
    columns = [(name, f.name, f.dataType.typeName() == "string") for f in rows.schema.fields]
    listed = rows.sparkSession.createDataFrame(columns, "table_name string, column_name string, is_text boolean")

    def as_text(field) -> F.Column:
        value = F.col(f"`{field.name}`")
        return (value + 0.0 if field.dataType.typeName() == "double" else value).cast("string")  # one zero, not two

    values = rows.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value")) for f in rows.schema.fields])).alias("v"))
    counted = values.select("v.*").groupBy("column_name", "value").agg(F.count("*").alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("num_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("num_filled"),
        F.count("value").alias("num_distinct"),
        F.sum(F.char_length("value") * F.col("n")).alias("num_chars"),
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("num_rows", "num_filled", "num_distinct")]
    return listed.join(counted, "column_name", "left").select(
        "table_name", "column_name", *numbers, F.when(F.col("is_text"), F.coalesce("num_chars", F.lit(0))).alias("num_chars")
    )


def ingest_text_exports(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """Load the six exports ``<export_dir>/<name>.csv`` into the tables ``bronze.<name>`` and profile their columns.

    A table replaces the earlier one of its name. The profile is taken from the stored tables, so that a damaged load
    shows: compare it with the one of the day before.
    """
    create_layers(spark, root)
    profiles = None
    for name in RAW_SCHEMAS:
        table = replace_table(read_export(spark, f"{export_dir.rstrip('/')}/{name}.csv", name), spark, root, "bronze", name)
        profile = profile_columns(table, name)
        profiles = profile if profiles is None else profiles.union(profile)
    return profiles
