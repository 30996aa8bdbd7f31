"""The six raw exports and their declared schemas.

Every export is read with a declared schema, matched by column name, so no pass is
spent on type inference and text such as ``007`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

USER_COLUMNS = (
    ("id", L), ("name", S), ("surname", S), ("phone", S), ("email", S), ("birth_date", S),
    ("country", S), ("city", S), ("postal_code", S), ("address", S), ("state", S),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "transactions_raw": _schema(
        ("id", S), ("card_id", S), ("business_id", S), ("timestamp", T), ("amount", S),
        ("declined", L), ("product_ids", S), ("user_id", L), ("lat", S), ("longitude", S),
        ("ingested_at", T),
    ),
    "companies_raw": _schema(
        ("company_id", S), ("company_name", S), ("phone", S), ("email", S), ("country", S),
        ("website", S),
    ),
    "american_users_raw": _schema(*USER_COLUMNS),
    "european_users_raw": _schema(*USER_COLUMNS),
    "credit_cards_raw": _schema(
        ("id", S), ("user_id", L), ("iban", S), ("pan", S), ("cvv", S), ("track1", S),
        ("track2", S), ("expiring_date", S),
    ),
    "products_raw": _schema(
        ("id", L), ("product_name", S), ("warehouse_id", S), ("price", S), ("weight", D),
        ("colour", S), ("category", S), ("brand", S), ("cost", D), ("launch_date", DateType()),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw export stored as Parquet (``<source_dir>/<name>.parquet``).

    Columns are selected by name in the declared order and cast to the declared
    types, so a file with extra or reordered columns still yields the same frame.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


# Stands for an unquoted empty field while text is read; no export holds it.
_MISSING = "\x00missing\x00"


def read_text(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """Comma-separated text with a header row, every column as text, picked by its name in the header.

    An empty field is NULL and a quoted empty one is empty text. Quotes are doubled inside quoted fields, which may
    span lines, so a file is read by one task; large exports come as many files.
    """
    text = spark.read.options(
        header=True, sep=",", quote='"', escape='"', multiLine=True, lineSep="\n", inferSchema=False, mode="FAILFAST",
        nullValue=_MISSING, emptyValue="",
    ).csv(paths)
    return text.select([F.col(f"`{name}`") for name in columns])


def read_export(spark: SparkSession, paths: str | list[str], name: str) -> DataFrame:
    """A text export in its declared schema (see :func:`read_text`).

    No pass is spent on finding types; a value that does not fit its declared type fails the job (ANSI casts).
    """
    schema = RAW_SCHEMAS[name]
    text = read_text(spark, paths, schema.names)
    return text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
