"""Warehouse storage: layer namespaces, replaced tables, day-partitioned tables, CSV export.

Tables are Parquet folders under one storage root, registered in the session
catalog as ``<layer>.<name>`` so SQL users can query them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")
CODEC = "zstd"  # payments take about a quarter to a third less room than with Spark's default


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def create_layers(spark: SparkSession, root: str, layers: tuple[str, ...] = LAYERS) -> None:
    """Create one namespace per layer, located under ``root``."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}'")

def replace_table(
    df: DataFrame,
    spark: SparkSession,
    root: str,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet table ``<layer>.<name>``, replacing any earlier version.

    The old files are replaced whole by Spark's overwrite commit; the schema may change
    between runs.  Returns the stored table read back.
    """
    path = table_path(root, layer, name)
    writer = df.write.mode("overwrite").format("parquet").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    qualified = f"{layer}.{name}"
    if spark.catalog.databaseExists(layer):
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {qualified}")
    return spark.read.parquet(path)


def name_table(spark: SparkSession, layer: str, name: str, path: str, schema: str, partition: str) -> None:
    """Let ``<layer>.<name>`` stand for the partitioned Parquet folder ``path``; its files stay as they are."""
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
    spark.sql(f"CREATE TABLE {layer}.{name} ({schema}) USING parquet PARTITIONED BY ({partition}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{layer}.{name}")


BYTES_PER_TASK = 32 << 20  # of compressed files; sorted rows take about ten times as much memory


def write_tasks(spark: SparkSession, size: int | str) -> int:
    """How many tasks write a table of ``size`` bytes, or one as large as the folder ``size``.

    At least as many as the session shuffles with, since small tables with many folders are slow to write too.
    """
    if isinstance(size, str):
        fs, path = _fs(spark, size)
        size = fs.getContentSummary(path).getLength()
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_TASK))


def write_day_partitioned(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_col: str | None = None,
    tiebreak_col: str | None = None,
    num_partitions: int | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write one folder per date with rows sorted by ``cluster_col`` inside each date.

    Rows are range-partitioned on (date, cluster key, tie-breaker), so a large day is
    split over several tasks and a hot key over several files, while each file still
    covers a narrow, sorted key range that Parquet statistics can skip.
    """
    keys = [date_col] + [c for c in (cluster_col, tiebreak_col) if c]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    writer = laid_out.write.mode(mode).format("parquet").option("compression", CODEC).partitionBy(date_col)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def export_csv(df: DataFrame, path: str, order_by: list) -> None:
    """Write a CSV folder with a header row, quoting values so they read back unchanged.

    Array columns are joined with commas first, since CSV has no array type.  Rows are
    globally sorted by ``order_by``; the part files keep that order.  NULL is written as an
    empty field and an empty string as a quoted one; :func:`ledgerline.sources.raw.read_text`
    reads both back as they were.
    """
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(field.name), ",").alias(field.name))
        else:
            cols.append(F.col(field.name))
    (
        df.select(cols)
        .orderBy(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def folder_state(spark: SparkSession, path: str) -> tuple[str, int]:
    """A text that changes when the files under ``path`` are replaced, and their size in bytes."""
    fs, hpath = _fs(spark, path)
    size = int(fs.getContentSummary(hpath).getLength())
    return f"{path} {size} {fs.getFileStatus(hpath).getModificationTime()}", size


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its job commit left ``_SUCCESS``.

    A write stopped part way leaves no marker (its files sit under ``_temporary`` or the
    folder is incomplete), so readers and restarts treat it as absent.
    """
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath.suffix("/_SUCCESS")))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of a Spark write from ``source`` into the folder ``target``; may be repeated after a stop.

    A file appears under ``target`` whole or not at all, so one that is there already was moved before.
    """
    fs, hsource = _fs(spark, source)
    _, htarget = _fs(spark, target)
    for name in list_children(spark, source):
        moved = htarget.suffix(f"/{name}")
        if name.startswith("part-") and not fs.exists(moved) and not fs.rename(hsource.suffix(f"/{name}"), moved):
            raise OSError(f"cannot move {name} from {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
