"""The latest-version transaction table, kept by merging batches by transaction id.

The table lies in buckets by a hash of the id. A batch rewrites the buckets of its own ids and leaves the files of
all others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.journal import Entry
from ledgerline.sources.staged import StagedTables
from ledgerline.sources.storage import write_day_partitioned

BUCKETS = 64
COLUMNS = (
    "transaction_id string, amount double, timestamp timestamp, lat double, longitude double, product_ids array<bigint>, "
    "user_id bigint, card_id string, business_id string, declined bigint, ingested_at timestamp"
)
_STORED = f"{COLUMNS}, tied boolean, bucket int"


def _newest(rows: DataFrame, *above: str) -> DataFrame:
    """The rows of each id with its greatest ``ingested_at``, exact repeats once; ``tied`` where they differ.

    Ids have at most a few versions, so the windows never concentrate work on one task. Repeats share their id, so one
    shuffle serves all steps. Rows that already lie by columns ``above`` the id, which follow from it, need none.
    """
    ids = Window.partitionBy(*above, "transaction_id")
    newest = F.rank().over(ids.orderBy(F.col("ingested_at").desc()))
    top = rows.withColumn("place", newest).where("place = 1").drop("place").dropDuplicates()
    return top.withColumn("tied", F.count("*").over(ids) > 1)


def _untied(rows: DataFrame) -> DataFrame:
    failure = F.raise_error(F.concat(F.lit("conflicting rows for transaction id "), F.col("transaction_id"))).cast("boolean")
    return rows.where(F.when(F.col("tied"), failure).otherwise(F.lit(True))).drop("tied")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: its row with the greatest ``ingested_at``.

    Two different rows sharing the greatest ``ingested_at`` make the job fail, since neither can be preferred.
    """
    return _untied(_newest(rows))


class LatestTransactions(StagedTables):
    """The latest version of each transaction under ``root``. The number of buckets is fixed when the table is made."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS) -> None:
        super().__init__(spark, root)
        if not self._beginning():
            folder = f"{self.root}/rows"
            write_day_partitioned(spark.createDataFrame([], _STORED), folder, "bucket", num_partitions=1)
            self.journal.add("created", str(buckets), folder)

    def _beginning(self) -> Entry | None:
        return self.journal.last("created")

    def _put_in_place(self, change: Entry) -> None:
        rows = self.spark.read.schema(_STORED).parquet(change.folder)  # each file has whole buckets
        laid_out = rows.sortWithinPartitions("bucket", "transaction_id").write.mode("overwrite").partitionBy("bucket")
        laid_out.option("partitionOverwriteMode", "dynamic").parquet(self._beginning().folder)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("transaction_id"), F.lit(int(self._beginning().subject))).cast("int")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_STORED).parquet(self._beginning().folder)

    def read(self) -> DataFrame:
        """The table; fails where the newest rows of an id differ."""
        rows = _untied(self._stored())
        return rows.select(*[c for c in rows.columns if c != "bucket"])

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge clean rows with ``ingested_at``; False where the batch was merged before.

        A stored row gives way only to one with a later ``ingested_at``, so batches may come in any order. Different
        rows with the same one are both kept until a later row replaces them.
        """
        batch = batch.withColumn("bucket", self._bucket())

        def content() -> DataFrame:
            touched = [row[0] for row in batch.select("bucket").distinct().collect()]  # at most the number of buckets
            rows = self._stored().where(F.col("bucket").isin(touched)).drop("tied").unionByName(batch)
            return _newest(rows.repartition("bucket"), "bucket")

        return self.change(batch_id, content)

    def merge_nights(self, rows: DataFrame, through: str | None = None) -> str | None:
        """Merge the nightly batches (rows by UTC date of ``ingested_at``) not yet merged, up to the date ``through``.

        All open nights are merged in one pass, which equals merging them one by one. Gives the last night merged,
        after which the next run goes on.
        """
        night, last = F.to_date("ingested_at"), max(self.applied(), default=None)
        if last is not None:
            rows = rows.where(night > F.lit(last).cast("date"))
        if through is not None:
            rows = rows.where(night <= F.lit(through).cast("date"))
        newest = rows.agg(F.max(night).cast("string")).first()[0]
        if newest is None:
            return last
        self.merge(rows, newest)
        return newest
