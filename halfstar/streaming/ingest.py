"""Streaming ingestion of ratings from raw file deliveries and the live feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_add, unix_date, when, zeroifnull

from halfstar.functions.ratings import (
    RATING_COLUMNS,
    SECONDS_PER_DAY,
    is_valid,
    to_utc_date,
)
from halfstar.operators.cleaning import with_catalogue
from halfstar.sources.folders import Folder, Location
from halfstar.sources.raw_files import ACCEPTED, REJECTED, parse_rating_lines
from halfstar.sources.tables import PartitionedTable, StoredTable
from halfstar.streaming.batches import (
    FILES_PER_BATCH,
    create_file_stream_reader,
    run_micro_batches,
)

MAX_DELAY_SECONDS = 7 * SECONDS_PER_DAY


def feed_rejection_reason(max_delay: int = MAX_DELAY_SECONDS) -> Column:
    """Return a feed row's rejection reason: ``invalid``, ``late`` or null. Uses only the row, never the clock."""
    return when(~is_valid(), "invalid").when(
        col("arrived_ts") > try_add("ts", lit(max_delay)), "late"
    )


class DeliveryLoader:
    """Loads raw rating files from ``delivery=<name>`` partitions into the ``ratings`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, output: Location):
        self.folder = Folder(spark, output)
        self.ratings = StoredTable(spark, self.folder / "ratings")
        self.quarantine = StoredTable(spark, self.folder / "quarantine")

    def run(
        self,
        landing_path: Location,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> None:
        reader = create_file_stream_reader(
            self.folder.spark, "line string, delivery string", files_per_batch
        )
        lines = reader.text(str(landing_path)).fillna("", "delivery")
        outputs = [
            (
                self.ratings,
                lambda batch_df: batch_df.where(ACCEPTED).select(
                    "delivery", *RATING_COLUMNS
                ),
            ),
            (
                self.quarantine,
                lambda batch_df: batch_df.where(REJECTED).select(
                    "delivery", "line", "reason"
                ),
            ),
        ]
        run_micro_batches(
            parse_rating_lines(lines), outputs, self.folder / "checkpoint", interval
        )

    def summary(self) -> DataFrame:
        """Return load statistics for each delivery, for reconciliation with its supplier."""
        lines = self.ratings.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("delivery").agg(
            count("rating").alias("n_accepted"),
            count("reason").alias("n_rejected"),
            zeroifnull(F.sum("rating")).alias("rating_sum"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )


class FeedLoader:
    """Appends deduplicated live ratings to the six-column ``ratings`` table and rejected rows to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, output: Location, max_delay: int = MAX_DELAY_SECONDS
    ):
        self.folder = Folder(spark, output)
        self.max_delay = max_delay
        self.ratings = PartitionedTable(
            spark, self.folder / "ratings", unix_date(to_utc_date())
        )
        self.quarantine = StoredTable(spark, self.folder / "quarantine")

    def run(
        self, feed: DataFrame, catalogue: DataFrame, interval: str | None = None
    ) -> None:
        outputs = [
            (
                self.ratings,
                lambda batch_df: with_catalogue(
                    self._unseen(batch_df.where(ACCEPTED)), catalogue
                ),
            ),
            (self.quarantine, lambda batch_df: batch_df.where(REJECTED)),
        ]
        validated_df = feed.withColumn("reason", feed_rejection_reason(self.max_delay))
        run_micro_batches(validated_df, outputs, self.folder / "checkpoint", interval)

    def _unseen(self, accepted_df: DataFrame) -> DataFrame:
        """Return the distinct ratings that are not already in the table.

        A redelivered rating has the same ``ts`` as the original, so only the batch's UTC date partitions are read.
        There are few of these: valid timestamps span fewer than 25,000 days, and accepted rows are recent.
        """
        ratings = accepted_df.select(*RATING_COLUMNS).distinct()
        if not self.ratings.exists():
            return ratings
        partition_days = [
            day for (day,) in accepted_df.select(self.ratings.part).distinct().collect()
        ]
        return ratings.join(
            self.ratings.read_parts(partition_days), list(RATING_COLUMNS), "left_anti"
        )
