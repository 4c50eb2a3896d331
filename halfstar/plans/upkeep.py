"""Incremental updates to stored tables and models between full refits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from halfstar.errors import MissingOutputError
from halfstar.functions.ratings import RATING_COLUMNS, is_valid
from halfstar.models.storage import extend_model, load_model
from halfstar.models.terms import USER
from halfstar.sources.folders import Location
from halfstar.sources.tables import KeyedTable

USER_ITEM_KEYS = ["user_id", "item_id"]


class LatestRatings:
    """A stored table with the latest rating for each user-item pair.

    The row with the greatest ``ts`` is kept, with ties broken by the higher rating, so merges are idempotent and
    order-independent. ``status`` is relative to the initial snapshot: ``unchanged``, ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.table = KeyedTable(spark, path, USER_ITEM_KEYS, _latest_per_pair)

    def start_from(self, ratings: DataFrame) -> None:
        self.table.replace(_latest_per_pair(_with_status(ratings, "unchanged")))

    def merge(self, ratings: DataFrame) -> None:
        if not self.table.exists():
            raise MissingOutputError(f"no starting table at {self.table.folder}")
        self.table.upsert(_with_status(ratings, "inserted"))

    def merge_by_arrival(self, feed: DataFrame, n_batches: int) -> None:
        """Merge a backlog in batches that each cover an equal span of ``arrived_ts``."""
        min_ts, max_ts = feed.agg(F.min("arrived_ts"), F.max("arrived_ts")).first()
        if min_ts is not None:
            span = (max_ts - min_ts) // n_batches + 1
            for start_ts in range(min_ts, max_ts + 1, span):
                self.merge(
                    feed.where(
                        col("arrived_ts").between(
                            start_ts, min(start_ts + span - 1, max_ts)
                        )
                    )
                )

    def read(self) -> DataFrame:
        return self.table.read()


def _with_status(ratings: DataFrame, status: str) -> DataFrame:
    return ratings.where(is_valid()).select(
        *RATING_COLUMNS, lit(status).alias("status")
    )


def _latest_per_pair(rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user-item pair.

    An initial snapshot row takes precedence over an identical new row. A pair stays ``inserted`` only if it was not in
    the initial snapshot.
    """
    pairs = rows.groupBy(USER_ITEM_KEYS).agg(
        expr("max(struct(ts, rating, status = 'unchanged' AS original)) AS latest"),
        expr("bool_and(status = 'inserted') AS is_new"),
    )
    status = (
        when(col("latest.original"), "unchanged")
        .when(col("is_new"), "inserted")
        .otherwise("updated")
    )
    return pairs.select(
        *USER_ITEM_KEYS, "latest.rating", "latest.ts", status.alias("status")
    )


def fold_in_users(model_path: Location, ratings: DataFrame) -> DataFrame:
    """Add biases for new users in ``ratings`` to a saved model, and return the added ``user_id, n, bias`` rows.

    Existing users' biases are unchanged, so the update is idempotent.
    """
    spark = ratings.sparkSession
    new_biases = load_model(spark, model_path).new_user_biases(
        ratings.where(is_valid())
    )
    return extend_model(spark, model_path, USER, new_biases)
