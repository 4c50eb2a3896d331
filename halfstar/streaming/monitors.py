"""Incremental streaming statistics. Counts and sums are stored; means and errors are derived at read time."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, expr, lit, sequence

from halfstar.functions.ratings import is_valid, to_utc_date
from halfstar.models.bias_model import BiasModel
from halfstar.models.storage import load_model, save_model
from halfstar.models.terms import USER, USER_GENRE, Shrinkage
from halfstar.operators.cleaning import with_genre_key
from halfstar.sources.folders import Folder, Location
from halfstar.streaming.batches import run_micro_batches, create_totals_table
from halfstar.streaming.ingest import MAX_DELAY_SECONDS, feed_rejection_reason


def _aggregate_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


class ItemBiasMonitor:
    """Tracks each item's rating count, mean and regularised bias across historical and live ratings."""

    def __init__(self, spark: SparkSession, output: Location):
        self.folder = Folder(spark, output)
        self.totals = create_totals_table(
            spark, self.folder / "item_totals", ["item_id"]
        )

    def run(
        self, history: DataFrame, feed: DataFrame, interval: str | None = None
    ) -> None:
        """Update item totals from the feed. ``history`` is only read on the first run, to initialise them."""

        def aggregate_by_item(ratings: DataFrame) -> DataFrame:
            return _aggregate_rating_totals(ratings.where(is_valid()), "item_id")

        if not self.totals.exists():
            self.totals.replace(aggregate_by_item(history))
        run_micro_batches(
            feed,
            [(self.totals, aggregate_by_item)],
            self.folder / "checkpoint",
            interval,
        )

    def read(self, lam: float = Shrinkage().item) -> DataFrame:
        """Return item statistics. Biases are not stored, as each new rating shifts the global mean and every bias."""
        totals = self.totals.read()
        global_mean = totals.selectExpr("sum(total) / sum(n)").scalar()
        n, total = col("n"), col("total")
        bias = (total - n * global_mean) / (n + lam)
        return totals.select(
            "item_id", "n", (total / n).alias("mean_rating"), bias.alias("b_shrunk")
        )


class UserBiasMonitor:
    """Tracks each user's regularised bias across a model's training data and subsequent live ratings.

    The global mean and item biases are frozen, so a rating only affects its own user. Historical ratings are never
    read: each user's total is reconstructed from the count and bias stored in the model.
    """

    def __init__(self, spark: SparkSession, output: Location):
        self.folder = Folder(spark, output)
        self.totals = create_totals_table(
            spark, self.folder / "user_totals", ["user_id"]
        )

    def run(
        self, model_path: Location, feed: DataFrame, interval: str | None = None
    ) -> None:
        """Update user totals. The first run snapshots the model tables it needs, so later refits have no effect."""
        spark = self.folder.spark
        if not self.totals.exists():
            source_model = load_model(spark, model_path)
            tables = {
                term: table
                for term, table in source_model.tables.items()
                if term != USER_GENRE
            }
            save_model(
                spark, replace(source_model, tables=tables), self.folder / "model"
            )
            total = col("bias") * (col("n") + source_model.shrinkage[USER])
            self.totals.replace(
                tables[USER].select(
                    "user_id", "n", expr("0L AS n_feed"), total.alias("total")
                )
            )
        model = load_model(spark, self.folder / "model")

        def get_deltas(batch_df: DataFrame) -> DataFrame:
            return model.user_residuals(batch_df).selectExpr(
                "user_id", "1L AS n", "1L AS n_feed", "residual AS total"
            )

        run_micro_batches(
            feed.where(is_valid()),
            [(self.totals, get_deltas)],
            self.folder / "checkpoint",
            interval,
        )

    def read(self) -> DataFrame:
        """Return ``user_id``, the total rating count ``n``, the live rating count ``n_feed``, and ``b_shrunk``."""
        lam = load_model(self.folder.spark, self.folder / "model").shrinkage[USER]
        return self.totals.read().selectExpr(
            "user_id", "n", "n_feed", f"total / (n + {float(lam)!r}D) AS b_shrunk"
        )


class DailyErrorMonitor:
    """Tracks a fixed model's error on live ratings by UTC event date. Late ratings update their original date."""

    def __init__(self, spark: SparkSession, output: Location):
        self.folder = Folder(spark, output)
        self.totals = create_totals_table(
            spark, self.folder / "daily_totals", ["rated_on"]
        )

    def run(
        self,
        model: BiasModel,
        feed: DataFrame,
        catalogue: DataFrame,
        interval: str | None = None,
    ) -> None:
        def sum_errors(batch_df: DataFrame) -> DataFrame:
            grouped_by_day = model.predict(batch_df, catalogue).groupBy(
                to_utc_date().alias("rated_on")
            )
            return grouped_by_day.agg(
                count("*").alias("n"),
                expr("count_if(cold_user OR cold_item) AS n_cold"),
                expr("sum(pred - rating) AS error_sum"),
                expr("sum(pow(pred - rating, 2)) AS squared_error_sum"),
            )

        run_micro_batches(
            feed.where(is_valid()),
            [(self.totals, sum_errors)],
            self.folder / "checkpoint",
            interval,
        )

    def read(self) -> DataFrame:
        error_metrics = [
            "error_sum / n AS mean_error",
            "sqrt(squared_error_sum / n) AS rmse",
        ]
        return self.totals.read().selectExpr("rated_on", "n", "n_cold", *error_metrics)


class GenrePopularityMonitor:
    """Tracks rating count and mean per genre string over sliding windows of whole UTC days, with a one-day slide."""

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        window_days: int = 7,
        max_delay: int = MAX_DELAY_SECONDS,
    ):
        self.folder = Folder(spark, output)
        self.window_days = window_days
        self.max_delay = max_delay
        self.totals = create_totals_table(
            spark, self.folder / "window_totals", ["window_start", "genres"]
        )

    def run(
        self, feed: DataFrame, catalogue: DataFrame, interval: str | None = None
    ) -> None:
        def get_window_deltas(batch_df: DataFrame) -> DataFrame:
            # Pre-aggregate by day so that daily totals, not individual ratings, are exploded across windows.
            daily_df = _aggregate_rating_totals(
                with_genre_key(batch_df, catalogue).withColumn("day", to_utc_date()),
                "day",
                "genres",
            )
            exploded_df = daily_df.withColumn(
                "age", explode(sequence(lit(0), lit(self.window_days - 1)))
            )
            return exploded_df.select(
                date_sub("day", "age").alias("window_start"), "genres", "n", "total"
            )

        accepted_df = feed.where(feed_rejection_reason(self.max_delay).isNull())
        run_micro_batches(
            accepted_df,
            [(self.totals, get_window_deltas)],
            self.folder / "checkpoint",
            interval,
        )

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "window_start", "genres", "n", "total / n AS mean_rating"
        )
