"""Input tables of a ratings dataset, stored as Parquet under one directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import is_valid
from halfstar.sources.folders import Folder, Location

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
CATALOGUE_SCHEMA = "item_id bigint, title string, genres string"
FEED_SCHEMA = f"{RATING_SCHEMA}, arrived_ts bigint"
REQUEST_SCHEMA = "request_id bigint, user_id bigint, item_id bigint, ts bigint"

# Tables used for training, tuning and final evaluation, respectively.
RATING_TABLES = ("ratings", "test_ratings", "validation_ratings")

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "test_ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "movies": CATALOGUE_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "rating_lines": "line string, delivery string",
    "daily_lines": "line string, delivery string",
    "movie_lines": "line string",
}


class Dataset:
    """A directory with one ``<name>.parquet`` file or subdirectory per input table."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.folder = Folder(spark, path)

    def path(self, table_name: str) -> str:
        return str(self.folder / f"{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        """Read all rows of a table, including invalid ones."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def valid(self, table_name: str) -> DataFrame:
        """Read the valid rows of a rating table without deduplicating."""
        return self.table(table_name).where(is_valid())

    @property
    def train(self) -> DataFrame:
        return self.valid("ratings")

    @property
    def test(self) -> DataFrame:
        return self.valid("test_ratings")

    @property
    def validation(self) -> DataFrame:
        return self.valid("validation_ratings")

    @property
    def catalogue(self) -> DataFrame:
        """The item catalogue, with one row per item; ``item_id`` is unique and non-null."""
        return self.table("movies")
