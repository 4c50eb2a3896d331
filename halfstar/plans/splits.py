"""Create, check and save train, test and validation splits."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators.splits import (
    SplitSettings,
    check_splits,
    count_strata,
    three_way_split,
)
from halfstar.plans.ingest import ingest_files
from halfstar.sources.folders import Folder, Location
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import StoredTable


def save_splits(
    ratings: DataFrame,
    output: Location,
    settings: SplitSettings = SplitSettings(),
    label: Any = None,
) -> DataFrame:
    """Split valid ratings and write them partitioned by ``split``, so each split can be read independently.

    The table is published only if the row count is preserved and every holdout user and item occurs in ``train``.
    """
    strata = count_strata(ratings, settings.validation)
    with scratch_scope(ratings.sparkSession):
        return StoredTable(ratings.sparkSession, output).replace(
            three_way_split(ratings, settings, strata),
            partition_by=["split"],
            label=label,
            check=lambda written: check_splits(written, strata.n_rows),
        )


def split_raw_files(
    spark: SparkSession,
    ratings_path: Location,
    catalogue_path: Location,
    output: Location,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Run ``ingest_files`` followed by ``save_splits``, and return the saved ``splits`` table."""
    ratings = ingest_files(spark, ratings_path, catalogue_path, output)
    return save_splits(ratings, Folder(spark, output) / "splits", settings)


def select_split(splits: DataFrame, name: str) -> DataFrame:
    """Return the rows of one split. On a saved table, partition pruning limits the scan to that split's files."""
    return splits.where(col("split") == name).drop("split")
