"""Jobs that derive tables from the rating log for downstream jobs and teams."""

from pyspark.sql import DataFrame

from halfstar.functions.ratings import RATING_COLUMNS, is_valid
from halfstar.models.fitting import BiasFit
from halfstar.models.segments import (
    N_SEGMENTS,
    find_segments,
    compute_genre_preferences,
)
from halfstar.models.terms import FINAL_CHAIN
from halfstar.operators.dense_core import MIN_PARTNERS, dense_core
from halfstar.operators.history import history_features
from halfstar.sources.folders import Folder, Location
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import StoredTable


def write_dense_core(
    ratings: DataFrame, output: Location, min_degree: int = MIN_PARTNERS
) -> DataFrame:
    """Write the valid ratings in the user-item graph's k-core (k = ``min_degree``) and return the saved table."""
    spark = ratings.sparkSession
    valid_ratings = ratings.where(is_valid()).select(*RATING_COLUMNS)
    with scratch_scope(spark):
        return StoredTable(spark, output).replace(dense_core(valid_ratings, min_degree))


def write_history_features(
    ratings: DataFrame, catalogue: DataFrame, output: Location
) -> DataFrame:
    """Write each valid rating with the counts and means of prior ratings, and return the saved table."""
    with scratch_scope(ratings.sparkSession):
        return StoredTable(ratings.sparkSession, output).replace(
            history_features(ratings.where(is_valid()), catalogue)
        )


def write_taste_segments(
    ratings: DataFrame, catalogue: DataFrame, output: Location, k: int = N_SEGMENTS
) -> DataFrame:
    """Segment users by single-genre preferences. Writes the segment ``profiles`` and ``users``; returns ``users``."""
    folder = Folder(ratings.sparkSession, output)
    valid_ratings = ratings.where(is_valid()).select(*RATING_COLUMNS)
    with scratch_scope(folder.spark):
        segments = find_segments(
            compute_genre_preferences(
                BiasFit(valid_ratings).model(FINAL_CHAIN[:2]), valid_ratings, catalogue
            ),
            k,
        )
        StoredTable(folder.spark, folder / "profiles").replace(segments.profiles)
        return StoredTable(folder.spark, folder / "users").replace(segments.users)
