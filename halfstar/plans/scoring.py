"""Batch inference jobs that apply an already fitted model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from halfstar.functions.ratings import is_valid
from halfstar.models.bias_model import BiasModel
from halfstar.models.evaluation import overall_error
from halfstar.models.recommend import recommend
from halfstar.models.storage import load_intervals, load_model
from halfstar.sources.folders import Location
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import StoredTable


def score_requests(
    model_path: Location, requests: DataFrame, catalogue: DataFrame, output: Location
) -> DataFrame:
    """Score every request with a saved model, then write and return the output of ``BiasModel.predict``."""
    spark = requests.sparkSession
    return StoredTable(spark, output).replace(
        load_model(spark, model_path).predict(requests, catalogue)
    )


def score_with_intervals(
    model_path: Location, requests: DataFrame, catalogue: DataFrame, output: Location
) -> DataFrame:
    """Like ``score_requests``, but use ``IntervalModel.predict`` to add prediction intervals from saved margins."""
    spark = requests.sparkSession
    return StoredTable(spark, output).replace(
        load_intervals(spark, model_path).predict(requests, catalogue)
    )


def recommend_and_save(
    model_path: Location,
    ratings: DataFrame,
    catalogue: DataFrame,
    output: Location,
    k: int = 10,
) -> DataFrame:
    """Write each user's top ``k`` recommendations from a saved model, excluding items already in their ``ratings``."""
    spark = ratings.sparkSession
    with scratch_scope(spark):
        return StoredTable(spark, output).replace(
            recommend(load_model(spark, model_path), ratings, catalogue, k)
        )


def validate_model(
    model: BiasModel, holdout: DataFrame, catalogue: DataFrame, output: Location
) -> DataFrame:
    """Write the valid holdout rows with their predictions. Returns ``n``, ``n_skipped`` (invalid rows) and ``rmse``."""
    scored = StoredTable(holdout.sparkSession, output).replace(
        model.predict(holdout.where(is_valid()), catalogue)
    )
    n_skipped = holdout.agg(count_if(~is_valid())).scalar()
    return overall_error(scored).select("n", n_skipped.alias("n_skipped"), "rmse")
