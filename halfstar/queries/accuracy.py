"""Accuracy of models fitted on the rating log, measured on held-out ratings. Predictions are never clipped."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import diagnostics, evaluation
from halfstar.models.fitting import BiasFit
from halfstar.models.resampling import backtest
from halfstar.models.terms import TERMS, partly_shrunk_chain
from halfstar.plans.scoring import validate_model
from halfstar.queries import sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import allocate_scratch_folder

MODEL_NAMES = ["mean", "item", "user", "item_year", "user_genre"]


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model, which predicts the mean training rating, on the test set."""
    data = Dataset(spark, data_dir)
    return evaluation.mean_baseline(data.train, data.test)


MODEL_MEAN_SQL = f"""{sql.WITH_MODEL}
    SELECT n_train, mu, count(rating) AS n_test, {sql.rmse("mu")} AS rmse
    FROM overall LEFT JOIN test ON true GROUP BY n_train, mu"""


def predict_nested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating under each of the five nested plain models."""
    data = Dataset(spark, data_dir)
    return evaluation.nested_predictions(BiasFit(data.train, data.catalogue), data.test)


PREDICT_NESTED_MODELS_SQL = f"""{sql.WITH_MODEL}
    SELECT user_id, item_id, rating, ts, mu AS pred_mean, pred_mean + m0 AS pred_item, pred_item + u0 AS pred_user,
           pred_user + y0 AS pred_item_year, pred_item_year + g0 AS pred_user_genre
    FROM {sql.build_scoring_subquery("test")}"""


def model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five nested plain models by test error and by their gain over predicting the mean."""
    data = Dataset(spark, data_dir)
    return evaluation.evaluate_unregularized_steps(
        BiasFit(data.train, data.catalogue), data.test
    )


MODEL_LADDER_SQL = sql.WITH_MODEL + sql.union_all(
    [
        f"""
        SELECT {step} AS step, '{name}' AS model, count(*) AS n, {sql.rmse(prediction)} AS rmse,
               if({sql.rmse("mu")} > 1e-12, 1 - rmse / {sql.rmse("mu")}, NULL) AS gain
        FROM {sql.build_scoring_subquery("test")}"""
        for step, (name, prediction) in enumerate(
            zip(MODEL_NAMES, sql.PLAIN_PREDICTIONS), 1
        )
    ]
)


def model_ladder_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's test RMSE with one, two, three and all four of its bias terms regularized."""
    data = Dataset(spark, data_dir)
    return evaluation.evaluate_shrinkage_steps(
        BiasFit(data.train, data.catalogue), data.test
    )


MODEL_LADDER_REG_SQL = sql.WITH_MODEL + sql.union_all([f"""
        SELECT {step} AS step, '{MODEL_NAMES[step]}' AS model, count(*) AS n,
               {sql.rmse(sql.PARTLY_SHRUNK_PREDICTIONS[step])} AS rmse
        FROM {sql.build_scoring_subquery("test")}""" for step in range(1, 5)])


def compare_bias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default chain, whose residuals use the unregularized item bias, with a fully regularized one."""
    data = Dataset(spark, data_dir)
    return evaluation.compare_chains(BiasFit(data.train, data.catalogue), data.test)


COMPARE_BIAS_CHAINS_SQL = sql.WITH_TABLES + sql.union_all(
    [
        f"""
        WITH {sql.build_model_ctes(subtracted=item_bias_col)}
        SELECT '{name}' AS chain, unnest([1, 2, 3, 4]) AS n_terms,
               unnest([{sql.rmse("mu + m")}, {sql.rmse("mu + m + u")}, {sql.rmse("mu + m + u + y")}, {sql.rmse()}])
                   AS rmse
        FROM {sql.build_scoring_subquery("test")}"""
        for name, item_bias_col in [("default", "m0"), ("all_shrunk", "m")]
    ]
)


def shrinkage_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether regularizing each additional bias term gives a statistically significant drop in test error."""
    data = Dataset(spark, data_dir)
    chains = [
        partly_shrunk_chain(n_regularized) for n_regularized in range(len(TERMS) + 1)
    ]
    return evaluation.paired_gains(
        BiasFit(data.train, data.catalogue), data.test, chains
    )


SHRINKAGE_GAIN_SIGNIFICANCE_SQL = sql.WITH_MODEL + sql.union_all([f"""
        SELECT {step} AS step, count(*) AS n, avg(d) AS mean_gain, stddev_samp(d) / sqrt(n) AS std_error,
               coalesce(mean_gain > 1.96 * std_error + 1e-12, false) AS significant
        FROM (SELECT pow({sql.PARTLY_SHRUNK_PREDICTIONS[step - 1]} - rating, 2)
                     - pow({sql.PARTLY_SHRUNK_PREDICTIONS[step]} - rating, 2) AS d
              FROM {sql.build_scoring_subquery("test")})""" for step in range(1, 5)])


def validate_final_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the final model once on the validation set and save every scored row."""
    data = Dataset(spark, data_dir)
    model = BiasFit(data.train, data.catalogue).model()
    holdout = data.table("validation_ratings")
    return validate_model(
        model,
        holdout,
        data.catalogue,
        output or allocate_scratch_folder(spark, "validation"),
    )


VALIDATE_FINAL_MODEL_SQL = f"""{sql.WITH_MODEL}
    SELECT count(*) AS n, (SELECT count(*) FROM validation_ratings) - count(*) AS n_skipped, {sql.rmse()} AS rmse
    FROM {sql.build_scoring_subquery("validation")}"""


def rmse_by_item_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unregularized item-and-user model's test RMSE per item, null if any of its predictions is missing."""
    data = Dataset(spark, data_dir)
    return diagnostics.strict_errors_by_item(BiasFit(data.train), data.test)


RMSE_BY_ITEM_STRICT_SQL = f"""{sql.WITH_MODEL}
    SELECT item_id, count(*) AS n, count(*) - count(n_item + n_user) AS n_unscored,
           if(n_unscored = 0, {sql.rmse("mu + m0 + u0")}, NULL) AS rmse
    FROM {sql.build_scoring_subquery("test")} GROUP BY item_id"""


def rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the final model's validation error by rating year and by genre string."""
    data = Dataset(spark, data_dir)
    return diagnostics.errors_by_segment(
        BiasFit(data.train, data.catalogue).predict(data.validation)
    )


RMSE_BY_SEGMENT_SQL = sql.WITH_MODEL + sql.union_all(
    [
        f"""
        SELECT '{dimension}' AS dimension, {segment} AS segment, count(*) AS n, avg(pred - rating) AS mean_error,
               {sql.rmse()} AS rmse
        FROM {sql.build_scoring_subquery("validation")} GROUP BY segment"""
        for dimension, segment in [
            ("year", "year_rated::VARCHAR"),
            ("genres", "genres"),
            ("all", "'all'"),
        ]
    ]
)


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unregularized and final models' validation RMSE by user and item training rating counts."""
    data = Dataset(spark, data_dir)
    return diagnostics.errors_by_support(
        BiasFit(data.train, data.catalogue), data.validation
    )


RMSE_BY_SUPPORT_SQL = f"""{sql.WITH_MODEL}
    SELECT CASE WHEN n_user >= 100 THEN 'many' WHEN n_user >= 11 THEN 'some' WHEN n_user >= 1 THEN 'few'
                ELSE 'unseen' END AS user_band,
           CASE WHEN n_item >= 100 THEN 'many' WHEN n_item >= 11 THEN 'some' WHEN n_item >= 1 THEN 'few'
                ELSE 'unseen' END AS item_band,
           count(*) AS n, {sql.rmse(sql.PLAIN_PREDICTIONS[-1])} AS rmse_plain, {sql.rmse()} AS rmse_shrunk
    FROM {sql.build_scoring_subquery("validation")} GROUP BY user_band, item_band"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final model's predictions with actual validation ratings in half-star bins."""
    data = Dataset(spark, data_dir)
    return diagnostics.calibration(
        BiasFit(data.train, data.catalogue).predict(data.validation)
    )


PREDICTION_CALIBRATION_SQL = f"""{sql.WITH_MODEL}
    SELECT floor(2 * pred + 1e-9)::INT AS band, count(*) AS n, avg(pred) AS mean_pred, avg(rating) AS mean_rating,
           {sql.rmse()} AS rmse, {sql.rmse("least(5, greatest(0.5, pred))")} AS rmse_clipped
    FROM {sql.build_scoring_subquery("validation")} GROUP BY band"""


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an item-and-user model on each year of the rating log, training on all earlier years."""
    return backtest(Dataset(spark, data_dir).train)


BACKTEST_BY_YEAR_SQL = f"""{sql.WITH_TABLES},
    past AS (
        SELECT later.year_rated, user_id, item_id, rating, avg(rating) OVER (PARTITION BY later.year_rated) AS mu
        FROM train JOIN (SELECT DISTINCT year_rated FROM train) later ON train.year_rated < later.year_rated),
    overall AS (SELECT year_rated, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY year_rated),
    by_item AS (
        SELECT year_rated, item_id, avg(rating - mu) AS m0, sum(rating - mu) / (count(*) + 2) AS m
        FROM past GROUP BY year_rated, item_id),
    by_user AS (
        SELECT year_rated, user_id, sum(rating - mu - m0) / (count(*) + 5) AS u
        FROM past JOIN by_item USING (year_rated, item_id) GROUP BY year_rated, user_id)
    SELECT year_rated, n_train, count(*) AS n_test, count(*) - count(m + u) AS n_cold, {sql.rmse("mu")} AS rmse_mean,
           {sql.rmse("mu + coalesce(m, 0) + coalesce(u, 0)")} AS rmse_model
    FROM train JOIN overall USING (year_rated) LEFT JOIN by_item USING (year_rated, item_id)
         LEFT JOIN by_user USING (year_rated, user_id)
    GROUP BY year_rated, n_train"""
