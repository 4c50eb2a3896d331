"""Train, test and validation splits of the rating log, and split diagnostics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.models.diagnostics import term_coverage
from halfstar.models.resampling import repeated_holdout
from halfstar.operators.splits import (
    SplitSettings,
    describe_strata,
    flag_unseen,
    label_splits,
    split_balance,
    stable_split,
    flag_stratified_sample,
)
from halfstar.plans.splits import save_splits
from halfstar.queries import sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import allocate_scratch_folder

SPLITS = SplitSettings()
REPEAT_SEEDS = range(SPLITS.train.seed, SPLITS.train.seed + 5)


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartile strata of the ratings and each stratum's 10% and 70% sample sizes."""
    return describe_strata(
        Dataset(spark, data_dir).train,
        [SPLITS.validation.percent, SPLITS.train.percent],
    )


RATING_STRATA_SQL = f"""{sql.WITH_TABLES},
    intervals AS (
        SELECT (row_number() OVER (ORDER BY edge) - 1)::INT AS stratum, edge AS lo,
               lead(edge, 1, edge) OVER (ORDER BY edge) AS hi
        FROM ({sql.select_quantile_edges("train")}))
    SELECT stratum, lo, hi, count(*) AS n, (n + 9) // 10 AS quota_10, (7 * n + 9) // 10 AS quota_70
    FROM train JOIN intervals ON rating <= hi AND (rating > lo OR stratum = 0) GROUP BY stratum, lo, hi"""


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a seeded stratified sample of exactly 10% of each rating quartile, rounded up."""
    return flag_stratified_sample(
        Dataset(spark, data_dir).train, replace(SPLITS.validation, portable=False)
    )


def split_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move cold-start test rows (user or item unseen in training) to the training set and flag them as ``moved``."""
    data = Dataset(spark, data_dir)
    flagged = flag_unseen(
        label_splits(train=data.train, test=data.test), col("split") == "test"
    )
    holdout = flagged.selectExpr(
        *RATING_COLUMNS, "if(unseen, 'train', 'test') AS split", "unseen AS moved"
    )
    return data.train.selectExpr("*", "'train' AS split", "false AS moved").unionByName(
        holdout
    )


SPLIT_REPAIR_SQL = f"""{sql.WITH_TABLES}
    SELECT user_id, item_id, rating, ts, 'train' AS split, false AS moved FROM train
    UNION ALL
    SELECT user_id, item_id, rating, ts, if(seen, 'test', 'train'), NOT seen FROM (
        SELECT *, user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train) AS seen
        FROM test)"""


def split_three_way(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save reproducible train, test and validation splits and return the rating distribution of each."""
    return split_balance(
        save_splits(
            Dataset(spark, data_dir).train,
            output or allocate_scratch_folder(spark, "splits"),
        )
    )


SPLIT_THREE_WAY_SQL = f"""{sql.WITH_TABLES}, {sql.build_three_way_split_ctes("train")}
    SELECT split, rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
    FROM splits GROUP BY split, rating"""


def approx_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rating log approximately 63/27/10, keeping assignments stable when more ratings are added."""
    return stable_split(Dataset(spark, data_dir).train)


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per model term, the test and validation rows that have no fitted bias and fall back to zero."""
    data = Dataset(spark, data_dir)
    return term_coverage(
        data.train, {"test": data.test, "validation": data.validation}, data.catalogue
    )


HOLDOUT_COVERAGE_SQL = sql.WITH_MODEL + sql.union_all(
    [
        f"""
        SELECT '{holdout}' AS holdout, '{term}' AS term, count(*) AS n, n - count(n_{term}) AS n_missing,
               n_missing / nullif(n, 0) AS share_missing
        FROM {sql.build_scoring_subquery(holdout)}"""
        for holdout in ("test", "validation")
        for term in sql.SWEEPS
    ]
)


def repeated_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the 70/30 split with five seeds to measure the sampling variability of the item-and-user model's RMSE."""
    return repeated_holdout(
        Dataset(spark, data_dir).train,
        [replace(SPLITS.train, seed=seed) for seed in REPEAT_SEEDS],
    )


REPEATED_HOLDOUT_RMSE_SQL = sql.WITH_TABLES + sql.union_all([f"""
        WITH sides AS MATERIALIZED ({sql.repaired(sql.drawn("train", 70, seed), "NOT selected")}),
        kept AS (FROM sides WHERE NOT stays), held AS (FROM sides WHERE stays), {sql.build_model_ctes("kept")}
        SELECT {seed} AS seed, (SELECT n_train FROM overall) AS n_train, count(*) AS n_test,
               {sql.rmse("mu + m + u")} AS rmse
        FROM {sql.build_scoring_subquery("held")}""" for seed in REPEAT_SEEDS])
