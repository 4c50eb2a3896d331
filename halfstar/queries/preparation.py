"""Tables derived from the rating log for downstream models and teams."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.history import HISTORIES
from halfstar.plans.preparation import (
    write_dense_core,
    write_history_features,
    write_taste_segments,
)
from halfstar.queries import sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import allocate_scratch_folder


def prune_to_dense_core(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply k-core filtering so each remaining user has at least ten distinct items, and vice versa."""
    return write_dense_core(
        Dataset(spark, data_dir).table("ratings"),
        output or allocate_scratch_folder(spark, "core"),
    )


PRUNE_TO_DENSE_CORE_SQL = f"""
    WITH RECURSIVE {sql.TABLES},
    rounds AS (
        SELECT DISTINCT 0 AS step, user_id, item_id, NULL::BIGINT AS n_before FROM train
        UNION ALL
        SELECT step + 1, user_id, item_id, count(*) OVER () FROM rounds
        QUALIFY count(*) OVER () IS DISTINCT FROM n_before
            AND count(*) OVER (PARTITION BY user_id) >= 10 AND count(*) OVER (PARTITION BY item_id) >= 10),
    settled AS (FROM rounds QUALIFY count(*) OVER (PARTITION BY step) = n_before),
    core AS (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n_user_items,
               count(*) OVER (PARTITION BY item_id) AS n_item_users
        FROM settled)
    SELECT user_id, item_id, rating, ts, n_user_items, n_item_users FROM train JOIN core USING (user_id, item_id)"""


def rating_history_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add point-in-time counts and means of strictly earlier ratings: global and by item, user, year and genres."""
    data = Dataset(spark, data_dir)
    return write_history_features(
        data.table("ratings"),
        data.catalogue,
        output or allocate_scratch_folder(spark, "features"),
    )


def _history_features_sql(name: str, keys: list[str]) -> str:
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        f"count(*) OVER {window} AS n_{name}, avg(rating) OVER {window} AS mean_{name}"
    )


RATING_HISTORY_FEATURES_SQL = f"""{sql.WITH_TABLES}
    SELECT user_id, item_id, rating, ts, {_history_features_sql("all", ["true"])},
           {", ".join(map(_history_features_sql, HISTORIES, HISTORIES.values()))}
    FROM train"""


def segment_users_by_taste(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all users into eight segments by their rating residuals for individual genres."""
    data = Dataset(spark, data_dir)
    return write_taste_segments(
        data.table("ratings"),
        data.catalogue,
        output or allocate_scratch_folder(spark, "segments"),
    )
