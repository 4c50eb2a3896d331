"""Retrain on new raw deliveries and promote the candidate model only if it outperforms the current one."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.models.storage import link_model
from halfstar.operators.audit import delivery_reject_rates
from halfstar.operators.lookup import lookup
from halfstar.plans.ingest import ingest_files
from halfstar.plans.training import fit_and_save
from halfstar.session import create_local_dataframe
from halfstar.sources.folders import Folder, Location, VersionedFolder
from halfstar.sources.raw_files import (
    ACCEPTED,
    REJECTED,
    parse_rating_lines,
    read_deliveries,
)
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import StoredTable

logger = logging.getLogger(__name__)

TRIAL_DELIVERIES = 7

# The candidate must reduce RMSE by more than this to be promoted.
MIN_RMSE_IMPROVEMENT = 1e-9

IN_SERVICE = "in_service"

_COMPARISON_SCHEMA = "model string, n_deliveries bigint, n_train bigint, n_trial bigint, n_cold bigint, rmse double, in_service boolean"


def retrain_and_promote(
    spark: SparkSession,
    ratings_path: Location,
    catalogue_path: Location,
    deliveries_path: Location,
    output: Location,
    trial_deliveries: int = TRIAL_DELIVERIES,
) -> DataFrame:
    """Fit a ``current`` model on history and a ``candidate`` on history plus new deliveries, and serve the better one.

    Deliveries are folders named ``delivery=NAME``. A delivery with no accepted lines or an anomalous reject rate is
    excluded entirely. Of the rest, the last ``trial_deliveries`` by name form the holdout set for evaluating both
    models. Scoring jobs load the selected model from ``in_service``, which always holds a complete model once created.

    Also writes the ``ingest_files`` tables under ``history``, ``rejected_delivery_lines``, ``deliveries`` (reject rate
    and ``role`` per delivery) and ``comparison``, which is returned.
    """
    folder = Folder(spark, output)
    history = ingest_files(
        spark, ratings_path, catalogue_path, folder / "history"
    ).select(*RATING_COLUMNS)
    catalogue = StoredTable(spark, folder / "history" / "catalogue").read()
    with scratch_scope(spark):
        deliveries, accepted = _assign_delivery_roles(
            read_deliveries(spark, deliveries_path), folder, trial_deliveries
        )
        holdout, new_ratings = (
            accepted.where(col("role") == role).select(*RATING_COLUMNS)
            for role in ("trial", "training")
        )
        n_train_deliveries = deliveries.where("role = 'training'").count()

        scores = {}
        for name, n_deliveries, ratings in (
            ("current", 0, history),
            ("candidate", n_train_deliveries, history.union(new_ratings)),
        ):
            model = fit_and_save(ratings, catalogue, folder / name)
            if not VersionedFolder(spark, folder / IN_SERVICE).versions():
                link_model(spark, folder, name, IN_SERVICE)
            metric_exprs = (
                "count(*)",
                "count_if(cold_user OR cold_item)",
                "sqrt(avg(pow(pred - rating, 2)))",
            )
            scores[name] = (
                n_deliveries,
                model.n_train,
                *model.predict(holdout, catalogue).selectExpr(*metric_exprs).first(),
            )

    current_rmse = scores["current"][-1]
    candidate_rmse = scores["candidate"][-1]
    best_name = (
        "candidate"
        if current_rmse is not None
        and candidate_rmse < current_rmse - MIN_RMSE_IMPROVEMENT
        else "current"
    )
    logger.info(
        "the trial's error is %s before and %s after retraining; serving the %s model",
        current_rmse,
        candidate_rmse,
        best_name,
    )
    link_model(spark, folder, best_name, IN_SERVICE)
    rows = [(name, *metrics, name == best_name) for name, metrics in scores.items()]
    return StoredTable(spark, folder / "comparison").replace(
        create_local_dataframe(spark, rows, _COMPARISON_SCHEMA)
    )


def _assign_delivery_roles(
    raw_lines: DataFrame, folder: Folder, trial_deliveries: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deliveries and their accepted lines, each with a ``role``: ``held_back``, ``training`` or ``trial``."""
    lines = materialize(
        parse_rating_lines(raw_lines).withColumn(
            "line", when(expr(REJECTED), col("line"))
        )
    )
    rejected = lines.where(REJECTED).select("delivery", "line", "reason")
    StoredTable(folder.spark, folder / "rejected_delivery_lines").replace(rejected)

    is_usable = expr("n_rejected < n_lines AND NOT flagged")
    recency_rank = row_number().over(
        Window.partitionBy(is_usable).orderBy(desc("delivery"))
    )
    role = (
        when(~is_usable, "held_back")
        .when(recency_rank <= trial_deliveries, "trial")
        .otherwise("training")
    )
    deliveries_table = StoredTable(folder.spark, folder / "deliveries")
    roles = deliveries_table.replace(
        delivery_reject_rates(lines).withColumn("role", role)
    )
    return roles, lookup(
        lines.where(ACCEPTED), roles.select("delivery", "role"), ["delivery"]
    )
