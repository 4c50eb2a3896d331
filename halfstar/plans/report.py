"""Build report metrics and tables from a saved run.

A saved run is a folder with the tables ``splits`` and ``scores`` and a ``plain_model``, all with the same label.
It is written by ``run_study``, or by ``save_run`` for pre-split tables. Reporting never fits or scores a model.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from halfstar.errors import MissingOutputError
from halfstar.functions.ratings import genre_key
from halfstar.models.evaluation import TERM_NAMES, TIE_TOLERANCE, score_chains
from halfstar.models.fitting import BiasFit
from halfstar.models.gathering import join_catalogue
from halfstar.models.storage import load_model, save_model
from halfstar.models.terms import UNREGULARIZED_CHAIN, chain_prefixes
from halfstar.operators.splits import label_splits
from halfstar.operators.summaries import (
    POPULAR_GENRE_COUNT,
    compute_histogram,
    compute_item_shares,
    profile,
    rank_genres,
    compute_rating_stats,
    compute_user_shares,
)
from halfstar.session import run_concurrently
from halfstar.sources.folders import Folder, Location, VersionedFolder
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import StoredTable

MODEL_NAMES = ["mean", *TERM_NAMES]


def save_run(
    train: DataFrame, test: DataFrame, catalogue: DataFrame, output: Location
) -> None:
    """Fit the unregularized model on valid training ratings and save it with both splits and its test scores."""
    spark = train.sparkSession
    run_id = uuid.uuid4().hex
    folder = Folder(spark, output)
    combined = label_splits(train=train, test=test)
    is_test = col("split") == "test"
    enriched = join_catalogue(
        combined.withColumn("split", is_test.cast("long")), catalogue
    )
    splits = enriched.withColumn(
        "split", when(col("split") == 1, "test").otherwise("train")
    )
    StoredTable(spark, folder / "splits").replace(
        splits, partition_by=["split"], label=run_id
    )
    with scratch_scope(spark):
        fit = BiasFit(train, catalogue)
        save_model(
            spark, fit.model(UNREGULARIZED_CHAIN), folder / "plain_model", run_id
        )
        chains = chain_prefixes(UNREGULARIZED_CHAIN)
        scores = score_chains(
            fit, test, chains, stage=["plain"] * len(chains), setting=range(len(chains))
        )
        StoredTable(spark, folder / "scores").replace(scores.drop("gain"), label=run_id)


def write_report(
    spark: SparkSession, run_path: Location, popular_count: int = POPULAR_GENRE_COUNT
) -> DataFrame:
    """Write the report tables to the run's ``report`` subfolder and return the ``figure, amount`` metrics table.

    The report covers the combined train and test splits and includes the output of ``write_results``. The validation
    split is not read.
    """
    folder = Folder(spark, run_path)
    splits, scores = _load_run(folder)
    ratings = splits.where("split IN ('train', 'test')").drop("split")
    write = partial(_write, folder)
    with scratch_scope(spark):
        stats = [
            compute_rating_stats(ratings, "user_id"),
            compute_rating_stats(ratings, "item_id", "genres"),
        ]
        user_stats, item_stats = run_concurrently(spark, materialize, stats)
        builders = {
            "data_dictionary": lambda: profile(ratings),
            "user_mean_histogram": lambda: compute_histogram(user_stats, "mean_rating"),
            "item_mean_histogram": lambda: compute_histogram(item_stats, "mean_rating"),
            "item_count_histogram": lambda: compute_histogram(
                item_stats, "n", log_scale=True
            ),
            "popular_genres": lambda: rank_genres(item_stats, popular_count)
            .where("popular")
            .drop("popular"),
        }
        run_concurrently(spark, lambda name: write(name, builders[name]()), builders)
        write_results(spark, run_path)
        return write(
            "figures",
            _compute_report_metrics(
                user_stats, item_stats, scores.where("stage = 'plain'")
            ),
        )


def write_results(spark: SparkSession, run_path: Location) -> DataFrame:
    """Write and return a run's saved scores as ``section, model, lam, n, rmse, rmse_change, best``.

    The sections are ``plain`` (nested unregularized models), ``curve`` (each term's shrinkage sweep), ``regularised``
    (models at the final model's shrinkage values) and ``validation`` (the final model's score). ``rmse_change`` is the
    difference from the previous row, excluding curves. ``best`` flags each curve's minimum and the best ``plain`` or
    ``regularised`` model. Writes ``results``, ``model_scores``, ``<term>_curve``, ``regularised_scores`` and
    ``validation_score`` to the ``report`` subfolder. Unless the run is a full study, only the first two have rows.
    """
    folder = Folder(spark, run_path)
    _, scores = _load_run(folder)
    stage, setting = col("stage"), col("setting")
    is_selected = lit(False)
    if not scores.where(stage == "validation").isEmpty():
        _check_label(folder, "final_model")
        for term, lam in load_model(spark, folder / "final_model").shrinkage.items():
            is_selected |= (stage == term.name) & (setting == lam)

    def build_section(
        name: str, condition: Column, model: Column, lam: Column, step: Column
    ) -> DataFrame:
        labels = {"section": lit(name), "model": model, "lam": lam, "step": step}
        return scores.where(condition).select(
            *[value.alias(key) for key, value in labels.items()], "n", "rmse", "best"
        )

    null_col = lit(None)
    term_position = array_position(lit(TERM_NAMES), stage)
    model_scores = (
        build_section(
            "plain",
            stage == "plain",
            lit(MODEL_NAMES)[setting.cast("int")],
            null_col,
            setting,
        )
        .union(
            build_section(
                "regularised",
                is_selected,
                stage,
                setting,
                len(MODEL_NAMES) + term_position,
            )
        )
        .union(
            build_section(
                "validation",
                stage == "validation",
                lit("final"),
                null_col,
                lit(2 * len(MODEL_NAMES)),
            )
        )
    )
    # A single window partition is safe because model_scores has at most ten rows.
    step_window = Window.partitionBy(isnull("step")).orderBy("step")
    full_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    test_rmse = when(col("section") != "validation", col("rmse"))
    is_min_rmse = test_rmse <= F.min(test_rmse).over(full_window) + TIE_TOLERANCE
    model_scores = (
        model_scores.withColumn("lowest", when(is_min_rmse, col("step")))
        .withColumn("best", F.min("lowest").over(full_window).eqNullSafe(col("step")))
        .withColumn("rmse_change", col("rmse") - lag("rmse").over(step_window))
    )
    sweep_scores = build_section(
        "curve", stage.isin(TERM_NAMES), stage, setting, null_col
    )
    combined = model_scores.unionByName(sweep_scores, allowMissingColumns=True)
    results = _write(
        folder,
        "results",
        combined.select("section", "model", "lam", "n", "rmse", "rmse_change", "best"),
    )

    sections = {
        "model_scores": "plain",
        "regularised_scores": "regularised",
        "validation_score": "validation",
    }
    tables = {
        name: results.where(col("section") == section).drop("section")
        for name, section in sections.items()
    }
    curves = results.where("section = 'curve'")
    for term in TERM_NAMES:
        tables[f"{term}_curve"] = curves.where(col("model") == term).select(
            "lam", "rmse", "best"
        )
    run_concurrently(spark, lambda name: _write(folder, name, tables[name]), tables)
    return results


def _write(folder: Folder, name: str, table: DataFrame) -> DataFrame:
    return StoredTable(folder.spark, folder / "report" / name).replace(table)


def _load_run(folder: Folder) -> tuple[DataFrame, DataFrame]:
    """Check that a run is complete and return its splits and scores."""
    splits, scores = (
        StoredTable(folder.spark, folder / name).read() for name in ("splits", "scores")
    )
    load_model(folder.spark, folder / "plain_model")
    for name in ("plain_model", "scores"):
        _check_label(folder, name)
    return splits, scores


def _check_label(folder: Folder, name: str) -> None:
    if (
        VersionedFolder(folder.spark, folder / name).label()
        != VersionedFolder(folder.spark, folder / "splits").label()
    ):
        raise MissingOutputError(
            f"the run at {folder} is incomplete: its {name} is missing or from earlier splits"
        )


def _compute_report_metrics(
    user_stats: DataFrame, item_stats: DataFrame, scores: DataFrame
) -> DataFrame:
    summaries = [
        item_stats.agg(
            zeroifnull(F.sum("n")).alias("ratings"),
            count_distinct(genre_key()).alias("genre_strings"),
        ),
        compute_user_shares(user_stats).selectExpr(
            "n_users users", "share_ge_3 users_mean_ge_3", "share_le_2 users_mean_le_2"
        ),
        compute_item_shares(item_stats).selectExpr(
            "n_items items",
            "share_3_to_4 items_mean_3_to_4",
            "share_le_10 items_count_le_10",
            "share_ge_100 items_count_ge_100",
        ),
    ]
    rmse_metrics = scores.selectExpr(
        "concat('rmse_', setting) AS figure", "rmse AS amount"
    )
    return reduce(
        DataFrame.unionByName,
        [df.unpivot([], None, "figure", "amount") for df in summaries],
        rmse_metrics,
    )
