"""End-to-end study pipeline that builds splits, models, shrinkage curves and a validation score from raw files."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from halfstar.errors import NoRatingsError
from halfstar.models.evaluation import overall_error, score_chains
from halfstar.models.fitting import BiasFit
from halfstar.models.storage import load_model
from halfstar.models.terms import (
    UNREGULARIZED_CHAIN,
    TERMS,
    Shrinkage,
    bias_chain,
    chain_prefixes,
)
from halfstar.models.tuning import GRIDS, Grids, sweep_chains, tune_greedily
from halfstar.operators.splits import SplitSettings
from halfstar.operators.summaries import MIN_GENRE_COUNT
from halfstar.plans.ingest import ingest_files
from halfstar.plans.run import Run
from halfstar.plans.splits import select_split, save_splits
from halfstar.sources.folders import Folder, Location
from halfstar.sources.tables import StoredTable

SPLITS = ("train", "test", "validation")


@dataclass(frozen=True)
class StudySettings:
    """Study configuration. ``shrinkage`` applies to the final model; ``grids`` lists the values to compare it with.

    If ``shrinkage`` is ``None``, it is tuned by greedy grid search: one term at a time, with earlier terms fixed at
    their best values.
    """

    splits: SplitSettings = SplitSettings()
    shrinkage: Shrinkage | None = Shrinkage()
    min_genre_count: int = MIN_GENRE_COUNT
    grids: Grids = field(default_factory=GRIDS.copy)


def run_study(
    spark: SparkSession,
    ratings_path: Location,
    catalogue_path: Location,
    output: Location,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run or resume the study, and return its scores: ``stage, setting, n, rmse, best``.

    Stage ``plain`` scores the global mean plus the first ``setting`` unregularized bias terms on the test split. Each
    term also has a stage where ``setting`` is its shrinkage. Stage ``validation`` runs last and scores the saved final
    model once, without refitting.

    Writes the ``ingest_files`` tables, then ``splits``, ``plain_model``, ``final_model`` and ``scores`` to ``output``,
    which ``write_report`` can read as a saved run. Tuning the shrinkage requires all three splits to be non-empty.
    """
    run = Run(spark, output, [ratings_path, catalogue_path], settings)
    if not run.is_done("ratings"):
        ingest_files(spark, ratings_path, catalogue_path, output, run.fingerprint)
    if not run.is_done("splits"):
        save_splits(
            run.read("ratings"), run.folder / "splits", settings.splits, run.fingerprint
        )
    splits = run.read("splits").drop("title")
    if settings.shrinkage is None:
        for name in SPLITS:
            if select_split(splits, name).isEmpty():
                raise NoRatingsError(
                    f"cannot tune and validate: the {name} split is empty"
                )

    fit = BiasFit(
        select_split(splits, "train"),
        run.read("catalogue"),
        settings.min_genre_count,
        run.work_table,
    )
    shrinkage, test_scores = _score_on_test(
        run, fit, select_split(splits, "test"), settings
    )
    run.model("plain_model", lambda: fit.model(UNREGULARIZED_CHAIN))
    final_model = run.model("final_model", lambda: fit.model(bias_chain(shrinkage)))

    def build_scores() -> DataFrame:
        metrics = overall_error(final_model.predict(select_split(splits, "validation")))
        validation_score = metrics.selectExpr(
            "'validation' AS stage", "0 AS setting", "*", "rmse IS NOT NULL AS best"
        )
        return test_scores.unionByName(validation_score)

    return run.table("scores", build_scores)


def get_final_estimates(spark: SparkSession, run_path: Location) -> DataFrame:
    """Return a completed study's final model estimates, each with its term's shrinkage and the validation RMSE."""
    folder = Folder(spark, run_path)
    model = load_model(spark, folder / "final_model")
    validation_rmse = (
        StoredTable(spark, folder / "scores")
        .read()
        .where("stage = 'validation'")
        .select("rmse")
        .scalar()
    )
    lam = coalesce(
        *[when(col("term") == term.name, lam) for term, lam in model.shrinkage.items()]
    )
    estimates = model.to_frame()
    keys = estimates.drop("n", "bias").columns
    return estimates.select(
        *keys,
        lam.alias("lam"),
        "n",
        col("bias").alias("estimate"),
        validation_rmse.alias("validation_rmse"),
    )


def _score_on_test(
    run: Run, fit: BiasFit, test: DataFrame, settings: StudySettings
) -> tuple[Shrinkage, DataFrame]:
    """Return the final shrinkage and all test scores. With fixed shrinkage, the test split is scanned only once."""

    def score_trials(trials: list[tuple]) -> DataFrame:
        stages, values, chains = zip(*trials)
        return score_chains(
            fit, test, chains, contest="stage", stage=stages, setting=values
        ).drop("gain")

    trials = [
        ("plain", len(chain), chain) for chain in chain_prefixes(UNREGULARIZED_CHAIN)
    ]
    if settings.shrinkage is None:
        best_shrinkage, sweep_scores = tune_greedily(
            fit, test, settings.grids, run.work_table
        )
        unregularized_scores = run.work_table(
            "plain_scores", lambda: score_trials(trials)
        )
        return best_shrinkage, unregularized_scores.unionByName(
            sweep_scores.withColumnRenamed("lam", "setting")
        )
    for term in TERMS:
        grid = sorted(settings.grids[term])
        trials += [
            (term.name, *trial)
            for trial in zip(grid, sweep_chains(term, grid, settings.shrinkage))
        ]
    return settings.shrinkage, run.work_table(
        "test_scores", lambda: score_trials(trials)
    )
