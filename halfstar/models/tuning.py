"""Hyperparameter tuning: selecting shrinkages, the genre threshold and additional terms by test error."""

from collections.abc import Mapping, Sequence
from functools import cache, partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    unix_date,
)

from halfstar.errors import NoRatingsError
from halfstar.functions.ratings import RATING_COLUMNS, to_utc_date, to_utc_year
from halfstar.models.evaluation import TIE_TOLERANCE, score_chains, score_predictions
from halfstar.models.fitting import BiasFit, Store, bias_sql, store_in_scratch
from halfstar.models.gathering import gather
from halfstar.models.terms import (
    FINAL_CHAIN,
    ITEM,
    ITEM_YEAR,
    UNREGULARIZED_CHAIN,
    TERMS,
    USER,
    USER_GENRE,
    Chain,
    Shrinkage,
    Term,
    bias_chain,
    partly_shrunk_chain,
)
from halfstar.operators.grouping import aggregate_grouping_sets
from halfstar.operators.lookup import lookup
from halfstar.operators.splits import label_splits
from halfstar.sources.scratch import materialize, scratch_scope

# The shrinkage search grid for each term.
GRIDS = {
    ITEM: range(0, 11),
    USER: range(0, 11),
    ITEM_YEAR: range(0, 101, 10),
    USER_GENRE: range(0, 11),
}

GENRE_THRESHOLDS = (1, 10, 100, 1_000, 10_000, 100_000)

# Candidate grouping keys for a fifth bias, and their shrinkage search grid.
EXTRA_TERMS = {
    "year": ("year_rated",),
    "genre_year": ("genres", "year_rated"),
    "user_year": ("user_id", "year_rated"),
    "user_day": ("user_id", "rated_on"),
}
EXTRA_TERM_GRID = (8, 40)

Grids = Mapping[Term, Sequence[float]]


def sweep_chains(
    term: Term, grid: Sequence[float], tuned: Shrinkage = Shrinkage()
) -> list[Chain]:
    """One full model per value of the grid: earlier terms shrunk as ``settled``, later terms plain."""
    return [
        partly_shrunk_chain(TERMS.index(term) + 1, tuned.changed(term, lam))
        for lam in grid
    ]


def sweep(
    fit: BiasFit,
    test: DataFrame,
    term: Term,
    tuned: Shrinkage = Shrinkage(),
    grids: Grids = GRIDS,
) -> DataFrame:
    """Return the test error of ``sweep_chains`` as ``lam, n, rmse, best``. Ties are broken by the smallest ``lam``."""
    grid = sorted(grids[term])
    return score_chains(fit, test, sweep_chains(term, grid, tuned), lam=grid).drop(
        "gain"
    )


def sweep_item_and_user(
    fit: BiasFit, test: DataFrame, grids: Grids = GRIDS
) -> DataFrame:
    """Return the test error of the two-bias model for every combination of item and user shrinkage."""
    lam_item, lam_user = zip(*product(sorted(grids[ITEM]), sorted(grids[USER])))
    chains = [
        bias_chain(Shrinkage(item, user))[:2] for item, user in zip(lam_item, lam_user)
    ]
    return score_chains(fit, test, chains, lam_item=lam_item, lam_user=lam_user).drop(
        "gain"
    )


def tune_greedily(
    fit: BiasFit, test: DataFrame, grids: Grids = GRIDS, store: Store = store_in_scratch
) -> tuple[Shrinkage, DataFrame]:
    """Sweep each term once, in order, fixing its best value. Returns the best shrinkage and all scores by ``stage``."""
    get_prepared_test = cache(
        lambda: test if fit.is_large else fit.prepare(test, UNREGULARIZED_CHAIN)
    )

    def sweep_term(tuned: Shrinkage, term: Term) -> DataFrame:
        return sweep(fit, get_prepared_test(), term, tuned, grids)

    best_shrinkage, sweeps = Shrinkage(), []
    for term in TERMS:
        scores = store(f"sweep_{term.name}", partial(sweep_term, best_shrinkage, term))
        best_row = scores.where("best").first()
        if best_row is None:
            raise NoRatingsError("cannot tune: the test table has no valid rating")
        best_shrinkage = best_shrinkage.changed(term, best_row.lam)
        sweeps.append(scores.select(lit(term.name).alias("stage"), "*"))
    return best_shrinkage, reduce(DataFrame.unionByName, sweeps)


class ConvergedShrinkage(NamedTuple):
    shrinkage: Shrinkage
    rmse: float
    passes: int


def tune_by_descent(
    fit: BiasFit,
    test: DataFrame,
    start: Shrinkage = Shrinkage(),
    grids: Grids = GRIDS,
    min_gain: float = 1e-9,
) -> ConvergedShrinkage:
    """Tune by coordinate descent, refitting dependent biases, until no step lowers RMSE by more than ``min_gain``."""
    errors: dict[Shrinkage, float] = {}
    current, previous, passes = start, None, 0
    with scratch_scope(test.sparkSession):
        narrowed_fit = fit.narrowed_to(test)
        prepared_test = (
            test
            if fit.is_large
            else narrowed_fit.prepare(test, UNREGULARIZED_CHAIN[:2])
        )
        while current != previous:
            previous, passes = current, passes + 1
            for term in TERMS:
                trials = [current.changed(term, lam) for lam in sorted(grids[term])]
                errors |= _test_errors(
                    narrowed_fit,
                    prepared_test,
                    sorted({*trials, current} - errors.keys()),
                )
                min_rmse = min(errors[trial] for trial in trials)
                best = next(
                    trial
                    for trial in trials
                    if errors[trial] <= min_rmse + TIE_TOLERANCE
                )
                if errors[current] - errors[best] > min_gain:
                    current = best
    return ConvergedShrinkage(current, errors[current], passes)


def _test_errors(
    fit: BiasFit, test: DataFrame, trials: Sequence[Shrinkage]
) -> dict[Shrinkage, float]:
    if not trials:
        return {}
    scores = score_chains(
        fit, test, [bias_chain(trial) for trial in trials], position=range(len(trials))
    ).collect()
    if not scores[0].n:
        raise NoRatingsError("cannot tune: the test table has no valid rating")
    return {trials[score.position]: score.rmse for score in scores}


def sweep_genre_threshold(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame,
    thresholds: Sequence[int] = GENRE_THRESHOLDS,
    chain: Chain = FINAL_CHAIN,
) -> DataFrame:
    """Return the model size and test error for each support threshold: ``min_count, n_genres, n_keys, rmse``.

    The threshold determines which user-genre biases exist but not their values, so one fit is reused for all of them.
    """
    fit = BiasFit(train, catalogue, min(thresholds))
    *base_biases, user_genre = chain
    per_genre = fit.estimates(bias=user_genre).groupBy("genres")
    support = materialize(
        per_genre.agg(F.sum("n").alias("support"), count("*").alias("n_keys"))
    )

    component_exprs = [
        f"{fit.prediction_sql(tuple(base_biases))} AS base",
        f"{bias_sql(user_genre)} AS taste",
    ]
    rows = lookup(
        fit.attach(test, chain).selectExpr("rating", "genres", *component_exprs),
        support,
        ["genres"],
    )
    predictions = [
        f"base + if(support >= {threshold}, taste, 0)" for threshold in thresholds
    ]
    errors = score_predictions(rows, predictions, min_count=thresholds)

    eligible = support.withColumn("min_count", explode(lit(list(thresholds)))).where(
        "support >= min_count"
    )
    sizes = eligible.groupBy("min_count").agg(
        count("*").alias("n_genres"), F.sum("n_keys").alias("n_keys")
    )
    joined = errors.join(sizes, "min_count", "left").fillna(0, ["n_genres", "n_keys"])
    return joined.select("min_count", "n_genres", "n_keys", "rmse")


def screen_terms(
    fit: BiasFit,
    test: DataFrame,
    candidates: Mapping[str, Sequence[str]] = EXTRA_TERMS,
    grid: Sequence[float] = EXTRA_TERM_GRID,
    chain: Chain = FINAL_CHAIN,
) -> DataFrame:
    """Return the test error with each candidate as an additional bias: ``candidate, lam, n_keys, rmse, rmse_base``.

    Keys may use ``user_id, item_id, genres, year_rated, rated_on``. No candidate bias table is built or joined: the
    squared test error per key is quadratic in the bias, so it can be computed from aggregated train and test residuals.
    """
    rows = label_splits(
        train=fit.train.select(*RATING_COLUMNS), test=test.select(*RATING_COLUMNS)
    )
    residuals = _predict_with_keys(
        fit, rows, chain, {key for keys in candidates.values() for key in keys}
    )
    residuals = residuals.withColumns(
        {
            "train_error": expr("if(split = 'train', rating - pred, NULL)"),
            "test_error": expr("if(split = 'test', rating - pred, NULL)"),
        }
    )
    per_key = aggregate_grouping_sets(
        residuals,
        candidates,
        "candidate",
        count("train_error").alias("n_train"),
        F.sum("train_error").alias("train_sum"),
        count("test_error").alias("n_test"),
        F.sum("test_error").alias("test_sum"),
        expr("sum(test_error * test_error) AS test_squares"),
    )
    trials = per_key.withColumn("lam", explode(lit(list(grid))))
    trials = trials.withColumn(
        "bias", expr("coalesce(try_divide(train_sum, n_train + lam), 0)")
    )
    squared_error = F.sum(
        expr("test_squares - 2 * bias * test_sum + n_test * bias * bias")
    )
    return trials.groupBy("candidate", "lam").agg(
        expr("count_if(n_train > 0) AS n_keys"),
        sqrt(try_divide(F.abs(squared_error), F.sum("n_test"))).alias("rmse"),
        sqrt(try_divide(F.sum("test_squares"), F.sum("n_test"))).alias("rmse_base"),
    )


def _predict_with_keys(
    fit: BiasFit, rows: DataFrame, chain: Chain, keys: set[str]
) -> DataFrame:
    """Return ``split, rating, pred`` and the keys. Large fits encode keys as numbers, which suffices for grouping."""
    if not (fit.is_large and chain):
        return fit.predict(rows, chain).withColumn("rated_on", to_utc_date())
    encoded = {
        "year_rated": to_utc_year(),
        "rated_on": unix_date(to_utc_date()),
        "is_test": col("split") == "test",
    }
    tables = {term: table.drop("n") for term, table in fit.model(chain).tables.items()}
    catalogue = fit.items if "genres" in fit.items.columns else None
    passthrough_keys = sorted(keys - {"genres"})
    with_bias = gather(
        rows.withColumns(encoded),
        tables,
        catalogue,
        fit.n_train,
        ["is_test", *passthrough_keys],
    )
    output_columns = {
        "split": expr("if(is_test = 1, 'test', 'train')"),
        "pred": col("bias") + fit.mean,
    }
    return with_bias.withColumnRenamed("genre_id", "genres").withColumns(output_columns)
