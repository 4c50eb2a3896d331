"""Small linear models fitted on large datasets: bias term weights and individual genre effects."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    monotonically_increasing_id,
    zeroifnull,
)

from halfstar.errors import NotConvergedError
from halfstar.functions.ratings import split_genres
from halfstar.models.fitting import BiasFit, bias_sql
from halfstar.models.terms import FINAL_CHAIN, Chain
from halfstar.operators.lookup import HotKeys, lookup, sized
from halfstar.sources.scratch import materialize

# Directions with less than this fraction of the largest variance are rounding noise and get no weight.
RANK_TOLERANCE = 1e-13

# The genre effects have converged when each is within this distance of its optimum given all the others.
EFFECT_TOLERANCE = 1e-12


def _features(chain: Chain) -> dict[str, str]:
    return {"intercept": "1D", **{bias.term.name: bias_sql(bias) for bias in chain}}


def fit_term_weights(
    fit: BiasFit, holdout: DataFrame, chain: Chain = FINAL_CHAIN
) -> dict[str, float]:
    """Fit minimum-norm least-squares weights for an intercept and each bias.

    Use rows that the biases were not fitted on. One scan computes the feature means and covariances, and the
    pseudo-inverse of that small matrix handles constant or collinear biases. Raw sums of products are numerically
    unstable: over many rows, their rounding errors make a constant look like a signal.
    """
    features = _features(chain)
    columns = [*features, "rating"]
    df = fit.for_scoring(holdout, chain).selectExpr(
        "rating", *[f"{sql} AS {name}" for name, sql in features.items()]
    )
    means, covariances = df.agg(
        array(*[zeroifnull(avg(name)) for name in columns]),
        array(
            *[
                zeroifnull(covar_pop(*pair))
                for pair in combinations_with_replacement(columns, 2)
            ]
        ),
    ).first()
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = covariances
    moments = upper + np.triu(upper, 1).T + np.outer(means, means)
    weights = (
        np.linalg.pinv(moments[:-1, :-1], RANK_TOLERANCE, hermitian=True)
        @ moments[:-1, -1]
    )
    return dict(zip(features, weights.tolist(), strict=True))


def predict_weighted(
    fit: BiasFit,
    df: DataFrame,
    weights: dict[str, float],
    chain: Chain = FINAL_CHAIN,
    keep_rows: bool = True,
) -> DataFrame:
    """Predict like ``BiasFit.predict``, using the weights from ``fit_term_weights`` instead of a plain sum.

    ``keep_rows=False`` is cheaper, but ``rating`` is then the only input column guaranteed to be preserved.
    """
    weighted_sum = " + ".join(
        f"{weights[name]!r}D * {sql}" for name, sql in _features(chain).items()
    )
    return (fit.attach if keep_rows else fit.for_scoring)(df, chain).withColumn(
        "pred", expr(weighted_sum)
    )


def fit_genre_effects(
    train: DataFrame,
    catalogue: DataFrame,
    penalty: float = 2,
    tolerance: float = EFFECT_TOLERANCE,
    max_iterations: int = 500,
) -> DataFrame:
    """Estimate each individual genre's effect on the mean rating by ridge regression. Returns ``genre, n, effect``.

    Ratings with the same genre string have the same features, so they are first aggregated into one weighted row. The
    normal equations are then solved by conjugate gradients with a diagonal preconditioner, using the Chronopoulos-Gear
    variant that needs one pass per iteration. Every vector is a DataFrame column, and only three scalars reach the
    driver. Raises ``NotConvergedError`` if the gradient is not within ``tolerance`` after ``max_iterations``.
    """
    if not penalty > 0:
        raise ValueError(
            "the penalty must be positive, or the regression has no unique solution"
        )
    items = train.groupBy("item_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    by_genres = items.join(
        sized(catalogue.select("item_id", "genres")), "item_id", "left"
    ).groupBy("genres")
    genre_lists = by_genres.agg(
        split_genres().alias("names"), expr("sum(n) n"), expr("sum(total) total")
    )
    genre_lists = materialize(
        genre_lists.drop("genres").withColumn("list_id", monotonically_increasing_id())
    )
    entries = HotKeys(
        genre_lists.select("list_id", explode("names").alias("genre"), "n", "total")
    )

    residual_sum = (
        col("total") - col("n") * genre_lists.selectExpr("sum(total) / sum(n)").scalar()
    )
    per_genre = entries.rows.withColumn("excess", residual_sum).groupBy("genre")
    initial_state = per_genre.agg(F.sum("n").alias("n"), F.sum("excess").alias("slope"))
    state = materialize(
        initial_state.selectExpr(
            "*", "0D AS effect", "0D AS direction", "0D AS direction_image"
        )
    )
    preconditioned_residual = col("slope") / (col("n") + penalty)
    alpha = 1.0
    previous_gamma = math.inf
    for _ in range(max_iterations):
        observation = Observation()
        with_product = _with_matvec_product(
            state.withColumn("move", preconditioned_residual), entries, penalty
        )
        metrics = [
            "sum(slope * move) AS gain",
            "sum(image * move) AS curvature",
            "max(abs(move)) AS gap",
        ]
        state = materialize(with_product.observe(observation, *map(expr, metrics)))
        if (observation.get["gap"] or 0) <= tolerance:
            return state.select("genre", "n", "effect")
        gamma = observation.get["gain"]
        beta = gamma / previous_gamma
        previous_gamma = gamma
        alpha = gamma / (observation.get["curvature"] - beta * gamma / alpha)
        direction = col("move") + beta * col("direction")
        direction_product = col("image") + beta * col("direction_image")
        state = state.select(
            "genre",
            "n",
            (col("slope") - alpha * direction_product).alias("slope"),
            (col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            direction_product.alias("direction_image"),
        )
    raise NotConvergedError(
        f"the genre effects are not within {tolerance} of the optimum after {max_iterations} iterations"
    )


def _with_matvec_product(
    state: DataFrame, entries: HotKeys, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the normal-equations matrix and column ``move``, without building the matrix."""
    joined = lookup(
        entries.rows.drop("total"), state.select("genre", "move"), ["genre"], entries
    )
    per_list = joined.select(
        "genre",
        (col("n") * F.sum("move").over(Window.partitionBy("list_id"))).alias("image"),
    )
    unioned = state.withColumn("image", penalty * col("move")).unionByName(
        per_list, allowMissingColumns=True
    )
    return unioned.groupBy("genre").agg(
        *[F.sum(name).alias(name) for name in unioned.columns if name != "genre"]
    )
