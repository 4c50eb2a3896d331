import numpy as np
import pandas as pd
import pytest

from halfstar.errors import NotConvergedError
from halfstar.models.fitting import BiasFit
from halfstar.models.joint import solve_jointly
from halfstar.models.regressions import fit_genre_effects, fit_term_weights
from halfstar.session import setting
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.samples import TINY_TEST, TINY_TRAIN, make_catalogue_df, make_ratings_df

PENALTIES = {"item": 2, "user": 5, "item_year": 40, "user_genre": 8}


def compute_residuals(
    solution: pd.DataFrame, ratings: pd.DataFrame, mean: float
) -> pd.Series:
    """Return each rating minus the mean and its matching biases in ``solution``."""
    residuals = ratings.rating - mean
    for term, bias_table in solution.groupby("term"):
        join_keys = brute_force.KEYS[term]
        residuals -= ratings.join(
            bias_table.set_index(join_keys).bias, on=join_keys
        ).bias.fillna(0)
    return residuals


def assert_converged(
    train: pd.DataFrame, solution: pd.DataFrame, terms: list[str]
) -> None:
    """Assert that every key has a bias within 0.001 of its optimum, holding all other biases fixed."""
    has_min_support = train.groupby("genres").rating.transform("size") >= 1000
    bias_tables = {
        term: solution[solution.term == term].set_index(brute_force.KEYS[term])
        for term in terms
    }
    train = train.assign(error=compute_residuals(solution, train, train.rating.mean()))
    assert set(solution.term) == set(terms)
    for term, bias_table in bias_tables.items():
        residuals = (
            (train[has_min_support] if term == "user_genre" else train)
            .groupby(brute_force.KEYS[term])
            .error
        )
        actual = bias_table.loc[residuals.size().index]
        assert (
            len(actual) == len(bias_table)
            and actual.n.tolist() == residuals.size().tolist()
        )
        bias_delta = (residuals.sum().values - PENALTIES[term] * actual.bias) / (
            actual.n + PENALTIES[term]
        )
        assert bias_delta.abs().max() <= 0.001


def to_pandas_exact(df) -> pd.DataFrame:
    """Convert to pandas without losing precision in nullable 64-bit IDs."""
    return df.toArrow().to_pandas(integer_object_nulls=True)


@pytest.mark.parametrize("further_stars", [[], [0.5, 0.5, 4.0] * 3])
def test_joint_fit_matches_ridge_solution_with_or_without_duplicate_pairs(
    spark, further_stars
):
    user, item, _, ts = TINY_TRAIN[0]
    rows = [*TINY_TRAIN, *[(user, item, rating, ts) for rating in further_stars]]
    ratings = pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "ts"])
    centred_ratings = ratings.rating - ratings.rating.mean()
    design = np.hstack(
        [pd.get_dummies(ratings.item_id), pd.get_dummies(ratings.user_id)]
    ).astype(float)
    expected = np.linalg.solve(
        design.T @ design + np.diag([2] * 3 + [5] * 4), design.T @ centred_ratings
    )
    model = solve_jointly(make_ratings_df(spark, rows), tolerance=1e-5)
    assert [
        row[-1] for row in collect_sorted_rows(model.to_frame(include_mean=False))
    ] == pytest.approx(expected, abs=1e-4)


def test_underdetermined_term_weights_use_minimum_norm_solution(spark):
    fit = BiasFit(make_ratings_df(spark, TINY_TRAIN), make_catalogue_df(spark))
    features = np.array([1, 0.3, 5 / 14, -0.0085034, 0])
    duplicates_df = make_ratings_df(spark, TINY_TEST[3:]).selectExpr(
        "*", "explode(sequence(1, 1000000)) AS copy"
    )
    weights = fit_term_weights(fit, duplicates_df)
    assert list(weights.values()) == pytest.approx(
        5 * features / (features @ features), abs=1e-6
    )


@pytest.mark.parametrize(
    ("genres", "expected"),
    [
        ([None, ""], []),
        (["A", "A"], [("A", 2, 0)]),
        (["A", "A|B"], [("A", 2, -2 / 11), ("B", 1, 8 / 11)]),
    ],
    ids=["no genres", "one genre everywhere", "one genre everywhere and another"],
)
def test_genre_effects_in_degenerate_catalogues(spark, genres, expected):
    catalogue_df = make_catalogue_df(
        spark, [(item, "", item_genres) for item, item_genres in enumerate(genres)]
    )
    effects_df = fit_genre_effects(
        make_ratings_df(spark, [(1, 0, 1.0, 1), (1, 1, 5.0, 1)]), catalogue_df
    )
    assert collect_sorted_rows(effects_df) == [
        (genre, n, pytest.approx(effect, abs=1e-9)) for genre, n, effect in expected
    ]


def test_genre_effects_with_too_many_genres_for_normal_equations(spark):
    ratings = [
        (1, item, 1.0 + item % 5, 1)
        for item in range(5000)
        for _ in range(1 + item % 3)
    ]
    mean = np.mean([rating for _, _, rating, _ in ratings])
    catalogue_df = make_catalogue_df(
        spark, [(item, "", str(item)) for item in range(5000)]
    )
    for genre, n, effect in fit_genre_effects(
        make_ratings_df(spark, ratings), catalogue_df
    ).collect():
        assert effect == pytest.approx(
            (1 + int(genre) % 5 - mean) * n / (n + 2), abs=1e-6
        )


def test_many_overlapping_genres_converge_or_raise_at_max_iterations(spark):
    rng = np.random.default_rng(0)
    genre_ids = (np.arange(4200)[:, None] + [0, 1, 50]) % 4200
    ratings = rng.integers(1, 6, 4200).astype(float)
    ratings_df = make_ratings_df(
        spark, [(1, item, rating, 1) for item, rating in enumerate(ratings)]
    )
    catalogue_df = make_catalogue_df(
        spark,
        [(item, "", "|".join(map(str, row))) for item, row in enumerate(genre_ids)],
    )
    effects_df = fit_genre_effects(ratings_df, catalogue_df, tolerance=1e-8).selectExpr(
        "int(genre)", "effect"
    )
    effects = np.array([effect for _, effect in collect_sorted_rows(effects_df)])
    residuals = ratings - ratings.mean() - effects[genre_ids].sum(axis=1)
    assert (
        np.abs(
            np.bincount(genre_ids.ravel(), np.repeat(residuals, 3)) - 2 * effects
        ).max()
        < 1e-7
    )
    with pytest.raises(NotConvergedError):
        fit_genre_effects(ratings_df, catalogue_df, max_iterations=2)
