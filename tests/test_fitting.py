import pytest
from halfstar.models.evaluation import (
    evaluate_unregularized_steps,
    evaluate_shrinkage_steps,
)
from halfstar.models.fitting import BiasFit
from halfstar.models.terms import (
    FINAL_CHAIN,
    ITEM,
    ITEM_YEAR,
    UNREGULARIZED_CHAIN,
    USER,
    USER_GENRE,
    Bias,
    bias_chain,
)
from halfstar.operators.cleaning import with_catalogue
from tests.comparison import collect_sorted_rows
from tests.samples import (
    START_OF_2000,
    TINY_TEST,
    TINY_TRAIN,
    make_catalogue_df,
    make_ratings_df,
)

# (unregularized, regularized) biases for TINY_TRAIN in key order, when only Comedy meets the minimum genre count.
EXPECTED_BIASES = [
    ([0.5, -0.5, 0], [0.3, -0.3, 0]),
    ([1, -0.75, -1.5, 1.25], [0.285714, -0.214286, -0.428571, 0.357143]),
    (
        [0, 0.625, -0.125, -0.5, -0.75, 0.25],
        [0.017422, -0.008503, 0.032313, -0.038328, -0.031359, 0.027875],
    ),
    ([0.0625, 0.125, -0.0625, -0.125], [0.137884, 0.046977, -0.209603, 0.045616]),
]
FINAL_PREDICTIONS = [3.813589, 3.032691, 3.040070, 4.194255]


def close_to(expected):
    return pytest.approx(expected, abs=1e-6)


def column(df, name):
    return [row[df.columns.index(name)] for row in collect_sorted_rows(df)]


@pytest.fixture(scope="module")
def fit(spark):
    return BiasFit(
        make_ratings_df(spark, TINY_TRAIN), make_catalogue_df(spark), min_genre_count=3
    )


@pytest.fixture(scope="module")
def holdout(spark):
    return make_ratings_df(spark, TINY_TEST)


@pytest.mark.parametrize("position", range(4))
def test_biases_match_hand_computed_values(fit, position):
    estimates_df = fit.estimates(
        plain=UNREGULARIZED_CHAIN[position], shrunk=FINAL_CHAIN[position]
    )
    assert fit.mean == 3.5
    assert column(estimates_df, "plain") == close_to(EXPECTED_BIASES[position][0])
    assert column(estimates_df, "shrunk") == close_to(EXPECTED_BIASES[position][1])


def test_fully_regularized_chain_subtracts_regularized_item_bias(fit):
    assert column(fit.estimates(bias=bias_chain(shrunk_throughout=True)[1]), "bias")[
        1
    ] == close_to(-0.185714)


def test_bias_can_skip_earlier_terms(fit):
    assert column(fit.estimates(bias=Bias(ITEM_YEAR)), "bias") == close_to(
        [1.5, 0, 0.5, -2.5, -1.5, 1.5]
    )
    assert column(
        fit.estimates(bias=Bias(USER_GENRE, 0, (Bias(ITEM),))), "bias"
    ) == close_to([1, 0, -1.5, 1])


def test_predictions_are_not_clipped(fit, holdout):
    assert column(fit.predict(holdout, UNREGULARIZED_CHAIN), "pred") == close_to(
        [4.75, 2.375, 1.25, 5.75]
    )


def test_fit_and_model_predictions_match(spark, fit, holdout):
    assert column(fit.predict(holdout), "pred") == close_to(FINAL_PREDICTIONS)
    assert column(
        fit.model().predict(holdout, make_catalogue_df(spark)), "pred"
    ) == close_to(FINAL_PREDICTIONS)


def test_prepared_rows_skip_redundant_joins_only_for_same_fit(spark, fit, holdout):
    prepared_df = fit.prepare(holdout, UNREGULARIZED_CHAIN)
    assert (
        "Join"
        not in fit.predict(prepared_df, FINAL_CHAIN[:2])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert column(fit.predict(prepared_df), "pred") == close_to(FINAL_PREDICTIONS)
    other_fit = BiasFit(
        make_ratings_df(spark, [(1, 10, 2.0, 1)]), make_catalogue_df(spark)
    )
    assert column(other_fit.predict(prepared_df), "pred") == [2.0] * 4


def test_model_uses_input_genres_and_preserves_input_columns(spark, fit):
    ratings_df = with_catalogue(
        make_ratings_df(spark, [*TINY_TEST, (9, 99, 1.0, 1)]), make_catalogue_df(spark)
    )
    predictions_df = fit.model().predict(ratings_df)
    assert column(predictions_df, "pred") == close_to([*FINAL_PREDICTIONS, 3.5])
    assert collect_sorted_rows(
        predictions_df.select(ratings_df.columns)
    ) == collect_sorted_rows(ratings_df)


def test_unseen_and_null_keys_have_zero_bias(spark, fit):
    ratings_df = make_ratings_df(
        spark,
        [(None, None, None, None), (9, 10, None, -1), (9, 99, None, START_OF_2000)],
    )
    predictions_df = fit.model().predict(ratings_df, make_catalogue_df(spark))
    assert column(predictions_df, "pred") == close_to([3.5, 3.8, 3.5])
    assert column(predictions_df, "cold_user") == [True, True, True]
    assert column(predictions_df, "cold_item") == [True, False, True]


def test_stepwise_rmse_matches_hand_computed_values(fit, holdout):
    assert column(evaluate_unregularized_steps(fit, holdout), "rmse") == close_to(
        [1.767767, 1.658312, 0.847791, 0.698771, 0.628117]
    )
    assert column(evaluate_shrinkage_steps(fit, holdout), "rmse") == close_to(
        [0.526338, 0.956945, 1.404337, 1.375991]
    )


def test_more_shrinkage_never_increases_bias_magnitude(odd):
    estimates = (
        BiasFit(odd.train)
        .estimates(
            **{
                f"lam_{lam}": Bias(USER, lam, UNREGULARIZED_CHAIN[:1])
                for lam in (0, 1, 50)
            }
        )
        .toPandas()
    )
    assert (
        (estimates.lam_0.abs() >= estimates.lam_1.abs())
        & (estimates.lam_1.abs() >= estimates.lam_50.abs())
    ).all()
    assert (estimates.n * estimates.lam_0).sum() == close_to(0)


def test_rejects_invalid_bias_configurations(spark):
    with pytest.raises(ValueError, match="0 or more"):
        Bias(ITEM, -1)
    with pytest.raises(ValueError, match="earlier terms"):
        Bias(ITEM, 0, (Bias(USER),))
    with pytest.raises(ValueError, match="catalogue"):
        BiasFit(make_ratings_df(spark, TINY_TRAIN)).model()
