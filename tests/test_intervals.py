import pytest

from halfstar.errors import MissingOutputError
from halfstar.models.bias_model import BiasModel, table_schema
from halfstar.models.intervals import IntervalModel
from halfstar.models.storage import load_intervals, save_intervals, save_model
from halfstar.models.terms import ITEM, USER
from halfstar.session import create_local_dataframe
from halfstar.sources.dataset import REQUEST_SCHEMA
from tests.comparison import collect_sorted_rows
from tests.samples import make_catalogue_df, make_ratings_df


@pytest.fixture(scope="module")
def model(spark):
    """Return a model that always predicts 3, where each ID equals its training row count."""
    rows = [(n, n, 0.0) for n in (10, 11, 100)]
    tables = {
        term: create_local_dataframe(spark, rows, table_schema(term))
        for term in (ITEM, USER)
    }
    return BiasModel(3.0, 1, 1, dict.fromkeys(tables, 0), tables)


def collect_interval_predictions(spark, interval_model, *pairs):
    requests_df = create_local_dataframe(
        spark,
        [(request_id, *pair, None) for request_id, pair in enumerate(pairs)],
        REQUEST_SCHEMA,
    )
    return [
        row[4:]
        for row in collect_sorted_rows(
            interval_model.predict(requests_df, make_catalogue_df(spark))
        )
    ]


def test_margins_and_coverage_match_hand_computed_values_after_reload(
    spark, model, tmp_path
):
    # The 18th of 19 sorted errors is 18/16. The other group is too small, so it falls back to the 26th of all 27, which is 2.
    calibration = [(10, 100, 3 + step / 16, 1) for step in range(1, 20)] + [
        (11, 11, 1.0, 1)
    ] * 8
    validation = [(10, 100, rating, 1) for rating in (3 - 18 / 16, 3.0, 4.0, 4.5)]
    holdout_dfs = make_ratings_df(spark, calibration), make_ratings_df(
        spark, validation
    )
    save_intervals(
        spark,
        IntervalModel.fit(model, *holdout_dfs, make_catalogue_df(spark)),
        tmp_path,
    )
    assert collect_interval_predictions(
        spark, load_intervals(spark, tmp_path), (10, 100), (11, 11), (None, 7)
    ) == [
        ("few", "many", 3.0, 1.875, 4.125, 0.75),
        ("some", "some", 3.0, 1.0, 5.0, None),
        ("unseen", "unseen", 3.0, 1.0, 5.0, None),
    ]


def test_interval_is_null_with_too_few_calibration_ratings(spark, model):
    holdout_df = make_ratings_df(spark, [(10, 10, 4.0, 1)] * 8)
    interval_model = IntervalModel.fit(
        model, holdout_df, holdout_df, make_catalogue_df(spark)
    )
    assert collect_interval_predictions(spark, interval_model, (10, 10)) == [
        ("few", "few", 3.0, None, None, None)
    ]


def test_load_intervals_raises_for_model_saved_without_intervals(
    spark, model, tmp_path
):
    save_model(spark, model, tmp_path)
    with pytest.raises(MissingOutputError, match="without intervals"):
        load_intervals(spark, tmp_path)
