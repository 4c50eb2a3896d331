from unittest.mock import Mock

import pytest

from halfstar.models.evaluation import evaluate_unregularized_steps, score_predictions
from halfstar.models.fitting import BiasFit, store_in_scratch
from halfstar.models.terms import ITEM, USER
from halfstar.models.tuning import sweep
from halfstar.session import create_local_dataframe
from tests.comparison import collect_sorted_rows


def test_best_score_per_group_breaks_ties_by_earliest_candidate(spark):
    scores = score_predictions(
        create_local_dataframe(spark, [(0.0,)], "rating double"),
        ["4D", "2D + 1e-13", "2D", "0D", "1D"],
        contest="stage",
        stage=["a", "a", "a", "b", "b"],
        setting=[0, 1, 2, 0, 1],
    )
    assert collect_sorted_rows(scores.select("stage", "setting", "gain", "best")) == [
        ("a", 0, 0.0, False),
        ("a", 1, pytest.approx(0.5), True),
        ("a", 2, 0.5, False),
        ("b", 0, None, True),
        ("b", 1, None, False),
    ]


def test_sweeps_continue_from_previous_step_and_reuse_fit(small):
    store = Mock(side_effect=store_in_scratch)
    fit = BiasFit(small.train, small.catalogue, store=store)
    unregularized_rmse = dict(
        evaluate_unregularized_steps(fit, small.test).select("model", "rmse").collect()
    )["user_genre"]
    rmse_by_item_lambda = dict(
        sweep(fit, small.test, ITEM).select("lam", "rmse").collect()
    )
    rmse_by_user_lambda = dict(
        sweep(fit, small.test, USER, grids={USER: [0.0, 2.5]})
        .select("lam", "rmse")
        .collect()
    )
    assert rmse_by_item_lambda[0] == pytest.approx(unregularized_rmse)
    assert rmse_by_user_lambda[0] == pytest.approx(rmse_by_item_lambda[2])
    assert store.call_count == 4

    def count_file_scans(grid):
        return (
            sweep(fit, small.test, ITEM, grids={ITEM: grid})
            ._jdf.queryExecution()
            .toString()
            .count("FileScan")
        )

    assert count_file_scans(range(2)) == count_file_scans(range(50)) == 5
