"""Tests that every query with reference SQL returns the same result as running that SQL in DuckDB."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from halfstar.cli import discover_queries
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.samples import INVALID_RATINGS, TINY_CATALOGUE, TINY_TRAIN, write_dataset

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}

# These queries have no single expected result and are tested separately.
WITHOUT_SQL = {
    "approx_audience_counts",
    "approx_heavy_keys",
    "approx_profile_quantiles",
    "approx_three_way_split",
    "segment_users_by_taste",
    "split_stratified",
}

COSTLY_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def compare_with_sql(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in COSTLY_OPERATORS if operator in plan]
    assert_same_table(result_df, run_sql(STATEMENTS[name], data_dir))


@pytest.fixture(scope="module")
def outcomes() -> dict[tuple, Future]:
    return {}


@pytest.fixture
def check(spark, request, outcomes):
    """Run ``compare_with_sql`` concurrently for a test's selected cases, since one small query leaves cores idle."""

    def check_query(name: str, data_dir: str) -> None:
        test_fn = request.function
        if (test_fn, name) not in outcomes:
            cases = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_fn
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes.update(
                    {
                        (test_fn, case): pool.submit(
                            compare_with_sql, spark, case, data_dir
                        )
                        for case in cases
                    }
                )
        outcomes[test_fn, name].result()

    return check_query


def test_only_known_queries_lack_reference_sql():
    assert {
        name for name, statement in STATEMENTS.items() if statement is None
    } == WITHOUT_SQL


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_SQL))
def test_matches_sql_on_edge_cases(check, odd_dir, name):
    check(name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backtest_by_year",
        "bias_item_within_genre",
        "catalogue_coverage",
        "enrich_ratings",
        "holdout_coverage",
        "holdout_minus_training",
        "model_ladder_reg",
        "prune_to_dense_core",
        "rating_history_features",
        "single_genre_stats",
        "split_three_way",
    ],
)
def test_matches_sql_with_shuffled_and_salted_joins(
    check, medium_dir, no_broadcast, name
):
    check(name, medium_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backtest_by_year",
        "catalogue_coverage",
        "catalogue_key_check",
        "dataset_summary",
        "genre_support",
        "hist_item_popularity",
        "holdout_coverage",
        "holdout_minus_training",
        "model_mean",
        "popular_genres",
        "profile_table",
        "prune_to_dense_core",
        "rating_history_features",
        "rating_quality_audit",
        "rating_strata",
        "reject_rate_by_delivery",
        "rejected_rating_lines",
        "share_item_mean",
        "share_user_mean",
        "single_genre_stats",
        "split_repair",
        "split_three_way",
    ],
)
def test_matches_sql_on_empty_tables(check, empty_dir, name):
    check(name, empty_dir)


@pytest.fixture(scope="module")
def no_holdout_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_holdout")
    return write_dataset(
        data_dir,
        ratings=TINY_TRAIN,
        movies=TINY_CATALOGUE,
        validation_ratings=INVALID_RATINGS,
    )


@pytest.mark.parametrize(
    "name",
    [
        "model_ladder",
        "model_mean",
        "report_from_saved_run",
        "rmse_by_segment",
        "shrinkage_gain_significance",
        "validate_final_model",
    ],
)
def test_matches_sql_without_valid_holdout_rows(check, no_holdout_dir, name):
    check(name, no_holdout_dir)


@pytest.fixture(scope="module")
def constant_dir(tmp_path_factory):
    ratings = [(user, item, 3.3, 1) for user in range(40) for item in range(user + 1)]
    return write_dataset(
        tmp_path_factory.mktemp("constant"), ratings=ratings, test_ratings=ratings[::7]
    )


@pytest.mark.parametrize("name", ["hist_user_mean", "hist_item_mean"])
def test_constant_ratings_fill_one_bin(spark, constant_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, constant_dir)) == [
        (0, pytest.approx(3.25), pytest.approx(3.35), 40)
    ]


def test_gain_is_null_for_constant_ratings(spark, constant_dir):
    assert [
        row.gain for row in QUERIES["model_ladder"](spark, constant_dir).collect()
    ] == [None] * 5


def test_thresholds_are_inclusive_and_genres_are_sorted(spark, tmp_path):
    genre_counts = {
        "Western": 1000,
        "Action": 999,
        "Spy": 1200,
        "Comedy": 1000,
        "Drama": 1100,
        "Noir": 100,
        "War": 99,
    }
    ratings = [
        (user, item, 3.0, 1)
        for item, count in enumerate(genre_counts.values())
        for user in range(count)
    ]
    data_dir = write_dataset(
        tmp_path,
        ratings=ratings,
        movies=[(item, "", genre) for item, genre in enumerate(genre_counts)],
    )
    sorted_rows = QUERIES["supported_genres_by_size"](spark, data_dir).collect()
    assert [row.genres for row in sorted_rows] == ["Spy", "Drama", "Comedy", "Western"]
    assert sorted(
        row.item_id for row in QUERIES["well_known_items"](spark, data_dir).collect()
    ) == [0, 1, 2, 3, 4, 5]
