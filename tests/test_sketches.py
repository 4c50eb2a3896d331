import numpy as np
import pytest

from halfstar.queries.exploration import (
    approx_audience_counts,
    approx_heavy_keys,
    approx_profile_quantiles,
)
from halfstar.queries.sql import WITH_TABLES
from tests import brute_force
from tests.comparison import run_sql


def test_approx_audience_counts_are_within_five_percent(spark, data_dir):
    statement = f"""{WITH_TABLES}
        SELECT genres, year_rated, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
        FROM train GROUP BY CUBE (genres, year_rated)"""
    exact_counts = {
        (row["genres"], row["year_rated"]): row
        for row in run_sql(statement, data_dir).to_pylist()
    }
    estimates = approx_audience_counts(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts.pop((row.genres, row.year_rated))
        assert row.n_ratings == expected["n"]
        assert (row.users_estimate, row.items_estimate) == pytest.approx(
            (expected["users"], expected["items"]), 0.05, 3
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    train = brute_force.load(data_dir, "ratings")
    estimates = approx_profile_quantiles(spark, data_dir).collect()
    assert (
        len({(row.measure, row.percent) for row in estimates}) == len(estimates) == 28
    )
    for measure, percent, n, estimate in estimates:
        entity, statistic = measure.split("_")
        values = np.sort(train.groupby(f"{entity}_id").rating.agg(statistic))
        ranks = np.flatnonzero(np.isclose(values, estimate, rtol=1e-12)) + 1
        assert n == len(values)
        assert np.abs(ranks - n * percent / 100).min() <= 0.001 * n + 1


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    train = brute_force.load(data_dir, "ratings")
    heavy_hitters = approx_heavy_keys(spark, data_dir).collect()
    for dimension, column in {
        "user": "user_id",
        "item": "item_id",
        "genres": "genres",
    }.items():
        counts = train[column].astype(str).value_counts()
        estimates = {
            row.heavy_key: row.n_estimate
            for row in heavy_hitters
            if row.dimension == dimension
        }
        assert set(counts.index[counts >= 0.005 * len(train)]) <= estimates.keys()
        for key, estimate in estimates.items():
            assert counts[key] >= 0.004 * len(train)
            assert abs(estimate - counts[key]) <= 0.001 * len(train)


def test_empty_ratings_return_zero_audience_counts(spark, empty_dir):
    assert approx_audience_counts(spark, empty_dir).collect() == [(None, None, 0, 0, 0)]


@pytest.mark.parametrize("query", [approx_heavy_keys, approx_profile_quantiles])
def test_empty_ratings_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
