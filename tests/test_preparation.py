import random

import numpy as np
import pandas as pd
import pytest

from halfstar.cli import main
from halfstar.models.segments import find_segments
from halfstar.operators import dense_core as peeling
from halfstar.operators.history import history_features
from halfstar.session import create_local_dataframe
from halfstar.sources.tables import StoredTable
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.samples import END_OF_1999, START_OF_2000, make_catalogue_df, make_ratings_df


def test_history_features_use_only_strictly_earlier_timestamps(spark):
    ts1 = END_OF_1999
    ts2 = START_OF_2000
    ts3 = START_OF_2000 + 1
    ratings = [
        (1, 10, 5.0, ts1),
        (2, 10, 1.0, ts2),
        (2, 10, 1.0, ts2),
        (1, 30, 2.0, ts2),
    ]
    features_df = history_features(
        make_ratings_df(spark, [*ratings, (1, 10, 4.0, ts3)]), make_catalogue_df(spark)
    )
    assert [row[3:] for row in collect_sorted_rows(features_df)] == [
        (ts3, 4, 2.25, 3, 7 / 3, 2, 3.5, 2, 1.0, 1, 5.0),
        (ts1, *[0, None] * 5),
        (ts2, 1, 5.0, 0, None, 1, 5.0, *[0, None] * 2),
        *[(ts2, 1, 5.0, 1, 5.0, *[0, None] * 3)] * 2,
    ]


def brute_force_dense_core(pairs, min_degree):
    edges = pd.DataFrame(set(pairs), columns=["user", "item"])
    while True:
        edges = edges.assign(
            **{
                f"of_{key}": edges.groupby(key)[key].transform("size")
                for key in ("user", "item")
            }
        )
        core_edges = edges[
            (edges.of_user >= min_degree) & (edges.of_item >= min_degree)
        ]
        if len(core_edges) == len(edges):
            return sorted(
                row
                for row in core_edges.itertuples(index=False, name=None)
                for _ in range(pairs.count(row[:2]))
            )
        edges = core_edges


def collect_dense_core(spark, pairs, *args):
    ratings_df = make_ratings_df(spark, [(*pair, 3.0, 1) for pair in pairs])
    return collect_sorted_rows(
        peeling.dense_core(ratings_df, *args).drop("rating", "ts")
    )


def test_dense_core_matches_brute_force_with_multiple_tasks(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(150), int(150 * rng.random() ** 2)) for _ in range(700)]
    expected = brute_force_dense_core(pairs, 3)
    assert (
        collect_dense_core(spark, pairs, 3, 200) == expected
        and 100 < len(expected) < 650
    )


def test_cascading_removals_converge_in_one_round(spark, monkeypatch):
    chain = [(node + offset, node) for node in range(2, 1000) for offset in (0, 1)]
    rounds, original_peeled = [], peeling._peeled
    monkeypatch.setattr(
        peeling, "_peeled", lambda *args: rounds.append(1) or original_peeled(*args)
    )
    core_edges = [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert (
        collect_dense_core(spark, core_edges + chain, 2)
        == [(*pair, 2, 2) for pair in core_edges]
        and len(rounds) == 1
    )


def test_segments_converge_and_metrics_match_brute_force(spark, data_dir, tmp_path):
    ratings = brute_force.load(data_dir, "ratings")
    biases = brute_force.biases(ratings, ratings)
    ratings["residual"] = (
        ratings.rating - ratings.rating.mean() - biases["item"] - biases["user"]
    )
    genres_by_item = (
        pd.read_parquet(f"{data_dir}/movies.parquet")
        .set_index("item_id")
        .genres.dropna()
    )
    ratings["genre"] = ratings.item_id.map(
        genres_by_item.map(lambda genres: list(set(genres.split("|")) - {""}))
    )
    genre_residuals = ratings.explode("genre").groupby(["user_id", "genre"]).residual
    counts = ratings.groupby("user_id").size()
    preferences = (
        (genre_residuals.sum() / (genre_residuals.count() + 8))
        .unstack()
        .reindex(counts.index)
        .fillna(0)
    )

    assert main(["segment", data_dir, str(tmp_path)]) == 0
    users, profiles = (
        StoredTable(spark, tmp_path / name).read().toPandas()
        for name in ("users", "profiles")
    )
    users = users.set_index("user_id").sort_index()
    centroids = preferences.groupby(users.segment).mean()
    distances = np.linalg.norm(
        preferences.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert users.n.tolist() == counts.tolist() and centroids.index.tolist() == list(
        range(8)
    )
    assert users.strength.to_numpy() == pytest.approx(
        np.linalg.norm(preferences, axis=1)
    )
    assert users.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(users)), users.segment], abs=1e-7
    )
    assert np.mean(users.distance <= distances.min(axis=1) + 1e-6) >= 0.98
    assert np.sum(users.distance**2) <= 0.85 * np.sum(
        (preferences - preferences.mean()).to_numpy() ** 2
    )
    saved_centroids = profiles.pivot(index="segment", columns="genre", values="centre")[
        centroids.columns
    ]
    assert saved_centroids.to_numpy() == pytest.approx(centroids.to_numpy())
    assert (
        profiles.groupby("segment").n_users.max().tolist()
        == users.groupby("segment").size().tolist()
    )


@pytest.mark.parametrize(("n_tastes", "n_used"), [(0, 0), (2, 2), (4, 4)])
def test_no_segment_is_empty_given_enough_distinct_preferences(spark, n_tastes, n_used):
    values = [float(min(user, n_tastes - 1)) for user in range(15 * n_tastes)]
    rows = [
        row
        for user, value in enumerate(values)
        for row in [(user, "Spy", value, None), (user, None, None, 1)]
    ]
    users_df = find_segments(
        create_local_dataframe(
            spark, rows, "user_id bigint, genre string, value double, n bigint"
        ),
        4,
    ).users
    assert (
        len({row.segment for row in users_df.collect()}) == n_used
        and users_df.where("distance > 1e-7").isEmpty()
    )
