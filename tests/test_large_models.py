"""Tests that bias tables too large to broadcast give the same results without repeatedly shuffling the ratings."""

import pytest

from halfstar.models.fitting import BiasFit
from halfstar.models.gathering import join_catalogue
from halfstar.models.terms import FINAL_CHAIN, ITEM, ITEM_YEAR, USER, USER_GENRE
from halfstar.models.tuning import tune_by_descent
from halfstar.operators.cleaning import with_catalogue
from halfstar.session import setting
from halfstar.sources.dataset import Dataset
from tests.comparison import (
    assert_same_table,
    count_shuffled_bytes,
    count_shuffled_rows,
)

# High enough to broadcast the genre strings, but not any user or item table.
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold", "24k"


def test_descent_does_not_shuffle_ratings_for_every_trial(spark, medium_dir):
    dataset, results = Dataset(spark, medium_dir), []
    grids = {ITEM: [2, 3], USER: [4, 5], ITEM_YEAR: [40], USER_GENRE: [8]}

    def run_tuning():
        results.append(
            tune_by_descent(
                BiasFit(dataset.train, dataset.catalogue), dataset.test, grids=grids
            )
        )

    with setting(spark, *BROADCAST_LIMIT):
        assert count_shuffled_rows(spark, run_tuning) < 5 * dataset.train.count()
    run_tuning()
    assert results[0] == results[1]._replace(
        rmse=pytest.approx(results[1].rmse, abs=1e-12)
    )


def test_user_and_item_year_shuffle_size_does_not_scale_with_genre_count(spark):
    key_exprs = "id div 400 AS user_id", "pmod(xxhash64(id), 1000) AS item_id"
    train_df = spark.range(60_000).selectExpr(
        *key_exprs, "1 + pmod(hash(id), 9) / 2 AS rating", "1000000000L AS ts"
    )

    def measure_shuffle_bytes(n_genres):
        catalogue_df = spark.range(1000).selectExpr(
            "id AS item_id", f"string(1 + id % {n_genres}) AS genres"
        )
        fit = BiasFit(train_df, catalogue_df, min_genre_count=1)
        assert fit.is_large and fit.blocks()
        return count_shuffled_bytes(spark, lambda: fit.model(FINAL_CHAIN[:3]))

    with setting(spark, BROADCAST_LIMIT[0], "200k"):
        assert measure_shuffle_bytes(250) < 1.5 * measure_shuffle_bytes(1)


def test_large_catalogue_lookup_matches_join_without_shuffling_rating_rows(
    spark, odd, monkeypatch
):
    ratings_df, results = odd.table("ratings"), []
    monkeypatch.setattr("halfstar.models.gathering.broadcast_limit", lambda _: 0)
    monkeypatch.setattr("halfstar.models.gathering.SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("halfstar.models.gathering.BUSY_FILL", 0.02)
    monkeypatch.setattr(
        "halfstar.operators.packets.MAX_BLOCK_ROWS", ratings_df.count() // 3
    )
    enriched_df = join_catalogue(ratings_df, odd.catalogue)
    assert (
        count_shuffled_rows(spark, lambda: results.append(enriched_df.toArrow()))
        < ratings_df.count() / 2
    )
    assert_same_table(results[0], with_catalogue(ratings_df, odd.catalogue))
