import numpy as np
import pytest

from halfstar.models.blocks import ITEMS, USERS, RatingBlocks
from halfstar.models.fitting import BiasFit
from halfstar.models.joint import solve_jointly
from halfstar.models.terms import FINAL_CHAIN, Shrinkage, bias_chain
from halfstar.operators.packets import deal, serialize_packets, deserialize_packets
from halfstar.sources.scratch import ScratchFolder
from tests.comparison import assert_same_table, count_shuffled_rows
from tests.samples import (
    INVALID_RATINGS,
    START_OF_2000,
    TINY_TRAIN,
    make_catalogue_df,
    make_ratings_df,
)


def test_serialization_round_trip_is_lossless():
    matrices = [
        np.array([[2**63 - 1, -(2**63), 0], [-1, 5, 7]]),
        np.array([[np.pi, -0.0], [np.nan, 1e-300]]),
    ]
    restored = deserialize_packets(
        serialize_packets(
            (0, 0, source, matrix) for source, matrix in enumerate(matrices)
        )
    )
    assert [(actual.dtype, actual.tobytes()) for actual in restored] == [
        (matrix.dtype, matrix.tobytes()) for matrix in matrices
    ]


def test_hot_key_is_salted_or_replicated(spark):
    def get_block_sizes(df, **options):
        packets = deal(
            df.selectExpr("id", "7L AS key"), "key", 5, 0, **options
        ).toArrow()
        row_counts = [
            next(deserialize_packets(packets.slice(i, 1))).shape[1]
            for i in range(len(packets))
        ]
        return np.bincount(packets["block"], row_counts)

    salted_sizes = get_block_sizes(spark.range(5000), spread=[7])
    assert salted_sizes.sum() == 5000 and salted_sizes.max() < 1300
    assert get_block_sizes(spark.range(3), copied=[7]).tolist() == [3] * 5


def test_bucketed_rows_group_without_shuffle_and_leave_no_catalog_table(spark):
    tables_before = spark.catalog.listTables()
    bucketed_df = ScratchFolder(spark).store_bucketed(
        spark.range(100).repartition(3, "id"), 3, "id"
    )
    assert count_shuffled_rows(spark, bucketed_df.groupBy("id").count().collect) == 0
    assert bucketed_df.count() == 100 and spark.catalog.listTables() == tables_before


def test_block_fit_and_scoring_match_join_based_results_on_edge_cases(
    spark, odd, monkeypatch
):
    edge_case_rows = [
        (None, None, None, None),
        (0, 0, 3.0, -1),
        (-5, -5, 3.0, START_OF_2000),
        *INVALID_RATINGS,
    ]
    holdout_df = odd.table("test_ratings").unionByName(
        make_ratings_df(spark, edge_case_rows)
    )
    join_model = BiasFit(odd.train, odd.catalogue, min_genre_count=20).model()
    expected = join_model.evaluate(
        holdout_df, odd.catalogue, with_counts=True
    ).toArrow()

    monkeypatch.setattr("halfstar.models.gathering.TABLE_BYTES_PER_RATING", 1 << 30)
    monkeypatch.setattr("halfstar.models.gathering.SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("halfstar.models.gathering.BUSY_FILL", 0.02)
    monkeypatch.setattr("halfstar.models.blocks.BUSY_FILL", 0.05)
    monkeypatch.setattr(
        "halfstar.operators.packets.MAX_BLOCK_ROWS", join_model.n_train // 7
    )
    block_fit = BiasFit(odd.train, odd.catalogue, min_genre_count=20)
    assert block_fit.is_large
    assert_same_table(block_fit.model().to_frame(), join_model.to_frame())
    assert_same_table(
        join_model.evaluate(holdout_df, odd.catalogue, with_counts=True), expected
    )
    scored_df = block_fit.for_scoring(holdout_df, FINAL_CHAIN).select(
        "rating", block_fit.prediction(FINAL_CHAIN).alias("pred")
    )
    assert_same_table(scored_df, expected.select(["rating", "pred"]))


def test_joint_fit_is_unchanged_with_more_blocks_than_ids(spark, monkeypatch):
    def solve():
        train_df = make_ratings_df(spark, TINY_TRAIN)
        catalogue_df = make_catalogue_df(spark)
        return solve_jointly(
            train_df, catalogue_df, min_genre_count=3, tolerance=0.01
        ).to_frame()

    single_block_df = solve()
    monkeypatch.setattr("halfstar.operators.packets.MAX_BLOCK_ROWS", 1)
    assert_same_table(solve(), single_block_df)


def test_values_sent_per_step_scale_at_most_linearly_with_ratings(spark, monkeypatch):
    monkeypatch.setattr("halfstar.operators.packets.MAX_BLOCK_ROWS", 2000)

    def count_values_sent(n_ratings):
        key_exprs = (
            "id div 40 AS user_id",
            f"pmod(hash(id), {n_ratings // 20}) AS item_id",
        )
        ratings_df = spark.range(n_ratings).selectExpr(
            *key_exprs, "2000 AS year_rated", "3D AS rating"
        )
        item_counts_df = ratings_df.groupBy("item_id").count().toDF("item_id", "n")
        blocks = RatingBlocks(
            ratings_df, n_ratings, item_counts_df, None, ScratchFolder(spark)
        )
        steps = [
            blocks.send(side, None, lambda block: np.ones(len(block.n))).toArrow()
            for side in (ITEMS, USERS)
        ]
        assert [
            sum(sums.sum() for sums in deserialize_packets(step)) for step in steps
        ] == [n_ratings] * 2
        return sum(sums.size for step in steps for sums in deserialize_packets(step))

    assert count_values_sent(16_000) <= 8 * count_values_sent(2000)


def test_multi_tile_multi_pass_fit_matches_join_based_fit(spark, odd, monkeypatch):
    chains = [
        bias_chain(Shrinkage(item=lam), shrunk_throughout=True) for lam in (1, 2, 3)
    ]

    def collect_estimates(fit):
        return [
            fit.estimates(**dict(zip("abc", biases))).toArrow()
            for biases in zip(*chains)
        ]

    join_fit = BiasFit(odd.train, odd.catalogue, min_genre_count=20)
    expected_tables = collect_estimates(join_fit)
    monkeypatch.setattr("halfstar.models.gathering.TABLE_BYTES_PER_RATING", 1 << 30)
    monkeypatch.setattr("halfstar.models.blocks.BUSY_FILL", 0.02)
    monkeypatch.setattr(
        "halfstar.operators.packets.MAX_BLOCK_ROWS", join_fit.n_train // 11
    )
    block_fit = BiasFit(odd.train, odd.catalogue, min_genre_count=20)
    assert block_fit.is_large and block_fit.blocks().n_tiles == 6
    for actual, expected in zip(
        collect_estimates(block_fit), expected_tables, strict=True
    ):
        assert_same_table(actual, expected)


def test_rounded_doubles_serialize_compactly_and_losslessly():
    rounded = (
        np.rint(np.random.default_rng(0).normal(0, 0.3, (1, 10_000)) * 2**30) / 2**30
    )
    edge_cases = [
        [-0.0, 0.0, 1.5],
        [5e-324, -1e-323],
        [1e308, 5e-324],
        [np.inf, 1.0],
        [0.0],
        [1.0, 1 + 2**-52],
        [],
    ]
    for matrix in [rounded, *(np.array([values], float) for values in edge_cases)]:
        assert (
            next(deserialize_packets(serialize_packets([(0, 0, 0, matrix)]))).tobytes()
            == matrix.tobytes()
        )
    assert (
        len(serialize_packets([(0, 0, 0, rounded)])["data"][0].as_py())
        < 4.1 * rounded.size
    )
