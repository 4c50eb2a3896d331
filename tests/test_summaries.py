import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators.summaries import (
    compute_histogram,
    profile_with_catalogue,
    rank_genres,
    rated_items,
    get_supported_genres,
)
from halfstar.queries.exploration import share_user_mean
from halfstar.session import (
    broadcast_limit,
    create_local_dataframe,
    estimate_size_in_bytes,
)
from halfstar.sources.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.samples import TINY_TRAIN, make_catalogue_df, make_ratings_df


def collect_histogram_bins(spark, values, **options):
    return collect_sorted_rows(
        compute_histogram(
            create_local_dataframe(
                spark, [(float(value),) for value in values], "x double"
            ),
            "x",
            **options,
        )
    )


def test_bins_are_right_closed(spark):
    expected = [(0, 0.5, 1.5, 2), (1, 1.5, 2.5, 2), (2, 2.5, 3.5, 1), (3, 3.5, 4.5, 1)]
    assert collect_histogram_bins(spark, [1, 1.5, 2, 2.5, 2.6, 4], bins=4) == expected


def test_log_scale_bins_report_edges_in_original_units(spark):
    bins = collect_histogram_bins(
        spark, [1, 3, 4, 10, 100, 1000], bins=4, log_scale=True
    )
    assert [n for *_, n in bins] == [2, 2, 1, 1]
    assert [lo for _, lo, _, _ in bins] == pytest.approx(
        [10 ** (power - 0.5) for power in range(4)]
    )


def test_equal_values_fall_in_one_narrow_bin(spark):
    assert collect_histogram_bins(spark, [3, 3]) == [
        (0, pytest.approx(2.95), pytest.approx(3.05), 2)
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(50, 500).map(lambda hundredths: hundredths / 100),
        min_size=1,
        max_size=40,
    )
)
def test_bins_are_consecutive_and_cover_all_values(spark, values):
    bins = collect_histogram_bins(spark, values)
    assert [bin_index for bin_index, *_ in bins] == list(range(len(bins)))
    assert sum(n for *_, n in bins) == len(values)
    assert bins[0][1] <= min(values) + 1e-9 and max(values) <= bins[-1][2] + 1e-9


def test_support_counts_whole_genre_strings(spark):
    items = rated_items(make_ratings_df(spark, TINY_TRAIN), make_catalogue_df(spark))
    assert collect_sorted_rows(get_supported_genres(items, 6)) == [("Comedy", 6)]
    assert collect_sorted_rows(get_supported_genres(items, 7)) == []


def test_null_genres_are_grouped_with_literal_zero(spark):
    items = create_local_dataframe(
        spark, [(None, 2), ("0", 1), ("", 2)], "genres string, n bigint"
    )
    assert collect_sorted_rows(get_supported_genres(items, 3)) == [("0", 3)]


def test_tied_genres_rank_by_code_point_with_null_last(spark):
    rows = [(None, 1), ("\U0001f39e", 1), ("Ｚ", 1), ("a", 1), ("B", 1), ("z", 2)]
    ranked = collect_sorted_rows(
        rank_genres(
            create_local_dataframe(spark, rows, "genres string, n bigint"),
            popular_count=2,
        )
    )
    assert [genres for _, genres, _, _ in ranked] == [
        "z",
        "B",
        "a",
        "Ｚ",
        "\U0001f39e",
        None,
    ]
    assert [popular for *_, popular in ranked] == [True] + [False] * 5


def test_validity_filter_is_pushed_down_to_parquet_scan(spark, small_dir, capsys):
    share_user_mean(spark, small_dir).explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "GreaterThanOrEqual(rating,0.5)" in pushed_filters
        and "LessThanOrEqual(ts,2147483647)" in pushed_filters
    )


@pytest.mark.parametrize(("repeats", "broadcast"), [(1, True), (20_000, False)])
def test_profile_broadcasts_catalogue_only_if_small_in_memory(
    spark, repeats, broadcast
):
    titles = spark.range(500).selectExpr(
        "id AS item_id", f"repeat('again ', {repeats}) AS title", "'Drama' AS genres"
    )
    catalogue = materialize(titles)
    ratings = spark.range(10**10).selectExpr("id AS item_id")
    plan = (
        profile_with_catalogue(ratings, catalogue)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert estimate_size_in_bytes(catalogue) < broadcast_limit(spark)
    assert ("Broadcast" in plan, "SortMergeJoin" in plan) == (broadcast, not broadcast)
