import math

from halfstar.operators.audit import check_catalogue
from halfstar.operators.cleaning import fill_with_zero, null_safe_anti_join
from halfstar.session import create_local_dataframe
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.samples import make_catalogue_df

SCHEMA = "id bigint, rating double, title string"


def test_fills_nulls_and_nans_but_preserves_blank_strings(spark):
    df = create_local_dataframe(
        spark, [(None, math.nan, None), (1, None, ""), (2, -1.0, " ")], SCHEMA
    )
    assert collect_sorted_rows(fill_with_zero(df)) == [
        (0, 0.0, "0", 3),
        (1, 0.0, "", 1),
        (2, -1.0, " ", 0),
    ]


def test_anti_join_uses_null_safe_equality(spark):
    matched_rows = [(1, 3.0, None), (None, None, None), (2, math.nan, "a")]
    unmatched_rows = [(3, None, "a"), (3, None, "a"), (1, 3.0, "")]
    right_df = create_local_dataframe(
        spark, [*matched_rows, (3, math.nan, "a")], SCHEMA
    )
    left_df = create_local_dataframe(spark, matched_rows * 2 + unmatched_rows, SCHEMA)
    assert_same_table(
        null_safe_anti_join(left_df, right_df),
        create_local_dataframe(spark, unmatched_rows, SCHEMA),
    )


def test_rejects_all_catalogue_rows_with_duplicate_id(spark):
    catalogue_df = make_catalogue_df(
        spark,
        [(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (None, "c", ""), (None, "c", "")],
    )
    assert collect_sorted_rows(
        check_catalogue(catalogue_df).select("item_id", "reason")
    ) == [
        (None, "item_id"),
        (None, "item_id"),
        (1, "repeated_id"),
        (1, "repeated_id"),
        (2, None),
    ]
