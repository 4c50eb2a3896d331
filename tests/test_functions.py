import datetime
import math

import pytest
from pyspark.sql.functions import col

from halfstar.functions.aggregates import arg_min, rmse, share, shrunk_mean
from halfstar.functions.ratings import is_valid, split_genres, to_utc_date, to_utc_year
from halfstar.functions.text import parse_decimal, parse_integer, split_fixed
from halfstar.session import create_local_dataframe
from tests.samples import END_OF_1999, INVALID_RATINGS, START_OF_2000, make_ratings_df


def apply(spark, data_type, values, *columns) -> dict:
    rows = (
        create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        .select("value", *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_is_valid_returns_false_not_null_for_invalid_rows(spark):
    assert {
        row[0]
        for row in make_ratings_df(spark, INVALID_RATINGS).select(is_valid()).collect()
    } == {False}


def test_is_valid_accepts_boundary_values(spark):
    assert (
        make_ratings_df(spark, [(0, -1, 0.5, 1), (1, 1, 5.0, 2**31 - 1)])
        .where(is_valid())
        .count()
        == 2
    )


def test_dates_and_years_are_utc_regardless_of_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    expected = {
        END_OF_1999: (datetime.date(1999, 12, 31), 1999),
        START_OF_2000: (datetime.date(2000, 1, 1), 2000),
        2**31 - 1: (datetime.date(2038, 1, 19), 2038),
        **dict.fromkeys([0, None, 2**63 - 1], (None, None)),
    }
    assert (
        apply(spark, "bigint", expected, to_utc_date("value"), to_utc_year("value"))
        == expected
    )


def test_split_genres_deduplicates_without_normalizing(spark):
    expected = {
        "Spy||Spy|spy|Drama ": ["Spy", "spy", "Drama "],
        "": [],
        "|": [],
        None: None,
    }
    assert apply(spark, "string", expected, split_genres("value")) == expected


def test_split_fixed_pads_and_keeps_the_remainder(spark):
    expected = {
        "2::a::b::c": ("2", "a", "b::c"),
        "2::a:::b": ("2", "a", ":b"),
        "3::short": ("3", "short", ""),
        "": ("", "", ""),
    }
    assert (
        apply(spark, "string", expected, *split_fixed(col("value"), "::", 3))
        == expected
    )


def test_split_fixed_treats_separator_as_literal(spark):
    assert apply(spark, "string", ["a.|b"], *split_fixed(col("value"), ".|", 2)) == {
        "a.|b": ("a", "b")
    }


def test_numbers_are_parsed_strictly(spark):
    expected = {
        " -012 ": (-12, -12.0),
        "4.50": (None, 4.5),
        "9" * 18: (10**18 - 1, 1e18),
        **dict.fromkeys(
            ["", "+1", "1e3", ".5", "3.", "NaN", "４", "1\t", "1\n", "1 2", "9" * 19],
            (None, None),
        ),
    }
    assert (
        apply(
            spark,
            "string",
            expected,
            parse_integer(col("value")),
            parse_decimal(col("value")),
        )
        == expected
    )


def test_shrunk_mean_and_share(spark):
    df = create_local_dataframe(spark, [(1.0,), (2.0,), (6.0,)], "value double")
    value = col("value")
    assert df.agg(
        shrunk_mean(value, 0), shrunk_mean(value, 6), share(value >= 2)
    ).first() == (3.0, 1.0, 2 / 3)
    assert df.limit(0).agg(shrunk_mean(value, 0), share(value >= 2)).first() == (
        None,
        None,
    )


def test_rmse_is_null_if_any_prediction_is_null(spark):
    df = create_local_dataframe(
        spark, [(1.0, 4.0), (5.0, 1.0), (None, 3.0)], "pred double, rating double"
    )
    assert df.agg(rmse(col("pred"))).first()[0] is None
    assert df.dropna().agg(rmse(col("pred"))).first()[0] == pytest.approx(
        math.sqrt(12.5)
    )


def test_arg_min_ignores_null_scores_and_breaks_ties_by_smallest_value(spark):
    df = create_local_dataframe(
        spark, [(3, 1.0), (1, 2.0), (2, 1.0), (0, None)], "lam int, score double"
    )
    assert df.agg(arg_min("lam", "score")).first()[0] == 2
