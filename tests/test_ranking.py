import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from halfstar.operators.ranking import (
    best_first,
    exact_quantiles,
    number_rows,
    order_statistics,
    top_per_group,
)
from halfstar.session import create_local_dataframe
from tests.comparison import collect_sorted_rows

FRACTIONS = [0, 0.25, 0.5, 0.75, 1]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("known_size", [None, 6000])
def test_rows_are_numbered_in_order_across_partitions(
    spark, many_partitions, known_size
):
    df = spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 0, hash(id)) AS value"
    )
    numbered = (
        number_rows(df, [desc("value")], "position", known_size)
        .toPandas()
        .sort_values("position")
    )
    assert numbered.position.tolist() == list(range(1, 6001))
    assert numbered.value.is_monotonic_decreasing


def test_tied_rows_are_distributed_across_partitions(spark, many_partitions):
    numbered_df = number_rows(
        spark.range(6000, numPartitions=12).selectExpr("id * 0 AS value"),
        ["value"],
        "position",
    )
    assert len(numbered_df.inputFiles()) > 4


def test_id_breaks_ties_for_scores_equal_to_nine_decimals(spark):
    rows = [("a", 3, 0.1 + 0.2), ("a", 2, 0.3), ("a", 1, 0.299999), ("b", 9, -1.0)]
    top_df = top_per_group(
        create_local_dataframe(spark, rows, "g string, id int, score double"),
        ["g"],
        best_first("score", "id"),
        2,
    )
    assert collect_sorted_rows(top_df.select("g", "rank", "id")) == [
        ("a", 1, 2),
        ("a", 2, 3),
        ("b", 1, 9),
    ]


def test_group_limit_is_applied_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3
    ).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-10, 10, allow_subnormal=False) | st.sampled_from([3.0, 3.5]),
        min_size=1,
        max_size=30,
    )
)
def test_quantiles_match_numpy(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "value double")
    assert exact_quantiles(df, "value", FRACTIONS, (0.5, 5.0)) == pytest.approx(
        np.quantile(values, FRACTIONS)
    )


def test_quantiles_are_exact_when_all_values_share_one_bucket(spark):
    df = spark.range(10_001).selectExpr("3 + id * 1e-12 AS value")
    assert exact_quantiles(df, "value", [0.5], (0.5, 5.0)) == [3 + 5000 * 1e-12]


def test_empty_input_returns_no_quantiles(spark):
    assert exact_quantiles(spark.range(0), "id", FRACTIONS, (0, 1)) == []


def test_order_statistics_of_several_groups_are_exact(spark):
    values = {
        0: [0.1 + step * 2e-17 for step in range(300)] + [9.0],
        1: [2.0] * 50 + [-1.0] * 50,
        2: [5.0],
    }
    pairs = [(group, value) for group in values for value in values[group]]
    df = create_local_dataframe(spark, pairs, "group int, value double")
    assert order_statistics(df, lambda n: n // 2 + 2) == {0: values[0][151], 1: 2.0}
