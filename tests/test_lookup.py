import pytest
from pyspark.sql.functions import length, spark_partition_id

from halfstar.operators.lookup import HotKeys, flag_matches, lookup
from halfstar.session import (
    broadcast_limit,
    create_local_dataframe,
    estimate_size_in_bytes,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.sizes import estimate_decoded_bytes
from tests.comparison import assert_same_table, collect_sorted_rows, count_input_rows

N_ROWS = 90_000


def make_skewed_df(spark, hot_key: str):
    """Build a DataFrame in which a third of the rows are exact duplicates with key ``hot_key``."""
    key_expr = f"if(id % 3 = 0, {hot_key}, id % 5000) AS key"
    return spark.range(N_ROWS, numPartitions=48).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


def names(spark):
    return spark.range(4000).selectExpr(
        "CAST(id AS int) AS key", "concat('name ', id) AS name"
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_small_table_is_broadcast_without_shuffle(spark):
    plan = get_executed_plan(lookup(make_skewed_df(spark, "7"), names(spark), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_table_is_not_broadcast(spark):
    plan = get_executed_plan(
        lookup(
            spark.range(10), spark.range(10**10).selectExpr("id", "id AS value"), ["id"]
        )
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "hot_key", ["7", "999999", "NULL"], ids=["listed", "unlisted", "null"]
)
def test_hot_key_is_salted_and_result_matches_left_join(
    spark, no_broadcast, fixed_partitions, hot_key
):
    skewed_df = make_skewed_df(spark, hot_key)
    joined_df = lookup(skewed_df, names(spark), ["key"])
    assert_same_table(joined_df, skewed_df.join(names(spark), "key", "left"))
    partition_sizes = (
        joined_df.select(spark_partition_id().alias("task"), "name")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < N_ROWS / 4


def test_compressed_table_with_large_decoded_size_is_not_broadcast(spark):
    titles_df = materialize(
        spark.range(500).selectExpr("id", "repeat('again ', 20000) AS title")
    )
    assert (
        estimate_size_in_bytes(titles_df)
        < broadcast_limit(spark)
        < estimate_decoded_bytes(titles_df)
    )
    plan = get_executed_plan(lookup(spark.range(10**6), titles_df, ["id"]))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_size_estimate_uses_parquet_footers_for_stored_but_not_derived_strings(spark):
    stored_df = materialize(spark.range(1000).selectExpr("id", "'abcd' AS name"))
    assert (
        estimate_decoded_bytes(stored_df)
        == estimate_decoded_bytes(stored_df.distinct())
        == 1000 * (24 + 4)
    )
    assert (
        count_input_rows(
            spark,
            lambda: estimate_decoded_bytes(
                stored_df.where("id > 5").selectExpr("name", "id * 2")
            ),
        )
        == 0
    )
    assert estimate_decoded_bytes(
        stored_df.selectExpr("repeat(name, 10) AS name")
    ) == 1000 * (16 + 40)


def test_decoded_size_includes_nested_values(spark):
    nested_df = spark.range(2).selectExpr(
        "array(struct(repeat('x', 1000), map(1, repeat('y', 1000)))) AS value"
    )
    assert 4000 < estimate_decoded_bytes(nested_df) < 4400


@pytest.mark.parametrize("partitions", [1, 10])
def test_duplicate_rows_stay_distributed_across_chained_joins(
    spark, no_broadcast, fixed_partitions, partitions
):
    df = spark.range(N_ROWS, numPartitions=partitions).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    hot_keys = HotKeys(df)
    for step in range(4):
        df = lookup(
            df,
            names(spark).withColumnRenamed("name", f"name_{step}"),
            ["key"],
            hot_keys,
        )
    result = df.withColumn("task", spark_partition_id()).toPandas()
    duplicates_per_partition = result.task[result.key == 7].value_counts()
    assert (
        len(result) == N_ROWS
        and duplicates_per_partition.max() < duplicates_per_partition.sum() / 3
    )


def test_hot_key_detection_scans_once_for_all_key_sets(spark):
    hot_keys = HotKeys(materialize(make_skewed_df(spark, "7")))
    key_sets = [["key"], ["payload"], ["key", "payload"]]
    assert (
        N_ROWS
        <= count_input_rows(spark, lambda: list(map(hot_keys.pieces, key_sets)))
        < 1.1 * N_ROWS
    )


def test_only_dominant_keys_are_hot(spark):
    assert len(HotKeys(make_skewed_df(spark, "7")).pieces(["key"])) == 1
    assert not HotKeys(spark.range(N_ROWS)).pieces(["id"])


def test_lookup_accepts_hot_keys_from_upstream_dataframe(spark, no_broadcast):
    skewed_df = make_skewed_df(spark, "7")
    joined_df = skewed_df.join(names(spark), "key", "left")
    lookup_df = names(spark).withColumn("length", length("name"))
    expected_df = joined_df.join(lookup_df, ["key", "name"], "left").select(
        "key", "payload", "name", "length"
    )
    assert_same_table(
        lookup(joined_df, lookup_df, ["key", "name"], HotKeys(skewed_df)), expected_df
    )


def test_match_flags_are_never_null(spark):
    df = create_local_dataframe(spark, [(1,), (None,), (-1,)], "key int")
    assert collect_sorted_rows(flag_matches(df, names(spark), ["key"], "known")) == [
        (None, False),
        (-1, False),
        (1, True),
    ]


def test_materialized_table_lookup_avoids_sort_and_salts_hot_key(spark, no_broadcast):
    skewed_df = spark.range(N_ROWS).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 5000, 1)) AS key", "id AS payload"
    )
    lookup_df = materialize(
        spark.range(4000).selectExpr("id AS key", "concat('name ', id) AS name")
    )
    joined_df = lookup(skewed_df, lookup_df, ["key"])
    assert "Sort" not in get_executed_plan(joined_df)
    assert_same_table(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        joined_df.select(spark_partition_id().alias("task"), "name")
        .toPandas()
        .task.value_counts()
        .max()
        < N_ROWS / 4
    )


def test_partition_count_scales_with_row_count(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr("halfstar.operators.lookup.ROWS_PER_TASK", N_ROWS // 30)
    df = spark.range(N_ROWS)
    lookup_df = spark.range(N_ROWS).selectExpr("id", "-id AS value")
    for right_df in (lookup_df, materialize(lookup_df)):
        result = (
            lookup(df, right_df, ["id"])
            .select(spark_partition_id().alias("task"), "value")
            .toPandas()
        )
        assert result.task.value_counts().max() < N_ROWS / 20
