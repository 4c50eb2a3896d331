from halfstar.operators import grouping
from halfstar.operators.summaries import single_genre_reach
from halfstar.session import setting
from tests.comparison import assert_same_table, collect_stage_metrics


def assert_partition_invariant(spark, monkeypatch, aggregate_fn):
    columns = (
        "id % 499 AS user_id",
        "id % 211 AS item_id",
        "double(id % 10 + 1) / 2 AS rating",
        "id + 1 AS ts",
    )
    ratings_df = spark.range(6000).selectExpr(*columns)
    catalogue_df = spark.range(200).selectExpr(
        "id AS item_id", "concat(id % 3, '|', id % 2) AS genres"
    )
    expected = aggregate_fn(ratings_df, catalogue_df).toArrow()
    results = []
    monkeypatch.setattr(grouping, "GROUPS_PER_TASK", 100)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        stages = collect_stage_metrics(
            spark,
            lambda: results.append(aggregate_fn(ratings_df, catalogue_df).toArrow()),
        )
    assert max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks() >= 60
    assert_same_table(results[0], expected)


def test_genre_reach_task_count_scales_with_group_count(spark, monkeypatch):
    assert_partition_invariant(spark, monkeypatch, single_genre_reach)
