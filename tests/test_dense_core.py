from halfstar.operators.dense_core import dense_core
from tests.comparison import count_shuffled_rows


def test_pruning_iteration_does_not_reshuffle_dense_pairs(spark, no_broadcast):
    dense_df = spark.range(40_000).selectExpr(
        "id div 200 AS user_id", "id % 200 AS item_id"
    )
    sparse_df = spark.range(50).selectExpr("-1 - id AS user_id", "id AS item_id")
    results = []
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(dense_core(dense_df.union(sparse_df)))
        )
        < 1.5 * 40_000
    )
    assert results[0].groupBy("n_user_items", "n_item_users").count().collect() == [
        (200, 200, 40_000)
    ]
