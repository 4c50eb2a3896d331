from halfstar.models.diagnostics import term_coverage
from tests.test_grouping import assert_partition_invariant


def test_task_count_scales_with_key_cardinality(spark, monkeypatch):
    def compute_coverage(ratings_df, catalogue_df):
        return term_coverage(
            ratings_df.where("user_id < 400"),
            {"test": ratings_df.where("user_id > 300")},
            catalogue_df,
        )

    assert_partition_invariant(spark, monkeypatch, compute_coverage)
