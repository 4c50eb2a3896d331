import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from halfstar.errors import DataCheckError
from halfstar.operators import ranking
from halfstar.operators.splits import (
    SampleSpec,
    check_splits,
    describe_strata,
    label_splits,
    repair_holdout,
    stable_split,
    flag_stratified_sample,
    three_way_split,
)
from halfstar.queries.splitting import (
    SPLIT_THREE_WAY_SQL,
    approx_three_way_split,
    split_stratified,
    split_three_way,
)
from halfstar.sources.dataset import Dataset
from tests.comparison import (
    assert_same_table,
    collect_sorted_rows,
    count_input_rows,
    run_sql,
)
from tests.samples import make_ratings_df, write_dataset


def pairs(spark, *user_items):
    return make_ratings_df(spark, [(user, item, 3.0, 1) for user, item in user_items])


def assert_plausible_count(count, n, probability):
    assert np.all(
        np.abs(count - n * probability)
        <= 6 * np.sqrt(n * probability * (1 - probability)) + 3
    )


@pytest.mark.parametrize("portable", [True, False])
def test_sample_size_has_no_rounding_error(spark, portable):
    flagged_df = flag_stratified_sample(
        pairs(spark, *[(user, 1) for user in range(100)]), SampleSpec(7, 1, portable)
    )
    assert collect_sorted_rows(flagged_df.groupBy("stratum", "selected").count()) == [
        (0, False, 93),
        (0, True, 7),
    ]


def test_portable_sample_selects_lowest_md5_hashes(spark):
    users = range(-100, 400)
    flagged_df = flag_stratified_sample(
        pairs(spark, *[(user, 9) for user in users]), SampleSpec(10, 28)
    )
    expected = sorted(
        users, key=lambda user: hashlib.md5(f"28:{user}:9:1:6".encode()).hexdigest()
    )[:50]
    assert {row.user_id for row in flagged_df.where("selected").collect()} == set(
        expected
    )


@pytest.mark.parametrize(
    "single_task_rows", [0, 10_000], ids=["distributed", "single task"]
)
def test_sample_size_is_exact_with_duplicate_rows(spark, monkeypatch, single_task_rows):
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", single_task_rows)
    ratings = make_ratings_df(
        spark, [(1, 1, 1.0, 1)] * 501 + [(2, 2, 5.0, 1)] * 501
    ).repartition(5)
    counts = (
        flag_stratified_sample(ratings, SampleSpec(70, 1))
        .groupBy("rating", "selected")
        .count()
    )
    assert collect_sorted_rows(counts) == [
        (1.0, False, 150),
        (1.0, True, 351),
        (5.0, False, 150),
        (5.0, True, 351),
    ]


def test_strata_between_interpolated_boundaries_may_be_empty(spark):
    strata = describe_strata(
        make_ratings_df(spark, [(1, 1, 1.0, 1), (1, 1, 5.0, 1)]), [10]
    )
    assert collect_sorted_rows(strata) == [(0, 1.0, 2.0, 1, 1), (3, 4.0, 5.0, 1, 1)]


def test_constant_ratings_form_one_stratum(spark):
    assert collect_sorted_rows(describe_strata(pairs(spark, (1, 1), (2, 2)), [70])) == [
        (0, 3.0, 3.0, 2, 2)
    ]


@pytest.mark.parametrize("percent", [0, 101])
def test_rejects_out_of_range_sample_percent(percent):
    with pytest.raises(ValueError):
        SampleSpec(percent, 1)


def test_sample_has_exact_size_per_stratum_and_is_unbiased(spark, data_dir):
    pdf = split_stratified(spark, data_dir).toPandas()
    boundaries = np.unique(np.quantile(pdf.rating, [0, 0.25, 0.5, 0.75, 1]))
    assert (pdf.stratum == np.searchsorted(boundaries[1:-1], pdf.rating)).all()
    for _, stratum in pdf.groupby("stratum"):
        assert stratum.selected.sum() == math.ceil(len(stratum) / 10)
    for key in (pdf.user_id, pdf.item_id, pdf.rating, pdf.ts // 10**7):
        groups = pdf.selected.groupby(key)
        assert_plausible_count(groups.sum(), groups.size(), 0.1)


def test_sample_depends_on_seed_but_not_partitioning(odd):
    flagged_df = flag_stratified_sample(odd.train, SampleSpec(10, 1, portable=False))
    assert_same_table(flagged_df.drop("stratum", "selected"), odd.train)
    assert_same_table(
        flagged_df,
        flag_stratified_sample(
            odd.train.repartition(7, "ts"), SampleSpec(10, 1, portable=False)
        ),
    )
    assert collect_sorted_rows(flagged_df) != collect_sorted_rows(
        flag_stratified_sample(odd.train, SampleSpec(10, 2, portable=False))
    )


def test_repair_holdout_requires_user_and_item_in_train_but_not_the_pair(spark):
    holdout = pairs(spark, (1, 20), (1, 99), (9, 10), (9, 20), (10, 1))
    splits = label_splits(train=pairs(spark, (1, 10), (2, 20)), test=holdout)
    train, test = repair_holdout(splits, col("split") == "test")
    assert collect_sorted_rows(test.select("user_id", "item_id")) == [(1, 20)]
    assert train.count() == 6


def test_three_way_split_preserves_rows_and_has_no_cold_start_ids(small):
    splits = three_way_split(small.train.repartition(3))
    assert_same_table(splits.drop("split"), small.train)
    pdf = splits.toPandas()
    train = pdf[pdf.split == "train"]
    assert set(train.user_id) == set(pdf.user_id) and set(train.item_id) == set(
        pdf.item_id
    )
    fractions = pdf.split.value_counts(normalize=True).to_dict()
    assert fractions == pytest.approx(
        {"train": 0.63, "test": 0.27, "validation": 0.10}, abs=0.005
    )


def test_check_splits_detects_missing_rows_and_cold_start_ids(spark):
    valid_splits = label_splits(train=pairs(spark, (1, 2)), test=pairs(spark, (1, 2)))
    check_splits(valid_splits, 2)
    with pytest.raises(DataCheckError, match="hold 2 rows"):
        check_splits(valid_splits, 3)
    with pytest.raises(DataCheckError, match="no training row"):
        check_splits(
            label_splits(train=pairs(spark, (1, 2)), validation=pairs(spark, (1, 1))), 2
        )


def test_stable_split_preserves_assignments_when_rows_are_added(odd):
    before = Counter(
        collect_sorted_rows(stable_split(odd.train.where("ts < 1600000000")))
    )
    after = Counter(collect_sorted_rows(stable_split(odd.train.repartition(5))))
    assert before and not before - after
    assert len({row[:4] for row in after}) == len(after)


def test_stable_split_has_expected_proportions_in_every_group(spark, data_dir):
    pdf = approx_three_way_split(spark, data_dir).toPandas().drop_duplicates()
    for key in (pdf.user_id, pdf.item_id, pdf.rating, pdf.ts // (365 * 86_400)):
        for split, probability in {
            "train": 0.63,
            "test": 0.27,
            "validation": 0.10,
        }.items():
            groups = (pdf.split == split).groupby(key)
            assert_plausible_count(groups.sum(), groups.size(), probability)


def test_three_way_split_matches_sql_for_fine_grained_ratings(spark, tmp_path):
    ratings = [(i % 31, i % 17, 3 + i % 401 / 1e4, 1 + i) for i in range(2000)]
    data_dir = write_dataset(tmp_path, ratings=ratings)
    assert_same_table(
        split_three_way(spark, data_dir), run_sql(SPLIT_THREE_WAY_SQL, data_dir)
    )


def test_three_way_split_query_scans_ratings_fewer_than_ten_times(
    spark, medium_dir, no_broadcast
):
    n_ratings = Dataset(spark, medium_dir).table("ratings").count()
    assert (
        n_ratings
        < count_input_rows(spark, lambda: split_three_way(spark, medium_dir).collect())
        < 10 * n_ratings
    )
