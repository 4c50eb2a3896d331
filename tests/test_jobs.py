"""Tests for batch job outputs, idempotent reruns and crash recovery."""

import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from halfstar.errors import MissingOutputError, NoRatingsError
from halfstar.models.fitting import BiasFit
from halfstar.models.storage import load_model
from halfstar.models.terms import TERMS, Shrinkage
from halfstar.plans import study
from halfstar.plans.ingest import ingest_files
from halfstar.plans.report import write_report, write_results
from halfstar.plans.run import Run
from halfstar.plans.splits import split_raw_files
from halfstar.plans.upkeep import LatestRatings
from halfstar.sources.folders import VersionedFolder
from halfstar.sources.tables import StoredTable
from tests import brute_force
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.samples import (
    make_edge_case_tables,
    make_ratings_df,
    write_lines,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def table(spark, path):
    return StoredTable(spark, path).read()


def versions(root_dir: Path) -> set[Path]:
    return {manifest.parent for manifest in root_dir.rglob("_manifest.json")}


@pytest.fixture(scope="module")
def raw_files(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    tables = make_edge_case_tables()
    return [
        write_lines(raw_dir / name, [row[0] for row in tables[name]])
        for name in ("rating_lines", "movie_lines")
    ]


@pytest.fixture(scope="module")
def finished_study(spark, raw_files, tmp_path_factory):
    study_dir = tmp_path_factory.mktemp("study")
    study.run_study(spark, *raw_files, study_dir)
    return study_dir


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    # The malformed lines are synthetic.
    ratings_path = write_lines(
        tmp_path / "r",
        ["1::1::4::9", "1::1::4::9", "1::2::3::9", "1::3::3::9", "", "1::1::9::9"],
    )
    catalogue_path = write_lines(
        tmp_path / "c", ["1::One::A", "2::Two::B", "02::Deux::B", "id::title::genres"]
    )
    for _ in range(2):
        ingest_files(spark, ratings_path, catalogue_path, tmp_path / "out")
    assert collect_sorted_rows(table(spark, tmp_path / "out/ratings")) == [
        (1, 1, 4.0, 9, "One", "A"),
        (1, 1, 4.0, 9, "One", "A"),
        (1, 2, 3.0, 9, None, None),
        (1, 3, 3.0, 9, None, None),
    ]
    assert collect_sorted_rows(
        table(spark, tmp_path / "out/rejected_rating_lines")
    ) == [
        ("", "field_count"),
        ("1::1::9::9", "rating"),
    ]
    assert collect_sorted_rows(
        table(spark, tmp_path / "out/rejected_catalogue_lines")
    ) == [
        ("02::Deux::B", "repeated_id"),
        ("2::Two::B", "repeated_id"),
        ("id::title::genres", "item_id"),
    ]


def test_splits_are_reproducible_and_readable_as_plain_parquet(
    spark, raw_files, finished_study, tmp_path
):
    reversed_path = write_lines(
        tmp_path / "r.dat",
        reversed([row[0] for row in make_edge_case_tables()["rating_lines"]]),
    )
    splits_df = split_raw_files(spark, reversed_path, raw_files[1], tmp_path / "out")
    assert_same_table(splits_df, table(spark, finished_study / "splits"))
    test_partition_df = spark.read.parquet(
        str(tmp_path / "out/splits/v00000001/split=test")
    )
    assert_same_table(
        test_partition_df, splits_df.where("split = 'test'").drop("split")
    )


def test_study_scores_match_brute_force_on_saved_splits(spark, finished_study):
    splits = table(spark, finished_study / "splits").toPandas().fillna({"genres": "0"})
    splits["year_rated"] = splits.ts.astype("datetime64[s]").dt.year
    train, test, validation = (
        splits[splits.split == name].reset_index()
        for name in ("train", "test", "validation")
    )

    def compute_expected_score(holdout, lambdas):
        predictions = train.rating.mean() + brute_force.biases(
            train, holdout, lambdas
        ).sum(axis=1)
        return len(holdout), pytest.approx(
            brute_force.rmse(predictions - holdout.rating)
        )

    scores = table(spark, finished_study / "scores").collect()
    actual = {(score.stage, score.setting): (score.n, score.rmse) for score in scores}
    assert len(actual) == 50 and sum(score.best for score in scores) == 6
    assert actual["plain", 4] == compute_expected_score(test, (0, 0, 0, 0))
    assert actual["user_genre", 3] == compute_expected_score(test, (2, 5, 40, 3))
    assert actual["validation", 0] == compute_expected_score(validation, (2, 5, 40, 8))


def test_study_resumes_after_crash_without_recomputing_stages(
    spark, raw_files, finished_study, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BiasFit, "model", Mock(side_effect=SimulatedCrash))
        study.run_study(spark, *raw_files, tmp_path)
    with pytest.raises(MissingOutputError):
        write_report(spark, tmp_path)

    assert_same_table(
        study.run_study(spark, *raw_files, tmp_path),
        table(spark, finished_study / "scores"),
    )
    assert {version.name for version in versions(tmp_path)} == {"v00000001"}


def test_tuned_study_saves_best_params_and_reports_them_without_rating_data(
    spark, raw_files, tmp_path
):
    scores_df = study.run_study(
        spark, *raw_files, tmp_path / "run", study.StudySettings(shrinkage=None)
    )
    best_scores = {row.stage: row for row in scores_df.where("best").collect()}
    shrinkage = load_model(spark, tmp_path / "run/final_model").shrinkage
    assert (
        shrinkage
        == {term: best_scores[term.name].setting for term in TERMS}
        != dict(zip(TERMS, Shrinkage()))
    )

    run_dir = shutil.copytree(
        tmp_path / "run",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("split=*", "ratings"),
    )
    assert write_results(spark, run_dir).count() == 54
    regularised = collect_sorted_rows(
        table(spark, run_dir / "report/regularised_scores").select(
            "model", "lam", "rmse"
        )
    )
    assert regularised == sorted(
        (term.name, lam, best_scores[term.name].rmse) for term, lam in shrinkage.items()
    )
    assert (
        table(spark, run_dir / "report/validation_score").first().rmse
        == best_scores["validation"].rmse
    )
    for term in TERMS:
        curve_df = scores_df.where(scores_df.stage == term.name).selectExpr(
            "setting AS lam", "rmse", "best"
        )
        assert_same_table(table(spark, run_dir / f"report/{term.name}_curve"), curve_df)


def test_study_tuning_raises_on_empty_split(spark, tmp_path):
    ratings_path = write_lines(tmp_path / "r", ["1::1::4::9"])
    catalogue_path = write_lines(tmp_path / "c", ["1::One::A"])
    with pytest.raises(NoRatingsError, match="test split is empty"):
        study.run_study(
            spark,
            ratings_path,
            catalogue_path,
            tmp_path / "run",
            study.StudySettings(shrinkage=None),
        )


def test_changed_inputs_or_settings_invalidate_stage(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in/a.dat", ["x"]).parent
    build = Mock(return_value=spark.range(1))

    def run_and_count_builds(settings) -> int:
        Run(spark, tmp_path / "out", [input_dir], settings).table("stage", build)
        return build.call_count

    assert [
        run_and_count_builds(1),
        run_and_count_builds(1),
        run_and_count_builds(2),
    ] == [1, 1, 2]
    write_lines(input_dir / "b.dat", ["y"])
    assert run_and_count_builds(2) == 3


def test_report_requires_only_a_copy_of_the_run_directory(
    spark, finished_study, tmp_path
):
    run_dir = shutil.copytree(finished_study, tmp_path / "copy")
    metrics = dict(write_report(spark, run_dir, popular_count=500).collect())
    train_test_df = table(spark, run_dir / "splits").where("split <> 'validation'")
    plain_scores = dict(
        table(spark, run_dir / "scores")
        .where("stage = 'plain'")
        .select("setting", "rmse")
        .collect()
    )
    assert metrics["ratings"] == train_test_df.count()
    assert {
        n_terms: metrics[f"rmse_{n_terms}"] for n_terms in range(5)
    } == pytest.approx(plain_scores)

    def read_report(name):
        return table(spark, run_dir / "report" / name).toPandas()

    assert read_report("user_mean_histogram").n.sum() == metrics["users"]
    assert (
        read_report("item_mean_histogram").n.sum()
        == read_report("item_count_histogram").n.sum()
        == metrics["items"]
    )
    assert read_report("popular_genres")[["rank", "genres"]].values.tolist() == [
        [1, "Drama"]
    ]
    assert set(read_report("data_dictionary").column_name) == {
        "user_id",
        "item_id",
        "rating",
        "ts",
        "title",
        "genres",
    }

    StoredTable(spark, run_dir / "splits").replace(train_test_df, label="a later run")
    with pytest.raises(MissingOutputError, match="earlier splits"):
        write_report(spark, run_dir)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0, 1)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    batches = [
        [
            (1, 1, 5.0, 9),
            (2, 2, 3.0, 10),
            (3, 3, 1.0, 11),
            (4, 4, 3.5, 10),
            (5, 5, 1.0, 5),
            (6, 6, 7.0, 5),
        ],
        [(3, 3, 0.5, 12), (4, 4, 2.0, 10), (5, 5, 2.0, 6)],
    ]
    latest = LatestRatings(spark, tmp_path)
    latest.table.max_pending = 2
    latest.start_from(
        make_ratings_df(
            spark, [(key, key, 3.0, 10) for key in (1, 2, 3, 4)] + [(1, 1, 4.0, 8)]
        )
    )
    for batch_index in order:
        latest.merge(make_ratings_df(spark, batches[batch_index]))
    assert collect_sorted_rows(latest.read()) == [
        (1, 1, 3.0, 10, "unchanged"),
        (2, 2, 3.0, 10, "unchanged"),
        (3, 3, 0.5, 12, "updated"),
        (4, 4, 3.5, 10, "updated"),
        (5, 5, 2.0, 6, "inserted"),
    ]


def test_crash_during_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    latest = LatestRatings(spark, tmp_path)
    latest.start_from(make_ratings_df(spark, [(1, 1, 3.0, 10)]))
    monkeypatch.setattr(VersionedFolder, "commit", Mock(side_effect=SimulatedCrash))
    with pytest.raises(SimulatedCrash):
        latest.merge(make_ratings_df(spark, [(1, 1, 5.0, 11)]))
    assert collect_sorted_rows(latest.read()) == [(1, 1, 3.0, 10, "unchanged")]
