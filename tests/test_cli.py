import shutil

import pytest

from halfstar.cli import main
from halfstar.models.storage import load_model
from halfstar.sources.tables import StoredTable
from tests.samples import write_lines

pytestmark = pytest.mark.usefixtures("spark")


def test_lists_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "model_ladder: Compare the five nested plain models" in capsys.readouterr().out
    )


def test_runs_query_and_saves_result(spark, small_dir, tmp_path, capsys):
    assert main(["query", "yearly_means", small_dir, "--save", str(tmp_path)]) == 0
    assert "mean_rating" in capsys.readouterr().out
    assert StoredTable(spark, tmp_path).read().columns == [
        "year_rated",
        "n",
        "mean_rating",
    ]


def test_fits_and_serves_model(spark, odd, odd_dir, tmp_path):
    model_path = str(tmp_path / "model")
    assert main(["fit", odd_dir, model_path, "--shrinkage", "1", "2", "3.5", "4"]) == 0
    assert list(load_model(spark, model_path).shrinkage.values()) == [1, 2, 3.5, 4]
    assert main(["fold-in", odd_dir, model_path]) == 0

    (tmp_path / "arrivals").mkdir()
    shutil.copy(odd.path("score_requests"), tmp_path / "arrivals")
    assert main(["score", odd_dir, model_path, str(tmp_path / "batch")]) == 0
    assert (
        main(
            [
                "stream-requests",
                str(tmp_path / "arrivals"),
                odd_dir,
                model_path,
                str(tmp_path / "live"),
            ]
        )
        == 0
    )
    batch_df, streamed_df = (
        StoredTable(spark, tmp_path / name).read()
        for name in ("batch", "live/predictions")
    )
    assert sorted(batch_df.select(streamed_df.columns).collect()) == sorted(
        streamed_df.collect()
    )

    assert (
        main(["recommend", odd_dir, model_path, str(tmp_path / "top"), "--top", "2"])
        == 0
    )
    assert {
        row.rank for row in StoredTable(spark, tmp_path / "top").read().collect()
    } == {1, 2}


def test_ingests_raw_files(tmp_path, capsys):
    ratings_path = write_lines(tmp_path / "r", ["1::2::3::4"])
    catalogue_path = write_lines(tmp_path / "c", ["2::Alpha::Spy"])
    assert (
        main(["ingest", str(ratings_path), str(catalogue_path), str(tmp_path / "out")])
        == 0
    )
    assert "Alpha" in capsys.readouterr().out


def test_reports_application_errors_without_traceback(tmp_path, capsys):
    assert main(["report", str(tmp_path)]) == 1
    assert "no complete table" in capsys.readouterr().err
