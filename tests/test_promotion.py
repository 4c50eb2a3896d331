"""Tests for model retraining and promotion. The malformed lines are synthetic."""

import pytest

from halfstar.models.storage import load_model
from halfstar.plans.promotion import retrain_and_promote
from halfstar.sources.folders import VersionedFolder
from halfstar.sources.tables import StoredTable
from tests.comparison import collect_sorted_rows
from tests.samples import write_lines

GOOD, FAULTY = "1::2::5::9", "1,2,5,9"


@pytest.fixture
def job(spark, tmp_path):
    history_path = write_lines(tmp_path / "r", ["7::8::3::9"] * 4)
    catalogue_path = write_lines(tmp_path / "c", ["2::Alpha::Spy"])

    def run(**deliveries):
        for name, lines in deliveries.items():
            write_lines(tmp_path / f"in/delivery={name}/a.dat", lines)
        return collect_sorted_rows(
            retrain_and_promote(
                spark,
                history_path,
                catalogue_path,
                tmp_path / "in",
                tmp_path,
                trial_deliveries=1,
            )
        )

    return run


def test_bad_deliveries_are_quarantined_and_crash_preserves_serving_model(
    spark, job, tmp_path, monkeypatch
):
    original_commit = VersionedFolder.commit

    def crash_on_promotion(folder, version, manifest, label=None):
        if manifest.get("source") == "candidate":
            (folder / version).write_bytes("half a manifest", b"")
            raise RuntimeError("stopped")
        original_commit(folder, version, manifest, label)

    deliveries = {
        "a": [GOOD] * 9 + [FAULTY],
        "b": [GOOD] * 3,
        "c": [GOOD, FAULTY] * 5,
        "d": [GOOD] * 2,
        "e": [FAULTY],
    }
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(VersionedFolder, "commit", crash_on_promotion)
        job(**deliveries)
    previous_model = load_model(spark, tmp_path / "in_service")
    assert previous_model.n_train == 4

    # The candidate's mean is 4.5, and its item bias is 12 * 0.5 / 14.
    assert job() == [
        ("candidate", 2, 16, 2, 0, pytest.approx(1 / 14), True),
        ("current", 0, 4, 2, 2, 2.0, False),
    ]
    serving_model = load_model(spark, tmp_path / "in_service")
    assert (
        serving_model.n_train,
        serving_model.to_frame().count(),
        previous_model.to_frame().count(),
    ) == (16, 7, 4)
    assert StoredTable(spark, tmp_path / "rejected_delivery_lines").read().count() == 7
    assert collect_sorted_rows(StoredTable(spark, tmp_path / "deliveries").read()) == [
        ("a", 10, 1, 0.1, None, False, "training"),
        ("b", 3, 0, 0.0, 0.1, False, "training"),
        ("c", 10, 5, 0.5, 0.05, True, "held_back"),
        ("d", 2, 0, 0.0, 0.1, False, "trial"),
        ("e", 1, 1, 1.0, 0.05, False, "held_back"),
    ]


def test_current_model_is_retained_without_holdout_data(spark, job, tmp_path):
    assert job(a=[FAULTY]) == [
        ("candidate", 0, 4, 0, 0, None, False),
        ("current", 0, 4, 0, 0, None, True),
    ]
    assert (
        VersionedFolder(spark, tmp_path / "in_service").manifest()["source"]
        == "current"
    )
