from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from halfstar.errors import DataCheckError, HalfstarError, MissingOutputError
from halfstar.session import create_local_dataframe, run_concurrently
from halfstar.sources.folders import Folder
from halfstar.sources.scratch import materialize, scratch_scope, get_scratch_root
from halfstar.sources.tables import StoredTable
from halfstar.streaming.batches import create_totals_table
from tests.comparison import collect_sorted_rows


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingOutputError):
        StoredTable(spark, tmp_path / "absent").read()


def test_replace_supersedes_previous_version_and_append_adds_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(5))
    table.replace(spark.range(2))
    table.append(spark.range(1), label=7)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]
    assert table.label() == 7
    assert [Path(path).name for path in table.superseded_versions()] == ["v00000001"]


def test_compaction_preserves_rows_and_label(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch_id in range(2):
        table.append(spark.range(1), label=batch_id)
    table.compact()
    assert (
        collect_sorted_rows(table.read()),
        table.label(),
        len(table.superseded_versions()),
    ) == ([(0,), (0,)], 1, 2)


def test_write_preserves_unrelated_files_in_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    StoredTable(spark, tmp_path).replace(spark.range(2))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    with pytest.raises(DataCheckError):
        table.replace(spark.range(3), check=Mock(side_effect=DataCheckError))
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.append(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(0,), (5,)]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(
        create_local_dataframe(spark, [], "split string, id bigint"),
        partition_by=["split"],
    )
    assert StoredTable(spark, tmp_path).read().dtypes == [
        ("split", "string"),
        ("id", "bigint"),
    ]


def test_upserts_return_same_rows_before_and_after_compaction(spark, tmp_path):
    table = create_totals_table(spark, tmp_path, ["key"])
    table.max_pending = 2
    for step in range(1, 6):
        table.upsert(
            create_local_dataframe(
                spark, [(0, 1), (0, 1), (step, 5)], "key int, n bigint"
            )
        )
        assert collect_sorted_rows(table.read()) == [
            (0, 2 * step),
            *[(key, 5) for key in range(1, step + 1)],
        ]
    assert len(table.superseded_versions()) == 3


def test_materialize_writes_to_scratch_root_and_truncates_lineage(spark):
    materialized_df = materialize(
        spark.range(100).selectExpr("id % 3 AS key").distinct()
    )
    scratch_root = str(get_scratch_root(spark)).removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        scratch_root in path for path in materialized_df.inputFiles()
    )
    assert (
        "Aggregate"
        not in materialized_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(1)),
            *run_concurrently(spark, materialize, [spark.range(1)]),
        ]
    assert not any(
        Folder(spark, path).exists() for df in scoped_dfs for path in df.inputFiles()
    )
    assert outer_df.count() == materialize(spark.range(1)).count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(HalfstarError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_small_upserts_do_not_rewrite_large_table_and_read_uses_single_scan(
    spark, tmp_path
):
    table = create_totals_table(spark, tmp_path, ["key"])
    table.replace(spark.range(100_000).selectExpr("id AS key", "1L AS n"))
    for step in range(40):
        table.upsert(
            create_local_dataframe(spark, [(step % 2, 1)], "key bigint, n bigint")
        )
    totals_df = create_totals_table(spark, tmp_path, ["key"]).read()
    version_dirs = {Path(path).parent.name for path in totals_df.inputFiles()}
    assert "v00000001" in version_dirs and len(version_dirs) <= table.max_pending + 1
    assert not version_dirs & {Path(path).name for path in table.superseded_versions()}
    assert (
        totals_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert (collect_sorted_rows(totals_df.where("n > 1")), totals_df.count()) == (
        [(0, 21), (1, 21)],
        100_000,
    )


def test_read_sees_commits_from_another_table_instance(spark, tmp_path):
    reader = StoredTable(spark, tmp_path)
    writer = StoredTable(spark, tmp_path)
    for n_rows in (1, 2):
        writer.replace(spark.range(n_rows))
        assert reader.read().count() == n_rows
