"""Helpers for comparing Spark results with DuckDB results or with expected rows defined in a test."""

import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.dataset import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement with each table in the dataset directory registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Count the rows Spark reads from files during a job, including intermediate tables."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, job))


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def count_shuffled_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, job))


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measuring a job")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage) for stage in stages if tracker.getStageInfo(stage)
    ]


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, in any row order. Floats may differ by ``tolerance``; nulls and NaNs must match."""
    left = _canonicalise_table(actual)
    right = _canonicalise_table(expected)
    assert list(zip(left.schema.names, left.schema.types)) == list(
        zip(right.schema.names, right.schema.types)
    )
    assert left.num_rows == right.num_rows
    for name in left.schema.names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name], right[name], rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), name


def _canonicalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.schema.names, types)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
