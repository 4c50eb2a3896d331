"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage and protects it against executor loss. Unlike caching, it also gives the
optimiser accurate size statistics, which determine whether a downstream join can broadcast the table.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from halfstar.errors import HalfstarError
from halfstar.session import setting
from halfstar.sources.folders import Folder

# Environment variable that sets the scratch directory in local mode.
SCRATCH_ENV_VAR = "HALFSTAR_SCRATCH"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. A local session without it may name one in ``HALFSTAR_SCRATCH``."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and context.master.partition("[")[0] == "local":
        path = os.environ.get(SCRATCH_ENV_VAR)
    if not path:
        raise HalfstarError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, path)


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the scratch root, for jobs without an explicit output directory."""
    return get_scratch_root(spark) / f"halfstar-{purpose}-{uuid.uuid4().hex}"


class ScratchFolder(Folder):
    """A temporary directory for intermediate tables, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, allocate_scratch_folder(spark, "scratch"))
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write rows to Parquet and read them back. Their shuffle files are no longer needed and are freed immediately."""
        path = str(self / uuid.uuid4().hex)
        with setting(self.spark, _SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(rows.schema).parquet(path)

    def store_bucketed(self, rows: DataFrame, n_buckets: int, *keys: str) -> DataFrame:
        """Store rows as a bucketed table, so joins and aggregations on ``keys`` avoid a shuffle.

        Input from ``repartition(n_buckets, *keys)`` produces one file per bucket. No catalog entry is left behind.
        """
        table_name = f"halfstar_{uuid.uuid4().hex}"
        with setting(self.spark, _SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.bucketBy(n_buckets, *keys).saveAsTable(
                table_name, "parquet", path=self._qualified(table_name)
            )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _qualified(self, table_name: str) -> str:
        """Return a fully qualified table path, since Spark resolves relative ones against the warehouse directory."""
        fs, path = self._resolve()
        return f"{fs.makeQualified(path).toString()}/{table_name}"

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


_scope: ContextVar[ScratchFolder | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote in this context. Write results elsewhere before then."""
    scratch = ScratchFolder(spark)
    token = _scope.set(scratch)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch.discard()


def get_current_scope() -> ScratchFolder | None:
    return _scope.get()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to scratch storage and read them back. Valid until the ``scratch_scope`` or application exits."""
    return (get_current_scope() or ScratchFolder(rows.sparkSession)).store(
        rows, partition_by
    )
