"""Versioned Parquet tables with atomic writes, used for job outputs."""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.errors import MissingOutputError
from halfstar.sources.folders import Location, VersionedFolder


class StoredTable:
    """A table consisting of a base version and subsequently appended versions.

    Writers may pass a ``label``, which is committed atomically with the rows. Streaming jobs store their batch ID in
    it and restartable jobs store an input fingerprint, so both can skip completed work after a restart.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return bool(self.folder.versions())

    def label(self) -> Any:
        return self.folder.label()

    def read(self) -> DataFrame:
        return self._scan(*self._live_versions())

    def superseded_versions(self) -> list[str]:
        """Return the paths of obsolete versions. The table owner is responsible for deleting them once no job reads them."""
        live_versions, _ = self._live_versions()
        older_versions = {
            version
            for version in self.folder.begun_versions()
            if version < live_versions[-1]
        }
        return [
            str(self.folder / version)
            for version in sorted(older_versions.difference(live_versions))
        ]

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        label: Any = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame backed by the written files.

        ``check`` validates the written rows before they are committed. If it raises, the table is unchanged.
        """
        version = self._write(rows, partition_by)
        written_df = self._scan([version], rows.schema)
        if check:
            check(written_df)
        self._commit(version, version, rows.schema, label)
        return written_df

    def append(self, rows: DataFrame, label: Any = None) -> None:
        """Append rows to an unpartitioned table, creating it if it does not exist."""
        manifest = self.folder.manifest() or {}
        version = self._write(rows)
        self._commit(
            version,
            manifest.get("base", version),
            rows.schema,
            label,
            manifest.get("kept", []),
        )

    def compact(self) -> None:
        """Rewrite an unpartitioned table as a single version. Use when many appends have made file listing slow."""
        self.replace(self.read(), label=self.label())

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        version = self.folder.next_version()
        rows.write.parquet(
            str(self.folder / version), partitionBy=list(partition_by) or None
        )
        return version

    def _commit(
        self,
        version: str,
        base_version: str,
        schema: StructType,
        label: Any,
        kept: Sequence[str] = (),
    ) -> None:
        """Commit a snapshot of all versions from ``base_version`` onward, plus the older versions listed in ``kept``."""
        self.folder.commit(
            version,
            {"base": base_version, "kept": kept, "schema": schema.jsonValue()},
            label,
        )

    def _live_versions(self) -> tuple[list[str], StructType]:
        versions = self.folder.versions()
        if not versions:
            raise MissingOutputError(f"no complete table at {self.folder}")
        manifest = self.folder.manifest(versions[-1])
        if manifest["base"] not in versions:
            raise MissingOutputError(
                f"the table at {self.folder} has lost its version {manifest['base']}"
            )
        live_versions = (
            manifest.get("kept", []) + versions[versions.index(manifest["base"]) :]
        )
        return live_versions, StructType.fromJson(manifest["schema"])

    def _scan(self, versions: Sequence[str], schema: StructType) -> DataFrame:
        paths = [str(self.folder / version) for version in versions]
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Upsert cost scales with batch size rather than table size.

    An upsert writes only its own rows. ``combine`` reduces rows with the same key to one; it is applied at read time,
    in a single scan, and must be commutative and associative. After ``max_pending`` upserts accumulate, the next one
    compacts the latest versions. Compaction extends to an older version only if it is no larger than all newer ones
    combined, so the full table is rewritten only when the accumulated changes reach its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self.max_pending = max_pending

    def read(self) -> DataFrame:
        live_versions, schema = self._live_versions()
        df = self._scan(live_versions, schema)
        return self.combine(df).select(schema.names) if len(live_versions) > 1 else df

    def upsert(self, rows: DataFrame, label: Any = None) -> None:
        """Merge rows into the table, creating it if it does not exist."""
        live_versions, schema = self._live_versions() if self.exists() else ([], None)
        if len(live_versions) <= self.max_pending:
            self.append(self.combine(rows), label)
            return
        sizes = [(self.folder / version).size() for version in live_versions]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(live_versions) - 1,
        )
        merged_df = self.combine(
            self._scan(live_versions[compact_from:], schema).unionByName(rows)
        )
        version = self._write(merged_df)
        self._commit(
            version, version, merged_df.schema, label, kept=live_versions[:compact_from]
        )


class PartitionedTable(StoredTable):
    """A table whose versions are partitioned by an integer expression, such as the day of each row."""

    _COLUMN = "part"

    def __init__(self, spark: SparkSession, path: Location, partition_expr: Column):
        super().__init__(spark, path)
        self.part = partition_expr
        self._listings: dict[str, list[str]] = {}

    def read_parts(self, partition_values: Collection[int]) -> DataFrame:
        """Read the given partitions without listing or opening files in any other partition."""
        return self._scan(
            *self._live_versions(),
            {f"{self._COLUMN}={value}" for value in partition_values},
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        return super()._write(
            rows.withColumn(self._COLUMN, self.part).hint("rebalance", self._COLUMN),
            [self._COLUMN],
        )

    def _scan(
        self,
        versions: Sequence[str],
        schema: StructType,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        for version in set(versions) - self._listings.keys():
            self._listings[version] = (self.folder / version).find(f"{self._COLUMN}=*")
        partition_dirs = [
            (version, name) for version in versions for name in self._listings[version]
        ]
        selected_paths = [
            f"{version}/{name}"
            for version, name in partition_dirs
            if partitions is None or name in partitions
        ]
        return super()._scan(selected_paths, schema)
