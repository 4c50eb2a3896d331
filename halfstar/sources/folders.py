"""Directory utilities for any file system Spark supports: HDFS, object storage or local disk."""

from __future__ import annotations

import json
import os
from itertools import count, takewhile
from typing import Any

from pyspark.sql import SparkSession

MANIFEST = "_manifest.json"


class Folder:
    """A path wrapper providing file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use by non-Spark libraries."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory, or 0 if it does not exist."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        fs, path = self._resolve(pattern)
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or [])
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def read_json(self, name: str) -> Any:
        fs, path = self._resolve(name)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file to a temporary path and rename it, so readers never see a partial write."""
        fs, path = self._resolve(name)
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not write {self.path}/{name}")

    def _resolve(self, name: str | None = None):
        hadoop_path_cls = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        path = hadoop_path_cls(f"{self.path}/{name}" if name else self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


Location = str | os.PathLike | Folder


class VersionedFolder(Folder):
    """A directory of numbered versions: ``v00000001``, ``v00000002`` and so on.

    The manifest is written last and acts as a version's commit marker, so an interrupted write leaves the previous
    version current. Existing data is never overwritten. Assumes a single writer at a time.
    """

    _VERSION_PATTERN = "v" + "[0-9]" * 8

    def __init__(self, spark: SparkSession, path: Location):
        super().__init__(spark, path)
        self._committed: list[str] = []

    def versions(self) -> list[str]:
        """Return committed versions, oldest first. The listing is cached; later calls only check for newer versions."""
        if not self._committed:
            self._committed = [
                match.split("/")[0]
                for match in self.find(f"{self._VERSION_PATTERN}/{MANIFEST}")
            ]
        else:
            new_versions = [
                name
                for name in self._begun_after(self._committed[-1])
                if (self / name / MANIFEST).exists()
            ]
            self._committed = self._committed + new_versions
        return self._committed

    def manifest(self, version: str | None = None) -> dict | None:
        """Return a version's manifest (the latest by default), or ``None`` if nothing has been committed."""
        versions = [version] if version else self.versions()
        return (self / versions[-1]).read_json(MANIFEST) if versions else None

    def label(self) -> Any:
        """Return the latest commit's label, such as a batch ID, or ``None`` if there is none."""
        return (self.manifest() or {}).get("label")

    def begun_versions(self) -> list[str]:
        """Return all versions, including uncommitted ones, oldest first."""
        return self.find(self._VERSION_PATTERN)

    def next_version(self) -> str:
        committed = self.versions()
        existing = (
            committed[-1:] + self._begun_after(committed[-1])
            if committed
            else self.begun_versions()
        )
        return _version_name(int(existing[-1][1:]) + 1 if existing else 1)

    def commit(self, version: str, manifest: dict, label: Any = None) -> None:
        (self / version).write_json(MANIFEST, {**manifest, "label": label})

    def _begun_after(self, version: str) -> list[str]:
        candidates = map(_version_name, count(int(version[1:]) + 1))
        return list(takewhile(lambda name: (self / name).exists(), candidates))


def _version_name(number: int) -> str:
    return f"v{number:08d}"
