"""Distribute this package to executors so that Python workers can import it."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import halfstar
from halfstar.sources.scratch import ScratchFolder


@cache
def ship_library(context: SparkContext) -> None:
    """Ship this package to executors once per SparkContext, unless it was loaded from a ``--py-files`` archive."""
    package_dir = Path(halfstar.__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        scratch = ScratchFolder(SparkSession.active())
        archive_name = f"halfstar-{uuid.uuid4().hex}.zip"
        scratch.write_bytes(archive_name, buffer.getvalue())
        context.addPyFile(str(scratch / archive_name))
