"""Restartable jobs that load completed stages from storage instead of recomputing them."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar import __version__
from halfstar.models.bias_model import BiasModel
from halfstar.models.storage import load_model, save_model
from halfstar.sources.folders import Folder, Location, VersionedFolder
from halfstar.sources.tables import StoredTable

logger = logging.getLogger(__name__)


class Run:
    """A job's output folder. Every stage is labelled with a fingerprint of the input files and the settings.

    A stage is reused only if its label matches, so changing the inputs or settings invalidates all stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        inputs: Sequence[Location],
        settings: object,
    ):
        self.spark = spark
        self.folder = Folder(spark, output)
        paths = [str(path) for path in inputs]
        files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
        file_summary = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        self.fingerprint = hashlib.sha256(
            repr((__version__, paths, tuple(file_summary), settings)).encode()
        ).hexdigest()

    def is_done(self, stage: str) -> bool:
        done = (
            VersionedFolder(self.spark, self.folder / stage).label() == self.fingerprint
        )
        logger.info("stage %s: %s", stage, "already done" if done else "starting")
        return done

    def read(self, stage: str) -> DataFrame:
        return StoredTable(self.spark, self.folder / stage).read()

    def table(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's table, building and saving it if the stage is not complete."""
        if self.is_done(stage):
            return self.read(stage)
        return StoredTable(self.spark, self.folder / stage).replace(
            build(), label=self.fingerprint
        )

    def work_table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load or build an intermediate table, stored under ``work/`` separately from the job's results."""
        return self.table(f"work/{name}", build)

    def model(self, stage: str, build: Callable[[], BiasModel]) -> BiasModel:
        """Return a stage's model, building and saving it if the stage is not complete."""
        if not self.is_done(stage):
            save_model(self.spark, build(), self.folder / stage, self.fingerprint)
        return load_model(self.spark, self.folder / stage)
