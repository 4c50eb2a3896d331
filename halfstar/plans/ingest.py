"""Ingest raw text files into a typed rating table and quarantine rejected lines."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from halfstar.errors import DataCheckError
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.audit import check_catalogue
from halfstar.operators.cleaning import with_catalogue
from halfstar.session import run_concurrently
from halfstar.sources.folders import Folder, Location
from halfstar.sources.raw_files import (
    ACCEPTED,
    REJECTED,
    parse_catalogue_lines,
    parse_rating_lines,
    read_lines,
)
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import StoredTable

logger = logging.getLogger(__name__)


def ingest_files(
    spark: SparkSession,
    ratings_path: Location,
    catalogue_path: Location,
    output: Location,
    label: Any = None,
) -> DataFrame:
    """Load raw rating and catalogue files and return the saved six-column rating table.

    Writes the tables ``rejected_rating_lines`` and ``rejected_catalogue_lines`` (each line with its ``reason``),
    ``catalogue`` and finally ``ratings``, tagged with ``label``. All catalogue lines with a duplicate id are rejected,
    because the correct line cannot be determined and a duplicate join key would duplicate ratings.
    """
    folder = Folder(spark, output)
    with scratch_scope(spark):
        parsed_lines = {
            "rejected_rating_lines": parse_rating_lines(
                read_lines(spark, ratings_path)
            ),
            "rejected_catalogue_lines": check_catalogue(
                parse_catalogue_lines(read_lines(spark, catalogue_path))
            ),
        }
        ratings, valid_catalogue = run_concurrently(
            spark,
            lambda name: _quarantine_invalid_lines(parsed_lines[name], folder / name),
            parsed_lines,
        )
        catalogue = StoredTable(spark, folder / "catalogue").replace(valid_catalogue)
        return StoredTable(spark, folder / "ratings").replace(
            with_catalogue(ratings, catalogue),
            label=label,
            check=lambda written: _check_count(ratings, written),
        )


def _quarantine_invalid_lines(parsed_lines: DataFrame, quarantine: Folder) -> DataFrame:
    """Quarantine lines with a ``reason`` and return the typed columns of the rest. The input is scanned only once."""
    lines = materialize(
        parsed_lines.withColumn("line", when(expr(REJECTED), col("line")))
    )
    StoredTable(lines.sparkSession, quarantine).replace(
        lines.where(REJECTED).select("line", "reason")
    )
    logger.info(
        "%d of %d lines went to %s",
        *lines.selectExpr("count(reason)", "count(*)").first(),
        quarantine,
    )
    return lines.where(ACCEPTED).drop("line", "reason")


def _check_count(accepted: DataFrame, written: DataFrame) -> None:
    n_accepted = accepted.count()
    n_written = written.count()
    if n_accepted != n_written:
        raise DataCheckError(
            f"{n_accepted} rating lines were accepted, but {n_written} rows were written"
        )


def quarantine_rating_lines(lines: DataFrame, output: Location) -> DataFrame:
    """Write the rows whose ``line`` is not a valid rating, with all their columns and a ``reason``."""
    rejected = parse_rating_lines(lines).where(REJECTED).drop(*RATING_COLUMNS)
    return StoredTable(lines.sparkSession, output).replace(rejected)
