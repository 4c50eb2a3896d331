"""Headerless ``::``-separated text files: ``user::item::rating::ts`` and ``item::title::genres``.

Spark's CSV reader does not fit them. It treats a leading quote in a title as quoting, and its number parsing is
looser than the format allows. So lines are read as plain text and cut with column expressions.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    size,
    struct,
    when,
)

from halfstar.functions.ratings import (
    RATING_COLUMNS,
    is_valid_timestamp,
    is_valid_rating,
)
from halfstar.functions.text import (
    parse_decimal,
    parse_integer,
    split_fixed,
    split_literal,
)
from halfstar.sources.folders import Location

logger = logging.getLogger(__name__)

SEPARATOR = "::"

# Filter predicates on the rejection reason, which is null for accepted rows.
ACCEPTED = "reason IS NULL"
REJECTED = "reason IS NOT NULL"


def read_lines(spark: SparkSession, path: Location) -> DataFrame:
    """Read a UTF-8 text file, or all files under a directory, into a ``line`` column."""
    return spark.read.schema("line string").text(str(path), recursiveFileLookup=True)


def read_deliveries(spark: SparkSession, path: Location) -> DataFrame:
    """Read text files from ``delivery=NAME`` partition directories into ``line`` and ``delivery`` columns."""
    return (
        spark.read.schema("line string, delivery string")
        .text(str(path))
        .fillna("", "delivery")
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the four typed rating columns and ``reason``, the first validation failure (null for a valid rating).

    The reason is ``field_count`` for a wrong number of fields, or else the name of the first unparseable or
    out-of-range field. Supports both batch and streaming DataFrames.
    """
    fields = col("_fields")
    parsed_struct = struct(
        size(fields).alias("_field_count"),
        parse_integer(get(fields, 0)).alias("user_id"),
        parse_integer(get(fields, 1)).alias("item_id"),
        parse_decimal(get(fields, 2)).alias("rating"),
        parse_integer(get(fields, 3)).alias("ts"),
    )
    rejection_reason = (
        when(col("_field_count") != len(RATING_COLUMNS), "field_count")
        .when(isnull("user_id"), "user_id")
        .when(isnull("item_id"), "item_id")
        .when(isnull("rating") | ~is_valid_rating(col("rating")), "rating")
        .when(isnull("ts") | ~is_valid_timestamp(col("ts")), "ts")
    )
    # The generator blocks predicate pushdown. Without it, a downstream filter would parse each line multiple times.
    parsed_df = lines.withColumn(
        "_fields", split_literal(col("line"), SEPARATOR)
    ).select("*", inline(array(parsed_struct)))
    return parsed_df.withColumn("reason", rejection_reason).drop(
        "_fields", "_field_count"
    )


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Add ``item_id`` (null if unparseable) and the verbatim ``title`` and ``genres`` (empty if missing)."""
    item_id, title, genres = split_fixed(col("line"), SEPARATOR, 3)
    return lines.withColumns(
        {"item_id": parse_integer(item_id), "title": title, "genres": genres}
    )


class RatingFiles(NamedTuple):
    """Parsed rating ``rows``, with counts of total lines and malformed lines (those without exactly four fields)."""

    rows: DataFrame
    n_lines: int
    n_malformed: int


def read_ratings(spark: SparkSession, path: Location) -> RatingFiles:
    """Read each four-field line into a typed row. Unparseable fields are null, and ranges are not validated."""
    lines = read_lines(spark, path)
    is_malformed = size(split_literal(col("line"), SEPARATOR)) != len(RATING_COLUMNS)
    n_lines, n_malformed = lines.agg(count("*"), count_if(is_malformed)).first()
    if n_malformed:
        logger.warning(
            "skipping %d of %d lines in %s that do not have four fields",
            n_malformed,
            n_lines,
            path,
        )
    parsed_df = parse_rating_lines(lines).where(
        ~col("reason").eqNullSafe("field_count")
    )
    return RatingFiles(parsed_df.select(*RATING_COLUMNS), n_lines, n_malformed)


def read_catalogue(spark: SparkSession, path: Location) -> DataFrame:
    """Read each line into an ``item_id, title, genres`` row, including empty and duplicate lines."""
    return parse_catalogue_lines(read_lines(spark, path)).drop("line")
