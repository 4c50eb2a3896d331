"""Row-level preparation of rating tables: joining the catalogue, filling missing values, removing overlapping rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, isnan, isnull, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from halfstar.functions.ratings import genre_key, to_utc_timestamp, to_utc_year
from halfstar.operators.lookup import HotKeys, flag_matches, lookup
from halfstar.sources.scratch import materialize


def with_catalogue(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the raw ``title`` and ``genres``; both are null for items missing from the catalogue."""
    return lookup(rows, catalogue.select("item_id", "title", "genres"), ["item_id"])


def with_genre_key(
    rows: DataFrame, catalogue: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``genres`` as the non-null key used by the models."""
    return lookup(
        rows, catalogue.select("item_id", "genres"), ["item_id"], hot_keys
    ).withColumn("genres", genre_key())


def with_rating_time(ratings: DataFrame) -> DataFrame:
    """Add ``rated_at`` and its UTC year ``year_rated``; both are null if ``ts`` is invalid."""
    return ratings.withColumns(
        {"rated_at": to_utc_timestamp(), "year_rated": to_utc_year()}
    )


def is_missing(field: StructField) -> Column:
    """Return a predicate that is true for null or NaN values. Empty strings do not count as missing."""
    is_null = isnull(field.name)
    return (
        is_null | isnan(field.name)
        if isinstance(field.dataType, DoubleType | FloatType)
        else is_null
    )


def fill_with_zero(rows: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with ``'0'``, and count the filled values in ``n_filled``."""
    missing = {field.name: is_missing(field) for field in rows.schema}
    filled = [
        when(missing[field.name], lit(0).cast(field.dataType))
        .otherwise(col(field.name))
        .alias(field.name)
        for field in rows.schema
    ]
    return rows.select(
        *filled, sum(flag.cast("int") for flag in missing.values()).alias("n_filled")
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with no match in ``other`` on ``columns`` (default: all shared columns), keeping duplicates.

    Null equals null and NaN equals NaN. The overlap is found by grouping the union of both sides, so partial
    aggregation collapses duplicates before the shuffle. Only the overlap, which is usually small, is joined back.
    """
    columns = list(columns or [name for name in rows.columns if name in other.columns])
    tagged = rows.select(*columns, lit(1).alias("_side")).unionByName(
        other.select(*columns, lit(2).alias("_side"))
    )
    join_key = struct(*columns).alias("_row")
    overlap = (
        tagged.groupBy(columns)
        .agg(bit_or("_side").alias("_sides"))
        .where("_sides = 3")
        .select(join_key)
    )
    flagged = flag_matches(
        rows.select("*", join_key), materialize(overlap), ["_row"], "_shared"
    )
    return flagged.where("NOT _shared").select(rows.columns)
