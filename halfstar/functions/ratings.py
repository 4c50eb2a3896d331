"""Validation rules and derived features for ratings.

Dates and years are always UTC. They are computed from the epoch day, so the session's time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    split,
    timestamp_seconds,
    when,
    year,
)

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

# Inclusive bounds for valid ratings and timestamps (epoch seconds).
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
FIRST_TS, LAST_TS = 1, 2_147_483_647

SECONDS_PER_DAY = 86_400

# Sentinel genre key for items with no genres or no catalogue row.
NO_GENRES = "0"


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is in the valid range. Returns false for NaN and null for null input."""
    return rating.between(LOWEST_RATING, HIGHEST_RATING)


def is_valid_timestamp(ts: Column) -> Column:
    """Check whether epoch seconds are in the valid range, which excludes zero, negative and millisecond values."""
    return ts.between(FIRST_TS, LAST_TS)


def is_complete() -> Column:
    """Check whether all four rating columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS))


def is_valid() -> Column:
    """Check whether a rating row is valid for analysis and training. Never returns null."""
    return (
        is_complete() & is_valid_rating(col("rating")) & is_valid_timestamp(col("ts"))
    )


def to_utc_timestamp(ts_col: str = "ts") -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return when(is_valid_timestamp(col(ts_col)), timestamp_seconds(ts_col))


def to_utc_date(ts_col: str = "ts") -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    seconds = col(ts_col)
    return when(
        is_valid_timestamp(seconds),
        date_from_unix_date((seconds / SECONDS_PER_DAY).cast("int")),
    )


def to_utc_year(ts_col: str = "ts") -> Column:
    """Convert epoch seconds to a UTC calendar year, or null if out of range."""
    return year(to_utc_date(ts_col))


def genre_key(genres_col: str = "genres") -> Column:
    """Return the genre key used by models: the unmodified genre string, or ``NO_GENRES`` if it is null."""
    return coalesce(genres_col, lit(NO_GENRES))


def split_genres(genres_col: str = "genres") -> Column:
    """Split a ``|``-delimited genre list into distinct, non-empty names, preserving whitespace and case."""
    return array_distinct(array_remove(split(genres_col, r"\|"), ""))
