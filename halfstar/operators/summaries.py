"""Exact descriptive statistics: profiles, histograms, shares and genre rankings.

Statistics that depend only on the item are pre-aggregated by item, so the catalogue is joined to one row per item
rather than to the individual ratings.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log10,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from halfstar.functions.aggregates import share
from halfstar.functions.ratings import genre_key, split_genres, to_utc_date
from halfstar.operators.cleaning import is_missing
from halfstar.operators.grouping import scale_shuffle_partitions
from halfstar.operators.lookup import semi_join, lookup, materialize_for_stats, sized
from halfstar.operators.ranking import number_rows
from halfstar.sources.scratch import materialize

# Minimum rating counts for a genre string to be marked popular and to get a user-genre bias, respectively.
POPULAR_GENRE_COUNT = 100_000
MIN_GENRE_COUNT = 1_000

HISTOGRAM_BINS = 30
CONSTANT_BIN_WIDTH = 0.1
BIN_EDGE_TOLERANCE = 1e-8

# Means of equal ratings can differ by rounding error. Values within this relative tolerance are treated as constant.
CONSTANT_TOLERANCE = 1e-10


def profile(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute each column's data type, missing value count and range in a single scan.

    ``weight`` names a column of frequency weights, which is excluded from the profile.
    """
    row_weight = col(weight) if weight else lit(1)
    column_profiles = []
    for field in rows.schema:
        if field.name == weight:
            continue
        missing = is_missing(field)
        non_missing_value = when(~missing, col(field.name))
        bounds = (F.min(non_missing_value), F.max(non_missing_value))
        null_bounds = (lit(None), lit(None))
        min_number, max_number = (
            bounds if isinstance(field.dataType, NumericType) else null_bounds
        )
        min_text, max_text = (
            bounds if isinstance(field.dataType, StringType) else null_bounds
        )
        column_profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                zeroifnull(F.sum(row_weight)).alias("n_rows"),
                zeroifnull(F.sum(when(missing, row_weight))).alias("n_missing"),
                min_number.cast("double").alias("min_number"),
                max_number.cast("double").alias("max_number"),
                min_text.cast("string").alias("min_text"),
                max_text.cast("string").alias("max_text"),
            )
        )
    return rows.agg(array(*column_profiles).alias("entries")).select(inline("entries"))


def profile_with_catalogue(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the ``profile`` of ratings joined to the catalogue, without performing the row-level join."""
    return profile(ratings).unionByName(
        profile(rated_items(ratings, catalogue).drop("item_id"), weight="n")
    )


def rated_items(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each rated item's rating count ``n`` and catalogue columns, which are null for unmatched items."""
    return (
        ratings.groupBy("item_id")
        .agg(count("*").alias("n"))
        .join(sized(catalogue), "item_id", "left")
    )


def compute_rating_stats(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the rating count ``n`` and ``mean_rating``, grouped by ``keys``."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )


def compute_dataset_summary(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row with the counts of ratings, users, items, genre strings and single genres, and the date range."""
    item_stats = ratings.groupBy("item_id").agg(
        count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    items = materialize(
        item_stats.join(sized(catalogue.select("item_id", "genres")), "item_id", "left")
    )
    genre_strings = items.select("genres").dropna().distinct()
    genre_names = genre_strings.select(explode(split_genres())).distinct()
    users = ratings.select("user_id").distinct()
    totals = items.selectExpr(
        "coalesce(sum(n), 0) AS n_ratings",
        "count(*) AS n_items",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )
    return totals.select(
        "n_ratings",
        users.agg(count("*")).scalar().alias("n_users"),
        "n_items",
        genre_strings.agg(count("*")).scalar().alias("n_genre_strings"),
        genre_names.agg(count("*")).scalar().alias("n_single_genres"),
        to_utc_date("first_ts").alias("first_date"),
        to_utc_date("last_ts").alias("last_date"),
    )


def compute_histogram(
    rows: DataFrame, column: str, bins: int = HISTOGRAM_BINS, log_scale: bool = False
) -> DataFrame:
    """Count a column's values in equal-width, right-closed bins. Returns ``bin, lo, hi, n``, including empty bins.

    Bins are centred on multiples of their width, following plotting library conventions. With ``log_scale`` they have
    equal width on a log10 scale, but their edges are still reported in the column's original units.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least 2 bins, not {bins}")
    value = log10(column) if log_scale else col(column).cast("double")
    values = materialize(rows.select(value.alias("value")).dropna())
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        origin, width, n_bins = 0.0, CONSTANT_BIN_WIDTH, 0
    else:
        is_constant = math.isclose(min_value, max_value, rel_tol=CONSTANT_TOLERANCE)
        width = (
            CONSTANT_BIN_WIDTH if is_constant else (max_value - min_value) / (bins - 1)
        )
        origin = width / 2 + math.floor((min_value - width / 2) / width) * width
        n_bins = max(1, math.ceil((max_value - origin) / width - BIN_EDGE_TOLERANCE))

    bin_index = greatest(
        lit(0), ceil((col("value") - origin) / width - BIN_EDGE_TOLERANCE) - 1
    )
    all_bins = rows.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "id AS bin", "0L AS n"
    )
    counts = values.select(bin_index.alias("bin"), lit(1).alias("n")).unionByName(
        all_bins
    )
    lo = col("bin") * width + origin
    hi = (col("bin") + 1) * width + origin
    if log_scale:
        lo, hi = F.pow(10, lo), F.pow(10, hi)
    totals = counts.groupBy("bin").agg(F.sum("n").alias("n"))
    return totals.select(col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"), "n")


def compute_user_shares(user_stats: DataFrame) -> DataFrame:
    """Compute the shares of users with a mean rating >= 3 and <= 2 from per-user ``compute_rating_stats`` output."""
    mean = col("mean_rating")
    return user_stats.agg(
        count("*").alias("n_users"),
        share(mean >= 3).alias("share_ge_3"),
        share(mean <= 2).alias("share_le_2"),
    )


def compute_item_shares(item_stats: DataFrame) -> DataFrame:
    """Compute the shares of items with a mean rating of 3 to 4, with at most 10 ratings and with at least 100.

    ``item_stats`` is the per-item output of ``compute_rating_stats``.
    """
    is_mid_rated = col("mean_rating").between(3, 4)
    return item_stats.agg(
        count("*").alias("n_items"),
        count_if(is_mid_rated).alias("n_3_to_4"),
        share(is_mid_rated).alias("share_3_to_4"),
        share(col("n") <= 10).alias("share_le_10"),
        share(col("n") >= 100).alias("share_ge_100"),
    )


def get_supported_genres(
    items: DataFrame, min_count: int = MIN_GENRE_COUNT
) -> DataFrame:
    """Return the genre keys with at least ``min_count`` ratings. ``items`` must have ``genres`` and a count ``n``."""
    totals = items.groupBy(genre_key().alias("genres")).agg(F.sum("n").alias("n"))
    return totals.where(col("n") >= min_count)


def get_supported_items(
    items: DataFrame, min_count: int = MIN_GENRE_COUNT
) -> DataFrame:
    """Materialize and return the ``item_id`` and genre key of items in supported genres.

    ``items`` must have ``genres`` and a count ``n``.
    """
    item_genres = materialize(items.select("item_id", genre_key().alias("genres"), "n"))
    return materialize(
        semi_join(
            item_genres,
            materialize_for_stats(get_supported_genres(item_genres, min_count)),
            ["genres"],
        ).drop("n")
    )


def rank_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Sum ``n`` per key and rank the keys from 1 by descending total. Ties are broken by key, with nulls last."""
    totals = counts.groupBy(key).agg(F.sum("n").alias("n"))
    return number_rows(totals, [desc("n"), asc_nulls_last(key)], "rank").select(
        "rank", key, "n"
    )


def rank_genres(
    items: DataFrame, popular_count: int = POPULAR_GENRE_COUNT
) -> DataFrame:
    """Rank the ``genres`` strings in ``items`` by total count ``n`` and flag the ``popular`` ones."""
    ranked = rank_by_count(items, "genres")
    return ranked.withColumns(
        {"rank": col("rank").cast("int"), "popular": col("n") >= popular_count}
    )


def single_genre_reach(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Explode the genre lists and compute the rating, user and item counts and the mean rating per single genre."""
    genres = catalogue.select("item_id", "genres")
    genre = explode(split_genres()).alias("genre")
    item_stats = ratings.groupBy("item_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    genre_stats = (
        item_stats.join(sized(genres), "item_id")
        .select(genre, "n", "total")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_items"),
            expr("sum(total) / sum(n) AS mean_rating"),
        )
    )
    genre_lists = catalogue.select("item_id", split_genres().alias("names"))
    user_genres = lookup(ratings.select("user_id", "item_id"), genre_lists, ["item_id"])
    user_counts = (
        user_genres.select(explode("names").alias("genre"), "user_id")
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    user_counts = scale_shuffle_partitions(user_counts, ratings.count())
    return genre_stats.join(user_counts, "genre").select(
        "genre", "n_ratings", "n_users", "n_items", "mean_rating"
    )
