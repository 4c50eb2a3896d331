"""Segment users by their preferences for individual genres, using k-means.

A user's *preference vector* has one value per genre: the shrunk mean residual of their ratings in that genre, after
subtracting the item and user biases. Preferences and centroids stay in sparse tables, so the algorithm scales with both
users and genres. Preferences are partitioned by user once; each iteration shuffles and writes one row per user.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.errors import NotConvergedError
from halfstar.functions.ratings import split_genres
from halfstar.models.bias_model import BiasModel
from halfstar.models.terms import ITEM, USER, Shrinkage
from halfstar.operators.lookup import HotKeys, lookup, sized
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import ScratchFolder, materialize

N_SEGMENTS = 8
MAX_ROUNDS = 200

# K-means has converged when at most this fraction of users would be reassigned.
RESTLESS_SHARE = 0.015

# Squared distances that differ by less than this are equal up to rounding error.
NOISE = 1e-13


class Segments(NamedTuple):
    """``users`` has ``user_id, n, strength, segment, distance``; ``profiles`` has ``segment, n_users, genre, centre``.

    ``strength`` is the L2 norm of a user's preference vector, and ``distance`` is its distance to the segment centroid.
    """

    users: DataFrame
    profiles: DataFrame


def compute_genre_preferences(
    model: BiasModel,
    ratings: DataFrame,
    catalogue: DataFrame,
    shrinkage: float = Shrinkage().user_genre,
) -> DataFrame:
    """Return ``user_id, genre, value`` for each genre a user has rated, plus one row per user with only their ``n``."""
    hot_keys = HotKeys(ratings)
    users = model.tables[USER]
    item_biases = sized(model.tables[ITEM].select("item_id", "bias"))
    items = materialize(
        catalogue.select("item_id", "genres").join(item_biases, "item_id", "left")
    )
    rows = lookup(
        ratings.select("user_id", "item_id", "rating"), items, ITEM.keys, hot_keys
    )
    residual = (col("rating") - model.mean - zeroifnull("bias")).alias("excess")
    by_genre = rows.select(
        "user_id", explode(split_genres()).alias("genre"), residual
    ).groupBy("user_id", "genre")
    residual_sums = by_genre.agg(
        count("*").alias("count"), F.sum("excess").alias("excess")
    )
    value = (col("excess") - col("count") * zeroifnull("bias")) / (
        col("count") + shrinkage
    )
    with_user_bias = lookup(
        residual_sums, users.select("user_id", "bias"), USER.keys, hot_keys
    )
    preferences = with_user_bias.select("user_id", "genre", value.alias("value"))
    return materialize(
        preferences.unionByName(users.select("user_id", "n"), allowMissingColumns=True)
    )


def find_segments(
    preferences: DataFrame, k: int = N_SEGMENTS, tolerance: float = RESTLESS_SHARE
) -> Segments:
    """Cluster users with Lloyd's algorithm until at most a ``tolerance`` fraction of them would be reassigned.

    Initial segments are assigned by hash. An empty segment is reseeded with the user farthest from their centroid, so
    all ``k`` segments are used if there are that many distinct preference vectors.
    """
    if k < 1:
        raise ValueError(f"k must be 1 or more, not {k}")
    hot_keys = HotKeys(preferences.select("user_id", "genre"))
    by_user = (
        preferences.repartition(hot_keys.n_tasks, "user_id")
        .sortWithinPartitions("user_id")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        return _run_kmeans(by_user, k, tolerance, hot_keys)
    finally:
        by_user.unpersist()


def _run_kmeans(
    preferences: DataFrame, k: int, tolerance: float, hot_keys: HotKeys
) -> Segments:
    spark = preferences.sparkSession
    previous_folder = None
    rows = preferences.withColumn(
        "segment", pmod(xxhash64("user_id"), lit(k)).cast("int")
    )
    counts = dict(rows.dropna(subset="n").groupBy("segment").count().collect())
    sizes = [counts.get(segment, 0) for segment in range(k)]
    for _ in range(MAX_ROUNDS):
        folder = ScratchFolder(spark)
        centroids = folder.store(_centres(rows, sizes))
        distances = folder.store(
            _compute_centroid_distances(rows, centroids, sizes, hot_keys)
        )
        if previous_folder:
            previous_folder.discard()
        users = distances.dropna(subset="n")
        previous_folder = folder
        n_reassigned, (max_sq_distance, outlier_id, outlier_segment), *next_sizes = (
            users.selectExpr(
                "count_if(nearest != segment)",
                "coalesce(max(struct(least AS col1, user_id AS col2, nearest AS col3)), (0D, 0L, 0))",
                *[f"count_if(nearest = {segment})" for segment in range(k)],
            ).first()
        )

        can_fill_empty = (max_sq_distance > NOISE and 0 in next_sizes) or (
            0 in sizes and n_reassigned
        )
        if n_reassigned <= tolerance * sum(sizes) and not can_fill_empty:
            columns = (
                "user_id",
                "n",
                "sqrt(square) AS strength",
                "segment",
                "sqrt(greatest(own, 0)) AS distance",
            )
            segments = Segments(
                materialize(users.selectExpr(*columns)),
                materialize(_build_segment_profiles(centroids, sizes)),
            )
            folder.discard()
            return segments
        segment = col("nearest")
        if max_sq_distance > NOISE and 0 in next_sizes:
            empty_segment = next_sizes.index(0)
            segment = when(col("user_id") == outlier_id, empty_segment).otherwise(
                segment
            )
            next_sizes[outlier_segment], next_sizes[empty_segment] = (
                next_sizes[outlier_segment] - 1,
                1,
            )
        assignments = distances.select("user_id", segment.alias("segment"))
        rows = preferences.join(assignments.hint("merge"), "user_id")
        sizes = next_sizes
    raise NotConvergedError(
        f"users were still changing segments after {MAX_ROUNDS} rounds"
    )


def _centres(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute the centroids as one row per ``genre`` with its mean value in each segment."""
    means = [
        f"sum(if(segment = {segment}, value, 0)) / {max(size, 1)}"
        for segment, size in enumerate(sizes)
    ]
    return (
        rows.dropna(subset="genre")
        .groupBy("genre")
        .agg(expr(f"array({', '.join(means)}) AS means"))
    )


def _compute_centroid_distances(
    rows: DataFrame, centroids: DataFrame, sizes: Sequence[int], hot_keys: HotKeys
) -> DataFrame:
    """Compute each user's squared distance to their assigned centroid (``own``) and the nearest one (``least``).

    Also returns the ``nearest`` segment and the squared norm of the user's preference vector (``square``).
    """
    centroid_sq_norms = centroids.selectExpr(
        *[f"sum(pow(means[{segment}], 2))" for segment in range(len(sizes))]
    ).first()
    user_sq_norm = zeroifnull(F.sum(F.pow("value", 2)))
    distances = [
        user_sq_norm
        + (centroid_sq_norm or 0)
        - 2 * zeroifnull(expr(f"sum(value * means[{segment}])"))
        for segment, centroid_sq_norm in enumerate(centroid_sq_norms)
    ]
    masked_distances = array(
        *[
            distance if size else lit(None).cast("double")
            for distance, size in zip(distances, sizes)
        ]
    )
    user_cols = [F.max(name).alias(name) for name in ("n", "segment")]
    per_user = lookup(rows, centroids, ["genre"], hot_keys).groupBy("user_id")
    return per_user.agg(
        *user_cols, user_sq_norm.alias("square"), masked_distances.alias("gaps")
    ).selectExpr(
        "user_id",
        "n",
        "segment",
        "square",
        "gaps[segment] AS own",
        "array_min(gaps) AS least",
        f"int(array_position(transform(gaps, gap -> gap <= array_min(gaps) + {NOISE / 2}), true)) - 1 AS nearest",
    )


def _build_segment_profiles(centroids: DataFrame, sizes: Sequence[int]) -> DataFrame:
    non_empty = [(segment, size) for segment, size in enumerate(sizes) if size]
    values = centroids.select("genre", posexplode("means").alias("segment", "centre"))
    return create_local_dataframe(
        centroids.sparkSession, non_empty, "segment int, n_users bigint"
    ).join(values, "segment", "left")
