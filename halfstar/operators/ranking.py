"""Exact ranks and quantiles that avoid moving a whole table to a single partition."""

import math
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    rint,
    row_number,
    shiftright,
    spark_partition_id,
    width_bucket,
)

from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import materialize

# monotonically_increasing_id() is the partition id followed by this many bits of row number.
ROW_BITS = 33

SINGLE_TASK_ROWS = 100_000
QUANTILE_BUCKETS = 4096


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    known_size: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number in the given order; ties get consecutive numbers.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned and numbered within each
    partition, and only the partition sizes are collected to compute global offsets. Using the source partition as the
    last sort key lets a large run of ties span several ranges. A small ``known_size`` uses a single partition.
    """
    if known_size is not None and known_size <= SINGLE_TASK_ROWS:
        sorted_df = rows.repartition(1).sortWithinPartitions(*order_by)
        return materialize(
            sorted_df.withColumn(name, monotonically_increasing_id() + 1)
        )

    sorted_df = rows.withColumn("_source", spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    indexed_df = materialize(
        sorted_df.select(*rows.columns, monotonically_increasing_id().alias(name))
    )
    partition_id = shiftright(name, ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed_df.withColumn(
        name, partition_offset + col(name).bitwiseAND((1 << ROW_BITS) - 1)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the window group limit before the shuffle, so a skewed group sends only ``k`` rows per task.
    """
    ranked_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col("rank") <= k)


def best_first(score: str, tie_breaker: str) -> list[Column]:
    """Return sort keys for descending score, rounded to nine decimals so that summation order does not affect ranks."""
    return [rint(col(score) * 1e9).desc(), col(tie_breaker).asc()]


def exact_quantiles(
    rows: DataFrame,
    column: str,
    probabilities: Sequence[float],
    expected_range: tuple[float, float],
) -> list[float]:
    """Return linearly interpolated quantiles of a column of finite numbers, or an empty list for empty input.

    Spark's ``percentile`` holds every distinct value in one task. This builds a fixed-size histogram and recursively
    refines the buckets that contain a target position, which takes a single pass for star ratings. Values outside
    ``expected_range`` only cost an extra pass.
    """
    values = rows.select(col(column).cast("double").alias("value"))
    return quantiles_from_buckets(
        values, _count_buckets(values, *expected_range), probabilities
    )


def quantiles_from_buckets(
    values: DataFrame,
    buckets: list[tuple[int, float, float]],
    probabilities: Sequence[float],
) -> list[float]:
    """Compute ``exact_quantiles`` of the ``value`` column from ascending ``(count, min, max)`` buckets.

    The table is scanned only if a target position falls in a bucket with more than one distinct value.
    """
    n_rows = sum(size for size, _, _ in buckets)
    if not n_rows:
        return []
    positions = [probability * (n_rows - 1) for probability in probabilities]
    value_at = _values_at(
        values,
        buckets,
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        },
    )
    neighbours = [
        (value_at[math.floor(position)], value_at[math.ceil(position)], position % 1)
        for position in positions
    ]
    return [lower + (upper - lower) * weight for lower, upper, weight in neighbours]


def order_statistics(
    rows: DataFrame, rank_fn: Callable[[int], int]
) -> dict[int, float]:
    """Return the ``rank_fn(n)``-th smallest ``value`` for each ``group`` of ``n`` rows, skipping out-of-range ranks.

    Intended for a small, fixed set of groups. Refines buckets like ``exact_quantiles``, with all groups sharing each pass.
    """
    group_stats = (
        rows.groupBy("group").agg(count("*"), F.min("value"), F.max("value")).collect()
    )
    search_state = {
        group: (rank_fn(n), lo, hi)
        for group, n, lo, hi in group_stats
        if 1 <= rank_fn(n) <= n
    }
    while active_ranges := [
        (group, lo, hi) for group, (_, lo, hi) in search_state.items() if lo < hi
    ]:
        bounds_df = broadcast(
            create_local_dataframe(
                rows.sparkSession, active_ranges, "group int, lo double, hi double"
            )
        )
        in_range_df = rows.join(bounds_df, "group").where("value BETWEEN lo AND hi")
        buckets = in_range_df.groupBy(
            "group", width_bucket("value", "lo", "hi", QUANTILE_BUCKETS)
        )
        ranks = {group: search_state[group][0] for group, _, _ in active_ranges}
        for group, _, n, lo, hi in sorted(
            buckets.agg(count("*"), F.min("value"), F.max("value")).collect()
        ):
            if 0 < ranks[group] <= n:
                search_state[group] = ranks[group], lo, hi
            ranks[group] -= n
    return {group: value for group, (_, value, _) in search_state.items()}


def _count_buckets(
    values: DataFrame, lo: float, hi: float
) -> list[tuple[int, float, float]]:
    """Return ``(count, min, max)`` for each non-empty bucket, in ascending order."""
    bucket = width_bucket("value", lit(lo), lit(hi), QUANTILE_BUCKETS)
    histogram_df = values.groupBy(bucket).agg(
        count("*"), F.min("value"), F.max("value")
    )
    return [tuple(row[1:]) for row in sorted(histogram_df.collect())]


def _values_at(
    values: DataFrame,
    buckets: list[tuple[int, float, float]],
    positions: Collection[int],
    first: int = 0,
) -> dict[int, float]:
    """Return the values at 0-based sorted positions, given buckets that start at position ``first``."""
    value_at = {}
    for size, lo, hi in buckets:
        bucket_positions = [
            position for position in positions if first <= position < first + size
        ]
        if bucket_positions and lo < hi:
            sub_buckets = _count_buckets(
                values.where(col("value").between(lo, hi)), lo, hi
            )
            value_at |= _values_at(values, sub_buckets, bucket_positions, first)
        else:
            value_at |= dict.fromkeys(bucket_positions, lo)
        first += size
    return value_at
