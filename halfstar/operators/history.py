"""Point-in-time features for downstream models, computed only from earlier ratings to avoid data leakage.

A running total per key needs a window, which would send all rows of a hot key to one task. To avoid this skew, time is
split into *periods* with roughly equal row counts. A hot key gets one window partition per period, seeded with an
*opening balance* row that holds the totals of its earlier periods. Genres are propagated through opening rows too, so
the ratings are never joined. They are shuffled three times: by period, by item and by user.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.ratings import RATING_COLUMNS, genre_key, to_utc_year
from halfstar.operators.lookup import HotKeys, sized
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

PERIODS_PER_PARTITION = 4
RATINGS_PER_TASK = 500_000

# Sentinels: the partition of a key not split by period, and an opening balance timestamp that precedes every rating.
WHOLE = -1
OPENING_BALANCE_TS = -(2**62)

# The grouping keys of each feature. Features with the same first key share a shuffle.
HISTORIES = {
    "item": ["item_id"],
    "user": ["user_id"],
    "item_year": ["item_id", "year_rated"],
    "user_genre": ["user_id", "genres"],
}

Histories = Mapping[str, Sequence[str]]


def history_features(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each valid rating, add the count ``n_<name>`` and ``mean_<name>`` of ratings with a strictly earlier ``ts``.

    The name is ``all`` for the whole log, or one of ``HISTORIES`` for the ratings that share those keys with the row.
    A mean is null where the count is 0. Rows with the same timestamp are excluded from each other's features.
    """
    rows = ratings.select(*RATING_COLUMNS)
    hot_keys = HotKeys(rows)
    n_tasks = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / RATINGS_PER_TASK),
    )
    bucketed = _with_time_partitions(rows, PERIODS_PER_PARTITION * n_tasks)

    def with_window_keys(df: DataFrame, parent_key: str) -> DataFrame:
        is_hot = hot_keys.key_hash([parent_key]).isin(
            list(hot_keys.pieces([parent_key]))
        )
        return df.withColumns(
            {
                "own_part": when(is_hot, col("part")).otherwise(WHOLE),
                "year_rated": to_utc_year(),
            }
        )

    global_histories = {"all": []}
    item_histories, user_histories = (
        {name: keys for name, keys in HISTORIES.items() if keys[0] == parent_key}
        for parent_key in ("item_id", "user_id")
    )
    features = bucketed.withColumn("own_part", col("part"))
    features = _with_running_totals(
        features,
        _compute_opening_balances(features, global_histories),
        global_histories,
        n_tasks,
    )

    opening_rows = _compute_opening_balances(
        with_window_keys(bucketed, "item_id"), item_histories
    )
    hot_partitions = sized(
        opening_rows.where("history = 'item'").select("item_id", "own_part")
    )
    genre_rows = (
        catalogue.select("item_id", "genres")
        .join(hot_partitions, "item_id", "left")
        .fillna(WHOLE, "own_part")
    )
    opening_rows = opening_rows.unionByName(genre_rows, allowMissingColumns=True)
    features = _with_running_totals(
        with_window_keys(features, "item_id"),
        opening_rows,
        item_histories,
        n_tasks,
        handed_on=["genres"],
    )
    # Materialize to release the first two shuffles' files before the widest shuffle needs the disk space.
    features = with_window_keys(
        materialize(features.withColumn("genres", genre_key()).drop("year_rated")),
        "user_id",
    )
    features = _with_running_totals(
        features.drop("part", "year_rated"),
        _compute_opening_balances(features, user_histories),
        user_histories,
        n_tasks,
    )

    expr_pairs = [
        (f"n_{name}", f"try_divide(total_{name}, n_{name}) AS mean_{name}")
        for name in ("all", *HISTORIES)
    ]
    return features.selectExpr(
        *RATING_COLUMNS, *[column for pair in expr_pairs for column in pair]
    )


def _with_time_partitions(rows: DataFrame, n_periods: int) -> DataFrame:
    """Add ``part``, with the period in the upper 32 bits and, for hot timestamps, a salt in the lower 32 bits.

    The quantiles affect only partitioning, never feature values, so they can be approximate.
    """
    quantile_counts = Counter(
        rows.approxQuantile(
            "ts", [step / n_periods for step in range(1, n_periods)], 0.25 / n_periods
        )
    )
    salts_per_ts = {ts: n + 1 for ts, n in quantile_counts.items() if n > 1}
    splits = sorted(
        {-math.inf, 0.0, math.inf, *quantile_counts, *(ts + 1 for ts in salts_per_ts)}
    )
    bucketed = Bucketizer(
        splits=splits, inputCol="ts", outputCol="part", handleInvalid="keep"
    ).transform(rows)
    part = shiftleft(col("part").cast("long"), 32)
    if not salts_per_ts:
        return bucketed.withColumn("part", part)
    # Rows with the same timestamp need not be co-located, so a single-timestamp period can be salted arbitrarily.
    n_salts = map_from_arrays(
        lit(list(salts_per_ts)), lit(list(salts_per_ts.values()))
    )[col("ts").cast("double")]
    salt = zeroifnull(pmod(xxhash64(monotonically_increasing_id()), n_salts))
    return materialize(bucketed.withColumn("part", part + salt))


def _compute_opening_balances(rows: DataFrame, histories: Histories) -> DataFrame:
    """Return the count ``n`` and sum ``rating`` of earlier periods for each ``history``, hot key and ``own_part``."""
    tables, period = [], shiftright("own_part", 32)
    for name, keys in histories.items():
        grouped = rows.where(col("own_part") != WHOLE).groupBy(*keys, "own_part")
        totals = grouped.agg(count("*").alias("n"), F.sum("rating").alias("rating"))
        prior_window = (
            Window.partitionBy(*keys)
            .orderBy(period)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        sums = [
            F.sum(column).over(prior_window).alias(column) for column in ("n", "rating")
        ]
        tables.append(
            totals.select(lit(name).alias("history"), *keys, "own_part", *sums)
        )
    return materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    )


def _with_running_totals(
    rows: DataFrame,
    opening_rows: DataFrame,
    histories: Histories,
    n_tasks: int,
    handed_on: Sequence[str] = (),
) -> DataFrame:
    """Add ``n_<name>`` and ``total_<name>`` in one shuffle, forward-filling ``handed_on`` columns from opening rows."""
    shared_keys = min(histories.values(), key=len)
    is_rating = col("ts") != OPENING_BALANCE_TS

    def apply_prior_window(aggregate: Column, keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys, "own_part").orderBy("ts")
        return aggregate.over(window.rangeBetween(Window.unboundedPreceding, -1))

    new_columns = {
        name: apply_prior_window(first(name, ignorenulls=True), shared_keys)
        for name in handed_on
    }
    for name, keys in histories.items():
        in_history = is_rating | (col("history") == name)
        new_columns[f"n_{name}"] = zeroifnull(
            apply_prior_window(
                F.sum(when(is_rating, 1).when(in_history, col("n"))), keys
            )
        )
        new_columns[f"total_{name}"] = zeroifnull(
            apply_prior_window(F.sum(when(in_history, col("rating"))), keys)
        )
    combined = rows.unionByName(
        opening_rows.withColumn("ts", lit(OPENING_BALANCE_TS)), allowMissingColumns=True
    )
    repartitioned = combined.repartition(n_tasks, *shared_keys, "own_part")
    return (
        repartitioned.withColumns(new_columns)
        .where(is_rating)
        .drop("history", "n", "own_part")
    )
