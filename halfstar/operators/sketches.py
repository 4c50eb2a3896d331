"""Approximate aggregates from mergeable sketches, for tables where exact computation is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from halfstar.operators.summaries import compute_rating_stats

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
HLL_PRECISION = 14

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 10_000

# Sketches are merged in this many groups first, so that no task receives one from every input partition.
MERGE_GROUPS = 64


def estimate_audience(ratings: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return exact rating counts and approximate distinct user and item counts over a cube of ``dimensions``.

    A null dimension marks a subtotal, so the input dimensions must be non-null. HyperLogLog sketches are built once,
    at the finest grain, and merged for the subtotals.
    """
    sketches_df = ratings.groupBy(*dimensions).agg(
        count("*").alias("n"),
        hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        hll_sketch_agg("item_id", HLL_PRECISION).alias("items"),
    )
    estimates_df = sketches_df.cube(*dimensions).agg(
        F.sum("n").alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        hll_sketch_estimate(hll_union_agg("items")).alias("items_estimate"),
    )
    # A cube over empty input has no grand total row, so merge in a row of zeros to guarantee one.
    measures = estimates_df.columns[len(dimensions) :]
    zeros_df = ratings.sparkSession.range(1, numPartitions=1).selectExpr(
        *[f"0L AS {name}" for name in measures]
    )
    grouped = estimates_df.unionByName(zeros_df, allowMissingColumns=True).groupBy(
        *dimensions
    )
    return grouped.agg(*[F.max(name).alias(name) for name in measures])


def profile_quantiles(
    ratings: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of per-user and per-item mean ratings and rating counts, with at most 0.01% rank error."""
    probabilities = [percent / 100 for percent in percents]

    def estimate_quantiles(entity: str) -> DataFrame:
        measures = {
            f"{entity}_mean": col("mean_rating"),
            f"{entity}_count": col("n").cast("double"),
        }
        quantiles_df = compute_rating_stats(ratings, f"{entity}_id").agg(
            count("*").alias("n"),
            *[
                percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(name)
                for name, value in measures.items()
            ],
        )
        return quantiles_df.unpivot("n", list(measures), "measure", "estimates")

    combined_df = estimate_quantiles("user").unionByName(estimate_quantiles("item"))
    estimates_df = combined_df.select(
        "measure", "n", posexplode("estimates").alias("position", "estimate")
    )
    return estimates_df.select(
        "measure",
        lit(list(percents))[col("position")].alias("percent"),
        "n",
        "estimate",
    )


def find_heavy_hitters(
    df: DataFrame, min_share: float = 0.005, error_share: float = 0.0005
) -> DataFrame:
    """Return ``dimension, heavy_key, n_estimate`` for each column value found in at least ``min_share`` of the rows.

    A single scan builds a frequent-items sketch per column. The estimation error is at most ``error_share`` of the
    rows; no heavy hitter is missed, and no value below ``min_share - 2 * error_share`` is reported.
    """
    if not 0 < error_share < min_share:
        raise ValueError("error_share must be positive and smaller than min_share")
    share_threshold = min_share - error_share
    # The sketch's error is at most 3.5 / max_tracked of the rows.
    max_tracked = math.ceil(3.5 / error_share)
    top_k = min(math.ceil(1 / share_threshold), max_tracked)

    grouped = df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches_df = grouped.agg(
        count("*").alias("_n"),
        *[
            expr(f"approx_top_k_accumulate(`{name}`, {max_tracked})").alias(name)
            for name in df.columns
        ],
    )
    top_k_exprs = [
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(`{name}`, {max_tracked}), {top_k})"
        )
        .cast("array<struct<heavy_key: string, n_estimate: bigint>>")
        .alias(name)
        for name in df.columns
    ]
    # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches to merge.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        F.sum("_n").alias("_n"), *top_k_exprs
    )
    candidates_df = merged_df.unpivot("_n", df.columns, "dimension", "keys").select(
        "_n", "dimension", inline("keys")
    )
    return candidates_df.where(col("n_estimate") >= col("_n") * share_threshold).drop(
        "_n"
    )
