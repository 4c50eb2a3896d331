"""Model diagnostics: error breakdowns, calibration, ranking metrics and training data coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from halfstar.functions.aggregates import rmse, share
from halfstar.functions.ratings import (
    HIGHEST_RATING,
    LOWEST_RATING,
    RATING_COLUMNS,
    to_utc_year,
)
from halfstar.models.fitting import BiasFit, count_column
from halfstar.models.terms import (
    FINAL_CHAIN,
    ITEM,
    UNREGULARIZED_CHAIN,
    TERMS,
    USER,
    USER_GENRE,
    Chain,
    Term,
)
from halfstar.operators.grouping import (
    aggregate_grouping_sets,
    scale_shuffle_partitions,
)
from halfstar.operators.lookup import HotKeys, lookup, sized
from halfstar.operators.splits import label_splits
from halfstar.operators.summaries import MIN_GENRE_COUNT, get_supported_items
from halfstar.sources.scratch import materialize

# Predictions within this tolerance below a half-star boundary are assigned to the band above it.
BAND_TOLERANCE = 1e-9


def errors_by_segment(predictions_df: DataFrame) -> DataFrame:
    """Compute the mean error and RMSE of ``pred`` by ``year_rated``, by ``genres`` and overall."""
    segments_df = aggregate_grouping_sets(
        predictions_df,
        {"year": ["year_rated"], "genres": ["genres"], "all": []},
        "dimension",
        count("*").alias("n"),
        F.expr("avg(pred - rating) AS mean_error"),
        rmse(col("pred")).alias("rmse"),
    )
    segment = coalesce(col("year_rated").cast("string"), "genres", lit("all"))
    return segments_df.select(
        "dimension", segment.alias("segment"), "n", "mean_error", "rmse"
    )


def calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per half-star ``band`` of ``pred``, with RMSE before and after clipping."""
    pred = col("pred")
    clipped_pred = least(greatest(pred, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return predictions_df.groupBy(
        floor(pred * 2 + BAND_TOLERANCE).cast("int").alias("band")
    ).agg(
        count("*").alias("n"),
        avg(pred).alias("mean_pred"),
        avg("rating").alias("mean_rating"),
        rmse(pred).alias("rmse"),
        rmse(clipped_pred).alias("rmse_clipped"),
    )


def errors_by_support(
    fit: BiasFit, holdout: DataFrame, regularized_chain: Chain = FINAL_CHAIN
) -> DataFrame:
    """Compute unregularized and regularized RMSE, bucketed by the user's and the item's training row counts."""

    def support_band(term: Term) -> Column:
        n = col(count_column(term))
        band = (
            when(n.isNull(), "unseen")
            .when(n <= 10, "few")
            .when(n < 100, "some")
            .otherwise("many")
        )
        return band.alias(f"{term.name}_band")

    return (
        fit.attach(holdout, UNREGULARIZED_CHAIN, regularized_chain)
        .groupBy(support_band(USER), support_band(ITEM))
        .agg(
            count("*").alias("n"),
            rmse(fit.prediction(UNREGULARIZED_CHAIN)).alias("rmse_plain"),
            rmse(fit.prediction(regularized_chain)).alias("rmse_shrunk"),
        )
    )


def strict_errors_by_item(
    fit: BiasFit, holdout: DataFrame, chain: Chain = UNREGULARIZED_CHAIN[:2]
) -> DataFrame:
    """Compute per-item RMSE without defaulting unseen keys to a bias of 0. Any unscored row makes the RMSE null."""
    all_keys_seen = F.expr(
        " AND ".join(f"{count_column(bias.term)} IS NOT NULL" for bias in chain)
    )
    return (
        fit.attach(holdout, chain)
        .groupBy("item_id")
        .agg(
            count("*").alias("n"),
            count_if(~all_keys_seen).alias("n_unscored"),
            rmse(when(all_keys_seen, fit.prediction(chain))).alias("rmse"),
        )
    )


def ranking_quality(
    recommendations: DataFrame,
    holdout: DataFrame,
    cutoffs: Sequence[int] = (1, 3, 5, 10),
    min_rating: float = 4.0,
) -> DataFrame:
    """Compute top-k ranking metrics at each cutoff, treating holdout ratings of at least ``min_rating`` as relevant.

    Returns ``cutoff, n_users, hit_rate, precision, recall``, averaged over users with both recommendations and a
    relevant item. Users are weighted equally, so a single highly active user cannot dominate the result.
    """
    # Wrap the id in a struct to make the join null-safe.
    user_key = struct("user_id").alias("user")
    ranked_item = struct(col("item_id").alias("item"), "rank")
    recs_df = (
        recommendations.dropna(subset="rank")
        .groupBy("user_id")
        .agg(collect_list(ranked_item).alias("list"))
    )
    relevant_df = holdout.where(col("rating") >= min_rating).select(user_key, "item_id")
    joined_df = lookup(
        relevant_df.distinct(),
        materialize(recs_df.select(user_key, "list")),
        ["user"],
        HotKeys(relevant_df),
    )
    rank = F.expr("array_min(filter(list, entry -> entry.item <=> item_id).rank)")
    hit_counts = [count_if(col("rank") <= cutoff) for cutoff in cutoffs]
    ranked_df = joined_df.where(isnotnull("list")).select("user", rank.alias("rank"))
    user_hits_df = ranked_df.groupBy("user").agg(
        count("*").alias("n_liked"), array(*hit_counts).alias("hits")
    )
    hits_by_cutoff = explode(map_from_arrays(lit(list(cutoffs)), "hits")).alias(
        "cutoff", "n_hits"
    )
    return (
        user_hits_df.select("n_liked", hits_by_cutoff)
        .groupBy("cutoff")
        .agg(
            count("*").alias("n_users"),
            share(col("n_hits") > 0).alias("hit_rate"),
            F.expr("avg(n_hits / cutoff) AS precision"),
            F.expr("avg(n_hits / n_liked) AS recall"),
        )
    )


def term_coverage(
    train: DataFrame,
    holdouts: Mapping[str, DataFrame],
    catalogue: DataFrame,
    min_genre_count: int = MIN_GENRE_COUNT,
) -> DataFrame:
    """Count the rows whose key has no trained bias, per holdout and term.

    Returns ``holdout, term, n, n_missing, share_missing``. No model is fitted: all splits are counted per key in one
    aggregation, and keys without training rows are reported as missing.
    """
    splits = {"_train": train, **holdouts}
    ratings = label_splits(
        **{name: df.select(*RATING_COLUMNS) for name, df in splits.items()}
    )
    split_counts = {name: count_if(col("split") == name) for name in splits}

    items_df = (
        ratings.groupBy("item_id")
        .agg(split_counts["_train"].alias("n"))
        .join(sized(catalogue), "item_id", "left")
    )
    keyed_df = lookup(
        ratings, get_supported_items(items_df, min_genre_count), ["item_id"]
    ).withColumn("year_rated", to_utc_year())

    count_exprs = [expr.alias(name) for name, expr in split_counts.items()]
    key_counts_df = aggregate_grouping_sets(
        keyed_df, {term.name: term.keys for term in TERMS}, "term", *count_exprs
    )
    is_unsupported = (col("term") == USER_GENRE.name) & isnull("genres")
    key_counts_df = key_counts_df.withColumn(
        "missing", (col("_train") == 0) | is_unsupported
    )
    struct_exprs = [
        f"struct('{name}' AS holdout, '{term.name}' AS term,"
        f" coalesce(sum(`{name}`) FILTER (WHERE term = '{term.name}'), 0) AS n,"
        f" coalesce(sum(`{name}`) FILTER (WHERE term = '{term.name}' AND missing), 0) AS n_missing)"
        for name in holdouts
        for term in TERMS
    ]
    coverage_df = key_counts_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS entries"
    ).selectExpr("inline(entries)")
    return scale_shuffle_partitions(coverage_df, ratings.count()).withColumn(
        "share_missing", try_divide("n_missing", "n")
    )
