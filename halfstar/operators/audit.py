"""Data quality checks to run before fitting."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile,
    when,
)

from halfstar.functions.ratings import (
    RATING_COLUMNS,
    is_valid_timestamp,
    is_complete,
    is_valid,
    is_valid_rating,
)
from halfstar.operators.lookup import semi_join, lookup, materialize_for_stats
from halfstar.sources.scratch import materialize

# Flag a delivery with at least this many rejected lines and a reject rate above this multiple of the historical median.
MIN_REJECTED_LINES = 5
REJECT_RATE_FACTOR = 3


def audit_ratings(tables: Mapping[str, DataFrame], catalogue: DataFrame) -> DataFrame:
    """Return one row per named rating table, with counts of invalid rows, duplicates and ratings of unlisted items."""
    audits = [
        _audit_table(rows, catalogue).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_table(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    validity = ratings.agg(
        count("*").alias("n_rows"),
        count_if(~is_complete()).alias("n_with_null"),
        count_if(~is_valid_rating(col("rating"))).alias("n_bad_rating"),
        count_if(~is_valid_timestamp(col("ts"))).alias("n_bad_ts"),
        count_if(is_valid()).alias("n_valid"),
    )
    valid_ratings = ratings.where(is_valid())
    duplicates = (
        valid_ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy("user_id", "item_id")
        .agg(expr("sum(count - 1) AS copies"), count("*").alias("versions"))
        .agg(
            F.sum("copies").alias("n_extra_copies"),
            expr("count_if(versions > 1) AS n_rerated_pairs"),
        )
    )
    unlisted_items = (
        valid_ratings.groupBy("item_id").count().join(catalogue, "item_id", "left_anti")
    )
    unlisted = unlisted_items.agg(F.sum("count").alias("n_unlisted"))

    metrics = validity.unionByName(duplicates, allowMissingColumns=True).unionByName(
        unlisted, allowMissingColumns=True
    )
    return metrics.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns]
    )


def find_catalogue_issues(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return items that are ``unlisted``, ``unrated`` or have ``no_genres``, with their rating and user counts."""
    listed = catalogue.selectExpr("item_id", "coalesce(genres, '') <> '' AS has_genres")
    finding = (
        when(isnull("has_genres"), "unlisted")
        .when(isnull("n_ratings"), "unrated")
        .when(~col("has_genres"), "no_genres")
    )
    items = (
        ratings.groupBy("item_id")
        .agg(count("*").alias("n_ratings"))
        .join(listed, "item_id", "full")
    )
    findings = materialize(
        items.select("item_id", finding.alias("finding"), "n_ratings").dropna(
            subset="finding"
        )
    )

    # Counting distinct users is expensive, so do it only for the few items with a finding.
    affected_ratings = semi_join(
        ratings.select("user_id", "item_id"), findings, ["item_id"]
    )
    user_counts = affected_ratings.groupBy("item_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    return findings.join(user_counts, "item_id", "left").fillna(
        0, ["n_ratings", "n_users"]
    )


def find_duplicate_item_ids(entries: DataFrame) -> DataFrame:
    """Return duplicate catalogue ids with ``n_lines`` (entries) and ``n_versions`` (distinct title-genres pairs)."""
    versions = (
        entries.dropna(subset="item_id").groupBy("item_id", "title", "genres").count()
    )
    per_id = versions.groupBy("item_id").agg(
        F.sum("count").alias("n_lines"), count("*").alias("n_versions")
    )
    return per_id.where("n_lines > 1")


def find_key_conflicts(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``find_duplicate_item_ids`` with ``n_ratings``, the number of ratings a join on each id would fan out."""
    counts = ratings.groupBy("item_id").agg(count("*").alias("n_ratings"))
    return (
        find_duplicate_item_ids(entries)
        .join(counts, "item_id", "left")
        .fillna(0, "n_ratings")
    )


def check_catalogue(entries: DataFrame) -> DataFrame:
    """Add ``reason``: ``item_id`` if the id is null, ``repeated_id`` on every entry with a duplicate id, else null."""
    joined = lookup(
        entries,
        materialize_for_stats(
            find_duplicate_item_ids(entries).select("item_id", "n_lines")
        ),
        ["item_id"],
    )
    reason = when(isnull("item_id"), "item_id").when(
        isnotnull("n_lines"), "repeated_id"
    )
    return joined.select(*entries.columns, reason.alias("reason"))


def delivery_reject_rates(
    lines: DataFrame,
    min_rejected: int = MIN_REJECTED_LINES,
    factor: float = REJECT_RATE_FACTOR,
) -> DataFrame:
    """Return the line reject rate per ``delivery``, the median rate of all earlier deliveries, and an anomaly flag.

    Deliveries are ordered by name, and the first is never flagged. The unpartitioned window holds one row per delivery,
    so it grows with time rather than with data volume.
    """
    counts = lines.groupBy("delivery").agg(
        count("*").alias("n_lines"), count("reason").alias("n_rejected")
    )
    rate = col("n_rejected") / col("n_lines")
    prior_window = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    rates = counts.withColumns(
        {"reject_rate": rate, "usual_rate": percentile(rate, 0.5).over(prior_window)}
    )
    is_anomalous = (col("n_rejected") >= min_rejected) & (
        rate > factor * col("usual_rate") + 1e-12
    )
    return rates.withColumn("flagged", is_anomalous.eqNullSafe(True))
