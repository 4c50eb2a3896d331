"""Data profiling and summary statistics for the rating log."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import to_utc_year
from halfstar.operators import sketches, summaries
from halfstar.operators.cleaning import with_genre_key
from halfstar.operators.summaries import compute_histogram, compute_rating_stats
from halfstar.queries import sql
from halfstar.sources.dataset import Dataset

WITH_STATS = f"""{sql.WITH_TABLES},
    users AS (SELECT user_id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY user_id),
    items AS (SELECT item_id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY item_id)"""


def _histogram_sql(values_query: str, edge_template: str = "{}") -> str:
    return f"""{WITH_STATS},
    layout AS (
        SELECT if(max(x) - min(x) <= 1e-10 * max(abs(x)), 0.1, (max(x) - min(x)) / 29) AS w,
               w / 2 + floor((min(x) - w / 2) / w) * w AS origin
        FROM ({values_query})),
    binned AS (SELECT greatest(0, ceil((x - origin) / w - 1e-8) - 1)::INT AS bin FROM ({values_query}), layout),
    bins AS (SELECT unnest(range(max(bin) + 1))::INT AS bin FROM binned)
    SELECT bin, {edge_template.format("origin + bin * w")} AS lo, {edge_template.format("origin + (bin + 1) * w")} AS hi,
           (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n
    FROM bins, layout"""


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the unfiltered rating log joined to the catalogue: type, missing values and range."""
    data = Dataset(spark, data_dir)
    return summaries.profile_with_catalogue(data.table("ratings"), data.catalogue)


PROFILE_TABLE_SQL = sql.union_all(
    [
        f"""
        SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
               count(*) - count({numeric_expr}) - count({text_expr}) AS n_missing,
               min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number,
               min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text
        FROM ratings LEFT JOIN movies USING (item_id)"""
        for name, data_type, numeric_expr, text_expr in [
            ("user_id", "bigint", "user_id", "NULL"),
            ("item_id", "bigint", "item_id", "NULL"),
            ("rating", "double", "if(isnan(rating), NULL, rating)", "NULL"),
            ("ts", "bigint", "ts", "NULL"),
            ("title", "string", "NULL", "title"),
            ("genres", "string", "NULL", "genres"),
        ]
    ]
)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, user, item and genre counts and the date range."""
    data = Dataset(spark, data_dir)
    return summaries.compute_dataset_summary(data.train, data.catalogue)


DATASET_SUMMARY_SQL = f"""{sql.WITH_TABLES},
    lists AS (SELECT genres FROM movies SEMI JOIN train USING (item_id))
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           (SELECT count(DISTINCT genres) FROM lists) AS n_genre_strings,
           (SELECT count(DISTINCT genre) FROM (SELECT {sql.SINGLE_GENRES} AS genre FROM lists)) AS n_single_genres,
           min({sql.RATING_TIMESTAMP})::DATE AS first_date, max({sql.RATING_TIMESTAMP})::DATE AS last_date
    FROM train"""


def hist_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of mean rating per user."""
    return compute_histogram(
        compute_rating_stats(Dataset(spark, data_dir).train, "user_id"), "mean_rating"
    )


HIST_USER_MEAN_SQL = _histogram_sql("SELECT mean AS x FROM users")


def hist_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of mean rating per item."""
    return compute_histogram(
        compute_rating_stats(Dataset(spark, data_dir).train, "item_id"), "mean_rating"
    )


HIST_ITEM_MEAN_SQL = _histogram_sql("SELECT mean AS x FROM items")


def hist_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin log-scale histogram of rating count per item."""
    return compute_histogram(
        compute_rating_stats(Dataset(spark, data_dir).train, "item_id"),
        "n",
        log_scale=True,
    )


HIST_ITEM_POPULARITY_SQL = _histogram_sql(
    "SELECT log10(n) AS x FROM items", "pow(10, {})"
)


def share_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of users with a high mean rating (3 or more) and a low mean rating (2 or less)."""
    return summaries.compute_user_shares(
        compute_rating_stats(Dataset(spark, data_dir).train, "user_id")
    )


SHARE_USER_MEAN_SQL = f"""{WITH_STATS}
    SELECT count(*) AS n_users, avg((mean >= 3)::INT) AS share_ge_3, avg((mean <= 2)::INT) AS share_le_2 FROM users"""


def share_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of items with a mean rating between 3 and 4, inclusive."""
    shares = summaries.compute_item_shares(
        compute_rating_stats(Dataset(spark, data_dir).train, "item_id")
    )
    return shares.select("n_items", "n_3_to_4", "share_3_to_4")


SHARE_ITEM_MEAN_SQL = f"""{WITH_STATS}
    SELECT count(*) AS n_items, count(*) FILTER (mean BETWEEN 3 AND 4) AS n_3_to_4,
           n_3_to_4 / nullif(n_items, 0) AS share_3_to_4
    FROM items"""


def share_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of long-tail items (10 ratings or fewer) and popular items (100 or more)."""
    shares = summaries.compute_item_shares(
        compute_rating_stats(Dataset(spark, data_dir).train, "item_id")
    )
    return shares.select("n_items", "share_le_10", "share_ge_100")


SHARE_ITEM_POPULARITY_SQL = f"""{WITH_STATS}
    SELECT count(*) AS n_items, avg((n <= 10)::INT) AS share_le_10, avg((n >= 100)::INT) AS share_ge_100 FROM items"""


def popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre strings by rating count and flag those with at least 100,000 ratings."""
    data = Dataset(spark, data_dir)
    return summaries.rank_genres(summaries.rated_items(data.train, data.catalogue))


POPULAR_GENRES_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, genres NULLS LAST)::INT AS rank, genres, count(*) AS n,
           n >= 100000 AS popular
    FROM ratings LEFT JOIN movies USING (item_id) WHERE {sql.VALID_RATING_PREDICATE} GROUP BY genres"""


def single_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode genre lists and compute the rating, user and item counts and mean rating per genre."""
    data = Dataset(spark, data_dir)
    return summaries.single_genre_reach(data.train, data.catalogue)


SINGLE_GENRE_STATS_SQL = f"""{sql.WITH_TABLES}
    SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           avg(rating) AS mean_rating
    FROM train JOIN (SELECT item_id, {sql.SINGLE_GENRES} AS genre FROM movies) USING (item_id) GROUP BY genre"""


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and items per genre string and year. A null genre string or year marks a total."""
    data = Dataset(spark, data_dir)
    ratings = with_genre_key(data.train, data.catalogue).withColumn(
        "year_rated", to_utc_year()
    )
    return sketches.estimate_audience(ratings, ["genres", "year_rated"])


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the per-user and per-item mean ratings and rating counts."""
    return sketches.profile_quantiles(Dataset(spark, data_dir).train)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, items and genre strings that each account for at least 0.5% of the ratings."""
    data = Dataset(spark, data_dir)
    rating_keys = with_genre_key(
        data.train.select("user_id", "item_id"), data.catalogue
    )
    return sketches.find_heavy_hitters(rating_keys.toDF("user", "item", "genres"))
