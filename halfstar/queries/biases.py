"""Bias terms fitted on the rating log. ``b_plain`` is unregularized; ``b_shrunk`` is the final model's estimate."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import item_effects
from halfstar.models.fitting import BiasFit
from halfstar.models.terms import (
    FINAL_CHAIN,
    ITEM,
    ITEM_YEAR,
    UNREGULARIZED_CHAIN,
    TERMS,
    USER,
    USER_GENRE,
    Term,
)
from halfstar.operators.summaries import rated_items, get_supported_genres
from halfstar.queries import sql
from halfstar.sources.dataset import Dataset


def _get_plain_and_shrunk_biases(fit: BiasFit, term: Term) -> DataFrame:
    return fit.estimates(
        b_plain=UNREGULARIZED_CHAIN[TERMS.index(term)],
        b_shrunk=FINAL_CHAIN[TERMS.index(term)],
    )


def bias_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's bias relative to the global mean rating."""
    return _get_plain_and_shrunk_biases(BiasFit(Dataset(spark, data_dir).train), ITEM)


BIAS_ITEM_SQL = f"{sql.WITH_MODEL} SELECT item_id, n_item AS n, m0 AS b_plain, m AS b_shrunk FROM by_item"


def bias_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's bias after removing item effects."""
    return _get_plain_and_shrunk_biases(BiasFit(Dataset(spark, data_dir).train), USER)


BIAS_USER_SQL = f"{sql.WITH_MODEL} SELECT user_id, n_user AS n, u0 AS b_plain, u AS b_shrunk FROM by_user"


def bias_item_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bias per item and rating year after removing item and user effects."""
    return _get_plain_and_shrunk_biases(
        BiasFit(Dataset(spark, data_dir).train), ITEM_YEAR
    )


BIAS_ITEM_YEAR_SQL = f"""{sql.WITH_MODEL}
    SELECT item_id, year_rated, n_item_year AS n, y0 AS b_plain, y AS b_shrunk FROM by_item_year"""


def genre_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genre strings with at least 1,000 ratings, the minimum support for a user-genre bias."""
    data = Dataset(spark, data_dir)
    return get_supported_genres(rated_items(data.train, data.catalogue))


GENRE_SUPPORT_SQL = f"{sql.WITH_TABLES} SELECT genres, count(*) AS n FROM train GROUP BY genres HAVING n >= 1000"


def bias_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bias per user and supported genre string after removing the other effects."""
    data = Dataset(spark, data_dir)
    return _get_plain_and_shrunk_biases(BiasFit(data.train, data.catalogue), USER_GENRE)


BIAS_USER_GENRE_SQL = f"""{sql.WITH_MODEL}
    SELECT user_id, genres, n_user_genre AS n, g0 AS b_plain, g AS b_shrunk FROM by_user_genre"""


def bias_item_within_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose item effects into genre and item biases, so unrated items also get an expected rating."""
    data = Dataset(spark, data_dir)
    return item_effects.decompose_item_effects(BiasFit(data.train, data.catalogue))


BIAS_ITEM_WITHIN_GENRE_SQL = f"""{sql.WITH_MODEL},
    by_genre AS (SELECT genres, sum(x) / (count(*) + 2) AS level FROM centred GROUP BY genres),
    own AS (
        SELECT item_id, count(*) AS size, sum(x - level) / (count(*) + 2) AS effect
        FROM centred JOIN by_genre USING (genres) GROUP BY item_id),
    items AS (SELECT item_id, coalesce(genres, '0') AS genres, size, effect FROM own FULL JOIN movies USING (item_id))
    SELECT item_id, genres, coalesce(size, 0) AS n, coalesce(level, 0) AS b_genre, coalesce(effect, 0) AS b_item,
           mu + b_genre + b_item AS expected_rating
    FROM items LEFT JOIN by_genre USING (genres), overall"""


def item_year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each item's mean rating and user-adjusted bias from one rated year to the next."""
    return item_effects.yearly_drift(BiasFit(Dataset(spark, data_dir).train))


ITEM_YEAR_DRIFT_SQL = f"""{sql.WITH_MODEL},
    years AS (SELECT item_id, year_rated, avg(rating) AS mean FROM train GROUP BY item_id, year_rated)
    SELECT item_id, year_rated, lag(year_rated) OVER history AS previous_year, n_item_year AS n,
           mean - lag(mean) OVER history AS mean_change, y - lag(y) OVER history AS bias_change
    FROM years JOIN by_item_year USING (item_id, year_rated)
    WINDOW history AS (PARTITION BY item_id ORDER BY year_rated) QUALIFY previous_year IS NOT NULL"""


def best_items_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per genre string, ranked by regularized mean rating."""
    data = Dataset(spark, data_dir)
    return item_effects.top_items_by_genre(
        BiasFit(data.train, data.catalogue), data.catalogue
    )


BEST_ITEMS_PER_GENRE_SQL = f"""{sql.WITH_MODEL}
    SELECT genres, row_number() OVER (PARTITION BY genres ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
           item_id, title, n, score
    FROM (SELECT coalesce(genres, '0') AS genres, item_id, title, n_item AS n, mu + m AS score
          FROM by_item LEFT JOIN movies USING (item_id), overall)
    QUALIFY rank <= 10"""
