"""Data quality checks and cleaning for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.audit import (
    audit_ratings,
    find_catalogue_issues,
    delivery_reject_rates,
    find_key_conflicts,
)
from halfstar.operators.cleaning import (
    fill_with_zero,
    with_catalogue,
    with_rating_time,
    null_safe_anti_join,
)
from halfstar.plans.ingest import quarantine_rating_lines
from halfstar.queries import sql
from halfstar.sources.dataset import RATING_TABLES, Dataset
from halfstar.sources.raw_files import (
    ACCEPTED,
    parse_catalogue_lines,
    parse_rating_lines,
)
from halfstar.sources.scratch import allocate_scratch_folder


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every invalid raw rating line with its delivery and first rejection reason."""
    lines = Dataset(spark, data_dir).table("rating_lines").select("delivery", "line")
    return quarantine_rating_lines(
        lines, output or allocate_scratch_folder(spark, "quarantine")
    )


REJECTED_RATING_LINES_SQL = f"""{sql.WITH_LINES}
    SELECT delivery, line, reason FROM checked_lines WHERE reason IS NOT NULL"""


def reject_rate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily deliveries whose reject rate exceeds three times the median rate of earlier deliveries."""
    return delivery_reject_rates(
        parse_rating_lines(Dataset(spark, data_dir).table("daily_lines"))
    )


REJECT_RATE_BY_DELIVERY_SQL = f"""{sql.WITH_LINES.replace("FROM rating_lines", "FROM daily_lines")},
    rates AS (
        SELECT delivery, count(*) AS n_lines, count(reason) AS n_rejected, n_rejected / n_lines AS reject_rate
        FROM checked_lines GROUP BY delivery),
    compared AS (
        SELECT *, (SELECT median(reject_rate) FROM rates earlier WHERE earlier.delivery < rates.delivery) AS usual_rate
        FROM rates)
    SELECT *, coalesce(n_rejected >= 5 AND reject_rate > 3 * usual_rate + 1e-12, false) AS flagged FROM compared"""


def catalogue_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate item IDs in the raw catalogue and count the valid ratings that would fan out in a join."""
    data = Dataset(spark, data_dir)
    ratings = parse_rating_lines(data.table("rating_lines")).where(ACCEPTED)
    return find_key_conflicts(parse_catalogue_lines(data.table("movie_lines")), ratings)


CATALOGUE_KEY_CHECK_SQL = f"""{sql.WITH_LINES}
    SELECT item_id, count(*) AS n_lines, count(DISTINCT (title, genres)) AS n_versions,
           (SELECT count(*) FROM checked_lines j WHERE reason IS NULL AND j.item_id = e.item_id) AS n_ratings
    FROM entries e WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres, timestamp and UTC year to every row of the rating log, including invalid rows."""
    data = Dataset(spark, data_dir)
    return with_rating_time(with_catalogue(data.table("ratings"), data.catalogue))


ENRICH_RATINGS_SQL = f"""
    SELECT r.*, title, genres, {sql.RATING_TIMESTAMP} AS rated_at, {sql.YEAR} AS year_rated
    FROM ratings r LEFT JOIN movies USING (item_id)"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the unfiltered rating log to the catalogue and fill missing values with 0, or "0" for strings."""
    data = Dataset(spark, data_dir)
    return fill_with_zero(with_catalogue(data.table("ratings"), data.catalogue))


FILL_MISSING_SQL = """
    SELECT coalesce(r.user_id, 0) AS user_id, coalesce(r.item_id, 0) AS item_id,
           if(NOT isnan(r.rating), r.rating, 0) AS rating, coalesce(r.ts, 0) AS ts,
           coalesce(m.title, '0') AS title, coalesce(m.genres, '0') AS genres,
           list_sum([r.user_id IS NULL, r.item_id IS NULL, coalesce(isnan(r.rating), true), r.ts IS NULL,
                     m.title IS NULL, m.genres IS NULL]::INT[])::INT AS n_filled
    FROM ratings r LEFT JOIN movies m USING (item_id)"""


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, out-of-range values, duplicates and uncatalogued items in each of the three rating tables."""
    data = Dataset(spark, data_dir)
    return audit_ratings(
        {name: data.table(name) for name in RATING_TABLES}, data.catalogue
    )


RATING_QUALITY_AUDIT_SQL = sql.union_all([f"""
        WITH valid AS (SELECT * FROM {name} WHERE {sql.VALID_RATING_PREDICATE}), once AS (SELECT DISTINCT * FROM valid)
        SELECT '{name}' AS table_name, count(*) AS n_rows,
               count(*) FILTER (user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL) AS n_with_null,
               count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) AS n_bad_rating,
               count(*) FILTER (ts < 1 OR ts > 2147483647) AS n_bad_ts,
               (SELECT count(*) FROM valid) AS n_valid,
               (SELECT count(*) FROM valid) - (SELECT count(*) FROM once) AS n_extra_copies,
               (SELECT count(*) FROM (SELECT 1 FROM once GROUP BY user_id, item_id HAVING count(*) > 1))
                   AS n_rerated_pairs,
               (SELECT count(*) FROM valid ANTI JOIN movies USING (item_id)) AS n_unlisted
        FROM {name}""" for name in RATING_TABLES])


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated items missing from the catalogue, and catalogue items with no ratings or no genres."""
    data = Dataset(spark, data_dir)
    return find_catalogue_issues(data.train, data.catalogue)


CATALOGUE_COVERAGE_SQL = f"""{sql.WITH_TABLES},
    rated AS (SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS users FROM train GROUP BY item_id)
    SELECT item_id, CASE WHEN m.item_id IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'unrated'
                         WHEN coalesce(genres, '') = '' THEN 'no_genres' END AS finding,
           coalesce(n, 0) AS n_ratings, coalesce(users, 0) AS n_users
    FROM rated FULL JOIN movies m USING (item_id) WHERE finding IS NOT NULL"""


def holdout_minus_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows, valid or not, that have no identical row in the rating log, with title and genres.

    Title and genres depend only on the item, so they are added after the anti join instead of used as join keys.
    """
    data = Dataset(spark, data_dir)
    return with_catalogue(
        null_safe_anti_join(data.table("test_ratings"), data.table("ratings")),
        data.catalogue,
    )


HOLDOUT_MINUS_TRAINING_SQL = """
    SELECT t.*, title, genres FROM test_ratings t LEFT JOIN movies USING (item_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM ratings r
        WHERE r.user_id IS NOT DISTINCT FROM t.user_id AND r.item_id IS NOT DISTINCT FROM t.item_id
          AND r.rating IS NOT DISTINCT FROM t.rating AND r.ts IS NOT DISTINCT FROM t.ts)"""
