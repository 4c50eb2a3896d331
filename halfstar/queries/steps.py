"""Individual steps of the larger jobs, each exposed as a DataFrame to inspect, plot or export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, log10, replace

from halfstar.functions.aggregates import arg_min, share, shrunk_mean
from halfstar.functions.ratings import RATING_COLUMNS, to_utc_timestamp, to_utc_year
from halfstar.functions.text import parse_decimal, parse_integer, split_fixed
from halfstar.models.evaluation import overall_error
from halfstar.models.fitting import BiasFit
from halfstar.models.terms import FINAL_CHAIN, ITEM, ITEM_YEAR, Bias, Shrinkage
from halfstar.models.tuning import GRIDS
from halfstar.operators.lookup import lookup
from halfstar.operators.splits import (
    SplitSettings,
    flag_unseen,
    label_splits,
    materialize_sample_buckets,
    flag_stratified_sample,
)
from halfstar.operators.summaries import (
    rank_by_count,
    rated_items,
    compute_rating_stats,
    get_supported_genres,
    get_supported_items,
)
from halfstar.queries import sql
from halfstar.sources.dataset import Dataset
from halfstar.sources.raw_files import SEPARATOR


def _with_year(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("year_rated", to_utc_year())


def tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw rating lines to tab-delimited text, for readers without multi-character delimiter support."""
    lines = Dataset(spark, data_dir).table("rating_lines")
    return lines.select(
        "delivery", replace("line", lit(SEPARATOR), lit("\t")).alias("line")
    )


TAB_SEPARATED_LINES_SQL = (
    "SELECT delivery, replace(line, '::', chr(9)) AS line FROM rating_lines"
)


def catalogue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw catalogue line into exactly three string fields, so unparseable IDs can be inspected."""
    lines = Dataset(spark, data_dir).table("movie_lines")
    return lines.select(*split_fixed(col("line"), SEPARATOR, 3)).toDF(
        "id_text", "title", "genres"
    )


CATALOGUE_FIELDS_SQL = f"{sql.WITH_LINES} FROM entry_fields"


def salvaged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first four fields of each raw rating line, regardless of field count. Unparseable fields are null."""
    lines = Dataset(spark, data_dir).table("rating_lines")
    user_id, item_id, rating, ts, _ = split_fixed(col("line"), SEPARATOR, 5)
    parsed_df = lines.select(
        parse_integer(user_id),
        parse_integer(item_id),
        parse_decimal(rating),
        parse_integer(ts),
    )
    return parsed_df.toDF(*RATING_COLUMNS)


SALVAGED_RATINGS_SQL = (
    f"{sql.WITH_LINES} SELECT user_id, item_id, rating, ts FROM typed_lines"
)


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (user, item, rating) triples, the input format that most recommender tools expect."""
    return Dataset(spark, data_dir).train.drop("ts")


RATING_TRIPLES_SQL = f"{sql.WITH_TABLES} SELECT user_id, item_id, rating FROM train"


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC year and ``excess``, the rating minus the global mean, from which all biases are fitted."""
    train_df = Dataset(spark, data_dir).train
    return _with_year(train_df).withColumn(
        "excess", col("rating") - train_df.agg(avg("rating")).scalar()
    )


CENTRED_RATINGS_SQL = f"{sql.WITH_MODEL} SELECT user_id, item_id, rating, ts, year_rated, x AS excess FROM centred"


def development_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test ratings, keeping duplicates. This is all the data usable before validation."""
    dataset = Dataset(spark, data_dir)
    return label_splits(train=dataset.train, test=dataset.test)


DEVELOPMENT_RATINGS_SQL = f"""{sql.WITH_TABLES}
    SELECT user_id, item_id, rating, ts, 'train' AS split FROM train
    UNION ALL SELECT user_id, item_id, rating, ts, 'test' FROM test"""


def undrawn_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings not selected for the 10% validation sample."""
    sample_spec = SplitSettings().validation
    flagged_df = flag_stratified_sample(
        materialize_sample_buckets(Dataset(spark, data_dir).train, [sample_spec]),
        sample_spec,
    )
    return flagged_df.where("NOT selected").select(*RATING_COLUMNS)


UNDRAWN_RATINGS_SQL = f"""{sql.WITH_TABLES}
    SELECT user_id, item_id, rating, ts FROM ({sql.drawn("train", 10, 1)}) WHERE NOT selected"""


def warm_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings whose user and item both appear in the training set."""
    flagged_df = flag_unseen(
        development_ratings(spark, data_dir), col("split") == "test"
    )
    return flagged_df.where("NOT unseen").select(*RATING_COLUMNS)


WARM_TEST_RATINGS_SQL = f"""{sql.WITH_TABLES}
    SELECT user_id, item_id, rating, ts FROM test
    WHERE user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)"""


def supported_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings whose genre string meets the minimum support. The user-genre bias is fitted on these."""
    dataset = Dataset(spark, data_dir)
    supported_items = get_supported_items(rated_items(dataset.train, dataset.catalogue))
    return lookup(dataset.train, supported_items, ["item_id"]).dropna(subset="genres")


SUPPORTED_GENRE_RATINGS_SQL = f"""{sql.WITH_TABLES}
    SELECT user_id, item_id, rating, ts, genres FROM train QUALIFY count(*) OVER (PARTITION BY genres) >= 1000"""


def overall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total rating count and the global mean rating."""
    return compute_rating_stats(Dataset(spark, data_dir).train)


OVERALL_MEAN_SQL = (
    f"{sql.WITH_TABLES} SELECT count(*) AS n, avg(rating) AS mean_rating FROM train"
)


def yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per UTC year."""
    return compute_rating_stats(
        _with_year(Dataset(spark, data_dir).train), "year_rated"
    )


YEARLY_MEANS_SQL = f"""{sql.WITH_TABLES}
    SELECT year_rated, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY year_rated"""


def item_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per item and UTC year."""
    return compute_rating_stats(
        _with_year(Dataset(spark, data_dir).train), "item_id", "year_rated"
    )


ITEM_YEAR_MEANS_SQL = f"""{sql.WITH_TABLES}
    SELECT item_id, year_rated, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY item_id, year_rated"""


def worst_year_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the lowest mean rating for each item, breaking ties by earliest year."""
    agg_exprs = [
        arg_min("year_rated", "mean_rating").alias("year_rated"),
        F.min("mean_rating").alias("mean_rating"),
    ]
    return item_year_means(spark, data_dir).groupBy("item_id").agg(*agg_exprs)


WORST_YEAR_PER_ITEM_SQL = f"""
    SELECT item_id, year_rated, mean_rating FROM ({ITEM_YEAR_MEANS_SQL})
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY mean_rating, year_rated) = 1"""


def yearly_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly fractions of ratings with at least 4 stars and with at most 2 stars."""
    by_year = _with_year(Dataset(spark, data_dir).train).groupBy("year_rated")
    rating = col("rating")
    return by_year.agg(
        share(rating >= 4).alias("share_ge_4"), share(rating <= 2).alias("share_le_2")
    )


YEARLY_APPROVAL_SQL = f"""{sql.WITH_TABLES}
    SELECT year_rated, avg((rating >= 4)::INT) AS share_ge_4, avg((rating <= 2)::INT) AS share_le_2
    FROM train GROUP BY year_rated"""


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings."""
    return compute_rating_stats(Dataset(spark, data_dir).train, "user_id").drop(
        "mean_rating"
    )


RATINGS_PER_USER_SQL = (
    f"{sql.WITH_TABLES} SELECT user_id, count(*) AS n FROM train GROUP BY user_id"
)


def user_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of each user's first and last rating."""
    by_user = Dataset(spark, data_dir).train.groupBy("user_id")
    return by_user.agg(
        F.min(to_utc_timestamp()).alias("first_rated_at"),
        F.max(to_utc_timestamp()).alias("last_rated_at"),
    )


USER_ACTIVITY_SPANS_SQL = f"""{sql.WITH_TABLES}
    SELECT user_id, min({sql.RATING_TIMESTAMP}) AS first_rated_at, max({sql.RATING_TIMESTAMP}) AS last_rated_at
    FROM train GROUP BY user_id"""


def raw_user_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's regularised mean offset from the global mean, without adjusting for item bias."""
    by_user = centred_ratings(spark, data_dir).groupBy("user_id")
    return by_user.agg(
        count("*").alias("n"),
        shrunk_mean(col("excess"), Shrinkage().user).alias("leniency"),
    )


RAW_USER_LENIENCY_SQL = f"""{sql.WITH_MODEL}
    SELECT user_id, count(*) AS n, sum(x) / (n + 5) AS leniency FROM centred GROUP BY user_id"""


def well_known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with at least 100 ratings."""
    return compute_rating_stats(Dataset(spark, data_dir).train, "item_id").where(
        col("n") >= 100
    )


WELL_KNOWN_ITEMS_SQL = f"""{sql.WITH_TABLES}
    SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY item_id HAVING n >= 100"""


def middling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with a mean rating between 3 and 4, inclusive."""
    return compute_rating_stats(Dataset(spark, data_dir).train, "item_id").where(
        col("mean_rating").between(3, 4)
    )


MIDDLING_ITEMS_SQL = f"""{sql.WITH_TABLES}
    SELECT item_id, count(*) AS n, avg(rating) AS mean_rating
    FROM train GROUP BY item_id HAVING mean_rating BETWEEN 3 AND 4"""


def item_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rating count and its base-10 logarithm, for plotting popularity on a log scale."""
    item_stats = compute_rating_stats(Dataset(spark, data_dir).train, "item_id")
    return item_stats.select("item_id", "n", log10("n").alias("log_n"))


ITEM_LOG_COUNTS_SQL = f"{sql.WITH_TABLES} SELECT item_id, count(*) AS n, log10(n) AS log_n FROM train GROUP BY item_id"


def items_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated items by rating count to show the long-tail distribution."""
    return rank_by_count(
        compute_rating_stats(Dataset(spark, data_dir).train, "item_id"), "item_id"
    )


ITEMS_BY_POPULARITY_SQL = f"""{sql.WITH_TABLES}
    SELECT row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank, item_id, count(*) AS n
    FROM train GROUP BY item_id"""


def supported_genres_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre strings that meet the minimum support, sorted by descending rating count."""
    dataset = Dataset(spark, data_dir)
    return get_supported_genres(rated_items(dataset.train, dataset.catalogue)).orderBy(
        desc("n"), "genres"
    )


SUPPORTED_GENRES_BY_SIZE_SQL = f"""{sql.WITH_TABLES}
    SELECT genres, count(*) AS n FROM train GROUP BY genres HAVING n >= 1000 ORDER BY n DESC, genres"""


def item_shrinkage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's regularisation path: its bias at every shrinkage value in the tuning grid."""
    item_biases = BiasFit(Dataset(spark, data_dir).train).estimates(plain=Bias(ITEM))
    grid_df = item_biases.withColumn("lam", explode(lit(list(GRIDS[ITEM]))))
    return grid_df.selectExpr("item_id", "lam", "plain * n / (n + lam) AS bias")


ITEM_SHRINKAGE_PATHS_SQL = f"""{sql.WITH_MODEL}
    SELECT item_id, step::INT AS lam, m_sum / (n_item + step) AS bias FROM by_item, range(11) grid(step)"""


def holdout_item_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test rating to its regularised item bias, which is null for unseen items."""
    dataset = Dataset(spark, data_dir)
    return lookup(
        dataset.test,
        BiasFit(dataset.train).model(FINAL_CHAIN[:1]).tables[ITEM].drop("n"),
        ITEM.keys,
    )


HOLDOUT_ITEM_BIASES_SQL = f"""{sql.WITH_MODEL}
    SELECT user_id, item_id, rating, ts, m AS bias FROM test LEFT JOIN by_item USING (item_id)"""


def holdout_item_year_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test rating to its regularised item-year bias, which is null for unseen item-year pairs."""
    dataset = Dataset(spark, data_dir)
    biases = BiasFit(dataset.train).model(FINAL_CHAIN[:3]).tables[ITEM_YEAR].drop("n")
    return lookup(_with_year(dataset.test), biases, ITEM_YEAR.keys)


HOLDOUT_ITEM_YEAR_BIASES_SQL = f"""{sql.WITH_MODEL}
    SELECT user_id, item_id, rating, ts, year_rated, y AS bias
    FROM test LEFT JOIN by_item_year USING (item_id, year_rated)"""


def validation_bias_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation rating with the four bias terms that explain the final model's prediction."""
    dataset = Dataset(spark, data_dir)
    predictions = (
        BiasFit(dataset.train, dataset.catalogue)
        .model()
        .predict(dataset.validation, dataset.catalogue)
    )
    return predictions.select(
        *RATING_COLUMNS, "b_item", "b_user", "b_item_year", "b_user_genre"
    )


VALIDATION_BIAS_BREAKDOWN_SQL = f"""{sql.WITH_MODEL}
    SELECT user_id, item_id, rating, ts, m AS b_item, u AS b_user, y AS b_item_year, g AS b_user_genre
    FROM {sql.build_scoring_subquery("validation")}"""


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating with the final model."""
    dataset = Dataset(spark, data_dir)
    return (
        BiasFit(dataset.train, dataset.catalogue)
        .predict(dataset.test)
        .select(*RATING_COLUMNS, "pred")
    )


FINAL_PREDICTIONS_SQL = f"{sql.WITH_MODEL} SELECT user_id, item_id, rating, ts, pred FROM {sql.build_scoring_subquery('test')}"


def final_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's RMSE on the test set."""
    return overall_error(final_predictions(spark, data_dir))


FINAL_TEST_ERROR_SQL = (
    f"SELECT count(*) AS n, {sql.rmse()} AS rmse FROM ({FINAL_PREDICTIONS_SQL})"
)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed, absolute and squared error of the regularised item-and-user model for each test rating."""
    dataset = Dataset(spark, data_dir)
    errors = (
        BiasFit(dataset.train)
        .predict(dataset.test, FINAL_CHAIN[:2])
        .selectExpr(*RATING_COLUMNS, "pred - rating AS error")
    )
    return errors.withColumns(
        {"absolute_error": F.abs("error"), "squared_error": F.pow("error", 2)}
    )


PREDICTION_ERRORS_SQL = f"""{sql.WITH_MODEL}
    SELECT user_id, item_id, rating, ts, mu + m + u - rating AS error, abs(error) AS absolute_error,
           error * error AS squared_error
    FROM {sql.build_scoring_subquery("test")}"""
