from pyspark.sql import Window
from pyspark.sql.functions import avg, count

from halfstar.functions.ratings import genre_key, to_utc_year
from halfstar.operators.history import HISTORIES, history_features
from tests.comparison import assert_same_table, count_shuffled_rows

N_ROWS = 40_000


def test_skewed_keys_and_timestamps_match_window_aggregates_within_three_shuffles(
    spark, no_broadcast
):
    ratings_df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 7, id % 499) AS user_id",
        "if(id % 4 = 0, 5, id % 211) AS item_id",
        "double(id % 10 + 1) / 2 AS rating",
        "if(id % 7 = 0, 1000000000, 960000000 + 2003 * id) AS ts",
    )
    catalogue_df = spark.range(200).selectExpr(
        "id AS item_id", "nullif(string(id % 3), '1') AS genres"
    )
    results = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: results.append(
                history_features(ratings_df, catalogue_df).toArrow()
            ),
        )
        < 3.5 * N_ROWS
    )

    joined_df = ratings_df.join(catalogue_df, "item_id", "left").withColumns(
        {"genres": genre_key(), "year_rated": to_utc_year()}
    )
    columns = []
    for name, keys in {"all": [], **HISTORIES}.items():
        window = (
            Window.partitionBy(*keys)
            .orderBy("ts")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        columns += [
            count("*").over(window).alias(f"n_{name}"),
            avg("rating").over(window).alias(f"mean_{name}"),
        ]
    assert_same_table(results[0], joined_df.select(*ratings_df.columns, *columns))
