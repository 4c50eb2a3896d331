"""Item-level analyses of a fit: genre and item effects, yearly drift, and top items per genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, try_divide, zeroifnull

from halfstar.functions.ratings import to_utc_year
from halfstar.models.fitting import BiasFit
from halfstar.models.terms import Shrinkage, bias_chain
from halfstar.operators.lookup import lookup, materialize_for_stats, sized
from halfstar.operators.ranking import best_first, top_per_group
from halfstar.operators.summaries import compute_rating_stats


def decompose_item_effects(
    fit: BiasFit, genre_lam: float = 2, item_lam: float = 2
) -> DataFrame:
    """Decompose each item's effect into a genre-string bias and an item bias. Unrated items get only the genre bias."""
    residual_sum = col("total") - col("n") * fit.mean
    items = fit.items.select(
        "item_id", "genres", "n", residual_sum.alias("excess")
    ).fillna(0, ["n", "excess"])
    genre_bias = zeroifnull(try_divide(F.sum("excess"), F.sum("n") + genre_lam))
    item_bias = zeroifnull(
        try_divide(expr("excess - n * b_genre"), col("n") + item_lam)
    )
    return (
        lookup(
            items,
            materialize_for_stats(
                items.groupBy("genres").agg(genre_bias.alias("b_genre"))
            ),
            ["genres"],
        )
        .withColumn("b_item", item_bias)
        .withColumn("expected_rating", expr("b_genre + b_item") + fit.mean)
        .drop("excess")
    )


def yearly_drift(fit: BiasFit, shrinkage: Shrinkage = Shrinkage()) -> DataFrame:
    """Compute the change in each item's mean rating and item-year bias since the previous year it was rated in."""
    _, _, item_year, _ = bias_chain(shrinkage)
    means = compute_rating_stats(
        fit.train.withColumn("year_rated", to_utc_year()), "item_id", "year_rated"
    ).drop("n")
    # Each window partition has one row per year, so it stays small even for heavily rated items.
    item_window = Window.partitionBy("item_id").orderBy("year_rated")
    return (
        fit.estimates(bias=item_year)
        .join(means, ["item_id", "year_rated"])
        .select(
            "item_id",
            "year_rated",
            lag("year_rated").over(item_window).alias("previous_year"),
            "n",
            (col("mean_rating") - lag("mean_rating").over(item_window)).alias(
                "mean_change"
            ),
            (col("bias") - lag("bias").over(item_window)).alias("bias_change"),
        )
        .dropna(subset="previous_year")
    )


def top_items_by_genre(
    fit: BiasFit, catalogue: DataFrame, k: int = 10, lam: float = 2
) -> DataFrame:
    """Return the top ``k`` items per genre string by shrunk mean rating, which discounts items with few ratings."""
    score = (col("total") - col("n") * fit.mean) / (col("n") + lam) + fit.mean
    rated = fit.items.dropna(subset="n").withColumn("score", score)
    top_items = top_per_group(rated, ["genres"], best_first("score", "item_id"), k)
    with_titles = top_items.join(
        sized(catalogue.select("item_id", "title")), "item_id", "left"
    )
    return with_titles.select("genres", "rank", "item_id", "title", "n", "score")
