"""Assess the stability of the item-and-user model's error with repeated holdout and yearly backtesting."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, get, lit

from halfstar.functions.aggregates import rmse
from halfstar.functions.ratings import to_utc_year
from halfstar.models.evaluation import overall_error
from halfstar.models.fitting import BiasFit
from halfstar.models.terms import Shrinkage, bias_chain
from halfstar.operators.lookup import HotKeys, lookup
from halfstar.operators.splits import (
    SampleSpec,
    materialize_sample_buckets,
    repair_holdout,
    flag_stratified_sample,
)
from halfstar.session import create_local_dataframe, run_concurrently
from halfstar.sources.scratch import materialize

BACKTEST_SCHEMA = "year_rated int, n_train bigint, n_test bigint, n_cold bigint, rmse_mean double, rmse_model double"


def repeated_holdout(
    ratings: DataFrame, specs: Sequence[SampleSpec], shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Train on each sample and evaluate on its repaired holdout set. Returns ``seed, n_train, n_test, rmse``."""
    bucketed = materialize_sample_buckets(ratings, specs)

    def evaluate_sample(spec: SampleSpec) -> DataFrame:
        flagged = flag_stratified_sample(
            bucketed.select(*ratings.columns, spec.bucket_column), spec
        )
        train, test = repair_holdout(
            flagged.select(*ratings.columns, "selected"), held_out=~col("selected")
        )
        fit = BiasFit(train)
        error = overall_error(fit.model(bias_chain(shrinkage)[:2]).evaluate(test))
        return error.selectExpr(
            f"{spec.seed} AS seed", f"{fit.n_train}L AS n_train", "n AS n_test", "rmse"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(ratings.sparkSession, evaluate_sample, specs),
    )


def backtest(ratings: DataFrame, shrinkage: Shrinkage = Shrinkage()) -> DataFrame:
    """Evaluate the mean baseline and item-and-user model on each year after the first, trained on all earlier years.

    The yearly models are fitted together, so the number of scans and joins does not depend on the number of years.
    Each item and each user has one row with an array entry per year; valid timestamps span fewer than 70 years.
    """
    df = ratings.select(
        "user_id", "item_id", "rating", to_utc_year().alias("year_rated")
    )
    yearly_stats = sorted(
        df.groupBy("year_rated").agg(count("*"), F.sum("rating")).collect()
    )
    if len(yearly_stats) < 2:
        return create_local_dataframe(ratings.sparkSession, [], BACKTEST_SCHEMA)
    test_years = [year for year, _, _ in yearly_stats[1:]]
    train_sizes = list(accumulate(n for _, n, _ in yearly_stats[:-1]))
    means = [
        total / n
        for total, n in zip(
            accumulate(total for _, _, total in yearly_stats), train_sizes
        )
    ]

    def build_yearly_array(template: str) -> Column:
        entries = [
            template.format(
                earlier=f"FILTER (WHERE year_rated < {year})",
                index=index,
                mean=f"{means[index]!r}D",
            )
            for index, year in enumerate(test_years)
        ]
        return expr(f"array({', '.join(entries)})")

    def shrunk_means(residual: str, lam: float) -> Column:
        return build_yearly_array(
            f"try_divide(sum({residual}) {{earlier}}, count(*) {{earlier}} + {lam})"
        )

    hot_keys = HotKeys(df)
    items = materialize(
        df.groupBy("item_id").agg(
            shrunk_means("rating", 0).alias("item_means"),
            shrunk_means("rating - {mean}", shrinkage.item).alias("b_item"),
        )
    )
    with_item_means = lookup(df, items.drop("b_item"), ["item_id"], hot_keys)
    user_bias = shrunk_means("rating - item_means[{index}]", shrinkage.user)
    users = materialize(
        with_item_means.groupBy("user_id").agg(user_bias.alias("b_user"))
    )

    index = (array_position(lit(test_years), col("year_rated")) - 1).cast("int")
    scored = df.where(col("year_rated") >= test_years[0])
    scored = lookup(scored, items.drop("item_means"), ["item_id"], hot_keys).withColumn(
        "b_item", get("b_item", index)
    )
    scored = lookup(scored, users, ["user_id"], hot_keys).withColumn(
        "b_user", get("b_user", index)
    )
    scored = scored.withColumn("mean", get(lit(means), index))
    return scored.groupBy("year_rated").agg(
        get(lit(train_sizes), index).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        expr("count_if(b_item IS NULL OR b_user IS NULL) AS n_cold"),
        rmse(col("mean")).alias("rmse_mean"),
        rmse(expr("mean + coalesce(b_item, 0) + coalesce(b_user, 0)")).alias(
            "rmse_model"
        ),
    )
