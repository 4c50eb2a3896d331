"""Aggregate expressions. All support partial aggregation before the shuffle, so skewed keys add no extra cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)


def shrunk_mean(value: Column, shrinkage: float | Column) -> Column:
    """Return the regularized mean ``sum / (count + shrinkage)``, as if the group had ``shrinkage`` extra zeros."""
    return try_divide(F.sum(value), count(value) + shrinkage)


def share(condition: Column) -> Column:
    """Return the fraction of rows that satisfy ``condition``, or null if there are no rows."""
    return try_divide(count_if(condition), count("*"))


def rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Return the root mean squared error, or null if any error is null, since skipping rows could understate it."""
    error = prediction - col(label_col)
    return when(count(error) == count("*"), sqrt(avg(error * error)))


def arg_min(value_col: str, score_col: str) -> Column:
    """Return the value with the lowest score, ignoring null scores and breaking ties by the smallest value."""
    return min_by(
        value_col, when(col(score_col).isNotNull(), struct(score_col, value_col))
    )
