"""Split conformal prediction intervals, with one margin per support group.

Errors are larger for users and items with little training data. Ratings are therefore bucketed into *bands* by their
user's and item's training row counts, and each group's margin is an order statistic of its absolute errors on held-out
ratings. A new rating from the same distribution falls within the margin with at least the chosen probability,
regardless of how the errors are distributed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, struct

from halfstar.models.bias_model import BiasModel
from halfstar.operators.ranking import order_statistics
from halfstar.sources.scratch import materialize, scratch_scope

CONFIDENCE = 0.9

# Minimum number of training rows for each support band.
BANDS = {"unseen": 0, "few": 1, "some": 11, "many": 100}
GROUPS = list(product(BANDS, repeat=2))

# Floating-point tolerance: errors that exceed the margin by at most this much still count as covered.
COVERAGE_TOLERANCE = 1e-9

_POOLED_GROUP = len(GROUPS)


@dataclass(frozen=True)
class IntervalModel:
    """A bias model with a margin and empirical coverage for each (user band, item band) pair in ``GROUPS``."""

    model: BiasModel
    margins: Sequence[float | None]
    coverages: Sequence[float | None]

    @classmethod
    def fit(
        cls,
        model: BiasModel,
        calibration: DataFrame,
        validation: DataFrame,
        catalogue: DataFrame,
        confidence: float = CONFIDENCE,
    ) -> IntervalModel:
        """Compute margins from the valid ratings in ``calibration`` and measure coverage on those in ``validation``.

        A group with too few ratings for the confidence level falls back to the pooled margin, which is ``None`` if the
        pooled sample is also too small. Coverage is ``None`` for groups with no margin or no validation ratings.
        """
        if not 0 < confidence < 1:
            raise ValueError(
                f"the confidence must lie between 0 and 1, not {confidence}"
            )
        with scratch_scope(calibration.sparkSession):
            errors_df = materialize(_absolute_errors(model, calibration, catalogue))
            errors_df = errors_df.withColumn(
                "group", explode(array("group", lit(_POOLED_GROUP)))
            )
            quantiles = order_statistics(
                errors_df, lambda n: math.ceil(Fraction(str(confidence)) * (n + 1))
            )
        margins = [
            quantiles.get(group, quantiles.get(_POOLED_GROUP))
            for group in range(len(GROUPS))
        ]

        is_covered = col("value") <= _value_for_group(margins) + COVERAGE_TOLERANCE
        coverage_by_group = dict(
            _absolute_errors(model, validation, catalogue)
            .groupBy("group")
            .agg(avg(is_covered.cast("int")))
            .collect()
        )
        return cls(
            model,
            margins,
            [coverage_by_group.get(group) for group in range(len(GROUPS))],
        )

    def predict(self, df: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Add ``user_band``, ``item_band``, ``pred``, the interval bounds ``lo`` and ``hi``, and their ``coverage``.

        All rows are preserved, null ids are treated as unseen, and values are not clipped to the rating scale.
        """
        user_bands, item_bands = zip(*GROUPS)
        pred = col("pred")
        margin = _value_for_group(self.margins)
        added_columns = {
            "user_band": _value_for_group(user_bands, "string"),
            "item_band": _value_for_group(item_bands, "string"),
            "pred": pred,
            "lo": pred - margin,
            "hi": pred + margin,
            "coverage": _value_for_group(self.coverages),
        }
        nested_df = df.select(
            struct(*df.drop(*added_columns).columns).alias("own"),
            "user_id",
            "item_id",
            "ts",
        )
        scored_df = _with_support_group(
            self.model.predict(nested_df, catalogue, with_counts=True)
        )
        return scored_df.select(
            "own.*", *[added_columns[name].alias(name) for name in added_columns]
        )


def _with_support_group(scored_df: DataFrame) -> DataFrame:
    def band_index(count_column: str) -> Column:
        return (
            sum(
                (col(count_column) >= min_count).cast("int")
                for min_count in BANDS.values()
            )
            - 1
        )

    return scored_df.withColumn(
        "group", band_index("n_user") * len(BANDS) + band_index("n_item")
    )


def _absolute_errors(
    model: BiasModel, ratings: DataFrame, catalogue: DataFrame
) -> DataFrame:
    scored_df = _with_support_group(
        model.evaluate(ratings, catalogue, with_counts=True)
    )
    return scored_df.select("group", F.abs(col("pred") - col("rating")).alias("value"))


def _value_for_group(values: Sequence, dtype: str = "double") -> Column:
    return array(*[lit(value).cast(dtype) for value in values])[col("group")]
