"""Aggregation helpers for single-scan grouping sets and high-cardinality keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from halfstar.session import setting, get_shuffle_partitions
from halfstar.sources.scratch import materialize

GROUPS_PER_TASK = 1_000_000


def aggregate_grouping_sets(
    rows: DataFrame,
    key_sets: Mapping[str, Sequence[str]],
    label: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by named grouping sets, which must be distinct. The ``label`` column holds each row's set name."""
    if len({frozenset(keys) for keys in key_sets.values()}) < len(key_sets):
        raise ValueError("two key sets hold the same columns")
    columns = list(dict.fromkeys(key for keys in key_sets.values() for key in keys))
    label_exprs = []
    for name, keys in key_sets.items():
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )
        label_exprs.append(when(F.grouping_id() == grouping_id, name))
    grouped = rows.groupingSets([list(keys) for keys in key_sets.values()], *columns)
    return grouped.agg(coalesce(*label_exprs).alias(label), *aggregates)


def scale_shuffle_partitions(summary: DataFrame, n_groups: int) -> DataFrame:
    """Materialize a small summary with more shuffle partitions if the session has too few for about ``n_groups``."""
    n_tasks = math.ceil(n_groups / GROUPS_PER_TASK)
    if n_tasks <= get_shuffle_partitions(summary.sparkSession):
        return summary
    with setting(summary.sparkSession, "spark.sql.shuffle.partitions", str(n_tasks)):
        return materialize(summary)
