"""K-core filtering: the largest subgraph of the user-item graph in which every node has a minimum degree.

Edges (distinct user-item pairs) are pruned iteratively until no node is below the minimum degree. Removing one edge can
trigger a long cascade, which would take one iteration per step. Cascades propagate through *fragile* nodes, whose
degree is close to the minimum, so in each iteration every task runs them to completion on its local fragile edges.

Edges are materialized and counted once. Each iteration shuffles only the pruning candidates and updates the degrees
incrementally.
"""

import math
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.operators.lookup import HotKeys, flag_possible_matches, lookup, sized
from halfstar.session import run_concurrently
from halfstar.sources.scratch import ScratchFolder, materialize

MIN_PARTNERS = 10

# A node is fragile if its degree is below this multiple of the minimum.
FRAGILE_FACTOR = 3
PAIRS_PER_TASK = 250_000

PAIR = ["user_id", "item_id"]
COUNTS = {"user_id": "n_user_items", "item_id": "n_item_users"}


def dense_core(
    ratings: DataFrame,
    min_partners: int = MIN_PARTNERS,
    task_pairs: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return the ratings in the k-core, keeping duplicates, with the degree of their user and item within the core.

    Both ``n_user_items`` and ``n_item_users`` are at least ``min_partners``. The core is unique, and may be empty.
    """
    spark = ratings.sparkSession
    edge_folder, folder, previous_folder = (
        ScratchFolder(spark),
        ScratchFolder(spark),
        None,
    )
    edges = edge_folder.store(ratings.select(PAIR).dropna().distinct())
    hot_keys, degrees, pruned = HotKeys(ratings.select(PAIR)), {}, None

    def compute_degrees(key: str) -> tuple[DataFrame, int, int]:
        name, degree = COUNTS[key], col(COUNTS[key])
        if pruned is None:
            table = folder.store(edges.groupBy(key).agg(count("*").alias(name)))
        else:
            with_deltas = degrees[key].union(pruned.select(key, lit(-1)))
            table = folder.store(
                with_deltas.groupBy(key)
                .agg(F.sum(degree).alias(name))
                .where(degree > 0)
            )
        fragile_edge_count = zeroifnull(
            F.sum(when(degree < FRAGILE_FACTOR * min_partners, degree))
        )
        return (
            table,
            *table.agg(count_if(degree < min_partners), fragile_edge_count).first(),
        )

    while True:
        (users, items), n_below_min, n_fragile_edges = zip(
            *run_concurrently(spark, compute_degrees, PAIR)
        )
        if previous_folder:
            previous_folder.discard()
        if not any(n_below_min):
            users = materialize(users)
            items = materialize(items)
            folder.discard()
            edge_folder.discard()
            return _with_counts(
                ratings.drop(*COUNTS.values()), users, items, hot_keys
            ).dropna(subset=list(COUNTS.values()))
        degrees = dict(zip(PAIR, (users, items)))
        candidates = _with_counts(
            _find_pruning_candidates(edges, degrees, min_partners),
            users,
            items,
            hot_keys,
        ).dropna()
        if pruned is not None:
            # A pruned edge has an endpoint below the minimum, which leaves the degree tables after one more iteration.
            candidates = candidates.join(sized(pruned), PAIR, "anti")
        candidates = folder.store(candidates)
        retained = _peeled(
            candidates,
            min_partners,
            math.ceil(max(min(n_fragile_edges), 1) / task_pairs),
        )
        previous_folder, folder = folder, ScratchFolder(spark)
        pruned = folder.store(
            candidates.select(PAIR).join(retained.hint("merge"), PAIR, "anti")
        )


def _find_pruning_candidates(
    edges: DataFrame, degrees: Mapping[str, DataFrame], min_partners: int
) -> DataFrame:
    """Return all edges with an endpoint below the minimum or two fragile endpoints, plus a few false positives."""
    for key, table in degrees.items():
        for state, limit in (
            ("short", min_partners),
            ("fragile", FRAGILE_FACTOR * min_partners),
        ):
            edges = flag_possible_matches(
                edges, table.where(col(COUNTS[key]) < limit), key, f"{state}_{key}"
            )
    return edges.where(
        "short_user_id OR short_item_id OR (fragile_user_id AND fragile_item_id)"
    ).select(PAIR)


def _with_counts(
    rows: DataFrame, user_degrees: DataFrame, item_degrees: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return lookup(
        lookup(rows, user_degrees, ["user_id"], hot_keys),
        item_degrees,
        ["item_id"],
        hot_keys,
    )


def _peeled(counted: DataFrame, min_partners: int, n_tasks: int) -> DataFrame:
    """Return the edges retained after one iteration. A task sees only its own removals, so it never over-prunes."""
    degree_columns = [*COUNTS.items()]

    def prune_locally(edges: pa.Table) -> pa.Table:
        endpoints = list(
            zip(
                *[
                    [(key, value) for value in edges[key].to_pylist()]
                    for key, _ in degree_columns
                ]
            )
        )
        endpoint_degrees = zip(
            *[edges[column].to_pylist() for _, column in degree_columns]
        )
        degrees = {}
        rows_by_node = defaultdict(list)
        keep_mask = [True] * len(endpoints)
        for row, (nodes, node_degrees) in enumerate(zip(endpoints, endpoint_degrees)):
            for node, degree in zip(nodes, node_degrees):
                degrees[node] = degree
                rows_by_node[node].append(row)
        nodes_to_prune = [
            node for node, degree in degrees.items() if degree < min_partners
        ]
        while nodes_to_prune:
            for row in filter(
                keep_mask.__getitem__, rows_by_node[nodes_to_prune.pop()]
            ):
                keep_mask[row] = False
                for node in endpoints[row]:
                    degrees[node] -= 1
                    if degrees[node] == min_partners - 1:
                        nodes_to_prune.append(node)
        return edges.select([key for key, _ in degree_columns]).filter(keep_mask)

    is_fragile = greatest(*COUNTS.values()) < FRAGILE_FACTOR * min_partners
    fragile_edges = counted.where(is_fragile).withColumn(
        "task", pmod(xxhash64("user_id"), lit(n_tasks))
    )
    stable_edges = counted.where(
        ~is_fragile & (least(*COUNTS.values()) >= min_partners)
    ).select(PAIR)
    return stable_edges.union(
        fragile_edges.groupBy("task").applyInArrow(prune_locally, stable_edges.schema)
    )
