"""Join ratings to lookup tables that are too large to broadcast.

Four joins would shuffle the ratings four times, with wider rows each time. This module shuffles them twice, as
packets: by item for the item and item-year terms, then by user for the other two. To handle skew, a hot key's ratings
are spread across all blocks, and its lookup rows are replicated to each block.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from halfstar.functions.ratings import NO_GENRES, genre_key, to_utc_year
from halfstar.models.terms import ITEM, ITEM_YEAR, USER_GENRE, Term
from halfstar.operators.cleaning import with_catalogue
from halfstar.operators.lookup import MIN_SAMPLED_ROWS, SAMPLE_FRACTION, lookup
from halfstar.operators.packets import (
    BUSY_FILL,
    PACKET_SCHEMA,
    route_to_blocks,
    block_count,
    group_by_block,
    deal,
    find,
    hash_to_block,
    serialize_packets,
    deserialize_packets,
)
from halfstar.session import (
    broadcast_limit,
    create_local_dataframe,
    estimate_size_in_bytes,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.sizes import estimate_decoded_bytes

# Approximate in-memory size of the lookup tables per training rating.
TABLE_BYTES_PER_RATING = 8

_PARTITION_KEYS = ("item_id", "user_id")

# Packet kind for ratings. Lookup table packets use the table's index as their kind.
_RATINGS_KIND = -1


class _TableSpec(NamedTuple):
    """A lookup table's join keys, starting with its partition key, and the data types of its value columns."""

    keys: tuple[str, ...]
    values: dict[str, str]


def should_use_packets(ratings: DataFrame, n_train: int) -> bool:
    """Check whether a model of ``n_train`` ratings is too large to broadcast and ids are bigints, as packets require."""
    # The packet path relies on broadcasting genre ids, so use regular joins when broadcasting is disabled.
    exceeds_limit = (
        0 <= broadcast_limit(ratings.sparkSession) < n_train * TABLE_BYTES_PER_RATING
    )
    return exceeds_limit and all(
        dict(ratings.dtypes).get(key) == "bigint" for key in _PARTITION_KEYS
    )


def gather(
    ratings: DataFrame,
    tables: Mapping[Term, DataFrame],
    catalogue: DataFrame | None,
    n_train: int,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``user_id`` and ``rating``, joined to the long and double columns of the standard term tables.

    Null or unseen keys yield 0, and columns with the same name are summed. ``passthrough_columns`` lists extra non-null
    integer columns to retain. Given a ``catalogue``, which the user-genre term requires, the genre key is encoded as
    ``genre_id``.
    """
    n_rows = max(ratings.count(), n_train)
    n_blocks = block_count(ratings.sparkSession, n_rows)
    hot_ids = _find_hot_ids(ratings, BUSY_FILL * n_rows / n_blocks)
    lookup_tables = _encode_genres(tables, catalogue)
    specs = [
        _TableSpec(join_keys, dict(table.drop(*join_keys).dtypes))
        for join_keys, table in lookup_tables
    ]

    key_columns = {"user_id": col("user_id"), "item_id": col("item_id")}
    if ITEM_YEAR in tables:
        key_columns["year_rated"] = to_utc_year()
    columns = {
        name: col(name).cast("long") for name in (*key_columns, *passthrough_columns)
    }
    columns |= {name: zeroifnull(key).cast("long") for name, key in key_columns.items()}
    columns |= {
        f"has_{name}": isnotnull(name).cast("long")
        for name in (*_PARTITION_KEYS, "rating")
    }
    columns["rating"] = zeroifnull(col("rating").cast("double"))

    dtypes = dict.fromkeys(
        ["user_id", *passthrough_columns, "has_rating"], "bigint"
    ) | {"rating": "double"}
    item_value_columns = [
        name for spec in specs if spec.keys[0] == "item_id" for name in spec.values
    ]
    item_stage_columns = list(columns)
    user_stage_columns = list(
        dict.fromkeys([*dtypes, "has_user_id", *item_value_columns])
    )
    dtypes |= {name: dtype for spec in specs for name, dtype in spec.values.items()}

    def join_item_tables(block_packets: pa.Table) -> pa.Table:
        joined = _join_block_tables(block_packets, item_stage_columns, specs, "item_id")
        user_ids = joined["user_id"]
        block_ids = np.where(
            np.isin(user_ids, hot_ids["user_id"]),
            block_packets["block"][0].as_py(),
            hash_to_block(user_ids, n_blocks),
        )
        return serialize_packets(
            route_to_blocks(
                np.stack([joined[name] for name in user_stage_columns]),
                block_ids,
                _RATINGS_KIND,
            )
        )

    def join_user_tables(block_packets: pa.Table) -> pa.Table:
        joined = _join_block_tables(block_packets, user_stage_columns, specs, "user_id")
        return pa.table(
            {
                name: _reinterpret_bits(joined[name], dtype)
                for name, dtype in dtypes.items()
            }
        )

    encoded_df = ratings.select(
        [column.alias(name) for name, column in columns.items()]
    )
    stage_df = deal(
        encoded_df, "item_id", n_blocks, _RATINGS_KIND, spread=hot_ids["item_id"]
    )
    schemas = PACKET_SCHEMA, ", ".join(map(" ".join, dtypes.items()))
    for partition_key, join_func, schema in zip(
        _PARTITION_KEYS, (join_item_tables, join_user_tables), schemas
    ):
        for kind, (join_keys, table) in enumerate(lookup_tables):
            if join_keys[0] == partition_key:
                lookup_df = table.select(
                    *[col(key).cast("long") for key in join_keys], *specs[kind].values
                )
                stage_df = stage_df.union(
                    deal(
                        lookup_df.dropna(subset=join_keys),
                        partition_key,
                        n_blocks,
                        kind,
                        copied=hot_ids[partition_key],
                    )
                )
        stage_df = group_by_block(stage_df, n_blocks).applyInArrow(join_func, schema)
    return stage_df.withColumn(
        "rating", when(col("has_rating") == 1, col("rating"))
    ).drop("has_rating")


def join_catalogue(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Like ``with_catalogue``, using packets if ratings are all longs and doubles and the catalogue cannot be broadcast.

    The packet path sorts each block by item, so titles and genres compress well in storage.
    """
    items_df = catalogue.select("item_id", "title", "genres")
    dtypes = dict(ratings.dtypes)
    threshold = broadcast_limit(ratings.sparkSession)
    can_broadcast = (
        estimate_size_in_bytes(items_df) <= threshold
        and estimate_decoded_bytes(items_df) <= threshold
    )
    is_numeric = (
        set(dtypes.values()) <= {"bigint", "double"}
        and items_df.dtypes[0][1] == "bigint"
    )
    if (
        can_broadcast
        or not is_numeric
        or not should_use_packets(ratings, n_rows := ratings.count())
    ):
        return with_catalogue(ratings, catalogue)
    n_blocks = block_count(ratings.sparkSession, n_rows)
    hot_item_ids = _find_hot_ids(ratings, BUSY_FILL * n_rows / n_blocks)["item_id"]

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_ids = batch["item_id"].to_numpy()
            is_hot = np.isin(item_ids, hot_item_ids)
            row_indices = np.r_[
                np.flatnonzero(~is_hot), np.repeat(np.flatnonzero(is_hot), n_blocks)
            ]
            block_ids = np.r_[
                hash_to_block(item_ids[~is_hot], n_blocks),
                np.tile(np.arange(n_blocks), is_hot.sum()),
            ]
            yield batch.take(row_indices).append_column("block", block_ids)

    def join_items(block_packets: pa.Table, items: pa.Table) -> pa.Table:
        matrix = np.hstack(
            [
                np.empty((2 * len(dtypes), 0), np.int64),
                *deserialize_packets(block_packets),
            ]
        )
        matrix = matrix[
            :, np.argsort(matrix[list(dtypes).index("item_id")], kind="stable")
        ]
        encoded_columns = zip(dtypes.items(), matrix, matrix[len(dtypes) :])
        columns = {
            name: pa.array(_reinterpret_bits(bits, dtype), mask=null_flags == 1)
            for (name, dtype), bits, null_flags in encoded_columns
        }
        matched_items = items.take(pc.index_in(columns["item_id"], items["item_id"]))
        return pa.table(
            columns | {name: matched_items[name] for name in ("title", "genres")}
        )

    value_columns = [coalesce(col(name), lit(0)).alias(name) for name in dtypes]
    encoded_df = ratings.select(
        *value_columns,
        *[isnull(name).cast("long").alias(f"no_{name}") for name in dtypes],
    )
    packets = deal(encoded_df, "item_id", n_blocks, _RATINGS_KIND, spread=hot_item_ids)
    item_blocks_df = items_df.dropna(subset="item_id").mapInArrow(
        assign_blocks, f"{items_df.schema.toDDL()}, block long"
    )
    schema = ", ".join(map(" ".join, [*ratings.dtypes, *items_df.dtypes[1:]]))
    return (
        group_by_block(packets, n_blocks)
        .cogroup(group_by_block(item_blocks_df, n_blocks))
        .applyInArrow(join_items, schema)
    )


def _find_hot_ids(ratings: DataFrame, min_rows: float) -> dict[str, np.ndarray]:
    """Detect hot ids (at most a few per block) from a sample. Sampling affects only routing, never join results."""
    sampled_ids_df = (
        ratings.sample(SAMPLE_FRACTION, seed=0)
        .select(posexplode(array(*_PARTITION_KEYS)).alias("side", "id"))
        .dropna()
    )
    min_sample_count = max(MIN_SAMPLED_ROWS, min_rows * SAMPLE_FRACTION)
    hot_rows = (
        sampled_ids_df.groupBy("side", "id")
        .count()
        .where(col("count") >= min_sample_count)
        .collect()
    )
    return {
        key: np.array(
            [row.id for row in hot_rows if _PARTITION_KEYS[row.side] == key], np.int64
        )
        for key in _PARTITION_KEYS
    }


def _encode_genres(
    tables: Mapping[Term, DataFrame], catalogue: DataFrame | None
) -> list[tuple[tuple[str, ...], DataFrame]]:
    """Return ``(join_keys, table)`` pairs with genres encoded as ids. Uncatalogued items get 0, the lookup default."""
    lookup_tables = [
        (term.keys, table) for term, table in tables.items() if term != USER_GENRE
    ]
    if catalogue is not None:
        item_genres_df = catalogue.select("item_id", genre_key().alias("genres"))
        genres_df = (
            item_genres_df.select("genres").where(col("genres") != NO_GENRES).distinct()
        )
        default_genre_df = create_local_dataframe(
            catalogue.sparkSession, [(NO_GENRES, 0)], "genres string, genre_id bigint"
        )
        genre_ids_df = materialize(
            genres_df.withColumn("genre_id", monotonically_increasing_id() + 1).union(
                default_genre_df
            )
        )
        lookup_tables.append(
            (ITEM.keys, lookup(item_genres_df, genre_ids_df, ["genres"]).drop("genres"))
        )
        if USER_GENRE in tables:
            lookup_tables.append(
                (
                    ("user_id", "genre_id"),
                    lookup(tables[USER_GENRE], genre_ids_df, ["genres"]).drop("genres"),
                )
            )
    return lookup_tables


def _join_block_tables(
    block_packets: pa.Table,
    column_names: Sequence[str],
    specs: Sequence[_TableSpec],
    partition_key: str,
) -> dict[str, np.ndarray]:
    """Join a block's ratings to its slice of each table partitioned by ``partition_key``. Returns arrays by column."""

    def read_packets(kind: int, n_columns: int) -> np.ndarray:
        return np.hstack(
            [
                np.empty((n_columns, 0), np.int64),
                *deserialize_packets(block_packets, kind),
            ]
        )

    columns = dict(zip(column_names, read_packets(_RATINGS_KIND, len(column_names))))
    for kind, (join_keys, dtypes) in enumerate(specs):
        if join_keys[0] == partition_key:
            columns |= {
                name: np.zeros_like(columns["rating"])
                for name in dtypes
                if name not in columns
            }
            if len(columns["rating"]):
                table = read_packets(kind, len(join_keys) + len(dtypes))
                indices = find(
                    table[: len(join_keys)],
                    np.stack([columns[key] for key in join_keys]),
                )
                is_match = (indices < table.shape[1]) & (
                    columns[f"has_{partition_key}"] == 1
                )
                for name, values in zip(dtypes, table[len(join_keys) :]):
                    _reinterpret_bits(columns[name], dtypes[name])[
                        is_match
                    ] += _reinterpret_bits(values[indices[is_match]], dtypes[name])
    return columns


def _reinterpret_bits(bits: np.ndarray, dtype: str) -> np.ndarray:
    return bits.view(np.float64) if dtype == "double" else bits
