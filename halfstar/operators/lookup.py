"""Skew-aware left join of rating rows to a lookup table with unique keys. All joins on rating rows use it.

Lookup tables (the catalogue, per-user biases) grow with the data, and a single key, such as a shared guest account,
may hold a large fraction of all ratings. A table is therefore broadcast only if its measured in-memory size allows it.
Otherwise both sides are shuffled into partitions of bounded size, and each hot key is salted in proportion to its
share of the rows. A materialized table uses a shuffle hash join, so the rows are neither sorted nor spilled; a table
of unknown size uses a sort-merge join.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from halfstar.session import (
    broadcast_limit,
    create_local_dataframe,
    get_shuffle_partitions,
    estimate_size_in_bytes,
    coalesce_if_small,
)
from halfstar.sources.scratch import ScratchFolder, get_current_scope, materialize
from halfstar.sources.sizes import (
    estimate_decoded_bytes,
    estimate_parquet_decoded_bytes,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# A key is hot if it would fill HOT_FILL of an average shuffle partition. Each of its salt buckets targets PIECE_FILL.
HOT_FILL = 0.5
PIECE_FILL = 0.125

# A shuffle join uses more partitions than the session default if a task would exceed either of these limits.
ROWS_PER_TASK = 2_000_000
TABLE_BYTES_PER_TASK = 32 << 20

# Maximum size, in 64-bit words, of the Bloom filter that ``flag_possible_matches`` broadcasts, regardless of key count.
SIEVE_WORDS = 1 << 19

_PLAIN_TYPES = IntegralType | StringType | DateType


class HotKeys:
    """Detects skewed join keys from a single, lazily materialized sample.

    The sample only affects partitioning, never which rows match. Share one instance between lookups on the same
    source rows, so that they are scanned once for all keys and chained joins are not recomputed.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._scope = get_current_scope()
        self._pieces: dict[tuple[str, ...], dict[int, int]] = {}

    @cached_property
    def _key_types(self) -> dict[str, DataType]:
        exact_fields = (
            field
            for field in self.rows.schema
            if not isinstance(field.dataType, FractionalType)
        )
        return {field.name: field.dataType for field in exact_fields}

    @cached_property
    def _sample(self) -> DataFrame:
        """The sample, stored in this object's original scratch scope, as first use may be in a shorter-lived one."""
        sample_df = self.rows.select(*map(_quote_identifier, self._key_types)).sample(
            SAMPLE_FRACTION, seed=0
        )
        return coalesce_if_small(
            (self._scope or ScratchFolder(self.rows.sparkSession)).store(sample_df)
        )

    @cached_property
    def n_rows(self) -> int:
        """The row count estimated from the sample."""
        return round(self._sample.count() / SAMPLE_FRACTION)

    @property
    def n_tasks(self) -> int:
        """The number of shuffle partitions to use for the rows."""
        return max(
            get_shuffle_partitions(self.rows.sparkSession),
            math.ceil(self.n_rows / ROWS_PER_TASK),
        )

    def plain_columns(self, rows: DataFrame) -> list[str]:
        """Return the sampled integer, string and date columns still in ``rows``. These have no rounding error."""
        shared_fields = [
            field
            for field in rows.schema
            if self._key_types.get(field.name) == field.dataType
        ]
        return [
            field.name
            for field in shared_fields
            if isinstance(field.dataType, _PLAIN_TYPES)
        ]

    def key_hash(self, keys: Sequence[str]) -> Column:
        """Hash the join key consistently on both sides of a join. Key columns not in the sample are ignored."""
        key_types = self._key_types
        return xxhash64(
            lit(0),
            *[
                col(_quote_identifier(key)).try_cast(key_types[key])
                for key in keys
                if key in key_types
            ],
        )

    def pieces(self, keys: Sequence[str]) -> dict[int, int]:
        """Map each hot key's hash to its number of salt buckets. At most ``n_tasks / HOT_FILL`` keys can be hot."""
        sampled_keys = tuple(key for key in keys if key in self._key_types)
        if sampled_keys not in self._pieces:
            n_partitions = self.n_tasks
            counts_df = (
                self._sample.select(self.key_hash(sampled_keys).alias("key_hash"))
                .rollup("key_hash")
                .count()
            )
            top_counts = dict(
                counts_df.orderBy(desc("count"))
                .limit(int(n_partitions / HOT_FILL) + 1)
                .collect()
            )
            avg_rows = top_counts.pop(None, 0) / n_partitions
            hot_counts = {
                key_hash: n
                for key_hash, n in top_counts.items()
                if n >= max(MIN_SAMPLED_ROWS, HOT_FILL * avg_rows)
            }
            self._pieces[sampled_keys] = {
                key_hash: math.ceil(n / (PIECE_FILL * avg_rows))
                for key_hash, n in hot_counts.items()
            }
        return self._pieces[sampled_keys]


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize a probably small aggregate whose size estimate comes from its large input, to get its true size."""
    return (
        df
        if estimate_size_in_bytes(df) <= broadcast_limit(df.sparkSession)
        else materialize(df)
    )


def sized(df: DataFrame) -> DataFrame:
    """Add a hint to one side of an unskewed join: broadcast if its decoded size allows it, otherwise sort-merge."""
    threshold = broadcast_limit(df.sparkSession)
    return df.hint(
        "broadcast"
        if estimate_size_in_bytes(df) <= threshold
        and estimate_decoded_bytes(df) <= threshold
        else "merge"
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, which must have at most one row per key.

    Every input row appears exactly once. The added columns are null where the join key is null or unmatched.
    """
    keys, threshold = list(keys), broadcast_limit(rows.sparkSession)
    output_columns = rows.columns + [
        name for name in lookup_df.columns if name not in keys
    ]
    estimate_fits = estimate_size_in_bytes(lookup_df) <= threshold
    if estimate_fits and estimate_decoded_bytes(lookup_df) <= threshold:
        lookup_df = broadcast(lookup_df)
    else:
        hot_keys = hot_keys or HotKeys(rows)
        # Spark would add a second shuffle for join keys that it must first cast or normalise.
        left_types, right_types = (
            [field.dataType for field in df.select(keys).schema]
            for df in (rows, lookup_df)
        )
        keys_compatible = left_types == right_types and all(
            isinstance(dtype, _PLAIN_TYPES) for dtype in left_types
        )
        can_hash_join = (
            keys_compatible
            and not estimate_fits
            and not set(keys).isdisjoint(hot_keys.plain_columns(rows))
        )
        lookup_bytes = (
            estimate_parquet_decoded_bytes(lookup_df) if can_hash_join else None
        )
        if hot_keys.pieces(keys):
            rows, lookup_df = _salt_hot_keys(rows, lookup_df, keys, hot_keys)
            keys.append("_salt")
        if lookup_bytes is not None:
            n_tasks = max(
                hot_keys.n_tasks, math.ceil(lookup_bytes / TABLE_BYTES_PER_TASK)
            )
            rows, lookup_df = rows.repartition(n_tasks, *keys), lookup_df.repartition(
                n_tasks, *keys
            ).hint("shuffle_hash")
        elif keys_compatible and hot_keys.n_tasks > get_shuffle_partitions(
            rows.sparkSession
        ):
            rows = rows.repartition(hot_keys.n_tasks, *keys)
        if estimate_fits:
            # Without a hint, the planner would broadcast the table based on its on-disk size.
            lookup_df = lookup_df.hint("merge")
    return rows.join(lookup_df, keys, "left").selectExpr(
        *map(_quote_identifier, output_columns)
    )


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across ``_salt`` buckets, and replicate its lookup row for every bucket."""
    salt_counts_df = broadcast(
        create_local_dataframe(
            rows.sparkSession,
            hot_keys.pieces(keys).items(),
            "_hot_hash bigint, _pieces bigint",
        )
    )
    n_salts = coalesce("_pieces", lit(1))

    def join_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(
            salt_counts_df, hot_keys.key_hash(keys) == col("_hot_hash"), "left"
        ).drop("_hot_hash")

    hash_columns = hot_keys.plain_columns(rows)
    if not hot_keys.pieces(hash_columns):
        salted_df = join_salt_counts(rows).withColumn(
            "_salt", pmod(hot_keys.key_hash(hash_columns), n_salts)
        )
    else:
        # Duplicate rows can only be distinguished by position. Sort hot rows by a hash of their values first, so a
        # retried task assigns the same salts. Integer columns come first because they have no rounding error.
        integer_columns = [
            _quote_identifier(field.name)
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        ]
        order_by = [
            when(n_salts > 1, xxhash64(lit(0), *names))
            for names in (integer_columns, map(_quote_identifier, rows.columns))
        ]
        salt = pmod(xxhash64(monotonically_increasing_id()), n_salts)
        salted_df = (
            join_salt_counts(rows)
            .sortWithinPartitions(*order_by)
            .withColumn("_salt", salt)
        )
    replicated_df = join_salt_counts(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.drop("_pieces"), replicated_df.drop("_pieces")


def _quote_identifier(name: str) -> str:
    return f"`{name}`"


def flag_matches(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a non-null flag for whether each row's key is in ``lookup_df``, which must have at most one row per key."""
    joined_df = lookup(
        rows, lookup_df.select(*keys, lit(True).alias(flag_column)), keys, hot_keys
    )
    return joined_df.withColumn(flag_column, isnotnull(flag_column))


def semi_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a skew-aware semi join of ``rows`` against ``lookup_df``, which must have at most one row per key."""
    return (
        flag_matches(rows, lookup_df, keys, "_matched", hot_keys)
        .where("_matched")
        .drop("_matched")
    )


def flag_possible_matches(
    rows: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a non-null flag for whether each row's key may be in ``lookup_df``, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, and more keys only raise
    the normally low false positive rate.
    """
    key_hash = xxhash64(col(key).try_cast(rows.select(key).schema[0].dataType))
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_df = lookup_df.groupBy(word_index.alias("_sieve_word")).agg(
        bit_or(mask).alias("_sieve_bits")
    )
    may_match = zeroifnull(bloom_df["_sieve_bits"]).bitwiseAND(mask) != 0
    return rows.join(
        broadcast(bloom_df), word_index == bloom_df["_sieve_word"], "left"
    ).select(rows["*"], may_match.alias(flag_column))


def split_by_possible_match(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches in ``lookup_df`` and definite non-matches. Only the former need an exact join."""
    flag_column = "_" * max(map(len, rows.columns)) + "possible"
    flagged_df = flag_possible_matches(rows, lookup_df, key, flag_column)
    return flagged_df.where(col(flag_column)).drop(flag_column), flagged_df.where(
        ~col(flag_column)
    ).drop(flag_column)
