"""Helpers for batching documents into Spark tasks and handling null ids, duplicate ids and malformed text.

Per-document operators return one output row per input row, regardless of ``doc_id``. Cross-document operators need a
unique id for each document, so they work on a ``Corpus``. Both read only the columns they reference explicitly, so
extra input columns cannot cause name collisions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import slice_by_size, find_run_bounds
from halfstar.session import coalesce_if_small
from halfstar.sources.scratch import materialize
from halfstar.sources.shipping import ship_library

Columns = Sequence[np.ndarray | pa.Array | list]
Held = TypeVar("Held")

# Maximum bytes of text per batch. A larger document gets a batch of its own.
BATCH_BYTES = 4 << 20

# Per-document overhead used when sizing groups, so that groups of empty texts are also bounded.
DOCUMENT_BYTES = 64

# Worker-local cache, keyed by Spark stage id.
_stage_cache: dict[int, dict] = {}


def text_column() -> Column:
    """Return the ``text`` column with malformed UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def quoted_col(name: str) -> Column:
    """Return a column reference, quoting the name so that it may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    return (
        unique_column_name(df, f"_{name}")
        if name in map(str.lower, df.columns)
        else name
    )


def digest_columns(*columns: Column | str) -> Column:
    """Hash string columns into a SHA-256 key for joining results back to texts. Nulls are treated as empty."""
    hashes = [sha2(coalesce(column, lit("")), 256) for column in columns]
    return unhex(hashes[0] if len(hashes) == 1 else sha2(concat(*hashes), 256)).alias(
        "digest"
    )


class PassthroughColumns:
    """Columns passed through an operator under temporary ``aliases``. Output columns replace those of the same name."""

    def __init__(self, names: Sequence[str], output_names: Sequence[str]):
        names = [name for name in names if name.lower() not in output_names]
        self.aliases = [f"kept_{index}" for index in range(len(names))]
        self.hidden = [
            quoted_col(name).alias(alias) for name, alias in zip(names, self.aliases)
        ]
        self.restored = [
            col(alias).alias(name) for name, alias in zip(names, self.aliases)
        ]


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of ``doc_id`` and ``text`` with unique ids, along with its size statistics."""

    rows: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Drop rows with a null id and deduplicate by id, keeping the lexicographically greatest text."""
        df = docs.select(col("doc_id").cast("long"), text_column()).where(
            col("doc_id").isNotNull()
        )
        stats_df = df.groupBy("doc_id").agg(
            count("*").alias("copies"), F.max(octet_length("text")).alias("size")
        )
        n_documents, n_bytes, max_copies = stats_df.agg(
            count("*"), F.sum("size"), F.max("copies")
        ).first()
        if n_documents and max_copies > 1:
            df = materialize(df.groupBy("doc_id").agg(F.max("text").alias("text")))
        return cls(df, n_documents, n_bytes or 0)

    def n_groups(self, group_bytes: int) -> int:
        """Return the number of groups needed for each to hold roughly ``group_bytes`` bytes."""
        return max(
            1,
            math.ceil((self.n_bytes + DOCUMENT_BYTES * self.n_documents) / group_bytes),
        )


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of keys and counts, and coalesce it if it turns out to be small."""
    return coalesce_if_small(materialize(df))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passing it batches with a bounded amount of string and binary data."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _evict_other_stages()
        for columns in func(split_batches(batches, batch_bytes)):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_each_batch(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch independently. This is the stateless variant of ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
):
    """Apply ``func`` to each group as a single batch. The caller must choose keys that bound the group size."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def process_group(group):
        _evict_other_stages()
        batch = pa.record_batch(
            [column.combine_chunks() for column in group.columns],
            names=group.column_names,
        )
        result = pa.Table.from_batches([_to_record_batch(func(batch), arrow_schema)])
        _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    keep: Sequence[str],
    extra_cols: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """For each row, return the ``keep`` columns followed by those ``func`` derives from ``text`` and ``extra_cols``.

    A derived column replaces a ``keep`` column of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    n_inputs = 1 + len(extra_cols)
    keep_cols = [name for name in keep if name.lower() not in derived_schema.names]
    input_df = docs.select(
        text_column(),
        *[
            quoted_col(name).alias(f"_{index}")
            for index, name in enumerate([*extra_cols, *keep_cols])
        ],
    )
    output_schema = StructType(
        [docs.schema[name] for name in keep_cols] + derived_schema.fields
    )

    def annotate_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[n_inputs:], *func(*batch.columns[:n_inputs])

    return map_each_batch(input_df, annotate_batch, output_schema, batch_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of string and binary data. An oversized row gets its own slice."""
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(row_sizes, max_bytes)
        )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by an integer key column. Each group is streamed as batches, so it can be any size."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from (
                (keys[start], batch[start:end])
                for start, end in pairwise(find_run_bounds(keys))
            )

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def cache_for_stage(factory: Callable[..., Held], *args: Hashable) -> Held:
    """Return ``factory(*args)``, cached on the worker until it runs another stage. Nothing is cached on the driver."""
    task_context = TaskContext.get()
    cache = _stage_cache.setdefault(task_context.stageId(), {}) if task_context else {}
    if (factory, args) not in cache:
        cache[factory, args] = factory(*args)
    return cache[factory, args]


def _evict_other_stages() -> None:
    for stage_id in _stage_cache.keys() - {TaskContext.get().stageId()}:
        del _stage_cache[stage_id]
        _release_memory()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare_schemas(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    ship_library(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _release_memory() -> None:
    """Return freed memory to the OS, since workers are reused across tasks. The system pool covers NumPy's memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
