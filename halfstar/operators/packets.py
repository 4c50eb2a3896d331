"""Shuffle numeric data as *packets*: compressed columnar batches of the rows that one task sends to one block.

Shuffling a narrow numeric row costs several times its payload, and block-wise processing does not need individual
rows. A packet holds a matrix with one row per data column; doubles mixed with integers are bit-cast to int64.
"""

import math
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from halfstar.sources.shipping import ship_library

# Target range for the average number of rows per block.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1 << 16, 1 << 20

# An id is a hot key if its rows would fill more than this fraction of an average block.
BUSY_FILL = 0.25

# Number of values that a task buffers before serializing them into packets.
PACK_BATCH_SIZE = 1 << 22

PACKET_SCHEMA = "block long, kind long, source long, data binary"

# (destination block, kind, source, matrix)
Packet = tuple[int, int, int, np.ndarray]

# Height, width, an integer flag, and the base-2 exponent of fixed-point doubles (otherwise _NO_UNIT).
_HEADER = struct.Struct("<II?h")
_NO_UNIT = -(1 << 15)


def block_count(spark: SparkSession, n_rows: int, n_parts: int = 1) -> int:
    """Return a block count that bounds block size, and uses all cores if each block is still worth a task.

    A block that is processed one part at a time may be ``n_parts`` times as large.
    """
    parallelism = min(
        2 * spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_BLOCK_ROWS)
    )
    return max(math.ceil(n_rows / (n_parts * MAX_BLOCK_ROWS)), parallelism, 1)


def group_by_block(packets: DataFrame, n_blocks: int) -> GroupedData:
    # Re-alias the columns to disambiguate multiple uses of the same DataFrame in a plan.
    return (
        packets.toDF(*packets.columns).repartition(n_blocks, "block").groupBy("block")
    )


def deal(
    df: DataFrame,
    key: str,
    n_blocks: int,
    kind: int,
    spread: Iterable[int] = (),
    copied: Iterable[int] = (),
    n_parts: int = 1,
) -> DataFrame:
    """Hash-partition rows of non-null longs and doubles into blocks by ``key``, and return them as packets.

    Rows with a key in ``spread`` are salted across all blocks instead, and those in ``copied`` are replicated to every
    block. Non-replicated rows are subpartitioned into ``n_parts`` by a hash of their first column; the part index
    becomes the packet's source.
    """
    ship_library(df.sparkSession.sparkContext)
    key_index, spread, copied = (
        df.columns.index(key),
        np.fromiter(spread, np.int64),
        np.fromiter(copied, np.int64),
    )

    def build_packets(chunks: list[np.ndarray]) -> list[pa.RecordBatch]:
        rows = np.hstack(chunks)
        is_replicated = np.isin(rows[key_index], copied)
        rows, replicated_rows = rows[:, ~is_replicated], rows[:, is_replicated]
        salted_keys = np.bitwise_xor.reduce(rows) + TaskContext.get().partitionId()
        block_ids = hash_to_block(
            np.where(np.isin(rows[key_index], spread), salted_keys, rows[key_index]),
            n_blocks,
        )
        routed_packets = route_to_blocks(
            rows, block_ids * n_parts + hash_to_block(rows[0], n_parts), kind
        )
        part_packets = [
            (flat_id // n_parts, kind, flat_id % n_parts, matrix)
            for flat_id, *_, matrix in routed_packets
        ]
        replicated_packets = [
            (block, kind, 0, replicated_rows)
            for block in range(n_blocks)
            if replicated_rows.size
        ]
        return serialize_packets([*part_packets, *replicated_packets]).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_buffered = [], 0
        for batch in batches:
            chunks.append(
                np.stack([column.to_numpy().view(np.int64) for column in batch.columns])
            )
            n_buffered += chunks[-1].size
            if n_buffered >= PACK_BATCH_SIZE:
                yield from build_packets(chunks)
                chunks, n_buffered = [], 0
        if n_buffered:
            yield from build_packets(chunks)

    return df.mapInArrow(pack_partition, PACKET_SCHEMA)


def hash_to_block(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    hashes = ids.astype(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> 31)) * np.uint64(multiplier)
    return (hashes >> 32).astype(np.int64) % n_blocks


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key in ascending key order, and the inverse indices, like ``np.unique``."""
    order = np.lexsort(keys[::-1])
    is_first = np.r_[True, np.any([np.diff(key[order]) != 0 for key in keys], axis=0)]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def find(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``keys``. Missing keys get an out-of-bounds index."""
    first_indices, inverse = distinct(*np.hstack([keys, query_keys]))
    return first_indices[inverse[keys.shape[1] :]]


def runs(block_ids: np.ndarray) -> np.ndarray:
    """Return the distinct values of the sorted ``block_ids``, and the start offset of each run."""
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    return np.stack([block_ids[starts], starts])


def cut(
    matrix: np.ndarray, block_runs: np.ndarray, kind: int, source: int
) -> Iterator[Packet]:
    """Split ``matrix`` into one packet per run in ``block_runs``, as returned by ``runs``."""
    return (
        (block, kind, source, chunk)
        for block, chunk in zip(
            block_runs[0], np.split(matrix, block_runs[1, 1:], axis=1)
        )
    )


def route_to_blocks(
    rows: np.ndarray, block_ids: np.ndarray, kind: int
) -> Iterator[Packet]:
    """Group rows into one packet per destination block, sorted by the first column so that it compresses well."""
    order = np.lexsort((rows[0], block_ids))
    return cut(rows[:, order], runs(block_ids[order]), kind, 0)


def serialize_packets(packets: Iterable[Packet]) -> pa.Table:
    metadata_rows, payloads = [], []
    for *metadata, matrix in packets:
        metadata_rows.append(metadata)
        payloads.append(_compress_matrix(matrix))
    columns = [
        *np.array(metadata_rows, np.int64).reshape(-1, 3).T,
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["block", "kind", "source", "data"])


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress losslessly with a byte shuffle and zstd. The first row of an integer matrix is delta-encoded."""
    is_integer = matrix.dtype == np.int64
    exponent = _NO_UNIT
    if is_integer:
        matrix = np.vstack([np.diff(matrix[0], prepend=0), matrix[1:]])
    elif fixed_point := _to_fixed_point(matrix):
        matrix, exponent = fixed_point
    byte_planes = (
        matrix.flatten().view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    )
    return _HEADER.pack(*matrix.shape, is_integer, exponent) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def _to_fixed_point(values: np.ndarray) -> tuple[np.ndarray, int] | None:
    """Encode rounded doubles as integers with a shared base-2 exponent and the sign in the lowest bit.

    Return ``None`` if the values are all zero or cannot be encoded exactly.
    """
    max_abs = np.abs(values).max(initial=0)
    if not 0 < max_abs < np.inf:
        return None
    exponent = math.frexp(max_abs)[1] - 52
    mantissas = np.ldexp(np.abs(values), -exponent).astype(np.int64)
    if not np.array_equal(np.ldexp(mantissas, exponent), np.abs(values)):
        return None
    used_bits = int(np.bitwise_or.reduce(mantissas, axis=None))
    trailing_zeros = (used_bits & -used_bits).bit_length() - 1
    return (
        mantissas >> trailing_zeros << 1 | np.signbit(values),
        exponent + trailing_zeros,
    )


def deserialize_packets(
    packets: pa.Table, kind: int | None = None
) -> Iterator[np.ndarray]:
    """Yield each packet's decoded matrix in source order, optionally filtered by ``kind``."""
    order = np.argsort(packets["source"].to_numpy())
    for index in (
        order if kind is None else order[packets["kind"].to_numpy()[order] == kind]
    ):
        payload = packets["data"][index].as_buffer()
        height, width, is_integer, exponent = _HEADER.unpack_from(payload)
        byte_planes = np.frombuffer(
            pa.decompress(payload[_HEADER.size :], 8 * height * width, "zstd"), np.uint8
        )
        matrix = (
            byte_planes.reshape(height, 8, width)
            .transpose(0, 2, 1)
            .flatten()
            .view(np.int64)
            .reshape(height, width)
        )
        if is_integer:
            matrix[0] = np.cumsum(matrix[0])
        elif exponent != _NO_UNIT:
            matrix = np.ldexp(matrix >> 1, exponent) * (1 - 2 * (matrix & 1))
        yield matrix if is_integer else matrix.view(np.float64)
