"""Build suffix and LCP arrays by external-memory induced sorting, based on Bingmann, Fischer and Osipov (2013).

A run of equal symbols is *L-type* (falling) if the next symbol is smaller, and *S-type* (rising) otherwise. An S-type
run after an L-type run starts at a leftmost S-type, or *LMS*, position (the ``valley`` column). The separator that ends
a text is also an LMS position. An *LMS substring* (piece) spans from one LMS position to the next.

1. LMS substrings are named by rank, and the suffixes of the reduced string are sorted recursively. This orders the LMS
   suffixes, whose longest common prefix (LCP) lengths are derived from those in the reduced string.
2. The LMS suffixes seed a priority queue. Each popped suffix pushes the suffixes of the preceding L-type run, which are
   therefore also popped in order. A second, descending pass induces the S-type runs from the L-type runs.

No random access to the text is needed. Each suffix's tuple carries the preceding runs of its LMS substring and the
minimum LCPs on both sides of its parent (the suffix that induced it), from which its own LCP is computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    sizes_to_bounds,
    from_binary,
    owners,
    concat_ranges,
    to_binary,
)
from halfstar.llm.spill import PageStore, PriorityQueue, stable_argsort

SEPARATOR = 0

# A run's symbol, S-type flag and length are packed into one integer that sorts like the suffixes starting with the run.
LENGTH_BITS = 20
MAX_TEXT_LENGTH = (1 << LENGTH_BITS) - 1
_RISING_FLAG = 1 << LENGTH_BITS

# Big-endian, so comparing LMS substrings bytewise is equivalent to comparing their runs.
_RUN_TYPE = np.dtype(">i8")

_UNBOUNDED = np.int32(1 << 30)
_ASCENDING, _DESCENDING = 1, -1


def sort_suffixes(
    chunks: Iterable[np.ndarray], store: PageStore
) -> Iterator[pa.RecordBatch]:
    """Return all suffixes in descending order, as batches of ``position`` and ``common`` (LCP with the previous one).

    Each chunk holds whole texts of at most ``MAX_TEXT_LENGTH`` positive integers, each followed by ``SEPARATOR``.
    Separators never match and sort by position. The chunks are consumed eagerly. Memory use is bounded by the store's
    budget plus a few blocks or one chunk.
    """
    ascending_blocks = _induce(
        _sort_lms_suffixes(PieceTable(chunks, store), store), _ASCENDING, store
    )
    descending_blocks = _induce(
        _reverse_suffix_order(
            (block.falling_suffixes() for block in ascending_blocks), store
        ),
        _DESCENDING,
        store,
    )
    return (
        pa.record_batch({"position": block.suffixes.positions, "common": block.common})
        for block in descending_blocks
    )


def _sort_lms_suffixes(table: PieceTable, store: PageStore) -> Iterator[pa.RecordBatch]:
    """Yield the LMS suffixes in ascending order, as batches of ``run``, ``position``, ``common``, ``runs_before``."""
    if not table.size:
        return
    if table.all_whole_texts:
        row_ranges = (np.arange(start, end) for start, end in table.chunk_rows)
        sorted_blocks = (
            pa.record_batch({"position": rows, "common": np.zeros(len(rows), np.int32)})
            for rows in row_ranges
        )
    else:
        sorted_blocks = _reverse_suffix_order(
            sort_suffixes(table.names(), store), store
        )

    def iter_row_requests() -> Iterator[np.ndarray]:
        """Yield the row indices of each LMS suffix and of the first substrings where it and the previous one differ."""
        previous_row = 0
        for block in sorted_blocks:
            lms_rows = block["position"].to_numpy()
            mismatch_offsets = block["common"].to_numpy() + 1
            yield np.concatenate(
                [
                    lms_rows,
                    lms_rows + mismatch_offsets,
                    np.append(previous_row, lms_rows[:-1]) + mismatch_offsets,
                ]
            )
            previous_row = lms_rows[-1]

    for batch in table.gather(iter_row_requests()):
        substrings, mismatches, previous_mismatches = (
            batch.slice(part * len(batch) // 3, len(batch) // 3) for part in range(3)
        )
        runs, bounds = from_binary(substrings["runs"], _RUN_TYPE)
        lcp = (
            mismatches["start"].to_numpy()
            - substrings["valley"].to_numpy()
            + _common_prefix_lengths(mismatches["runs"], previous_mismatches["runs"])
        )
        runs_before = to_binary(
            np.delete(runs, bounds[1:] - 1), bounds - np.arange(len(bounds))
        )
        yield _build_seed_batch(
            runs[bounds[1:] - 1].astype(np.int64),
            substrings["valley"],
            lcp.astype(np.int32),
            runs_before,
        )


class PieceTable:
    """A paged table of LMS substrings.

    Row ``i`` is the substring ending at the ``i``-th LMS position: its ``start``, end (``valley``) and ``runs``.
    """

    def __init__(self, chunks: Iterable[np.ndarray], store: PageStore):
        self.store = store
        self.size = 0
        self.all_whole_texts = True
        self.chunk_rows: list[tuple[int, int]] = []
        self._pages = []
        self._codes = []
        self._unnamed = PriorityQueue(store)
        n_symbols = n_codes = 0
        for symbols in _coalesce_chunks(chunks, store.block_records):
            substrings = _pieces(symbols, n_symbols)
            encoded = substrings["runs"].dictionary_encode()
            codes = n_codes + np.arange(len(encoded.dictionary))
            self._unnamed.push(
                pa.record_batch({"runs": encoded.dictionary, "code": codes})
            )
            self.chunk_rows.append((self.size, self.size + len(substrings)))
            self.all_whole_texts &= len(substrings) == np.count_nonzero(
                symbols == SEPARATOR
            )
            n_symbols = n_symbols + len(symbols)
            n_codes = n_codes + len(codes)
            self.size = self.size + len(substrings)
            self._pages.append(store.put(substrings))
            self._codes.append(
                (store.put(pa.record_batch({"code": encoded.indices})), n_codes)
            )
        self._pages.append(store.put(_pieces(np.array([SEPARATOR]), n_symbols)))

    def names(self) -> Iterator[np.ndarray]:
        """Yield the reduced string: the rank of the substring starting at each LMS position, preserving separators."""
        rank_queue = PriorityQueue(self.store)
        last_substring = pa.array([b""])
        last_rank = SEPARATOR
        for block in self._unnamed.drain():
            substrings = block["runs"]
            increments = np.diff(
                pa.concat_arrays([last_substring, substrings])
                .dictionary_encode()
                .indices.to_numpy()
            )
            ranks, (runs, bounds) = last_rank + np.cumsum(increments), from_binary(
                substrings, _RUN_TYPE
            )
            rank_queue.push(
                pa.record_batch(
                    {
                        "code": block["code"],
                        "name": ranks * (runs[bounds[:-1]] != SEPARATOR),
                    }
                )
            )
            last_substring = substrings[-1:]
            last_rank = ranks[-1]
        for page, end in self._codes:
            ranks = pa.concat_batches(list(rank_queue.drain(below=end)))["name"]
            yield np.roll(ranks.take(self.store.take(page)["code"]).to_numpy(), -1)

    def gather(self, requests: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield the rows for each index array by sorting the requests, scanning the table and restoring the order."""
        request_queue = PriorityQueue(self.store)
        result_queue = PriorityQueue(self.store)
        ends = [0]
        page_start = 0
        for rows in requests:
            request_queue.push(
                pa.record_batch(
                    {"row": rows, "serial": ends[-1] + np.arange(len(rows))}
                )
            )
            ends.append(ends[-1] + len(rows))
        for substrings in map(self.store.take, self._pages):
            for block in request_queue.drain(below=page_start + len(substrings)):
                result_queue.push(
                    substrings.take(block["row"].to_numpy() - page_start).add_column(
                        0, "serial", block["serial"]
                    )
                )
            page_start += len(substrings)
        for end in ends[1:]:
            yield pa.concat_batches(list(result_queue.drain(below=end)))


class Suffixes(NamedTuple):
    """A columnar batch of suffixes. Each queue key is the suffix's first run multiplied by the pass direction.

    The runs preceding suffix ``i`` are the slice ``firsts[i]:ends[i]`` of its block's run array.
    """

    keys: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray

    @classmethod
    def joined(cls, parts: list[Suffixes]) -> Suffixes:
        return cls(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]

    def take(self, indices: np.ndarray) -> Suffixes:
        return Suffixes(*(column.take(indices) for column in self))


class Block:
    """A batch of tuples popped from the queue, merged with all suffixes they induce with keys below the last key."""

    def __init__(self, tuples: pa.RecordBatch, direction: int):
        self.tuples, self.direction = tuples, direction
        self.runs, bounds = from_binary(tuples["runs_before"], _RUN_TYPE)
        keys = tuples["key"].to_numpy()
        n_popped = len(tuples)
        frontier = Suffixes(
            keys,
            tuples["position"].to_numpy(),
            bounds[:-1],
            bounds[1:].copy(),
            np.arange(n_popped),
        )
        in_block, deferred = [], []
        while len(frontier.keys):
            induced = self._predecessors(
                frontier, sum(len(part.keys) for part in in_block)
            )
            in_block.append(frontier)
            deferred.append(induced.take(np.flatnonzero(induced.keys >= keys[-1])))
            frontier = induced.take(np.flatnonzero(induced.keys < keys[-1]))
        self.depth = len(in_block) - 1
        self.suffixes = Suffixes.joined(in_block)
        deferred = Suffixes.joined(deferred)

        # Break ties between equal keys by parent rank. Each iteration resolves one more level of induction.
        self.order, ranks = np.arange(len(self.suffixes.keys)), np.arange(
            len(self.suffixes.keys)
        )
        for _ in range(self.depth):
            insertion_order = np.append(
                np.arange(n_popped),
                n_popped + stable_argsort(ranks[self.suffixes.parents[n_popped:]]),
            )
            self.order = insertion_order[
                stable_argsort(self.suffixes.keys[insertion_order])
            ]
            ranks[self.order] = np.arange(len(ranks))
        if self.depth:
            self.suffixes = self.suffixes._replace(
                parents=ranks[self.suffixes.parents]
            ).take(self.order)
            deferred = deferred._replace(parents=ranks[deferred.parents])
            deferred = deferred.take(stable_argsort(deferred.parents))
        self.beyond = deferred.take(stable_argsort(deferred.keys))
        self.common = np.empty(0, np.int32)

    def measure(
        self, previous_tuple: pa.RecordBatch, block_min_lcps: list[int]
    ) -> pa.RecordBatch:
        """Compute the LCP array ``common``, given the last tuple before this block, and return the tuples to push.

        For adjacent suffixes with the same first run, the LCP is the run length plus the minimum LCP between their
        parents. If the parents were popped in different blocks, that minimum covers the range after the first parent,
        the range before the second, and all blocks in between.
        """
        block_id = len(block_min_lcps)
        induced_indices = np.flatnonzero(self.order >= len(self.tuples))

        def get_column_with_previous(name: str, default: int) -> np.ndarray:
            values = np.append(
                self.tuples[name].to_numpy(),
                np.full(len(induced_indices), default, np.int32),
            )
            return np.append(
                previous_tuple[name].to_numpy(),
                values[self.order] if self.depth else values,
            )

        lcp_before = get_column_with_previous("before", _UNBOUNDED)[1:]
        lcp_after = get_column_with_previous("after", 0)
        parent_blocks = get_column_with_previous("block", block_id)
        runs = np.abs(np.append(previous_tuple["key"].to_numpy(), self.suffixes.keys))
        run_lcp = _common_run_lengths(runs[:-1], runs[1:])
        upper_bound = (runs[:-1] == runs[1:]) * _UNBOUNDED
        cross_block_pairs = np.flatnonzero(
            (parent_blocks[:-1] != parent_blocks[1:]) & (upper_bound > 0)
        )
        lcp_between = RangeMinimumTable(np.array(block_min_lcps, np.int32))(
            parent_blocks[cross_block_pairs] + 1, parent_blocks[cross_block_pairs + 1]
        )
        upper_bound[cross_block_pairs] = np.minimum(
            lcp_after[cross_block_pairs], lcp_between
        )
        for _ in range(self.depth + 1):
            self.common = run_lcp + np.minimum(lcp_before, upper_bound)
            range_min = RangeMinimumTable(self.common)
            lcp_before[induced_indices] = _min_lcp_since_sibling(
                self.suffixes.keys[induced_indices],
                self.suffixes.parents[induced_indices],
                range_min,
            )

        keys, positions, starts, ends, parents = self.beyond
        lcp_to_block_end = np.append(
            np.minimum.accumulate(self.common[::-1])[::-1], _UNBOUNDED
        )[parents + 1]
        lcp_before = _min_lcp_since_sibling(keys, parents, range_min)
        return _build_tuple_batch(
            keys,
            positions,
            lcp_before,
            lcp_to_block_end,
            block_id,
            self._slices(starts, ends),
        )

    def falling_suffixes(self) -> pa.RecordBatch:
        """Return the seeds for the descending pass. S-type LMS suffixes are dropped, as they will be induced again."""
        seed_indices = np.flatnonzero(self.suffixes.keys & _RISING_FLAG == 0)
        keys, positions, starts, ends, _ = self.suffixes.take(seed_indices)
        return _build_seed_batch(
            keys, positions, self.common[seed_indices], self._slices(starts, ends)
        )

    def _predecessors(self, suffixes: Suffixes, parent_offset: int) -> Suffixes:
        """Induce the suffixes of each preceding run handled by this pass. The longest inherits the earlier runs."""
        parents = np.flatnonzero(suffixes.ends > suffixes.firsts)
        runs = self.runs[suffixes.ends[parents] - 1].astype(np.int64)
        inducible = np.flatnonzero(
            (runs * self.direction > suffixes.keys[parents]) & (runs != SEPARATOR)
        )
        parents = parents[inducible]
        runs = runs[inducible]
        lengths = _decode_run_lengths(runs)
        run_indices = owners(sizes_to_bounds(lengths))
        offsets = concat_ranges(0, lengths)
        keys = runs[run_indices] * self.direction - offsets
        parents = parents[run_indices]
        positions = suffixes.positions[parents] - lengths[run_indices] + offsets
        starts = suffixes.firsts[parents]
        ends = np.where(offsets, starts, suffixes.ends[parents] - 1)
        suffixes.ends[parents] = starts
        return Suffixes(keys, positions, starts, ends, parents + parent_offset)

    def _slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return to_binary(
            self.runs[concat_ranges(starts, ends - starts)],
            sizes_to_bounds(ends - starts),
        )


class RangeMinimumTable:
    """A sparse table for range minimum queries. Row ``k`` holds the minimum of each window of ``2**k`` values."""

    def __init__(self, values: np.ndarray):
        self.table = np.empty(
            (len(values).bit_length() or 1, len(values) + 1), values.dtype
        )
        self.table[0] = np.append(values, _UNBOUNDED)
        for level in range(1, len(self.table)):
            half_width = 1 << level - 1
            previous_row = self.table[level - 1]
            np.minimum(
                previous_row[:-half_width],
                previous_row[half_width:],
                out=self.table[level, :-half_width],
            )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        levels = np.maximum(np.frexp(ends - starts)[1] - 1, 0).astype(np.int64)
        row_offsets = levels * self.table.shape[1]
        flat_table = self.table.ravel()
        minima = np.minimum(
            flat_table.take(row_offsets + starts),
            flat_table.take(row_offsets + ends - (1 << levels)),
        )
        return np.where(ends > starts, minima, _UNBOUNDED)


def _induce(
    seeds: Iterable[pa.RecordBatch], direction: int, store: PageStore
) -> Iterator[Block]:
    """Yield the seeds merged with all suffixes they induce. The seeds must already be sorted in the pass direction."""
    queue, block_min_lcps = PriorityQueue(store), []
    for seed in seeds:
        runs = seed["run"].to_numpy()
        lcp_before = np.maximum(
            seed["common"].to_numpy() - _decode_run_lengths(runs), 0
        )
        queue.push(
            _build_tuple_batch(
                runs * direction,
                seed["position"],
                lcp_before,
                lcp_before,
                -1,
                seed["runs_before"],
            )
        )

    previous_tuple = _build_tuple_batch(
        np.array([SEPARATOR]),
        np.array([0]),
        np.zeros(1, np.int32),
        np.zeros(1, np.int32),
        -1,
        [b""],
    )
    for tuples in queue.drain():
        # Long runs induce many suffixes at once, so process them in smaller blocks.
        runs, bounds = from_binary(tuples["runs_before"], _RUN_TYPE)
        block_size = max(
            1,
            np.searchsorted(
                sizes_to_bounds(_decode_run_lengths(runs))[bounds[1:]],
                8 * store.block_records,
            ),
        )
        queue.put_back(tuples[block_size:])
        block = Block(tuples[:block_size], direction)
        queue.push(block.measure(previous_tuple, block_min_lcps))
        block_min_lcps.append(block.common.min())
        previous_tuple = tuples.take([block_size - 1])
        yield block


def _build_seed_batch(
    runs: np.ndarray, positions: np.ndarray, lcp: np.ndarray, runs_before: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"run": runs, "position": positions, "common": lcp, "runs_before": runs_before}
    )


def _build_tuple_batch(
    keys, positions, lcp_before, lcp_after, block_id: int, runs_before
) -> pa.RecordBatch:
    """Build a batch of queue tuples whose parents were popped in block ``block_id``.

    ``lcp_before`` is the minimum LCP from the parent of the previous tuple with the same key (or the start of the
    block) to this tuple's parent. ``lcp_after`` is the minimum LCP from there to the end of the block.
    """
    columns = [
        keys,
        positions,
        lcp_before,
        lcp_after,
        np.full(len(keys), block_id, np.int32),
        runs_before,
    ]
    return pa.record_batch(
        columns, names=["key", "position", "before", "after", "block", "runs_before"]
    )


def _min_lcp_since_sibling(
    keys: np.ndarray, parents: np.ndarray, range_min: RangeMinimumTable
) -> np.ndarray:
    starts = np.zeros(len(keys), np.int64)
    starts[1:] = (parents[:-1] + 1) * (keys[1:] == keys[:-1])
    return range_min(starts, parents + 1)


def _reverse_suffix_order(
    blocks: Iterable[pa.RecordBatch], store: PageStore
) -> Iterator[pa.RecordBatch]:
    """Reverse sorted suffixes, shifting ``common`` so that it still holds the LCP with the previous suffix."""
    pages = [store.put(block) for block in blocks if len(block)]
    boundary_lcp = np.int32(0)
    for block in map(store.take, reversed(pages)):
        lcp = np.append(boundary_lcp, block["common"].to_numpy()[::-1])
        yield block.drop_columns("common").take(
            np.arange(len(block))[::-1]
        ).append_column("common", lcp[:-1])
        boundary_lcp = lcp[-1]


def _pieces(symbols: np.ndarray, offset: int) -> pa.RecordBatch:
    symbols = np.append(SEPARATOR, symbols).astype(np.int64)
    starts = np.flatnonzero((symbols == SEPARATOR) | (symbols != np.roll(symbols, 1)))
    symbols, lengths = symbols[starts], np.diff(starts, append=len(symbols))
    is_s_type = symbols < np.append(symbols[1:], SEPARATOR)
    runs = (
        symbols << LENGTH_BITS + 1
        | np.where(is_s_type, 2 * _RISING_FLAG - 1 - lengths, lengths)
    ) * (symbols != SEPARATOR)
    lms_indices = np.flatnonzero(
        (symbols == SEPARATOR) | is_s_type & (symbols < np.roll(symbols, 1))
    )
    sizes = np.diff(lms_indices) + 1
    lms_positions = starts[lms_indices] + (offset - 1)
    encoded_runs = to_binary(
        runs[concat_ranges(lms_indices[:-1], sizes)].astype(_RUN_TYPE),
        sizes_to_bounds(sizes),
    )
    return pa.record_batch(
        {"start": lms_positions[:-1], "valley": lms_positions[1:], "runs": encoded_runs}
    )


def _common_prefix_lengths(
    substrings: pa.Array, other_substrings: pa.Array
) -> np.ndarray:
    """Return the LCP, in symbols, of each pair of LMS substrings. Distinct ones always differ before either ends."""
    (runs, bounds), (other_runs, other_bounds) = from_binary(
        substrings, _RUN_TYPE
    ), from_binary(other_substrings, _RUN_TYPE)
    lcp = np.zeros(len(substrings), np.int64)
    active_pairs = np.arange(len(substrings))
    offset = 0
    while len(active_pairs):
        left = runs[bounds[active_pairs] + offset]
        right = other_runs[other_bounds[active_pairs] + offset]
        lcp[active_pairs] += _common_run_lengths(left, right)
        active_pairs = active_pairs[(left == right) & (left != SEPARATOR)]
        offset = offset + 1
    return lcp


def _decode_run_lengths(runs: np.ndarray) -> np.ndarray:
    low_bits = runs.astype(np.int32) & 2 * _RISING_FLAG - 1
    return np.minimum(low_bits, 2 * _RISING_FLAG - 1 - low_bits)


def _common_run_lengths(runs: np.ndarray, other_runs: np.ndarray) -> np.ndarray:
    return np.minimum(_decode_run_lengths(runs), _decode_run_lengths(other_runs)) * (
        runs ^ other_runs < 2 * _RISING_FLAG
    )


def _coalesce_chunks(
    chunks: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= min_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
