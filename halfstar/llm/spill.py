"""External-memory priority queues for tasks whose records may not fit in memory.

Records are stored in *pages*, which are small Arrow batches. Above a memory budget, the oldest pages spill to files.
These are written once and read by byte range, so any file system Arrow supports works, such as HDFS or an object store.
"""

from __future__ import annotations

import heapq
import uuid
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

# Approximate memory needed per record to process a block, including all copies and indexes.
WORKING_BYTES_PER_RECORD = 1024

PAGES_PER_BLOCK = 8
RUNS_PER_MERGE = 32


class PageStore:
    """Holds up to ``memory_bytes`` of pages and spills the rest. Spill files are deleted once fully read or on exit."""

    def __init__(self, folder_uri: str, memory_bytes: int):
        self.folder_uri = folder_uri
        self.memory_bytes = memory_bytes
        self.block_records = max(
            memory_bytes // WORKING_BYTES_PER_RECORD, PAGES_PER_BLOCK
        )
        self.resident_bytes = 0
        self._numbers = count()
        self._resident: dict[int, tuple[pa.RecordBatch, int]] = {}
        self._spilled: dict[int, tuple[str, int, int]] = {}
        self._unread: Counter[str] = Counter()
        self._file_system: FileSystem | None = None

    def __enter__(self) -> PageStore:
        return self

    def __exit__(self, *_) -> None:
        for path in self._unread:
            self._file_system.delete_file(path)

    def put(self, page: pa.RecordBatch) -> int:
        """Store a page and return its id, which can be passed to ``take`` only once."""
        page_id = next(self._numbers)
        size = page.get_total_buffer_size()
        self._resident[page_id] = page, size
        self.resident_bytes += size
        if self.resident_bytes > self.memory_bytes:
            self._spill()
        return page_id

    def take(self, page_id: int) -> pa.RecordBatch:
        if page_id in self._resident:
            page, size = self._resident.pop(page_id)
            self.resident_bytes -= size
            return page
        path, start, end = self._spilled.pop(page_id)
        with self._file_system.open_input_file(path) as file:
            content = file.read_at(end - start, start)
        self._unread[path] -= 1
        if not self._unread[path]:
            del self._unread[path]
            self._file_system.delete_file(path)
        return pa.ipc.open_stream(
            content, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()

    def _spill(self) -> None:
        self._file_system, folder = FileSystem.from_uri(self.folder_uri)
        path = f"{folder}/{uuid.uuid4().hex}"
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with self._file_system.open_output_stream(path) as file:
            while self.resident_bytes > 3 * self.memory_bytes // 4:
                page_id, start = next(iter(self._resident)), file.tell()
                page = self.take(page_id)
                with pa.ipc.new_stream(file, page.schema, options=options) as writer:
                    writer.write_batch(page)
                self._spilled[page_id] = path, start, file.tell()
                self._unread[path] += 1


class Page(NamedTuple):
    first_key: int | bytes
    last_key: int | bytes
    number: int


@dataclass
class SortedRun:
    """Pages in ascending key order, and their merge level (the number of merges their records have been through)."""

    pages: deque[Page]
    merges: int = 0


class PriorityQueue:
    """Returns records in blocks, ordered by their first column (integer or binary). Equal keys keep insertion order.

    Each push becomes a sorted run. Runs at the same level are merged once enough accumulate, so a pop reads few pages.
    """

    def __init__(self, store: PageStore):
        self.store = store
        self._runs: list[SortedRun] = []

    def push(self, records: pa.RecordBatch) -> None:
        pages, runs = self._pages(records), self._runs
        if pages and runs and runs[-1].pages[-1].last_key <= pages[0].first_key:
            runs[-1].pages += pages
        elif pages:
            runs.append(SortedRun(pages))
        while (
            len(runs) >= RUNS_PER_MERGE
            and runs[-RUNS_PER_MERGE].merges <= runs[-1].merges
        ):
            merged_run = SortedRun(deque(), runs[-1].merges + 1)
            source_runs = runs[-RUNS_PER_MERGE:]
            while (block := self._pop(source_runs)) is not None:
                merged_run.pages += self._pages(block)
            runs[-RUNS_PER_MERGE:] = [merged_run]

    def put_back(self, records: pa.RecordBatch) -> None:
        """Push the tail of the last popped block back onto the front of the queue."""
        if len(records):
            self._runs.insert(0, SortedRun(self._pages(records)))

    def drain(self, below: int | None = None) -> Iterator[pa.RecordBatch]:
        """Pop blocks until the queue is empty or has no key less than ``below``. Records may be pushed between blocks."""
        while (block := self._pop(self._runs, below)) is not None:
            yield block

    def _pages(self, records: pa.RecordBatch) -> deque[Page]:
        records, page_size = (
            _sort_by_key(records),
            self.store.block_records // PAGES_PER_BLOCK,
        )
        # Copy each page, because a zero-copy slice would keep the whole block in memory.
        copies = (
            pa.concat_batches([records[start : start + page_size]])
            for start in range(0, len(records), page_size)
        )
        return deque(map(self._page, copies))

    def _page(self, records: pa.RecordBatch) -> Page:
        keys = records.column(0)
        return Page(keys[0].as_py(), keys[-1].as_py(), self.store.put(records))

    def _pop(
        self, runs: list[SortedRun], below: int | None = None
    ) -> pa.RecordBatch | None:
        """Pop the pages with the smallest last keys, plus all records in any run that sort before the last of them ends."""
        page_ends = [
            (page.last_key, run_index, page_index)
            for run_index, run in enumerate(runs)
            for page_index, page in enumerate(islice(run.pages, PAGES_PER_BLOCK))
        ]
        if not page_ends:
            return None
        cutoff = heapq.nsmallest(PAGES_PER_BLOCK, page_ends)[-1]
        batches = []
        if below is not None:
            cutoff = min(cutoff, (below, -1, 0))
        for run_index, run in enumerate(runs):
            for page_index in count():
                if (
                    not run.pages
                    or (run.pages[0].first_key, run_index, page_index) > cutoff
                ):
                    break
                page = run.pages.popleft()
                records = self.store.take(page.number)
                if (page.last_key, run_index, page_index) > cutoff:
                    keys = records.column(0).to_numpy(zero_copy_only=False)
                    split_index = keys.searchsorted(
                        np.array(cutoff[0], keys.dtype),
                        "right" if run_index < cutoff[1] else "left",
                    )
                    run.pages.appendleft(self._page(records[split_index:]))
                    records = records[:split_index]
                batches.append(records)
        runs[:] = [run for run in runs if run.pages]
        return _sort_by_key(pa.concat_batches(batches)) if batches else None


def _sort_by_key(records: pa.RecordBatch) -> pa.RecordBatch:
    keys = records.column(0)
    return (
        records.take(stable_argsort(keys))
        if pc.any(pc.less(keys[1:], keys[:-1])).as_py()
        else records
    )


def stable_argsort(keys: pa.Array | np.ndarray) -> np.ndarray:
    """Return stable sort indices. Packing each integer key with its index allows NumPy's much faster direct sort."""
    if isinstance(keys, pa.Array) and not pa.types.is_integer(keys.type):
        return pc.sort_indices(keys).to_numpy()
    keys, index_bits = np.asarray(keys, np.int64), len(keys).bit_length()
    if not len(keys) or int(keys.max()) - int(keys.min()) >> 63 - index_bits:
        return np.argsort(keys, kind="stable")
    packed = keys - keys.min() << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1
