"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

A single suffix array over the whole corpus would be limited to one machine, so the corpus is sharded by content:

1. A *window* is a substring of the target length. Its *anchor* is its minimizer, the minimum hash of its substrings of
   some shorter length, so equal windows have the same anchor. Adjacent windows with the same anchor form a *segment*.
2. Segments are sharded by anchor. A segment with a unique anchor is pruned unless it contains the anchor twice. So is
   one that shares its anchor but none of its *contexts*, longer strings around the anchor of which each window contains
   one. At most two copies of each distinct segment (*variant*) are needed. An anchor's partition key, ``home``, comes
   from its first occurrence, so the overlapping segments of a long repeat are shuffled together as one *excerpt*.
3. Each shard's suffixes are ordered by external-memory induced sorting. A window repeats if and only if its suffix
   shares a prefix of at least the window length with an adjacent suffix.

A skewed anchor with too many distinct segments, such as one inside a licence line, would overload its shard. Its
segments are resharded recursively by longer anchors, up to whole windows, where distinct windows never share an anchor.
Recursive searches cover a small fraction of the corpus, so each scales its task and file counts to its own input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    combine,
    from_binary,
    from_lists,
    mix64,
    owners,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_binary,
    to_lists,
)
from halfstar.llm.corpus import (
    BATCH_BYTES,
    Columns,
    Corpus,
    map_partitions,
    map_each_batch,
    iter_sorted_groups,
)
from halfstar.llm.induced_sorting import MAX_TEXT_LENGTH, SEPARATOR, sort_suffixes
from halfstar.llm.spill import WORKING_BYTES_PER_RECORD, PageStore
from halfstar.llm.words import hash_spans
from halfstar.operators.lookup import lookup, sized
from halfstar.sources.scratch import ScratchFolder, materialize

# Small shards sort fastest, so each task processes several sequentially.
SHARD_BYTES = 1 << 20
SHARDS_PER_TASK = 4
QUEUE_MEMORY_BYTES = 64 << 20

# Adjacent segments per partition key. Each anchor may fill a shard, so a shard can exceed its target by this factor.
PARTITION_KEY_SEGMENTS = 64

# Initial anchor length as a fraction of the window. Longer anchors repeat less by chance, but produce more segments.
ANCHOR_SHARE = 1 / 4

# Anchors are computed for this many windows at a time, so that their hashes stay in the CPU cache.
WINDOWS_PER_STEP = 1 << 16

# Maximum contexts per segment. Their 16-bit fingerprints are packed into one integer, where 0 marks an empty slot.
NUM_CONTEXTS = 4

_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENTS_SCHEMA = "text_id long, start long, size long, anchor long, digest long, recurs boolean, contexts long"
_EXCERPTS_SCHEMA = "home long, data binary, variants array<long>, starts array<long>, sizes array<long>"
_DEDUPLICATED_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, "
    "removed_starts array<long>, removed_ends array<long>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = QUEUE_MEMORY_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte inside a string of ``length`` bytes that also starts anywhere else in the corpus.

    All occurrences are removed, even if they overlap or share a document; matches never cross document boundaries.
    Shards average ``shard_bytes``, and a task's queues spill to the shared scratch folder beyond ``memory_bytes``.

    Returns one row per document with the ``kept`` bytes, their decoded ``text`` (with U+FFFD for partial characters),
    ``n_bytes``, ``n_removed``, ``n_spans`` and the half-open spans as ``removed_starts`` and ``removed_ends``. Null
    texts become empty, texts shorter than ``length`` are unchanged, long texts are searched in full, and empty input
    returns no rows. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Other columns are ignored.
    """
    if not 1 <= length <= MAX_TEXT_LENGTH // 2:
        raise ValueError(f"the length must be from 1 to {MAX_TEXT_LENGTH // 2} bytes")
    data = coalesce("text", lit("")).cast("binary")
    corpus = Corpus.of(docs)
    texts = corpus.rows.select(col("doc_id").alias("text_id"), data.alias("data"))
    search = RepeatSearch(
        length,
        shard_bytes,
        memory_bytes,
        ScratchFolder(docs.sparkSession),
        corpus.n_bytes,
    )
    try:
        spans = search.spans(texts, math.ceil(length * ANCHOR_SHARE)).groupBy("text_id")
        text_spans = spans.agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        text_spans = materialize(search.gathered(text_spans))
    finally:
        search.scratch.discard()
    annotated = texts.join(sized(text_spans), "text_id", "left").select(
        "text_id", "data", "spans.start", "spans.end"
    )
    deduplicated = map_each_batch(annotated, _remove_spans, _DEDUPLICATED_SCHEMA)
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


@dataclass(frozen=True)
class RepeatSearch:
    """A repeated-substring search over texts totalling about ``n_bytes``."""

    length: int
    shard_bytes: int
    memory_bytes: int
    scratch: ScratchFolder
    n_bytes: int

    def spans(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return ``text_id``, ``start`` and ``end`` of spans that exactly cover the repeated windows in ``data``.

        All windows in a segment overlap, so its repeated windows form a single span.
        """
        segmented = map_partitions(
            texts,
            partial(_generate_segments, self.length, anchor_bytes),
            _SEGMENTS_SCHEMA,
        )
        segments = self.scratch.store(
            segmented.withColumn("place", monotonically_increasing_id())
        )
        variants, unskewed_bytes, skewed_bytes = self._variants(
            segments, may_defer=anchor_bytes < self.length
        )

        unskewed = self.gathered(
            _filter_by_shared_context(variants.where("NOT crowded"))
        )
        extents = self._sorted_shards(
            self._excerpts(texts, unskewed), unskewed_bytes or 1
        )
        if skewed_bytes:
            # A null partition key makes each copy of a skewed segment a separate text in the recursive search.
            skewed = self._excerpts(
                texts,
                variants.where("crowded").withColumn("home", lit(None).cast("long")),
            )
            skewed_texts = self.scratch.store(
                skewed.withColumn("text_id", monotonically_increasing_id())
            )
            subsearch = replace(self, n_bytes=skewed_bytes)
            skewed_spans = subsearch.spans(
                skewed_texts.select("text_id", "data"),
                (anchor_bytes + self.length + 1) // 2,
            )
            skewed_spans = subsearch.gathered(
                skewed_spans.join(skewed_texts, "text_id")
            )
            extents = extents.union(
                skewed_spans.selectExpr("variants[0]", "start", "end")
            )

        extents = extents.groupBy("variant").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        repeated = self._store(
            variants.join(extents, "variant").select(*_SEGMENT_KEYS, "first", "last")
        )
        matched = lookup(
            segments.select("text_id", "start", *_SEGMENT_KEYS), repeated, _SEGMENT_KEYS
        ).dropna()
        return self.gathered(
            matched.selectExpr(
                "text_id", "start + first AS start", "start + last AS end"
            )
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Coalesce to at most one partition per batch of input text, or one per core if that is more.

        The shuffle partition count is tuned for the session's largest tables. Each partition, however small, costs a
        task plus a file or a Python worker call.
        """
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.coalesce(max(n_cores, math.ceil(self.n_bytes / BATCH_BYTES)))

    def _store(self, df: DataFrame) -> DataFrame:
        return self.scratch.store(self.gathered(df))

    def _variants(
        self, segments: DataFrame, may_defer: bool
    ) -> tuple[DataFrame, int | None, int | None]:
        """Return distinct candidate segments with up to two ``copies``, and the unskewed and skewed byte totals."""
        aggs = {"first": min_by, "last": max_by}
        distinct = segments.groupBy(*_SEGMENT_KEYS, "size").agg(
            F.min("place").alias("variant"),
            bool_or("recurs").alias("recurs"),
            F.max("contexts").alias("contexts"),
            *[
                struct(agg("text_id", "place"), agg("start", "place")).alias(name)
                for name, agg in aggs.items()
            ],
        )
        copies = array_distinct(
            array(
                *[col(name).cast("struct<text_id: long, start: long>") for name in aggs]
            )
        )
        distinct = self._store(distinct.withColumn("copies", copies).drop(*aggs))

        total_bytes = F.sum(F.size("copies") * col("size"))
        anchors = distinct.groupBy("anchor").agg(
            expr(f"min(variant) div {PARTITION_KEY_SEGMENTS} AS home"),
            ((total_bytes > self.shard_bytes) & lit(may_defer)).alias("crowded"),
            ((F.sum(F.size("copies")) > 1) | bool_or("recurs")).alias("shared"),
            total_bytes.alias("load"),
        )
        shared_anchors = self._store(anchors.where("shared").drop("shared"))
        variants = self._store(
            lookup(distinct, shared_anchors.drop("load"), ["anchor"]).dropna()
        )
        return (
            variants,
            *shared_anchors.selectExpr(
                "sum(if(crowded, 0, load))", "sum(if(crowded, load, 0))"
            ).first(),
        )

    def _excerpts(self, texts: DataFrame, variants: DataFrame) -> DataFrame:
        by_text = variants.select("home", "variant", "size", inline("copies")).groupBy(
            "text_id"
        )
        locations = by_text.agg(
            sort_array(collect_list(struct("home", "start", "size", "variant"))).alias(
                "places"
            )
        )
        sources = self.gathered(texts.join(sized(self._store(locations)), "text_id"))
        return map_each_batch(
            sources, partial(_build_excerpts, self.length), _EXCERPTS_SCHEMA
        )

    def _sorted_shards(self, excerpts: DataFrame, segment_bytes: int) -> DataFrame:
        """Return each ``variant`` with the start offset of its ``first`` repeat and the end offset of its ``last``."""
        # Segments overlap by about two thirds.
        n_shards = math.ceil(segment_bytes / 3 / self.shard_bytes)
        n_tasks = max(
            n_shards // SHARDS_PER_TASK,
            min(n_shards, excerpts.sparkSession.sparkContext.defaultParallelism),
        )
        shard = pmod(xxhash64("home"), lit(math.ceil(n_shards / n_tasks)))
        shards = (
            excerpts.repartition(n_tasks, "home")
            .withColumn("shard", shard)
            .sortWithinPartitions("shard")
        )
        search = partial(
            _find_repeated_ranges, self.length, self.scratch.uri(), self.memory_bytes
        )
        schema = "variant long, first long, last long"
        chunk_bytes = self.memory_bytes // WORKING_BYTES_PER_RECORD
        extents = map_partitions(
            shards,
            lambda batches: map(search, iter_sorted_groups(batches, "shard")),
            schema,
            chunk_bytes,
        )
        return self.scratch.store(extents)


def _filter_by_shared_context(variants: DataFrame) -> DataFrame:
    """Keep variants that may share a window. Recurring anchors have no unique position, so contexts do not apply."""
    is_shared = (F.size("copies") > 1) | bool_or("recurs").over(
        Window.partitionBy("anchor")
    )
    fingerprints = {
        f"context_{slot}": shiftright("contexts", 16 * slot)
        for slot in range(NUM_CONTEXTS)
    }
    for name in fingerprints:
        is_shared |= (col(name) != 0) & (
            count("*").over(Window.partitionBy("anchor", name)) > 1
        )
    unpacked = variants.withColumns(
        {name: bits.bitwiseAND(0xFFFF) for name, bits in fingerprints.items()}
    )
    return (
        unpacked.repartition("anchor")
        .withColumn("shared", is_shared)
        .where("shared")
        .select(variants.columns)
    )


def _generate_segments(
    length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield segments. ``recurs`` flags those that contain their anchor twice, including any with two equal windows."""
    for batch in batches:
        data, bounds = from_binary(batch["data"], np.uint8)
        offsets = range(0, len(data) - length + 1, WINDOWS_PER_STEP)
        if offsets:
            segments = [
                _segment_windows(data, bounds, offset, length, anchor_bytes)
                for offset in offsets
            ]
            rows, starts, sizes, anchors, *metadata = map(
                np.concatenate, zip(*segments)
            )
            digests = hash_spans(data.tobytes(), starts, starts + sizes).view(np.int64)
            yield batch["text_id"].take(rows), starts - bounds[
                rows
            ], sizes, anchors.view(np.int64), digests, *metadata


def _segment_windows(
    data: np.ndarray, bounds: np.ndarray, offset: int, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group one step's windows into segments of at most ``length`` windows."""
    hashes = _substring_hashes(
        data[offset : offset + WINDOWS_PER_STEP + length - 1], anchor_bytes
    )
    anchors = hashes
    for shift in _doubling_shifts(1, length - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])

    edges = (
        np.concatenate([bounds, bounds - length + 1]).clip(
            offset, offset + len(anchors)
        )
        - offset
    )
    splits = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, edges)
    rows = np.searchsorted(bounds, offset + splits[:-1], "right") - 1
    n_segments = -(-np.diff(splits) // length) * (
        offset + splits[:-1] + length <= bounds[rows + 1]
    )
    run_idx = owners(sizes_to_bounds(n_segments))
    starts = splits[run_idx] + length * concat_ranges(0, n_segments)
    n_windows = np.minimum(splits[run_idx + 1] - starts, length)

    positions = np.flatnonzero(hashes <= anchors.max())
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    sorted_hashes = hashes[positions]
    slack = length - anchor_bytes
    # Keys are sorted by hash and then by position, so an anchor's occurrences within a segment are contiguous.
    keys = np.searchsorted(sorted_hashes, sorted_hashes) * len(hashes) + positions
    start_keys = np.searchsorted(sorted_hashes, anchors[starts]) * len(hashes) + starts
    low, high = np.searchsorted(keys, [start_keys, start_keys + n_windows + slack])
    recurs = high - low > 1
    contexts = _hash_contexts(hashes, positions[low], starts, n_windows, slack)
    return (
        rows[run_idx],
        offset + starts,
        n_windows + length - 1,
        anchors[starts],
        recurs,
        contexts,
    )


def _hash_contexts(
    hashes: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    slack: int,
) -> np.ndarray:
    """Return packed context fingerprints for segments anchored at ``positions``.

    ``slack`` is the window length minus the anchor length. Context ``k`` starts ``k`` strides before the anchor and is
    one stride shorter than a window. It therefore lies in every window that starts up to one stride before it, and
    equal windows contain the same context.
    """
    stride = -(-slack // NUM_CONTEXTS)
    slots = np.arange(NUM_CONTEXTS)
    anchor_offsets = np.stack([positions - starts - n_windows + 1, positions - starts])[
        ..., None
    ]
    min_slot, max_slot = np.minimum(anchor_offsets // max(stride, 1), NUM_CONTEXTS - 1)
    context_starts = positions[:, None] - slots * stride
    digests = np.zeros((len(positions), NUM_CONTEXTS), np.uint64)
    for offset in np.linspace(0, slack - stride, NUM_CONTEXTS).astype(np.int64):
        digests = combine(digests, hashes.take(context_starts + offset, mode="clip"))
    fingerprints = (digests % 0xFFFF + 1) * ((min_slot <= slots) & (slots <= max_slot))
    return fingerprints.astype("<u2").view("<i8").ravel()


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    lane_bytes = min(size, 8)
    lanes = np.ndarray(
        len(data) - lane_bytes + 1, "<u8", data.tobytes() + bytes(8), strides=(1,)
    )
    hashes = mix64(lanes << 64 - 8 * lane_bytes)
    for shift in _doubling_shifts(lane_bytes, size):
        hashes = (
            hashes[:-shift] * (GOLDEN_GAMMA + np.uint64(2 * shift)) + hashes[shift:]
        )
    return mix64(hashes)


def _doubling_shifts(size: int, target_size: int) -> Iterator[int]:
    """Yield the shifts at which to merge pairs of spans to grow them from ``size`` to ``target_size``."""
    while size < target_size:
        yield min(size, target_size - size)
        size *= 2


def _build_excerpts(length: int, batch: pa.RecordBatch) -> Columns:
    """Merge consecutive segments with the same non-null partition key. No window appears in two excerpts."""
    data, bounds = from_binary(batch["data"], np.uint8)
    segments = batch["places"].flatten()
    rows = batch["places"].value_parent_indices().to_numpy()
    starts = bounds[rows] + segments.field("start").to_numpy()
    sizes = segments.field("size").to_numpy()
    partition_keys = segments.field("home")
    ends = starts + sizes
    same_key = (
        pc.equal(partition_keys[1:], partition_keys[:-1])
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    excerpt_bounds = find_run_bounds(
        rows, sizes_to_bounds(~same_key | (starts[1:] + length - 1 != ends[:-1]))
    )
    first_idx = excerpt_bounds[:-1]
    last_idx = excerpt_bounds[1:] - 1
    contents = [
        data[start:end].tobytes()
        for start, end in zip(starts[first_idx], ends[last_idx])
    ]
    list_columns = (
        segments.field("variant"),
        starts - starts[first_idx][owners(excerpt_bounds)],
        sizes,
    )
    return (
        partition_keys.take(first_idx),
        contents,
        *[to_lists(column, excerpt_bounds) for column in list_columns],
    )


def _find_repeated_ranges(
    length: int, folder_uri: str, memory_bytes: int, shard: Iterator[pa.RecordBatch]
) -> Columns:
    """Find each segment's repeated range. Uses five integers per segment in addition to the sorter's memory."""
    segments = []

    def iter_chunks() -> Iterator[np.ndarray]:
        offset = 0
        for batch in shard:
            (data, bounds), (starts, list_bounds) = from_binary(
                batch["data"], np.uint8
            ), from_lists(batch["starts"])
            segment_starts = (offset + bounds + np.arange(len(bounds)))[
                owners(list_bounds)
            ] + starts
            segments.append(
                np.stack(
                    [
                        batch["variants"].flatten(),
                        segment_starts,
                        batch["sizes"].flatten(),
                    ]
                )
            )
            offset += len(data) + len(batch)
            yield np.insert(data + np.int16(1), bounds[1:], SEPARATOR)

    with PageStore(folder_uri, memory_bytes) as store:
        blocks, prev_position = sort_suffixes(iter_chunks(), store), 0
        variants, segment_starts, sizes = np.concatenate(segments, axis=1)
        range_starts = sizes.copy()
        range_ends = np.zeros_like(sizes)
        for block in blocks:
            positions = np.append(prev_position, block["position"])
            matches = np.flatnonzero(block["common"].to_numpy() >= length)
            windows, prev_position = (
                np.sort(positions[np.append(matches, matches + 1)]),
                positions[-1],
            )
            low, high = np.searchsorted(
                windows, [segment_starts, segment_starts + sizes - length + 1]
            )
            hit = np.flatnonzero(low < high)
            range_starts[hit] = np.minimum(
                range_starts[hit], windows[low[hit]] - segment_starts[hit]
            )
            range_ends[hit] = np.maximum(
                range_ends[hit], windows[high[hit] - 1] - segment_starts[hit] + length
            )
    return (
        variants[range_ends > 0],
        range_starts[range_ends > 0],
        range_ends[range_ends > 0],
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, bounds = from_binary(batch["data"], np.uint8)
    (starts, span_bounds), (ends, _) = from_lists(batch["start"]), from_lists(
        batch["end"]
    )
    rows = owners(span_bounds)
    # Spans are sorted by end as well as start, so merging only needs to compare each with the previous one.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))

    edges = np.concatenate(
        [
            [0],
            (np.column_stack([starts, ends]) + bounds[rows, None]).ravel(),
            [len(data)],
        ]
    )
    n_removed = row_sums(ends - starts, span_bounds)
    kept_bytes = to_binary(
        data[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))],
        bounds - sizes_to_bounds(n_removed),
    )
    spans = to_lists(starts, span_bounds), to_lists(ends, span_bounds)
    return (
        batch["text_id"],
        kept_bytes,
        np.diff(bounds),
        n_removed,
        np.diff(span_bounds),
        *spans,
    )
