"""Find repeated passages by prefix doubling, following Karp, Miller and Rosenberg (1972).

The first level finds the short word windows that occur more than once. A window of twice the length can only repeat if
both of its halves do, so each subsequent level considers only those candidates, and identifies them by the 128 bits of
their halves' fingerprints without rereading the text. Words are split on ASCII whitespace and are not normalized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from halfstar.llm.arrays import (
    sizes_to_bounds,
    spans_to_mask,
    find_sorted,
    from_lists,
    owners,
    row_sums,
    find_run_bounds,
    to_lists,
)
from halfstar.llm.corpus import Columns, Corpus, map_each_batch
from halfstar.llm.repeats import LATER, Repeats, fingerprints, build_occurrences
from halfstar.llm.words import Words
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import materialize

# Much shorter windows nearly all repeat by chance, so a level of them would not prune any candidates.
MIN_WINDOW = 5

# Only used to size buckets. Every text has at least two bytes per word, so buckets are at worst 3x their target size.
BYTES_PER_WORD = 6

_SPANS_SCHEMA = "doc_id long, removed_starts array<long>, removed_ends array<long>"
_DEDUPLICATED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed_starts array<long>, removed_ends array<long>"


def iter_repeats_by_length(
    corpus: Corpus, lengths: Iterable[int]
) -> Iterator[tuple[int, Repeats]]:
    """Yield the repeated windows of each length until none remain. Each length must be at most twice the previous one.

    A level's table is deleted once the next is built, so materialize any derived results before advancing the iterator.
    """
    level = None
    prev_length = 0
    n_candidates = corpus.n_bytes // BYTES_PER_WORD
    for length in lengths:
        if level is None:
            level = Repeats.in_texts(
                corpus, partial(_hash_windows, length), n_candidates
            )
        else:
            level = level.refine(
                partial(_merge_window_pairs, length - prev_length), n_candidates
            )
        prev_length, n_candidates = length, level.count()
        if not n_candidates:
            break
        yield length, level
    if level is not None:
        level.discard()


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word inside a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by position, and are matched against the original input.
    Doubling stops at ``window``, because every longer repeat is covered by repeats of that length.

    Returns one row per document with ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed``, and the half-open spans of removed word positions as ``removed_starts`` and ``removed_ends``. Null
    texts become empty, texts shorter than the window keep all their words, long texts are searched in full, and empty
    input returns no rows. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    lengths = [window]
    while lengths[0] >= 2 * MIN_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)

    corpus = Corpus.of(docs)
    spans = create_local_dataframe(docs.sparkSession, [], _SPANS_SCHEMA)
    for length, level in iter_repeats_by_length(corpus, lengths):
        if length == window:
            spans = materialize(
                level.per_document(
                    partial(_find_duplicate_spans, window), _SPANS_SCHEMA
                )
            )
    return map_each_batch(
        corpus.rows.join(spans, "doc_id", "left"), _remove_spans, _DEDUPLICATED_SCHEMA
    )


def find_longest_repeats(docs: DataFrame, min_length: int = MIN_WINDOW) -> DataFrame:
    """Double the window length until no window repeats, and return each document's largest ``repeat_length``.

    The document's longest repeated passage has at least that many words and fewer than twice as many; 0 means fewer
    than ``min_length``. Nulls and duplicate ids are handled as in ``remove_repeated_passages``.
    """
    corpus = Corpus.of(docs)
    level_results = [corpus.rows.select("doc_id", lit(0).alias("repeat_length"))]
    for length, level in iter_repeats_by_length(
        corpus, (min_length << doublings for doublings in count())
    ):
        matched_docs = level.per_document(
            lambda records: [np.unique(records["doc_id"])], "doc_id long"
        )
        level_results.append(
            materialize(matched_docs.withColumn("repeat_length", lit(length)))
        )
    combined = reduce(DataFrame.unionByName, level_results)
    return combined.groupBy("doc_id").agg(
        F.max("repeat_length").cast("long").alias("repeat_length")
    )


def _hash_windows(length: int, batch: pa.RecordBatch) -> np.ndarray:
    words = Words.of(batch["text"])
    starts, hashes = words.windows(length)
    rows = words.rows[starts]
    return build_occurrences(
        batch["doc_id"].to_numpy()[rows], starts - words.bounds[rows], hashes
    )


def _merge_window_pairs(step: int, records: np.ndarray) -> np.ndarray:
    """Merge pairs of repeated windows that start ``step`` words apart into longer windows."""
    position_keys = owners(find_run_bounds(records["doc_id"])) << 32 | records["place"]
    right = find_sorted(position_keys, position_keys + step)
    left = np.flatnonzero(right >= 0)
    hashes = fingerprints(records)
    return build_occurrences(
        records["doc_id"][left],
        records["place"][left],
        hashes[left],
        hashes[right[left]],
    )


def _find_duplicate_spans(length: int, records: np.ndarray) -> Columns:
    duplicates = records.compress(records["state"] == LATER)
    doc_ids = duplicates["doc_id"]
    offsets = duplicates["place"].astype(np.int64)
    spans = find_run_bounds(doc_ids, np.cumsum(np.diff(offsets, prepend=0) > length))
    first_idx, last_idx = spans[:-1], spans[1:] - 1
    bounds = find_run_bounds(doc_ids[first_idx])
    return (
        doc_ids[first_idx[bounds[:-1]]],
        to_lists(offsets[first_idx], bounds),
        to_lists(offsets[last_idx] + length, bounds),
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    (starts, span_bounds), (ends, _) = from_lists(batch["removed_starts"]), from_lists(
        batch["removed_ends"]
    )
    doc_offsets = words.bounds[owners(span_bounds)]
    is_removed = spans_to_mask(doc_offsets + starts, doc_offsets + ends, len(words))
    n_removed = row_sums(is_removed, words.bounds)
    texts = pc.binary_join(
        to_lists(words.strings(~is_removed), sizes_to_bounds(words.counts - n_removed)),
        " ",
    )
    return (
        batch["doc_id"],
        texts,
        words.counts,
        n_removed,
        to_lists(starts, span_bounds),
        to_lists(ends, span_bounds),
    )
