"""Positional inverted index for finding benchmark passages in a training corpus.

The index is partitioned by document into *segments* of a few megabytes of text, so even the most frequent term has
short posting lists. Words are runs of letters, digits and non-ASCII characters, and only A-Z is lowercased. Terms are
compared as strings, so matches are exact. A search follows the same steps regardless of benchmark size:

1. The benchmark's terms are counted over the whole corpus, and each phrase's rarest term becomes its *anchor*.
2. Phrases are joined to the posting lists of their anchors. Each list has a bitmask of the words seen around its term,
   so this one join also filters out most lists that cannot contain the phrase.
3. Each remaining segment intersects its offset-adjusted posting lists, only for the phrases that were joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.arrays import (
    sizes_to_bounds,
    factorize,
    from_binary,
    mix64,
    owners,
    slice_by_size,
    concat_ranges,
    to_binary,
    to_lists,
)
from halfstar.llm.corpus import (
    Columns,
    Corpus,
    digest_columns,
    map_partitions,
    map_each_batch,
    iter_sorted_groups,
    materialize_small,
    text_column,
)
from halfstar.llm.words import ALPHANUMERIC, Words
from halfstar.operators.lookup import lookup, sized
from halfstar.sources.folders import Location
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import StoredTable

# A posting list's bitmask covers this many words on each side of an occurrence: 32 bits for those before, 32 for after.
NEIGHBOURHOOD = 4

# Anchors with more (phrase, posting list) pairs than this are salted to spread the join over several tasks.
PAIRS_PER_TASK = 1 << 26

# Maximum number of hashes the prefilter broadcasts, regardless of how many values it is built from.
HASH_FILTER_SIZE = 1 << 21

ITEM_BATCH_BYTES = 256 << 10
MAX_CANDIDATES = 1 << 19

# A term row holds its n positions in the segment as 32-bit integers. Each segment's null-term row lists its documents.
_INDEX_SCHEMA = "segment long, term string, n int, neighbours long, positions binary, doc_ids array<long>, n_words array<long>"
_PHRASES_SCHEMA = "item_id string, phrase string, term string, wanted long"
_MATCHES_SCHEMA = (
    "doc_id long, items array<struct<item_id: string>>, start long, end long, gaps long"
)


class PhraseIndex:
    """A persisted positional inverted index. Rebuilding overwrites it."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.table = StoredTable(spark, path)

    def build(self, docs: DataFrame) -> PhraseIndex:
        """Index every word of every document.

        A null text has no words, and empty input produces an empty index. Rows with a null id are dropped, and
        duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored.
        """
        self.table.replace(
            map_partitions(Corpus.of(docs).rows, _index_segments, _INDEX_SCHEMA)
        )
        return self

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and ``n_words`` of every indexed document."""
        doc_lists = self.table.read().where(col("doc_ids").isNotNull())
        return doc_lists.select(
            inline(arrays_zip(col("doc_ids").alias("doc_id"), "n_words"))
        )

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        task_pairs: int = PAIRS_PER_TASK,
    ) -> DataFrame:
        """Search for every ``window``-word n-gram of each item (``item_id``, ``text``); a shorter item is one n-gram.

        An n-gram matches where its words appear in order with at most ``slop`` intervening words. Returns one row per
        distinct n-gram of an item and matching start position: ``doc_id``, ``item_id`` as a string, the shortest span
        of word positions from ``start`` to ``end`` (exclusive), and ``gaps``, the number of intervening words (0 for an
        exact match). Items without words match nothing; duplicate items produce duplicate matches.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "the window must be positive and the slop must not be negative"
            )
        queries = items.select(col("item_id").cast("string"), text_column()).select(
            "*", digest_columns("text")
        )
        query_terms = materialize_small(
            map_each_batch(
                queries, _list_terms, "digest binary, term string"
            ).distinct()
        )
        index = _prefilter_by_hash(self.table.read(), query_terms, "term")
        posting_lists = index.dropna(subset="term")
        term_counts = materialize_small(
            posting_lists.groupBy("term").agg(
                F.sum("n").alias("n"), count("*").alias("n_lists")
            )
        )

        terms_by_text = (
            lookup(query_terms, term_counts, ["term"]).dropna().groupBy("digest")
        )
        counts_by_text = materialize_small(
            terms_by_text.agg(collect_list(struct("term", "n")).alias("counts"))
        )
        queries_with_counts = lookup(queries, counts_by_text, ["digest"])
        anchored = map_each_batch(
            queries_with_counts,
            partial(_anchor_phrases, window, slop),
            _PHRASES_SCHEMA,
            ITEM_BATCH_BYTES,
        )
        phrases = anchored.groupBy("phrase", "term", "wanted").agg(
            collect_list(struct("item_id")).alias("items")
        )

        probes = _build_probes(
            materialize_small(phrases), posting_lists, term_counts, task_pairs
        )
        postings = _prefilter_by_hash(index, probes, "segment").drop("n", "neighbours")
        partitioned = postings.unionByName(
            probes, allowMissingColumns=True
        ).repartition("segment")
        sorted_rows = partitioned.sortWithinPartitions("segment", isnotnull("phrase"))
        matches = materialize(
            map_partitions(
                sorted_rows, partial(_search_segments, window, slop), _MATCHES_SCHEMA
            )
        )
        return matches.select("doc_id", inline("items"), "start", "end", "gaps")

    def contamination(
        self, items: DataFrame, window: int = 10, slop: int = 2
    ) -> DataFrame:
        """Return each document's ``n_words``, ``n_hit`` (words in exact matches), ``contaminated`` (``n_hit > 0``), and
        the sorted ids of the ``items`` that match exactly and of the ``near_items`` that match only with gaps.

        Items with a null id count towards ``n_hit`` but are not listed.
        """
        is_exact = col("gaps") == 0
        preceding_window = (
            Window.partitionBy("doc_id")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_new_words = col("end") - greatest(
            "start", F.max(when(is_exact, col("end"))).over(preceding_window)
        )
        hits = (
            self.search(items, window, slop)
            .withColumn("new_words", when(is_exact, greatest(n_new_words, lit(0))))
            .groupBy("doc_id")
            .agg(
                F.sum("new_words").alias("n_hit"),
                collect_set(when(is_exact, col("item_id"))).alias("items"),
                collect_set("item_id").alias("all_items"),
            )
        )
        empty_array = array().cast("array<string>")
        n_hit = coalesce("n_hit", lit(0))
        return (
            self.documents()
            .join(hits, "doc_id", "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                (n_hit > 0).alias("contaminated"),
                sort_array(coalesce("items", empty_array)).alias("items"),
                sort_array(
                    coalesce(array_except("all_items", "items"), empty_array)
                ).alias("near_items"),
            )
        )


@dataclass(frozen=True)
class Phrases:
    """Dictionary-encoded phrases. Each row of ``words`` holds one phrase's indices into ``terms``, padded with -1."""

    terms: pa.Array
    words: np.ndarray
    items: pa.Array

    @classmethod
    def of(cls, probes: pa.RecordBatch, window: int) -> Phrases:
        words = Words.of(probes["phrase"])
        encoded = words.strings().dictionary_encode()
        term_ids = np.full((len(probes), window), -1, np.int32)
        term_ids[words.rows, concat_ranges(0, words.counts)] = (
            encoded.indices.to_numpy()
        )
        return cls(encoded.dictionary, term_ids, probes["items"])


class Segment:
    """A subset of a segment's posting lists, stored as one sorted array of ``list_id << 32 | position``."""

    def __init__(self, rows: pa.RecordBatch):
        self.doc_ids = rows["doc_ids"].flatten().to_numpy()
        self.doc_bounds = sizes_to_bounds(rows["n_words"].flatten().to_numpy())
        self.terms = rows["term"].drop_null()
        positions, self.list_bounds = from_binary(rows["positions"].drop_null(), "<u4")
        self.postings = np.append(
            owners(self.list_bounds) << 32 | positions, (len(self.terms) + 1) << 32
        )

    def search(self, phrases: Phrases, slop: int) -> Columns:
        list_id_by_term = (
            pc.index_in(phrases.terms, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        term_freqs = np.append(np.diff(self.list_bounds), 0)[list_id_by_term]
        word_freqs = np.append(term_freqs, len(self.postings))[phrases.words]
        min_freqs = word_freqs.min(axis=1)
        candidate_ids = np.flatnonzero(min_freqs)

        matches = [np.empty((3, 0), np.int64)]
        for chunk in slice_by_size(min_freqs[candidate_ids], MAX_CANDIDATES):
            chunk_phrase_ids = candidate_ids[chunk]
            list_ids = np.append(list_id_by_term, -1)[phrases.words[chunk_phrase_ids]]
            phrase_ids, starts = self._intersect(
                list_ids, np.argsort(word_freqs[chunk_phrase_ids], axis=1), slop
            )
            phrase_ids, starts, ends = self._follow(list_ids, phrase_ids, starts, slop)
            matches.append(np.stack([chunk_phrase_ids[phrase_ids], starts, ends]))

        phrase_ids, starts, ends = np.concatenate(matches, axis=1)
        doc_indices = np.searchsorted(self.doc_bounds, starts, "right") - 1
        within_doc = ends <= self.doc_bounds[doc_indices + 1]
        phrase_ids = phrase_ids[within_doc]
        starts = starts[within_doc]
        ends = ends[within_doc]
        doc_indices = doc_indices[within_doc]
        gaps = ends - starts - (phrases.words[phrase_ids] >= 0).sum(axis=1)
        doc_starts = self.doc_bounds[doc_indices]
        return (
            self.doc_ids[doc_indices],
            phrases.items.take(phrase_ids),
            starts - doc_starts,
            ends - doc_starts,
            gaps,
        )

    def _intersect(
        self, list_ids: np.ndarray, offsets_by_freq: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shift each posting list by its word's offset and intersect them, rarest first, within ``slop`` positions."""
        anchors = list_ids[np.arange(len(list_ids)), offsets_by_freq[:, 0]]
        sizes = np.diff(self.list_bounds)[anchors]
        phrase_ids = owners(sizes_to_bounds(sizes))
        starts = (
            self.postings[concat_ranges(self.list_bounds[anchors], sizes)] & 0xFFFFFFFF
        ) - offsets_by_freq[phrase_ids, 0]
        for offsets in offsets_by_freq.T[1:]:
            target_lists = list_ids[phrase_ids, offsets[phrase_ids]]
            expected = starts + offsets[phrase_ids]
            within_slop = (target_lists < 0) | (
                self._next(target_lists, expected - slop) <= expected + slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
        return phrase_ids, starts

    def _follow(
        self,
        list_ids: np.ndarray,
        phrase_ids: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Try each start allowed by gaps before the rarest word, greedily matching each word at its earliest position."""
        candidates = np.unique(
            phrase_ids[:, None] << 32
            | np.maximum(starts[:, None] - np.arange(slop + 1), 0)
        )
        phrase_ids = candidates >> 32
        starts = candidates & 0xFFFFFFFF
        ends = starts
        for offset, lists_at_offset in enumerate(list_ids.T):
            target_lists = lists_at_offset[phrase_ids]
            ends = np.where(target_lists < 0, ends, self._next(target_lists, ends) + 1)
            within_slop = ends - starts <= offset + 1 + (slop if offset else 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return phrase_ids, starts, ends

    def _next(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each posting list's first position at or after the given one, or at least 2**32 if there is none."""
        return self.postings[
            np.searchsorted(self.postings, (list_ids << 32) + positions)
        ] - (list_ids << 32)


def _prefilter_by_hash(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is null or in ``keys``, without shuffling them. Hash collisions add false positives."""
    hash_bucket = pmod(xxhash64(column), lit(HASH_FILTER_SIZE))
    values = keys.select(explode(array(column, lit(None))).alias(column))
    key_buckets = materialize(values.select(hash_bucket.alias("hole")).distinct())
    return rows.join(broadcast(key_buckets), hash_bucket == col("hole"), "semi")


def _build_probes(
    phrases: DataFrame,
    posting_lists: DataFrame,
    term_counts: DataFrame,
    task_pairs: int,
) -> DataFrame:
    """Pair each phrase with every ``segment`` in which its anchor's neighbour bitmask has all the required bits."""
    n_salts = least(ceil(col("count") * col("n_lists") / task_pairs), "n_lists").alias(
        "n_stripes"
    )
    anchors = materialize_small(
        phrases.groupBy("term")
        .count()
        .join(sized(term_counts), "term")
        .select("term", n_salts)
    )
    occurrences = materialize_small(
        _prefilter_by_hash(posting_lists, anchors, "term").select(
            "term", "segment", "neighbours"
        )
    )
    salted = lookup(occurrences, anchors, ["term"]).withColumn(
        "stripe", pmod(xxhash64("segment"), "n_stripes")
    )
    all_salts = explode(sequence(lit(0), col("n_stripes") - 1))
    replicated = lookup(phrases, anchors, ["term"]).withColumn("stripe", all_salts)
    candidates = salted.join(replicated.hint("merge"), ["term", "stripe"]).where(
        "neighbours & wanted = wanted"
    )
    return materialize(candidates.select("segment", "phrase", "items"))


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for segment_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
        yield [segment_id], *[[None]] * 4, [batch["doc_id"].to_numpy()], [words.counts]

        encoded = words.strings().dictionary_encode()
        terms = encoded.dictionary
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(words))).astype("<u4")
        bounds = sizes_to_bounds(np.bincount(term_ids))
        bits = _term_bitmasks(terms)[term_ids]
        masks = np.zeros((2, len(words)), np.uint32)
        for distance in range(1, NEIGHBOURHOOD + 1):
            masks[0, distance:] |= bits[:-distance]
            masks[1, :-distance] |= bits[distance:]
        neighbours = np.bitwise_or.reduceat(
            _pack_pair_keys(*masks)[positions], bounds[:-1]
        )
        nulls = pa.nulls(len(terms))
        posting_cols = terms, np.diff(bounds), neighbours, to_binary(positions, bounds)
        yield np.full(len(terms), segment_id), *posting_cols, nulls, nulls


def _list_terms(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
    distinct = _first_occurrences_per_row(words.strings(), words.rows)
    return batch["digest"].take(words.rows[distinct]), words.strings(distinct)


def _anchor_phrases(window: int, slop: int, batch: pa.RecordBatch) -> Columns:
    """Return each item's distinct n-grams whose words are all indexed, with their anchors and required bitmasks."""
    words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
    term_counts = batch["counts"].flatten()
    terms = words.strings()
    n_phrases = np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
    word_freqs = (
        term_counts.field("n")
        .take(pc.index_in(terms, term_counts.field("term")))
        .fill_null(0)
        .to_numpy()
    )
    rows = owners(sizes_to_bounds(n_phrases))
    starts = concat_ranges(words.bounds[:-1], n_phrases)
    sizes = np.minimum(words.counts[rows], window)
    phrases = pc.binary_join(
        to_lists(terms.take(concat_ranges(starts, sizes)), sizes_to_bounds(sizes)), " "
    )

    offsets = np.minimum(np.arange(window), sizes[:, None] - 1)
    anchor_offsets = word_freqs[starts[:, None] + offsets].argmin(axis=1)
    distances = offsets - anchor_offsets[:, None]
    bits = _term_bitmasks(terms)[starts[:, None] + offsets] * (
        np.abs(distances) + slop <= NEIGHBOURHOOD
    )
    required_masks = _pack_pair_keys(
        *[
            np.bitwise_or.reduce(bits * side, axis=1)
            for side in (distances < 0, distances > 0)
        ]
    )

    indices = _first_occurrences_per_row(phrases, rows)
    indices = indices[word_freqs[(starts + anchor_offsets)[indices]] > 0]
    return (
        batch["item_id"].take(rows[indices]),
        phrases.take(indices),
        terms.take((starts + anchor_offsets)[indices]),
        required_masks[indices],
    )


def _search_segments(
    window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Search each segment. Its posting lists must precede its phrases, which are streamed as they are unbounded."""
    for segment_batches in iter_sorted_groups(batches, "segment"):
        index_batches, segment = [], None
        for batch in segment_batches:
            index_batches.append(batch.filter(pc.is_null(batch["phrase"])))
            if len(probes := batch[batch["phrase"].null_count :]):
                segment = segment or Segment(pa.concat_batches(index_batches))
                yield segment.search(Phrases.of(probes, window), slop)


def _term_bitmasks(terms: pa.Array) -> np.ndarray:
    return np.uint32(1) << (Words.of(terms).hashes % 32).astype(np.uint32)


def _pack_pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return after.astype(np.int64) << 32 | before


def _first_occurrences_per_row(strings: pa.Array, rows: np.ndarray) -> np.ndarray:
    return factorize(
        mix64(rows << 32 | strings.dictionary_encode().indices.to_numpy())
    )[1]
