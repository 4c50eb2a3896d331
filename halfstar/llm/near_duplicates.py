"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

A document's shingles are hash-partitioned into *blocks*, and each flips one bit of its block. Shingles shared by two
documents cancel out, so the Hamming distance of their sketches is at most the size of their symmetric difference. If
that size is at most ``k``, then by the pigeonhole principle the two match on at least one of any ``k + 1`` blocks.

1. Identical sets are deduplicated to one representative.
2. Sets of similar size form a *band* and get the same number of blocks. A block is identified by its *signature*, the
   XOR of the full hashes of its shingles, so that sparse blocks do not collide by chance.
3. The ``k + 1`` rarest signatures of each set are selected. Most sets have that many unique ones and are pruned here.
4. Sets with the same selected signature form a *bucket*. Each is compared with the bucket's *pivot*, its most
   representative member, which links a cluster of near-duplicates in linear time.
5. If a bucket still has many components (e.g. pages from one template), each set's *private* shingles are counted:
   those found in no other component. They bound its intersection with any set from another component. A set with too
   many is an *outlier* (the ``loner`` column). It can only match a smaller non-outlier, so outlier pairs are skipped.
6. Buckets that still span several components are searched in tiles of bounded size, for cross-component pairs only.

Every candidate pair must pass the Hamming bound and is then verified on the 64-bit hashes of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    asc_nulls_first,
    bit_count,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from halfstar.llm.arrays import (
    sizes_to_bounds,
    combine,
    factorize,
    from_lists,
    mix64,
    owners,
    slice_by_size,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_binary,
    to_lists,
)
from halfstar.llm.components import connected_components
from halfstar.llm.corpus import (
    Columns,
    Corpus,
    map_partitions,
    map_each_batch,
    materialize_small,
)
from halfstar.llm.repeats import (
    TEXT_BATCH_BYTES,
    Repeats,
    fingerprints,
    build_occurrences,
)
from halfstar.llm.words import Words
from halfstar.operators.lookup import flag_matches, lookup, split_by_possible_match
from halfstar.sources.scratch import materialize

BLOCK_TYPE = np.dtype("<u2")
BLOCKS_PER_WORD = 8 // BLOCK_TYPE.itemsize

# Approximate number of sets on each side of a tile, reduced if their sketches would exceed TILE_BYTES.
TILE_SETS = 256
TILE_BYTES = 2 << 20

# Up to this many members outside a bucket's largest component, comparing pairs is cheaper than counting private shingles.
FEW_CANDIDATES_THRESHOLD = 16

# Used only to size the buckets in which signatures are counted.
BYTES_PER_SIGNATURE = 10

_TILE_KEYS = ("band", "signature", "low", "high")


@dataclass(frozen=True)
class SketchConfig:
    """Settings for shingling texts and sketching the resulting sets. Band ``b`` holds sets of up to ``2**b`` shingles."""

    shingle_words: int
    threshold: Fraction

    def tolerance(self, size):
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def within_reach(self, difference, total_size):
        """Return whether two sets with this symmetric difference and combined size meet the similarity threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def n_blocks(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's block count: 1.5 times the pigeonhole minimum, so a set can skip its frequent blocks."""
        return (
            -(-3 * (self.tolerance(1 << bands) + 1) // (2 * BLOCKS_PER_WORD))
            * BLOCKS_PER_WORD
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles, and their per-text bounds."""
        words = Words.of(texts, lower=True)
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.shingle_words + 1, 1), 0
        )
        rows = owners(sizes_to_bounds(counts))
        starts = concat_ranges(words.bounds[:-1], counts)
        # Zero-pad each text so that a short text still produces one full shingle.
        padded = np.insert(
            words.hashes, np.repeat(words.bounds[1:], self.shingle_words), 0
        )
        hashes = padded
        for offset in range(1, self.shingle_words):
            hashes = combine(hashes[:-1], padded[offset:])
        hashes = hashes[starts + rows * self.shingle_words]
        _, distinct = factorize(combine(hashes, rows))
        return hashes[distinct], sizes_to_bounds(
            np.bincount(rows[distinct], minlength=len(texts))
        )

    def sketch(self, shingles: np.ndarray, bounds: np.ndarray) -> Sketches:
        """Sketch each set for its own band and for every higher band that could contain a similar set."""
        sizes = np.diff(bounds)
        min_band, max_band = (
            np.frexp(size - 1)[1].astype(np.int64)
            for size in (sizes, sizes + self.tolerance(sizes))
        )
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        rows = owners(sizes_to_bounds(n_bands))
        bands = concat_ranges(min_band, n_bands)
        n_blocks = self.n_blocks(bands)
        block_bounds = sizes_to_bounds(n_blocks)

        hashes = shingles[concat_ranges(bounds[rows], sizes[rows])]
        blocks = (hashes >> 33).astype(np.int64) * np.repeat(
            n_blocks, sizes[rows]
        ) >> 31
        blocks += np.repeat(block_bounds[:-1], sizes[rows])
        return Sketches(rows, bands, block_bounds, hashes, blocks)


@dataclass(frozen=True)
class Sketches:
    """Sketch ``i`` represents set ``rows[i]`` in band ``bands[i]``. Shingle ``hashes[j]`` maps to block ``blocks[j]``."""

    rows: np.ndarray
    bands: np.ndarray
    block_bounds: np.ndarray
    hashes: np.ndarray
    blocks: np.ndarray

    def bits(self) -> pa.ListArray:
        bitmasks = 1 << (self.hashes % (8 * BLOCK_TYPE.itemsize)).astype(BLOCK_TYPE)
        return to_lists(
            self._parity(bitmasks).view(np.int64), self.block_bounds // BLOCKS_PER_WORD
        )

    def signatures(self) -> np.ndarray:
        return combine(
            self._parity(self.hashes),
            concat_ranges(self.bands << 40, np.diff(self.block_bounds)),
        )

    def _parity(self, values: np.ndarray) -> np.ndarray:
        parity = np.zeros(self.block_bounds[-1], values.dtype)
        np.bitwise_xor.at(parity, self.blocks, values)
        return parity


class JaccardJoin:
    """Links documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle produces one shingle,
    and long texts are not truncated. A text that is null or has no words has an empty set and matches nothing. Empty
    input returns no rows. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Other columns are ignored.

    ``comparisons.value`` counts the pairs examined by the tiled search.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_sets: int = TILE_SETS,
    ):
        if shingle_words < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be from 0.001 to 1"
            )
        self.corpus = Corpus.of(docs)
        self.sketching = SketchConfig(
            shingle_words, Fraction(threshold).limit_denominator(10_000)
        )
        self.tile_sets = tile_sets
        self.comparisons = docs.sparkSession.sparkContext.accumulator(0)

    @cached_property
    def membership(self) -> DataFrame:
        """Each document's ``doc_id``, ``n_shingles`` and ``set_id`` (the minimum id with the same non-empty set)."""
        schema = "doc_id long, n_shingles long, digest binary"
        digests = materialize(
            map_each_batch(
                self.corpus.rows,
                partial(_summarize_shingle_sets, self.sketching),
                schema,
                TEXT_BATCH_BYTES,
            )
        )
        groups = digests.where("n_shingles > 0").groupBy("digest")
        duplicates = materialize_small(
            groups.agg(F.min("doc_id").alias("first"), count("*").alias("n")).where(
                "n > 1"
            )
        )
        set_id = coalesce("first", "doc_id").alias("set_id")
        return materialize(
            lookup(digests, duplicates, ["digest"]).select(
                "doc_id", "n_shingles", set_id
            )
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` (its connected component's minimum id) and ``set_id``."""
        pivot = max_by("set_id", struct("typicality", bitwise_not("set_id"))).alias(
            "pivot"
        )
        pivots = materialize_small(self._buckets.groupBy("signature").agg(pivot))
        non_pivots = lookup(self._buckets, pivots, ["signature"]).where(
            "set_id != pivot"
        )
        pivot_edges = self._verified(
            non_pivots.select(
                "band", col("pivot").alias("left"), col("set_id").alias("right")
            )
        )
        components = connected_components(pivot_edges)

        # Each pivot has already been compared with its whole bucket, so only non-pivot pairs remain.
        extra_edges = self._verified(
            self._close_pairs(_with_component(non_pivots, components))
        )
        if not extra_edges.isEmpty():
            components = connected_components(
                components.toDF("left", "right").union(
                    extra_edges.select("left", "right")
                )
            )
        labelled = _with_component(self.membership, components)
        return labelled.select(
            "doc_id", "n_shingles", col("component").alias("component_id"), "set_id"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets, as ``left < right`` with their ``similarity``; see ``membership``.

        The number of pairs is quadratic in the size of a near-duplicate cluster, a cost that ``components`` avoids.
        """
        return self._verified(
            self._close_pairs(self._buckets.withColumn("component", col("set_id")))
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        """Each set's ``k + 1`` rarest signatures, filtered to those shared with another set."""
        sketching, corpus = self.sketching, self.corpus
        repeats = Repeats.in_texts(
            corpus,
            partial(_compute_signatures, sketching),
            corpus.n_bytes // BYTES_PER_SIGNATURE,
        )
        schema = "set_id long, band int, n_unique long, signatures array<long>"
        shared = repeats.per_document(
            partial(_find_shared_signatures, sketching), schema
        )
        numerator, denominator = sketching.threshold.as_integer_ratio()
        quota = expr(
            f"n_shingles * {denominator - numerator} div {numerator} + 1 - n_unique"
        )
        candidates = shared.join(
            self.membership.where("doc_id = set_id"), "set_id"
        ).where(quota > 0)
        signature = explode("signatures").alias("signature")
        set_signatures = materialize(
            candidates.select("set_id", "band", quota.alias("quota"), signature)
        )
        repeats.discard()

        counts = materialize_small(
            set_signatures.groupBy("signature").count().where("count > 1")
        )
        set_window = Window.partitionBy("set_id", "band")
        rank = row_number().over(
            set_window.orderBy(asc_nulls_first("count"), "signature")
        )
        selected = (
            lookup(set_signatures, counts, ["signature"])
            .withColumn("rank", rank)
            .where("rank <= quota AND count > 1")
        )
        # A set that shares more of its selected signatures is closer to the others, so it links more of them as a pivot.
        return materialize_small(
            selected.select(
                "signature",
                "band",
                "set_id",
                count("*").over(set_window).alias("typicality"),
            )
        )

    @cached_property
    def _sketches(self) -> DataFrame:
        """The sketches and shingles of the sets that belong to at least one bucket."""
        member_ids = materialize_small(
            self._buckets.select(col("set_id").alias("doc_id")).distinct()
        )
        candidates, _ = split_by_possible_match(self.corpus.rows, member_ids, "doc_id")
        texts = candidates.join(member_ids, "doc_id")
        schema = (
            "set_id long, band int, size long, sketch array<long>, shingles array<long>"
        )
        sketches = map_each_batch(
            texts, partial(_sketch_rows, self.sketching), schema, TEXT_BATCH_BYTES
        )
        # Use a sort-merge join: near-duplicates compress so well that file size could wrongly trigger a broadcast.
        return materialize(sketches).hint("merge")

    def _close_pairs(self, members: DataFrame) -> DataFrame:
        """Return the cross-component pairs within each bucket that pass the Hamming bound.

        A bucket's largest component is split into chunks numbered from -1 down, and the rest into chunks from 0 up. A
        tile pairs a non-negative chunk with an equal or lower one, so the largest component is never self-joined.
        """
        members = materialize_small(
            members.select("signature", "band", "set_id", "component")
        )
        buckets = _find_unresolved_buckets(members)
        needs_pruning = col("n_outside") > min(FEW_CANDIDATES_THRESHOLD, self.tile_sets)
        if not buckets.where(needs_pruning).isEmpty():
            unresolved = materialize_small(
                lookup(members, buckets, ["signature", "band"]).dropna(
                    subset="n_outside"
                )
            )
            unpruned = unresolved.where(~needs_pruning).select(members.columns)
            members = materialize_small(
                unpruned.unionByName(
                    self._hopeful(unresolved.where(needs_pruning)).select(
                        members.columns
                    )
                )
            )
            buckets = _find_unresolved_buckets(members)

        sketch_bytes = self.sketching.n_blocks(np.arange(42)) * BLOCK_TYPE.itemsize
        chunk_size = lit(
            np.clip(TILE_BYTES // sketch_bytes, 1, self.tile_sets).tolist()
        )[col("band")]
        n_inside_chunks, n_outside_chunks = (
            ceil(col(name) / chunk_size) for name in ("n_inside", "n_outside")
        )
        set_hash = xxhash64("set_id")
        chunk = col("chunk")
        other_chunk = col("other")
        in_largest = col("component").eqNullSafe(col("largest"))
        assigned_chunk = when(
            in_largest, -1 - pmod(set_hash, n_inside_chunks)
        ).otherwise(pmod(set_hash, n_outside_chunks))
        replicated = (
            lookup(members, buckets, ["signature", "band"])
            .dropna(subset="n_outside")
            .join(self._sketches.drop("shingles"), ["set_id", "band"])
            .withColumn("chunk", assigned_chunk)
            .withColumn(
                "other",
                explode(
                    sequence(
                        when(chunk < 0, 0).otherwise(-n_inside_chunks),
                        n_outside_chunks - 1,
                    )
                ),
            )
        )
        tile_cols = [
            least(chunk, other_chunk).alias("low"),
            greatest(chunk, other_chunk).alias("high"),
        ]
        component_cols = [
            zeroifnull("component").alias("component"),
            isnull("component").cast("int").alias("loner"),
        ]
        tiles = replicated.select(
            "band",
            "signature",
            *tile_cols,
            "chunk",
            "set_id",
            *component_cols,
            "size",
            "sketch",
        )
        sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "chunk"
        )
        search = partial(_search_tiles, self.sketching, self.comparisons)
        return map_partitions(sorted_tiles, search, "band int, left long, right long")

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Prune members whose private shingles rule out a match. Outliers not in the largest component get a null one.

        A set's ``reach`` is the size of the largest set it could match using only its shared shingles. The smaller set
        of a matching pair needs a ``reach`` of at least the larger's size, and hence its own. An outlier's is lower.
        """
        sets = materialize_small(
            members.groupBy("set_id", "component").agg(F.min("band").alias("band"))
        )
        shingle = explode("shingles").alias("shingle")
        shingles = sets.join(self._sketches, ["set_id", "band"]).select(
            "set_id", "component", "size", shingle
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component") == F.max("component")).alias("private")
        )
        flagged = flag_matches(
            shingles,
            materialize(shingle_flags.where("NOT private")),
            ["shingle"],
            "shared",
        )
        numerator, denominator = self.sketching.threshold.as_integer_ratio()
        max_match_size = expr(
            f"count_if(shared) * {denominator + numerator} div {numerator} - size AS reach"
        )
        member_stats = materialize_small(
            members.join(
                flagged.groupBy("set_id", "size").agg(max_match_size).hint("merge"),
                "set_id",
            )
        )

        is_outlier = col("reach") < col("size")
        inliers_by_bucket = member_stats.where(~is_outlier).groupBy("signature")
        size_limits = materialize_small(
            inliers_by_bucket.agg(
                F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
            )
        )
        in_range = expr("reach >= least_size AND size <= most_reach")
        candidates = lookup(member_stats, size_limits, ["signature"]).where(
            ~is_outlier | in_range
        )
        return candidates.withColumn(
            "component",
            when(~is_outlier | expr("component = largest"), col("component")),
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        by_pair = candidates.groupBy(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        pairs = by_pair.agg(F.min("band").alias("band"))
        for side in ("left", "right"):
            renames = {"set_id": side} | {
                name: f"{side}_{name}" for name in ("size", "sketch", "shingles")
            }
            pairs = pairs.join(
                self._sketches.withColumnsRenamed(renames), [side, "band"]
            )

        total_size = col("left_size") + col("right_size")
        xor_bit_counts = zip_with(
            "left_sketch",
            "right_sketch",
            lambda left, right: bit_count(left.bitwiseXOR(right)),
        )
        hamming = aggregate(
            xor_bit_counts, lit(0).cast("long"), lambda acc, n_bits: acc + n_bits
        )
        overlap = F.size(array_intersect("left_shingles", "right_shingles")).cast(
            "long"
        )
        overlap_if_close = when(
            self.sketching.within_reach(hamming, total_size), overlap
        )
        pair_stats = pairs.select(
            "left", "right", total_size.alias("total"), overlap_if_close.alias("common")
        )
        total_size = col("total")
        overlap = col("common")
        matches = materialize_small(pair_stats).where(
            self.sketching.within_reach(total_size - 2 * overlap, total_size)
        )
        return matches.select(
            "left", "right", (overlap / (total_size - overlap)).alias("similarity")
        )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets, with the ``largest`` component and the member counts inside and outside it."""
    component_stats = members.groupBy("signature", "band", "component").agg(
        count("*").alias("n"),
        *[bit_xor(xxhash64(lit(seed), "set_id")).alias(seed) for seed in ("x", "y")],
    )
    bucket_stats = component_stats.groupBy("signature", "band").agg(
        max_by("component", struct("n", "component")).alias("largest"),
        F.max("n").alias("n_inside"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        struct(bit_xor("x"), bit_xor("y")).alias("roster"),
    )
    # Near-duplicates share many buckets, so deduplicate buckets that have the same members.
    rank = row_number().over(Window.partitionBy("band", "roster").orderBy("signature"))
    ranked = bucket_stats.where("n_outside > 0").withColumn("rank", rank)
    return materialize_small(ranked.where("rank = 1").drop("rank", "roster"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, components.withColumnRenamed("node", "set_id"), ["set_id"])
    return joined.withColumn("component", coalesce("component", "set_id"))


def _summarize_shingle_sets(sketching: SketchConfig, batch: pa.RecordBatch) -> Columns:
    shingles, bounds = sketching.shingles(batch["text"])
    digests = np.column_stack(
        [row_sums(shingles, bounds), row_sums(mix64(shingles), bounds)]
    )
    return (
        batch["doc_id"],
        np.diff(bounds),
        to_binary(digests.ravel(), 2 * np.arange(len(bounds))),
    )


def _compute_signatures(sketching: SketchConfig, batch: pa.RecordBatch) -> np.ndarray:
    sketches = sketching.sketch(*sketching.shingles(batch["text"]))
    n_blocks = np.diff(sketches.block_bounds)
    doc_ids = batch["doc_id"].to_numpy()[sketches.rows]
    return build_occurrences(
        np.repeat(doc_ids, n_blocks),
        np.repeat(sketches.bands, n_blocks),
        sketches.signatures(),
    )


def _find_shared_signatures(sketching: SketchConfig, records: np.ndarray) -> Columns:
    bounds = find_run_bounds(records["doc_id"], records["place"])
    doc_ids = records["doc_id"][bounds[:-1]]
    bands = records["place"][bounds[:-1]].astype(np.int64)
    n_unique = sketching.n_blocks(bands) - np.diff(bounds)
    is_candidate = n_unique <= sketching.tolerance(1 << bands)
    signatures = to_lists(fingerprints(records).astype(np.int64), bounds)
    return (
        doc_ids[is_candidate],
        bands[is_candidate],
        n_unique[is_candidate],
        signatures.filter(is_candidate),
    )


def _sketch_rows(sketching: SketchConfig, batch: pa.RecordBatch) -> Columns:
    shingles, bounds = sketching.shingles(batch["text"])
    sketches = sketching.sketch(shingles, bounds)
    rows = sketches.rows
    shingle_sets = to_lists(shingles.view(np.int64), bounds)
    return (
        batch["doc_id"].take(rows),
        sketches.bands,
        np.diff(bounds)[rows],
        sketches.bits(),
        shingle_sets.take(rows),
    )


def _search_tiles(
    sketching: SketchConfig, looked_at: Accumulator, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compare each row of a tile's high chunk with the preceding rows of its low chunk."""
    for tiles in _rebatch_by_tile(batches):
        columns = {
            name: tiles[name].to_numpy()
            for name in tiles.column_names
            if name != "sketch"
        }
        sketches = (
            from_lists(tiles["sketch"])[0].view(np.uint64).reshape(len(tiles), -1)
        )
        bounds = find_run_bounds(*[columns[name] for name in _TILE_KEYS])
        starts = np.repeat(bounds[:-1], np.diff(bounds))
        n_low = np.repeat(
            row_sums(columns["chunk"] == columns["low"], bounds), np.diff(bounds)
        )
        n_comparisons = np.minimum(np.arange(len(tiles)) - starts, n_low) * (
            columns["chunk"] == columns["high"]
        )
        looked_at.add(int(n_comparisons.sum()))
        for row_slice in slice_by_size(n_comparisons, TILE_BYTES // sketches[0].nbytes):
            rows = np.repeat(
                np.arange(row_slice.start, row_slice.stop), n_comparisons[row_slice]
            )
            pairs = np.stack(
                [rows, concat_ranges(starts[row_slice], n_comparisons[row_slice])]
            )
            pairs = pairs[
                :,
                np.not_equal(*columns["component"][pairs])
                | np.not_equal(*columns["loner"][pairs]),
            ]
            hamming = np.bitwise_count(
                np.bitwise_xor(*sketches.take(pairs, axis=0))
            ).sum(axis=1, dtype=np.int64)
            pairs = pairs[
                :, sketching.within_reach(hamming, columns["size"][pairs].sum(axis=0))
            ]
            yield columns["band"][pairs[0]], *columns["set_id"][pairs]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that each batch contains complete tiles from a single band."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_bounds(
            *[combined[name].to_numpy() for name in _TILE_KEYS]
        )[-2]
        band_bounds = find_run_bounds(combined["band"].to_numpy()[:last_tile_start])
        yield from (
            combined[start:end] for start, end in zip(band_bounds, band_bounds[1:])
        )
        pending = [combined[last_tile_start:]]
    yield from pending
