"""Align the output of two tokenizers on the same texts for cross-vocabulary distillation.

Each token ends at a byte offset. End offsets shared by both tokenizers split the two id sequences into *groups* that
decode to the same bytes. Within a group, tokens with overlapping byte ranges are *linked*. Corpus-wide link counts
identify each token's best match in the other vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, zeroifnull
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    sizes_to_bounds,
    from_binary,
    owners,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_binary,
)
from halfstar.llm.corpus import (
    Columns,
    annotate,
    map_partitions,
    map_each_batch,
    quoted_col,
    unique_column_name,
)
from halfstar.llm.encoding import Encoder
from halfstar.operators.lookup import lookup, sized
from halfstar.sources.scratch import materialize

# Keep batches small: alignment uses about 50x the text size in memory, and its hash table should fit in the CPU cache.
TEXT_BATCH_BYTES = 256 << 10

# Maximum number of id pairs (17 bytes each) to broadcast. Larger tables are joined to the links instead.
MAX_BROADCAST_PAIRS = 2_000_000

# Number of links a task buffers before emitting partial counts to Spark.
COUNTING_BATCH_LINKS = 4 << 20

_SCORES_SCHEMA = "n_best long, count_sum long"


class GroupFormat(NamedTuple):
    """Output format for groups: ``compute`` maps the four ``GROUP_LISTS`` columns to the columns in ``schema``."""

    compute: Callable[..., Columns]
    schema: str


GROUP_LISTS = GroupFormat(
    lambda *columns: columns,
    "ids_a binary, ids_b binary, group_sizes_a binary, group_sizes_b binary",
)


class Tokens(NamedTuple):
    """A tokenized batch: token ids, per-text bounds, and each token's end offset in the concatenated texts."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> Tokens:
        """Return a copy in which texts not selected by ``text_mask`` have no tokens."""
        token_mask = np.repeat(text_mask, np.diff(self.bounds))
        sizes = np.diff(self.ends, prepend=0)[token_mask]
        return Tokens(
            self.ids[token_mask],
            sizes_to_bounds(np.diff(self.bounds) * text_mask),
            np.cumsum(sizes),
        )


@dataclass(frozen=True)
class AlignmentGroups:
    """Aligned token groups. Group ``g`` spans tokens ``cuts_a[g]:cuts_a[g + 1]`` of ``a``, and likewise for ``b``."""

    a: Tokens
    b: Tokens
    cuts_a: np.ndarray
    cuts_b: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> AlignmentGroups:
        """Find groups with a hash join on end offsets, building on ``b`` and probing with ``a`` in sorted order."""
        index_in_b = pc.index_in(a.ends, pa.array(b.ends)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(index_in_b >= 0)
        return cls(
            a, b, np.append(0, matched + 1), np.append(0, index_in_b[matched] + 1)
        )

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in ``a`` and ``b`` of the overlapping token pairs in each group.

        A group's last tokens share an end offset. Every other token of ``a`` ends inside a token of ``b``, which also
        overlaps the next token of ``a``.
        """
        is_inner = np.ones(len(self.a.ids), bool)
        is_inner[self.cuts_a[1:] - 1] = False
        last_b = np.empty(len(is_inner), np.int64)
        last_b[~is_inner], last_b[is_inner] = self.cuts_b[1:] - 1, np.searchsorted(
            self.b.ends, self.a.ends[is_inner]
        )
        first_b = np.append(0, last_b + ~is_inner)[:-1]
        return owners(sizes_to_bounds(last_b - first_b + 1)), concat_ranges(
            first_b, last_b - first_b + 1
        )


class TokenAligner:
    """Aligns tokenizer ``a`` with ``b``. Both receive each text with a leading space, as SentencePiece would add."""

    def __init__(self, a: Encoder, b: Encoder):
        self.a, self.b = a, b
        self.size_a = a.vocabulary().size
        self.size_b = b.vocabulary().size
        self.pair_type = np.dtype(
            "<u4" if self.size_a * self.size_b <= 1 << 32 else "<i8"
        )

    def align(
        self,
        docs: DataFrame,
        keep: tuple[str, ...] = ("doc_id",),
        form: GroupFormat = GROUP_LISTS,
    ) -> DataFrame:
        """Return each row's ``keep`` columns, counts (``n_a``, ``n_b``, ``n_groups``, ``n_links``) and alignment arrays.

        The arrays are binary columns of little-endian 32-bit integers: ``ids_a`` and ``ids_b``; ``group_sizes_a`` and
        ``group_sizes_b``, the token count per group; and ``pair_links``, the link count per entry of ``pairs``.
        ``pairs`` holds the distinct id pairs in ascending order, encoded as ``id_a * size_b + id_b`` with dtype
        ``pair_type``. A custom ``form`` replaces the first four arrays before the task emits them.

        Texts that are null, empty, or do not round-trip exactly through both tokenizers have no tokens. Long texts are
        aligned in full, duplicate rows get identical results, and empty input produces no rows. Output columns
        overwrite ``keep`` columns of the same name.
        """
        schema = f"n_a long, n_b long, n_groups long, n_links long, {form.schema}, pairs binary, pair_links binary"
        return annotate(
            docs, partial(self._align, form), schema, keep, batch_bytes=TEXT_BATCH_BYTES
        )

    def _align(self, form: GroupFormat, texts: pa.Array) -> Columns:
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        ).fill_null("")
        (a, lossless_a), (b, lossless_b) = _tokenize(self.a, prefixed), _tokenize(
            self.b, prefixed
        )
        if not (lossless := lossless_a & lossless_b).all():
            a, b = a.of_texts(lossless), b.of_texts(lossless)
        groups = AlignmentGroups.of(a, b)
        group_bounds, (indices_a, indices_b) = (
            np.searchsorted(groups.cuts_a, a.bounds),
            groups.links(),
        )

        n_pairs = self.size_a * self.size_b
        link_keys = np.sort(
            ((owners(a.bounds) * self.size_a + a.ids) * self.size_b)[indices_a]
            + b.ids[indices_b]
        )
        run_bounds = find_run_bounds(link_keys)
        link_bounds = np.searchsorted(indices_a, a.bounds)
        pair_bounds = np.searchsorted(run_bounds, link_bounds)
        ids = [to_binary(tokens.ids, tokens.bounds) for tokens in (a, b)]
        sizes = [
            to_binary(np.diff(cuts).astype("<u4"), group_bounds)
            for cuts in (groups.cuts_a, groups.cuts_b)
        ]
        return (
            *map(np.diff, (a.bounds, b.bounds, group_bounds, link_bounds)),
            *form.compute(*ids, *sizes),
            to_binary(
                (link_keys[run_bounds[:-1]] % n_pairs).astype(self.pair_type),
                pair_bounds,
            ),
            to_binary(np.diff(run_bounds).astype("<u4"), pair_bounds),
        )


class LinkStatistics:
    """Corpus-wide token link statistics. Materializes ``aligned``, so drop any unneeded array columns first."""

    def __init__(
        self,
        aligner: TokenAligner,
        aligned: DataFrame,
        max_broadcast: int = MAX_BROADCAST_PAIRS,
    ):
        self.pair_type = aligner.pair_type
        self.size_b = aligner.size_b
        self.max_broadcast = max_broadcast
        self._row = unique_column_name(aligned, "row")
        self._aligned = materialize(
            aligned.withColumn(self._row, monotonically_increasing_id())
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Document frequency (``n_texts``) of each linked id pair. ``best`` flags the most frequent per ``id_a``."""
        pair_type = self.pair_type

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            buffer = [np.empty(0, pair_type)]
            for batch in batches:
                buffer.append(from_binary(batch["pairs"], pair_type)[0])
                if sum(map(len, buffer)) > COUNTING_BATCH_LINKS:
                    yield np.unique(np.concatenate(buffer), return_counts=True)
                    del buffer[1:]
            yield np.unique(np.concatenate(buffer), return_counts=True)

        partial_counts = map_partitions(
            self._aligned.select("pairs"), count_pairs, "pair long, n long"
        )
        totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_texts"))
        pairs = totals.selectExpr(
            "pair",
            f"pair div {self.size_b} AS id_a",
            f"pair % {self.size_b} AS id_b",
            "n_texts",
        )
        # Each window partition has at most size_b rows, the size of the second vocabulary.
        is_best = col("n_texts") == F.max("n_texts").over(Window.partitionBy("id_a"))
        return materialize(pairs.withColumn("best", is_best))

    def scores(self) -> DataFrame:
        """Return the aligned rows with ``pairs`` and ``pair_links`` replaced by ``n_best`` and ``count_sum``.

        ``n_best`` counts the row's links whose pair is flagged ``best``, and ``count_sum`` sums ``n_texts`` over all
        its links. Tied pairs are all flagged ``best``, and duplicate rows are each counted.
        """
        base_df = self._aligned.drop("pairs", "pair_links", "n_best", "count_sum")
        if self.pair_counts.count() <= self.max_broadcast:
            return self._scored_in_place(base_df.drop(self._row).schema)
        scored_df = base_df.join(
            sized(materialize(self._joined_scores())), self._row, "left"
        ).drop(self._row)
        return scored_df.withColumns(
            {name: zeroifnull(name) for name in ("n_best", "count_sum")}
        )

    def _scored_in_place(self, passthrough_schema: StructType) -> DataFrame:
        table = (
            self.pair_counts.select("pair", "best", "n_texts").toArrow().sort_by("pair")
        )
        pair_type = self.pair_type
        arrays = (
            table["pair"].to_numpy().astype(pair_type),
            table["best"].to_numpy(),
            table["n_texts"].to_numpy(),
        )
        broadcast_stats = self._aligned.sparkSession.sparkContext.broadcast(arrays)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            (sorted_pairs, *metrics), (pairs, bounds) = (
                broadcast_stats.value,
                from_binary(batch["pairs"], pair_type),
            )
            indices = np.searchsorted(sorted_pairs, pairs)
            link_counts = from_binary(batch["pair_links"], "<i4")[0]
            return *batch.columns[2:], *[
                row_sums(metric[indices] * link_counts, bounds) for metric in metrics
            ]

        passthrough_cols = [
            quoted_col(name).alias(f"_{index}")
            for index, name in enumerate(passthrough_schema.names)
        ]
        schema = StructType(
            passthrough_schema.fields + StructType.fromDDL(_SCORES_SCHEMA).fields
        )
        return map_each_batch(
            self._aligned.select("pairs", "pair_links", *passthrough_cols),
            score_batch,
            schema,
        )

    def _joined_scores(self) -> DataFrame:
        pair_type = self.pair_type

        def explode_pairs(batch: pa.RecordBatch) -> Columns:
            pairs, bounds = from_binary(batch["pairs"], pair_type)
            return (
                batch[0].take(owners(bounds)),
                pairs,
                from_binary(batch["pair_links"], "<i4")[0],
            )

        links = map_each_batch(
            self._aligned.select(self._row, "pairs", "pair_links"),
            explode_pairs,
            "row long, pair long, n long",
        )
        links_with_stats = lookup(
            links, self.pair_counts.select("pair", "best", "n_texts"), ["pair"]
        )
        agg_exprs = "sum(if(best, n, 0)) AS n_best", "sum(n * n_texts) AS count_sum"
        return links_with_stats.groupBy(col("row").alias(self._row)).agg(
            *map(expr, agg_exprs)
        )


def _tokenize(encoder: Encoder, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return the tokenized texts and a mask of those whose tokens decode back to the exact input."""
    ids, bounds = encoder.encode(texts)
    decoded_bytes, offsets = from_binary(
        encoder.vocabulary().token_bytes.take(ids), np.uint8
    )
    lossless = pc.equal(
        to_binary(decoded_bytes, offsets[bounds]), texts.cast(pa.binary())
    )
    return Tokens(ids, bounds, offsets[1:]), lossless.to_numpy(zero_copy_only=False)
