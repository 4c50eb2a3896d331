"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

The alphabet consists of lowercase letters and a word boundary symbol for all other characters. An n-gram of four 16-bit
symbols is packed into a 64-bit integer, with the last symbol in the lowest bits. N-grams never span multiple words.

The interpolation is stored in additive form. Each symbol has a base cost of 16 bits. At each order, a known context
adds the cost of its backoff weight, and a known n-gram subtracts the bits saved by its own count. Every *entry* is
therefore independent, so the arrays can be range-partitioned by hash into *shards*. Spark estimates all entries, and
the shards are only collected by callers that have checked their size.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    rint,
    sequence,
    shiftrightunsigned,
)

from halfstar.llm.arrays import (
    sizes_to_bounds,
    combine,
    factorize,
    find_sorted,
    from_binary,
    mix64,
    owners,
    row_sums,
    find_run_bounds,
    to_binary,
)
from halfstar.llm.blocks import TextBlocks
from halfstar.llm.corpus import (
    Columns,
    map_partitions,
    map_each_batch,
    map_groups,
    iter_sorted_groups,
    materialize_small,
    text_column,
)
from halfstar.llm.words import Words, encode_utf8
from halfstar.operators.lookup import lookup

ORDER = 4
SYMBOL_BITS = 16
BOUNDARY_SYMBOL = 0

# Costs are fixed-point integers at this scale, so sums are exact regardless of order.
COST_UNITS_PER_BIT = 1 << 20

SHARD_BYTES = 16 << 20
ENTRY_BYTES = 12
MODEL_OVERHEAD_BYTES = 1024

Alphabet = Callable[[], np.ndarray]

# An n-gram entry's slot is its order; a context entry's slot is its order plus ORDER.
_SLOTS = np.arange(1, 2 * ORDER + 1)[:, None]
_MASKS = np.array(
    [(1 << SYMBOL_BITS * order) - 1 for order in range(1, ORDER + 1)], np.uint64
)[:, None]
_ARRAYS_SCHEMA = "shard long, lang string, hashes binary, costs binary"
_REQUESTS_SCHEMA = "block long, shard long, hashes binary"


@cache
def categories() -> np.ndarray:
    """Return the Unicode category of every code point, such as ``b"Lu"``."""
    planes = (
        range(start, start + 0x10000) for start in range(0, sys.maxunicode, 0x10000)
    )
    names = ("".join(map(unicodedata.category, map(chr, plane))) for plane in planes)
    return np.frombuffer("".join(names).encode(), "S2")


@cache
def in_categories(initials: bytes) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with one of the given letters."""
    return np.isin(categories().view(np.uint8)[::2], list(initials))


@cache
def symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters that do not fit in 16 bits share the Unicode surrogate range."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    remapped = np.where(code_points > 0xFFFF, 0xD800 + code_points % 0x800, code_points)
    return np.where(in_categories(b"LM"), remapped, BOUNDARY_SYMBOL).astype(np.uint16)


@cache
def compact_symbol_table() -> np.ndarray:
    """Map code points to 59 symbols to bound model size: the boundary, a to z, and 32 buckets for other letters."""
    symbols = symbol_table()
    return np.where(symbols > 0x7F, 0x80 + symbols % 32, symbols).astype(np.uint16)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each string's bounds. Nulls are treated as empty strings."""
    code_points = np.frombuffer(
        encode_utf8(strings)[0].decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_bounds(pc.utf8_length(strings).fill_null(0).to_numpy())


def from_code_points(code_points: np.ndarray, bounds: np.ndarray) -> pa.Array:
    byte_lengths = (
        np.ones(len(code_points), np.uint8)
        + (code_points > 0x7F)
        + (code_points > 0x7FF)
        + (code_points > 0xFFFF)
    )
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return to_binary(data, sizes_to_bounds(byte_lengths)[bounds]).view(pa.string())


def extract_ngrams(
    strings: pa.Array, alphabet: Alphabet = symbol_table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and each word end, and the bounds of each string's n-grams."""
    code_points, bounds = to_code_points(
        pc.binary_join_element_wise(pc.utf8_lower(strings), "", " ")
    )
    ngrams = symbols = alphabet()[code_points].astype(np.uint64)
    in_word = symbols[:-1] != BOUNDARY_SYMBOL
    for _ in range(ORDER - 1):
        history = (ngrams[:-1] << SYMBOL_BITS) * in_word
        ngrams = symbols.copy()
        ngrams[1:] |= history
    valid_indices = np.flatnonzero(ngrams)
    return ngrams[valid_indices], np.searchsorted(valid_indices, bounds)


@dataclass(frozen=True)
class CharacterModel:
    """A full or partial model of one language: sorted entry hashes and their costs, with a trailing 0 for misses."""

    hashes: np.ndarray
    entry_costs: np.ndarray

    @classmethod
    def untrained(cls) -> CharacterModel:
        return cls(np.empty(0, np.uint64), np.zeros(1, np.int32))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.entry_costs[find_sorted(self.hashes, hashes.ravel())].reshape(
            hashes.shape
        )

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``-log2 P(last symbol | context)`` for each n-gram, scaled by ``COST_UNITS_PER_BIT``."""
        return _gram_costs(self[_entry_hashes(ngrams)])


class NgramBatch:
    """The n-grams of a batch of texts, deduplicated so that each word, n-gram and entry is processed once.

    ``entries`` holds the sorted hashes of all entries needed to score the texts. ``lengths`` holds each text's symbol
    count, or 0 if it has no letters.
    """

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self._word_codes, first_indices = factorize(words.hashes)
        self._word_bounds = words.bounds
        distinct_words = words.strings(first_indices)
        ngrams, self._gram_bounds = extract_ngrams(distinct_words)
        self._gram_codes, first_indices = factorize(ngrams)
        self.entries, self._entry_codes = np.unique(
            _entry_hashes(ngrams[first_indices]), return_inverse=True
        )

        code_points, code_point_bounds = to_code_points(distinct_words)
        has_letter = (
            self._per_text(in_categories(b"L")[code_points], code_point_bounds) > 0
        )
        self.lengths = self._per_text(ngrams > 0, self._gram_bounds) * has_letter

    def bits(self, model: CharacterModel) -> np.ndarray:
        """Return each text's total cost in bits under the given model."""
        costs = _gram_costs(model[self.entries][self._entry_codes])
        return (
            self._per_text(costs[self._gram_codes], self._gram_bounds)
            / COST_UNITS_PER_BIT
        )

    def _per_text(self, values: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        return row_sums(
            row_sums(values, word_bounds)[self._word_codes], self._word_bounds
        )


@dataclass(frozen=True)
class CharacterModels:
    """Models for any number of languages, materialized as a table with one row of arrays per shard and language."""

    arrays: DataFrame
    n_languages: int
    n_shards: int
    n_bytes: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        alphabet: Alphabet = symbol_table,
        shard_bytes: int = SHARD_BYTES,
    ) -> CharacterModels:
        """Train a model for each ``lang`` whose texts contain letters, using every n-gram of every row."""
        labeled_docs = docs.select(text_column(), col("lang").cast("string")).dropna()
        partial_counts = map_each_batch(
            labeled_docs,
            partial(_count_ngrams, alphabet),
            "lang string, gram long, n long",
        )
        entries = materialize_small(
            _build_kneser_ney_entries(
                materialize_small(
                    partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
                )
            )
        )
        n_entries, n_languages = entries.agg(count("*"), count_distinct("lang")).first()
        n_bytes = ENTRY_BYTES * n_entries + MODEL_OVERHEAD_BYTES * n_languages
        n_shards = max(1, math.ceil(n_bytes / shard_bytes))
        hashed = map_each_batch(
            entries,
            partial(_hash_entries, n_shards),
            "shard long, lang string, hash long, cost int",
        )
        return cls(
            materialize_small(
                map_groups(hashed, ["shard"], _pack_shard, _ARRAYS_SCHEMA)
            ),
            n_languages,
            n_shards,
            n_bytes,
        )

    def collect(self) -> dict[str, CharacterModel]:
        """Collect all models to the driver, where they occupy ``n_bytes`` of memory."""
        return assemble_models(self.arrays.toArrow())

    def excerpts(self, blocks: TextBlocks) -> DataFrame:
        """Return the entries needed to score each ``block``, in the same row format as ``arrays``.

        Each block requests from each shard the hashes in that shard's range. Shards are replicated until their total
        size matches that of the texts, and each replica serves its share of the blocks sequentially, so frequent
        n-grams do not become hot keys.
        """
        n_replicas = max(
            1, min(blocks.n_blocks, blocks.n_bytes // max(self.n_bytes, 1))
        )
        requests = map_groups(
            blocks.rows,
            ["block"],
            partial(_build_lookup_requests, self.n_shards),
            _REQUESTS_SCHEMA,
        )
        salted_requests = requests.withColumn("copy", col("block") % n_replicas)
        replicas = self.arrays.withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        combined = replicas.unionByName(salted_requests, allowMissingColumns=True)
        keyed = combined.withColumn("copy", col("shard") * n_replicas + col("copy"))
        sorted_rows = keyed.repartition("copy").sortWithinPartitions(
            "copy", asc_nulls_first("block")
        )
        return map_partitions(
            sorted_rows, _serve_lookup_requests, f"block long, {_ARRAYS_SCHEMA}"
        )


def assemble_models(arrays: pa.Table) -> dict[str, CharacterModel]:
    """Concatenate each language's shards into a model. The result is ordered by language name."""
    arrays = arrays.sort_by([("lang", "ascending"), ("shard", "ascending")])
    hashes, bounds = from_binary(arrays["hashes"].combine_chunks(), np.uint64)
    costs, _ = from_binary(arrays["costs"].combine_chunks(), np.int32)
    languages = arrays["lang"].combine_chunks().dictionary_encode()
    spans = pairwise(bounds[find_run_bounds(languages.indices.to_numpy())])
    return {
        lang: CharacterModel(
            hashes[start:end].copy(), np.append(costs[start:end], np.int32(0))
        )
        for lang, (start, end) in zip(languages.dictionary.to_pylist(), spans)
    }


def _build_kneser_ney_entries(counts: DataFrame) -> DataFrame:
    """Compute Kneser-Ney entries as ``lang, slot, key, cost`` rows. A context or suffix has at most 65,536 n-grams."""
    levels = [counts.withColumn("slot", lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders use continuation counts (distinct preceding symbols) rather than raw frequencies.
        continuation_counts = (
            levels[-1]
            .groupBy("lang", _ngram_suffix(order).alias("gram"))
            .agg(count("*").alias("n"))
        )
        levels.append(continuation_counts.withColumn("slot", lit(order)))
    ngrams = materialize_small(reduce(DataFrame.union, levels))

    n = col("n")
    discount = col("discount")
    backoff_weight = col("weight")
    raw_discount = (count_if(n == 1) + 1) / (
        count_if(n == 1) + 2 * count_if(n == 2) + 2
    )
    clipped_discount = least(greatest(raw_discount, lit(0.1)), lit(0.9))
    discounts = materialize_small(
        ngrams.groupBy("lang", "slot").agg(clipped_discount.alias("discount"))
    )
    context = shiftrightunsigned("gram", SYMBOL_BITS)
    context_window = Window.partitionBy("lang", "slot", context)
    smoothing_cols = {
        "own": (n - discount) / F.sum(n).over(context_window),
        "weight": discount
        * count("*").over(context_window)
        / F.sum(n).over(context_window),
        "leads": col("gram") == F.min("gram").over(context_window),
    }
    ngrams = materialize_small(
        lookup(ngrams, discounts, ["lang", "slot"]).withColumns(smoothing_cols)
    )

    entries = [
        ngrams.where("leads").select(
            "lang", col("slot") + ORDER, context, _quantize_cost(backoff_weight)
        )
    ]
    lower_order_probs = None
    for order in range(1, ORDER + 1):
        level = ngrams.where(col("slot") == order).withColumn(
            "ending", _ngram_suffix(order - 1)
        )
        if lower_order_probs is None:
            level = level.withColumn("lower", lit(2.0**-SYMBOL_BITS))
        else:
            level = level.join(lower_order_probs.hint("merge"), ["lang", "ending"])
        backoff_prob = backoff_weight * col("lower")
        entries.append(
            level.select(
                "lang", "slot", "gram", _quantize_cost(1 + col("own") / backoff_prob)
            )
        )
        lower_order_probs = level.select(
            "lang",
            col("gram").alias("ending"),
            (col("own") + backoff_prob).alias("lower"),
        )
    return reduce(DataFrame.union, entries).toDF("lang", "slot", "key", "cost")


def _ngram_suffix(n_symbols: int) -> Column:
    return col("gram").bitwiseAND((1 << SYMBOL_BITS * n_symbols) - 1)


def _quantize_cost(factor: Column) -> Column:
    return rint(-log2(factor) * COST_UNITS_PER_BIT).cast("int")


def _entry_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Return one row of hashes per slot: first for the n-gram suffixes, then for their contexts."""
    suffixes = ngrams & _MASKS
    return combine(mix64(np.concatenate([suffixes, suffixes >> SYMBOL_BITS])), _SLOTS)


def _gram_costs(entry_costs: np.ndarray) -> np.ndarray:
    return entry_costs.sum(axis=0, dtype=np.int64) + SYMBOL_BITS * COST_UNITS_PER_BIT


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> 33).astype(np.int64) * n_shards >> 31


def _count_ngrams(alphabet: Alphabet, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    labels = batch["lang"].dictionary_encode()
    lang_ids = labels.indices.to_numpy()[words.rows]
    word_codes, first_indices = factorize(combine(words.hashes, lang_ids))
    ngrams, bounds = extract_ngrams(words.strings(first_indices), alphabet)
    word_indices = owners(bounds)
    lang_ids = lang_ids[first_indices][word_indices]
    ngram_codes, first_indices = factorize(combine(mix64(ngrams), lang_ids))
    counts = np.bincount(ngram_codes, np.bincount(word_codes)[word_indices]).astype(
        np.int64
    )
    return (
        labels.dictionary.take(lang_ids[first_indices]),
        ngrams[first_indices].view(np.int64),
        counts,
    )


def _hash_entries(n_shards: int, batch: pa.RecordBatch) -> Columns:
    hashes = combine(
        mix64(batch["key"].to_numpy().view(np.uint64)), batch["slot"].to_numpy()
    )
    return (
        _assign_shards(hashes, n_shards),
        batch["lang"],
        hashes.view(np.int64),
        batch["cost"],
    )


def _pack_shard(shard: pa.RecordBatch) -> Columns:
    hashes = shard["hash"].to_numpy().view(np.uint64)
    lang_ids = shard["lang"].dictionary_encode().indices.to_numpy()
    sort_indices = np.lexsort((hashes, lang_ids))
    bounds = find_run_bounds(lang_ids[sort_indices])
    first_rows = shard.take(sort_indices[bounds[:-1]])
    packed = to_binary(hashes[sort_indices], bounds), to_binary(
        shard["cost"].to_numpy()[sort_indices], bounds
    )
    return first_rows["shard"], first_rows["lang"], *packed


def _build_lookup_requests(n_shards: int, block: pa.RecordBatch) -> Columns:
    hashes = NgramBatch(block["text"]).entries
    shards = _assign_shards(hashes, n_shards)
    bounds = find_run_bounds(shards)
    return (
        np.full(len(bounds) - 1, block["block"][0].as_py()),
        shards[bounds[:-1]],
        to_binary(hashes, bounds),
    )


def _serve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for replica in iter_sorted_groups(batches, "copy"):
        entries_by_lang = {}
        for row in (row for batch in replica for row in batch.to_pylist()):
            hashes = np.frombuffer(row["hashes"], np.uint64)
            if row["block"] is None:
                entries_by_lang[row["lang"]] = hashes, np.frombuffer(
                    row["costs"], np.int32
                )
                continue
            responses = []
            for lang, (model_hashes, costs) in entries_by_lang.items():
                indices = find_sorted(model_hashes, hashes)
                if len(matches := indices[indices >= 0]):
                    responses.append(
                        (
                            row["block"],
                            row["shard"],
                            lang,
                            model_hashes[matches].tobytes(),
                            costs[matches].tobytes(),
                        )
                    )
            if responses:
                yield [list(column) for column in zip(*responses)]
