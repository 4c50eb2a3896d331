"""Text quality filters based on count heuristics and on distribution distances from per-language profiles.

Each language profile has two reference histograms: character classes and most common words. A text is compared with
them by Jensen-Shannon distance. Thresholds are widened by the expected sampling noise, which is larger for short texts,
and a histogram comparison is skipped entirely for texts below its minimum length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    min_by,
    percentile,
    size,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    combine,
    spans_to_mask,
    factorize,
    find_sorted,
    owners,
    row_sums,
)
from halfstar.llm.blocks import MAX_BROADCAST_BYTES, TextBlocks
from halfstar.llm.characters import categories, to_code_points, in_categories
from halfstar.llm.corpus import (
    Columns,
    PassthroughColumns,
    annotate,
    map_each_batch,
    text_column,
)
from halfstar.llm.words import Words, byte_class, byte_class_mask, encode_utf8
from halfstar.operators.ranking import top_per_group
from halfstar.sources.scratch import materialize

MARKUP = "#*$%&|<>"
SENTENCE_MARKS = ".,;:'\"()-"
CHARACTER_CLASSES = (
    "other",
    "letter",
    "capital",
    "digit",
    "space",
    "line break",
    "sentence mark",
    "symbol",
    "markup",
)
COMMON_WORDS = 32
REPEAT_WINDOW = 8

# Class proportions are quantized to this many bins, so their exact median can be computed from a small histogram.
SHARE_BINS = 2000

# Memory overhead per language profile, in addition to 16 bytes per common word.
REFERENCE_OVERHEAD_BYTES = 1024

_IS_MARKUP = byte_class(f"[{MARKUP}]".encode())
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, nearest_lang string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distance thresholds range from 0 to 1 and are the values applied to very long texts."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.25
    max_word_distance: float = 0.25
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and common words (sorted by hash, then one bin for the rest)."""

    class_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """A materialized table of any size with one row per language, and the largest bin count of any word histogram."""

    rows: DataFrame
    n_languages: int
    word_bins: int

    @property
    def n_bytes(self) -> int:
        return self.n_languages * (16 * self.word_bins + REFERENCE_OVERHEAD_BYTES)


def fit_language_profiles(
    docs: DataFrame, common_words: int = COMMON_WORDS
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from all of its texts that contain words. Duplicate rows are all counted.

    Class proportions are medians across texts, which makes them robust to junk in the corpus. Word counts are pooled.
    """
    texts_df = docs.select(text_column(), col("lang").cast("string")).dropna()
    batch_counts = map_each_batch(
        texts_df,
        _count_classes_and_words,
        "lang string, character_class int, value long, n long",
    )
    counts = materialize(
        batch_counts.groupBy("lang", "character_class", "value").agg(
            F.sum("n").alias("n")
        )
    )
    share_counts = counts.where("character_class >= 0")
    word_counts = counts.where("character_class < 0")

    medians = share_counts.groupBy("lang", "character_class").agg(
        percentile("value", 0.5, col("n")).alias("median")
    )
    sorted_by_class = sort_array(collect_list(struct("character_class", "median")))
    class_medians = medians.groupBy("lang").agg(
        sorted_by_class["median"].alias("medians")
    )
    word_totals = word_counts.groupBy("lang").agg(F.sum("n").alias("all_words"))
    top_words = top_per_group(word_counts, ["lang"], [desc("n"), "value"], common_words)
    top_words_by_lang = top_words.groupBy("lang").agg(
        collect_list(struct("value", "n")).alias("common")
    )
    profiles_df = materialize(
        class_medians.join(word_totals, "lang").join(top_words_by_lang, "lang")
    )
    return LanguageProfiles(
        profiles_df,
        *profiles_df.agg(count("*"), zeroifnull(F.max(size("common"))) + 1).first(),
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: LanguageProfiles,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, counts, distances and pass/fail flag ``kept`` for every row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (markup characters), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in 8-grams that occur at least twice in the text).
    ``base_failed`` flags too few words or too many repeated words. Any other text is kept if both distances are within
    their thresholds for ``nearest_lang``, the best-matching language (ties are broken by name). The row's own ``lang``
    is ignored.

    Texts are never truncated. A null text is treated as empty and therefore fails. A distance is null if the text is
    too short to compare. Without profiles, only the count rules apply. Duplicate rows get identical results. Empty
    input produces no rows, and result columns replace any ``keep`` columns with the same name.

    Profiles totaling more than ``broadcast_bytes`` are compared in chunks of that size, with the same result.
    """
    result_columns = StructType.fromDDL(_QUALITY_SCHEMA).names
    schema = f"{_QUALITY_SCHEMA}, strain double"
    passthrough = PassthroughColumns(keep, result_columns)
    word_bins = profiles.word_bins
    texts_df = docs.select(*passthrough.hidden, text_column())
    if profiles.n_bytes <= broadcast_bytes:
        profiles_bc = docs.sparkSession.sparkContext.broadcast(
            _profiles_by_language(profiles.rows.toArrow())
        )
        result_df = annotate(
            texts_df,
            lambda texts: _evaluate_texts(texts, profiles_bc.value, word_bins, rules),
            schema,
            passthrough.aliases,
        )
    else:
        blocks = TextBlocks(texts_df)
        chunk_results = blocks.compare(
            blocks.for_each_block(profiles.rows),
            min(
                profiles.n_languages,
                math.ceil(profiles.n_bytes / max(broadcast_bytes, 1)),
            ),
            lambda chunk, texts: _evaluate_texts(
                texts, _profiles_by_language(chunk), word_bins, rules
            ),
            schema,
        )
        best_match = min_by(
            struct(*result_columns), struct("strain", "nearest_lang")
        ).alias("best")
        result_df = blocks.attach(
            chunk_results.dropna(subset="strain")
            .groupBy("digest")
            .agg(best_match)
            .select("digest", "best.*")
        )
    return result_df.select(*passthrough.restored, *result_columns)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (square root of the divergence in bits) of each row from ``reference``."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.maximum(
            _entropy((observed + reference) / 2)
            - (_entropy(observed) + _entropy(reference)) / 2,
            0,
        )
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's characters in each of the ``CHARACTER_CLASSES``."""
    code_points, bounds = to_code_points(texts)
    return _histograms(
        owners(bounds),
        _build_class_table()[code_points],
        len(texts),
        len(CHARACTER_CLASSES),
    )


def _profiles_by_language(table: pa.Table) -> dict[str, LanguageProfile]:
    profiles = {}
    for row in table.sort_by("lang").to_pylist():
        hashes, counts = zip(
            *sorted((word["value"] % 2**64, word["n"]) for word in row["common"])
        )
        medians = np.maximum(row["medians"], 0.5)
        word_counts = np.array([*counts, row["all_words"] - sum(counts)])
        profiles[row["lang"]] = LanguageProfile(
            medians / medians.sum(),
            np.array(hashes, np.uint64),
            word_counts / word_counts.sum(),
        )
    return profiles


def _evaluate_texts(
    texts: pa.Array,
    profiles: dict[str, LanguageProfile],
    word_bins: int,
    rules: QualityRules,
) -> Columns:
    """Return the quality columns plus ``strain``, the larger distance-to-threshold ratio for the nearest language."""
    words = Words.of(texts)
    class_counts = count_character_classes(texts)
    n_words = words.counts
    n_characters = class_counts.sum(axis=1)
    n_repeat_words = _count_repeated_words(words)
    data, byte_bounds = encode_utf8(texts)
    n_whitespace = np.diff(byte_bounds) - row_sums(
        words.ends - words.starts, words.bounds
    )
    n_symbols = row_sums(byte_class_mask(data, _IS_MARKUP), byte_bounds)
    n_dup_lines = [
        _count_duplicate_lines(data[start:end])
        for start, end in zip(byte_bounds, byte_bounds[1:])
    ]
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    base_columns = (
        n_words,
        n_characters - n_whitespace,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )
    if not profiles:
        return *base_columns, ~base_failed, *[pa.nulls(len(texts))] * 4

    thresholds = np.stack(
        [
            _adjust_threshold(
                rules.max_character_distance, len(CHARACTER_CLASSES), n_characters
            ),
            _adjust_threshold(rules.max_word_distance, word_bins, n_words),
        ]
    )
    is_comparable = np.stack(
        [
            n_characters >= rules.min_characters_to_compare,
            n_words >= rules.min_words_to_compare,
        ]
    )
    hashes = _hash_lowercase_words(words)
    codes, first_indices = factorize(hashes)
    nearest = np.zeros(len(texts), np.int64)
    best_ratio = np.full(len(texts), np.inf)
    best_distances = np.zeros(thresholds.shape)
    for index, profile in enumerate(profiles.values()):
        bins = find_sorted(profile.common_words, hashes[first_indices]) % len(
            profile.word_shares
        )
        word_counts = _histograms(
            words.rows, bins[codes], len(texts), len(profile.word_shares)
        )
        distances = np.stack(
            [
                jensen_shannon(class_counts, profile.class_shares),
                jensen_shannon(word_counts, profile.word_shares),
            ]
        )
        ratio = (distances * (is_comparable / thresholds)).max(axis=0)
        is_closer = ratio < best_ratio
        nearest[is_closer], best_ratio[is_closer], best_distances[:, is_closer] = (
            index,
            ratio[is_closer],
            distances[:, is_closer],
        )
    return (
        *base_columns,
        ~base_failed & (best_ratio <= 1),
        pa.array(list(profiles)).take(
            pa.array(nearest, mask=~is_comparable.any(axis=0))
        ),
        *[
            pa.array(distance, mask=~is_valid)
            for distance, is_valid in zip(best_distances, is_comparable)
        ],
        best_ratio,
    )


def _adjust_threshold(
    threshold: float, n_bins: int, sample_size: np.ndarray
) -> np.ndarray:
    """Widen a threshold by the expected divergence of a sample drawn from the reference distribution itself."""
    return np.sqrt(
        threshold**2 + (n_bins - 1) / (8 * math.log(2) * np.maximum(sample_size, 1))
    )


def _count_classes_and_words(batch: pa.RecordBatch) -> Columns:
    """Count texts by language, class and quantized proportion. Per-language word counts are emitted as class -1."""
    words = Words.of(batch["text"])
    labels = batch["lang"].dictionary_encode()
    class_counts = count_character_classes(batch["text"])[words.counts > 0]
    n_classes = len(CHARACTER_CLASSES)
    share_bins = np.rint(
        SHARE_BINS * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).astype(np.uint64)
    row_indices = np.concatenate(
        [np.repeat(np.flatnonzero(words.counts), n_classes), words.rows]
    )
    class_ids = np.concatenate(
        [np.tile(np.arange(n_classes), len(class_counts)), np.full(len(words), -1)]
    )
    values = np.concatenate([share_bins.ravel(), _hash_lowercase_words(words)])
    lang_ids = labels.indices.to_numpy()[row_indices]
    codes, first_indices = factorize(
        combine(values, lang_ids * (n_classes + 1) + class_ids)
    )
    return (
        labels.dictionary.take(lang_ids[first_indices]),
        class_ids[first_indices],
        values[first_indices].view(np.int64),
        np.bincount(codes),
    )


def _hash_lowercase_words(words: Words) -> np.ndarray:
    return Words(words.data.lower(), words.starts, words.ends, words.bounds).hashes


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    codes, _ = factorize(combine(hashes, words.rows[window_starts]))
    repeat_starts = window_starts[np.bincount(codes)[codes] > 1]
    return row_sums(
        spans_to_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    flat_indices = row_indices * n_bins
    flat_indices += bin_indices
    return np.bincount(flat_indices, minlength=n_rows * n_bins).reshape(n_rows, n_bins)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


@cache
def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Later entries override earlier ones."""
    class_selectors = {
        "letter": in_categories(b"LM"),
        "capital": categories() == b"Lu",
        "digit": in_categories(b"N"),
        "symbol": in_categories(b"PS"),
        "space": in_categories(b"Z"),
        "line break": list(b"\t\n\v\f\r"),
        "sentence mark": list(SENTENCE_MARKS.encode()),
        "markup": list(MARKUP.encode()),
    }
    table = np.zeros(len(categories()), np.uint8)
    for name, selector in class_selectors.items():
        table[selector] = CHARACTER_CLASSES.index(name)
    return table
