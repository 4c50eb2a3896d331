"""Score texts for toxicity after deobfuscating them.

The scorer is a noisy-or model: each distinct word in the deobfuscated text has an independent probability of making the
text toxic, so a slur has the same effect regardless of text length. A word takes the probability of its most reliable
feature. Its features are the word itself and its prefixes, which let the model generalise to inflected forms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    sha2,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.arrays import (
    sizes_to_bounds,
    factorize,
    find_sorted,
    mix64,
    owners,
    concat_ranges,
    to_lists,
)
from halfstar.llm.characters import CharacterModel, CharacterModels
from halfstar.llm.corpus import (
    Columns,
    annotate,
    map_each_batch,
    materialize_small,
    text_column,
)
from halfstar.llm.deobfuscation import ALPHABET, INFERRED_WORD_BREAK, deobfuscate_texts
from halfstar.llm.facts import MAX_BROADCAST_BYTES, LookupTable
from halfstar.llm.near_duplicates import JaccardJoin
from halfstar.llm.words import ALPHANUMERIC, Words, hash_spans
from halfstar.operators.lookup import HotKeys, lookup, split_by_possible_match, sized
from halfstar.sources.scratch import (
    ScratchFolder,
    get_current_scope,
    materialize,
    scratch_scope,
)

# Prefix lengths, in UTF-8 bytes, used as features. Only prefixes shorter than the word are included.
STEM_LENGTHS = range(4, 9)

# A feature is a candidate if its toxic rate exceeds the overall rate by this many standard errors.
MIN_Z_SCORE = 4.0
MIN_TOXIC_TEXTS = 2

EM_ITERATIONS = 12

# Subtracted from each feature's expected count in every EM iteration, so redundant features shrink to zero.
SPARSITY = 0.75

# Weights are rounded to multiples of this step so that their sums are exact regardless of row order.
WEIGHT_STEP = 2.0**-24

# Intercept feature, added once to every text during fitting. It accounts for toxicity that no word explains.
_BASE_FEATURE = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-or toxicity classifier.

    ``cues`` is a materialized table of each feature's hash (``key``), ``reliability`` and ``hazard``, defined as
    -log(1 - probability). ``base_hazard`` is the hazard of a text with no matching features. The size of
    ``characters`` is bounded by its small alphabet.
    """

    characters: CharacterModel
    cues: DataFrame
    base_hazard: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int | None = None
    ) -> ToxicityModel:
        """Fit on all labelled documents, or on a hash-based sample of ``max_examples`` texts if given.

        ``labels`` has columns ``doc_id`` and ``toxic`` (1 or 0). Null ids and labels are skipped. A document with
        multiple labels is toxic if any label is, and a document with multiple texts counts once. Exact duplicates
        become one example, which is toxic if at least half of them are. Each group of near-duplicates shares a total
        weight of 1. If there are no toxic examples, no text is predicted toxic.
        """
        output_scope = get_current_scope() or ScratchFolder(docs.sparkSession)
        with scratch_scope(docs.sparkSession):
            fit_scope = get_current_scope()
            with scratch_scope(docs.sparkSession):
                examples = fit_scope.store(
                    _weight_near_duplicates(
                        _select_training_examples(docs, labels, max_examples)
                    )
                )
            char_models = CharacterModels.train(
                examples.where("leads").withColumn("lang", lit("any")), ALPHABET
            )
            char_model = char_models.collect().get("any", CharacterModel.untrained())
            deobfuscated = materialize(
                restore_texts(examples, char_model, keep=["doc_id", "toxic", "weight"])
            )
            features, base_prob = _fit_noisy_or(
                deobfuscated, _select_toxic_features(deobfuscated)
            )
            return cls(
                char_model, output_scope.store(features), -math.log1p(-base_prob)
            )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return the ``keep`` columns, a ``score`` from 0 to 1 and ``predicted`` (1 if score >= 0.5) for each row.

        The score depends only on the text, which is never truncated. Null and empty texts get the base score, and
        duplicate rows get identical results. Empty input returns no rows, and the output columns overwrite ``keep``
        columns of the same name. Features beyond ``broadcast_bytes`` are joined instead of broadcast, with the same
        result.
        """
        char_model_bc = docs.sparkSession.sparkContext.broadcast(self.characters)
        base_hazard = self.base_hazard

        def score_batch(texts: pa.Array, cues: FeatureIndex) -> Columns:
            rows, ranks, counts = WordOccurrences(
                deobfuscate_texts(texts, char_model_bc.value)
            ).tally(cues)
            hazards = np.bincount(
                rows, counts * cues.best_first["hazard"].to_numpy()[ranks], len(texts)
            )
            scores = -np.expm1(-base_hazard - hazards)
            return scores, (scores >= 0.5).astype(np.int32)

        feature_lookup = LookupTable(
            self.cues,
            lambda texts: _extract_lookup_keys(
                deobfuscate_texts(texts, char_model_bc.value)
            ),
            FeatureIndex,
            broadcast_bytes,
        )
        return feature_lookup.annotate(
            docs, score_batch, "score double, predicted int", keep
        )


def restore_texts(
    docs: DataFrame, char_model: CharacterModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the deobfuscated ``text`` used for scoring. Null texts become empty strings."""
    char_model_bc = docs.sparkSession.sparkContext.broadcast(char_model)
    return annotate(
        docs,
        lambda texts: [deobfuscate_texts(texts, char_model_bc.value)],
        "text string",
        keep,
    )


class FeatureIndex:
    """Maps feature hashes to their rank by descending reliability. Unknown hashes map to ``len(self)``."""

    def __init__(self, rows: pa.Table):
        self.best_first = rows.sort_by(
            [("reliability", "descending"), ("key", "ascending")]
        )
        keys = self.best_first["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._ranks = np.append(order, len(order))

    def __len__(self) -> int:
        return len(self._keys)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._ranks[find_sorted(self._keys, hashes)]


class WordOccurrences:
    """The distinct words of each text in a batch, and their feature hashes.

    Text ``rows[i]`` contains word id ``words[i]``, whose features start at offset ``cue_bounds[words[i]]`` in ``cues``.
    Two fragments separated by an inferred word break are also counted as one concatenated word.
    """

    def __init__(self, texts: pa.Array):
        tokens = Words.of(
            pc.replace_substring_regex(texts, "[¡¿«»  -⁯]", " "), ALPHANUMERIC
        )
        data, rows, starts, ends = (
            tokens.data.replace(INFERRED_WORD_BREAK, b""),
            tokens.rows,
            tokens.starts,
            tokens.ends,
        )
        if len(data) < len(tokens.data):
            break_offsets = np.flatnonzero(
                np.frombuffer(tokens.data, np.uint8) == ord(INFERRED_WORD_BREAK)
            )
            starts, ends = (
                offsets - np.searchsorted(break_offsets, offsets)
                for offsets in (starts, ends)
            )
            split_idx = np.flatnonzero(
                (ends[:-1] == starts[1:]) & (rows[:-1] == rows[1:])
            )
            rows, starts = np.append(rows, rows[split_idx]), np.append(
                starts, starts[split_idx]
            )
            ends = np.append(ends, ends[split_idx + 1])
        codes, first_idx = factorize(hashes := hash_spans(data, starts, ends))
        _, distinct_idx = factorize(mix64(rows << 32 | codes))
        self.rows = rows[distinct_idx]
        self.words = codes[distinct_idx]

        starts, sizes = starts[first_idx], (ends - starts)[first_idx]
        n_stems = np.clip(sizes - STEM_LENGTHS.start, 0, len(STEM_LENGTHS))
        stem_hashes = hash_spans(
            data,
            np.repeat(starts, n_stems),
            concat_ranges(starts + STEM_LENGTHS.start, n_stems),
        )
        self.cues = np.insert(
            mix64(stem_hashes), sizes_to_bounds(n_stems)[:-1], hashes[first_idx]
        )
        self.cue_bounds = sizes_to_bounds(n_stems + 1)

    def tally(self, cues: FeatureIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each text's distinct words by their most reliable feature. Return text indices, ranks and counts."""
        best_ranks = np.minimum.reduceat(cues[self.cues], self.cue_bounds[:-1])[
            self.words
        ]
        packed_keys, counts = np.unique(
            (self.rows << 32 | best_ranks)[best_ranks < len(cues)], return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int | None
) -> DataFrame:
    """Return ``doc_id, toxic, text`` for each distinct labelled text. Only the selected texts are shuffled."""
    texts = docs.select("doc_id", text_column()).withColumn(
        "digest", sha2(coalesce("text", lit("")), 256)
    )
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    digests = texts.groupBy("doc_id").agg(F.max("digest").alias("digest"))
    labelled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(digests, "doc_id")
    )
    majority_label = (2 * count_if("toxic") >= count("*")).alias("toxic")
    deduplicated = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), majority_label
    )
    if max_examples is not None:
        deduplicated = deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
    selected = materialize(deduplicated)
    candidates, _ = split_by_possible_match(texts, selected, "doc_id")
    per_document = candidates.groupBy("doc_id", "digest").agg(
        F.max("text").alias("text")
    )
    return materialize(
        per_document.join(sized(selected), ["doc_id", "digest"]).select(
            "doc_id", "toxic", "text"
        )
    )


def _weight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Split a ``weight`` of 1 across each near-duplicate group, and flag the group's representative in ``leads``."""
    groups = materialize(
        JaccardJoin(examples).components().select("doc_id", "component_id")
    )
    sizes = materialize_small(groups.groupBy("component_id").count().where("count > 1"))
    weight = 1 / col("count")
    columns = (ceil(weight / WEIGHT_STEP) * WEIGHT_STEP).alias("weight"), expr(
        "doc_id = component_id AS leads"
    )
    weights = materialize(
        lookup(groups, sizes, ["component_id"])
        .dropna(subset="count")
        .select("doc_id", *columns)
    )
    candidates, unmatched = split_by_possible_match(examples, weights, "doc_id")
    weighted = candidates.join(sized(weights), "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return weighted.fillna({"weight": 1.0, "leads": True})


def _select_toxic_features(examples: DataFrame) -> DataFrame:
    """Select features significantly associated with toxicity. ``reliability`` is a lower bound on their precision."""
    batch_counts = map_each_batch(
        examples, _count_features, "key long, uses double, toxic double"
    )
    n, n_toxic = col("uses"), col("toxic")
    totals = materialize(
        batch_counts.groupBy("key").agg(
            F.sum(n).alias("uses"), F.sum(n_toxic).alias("toxic")
        )
    )
    base_rate = totals.agg((F.sum(n_toxic) + 1) / (F.sum(n) + 2)).first()[0] or 0.5
    z_score = (n_toxic - base_rate * n) / sqrt(n * base_rate * (1 - base_rate))
    # Very common words pass any significance test, so also require at least twice the overall odds.
    significant = totals.where(
        (z_score >= MIN_Z_SCORE) & (n_toxic >= n * 2 * base_rate / (1 + base_rate))
    )
    precision = (n_toxic + 1) / (n + 2)
    reliability = (precision - 2 * sqrt(precision * (1 - precision) / n)).alias(
        "reliability"
    )
    return materialize_small(
        significant.where(n_toxic >= MIN_TOXIC_TEXTS).select("key", reliability)
    )


def _fit_noisy_or(examples: DataFrame, cues: DataFrame) -> tuple[DataFrame, float]:
    """Fit the noisy-or model, returning the features with their hazards and the base probability.

    Expectation-maximisation distributes responsibility for each toxic text across its features. Each iteration takes
    one join and two aggregations.
    """
    weight = col("weight")
    support = col("uses")
    prob = col("chance")
    is_base = col("key") == _BASE_FEATURE
    schema = "tally array<struct<key: long, n: long>>"
    keep = ["doc_id", "toxic", "weight"]
    annotated = LookupTable(cues, _extract_lookup_keys, FeatureIndex).annotate(
        examples, _list_feature_counts, schema, keep
    )
    base_feature = struct(
        lit(_BASE_FEATURE).cast("long").alias("key"), lit(1).cast("long").alias("n")
    )
    feature_counts = materialize_small(
        annotated.select(*keep, inline(array_append("tally", base_feature)))
    )

    toxic_weight = weight * col("toxic").cast("int")
    totals = feature_counts.groupBy("key").agg(
        F.sum(weight * col("n")).alias("uses"),
        when(
            F.sum(toxic_weight) >= MIN_TOXIC_TEXTS, F.sum(toxic_weight * col("n"))
        ).alias("credit"),
    )
    initial_prob = when(is_base, 0.5 / (support + 2)).otherwise(
        zeroifnull("credit") / (support + 1)
    )
    probs = materialize_small(
        totals.select("key", "uses", initial_prob.alias("chance"))
    )

    toxic_counts = materialize_small(feature_counts.where("toxic"))
    hot_keys = HotKeys(toxic_counts)
    n_expected = col("credit")
    doc_prob = -expm1(
        _deterministic_sum(col("n") * log1p(-prob)).over(Window.partitionBy("doc_id"))
    )
    updated_prob = when(is_base, (n_expected + 0.5) / (support + 2)).otherwise(
        greatest(n_expected - SPARSITY, lit(0)) / support
    )
    for _ in range(0 if toxic_counts.isEmpty() else EM_ITERATIONS):
        responsibilities = lookup(toxic_counts, probs, ["key"], hot_keys).withColumn(
            "blame", weight * col("n") * prob / doc_prob
        )
        expected_counts = responsibilities.groupBy("key", "uses").agg(
            _deterministic_sum(col("blame")).cast("double").alias("credit")
        )
        probs = materialize_small(
            expected_counts.select("key", "uses", updated_prob.alias("chance"))
        )

    hazards = cues.join(probs, "key", "left").select(
        "key", "reliability", -log1p(-zeroifnull(prob))
    )
    return (
        hazards.toDF("key", "reliability", "hazard"),
        probs.where(is_base).agg(F.max(prob)).first()[0] or 0.25,
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(28, 15)"))


def _extract_lookup_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    occurrences = WordOccurrences(texts)
    sizes = np.diff(occurrences.cue_bounds)[occurrences.words]
    return np.repeat(occurrences.rows, sizes), occurrences.cues[
        concat_ranges(occurrences.cue_bounds[occurrences.words], sizes)
    ].view(np.int64)


def _list_feature_counts(texts: pa.Array, cues: FeatureIndex) -> Columns:
    rows, ranks, counts = WordOccurrences(texts).tally(cues)
    feature_counts = pa.StructArray.from_arrays(
        [cues.best_first["key"].to_numpy()[ranks], counts], ["key", "n"]
    )
    return [to_lists(feature_counts, np.searchsorted(rows, np.arange(len(texts) + 1)))]


def _count_features(batch: pa.RecordBatch) -> Columns:
    occurrences = WordOccurrences(batch["text"])
    weights = batch["weight"].to_numpy()
    (codes, first_idx), is_toxic = factorize(occurrences.cues), batch["toxic"].to_numpy(
        zero_copy_only=False
    )
    word_counts = [
        np.bincount(occurrences.words, column[occurrences.rows])
        for column in (weights, weights * is_toxic)
    ]
    return occurrences.cues[first_idx].view(np.int64), *[
        np.bincount(codes, counts[owners(occurrences.cue_bounds)])
        for counts in word_counts
    ]
