"""Identify the language of a text by selecting the character model with the lowest per-character cross-entropy.

One eighth of the labelled texts is held out from training and used to calibrate:

- *Rejection.* A text is rejected if its cross-entropy is too many standard deviations above its language's mean.
  Cantelli's inequality gives a threshold that keeps the false rejection rate below a chosen target for any
  distribution.
- *The score*, a softmax over the languages whose temperature minimises the log loss.

Small models are broadcast. Larger ones stay sharded, and each block of texts fetches only the entries it needs.
Both strategies give the same results, so there is no limit on the number of languages or n-grams.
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
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.blocks import BLOCK_BYTES, MAX_BROADCAST_BYTES, TextBlocks
from halfstar.llm.characters import (
    SHARD_BYTES,
    CharacterModel,
    CharacterModels,
    NgramBatch,
    assemble_models,
)
from halfstar.llm.corpus import Columns, PassthroughColumns, annotate, text_column
from halfstar.operators.lookup import HotKeys, flag_matches, lookup
from halfstar.sources.scratch import materialize

UNDETERMINED = "und"
CALIBRATION_FOLDS = 8
TEMPERATURES = (1, 2, 4, 8, 16, 32, 64, 128, 256)

# Text length in characters at which sampling noise adds as much cross-entropy variance as topic and style do.
NOISY_LENGTH = 500

# Prior standard deviation in bits, weighted as one calibration text, so a few similar texts cannot overtighten the threshold.
PRIOR_SPREAD = 0.25


@dataclass(frozen=True)
class MemoryLimits:
    """Per-process memory limits. These do not affect results."""

    broadcast_bytes: int = MAX_BROADCAST_BYTES
    shard_bytes: int = SHARD_BYTES
    block_bytes: int = BLOCK_BYTES
    panel_languages: int = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. ``limits`` holds each language's mean cross-entropy (``usual``) and long-text margin (``allowance``)."""

    models: CharacterModels
    limits: DataFrame
    temperature: int
    sizes: MemoryLimits

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        false_rejection_rate: float = 0.01,
        sizes: MemoryLimits = MemoryLimits(),
    ) -> LanguageIdentifier:
        """Fit on all rows with a non-null ``text`` and ``lang``, without deduplicating rows or pruning n-grams.

        The calibration set is split off by text hash, so duplicates cannot leak across the split. A language with no
        other training text is not held out. A language without calibration texts has no rejection threshold.
        """
        if not 0 < false_rejection_rate < 1:
            raise ValueError("the rate of false rejections must lie between 0 and 1")
        labelled_df = docs.select(text_column(), col("lang").cast("string")).dropna()
        in_calibration_fold = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
        training_langs_df = materialize(
            labelled_df.where(~in_calibration_fold & col("text").rlike(r"\p{L}"))
            .select("lang")
            .distinct()
        )
        labelled_df = flag_matches(
            labelled_df,
            training_langs_df,
            ["lang"],
            "provided",
            HotKeys(labelled_df.select("lang")),
        )
        is_held_out = in_calibration_fold & col("provided")

        models = CharacterModels.train(
            labelled_df.where(~is_held_out), shard_bytes=sizes.shard_bytes
        )
        calibration_df = labelled_df.where(is_held_out).select(
            "text", col("lang").alias("label")
        )
        scored_df = _score_languages(calibration_df, models, TEMPERATURES, sizes)
        return cls(
            models,
            *_calibrate(
                scored_df.where("length > 0 AND own IS NOT NULL"), false_rejection_rate
            ),
            sizes,
        )

    def predict(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns plus ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each row.

        Texts are never truncated. Rejected texts still report their nearest language, with ties broken by name. Null
        texts, texts without letters, and all texts if no model was trained are labelled ``und`` and rejected, with
        score 0 and null cross-entropy. Duplicate rows get identical results. Empty input returns no rows, and result
        columns overwrite ``keep`` columns of the same name.
        """
        has_prediction = (col("length") > 0) & isnotnull("nearest")
        entropy = when(has_prediction, col("lowest") / col("length"))
        threshold = col("usual") + col("allowance") / sqrt(_reliability())
        result_columns = {
            "lang_pred": when(has_prediction, col("nearest")).otherwise(UNDETERMINED),
            "score": when(
                has_prediction, 1 / col(f"odds_{self.temperature}")
            ).otherwise(0.0),
            "cross_entropy": entropy,
            "rejected": ~has_prediction | (entropy > threshold).eqNullSafe(True),
        }
        passthrough = PassthroughColumns(keep, list(result_columns))
        input_df = docs.select(
            *passthrough.hidden, text_column(), lit(None).cast("string").alias("label")
        )
        scored_df = _score_languages(
            input_df, self.models, [self.temperature], self.sizes, self.limits
        )
        return scored_df.select(
            *passthrough.restored,
            *[column.alias(name) for name, column in result_columns.items()],
        )


def _score_languages(
    df: DataFrame,
    models: CharacterModels,
    temperatures: Sequence[int],
    sizes: MemoryLimits,
    limits_df: DataFrame | None = None,
) -> DataFrame:
    """Score each row's ``text`` against every language model.

    Adds the text's ``length``, the ``nearest`` language with its rejection limits and cost in bits (``lowest``), the
    cost under the row's ``label`` (``own``), and per temperature the softmax denominator relative to the nearest language.
    """
    odds_columns = {f"odds_{temperature}": temperature for temperature in temperatures}
    schema = f"length long, nearest string, lowest double, own double, {', '.join(f'{name} double' for name in odds_columns)}"
    if models.n_bytes <= sizes.broadcast_bytes:
        broadcast_models = df.sparkSession.sparkContext.broadcast(models.collect())
        keep = [name for name in df.columns if name != "text"]
        scored_df = annotate(
            df,
            lambda *batch: _score_batch(broadcast_models.value, temperatures, *batch),
            schema,
            keep,
            ["label"],
        )
        return (
            scored_df
            if limits_df is None
            else scored_df.join(broadcast(limits_df), "nearest", "left")
        )

    def score_panel(
        model_arrays: pa.Table, texts: pa.Array, labels: pa.Array
    ) -> Columns:
        return _score_batch(assemble_models(model_arrays), temperatures, texts, labels)

    blocks = TextBlocks(df, ["text", "label"], sizes.block_bytes)
    n_panels = math.ceil(models.n_languages / sizes.panel_languages)
    panel_scores_df = blocks.compare(
        models.excerpts(blocks), n_panels, score_panel, schema
    )
    excess_bits = col("lowest") - F.min("lowest").over(Window.partitionBy("digest"))
    merged_df = (
        panel_scores_df.withColumn("behind", excess_bits)
        .groupBy("digest")
        .agg(
            F.max("length").alias("length"),
            min_by(
                "nearest", when(isnotnull("nearest"), struct("lowest", "nearest"))
            ).alias("nearest"),
            F.min("lowest").alias("lowest"),
            F.min("own").alias("own"),
            *[
                F.sum(col(name) * F.pow(2.0, -col("behind") / scale)).alias(name)
                for name, scale in odds_columns.items()
            ],
        )
    )
    return blocks.attach(
        merged_df
        if limits_df is None
        else lookup(materialize(merged_df), limits_df, ["nearest"])
    )


def _score_batch(
    models: dict[str, CharacterModel],
    temperatures: Sequence[int],
    texts: pa.Array,
    labels: pa.Array,
) -> Columns:
    """Score a batch one language at a time, so memory use does not grow with the number of languages."""
    ngrams = NgramBatch(texts)
    languages = pa.array(list(models), pa.string())
    scales = np.array(temperatures)[:, None]
    label_indices = pc.index_in(labels, languages).fill_null(-1).to_numpy()
    nearest = np.full(len(texts), -1)
    min_bits = np.full(len(texts), np.inf)
    label_bits = np.zeros(len(texts))
    odds = np.zeros((len(temperatures), len(texts)))
    for index, model in enumerate(models.values()):
        bits = ngrams.bits(model)
        nearest[bits < min_bits], label_bits[label_indices == index] = (
            index,
            bits[label_indices == index],
        )
        prev_min_bits = min_bits
        min_bits = np.minimum(min_bits, bits)
        odds = odds * np.exp2((min_bits - prev_min_bits) / scales) + np.exp2(
            (min_bits - bits) / scales
        )
    nearest_languages = languages.take(pa.array(nearest, mask=nearest < 0))
    min_bits = pa.array(min_bits, mask=nearest < 0)
    return (
        ngrams.lengths,
        nearest_languages,
        min_bits,
        pa.array(label_bits, mask=label_indices < 0),
        *odds,
    )


def _calibrate(
    scored_df: DataFrame, false_rejection_rate: float
) -> tuple[DataFrame, int]:
    """Fit the rejection limits and temperature. Misclassified texts may be mislabelled, so the limits exclude them."""
    weight = when(col("nearest") == col("label"), _reliability())
    entropy = col("own") / col("length")
    excess_nats = (col("own") - col("lowest")) * math.log(2)
    losses = {
        f"loss_{scale}": excess_nats / scale + log(f"odds_{scale}")
        for scale in TEMPERATURES
    }
    moments = {f"moment_{power}": weight * F.pow(entropy, power) for power in range(3)}
    sums = [F.sum(column).alias(name) for name, column in (moments | losses).items()]
    totals_df = materialize(
        scored_df.groupBy("label").agg(count(weight).alias("n"), *sums)
    )

    total_losses = totals_df.agg(*[zeroifnull(F.sum(name)) for name in losses]).first()
    total_weight, first_moment, second_moment = map(col, moments)
    variance = (
        second_moment - first_moment * first_moment / total_weight + PRIOR_SPREAD**2
    ) / col("n")
    limits_df = totals_df.where("n > 0").select(
        col("label").alias("nearest"),
        (first_moment / total_weight).alias("usual"),
        sqrt(variance * (1 / false_rejection_rate - 1)).alias("allowance"),
    )
    return limits_df, TEMPERATURES[np.argmin(list(total_losses))]


def _reliability() -> Column:
    """Return the ratio of a very long text's cross-entropy variance to the variance at this ``length``."""
    return 1 / (1 + NOISY_LENGTH / greatest("length", lit(1)))
