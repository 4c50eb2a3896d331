"""A word unigram model with add-one smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it is kept in a DataFrame. A bounded number of the most frequent words is
broadcast, and the rest are joined. Texts are split on ASCII whitespace, A to Z are lowercased, and each word is
identified by a 64-bit hash.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, log2

from halfstar.llm.arrays import sizes_to_bounds, row_sums, to_lists
from halfstar.llm.corpus import Columns, Corpus, split_batches, map_each_batch
from halfstar.llm.words import Words
from halfstar.sources.scratch import materialize

MAX_BROADCAST_WORDS = 2_000_000

# Larger batches produce fewer partial counts for Spark to aggregate.
COUNTING_BATCH_BYTES = 32 << 20


def unigram_scores(
    corpus: Corpus, is_train: Column, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Fit a unigram model on the documents matching ``is_train``, then score all documents.

    A document's tokens are its words plus one end-of-text token, so a null or empty text has exactly one token.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the
    sum of log10((count + 1) / (training tokens + vocabulary size + 1)). Without training documents every score is 0,
    and an empty corpus returns no rows.
    """
    batch_counts = map_each_batch(
        corpus.rows.where(is_train),
        _count_words,
        "word long, n long",
        COUNTING_BATCH_BYTES,
    )
    # The counts are already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    counts = materialize(
        batch_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))
    )
    stats = counts.selectExpr(
        "sum(n)", "count(*)", "sum(n) FILTER (WHERE word IS NULL)"
    ).first()
    n_train_tokens, vocab_size, n_eos = (value or 0 for value in stats)
    frequent_words_bc = counts.sparkSession.sparkContext.broadcast(
        _build_frequent_word_table(counts.dropna(), max_broadcast_words)
    )

    def score_frequent_words(batch: pa.RecordBatch) -> Columns:
        (slot_hashes, slot_log_counts), words = frequent_words_bc.value, Words.of(
            batch["text"], lower=True
        )
        hashes = words.hashes.view(np.int64)
        slots = hashes & (len(slot_hashes) - 1)
        log_counts = slot_log_counts.take(slots) * (slot_hashes.take(slots) == hashes)
        rare_words = to_lists(
            hashes[log_counts == 0],
            sizes_to_bounds(row_sums(log_counts == 0, words.bounds)),
        )
        return (
            batch["doc_id"],
            words.counts,
            row_sums(log_counts, words.bounds),
            rare_words,
        )

    schema = "doc_id long, n_words long, logs double, rare array<long>"
    partial_scores = materialize(
        map_each_batch(corpus.rows, score_frequent_words, schema)
    )
    matched = partial_scores.select("doc_id", explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_scores = matched.groupBy("doc_id").agg(
        expr("count(*) AS n_found"), expr("sum(log10(n + 1)) AS found_logs")
    )
    n_tokens = col("n_words") + 1
    n_known = col("n_words") - F.size("rare") + col("n_found") + int(n_eos > 0)
    log_count_sum = col("logs") + col("found_logs") + math.log10(n_eos + 1)
    return (
        partial_scores.join(rare_scores, "doc_id", "left")
        .fillna(0, ["n_found", "found_logs"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                log_count_sum - n_tokens * math.log10(n_train_tokens + vocab_size + 1)
            ).alias("base_score"),
        )
    )


def _build_frequent_word_table(
    counts: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a hash table of at most ``max_words`` word hashes and their log10(count + 1).

    Slots are indexed by the low bits of the hash. On a collision, the most frequent word is kept.
    """
    frequency_bucket = floor(log2("n"))
    bucket_sizes = dict(counts.groupBy(frequency_bucket).count().collect())
    min_bucket = next(
        cutoff
        for cutoff in count()
        if sum(size for bucket, size in bucket_sizes.items() if bucket >= cutoff)
        <= max_words
    )
    top_words = (
        counts.where(frequency_bucket >= min_bucket)
        .toArrow()
        .sort_by([("n", "descending")])
    )
    n_slots = 2 << len(top_words).bit_length()
    slots, first_idx = np.unique(
        top_words["word"].to_numpy() & (n_slots - 1), return_index=True
    )
    hashes = np.zeros(n_slots, np.int64)
    log_counts = np.zeros(n_slots)
    hashes[slots], log_counts[slots] = top_words["word"].to_numpy()[
        first_idx
    ], np.log10(top_words["n"].to_numpy()[first_idx] + 1)
    return hashes, log_counts


def _count_words(batch: pa.RecordBatch) -> Columns:
    """Count the word hashes in a batch, using null for the end-of-text token."""
    hashes = [
        pa.array(Words.of(chunk["text"], lower=True).hashes.view(np.int64))
        for chunk in split_batches([batch])
    ]
    return (
        pa.chunked_array([*hashes, pa.nulls(len(batch), pa.int64())])
        .value_counts()
        .flatten()
    )
