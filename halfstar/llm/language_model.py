"""Train the self-attention model on a whole corpus, and score texts with it.

Training runs one epoch of local updates with parameter averaging, regardless of corpus size. Documents are
hash-partitioned into a fixed number of rounds, and each round into shards of bounded size. Each shard trains a model
replica, and Spark averages each parameter row over the replicas that updated it. A larger corpus only adds replicas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from halfstar.llm.arrays import from_binary, to_binary
from halfstar.llm.attention import (
    BRANCHING_FACTOR,
    CONTEXT_LENGTH,
    EMBEDDING_DIM,
    AttentionModel,
)
from halfstar.llm.corpus import (
    Columns,
    Corpus,
    map_partitions,
    map_each_batch,
    map_groups,
)
from halfstar.llm.encoding import Encoder
from halfstar.sources.scratch import materialize

ROUNDS = 4
SHARD_BYTES = 8 << 20

# Deltas are quantized to integer multiples of this step, so their sums are exact in any aggregation order.
DELTA_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class SubwordCorpus:
    """A corpus materialized as ``doc_id``, ``ids`` and ``round``, so that it is tokenized only once.

    Every text ends with the end-of-text token, which has the highest id. Null and empty texts contain only that token,
    and long texts are never truncated. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the text that sorts last. Other columns are ignored, and empty input produces no scores.
    """

    rows: DataFrame
    vocabulary_size: int
    n_copies: int

    @classmethod
    def of(
        cls,
        corpus: Corpus,
        encoder: Encoder,
        shard_bytes: int = SHARD_BYTES,
        lower: bool = False,
    ) -> SubwordCorpus:
        """Tokenize a corpus. If ``lower`` is set, lowercase ASCII letters first to match the word baseline."""
        end_id = encoder.vocabulary().size

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = encoder.encode(
                pc.ascii_lower(batch["text"]) if lower else batch["text"], end_id
            )
            return batch["doc_id"], to_binary(
                ids.astype(np.min_scalar_type(end_id)), offsets
            )

        encoded_df = map_each_batch(
            corpus.rows, encode_batch, "doc_id long, ids binary"
        )
        partitioned_df = materialize(
            encoded_df.withColumn("round", pmod(xxhash64("doc_id"), lit(ROUNDS))),
            ["round"],
        )
        return cls(partitioned_df, end_id + 1, corpus.n_groups(ROUNDS * shard_bytes))

    def where(self, condition: Column) -> SubwordCorpus:
        return replace(self, rows=self.rows.where(condition))

    def train(
        self,
        embedding_dim: int = EMBEDDING_DIM,
        context_length: int = CONTEXT_LENGTH,
        branching_factor: int = BRANCHING_FACTOR,
    ) -> AttentionModel:
        """Train for one epoch. The result is independent of partitioning. An empty corpus gives an untrained model."""
        model = AttentionModel.untrained(
            self._token_counts(), embedding_dim, context_length, branching_factor
        )
        sharded_df = self.rows.withColumn(
            "shard", pmod(xxhash64("doc_id", "round"), lit(self.n_copies))
        )
        for round_index in range(ROUNDS):
            model = _train_and_average_round(
                model, sharded_df.where(col("round") == round_index), round_index
            )
        return model

    def score(self, model: AttentionModel) -> DataFrame:
        """Return each document's ``n_subwords`` (including the end-of-text token) and ``score`` (log10 probability)."""
        broadcast_model = self.rows.sparkSession.sparkContext.broadcast(model)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = from_binary(
                batch["ids"], np.min_scalar_type(broadcast_model.value.end_id)
            )
            return (
                batch["doc_id"],
                np.diff(offsets),
                broadcast_model.value.log_probabilities(ids, offsets) / math.log(10),
            )

        return map_each_batch(
            self.rows, score_batch, "doc_id long, n_subwords long, score double"
        )

    def _token_counts(self) -> np.ndarray:
        """Count occurrences of each token. The data collected to the driver is bounded by the vocabulary size."""
        vocab_size = self.vocabulary_size

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            partition_counts = np.zeros(vocab_size, np.int64)
            for batch in batches:
                partition_counts += np.bincount(
                    from_binary(batch["ids"], np.min_scalar_type(vocab_size - 1))[0],
                    minlength=vocab_size,
                )
            yield np.flatnonzero(partition_counts), partition_counts[
                partition_counts > 0
            ]

        counts_df = map_partitions(
            self.rows.select("ids"), count_tokens, "token int, n long"
        )
        totals = counts_df.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(vocab_size, np.int64)
        counts[totals["token"].to_numpy()] = totals["n"].to_numpy()
        return counts


def _train_and_average_round(
    model: AttentionModel, shards_df: DataFrame, round_index: int
) -> AttentionModel:
    """Train one replica per shard and average the sparse row deltas. The collected data is bounded by the model size."""
    broadcast_model = shards_df.sparkSession.sparkContext.broadcast(model)
    state = _get_model_state(model)
    delta_columns = [f"change_{column}" for column in range(state.shape[1])]

    def train_replica(shard: pa.RecordBatch) -> Columns:
        base_model = broadcast_model.value
        ids, offsets = from_binary(
            shard.sort_by("doc_id")["ids"], np.min_scalar_type(base_model.end_id)
        )
        deltas = _get_model_state(
            base_model.trained(
                ids, offsets, (round_index / ROUNDS, (round_index + 1) / ROUNDS)
            )
        ) - _get_model_state(base_model)
        updated_rows = np.flatnonzero(deltas.any(axis=1))
        return (
            updated_rows,
            *np.rint(deltas[updated_rows] / DELTA_QUANTIZATION_STEP).astype(np.int64).T,
        )

    deltas_df = map_groups(
        shards_df,
        ["shard"],
        train_replica,
        ", ".join(f"{name} long" for name in ["row", *delta_columns]),
    )
    means = [
        (F.sum(name) * DELTA_QUANTIZATION_STEP / count("*")).cast("float").alias(name)
        for name in delta_columns
    ]
    mean_deltas = materialize(deltas_df.groupBy("row").agg(*means)).toArrow()
    updated_rows, *deltas = (column.to_numpy() for column in mean_deltas.columns)
    state[updated_rows] += np.column_stack(deltas)
    broadcast_model.unpersist()
    return replace(
        model, parameters=state[:, :-1].copy(), energies=np.exp(state[:, -1])
    )


def _get_model_state(model: AttentionModel) -> np.ndarray:
    """Return the parameter matrix with the log of ``energies`` appended as the last column."""
    return np.column_stack([model.parameters, np.log(model.energies)])
