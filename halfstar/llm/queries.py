"""Queries that run each operator on a full data directory with production settings and return an auditable table."""

import hashlib
import zlib
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2, size

from halfstar.llm.alignment import GroupFormat, LinkStatistics, TokenAligner
from halfstar.llm.arrays import sizes_to_bounds, from_binary, from_lists
from halfstar.llm.corpus import Columns, Corpus, in_fold, map_each_batch
from halfstar.llm.encoding import Encoder, get_vocabulary_path
from halfstar.llm.language_id import LanguageIdentifier
from halfstar.llm.language_model import SubwordCorpus
from halfstar.llm.near_duplicates import JaccardJoin
from halfstar.llm.packing import pack_documents, piece_digests
from halfstar.llm.phrase_index import PhraseIndex
from halfstar.llm.quality import evaluate_quality, fit_language_profiles
from halfstar.llm.substrings import remove_repeated_passages
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.surrogates import Pseudonymizer, get_secret_key
from halfstar.llm.token_store import TokenStore
from halfstar.llm.toxicity import ToxicityModel
from halfstar.llm.word_baseline import unigram_scores
from halfstar.sources.scratch import ScratchFolder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity after deobfuscation. One of five folds is held out from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under the attention model and a unigram baseline. Holds out one of seven folds."""
    corpus = Corpus.of(read_table(spark, data_dir))
    held_out = in_fold(7, 2)
    baseline = unigram_scores(corpus, ~held_out)
    subwords = SubwordCorpus.of(
        corpus, Encoder(spark, get_vocabulary_path(MULTILINGUAL_VOCABULARY)), lower=True
    )
    scores = subwords.score(subwords.where(~held_out).train())
    columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    ]
    return baseline.join(scores, "doc_id").select(
        "doc_id", held_out.alias("held_out"), *columns
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality using count heuristics and distances from language profiles fitted on the corpus."""
    docs = read_table(spark, data_dir)
    return evaluate_quality(docs, fit_language_profiles(docs))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with the benchmark, and the benchmark items matched."""
    index = PhraseIndex(spark, ScratchFolder(spark)).build(read_table(spark, data_dir))
    return index.contamination(
        read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    similarity_join = JaccardJoin(
        read_table(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return similarity_join.components().select("doc_id", "n_shingles", "component_id")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier 20-word passages, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir), window=20)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to ORC as token ids, read it back, and return each document's offset, length and checksum."""
    encoder = Encoder(spark, get_vocabulary_path(WORD_VOCABULARY))
    store = TokenStore(spark, ScratchFolder(spark)).write(
        read_table(spark, data_dir), encoder, end_id=1
    )
    return map_each_batch(
        store.read(),
        _with_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag those that match none. One of four folds is held out from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogate values."""
    return Pseudonymizer(read_table(spark, data_dir), get_secret_key(spark)).rewrite()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens and return the location of each document piece."""
    encoder = Encoder(spark, get_vocabulary_path(BYTE_VOCABULARY))
    return piece_digests(
        pack_documents(read_table(spark, data_dir), encoder, end_id=0, capacity=1024)
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its alignment links by corpus frequency."""
    encoders = [
        Encoder(spark, get_vocabulary_path(name), plain=True)
        for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)
    ]
    aligner = TokenAligner(*encoders)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest_format = GroupFormat(
        partial(_hash_alignment_groups, max(aligner.size_a, aligner.size_b)),
        "groups_sha256 string",
    )
    aligned = aligner.align(read_table(spark, data_dir), form=digest_format)
    return (
        LinkStatistics(aligner, aligned)
        .scores()
        .select(*columns, "n_best", "count_sum", "groups_sha256")
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as repeated 400-byte substrings, and hash the remaining bytes."""
    deduplicated_df = remove_repeated_bytes(read_table(spark, data_dir), length=400)
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def _hash_alignment_groups(n_ids: int, *lists: pa.Array) -> Columns:
    """Return the SHA-256 of each text's groups, serialized like ``1,2|7;3|8,9``, or an empty string if it has no tokens."""
    (ids_a, bounds_a), (ids_b, bounds_b), *group_sizes = (
        from_binary(column, "<i4") for column in lists
    )
    side_sizes = np.column_stack([sizes for sizes, _ in group_sizes]).ravel()
    is_side_b = np.arange(len(side_sizes)) % 2 == 1
    is_b_token = np.repeat(is_side_b, side_sizes)
    string_indices = np.empty(len(ids_a) + len(ids_b), np.int32)
    (
        string_indices[np.flatnonzero(~is_b_token)],
        string_indices[np.flatnonzero(is_b_token)],
    ) = (ids_a, ids_b)
    string_indices[sizes_to_bounds(side_sizes)[1:] - 1] += n_ids * (1 + is_side_b)
    serialized, offsets = from_binary(
        _build_id_strings(n_ids).take(string_indices), np.uint8
    )
    spans = pairwise(offsets[bounds_a + bounds_b])
    return [
        [
            (
                hashlib.sha256(serialized[start : end - 1]).hexdigest()
                if end > start
                else ""
            )
            for start, end in spans
        ]
    ]


@cache
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [f"{token_id}{delimiter}" for delimiter in ",|;" for token_id in range(n_ids)]
    )


def _with_checksums(batch: pa.RecordBatch) -> Columns:
    ids, bounds = from_lists(batch["ids"])
    checksums = [
        zlib.crc32(ids[start:end].astype("<u4"))
        for start, end in zip(bounds, bounds[1:])
    ]
    return batch["doc_id"], batch["start"], batch["n_tokens"], checksums
