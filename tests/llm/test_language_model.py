import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm.arrays import sizes_to_bounds
from halfstar.llm.attention import AttentionModel
from halfstar.llm.corpus import Corpus
from halfstar.llm.encoding import parse_vocabulary, get_vocabulary_path
from halfstar.llm.language_model import SubwordCorpus
from halfstar.llm.queries import MULTILINGUAL_VOCABULARY, language_model_scores
from halfstar.llm.word_baseline import unigram_scores
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    make_docs_df,
    make_edge_case_rows,
    read_rows,
    texts_by_id,
    split_words,
)

VOCABULARY, BRANCHES = 13, 3


@pytest.fixture
def model():
    """Return an attention model with random float64 weights."""
    rng = np.random.default_rng(0)
    untrained = AttentionModel.untrained(
        rng.integers(0, 9, VOCABULARY) ** 3, width=4, context=6, branches=BRANCHES
    )
    return replace(untrained, parameters=rng.normal(0, 0.7, untrained.parameters.shape))


def next_token_probabilities(model, context_ids):
    """Reference implementation of the forward pass for a single position."""
    (embeddings, query_key, value, distance_bias, edges), tree = (
        model.layers,
        model.tree,
    )
    inputs = embeddings[context_ids]
    weights = np.exp(
        inputs @ (inputs[-1] @ query_key) + distance_bias[: len(context_ids)][::-1]
    )
    exp_logits = np.exp(
        edges @ (inputs[-1] + weights @ inputs @ value / weights.sum())
    ).reshape(-1, BRANCHES)
    edge_probs = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
    return np.append(edge_probs, 1)[tree.paths].prod(axis=0)


def test_overlapping_windows_score_each_token_once_with_causal_context(model):
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(0, model.end_id, size), model.end_id]
        for size in (0, 1, 2, 3, 5, 6, 20)
    ]
    expected = []
    for text in texts:
        inputs = [model.end_id, *text]
        probs = [
            next_token_probabilities(model, inputs[max(0, pos // 3 * 3 - 3) : pos + 1])
            for pos in range(len(text))
        ]
        assert np.sum(probs, axis=1) == pytest.approx(1)
        expected.append(
            sum(
                math.log(distribution[token])
                for distribution, token in zip(probs, text)
            )
        )
    assert model.log_probabilities(
        np.concatenate(texts), sizes_to_bounds(list(map(len, texts)))
    ) == pytest.approx(expected)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(2)
    (inputs, targets), mask = (
        rng.integers(0, VOCABULARY, (2, 5, 6)),
        rng.random((5, 6)) < 0.8,
    )

    def loss(delta):
        perturbed = replace(
            model, parameters=model.parameters + delta.reshape(model.parameters.shape)
        )
        positions = zip(*np.nonzero(mask))
        probs = [
            next_token_probabilities(perturbed, inputs[row, : pos + 1])[
                targets[row, pos]
            ]
            for row, pos in positions
        ]
        return -np.log(probs).sum()

    gradient = np.zeros(model.parameters.shape)
    rows, gradient[rows] = model.gradient(inputs, targets, mask)
    steps = 1e-6 * np.eye(gradient.size)
    assert gradient.ravel() == pytest.approx(
        [(loss(step) - loss(-step)) / 2e-6 for step in steps], abs=1e-5
    )


def test_attention_learns_dependencies_beyond_previous_token():
    # Each text is a random token, a constant token, and a repeat of the first token.
    first_tokens = np.random.default_rng(3).integers(0, 4, 100_000)
    ids = np.column_stack(np.broadcast_arrays(first_tokens, 4, first_tokens, 5)).ravel()
    bounds = np.arange(0, len(ids) + 1, 4)
    model = AttentionModel.untrained(np.bincount(ids), context=4).trained(ids, bounds)
    assert (
        math.log(4) - 0.01
        < -model.log_probabilities(ids, bounds).mean()
        < 1.05 * math.log(4)
    )


def test_token_counts_set_tree_structure_but_not_branch_probabilities():
    model = AttentionModel.untrained(np.array([900, 40, 30, 20, 10]), branches=3)
    assert next_token_probabilities(model, [4]) == pytest.approx(
        [1 / 3, 1 / 3, 1 / 9, 1 / 9, 1 / 9]
    )


def test_lowercasing_is_optional_and_ascii_only(spark, encoder):
    corpus = Corpus.of(
        make_docs_df(spark, enumerate(["The Été", "the Été", "the été", None]))
    )
    for lower, n_distinct in ((False, 4), (True, 3)):
        assert (
            SubwordCorpus.of(corpus, encoder, lower=lower)
            .rows.select("ids")
            .distinct()
            .count()
            == n_distinct
        )


def brute_force_unigram_scores(rows, is_train):
    tokens = {
        doc_id: [*split_words(text, lower=True), None]
        for doc_id, text in texts_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if is_train(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield doc_id, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, pytest.approx(score)


@pytest.mark.parametrize(
    ("trained", "broadcast"), [({1, 4, 7, 9}, 20), ({8, 10}, 10**6), (set(), 20)]
)
def test_unigram_baseline_is_exact_regardless_of_broadcast_limit(
    odd_docs, trained, broadcast
):
    scores_df = unigram_scores(
        Corpus.of(odd_docs), col("doc_id").isin(trained), broadcast
    )
    assert collect_sorted_rows(scores_df) == list(
        brute_force_unigram_scores(make_edge_case_rows(), trained.__contains__)
    )


def test_shard_averaged_model_learns_and_scores_all_edge_case_rows(
    odd_docs, no_docs, encoder
):
    subwords = SubwordCorpus.of(Corpus.of(odd_docs), encoder, shard_bytes=20_000)
    model = subwords.train()
    untrained = SubwordCorpus.of(Corpus.of(no_docs), encoder).train()
    assert subwords.n_copies > 2
    assert replace(
        subwords, rows=subwords.rows.repartition(3)
    ).train().parameters == pytest.approx(model.parameters, abs=1e-6)

    rows = collect_sorted_rows(subwords.score(model))
    untrained_rows = collect_sorted_rows(subwords.score(untrained))
    assert [row[0] for row in rows] == list(texts_by_id(make_edge_case_rows())) and all(
        -math.inf < row[2] < 0 for row in rows + untrained_rows
    )
    assert sum(row[2] for row in rows) > sum(row[2] for row in untrained_rows) / 2
    null_result, empty_result = (
        next(row[1:] for row in rows if row[0] == doc_id) for doc_id in (1, 2)
    )
    assert null_result == (1, pytest.approx(empty_result[1])) and rows[0][
        2
    ] == pytest.approx(rows[-1][2])
    assert subwords.where(lit(False)).score(model).collect() == []


def bigram_log10(train_ids, held_out_ids, vocab_size):
    """Return the held-out log10 likelihood under a bigram model with interpolated Kneser-Ney smoothing."""
    bigram_counts = Counter(pairwise(train_ids))
    context_counts = Counter(train_ids[:-1])
    n_successors = Counter(prev for prev, _ in bigram_counts)
    n_predecessors = Counter(token for _, token in bigram_counts)

    def probability(prev, token):
        continuation_prob = (n_predecessors[token] + 0.01) / (
            len(bigram_counts) + 0.01 * vocab_size
        )
        discounted = max(bigram_counts[prev, token] - 0.75, 0)
        return (
            (discounted + 0.75 * n_successors[prev] * continuation_prob)
            / context_counts[prev]
            if context_counts[prev]
            else continuation_prob
        )

    return sum(
        math.log10(probability(*bigram))
        for bigram in pairwise(train_ids[-1:] + held_out_ids)
    )


def test_query_baseline_is_exact_and_model_outperforms_bigram(spark, medium_dir):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = sorted(language_model_scores(spark, medium_dir).collect())
    assert [(row[0], *row[2:6]) for row in rows] == list(
        brute_force_unigram_scores(
            read_rows(medium_dir, "documents", "doc_id", "text"), is_train
        )
    )
    assert all(row.held_out != is_train(row.doc_id) for row in rows)
    held_out = [row for row in rows if row.held_out]
    # Token frequencies alone give a perplexity of over 300.
    assert (
        10
        ** -(
            sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        )
        < 85
    )

    vocabulary = parse_vocabulary(
        get_vocabulary_path(MULTILINGUAL_VOCABULARY).read_bytes()
    )
    ids = {True: [], False: []}
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        ids[is_train(doc_id)] += [
            *vocabulary.encode((text or "").encode().lower().decode()),
            vocabulary.size,
        ]
    assert sum(row.n_subwords for row in held_out) == len(ids[False])
    assert sum(row.score for row in held_out) > 0.98 * bigram_log10(
        ids[True], ids[False], vocabulary.size + 1
    )
