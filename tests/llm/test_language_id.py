import math
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from halfstar.llm.characters import COST_UNITS_PER_BIT, CharacterModels, extract_ngrams
from halfstar.llm.language_id import TEMPERATURES, LanguageIdentifier, MemoryLimits
from halfstar.llm.queries import predicted_languages
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.samples import (
    SYLLABLES,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    runs_of,
)


def make_labelled_rows(seeds):
    return [
        (seed, generate_text(seed, 5 + seed % 90, lang), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(make_docs_df(spark, make_labelled_rows(range(300))))


def extract_char_ngrams(text):
    return [ngram for word in text.split() for ngram in runs_of(f"   {word} ", 4)]


def kneser_ney(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = kneser_ney(Counter(observed[1:] for observed in counts), ngram[1:])
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            (count_of_counts[1] + 1)
            / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
            0.1,
        ),
        0.9,
    )
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def test_hashed_model_matches_reference_kneser_ney(spark):
    text = generate_text(1, 200)
    unseen = f"{generate_text(2, 5)} quiz"
    model = CharacterModels.train(
        make_docs_df(spark, [(1, f"{text.upper()}!", "x"), (2, "other", "y")])
    ).collect()["x"]
    expected = [
        -math.log2(kneser_ney(Counter(extract_char_ngrams(text)), ngram))
        for ngram in extract_char_ngrams(unseen)
    ]
    ngrams, _ = extract_ngrams(pa.array([unseen]))
    assert model.costs(ngrams) / COST_UNITS_PER_BIT == pytest.approx(expected, abs=1e-4)
    all_continuations = ngrams[2] << 16 | np.arange(1 << 16, dtype=np.uint64)
    assert np.exp2(
        -model.costs(all_continuations) / COST_UNITS_PER_BIT
    ).sum() == pytest.approx(1)


def test_sharding_retains_all_ngrams_and_bounds_shard_size(spark):
    # Synthetic data: random ideographs and placeholder language tags.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x4E40, 12_000)))
    baseline = CharacterModels.train(
        make_docs_df(spark, [(0, text, "large")])
    ).collect()["large"]
    docs = make_docs_df(
        spark, [(0, text, "large")] + [(n, "ja", f"tag {n}") for n in range(1, 200)]
    )
    models = CharacterModels.train(docs, shard_bytes=50_000)
    suffixes = {
        ngram[-order:] for ngram in extract_char_ngrams(text) for order in range(1, 5)
    }
    assert len(baseline.hashes) == len(suffixes) + len(
        {suffix[:-1] for suffix in suffixes}
    )

    sharded, (ngrams, _) = models.collect()["large"], extract_ngrams(pa.array([text]))
    assert models.n_languages == 200 and np.array_equal(
        sharded.costs(ngrams), baseline.costs(ngrams)
    )
    shard_sizes = (
        models.arrays.groupBy("shard")
        .agg(F.sum(length("hashes") + length("costs")))
        .collect()
    )
    assert (
        len(shard_sizes) == models.n_shards > 10
        and max(size for _, size in shard_sizes) < 50_000
    )


def brute_force_predictions(training, calibration, texts):
    counts = {
        lang: Counter(
            extract_char_ngrams(
                " ".join(row.text for row in training if row.lang == lang)
            )
        )
        for lang in "ab"
    }
    cost = cache(lambda lang, ngram: -math.log2(kneser_ney(counts[lang], ngram)))

    def score_text(text):
        ngrams = extract_char_ngrams(text)
        return {
            lang: sum(cost(lang, ngram) for ngram in ngrams) for lang in counts
        }, len(ngrams)

    def posterior(bits, lang, temperature):
        return 1 / sum(
            2 ** ((bits[lang] - other_bits) / temperature)
            for other_bits in bits.values()
        )

    calibration_scores = [(lang, *score_text(text)) for _, text, lang in calibration]
    thresholds = {}
    temperature = max(
        TEMPERATURES,
        key=lambda t: sum(
            math.log(posterior(bits, lang, t)) for lang, bits, _ in calibration_scores
        ),
    )
    for lang in counts:
        entropies = [
            (bits[lang] / n, n / (n + 500))
            for label, bits, n in calibration_scores
            if label == lang == min(bits, key=bits.get)
        ]
        mean_entropy = sum(entropy * weight for entropy, weight in entropies) / sum(
            weight for _, weight in entropies
        )
        sum_of_squares = (
            sum(weight * (entropy - mean_entropy) ** 2 for entropy, weight in entropies)
            + 0.25**2
        )
        thresholds[lang] = mean_entropy, math.sqrt(99 * sum_of_squares / len(entropies))
    for bits, n in map(score_text, texts):
        lang = min(bits, key=bits.get)
        rejected = bits[lang] / n > thresholds[lang][0] + thresholds[lang][
            1
        ] * math.sqrt(1 + 500 / n)
        score, entropy = (
            pytest.approx(x, abs=1e-4)
            for x in (posterior(bits, lang, temperature), bits[lang] / n)
        )
        yield lang, score, entropy, rejected


def test_predictions_scores_and_rejections_match_brute_force(spark):
    def make_dialect_row(n):
        return (
            n,
            f"{generate_text(n, 6 - 2 * (n % 2))} {generate_text(n, 4 + 2 * (n % 2), 'south')}",
            "ab"[n % 2],
        )

    docs = make_docs_df(spark, map(make_dialect_row, range(160)))
    is_calibration = pmod(xxhash64("text"), lit(8)) == 0
    training, calibration = (
        docs.where(condition).select("doc_id", "text", "lang").collect()
        for condition in (~is_calibration, is_calibration)
    )
    texts = [
        f"{make_dialect_row(n)[1]} {'wow ' * (n % 5 * 2)}" for n in range(200, 230)
    ]
    rows = (
        LanguageIdentifier.fit(docs)
        .predict(make_docs_df(spark, enumerate(texts)), keep=[])
        .collect()
    )
    assert list(map(tuple, rows)) == list(
        brute_force_predictions(training, calibration, texts)
    )
    assert (
        len({(row.lang_pred, row.rejected) for row in rows}) > 2
        and min(row.score for row in rows) < 0.9
    )


def test_sharded_models_match_broadcast_models(spark, identifier, monkeypatch):
    docs = make_docs_df(
        spark,
        make_edge_case_rows()
        + make_labelled_rows(range(1000, 1030))
        + [(0, "quite another language", None)],
    )
    expected = identifier.predict(docs, keep=["doc_id", "rank"]).toArrow()
    monkeypatch.delattr(CharacterModels, "collect")
    sharded = LanguageIdentifier.fit(
        make_docs_df(spark, make_labelled_rows(range(300))),
        sizes=MemoryLimits(0, 4000, 20_000, 2),
    )
    assert sharded.models.n_shards > 3 and sharded.temperature == identifier.temperature
    assert_same_table(sharded.limits, identifier.limits)
    assert_same_table(
        sharded.predict(docs, keep=["doc_id", "rank"]), expected, tolerance=1e-12
    )


def test_identifies_over_a_thousand_languages(spark):
    # Each synthetic language has three unique ideographs.
    rows = [
        (n, "".join(chr(0x4E00 + 3 * n + k) for k in (0, 1, 2, 1)), f"tag {n}")
        for n in range(1001)
    ]
    docs = make_docs_df(spark, rows)
    broadcast = LanguageIdentifier.fit(docs)
    for model in (
        broadcast,
        replace(broadcast, sizes=MemoryLimits(broadcast_bytes=0, panel_languages=100)),
    ):
        assert collect_sorted_rows(
            model.predict(docs).select("doc_id", "lang_pred")
        ) == [(n, lang) for n, _, lang in rows]


def test_identifies_known_languages_and_rejects_unknown_ones(spark, identifier):
    unknown_rows = [
        (0, "we would much rather be writing in quite another language today", None),
        (1, "中文 文本 " * 9, None),
    ]
    rows = identifier.predict(
        make_docs_df(spark, make_labelled_rows(range(1000, 1100)) + unknown_rows),
        keep=["lang"],
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.99 for row in rows if row.lang
    )
    assert [row.rejected for row in rows] == [row.lang is None for row in rows]


def test_every_edge_case_row_gets_a_prediction(odd_docs):
    rows = (
        LanguageIdentifier.fit(odd_docs)
        .predict(odd_docs, keep=odd_docs.columns)
        .collect()
    )
    assert [(row.doc_id, row.text, row.rank) for row in rows] == [
        (doc_id, text, "extra") for doc_id, text, _ in make_edge_case_rows()
    ]
    undetermined = [
        (row.doc_id, row.score, row.cross_entropy, row.rejected)
        for row in rows
        if row.lang_pred == "und"
    ]
    assert undetermined == [(doc_id, 0, None, True) for doc_id in (1, 2, 3, 6)]
    assert all(
        row.lang_pred == row.lang for row in rows if row.text and len(row.text) > 100
    )


def test_handles_ties_and_empty_input(spark, identifier, no_docs):
    duplicate_docs = make_docs_df(spark, [(1, "same", "b"), (2, "same", "a")])
    tied_predictions = (
        LanguageIdentifier.fit(duplicate_docs).predict(duplicate_docs).collect()
    )
    assert {(row.lang_pred, row.score) for row in tied_predictions} == {("a", 0.5)}
    assert {
        row.lang_pred
        for row in LanguageIdentifier.fit(no_docs).predict(duplicate_docs).collect()
    } == {"und"}
    assert identifier.predict(no_docs).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, medium_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.02 and 200 < len(rows) < 300
