import math
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from halfstar.llm.quality import jensen_shannon, evaluate_quality, fit_language_profiles
from halfstar.llm.queries import quality_verdicts
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    SYLLABLES,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    runs_of,
    split_words,
)


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := runs_of(words, 8))
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def class_histogram(text):
    def classify_char(char):
        overrides = {"#*$%&|<>": 8, ".,;:'\"()-": 6, "\t\n\v\f\r": 5}
        category_classes = {"Lu": 2, "L": 1, "M": 1, "N": 3, "Z": 4, "P": 7, "S": 7}
        category = unicodedata.category(char)
        default_class = category_classes.get(category) or category_classes.get(
            category[0], 0
        )
        return next(
            (class_id for chars, class_id in overrides.items() if char in chars),
            default_class,
        )

    counts = Counter(map(classify_char, text))
    return [counts[class_id] for class_id in range(9)]


def distance(left_counts, right_counts):
    pairs = [
        (a / sum(left_counts), b / sum(right_counts))
        for a, b in zip(left_counts, right_counts)
    ]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )


def brute_force_predictions(train_rows, texts, n_common):
    texts_by_lang, profiles = defaultdict(list), {}
    for _, text, lang in train_rows:
        texts_by_lang[lang].append(text)
    for lang, lang_texts in texts_by_lang.items():
        quantized_freqs = zip(
            *[
                [round(2000 * n / len(text)) for n in class_histogram(text)]
                for text in lang_texts
            ]
        )
        word_counts = Counter(
            word for text in lang_texts for word in split_words(text, lower=True)
        )
        *common, (_, next_count) = word_counts.most_common(n_common + 1)
        assert next_count < common[-1][1]
        profiles[lang] = (
            [max(statistics.median(column), 0.5) for column in quantized_freqs],
            dict(common),
            word_counts.total(),
        )

    for text in texts:
        word_counts, candidates = Counter(split_words(text, lower=True)), []
        for lang, (class_freqs, common, total) in profiles.items():
            observed = [word_counts[word] for word in common]
            word_distance = distance(
                [*observed, word_counts.total() - sum(observed)],
                [*common.values(), total - sum(common.values())],
            )
            char_distance = distance(class_histogram(text), class_freqs)
            checks = [
                (char_distance, 8, len(text), 100),
                (word_distance, n_common, word_counts.total(), 50),
            ]
            threshold_ratios = [
                d / math.sqrt(0.25**2 + k / (8 * math.log(2) * n)) * (n >= min_n)
                for d, k, n, min_n in checks
            ]
            reported = [
                pytest.approx(d) if n >= min_n else None for d, _, n, min_n in checks
            ]
            candidates.append((max(threshold_ratios), lang, *reported))
        threshold_ratio, *nearest = min(candidates)
        yield not brute_force_quality_metrics(0, text)[
            -1
        ] and threshold_ratio <= 1, *nearest


def test_distances_and_predictions_match_brute_force(spark):
    train_rows = [
        (n, f"{generate_text(n, 150, lang).capitalize()}.", lang)
        for lang in SYLLABLES
        for n in range(21)
    ]
    texts = [
        generate_text(90 + n, size, lang)
        for n, size in enumerate([25, 49, 50, 400])
        for lang in SYLLABLES
    ]
    texts += [
        f"{generate_text(n, 200 - n)} {generate_text(n, n).upper()}"
        for n in range(0, 200, 10)
    ]
    texts += [
        f"{generate_text(n, 200 - n)} {' '.join(f'{k}%' for k in range(n))}"
        for n in range(0, 200, 10)
    ]
    profiles = fit_language_profiles(make_docs_df(spark, train_rows), common_words=8)
    rows = evaluate_quality(make_docs_df(spark, enumerate(texts)), profiles).collect()
    assert [row[7:] for row in rows] == list(
        brute_force_predictions(train_rows, texts, 8)
    )
    assert 15 < sum(row.kept for row in rows) < 35


def test_chunked_profiles_give_same_results_for_over_1000_languages(spark, odd_docs):
    # The language tags are synthetic.
    tagged_rows = [
        (n, generate_text(n % 900, 60, list(SYLLABLES)[n % 3]), f"tag {n}")
        for n in range(1001)
    ]
    profiles = fit_language_profiles(make_docs_df(spark, tagged_rows))
    docs_df = odd_docs.dropna(subset="doc_id").union(
        make_docs_df(spark, tagged_rows[20:50])
    )
    expected_df = evaluate_quality(docs_df, profiles, keep=["doc_id", "rank"])
    chunked_df = evaluate_quality(
        docs_df, profiles, keep=["doc_id", "rank"], broadcast_bytes=200_000
    )
    assert profiles.n_languages == 1001 and collect_sorted_rows(
        chunked_df
    ) == collect_sorted_rows(expected_df)


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0]])
    assert jensen_shannon(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        [0, 1, 0.557923], abs=1e-6
    )


def test_edge_case_metrics_match_brute_force(odd_docs):
    rows = evaluate_quality(
        odd_docs, fit_language_profiles(odd_docs), keep=["doc_id", "kept", "n_words"]
    ).collect()
    assert [row[:7] for row in rows] == [
        brute_force_quality_metrics(doc_id, text)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_histogram_checks_reject_outliers_but_skip_short_texts(spark):
    profiles = fit_language_profiles(
        make_docs_df(
            spark,
            [
                (n, generate_text(n, 200, lang), lang)
                for lang in SYLLABLES
                for n in range(30)
            ],
        )
    )
    keywords = [word for word in generate_text(99, 900).split() if len(word) > 6]
    title_case_text = generate_text(99, 300).title()
    texts = [
        generate_text(99, 300),
        generate_text(99, 60, "east"),
        title_case_text,
        " ".join(keywords),
        " ".join(keywords[:30]),
    ]
    docs_df = make_docs_df(spark, enumerate(texts))
    clean, other_lang, title_case, keyword_spam, short = evaluate_quality(
        docs_df, profiles
    ).collect()
    assert [(row.kept, row.nearest_lang) for row in (clean, other_lang)] == [
        (True, "north"),
        (True, "east"),
    ]
    assert (
        not title_case.kept
        and not title_case.base_failed
        and title_case.word_distance == clean.word_distance
    )
    assert (
        not keyword_spam.kept
        and not keyword_spam.base_failed
        and keyword_spam.character_distance < 0.2
    )
    assert short.kept and short.word_distance is None


def test_only_base_rules_apply_without_language_profiles(spark, no_docs):
    profiles = fit_language_profiles(no_docs)
    assert evaluate_quality(no_docs, profiles).collect() == []
    result_df = evaluate_quality(
        make_docs_df(
            spark, [(1, generate_text(1, 19)), (2, generate_text(1, 20).upper())]
        ),
        profiles,
    )
    assert [row.kept for row in result_df.collect()] == [False, True]


def test_query_metrics_are_exact_and_predictions_agree_with_labels(spark, medium_dir):
    rows = sorted(quality_verdicts(spark, medium_dir).collect())
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    assert [row[:7] for row in rows] == sorted(
        brute_force_quality_metrics(*row)
        for row in read_rows(medium_dir, "documents", "doc_id", "text")
    )
    predictions_by_label = {
        label: [
            row.kept
            for row in rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[1]) > 0.97
        and np.mean(predictions_by_label[0]) < 0.1
    )
