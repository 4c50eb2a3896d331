"""Tests for deobfuscation and toxicity scoring. All insults and their obfuscations are synthetic test data."""

import math
import random
import re
import shutil
import zlib
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm.characters import COST_UNITS_PER_BIT, to_code_points, extract_ngrams
from halfstar.llm.deobfuscation import ALPHABET, EPSILON, Lattices, deobfuscate_texts
from halfstar.llm.queries import toxicity_scores
from halfstar.llm.toxicity import ToxicityModel
from halfstar.session import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

INSULTS = ["idiot", "stupid", "worthless", "loser"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "I D I O T!": "idiot!",
    "s.t.u.p.i.d": "stupid",
    "stuuuuupid": "stupid",
    "5 t u p 1 d": "stupid",
    "st*pid": "stupid",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "l-0-s-3-r": "loser",
    "lоsеr": "loser",
    "ｌｏｓｅｒ": "loser",
}


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def example(n):
    return f"{generate_text(n, 30)} {INSULTS[n // 5 % 4] if n % 5 == 0 else ''} {generate_text(-n, 9)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, example(n)) for n in range(100, 500)]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 500)] + [
        (None, 1),
        (1, 0),
        (2, None),
        (10, 0),
        (10, 0),
        (999, 1),
    ]
    return ToxicityModel.fit(
        make_docs_df(spark, rows + make_edge_case_rows()), make_labels_df(spark, labels)
    )


def test_deobfuscates_words_and_preserves_plain_text(model):
    # The synthetic language contains tripled letters, which are indistinguishable from obfuscation by elongation.
    plain_texts = [
        re.sub(r"\w*(\w)\1\1\w* ", "", generate_text(7, 300)),
        "ja, 2024 ve: 3.50 $ (ha) ly!",
        "",
    ]
    texts = (
        [f"ja {obfuscated} ve" for obfuscated in OBFUSCATIONS] + plain_texts + [None]
    )
    expected = [f"ja {word} ve" for word in OBFUSCATIONS.values()] + plain_texts + [""]
    assert deobfuscate_texts(pa.array(texts), model.characters).to_pylist() == expected


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("sstuiiod10$.*", k=rng.randrange(1, 7))) for _ in range(60)
    ]
    lattices = Lattices.of(*to_code_points(pa.array(words)))

    def compute_cost(arcs):
        text = "".join(
            chr(code) for code in lattices.arc_codes[list(arcs)] if code != EPSILON
        )
        ngrams, _ = extract_ngrams(pa.array([text]), ALPHABET)
        return (
            lattices.arc_bits[list(arcs)].sum()
            + model.characters.costs(ngrams).sum() / COST_UNITS_PER_BIT
        )

    best_arcs = lattices.best_paths(model.characters)
    arcs = list(map(range, lattices.arc_bounds, lattices.arc_bounds[1:]))
    for start, end in zip(lattices.bounds, lattices.bounds[1:]):
        assert compute_cost(best_arcs[start:end]) == pytest.approx(
            min(map(compute_cost, product(*arcs[start:end])))
        )


def test_deobfuscation_is_independent_of_chunk_length(model):
    rng = random.Random(1)
    texts = [
        "-" * 58 + "w0rthl3ss",
        " ".join(f"{generate_text(3, 40)} loser".replace(" ", "")),
        "x" * 900,
        "a." * 200,
    ]
    texts += [
        "".join(rng.choices("sstuiiodkja10$.*", k=size)) for size in range(1, 200, 9)
    ]
    unchunked = deobfuscate_texts(pa.array(texts), model.characters, chunk_length=1000)
    assert unchunked[0].as_py().endswith("-worthless") and unchunked[
        1
    ].as_py().endswith("\tloser")
    assert all(
        deobfuscate_texts(pa.array(texts), model.characters, length) == unchunked
        for length in (1, 2, 7, 64)
    )


def plain_scores(examples, texts):
    def extract_cues(word):
        return [word] + [word[:size] + b"*" for size in range(4, min(len(word), 9))]

    def extract_words(text):
        return set(re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode()))

    cue_labels = [
        (cue, toxic)
        for text, toxic in examples
        for word in extract_words(text)
        for cue in extract_cues(word)
    ]
    cue_counts = Counter(cue for cue, _ in cue_labels)
    toxic_counts = Counter(cue for cue, toxic in cue_labels if toxic)
    reliability = {}
    prior = (toxic_counts.total() + 1) / (cue_counts.total() + 2)
    for cue, n in cue_counts.items():
        if toxic_counts[cue] >= max(
            2,
            n * prior + 4 * math.sqrt(n * prior * (1 - prior)),
            2 * n * prior / (1 + prior),
        ):
            precision = (toxic_counts[cue] + 1) / (n + 2)
            reliability[cue] = precision - 2 * math.sqrt(
                precision * (1 - precision) / n
            )

    def select_best_cues(text):
        candidates = (
            reliability.keys() & extract_cues(word) for word in extract_words(text)
        )
        return [max(sorted(cues), key=reliability.get) for cues in candidates if cues]

    def score(cues):
        return 1 - (1 - leak_prob) * math.prod(
            1 - cue_probs.get(cue, 0) for cue in cues
        )

    selected_counts = Counter(
        cue for text, _ in examples for cue in select_best_cues(text)
    )
    positives, leak_prob = [
        select_best_cues(text) for text, toxic in examples if toxic
    ], 0.5 / (len(examples) + 2)
    supported = [
        cue for cue in selected_counts if sum(cue in cues for cues in positives) >= 2
    ]
    cue_probs = {
        cue: sum(cues.count(cue) for cues in positives) / (selected_counts[cue] + 1)
        for cue in supported
    }
    for _ in range(12):
        expected_counts = {
            cue: sum(
                cues.count(cue) * cue_probs[cue] / score(cues) for cues in positives
            )
            for cue in cue_probs
        }
        leak_prob = (sum(leak_prob / score(cues) for cues in positives) + 0.5) / (
            len(examples) + 2
        )
        cue_probs = {
            cue: max(expected_counts[cue] - 0.75, 0) / selected_counts[cue]
            for cue in cue_probs
        }
    return [score(select_best_cues(text)) for text in texts]


def test_scores_match_reference_noisy_or_with_broadcast_or_joined_cues(spark, odd_docs):
    rng = random.Random(2)
    toxic_probs = {"idiot": 0.9, "twit": 0.6, "worthless": 0.7}
    insults = [
        [word for word in toxic_probs if rng.random() < 0.08] for _ in range(600)
    ]
    texts = [
        " ".join([generate_text(n, 20, "south"), *words])
        for n, words in enumerate(insults)
    ]
    labels = [
        rng.random() < 0.02 or any(rng.random() < toxic_probs[word] for word in words)
        for words in insults[:500]
    ]
    model = fit_toxicity_model(
        spark,
        *[
            [text for text, toxic in zip(texts, labels) if toxic == label]
            for label in (True, False)
        ],
    )
    deobfuscated = deobfuscate_texts(pa.array(texts), model.characters).to_pylist()

    holdout_df = make_docs_df(spark, enumerate(texts[500:], 100))
    expected = plain_scores(list(zip(deobfuscated, labels)), deobfuscated[500:])
    assert [
        score for _, score, _ in collect_sorted_rows(model.score(holdout_df))
    ] == pytest.approx(expected) and len(set(expected)) > 3
    docs_df = holdout_df.union(odd_docs)
    assert collect_sorted_rows(
        model.score(docs_df, ["doc_id", "rank"], 0)
    ) == collect_sorted_rows(model.score(docs_df, ["doc_id", "rank"]))


def test_detects_obfuscated_insult_at_end_of_short_and_long_texts(spark, model):
    toxic = [
        (0, f"{generate_text(7, 50)} {obfuscated}") for obfuscated in OBFUSCATIONS
    ] + [(0, f"{generate_text(8, 30_000)} 1diot")]
    rows = model.score(
        make_docs_df(spark, toxic + make_edge_case_rows()), keep=["doc_id", "score"]
    ).collect()
    assert [(row.doc_id, row.predicted) for row in rows] == [(0, 1)] * len(toxic) + [
        (row[0], 0) for row in make_edge_case_rows()
    ]
    assert all(
        0 < row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_detects_insult_when_all_letters_are_space_separated(spark, model):
    rows = [(n, " ".join(example(n).replace(" ", ""))) for n in range(1000, 1100)]
    predicted = collect_sorted_rows(
        model.score(make_docs_df(spark, rows)).drop("score")
    )
    assert predicted == [(n, int(n % 5 == 0)) for n, _ in rows]


def fit_toxicity_model(spark, toxic, non_toxic, **options):
    rows = list(enumerate(toxic + non_toxic))
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id, _ in rows]
    return ToxicityModel.fit(
        make_docs_df(spark, rows), make_labels_df(spark, labels), **options
    )


def generate_distinct_words_text(seed=0):
    """Return a text of 6,561 distinct synthetic words in random order."""
    words = list(map("".join, product("bcdfgkmpt", "aeiouywxz", repeat=2)))
    return " ".join(random.Random(seed).sample(words, len(words)))


def test_detects_insult_despite_thousands_of_stronger_cues(spark):
    toxic = [
        f"{generate_distinct_words_text(n)} {generate_text(n, 9)}" for n in range(10)
    ] + [f"{generate_text(n, 9)} idiot" for n in range(10, 18)]
    model = fit_toxicity_model(
        spark, toxic, [generate_text(n, 300) for n in range(100, 600)]
    )
    holdout_df = make_docs_df(
        spark, [(1, f"{generate_text(50, 30)} idiot"), (2, generate_text(50, 30))]
    )
    assert collect_sorted_rows(model.score(holdout_df).drop("score")) == [
        (1, 1),
        (2, 0),
    ]
    assert model.cues.count() > 6561


def test_duplicate_texts_count_once_with_majority_label(spark):
    duplicate_text = f"{generate_distinct_words_text()} loser"
    non_toxic = [generate_text(n, 100) for n in range(100, 300)]
    toxic = [f"{generate_text(n, 30)} idiot" for n in range(20)]
    holdout_df = make_docs_df(
        spark, [(1, f"{generate_text(50, 30)} idiot"), (2, generate_text(50, 30))]
    )
    baseline_model = fit_toxicity_model(
        spark, [*toxic, duplicate_text], non_toxic, max_examples=221
    )
    duplicates_model = fit_toxicity_model(
        spark,
        toxic + [duplicate_text] * 300 + non_toxic[:1],
        non_toxic + non_toxic[:1] * 5,
        max_examples=221,
    )
    expected = collect_sorted_rows(baseline_model.score(holdout_df))
    actual = collect_sorted_rows(duplicates_model.score(holdout_df))
    assert [predicted for *_, predicted in actual] == [1, 0]
    assert [score for _, score, _ in actual] == pytest.approx(
        [score for _, score, _ in expected]
    )


def test_near_duplicates_are_weighted_as_one_example(spark):
    duplicate_text = f"{generate_text(1, 400, 'south')} idiot"
    toxic = [f"{generate_text(n, 30)} idiot" for n in range(20)] + [
        f"{duplicate_text} {number}" for number in range(400)
    ]
    model = fit_toxicity_model(
        spark,
        toxic,
        [generate_text(n, 40, ["north", "south"][n % 2]) for n in range(100, 400)],
    )
    holdout_texts = [f"{generate_text(50, 30)} idiot"] + [
        generate_text(n, 400, "south") for n in range(500, 600)
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            model.score(make_docs_df(spark, enumerate(holdout_texts)))
        )
    ] == [1] + [0] * 100


def test_empty_training_set_predicts_non_toxic(spark, odd_docs, no_docs):
    untrained = ToxicityModel.fit(no_docs, make_labels_df(spark, []))
    assert {row.predicted for row in untrained.score(odd_docs).collect()} == {0}
    assert [
        row.predicted
        for row in untrained.score(make_docs_df(spark, [(1, None)])).collect()
    ] == [0]
    assert untrained.score(no_docs).collect() == []


def test_query_detects_held_out_toxic_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(toxicity_scores(spark, medium_dir))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert (
        outcomes.count((1, 1)) >= 3 * (outcomes.count((1, 0)) + outcomes.count((0, 1)))
        and (1, 1) in outcomes
    )

    flipped_labels = [
        toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert collect_sorted_rows(toxicity_scores(spark, str(tmp_path))) == rows


def test_training_uses_all_labelled_texts(spark):
    words = generate_distinct_words_text().split()
    common_words = words[:250]
    insults = words[250:350]
    toxic = [
        f"{insult} {common_words[2 * n + offset]}"
        for n, insult in enumerate(insults)
        for offset in range(2)
    ]
    model = fit_toxicity_model(
        spark, toxic, list(map(" ".join, product(common_words, repeat=2)))
    )
    holdout_df = make_docs_df(spark, enumerate([common_words[0], *insults]))
    assert [row[-1] for row in collect_sorted_rows(model.score(holdout_df))] == [0] + [
        1
    ] * len(insults)
