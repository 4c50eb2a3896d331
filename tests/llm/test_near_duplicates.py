import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.components import connected_components
from halfstar.llm.near_duplicates import JaccardJoin, SketchConfig
from halfstar.llm.queries import near_duplicate_groups
from halfstar.session import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    runs_of,
    texts_by_id,
    split_words,
)


def build_shingle_sets(rows, shingle_size):
    words_by_id = {
        doc_id: split_words(text, lower=True)
        for doc_id, text in texts_by_id(rows).items()
    }
    return {
        doc_id: set(runs_of(words, min(shingle_size, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }


def find_similar_pairs(sets, threshold_pct):
    pairs = combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def brute_force_clusters(rows, shingle_size, threshold_pct):
    sets = build_shingle_sets(rows, shingle_size)
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b in find_similar_pairs(sets, threshold_pct):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in sets.items()
    ]


def make_borderline_rows():
    """Generate edited and truncated copies on both sides of the similarity threshold and size band boundaries."""
    rng, texts = random.Random(1), []
    for seed, size in enumerate([6, 20, 36, 70, 70, 135]):
        variants = [generate_text(seed, size).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            words[rng.randrange(len(words))] = rng.choice(["edit", "change"])
            variants.append(words[: max(1, len(words) - rng.randrange(3))])
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_edge_case_clusters_match_brute_force(odd_docs):
    assert collect_sorted_rows(
        JaccardJoin(odd_docs).components().drop("set_id")
    ) == brute_force_clusters(make_edge_case_rows(), 5, 80)


def test_finds_all_pairs_near_threshold_with_small_tiles(spark):
    rows = make_borderline_rows()
    join = JaccardJoin(make_docs_df(spark, rows), 4, 0.85, tile_sets=3)
    sets = build_shingle_sets(rows, 4)
    assert collect_sorted_rows(
        join.components().drop("set_id")
    ) == brute_force_clusters(rows, 4, 85)

    set_ids = {row.doc_id: row.set_id for row in join.membership.collect()}
    expected = {
        tuple(sorted((set_ids[a], set_ids[b])))
        for a, b in find_similar_pairs(sets, 85)
        if sets[a] != sets[b]
    }
    assert collect_sorted_rows(join.pairs()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in sorted(expected)
    ]


def make_templated_page(seed, n_words=400, n_changed=14):
    words = [f"w{pos}" for pos in range(n_words)]
    rng = random.Random(seed)
    for pos in rng.sample(range(n_words), n_changed):
        words[pos] = f"x{rng.randrange(50_000)}"
    return " ".join(words)


def test_comparisons_scale_linearly_for_templated_pages(spark):
    def count_comparisons(n_pages):
        pages = [(n, make_templated_page(n)) for n in range(n_pages)]
        near_duplicates = [(-1 - n, f"{text} and more") for n, text in pages[::100]]
        join = JaccardJoin(
            make_docs_df(spark, pages + near_duplicates).repartition(8), 4, 0.85
        )
        duplicates_df = (
            join.components()
            .where("doc_id != component_id")
            .select("doc_id", "component_id")
        )
        assert collect_sorted_rows(duplicates_df) == [
            (n, -1 - n) for n, _ in pages[::100]
        ]
        return join.comparisons.value

    small_count = count_comparisons(2000)
    large_count = count_comparisons(8000)
    assert 0 < large_count < 4.5 * small_count and large_count < 20 * 8000


def test_sets_with_many_unique_shingles_still_match_smaller_sets(spark):
    """Pages with a long unique suffix reach the similarity threshold only against the shortest pages."""
    rng = random.Random(0)
    suffixes = [
        " ".join(f"t{n}.{k}" for k in range(rng.choice([0, 3, 10, 12, 14, 16, 18])))
        for n in range(80)
    ]
    rows = [
        (n, f"{make_templated_page(n, 100, rng.randrange(3))} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    join = JaccardJoin(make_docs_df(spark, rows), 1, 0.85, tile_sets=4)
    sets = build_shingle_sets(rows, 1)
    distinct_sets = {
        doc_id: shingles
        for doc_id, shingles in sets.items()
        if list(sets.values()).index(shingles) == doc_id
    }
    assert collect_sorted_rows(join.pairs().drop("similarity")) == find_similar_pairs(
        distinct_sets, 85
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    assert collect_sorted_rows(
        JaccardJoin(make_docs_df(spark, rows), 1, 0.85).pairs()
    ) == [(1, 2, 0.85)]


def test_empty_input_returns_no_components(no_docs):
    assert JaccardJoin(no_docs).components().collect() == []


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    config = SketchConfig(1, Fraction(4, 5))
    words = [f"w{i}" for i in range(400)]
    sketches = config.sketch(
        *config.shingles(pa.array([" ".join(words[:380]), " ".join(words[20:])]))
    )
    left, right = np.array(sketches.bits().to_pylist()).view(np.uint64)
    assert 34 <= np.bitwise_count(left ^ right).sum() <= 40


@pytest.mark.parametrize(
    "options", [{"shingle_words": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_options(no_docs, options):
    with pytest.raises(ValueError):
        JaccardJoin(no_docs, **options)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (100, 150),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "left long, right long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 20)
    ] + [(node, 100) for node in range(101, 200)]


def test_query_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        near_duplicate_groups(spark, small_dir)
    ) == brute_force_clusters(rows, 4, 85)
