import hashlib
import random

import pytest

from halfstar.llm.phrase_index import PhraseIndex
from halfstar.llm.queries import benchmark_overlap
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import ScratchFolder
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


def extract_terms(text):
    return split_words(text, lower=True, pattern=rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def extract_phrases(text, window):
    terms = extract_terms(text)
    return set(runs_of(terms, min(window, len(terms)))) if terms else set()


def brute_force_matches(rows, items, window=10):
    item_ids_by_phrase = {}
    for item_id, text in items:
        for phrase in extract_phrases(text, window):
            item_ids_by_phrase.setdefault(phrase, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    for doc_id, text in texts_by_id(rows).items():
        terms = extract_terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_phrase)):
            for start, ngram in enumerate(runs_of(terms, length)):
                if ngram in item_ids_by_phrase:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_phrase[ngram]
        yield doc_id, len(terms), len(matched_positions), bool(
            matched_positions
        ), sorted(matched_ids)


def make_items_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string").coalesce(
        1
    )


def test_edge_case_rows_and_items_match_brute_force(spark, odd_docs, tmp_path):
    reformatted_text = ", ".join(generate_text(1, 60).split()[5:40]).replace("k", "K")
    items = [
        (10, reformatted_text),
        (10, reformatted_text),
        (9, generate_text(1, 12)),
        (1, "one"),
        (2, "again " * 30),
    ]
    items += [(3, None), (4, "?"), (None, "34 46")]
    result_df = (
        PhraseIndex(spark, tmp_path)
        .build(odd_docs)
        .contamination(make_items_df(spark, items))
    )
    assert collect_sorted_rows(result_df.drop("near_items")) == list(
        brute_force_matches(make_edge_case_rows(), items)
    )


@pytest.mark.parametrize("slop", [0, 2, 5])
def test_slop_matches_across_stripes_respect_document_boundaries(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("aaaabbcde", k=rng.randrange(25))))
        for doc_id in range(40)
    ]
    items = [
        (item_id, " ".join(rng.choices("aabcdef", k=rng.randrange(1, 7))))
        for item_id in range(20)
    ]
    expected = []
    for item_id, phrase in [
        (item_id, phrase)
        for item_id, text in items
        for phrase in extract_phrases(text, 4)
    ]:
        for doc_id, terms in [(doc_id, extract_terms(text)) for doc_id, text in rows]:
            for start in (
                start for start, term in enumerate(terms) if term == phrase[0]
            ):
                remaining = enumerate(
                    terms[start : start + len(phrase) + slop], start + 1
                )
                end = [
                    next((end for end, term in remaining if term == query_term), None)
                    for query_term in phrase
                ][-1]
                expected += (
                    [(doc_id, str(item_id), start, end, end - start - len(phrase))]
                    if end
                    else []
                )

    PhraseIndex(spark, tmp_path).build(make_docs_df(spark, rows))
    matches_df = PhraseIndex(spark, tmp_path).search(
        make_items_df(spark, items), window=4, slop=slop, task_pairs=2
    )
    assert (
        collect_sorted_rows(matches_df) == sorted(expected)
        and max(gaps for *_, gaps in expected) == slop
    )


def test_items_are_read_and_tokenized_only_on_executors(spark, tmp_path, monkeypatch):
    rows = [(n, generate_text(n, 40)) for n in range(12)]
    items = [(n, generate_text(n, 25)) for n in range(0, 24, 3)]
    index = PhraseIndex(spark, tmp_path).build(make_docs_df(spark, rows))
    items_df = make_items_df(spark, items)

    def fail_if_called(*_, **__):
        raise AssertionError("the items must stay on the executors")

    # These patches affect only the driver, since tasks run in separate worker processes.
    monkeypatch.setattr(type(items_df), "toLocalIterator", fail_if_called)
    monkeypatch.setattr("halfstar.llm.words.Words.of", fail_if_called)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
    actual = collect_sorted_rows(index.contamination(items_df).drop("near_items"))
    assert (
        actual == list(brute_force_matches(rows, items))
        and sum(row[3] for row in actual) == 4
    )


def test_larger_benchmark_adds_no_index_scans_and_prunes_segments(
    spark, tmp_path, monkeypatch
):
    rows = [(n, generate_text(n, 300)) for n in range(400)]
    stored_dfs = []
    index = PhraseIndex(spark, tmp_path).build(make_docs_df(spark, rows).repartition(8))
    original_store = ScratchFolder.store
    monkeypatch.setattr(
        ScratchFolder,
        "store",
        lambda *args: stored_dfs.append(args[1]) or original_store(*args),
    )

    def count_index_scans(n_items):
        items = [(n, generate_text(n, 100)) for n in range(395, 395 + n_items)]
        stored_dfs.clear()
        result_df = index.contamination(make_items_df(spark, items)).drop("near_items")
        assert collect_sorted_rows(result_df) == list(brute_force_matches(rows, items))
        plans = [df._jdf.queryExecution().sparkPlan().toString() for df in stored_dfs]
        assert not [
            plan for plan in plans if "CartesianProduct" in plan or "NestedLoop" in plan
        ]
        return sum(
            any(str(tmp_path) in path for path in df.inputFiles()) for df in stored_dfs
        )

    assert count_index_scans(6) == count_index_scans(4000) == 3
    (probes_df,) = (
        df for df in stored_dfs if df.columns == ["segment", "phrase", "items"]
    )
    assert probes_df.count() < 0.1 * 8 * 4000 * 91


def test_passage_with_gap_is_near_match_but_not_contaminated(spark, tmp_path):
    index = PhraseIndex(spark, tmp_path).build(
        make_docs_df(spark, [(1, "a b c d x e f")])
    )
    assert collect_sorted_rows(
        index.contamination(make_items_df(spark, [(7, "a b c d e f")]))
    ) == [(1, 7, 0, False, [], ["7"])]


def test_empty_tables(spark, no_docs, tmp_path):
    index = PhraseIndex(spark, tmp_path)
    assert (
        collect_sorted_rows(
            index.build(no_docs).contamination(make_items_df(spark, [(1, "one")]))
        )
        == []
    )
    index.build(make_docs_df(spark, [(1, None)]))
    for items in ([], [(1, "")], [(1, "one")]):
        assert collect_sorted_rows(
            index.contamination(make_items_df(spark, items))
        ) == [(1, 0, 0, False, [], [])]


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    items = read_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_matched, contaminated, item_ids in brute_force_matches(
            rows, items
        )
    ]
    assert (
        collect_sorted_rows(benchmark_overlap(spark, medium_dir).drop("n_near_items"))
        == expected
    )
    assert any(row[-1] for row in expected)
