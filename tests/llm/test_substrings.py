import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.llm import repeats
from halfstar.llm.__main__ import main
from halfstar.llm.substrings import find_longest_repeats, remove_repeated_passages
from halfstar.sources.tables import StoredTable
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


def brute_force_substring_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in texts_by_id(rows).items():
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(runs_of(words, window)):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            (doc_id, deduplicated.decode(), len(words), len(removed_positions))
        )
    return results


def test_edge_case_deduplication_matches_brute_force(odd_docs):
    actual = collect_sorted_rows(remove_repeated_passages(odd_docs))
    assert [row[:4] for row in actual] == brute_force_substring_dedup(
        make_edge_case_rows(), 20
    )
    assert {row[0]: row[4:] for row in actual}[8] == ([30_000], [30_060])


def test_odd_window_size_with_small_vocabulary_and_multi_pass_bucketing(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_FANOUT", 3)
    monkeypatch.setattr(repeats, "BUCKET_RECORDS", 100)
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(40)
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_docs_df(spark, rows), window=13)
    )
    assert [row[:4] for row in actual] == brute_force_substring_dedup(rows, 13)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50)), (2, None)]], ids=["empty", "no repeats"]
)
def test_removes_nothing_without_duplicates(spark, rows):
    assert [
        row[:4]
        for row in collect_sorted_rows(
            remove_repeated_passages(make_docs_df(spark, rows))
        )
    ] == brute_force_substring_dedup(rows, 20)


def test_window_size_doubles_until_no_repeats_remain(spark):
    words = [f"w{i}" for i in range(45)]
    rows = [(size, " ".join(words[:size])) for size in (0, 9, 10, 39, 40, 45)]
    assert collect_sorted_rows(find_longest_repeats(make_docs_df(spark, rows), 10)) == [
        (0, 0),
        (9, 0),
        (10, 10),
        (39, 20),
        (40, 40),
        (45, 40),
    ]


def test_hot_key_does_not_skew_partitions():
    keys = np.where(np.arange(30_000) % 3, np.arange(30_000), 0).astype(np.uint64)
    records = repeats._mark_duplicates(
        repeats.build_occurrences(np.zeros(30_000), np.arange(30_000), keys)
    )
    assert (
        max(Counter((repeats._key_partition_hash(records) % 20).tolist()).values())
        < 1.2 * 30_000 / 20
    )


def test_cli_query_writes_digests_of_deduplicated_text(spark, small_dir, tmp_path):
    expected = brute_force_substring_dedup(
        read_rows(small_dir, "documents", "doc_id", "text"), 20
    )
    digests = [
        (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in expected
    ]
    main(["deduplicated_passages", small_dir, str(tmp_path)])
    assert collect_sorted_rows(StoredTable(spark, tmp_path).read()) == digests
