import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.induced_sorting import SEPARATOR, sort_suffixes
from halfstar.llm.queries import deduplicated_bytes
from halfstar.llm.spill import PageStore, PriorityQueue
from halfstar.llm.suffix_dedup import RepeatSearch, remove_repeated_bytes
from halfstar.session import setting
from tests.comparison import collect_sorted_rows, collect_stage_metrics
from tests.llm.samples import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    texts_by_id,
)


def brute_force_suffix_dedup(rows, length):
    texts = {doc_id: text.encode() for doc_id, text in texts_by_id(rows).items()}
    counts = Counter(
        data[i : i + length]
        for data in texts.values()
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in texts.items():
        keep_mask = bytearray([1]) * len(data)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        bounds = [[span[side] for span in spans] for side in (0, 1)]
        yield doc_id, bytes(compress(data, keep_mask)), len(data), keep_mask.count(
            0
        ), len(spans), *bounds


def assert_suffix_order_matches_brute_force(texts, store):
    suffixes = [
        suffix
        for text in texts
        for suffix in [text[start:] for start in range(len(text) + 1)]
    ]
    expected = sorted(
        range(len(suffixes)),
        key=lambda position: (suffixes[position], position),
        reverse=True,
    )
    actual = pa.concat_batches(
        list(sort_suffixes((np.array([*text, SEPARATOR]) for text in texts), store))
    )
    assert actual["position"].to_pylist() == expected
    assert actual["common"].to_pylist()[1:] == [
        len(commonprefix([suffixes[a], suffixes[b]])) for a, b in pairwise(expected)
    ]


def test_priority_queue_is_stable_across_spills_and_merges_and_cleans_up_files(
    tmp_path,
):
    keys = np.random.default_rng(0).integers(-20, 20, 6000) << 57
    with PageStore(tmp_path.as_uri(), 40_000) as store:
        queue = PriorityQueue(store)
        for serials in np.split(np.arange(6000), 120):
            queue.push(pa.record_batch({"key": keys[serials], "serial": serials}))
        assert store.resident_bytes <= 40_000 and any(tmp_path.iterdir())
        drained = pa.concat_batches(list(queue.drain(below=0)))
        assert (
            drained["serial"].to_pylist()
            == np.argsort(keys, kind="stable")[: np.sum(keys < 0)].tolist()
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("seed", range(12))
def test_suffix_and_lcp_arrays_match_brute_force_on_repetitive_texts(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = range(1, [2, 3, 4, 50][seed % 4])

    def make_text():
        motifs = (
            bytes(rng.choices(alphabet, k=rng.choice([1, 1, 3])))
            for _ in range(rng.randrange(30))
        )
        return b"".join(motif * rng.choice([1, 1, 2, 9]) for motif in motifs)

    with PageStore(tmp_path.as_uri(), [10_000, 50_000, 1 << 20][seed % 3]) as store:
        assert_suffix_order_matches_brute_force(
            [make_text() for _ in range(5)] * 2 + [b"", make_text()], store
        )


def test_external_sort_of_large_shard_uses_bounded_memory(tmp_path, monkeypatch):
    texts = [generate_text(seed % 150, 40).encode() for seed in range(200)]
    resident_sizes = []
    spill_ratios = []
    with PageStore(tmp_path.as_uri(), 100_000) as store:
        store.block_records, original_put = 1000, store.put

        def spy_put(page):
            resident_sizes.append(store.resident_bytes + page.nbytes)
            spill_ratios.append(len(store._spilled) / (1 + len(store._resident)))
            return original_put(page)

        monkeypatch.setattr(store, "put", spy_put)
        assert_suffix_order_matches_brute_force(texts, store)
    assert max(resident_sizes) < 200_000 and max(spill_ratios) > 10


@pytest.mark.parametrize("length", [1, 50])
def test_dedup_matches_brute_force_on_edge_case_rows(odd_docs, length):
    assert collect_sorted_rows(
        remove_repeated_bytes(odd_docs, length).drop("text")
    ) == list(brute_force_suffix_dedup(make_edge_case_rows(), length))


def test_skewed_anchor_is_resharded_without_losing_matches(spark, monkeypatch):
    rng = random.Random(0)
    line = "all rights reserved, made up"
    anchor_lengths = []
    rows = [
        (
            n,
            f"{generate_text(rng.randrange(150), 4)}{line}{generate_text(rng.randrange(150), 4)}",
        )
        for n in range(200)
    ]
    original_spans = RepeatSearch.spans
    monkeypatch.setattr(
        RepeatSearch,
        "spans",
        lambda *args: anchor_lengths.append(args[2]) or original_spans(*args),
    )
    deduped_df = remove_repeated_bytes(
        make_docs_df(spark, rows), 40, shard_bytes=3000, memory_bytes=200_000
    )
    assert collect_sorted_rows(deduped_df.drop("text")) == list(
        brute_force_suffix_dedup(rows, 40)
    ) and anchor_lengths[:2] == [10, 25]


def test_resharding_skewed_anchor_avoids_one_task_per_shuffle_partition(spark):
    # Near-duplicates of a synthetic line, which require multiple search passes.
    rng = random.Random(0)
    line = "all rights reserved, made up"
    actual = []
    rows = [
        (
            n,
            f"{generate_text(rng.randrange(150), 4)}{line}{generate_text(rng.randrange(150), 4)}",
        )
        for n in range(200)
    ]
    n_partitions = 20 * spark.sparkContext.defaultParallelism

    def run_dedup():
        actual.extend(
            collect_sorted_rows(
                remove_repeated_bytes(
                    make_docs_df(spark, rows), 40, shard_bytes=3000
                ).drop("text")
            )
        )

    with (
        setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        stages = collect_stage_metrics(spark, run_dedup)
    assert actual == list(brute_force_suffix_dedup(rows, 40))
    assert not [
        stage
        for stage in stages
        if stage.outputRecords() and stage.numCompleteTasks() >= n_partitions
    ]


def test_texts_sharing_only_a_short_line_skip_suffix_sort(spark, monkeypatch):
    # Random bytes around a synthetic line longer than an anchor, plus two texts that share a full window.
    rng = random.Random(0)
    sizes = []
    original_sorted_shards = RepeatSearch._sorted_shards
    line = rng.randbytes(65).hex()
    passage = rng.randbytes(200).hex()
    shared = [passage] * 2 + [line] * 200
    rows = [
        (n, f"{rng.randbytes(200).hex()}{part}{rng.randbytes(200).hex()}")
        for n, part in enumerate(shared)
    ]

    def spy_sorted_shards(self, excerpts, stretch_bytes):
        sizes.extend(len(row.data) for row in excerpts.collect())
        return original_sorted_shards(self, excerpts, stretch_bytes)

    monkeypatch.setattr(RepeatSearch, "_sorted_shards", spy_sorted_shards)
    assert collect_sorted_rows(
        remove_repeated_bytes(make_docs_df(spark, rows)).drop("text")
    ) == list(brute_force_suffix_dedup(rows, 400))
    assert 800 <= sum(sizes) < 5000


def test_partial_utf8_character_is_replaced_and_matches_stay_within_documents(spark):
    docs_df = make_docs_df(
        spark, [(1, "abcé"), (2, "abcè"), (3, "xy"), (4, "zw"), (5, "xyzw")]
    )
    assert [
        row[-1] for row in collect_sorted_rows(remove_repeated_bytes(docs_df, 4))
    ] == ["�", "�", "xy", "zw", "xyzw"]


def test_accepts_empty_input_and_rejects_zero_length(no_docs):
    assert remove_repeated_bytes(no_docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_bytes(no_docs, 0)


def test_query_matches_brute_force(spark, small_dir):
    reference_rows = brute_force_suffix_dedup(
        read_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(deduped).hexdigest())
        for doc_id, deduped, *counts, _, _ in reference_rows
    ]
    assert collect_sorted_rows(
        deduplicated_bytes(spark, small_dir)
    ) == expected and any(row[2] for row in expected)
