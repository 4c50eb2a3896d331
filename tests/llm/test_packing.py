import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.packing import first_fit_decreasing, pack_documents
from halfstar.llm.queries import packed_pieces
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_docs_df, make_edge_case_rows, read_rows, texts_by_id


def encode_documents(rows, encoder):
    tokenizer = encoder.vocabulary().tokenizer
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text in texts_by_id(rows).items()
    }


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_search(sizes):
    free_space, expected = [20] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        expected[item] = next(
            bin_id for bin_id, free in enumerate(free_space) if free >= sizes[item]
        )
        free_space[expected[item]] -= sizes[item]
    assert (
        dict(enumerate(first_fit_decreasing(np.array(sizes, int), 20).tolist()))
        == expected
    )


def test_packing_round_trips_edge_case_rows_regardless_of_order(odd_docs, encoder):
    options = {"end_id": 0, "capacity": 100, "pad_id": 99_999, "group_bytes": 100_000}
    sequences = collect_sorted_rows(pack_documents(odd_docs, encoder, **options))
    assert sequences == collect_sorted_rows(
        pack_documents(odd_docs.repartition(3), encoder, **options)
    )
    assert (
        len({row[0] for row in sequences}) == len(sequences)
        and len({row[0] >> 32 for row in sequences}) > 1
    )

    expected = encode_documents(make_edge_case_rows(), encoder)
    unpacked = defaultdict(list)
    for _, n_tokens, input_ids, pieces in sequences:
        ids, offset = np.frombuffer(input_ids, "<u4").tolist(), 0
        for piece in pieces:
            assert (piece.offset, piece.doc_tokens) == (
                offset,
                len(expected[piece.doc_id]),
            )
            unpacked[piece.doc_id] += enumerate(
                ids[offset : offset + piece.length], piece.start
            )
            offset += piece.length
        assert offset == n_tokens <= 100 and set(ids[offset:]) <= {99_999}
    assert {doc_id: sorted(ids) for doc_id, ids in unpacked.items()} == {
        doc_id: list(enumerate(ids)) for doc_id, ids in expected.items()
    }


def test_pads_sequences_unless_length_is_power_of_two(spark, encoder, no_docs):
    def padded_length(n_docs):
        docs_df = make_docs_df(spark, [(doc_id, None) for doc_id in range(n_docs)])
        return (
            len(pack_documents(docs_df, encoder, 0, capacity=16).first().input_ids) // 4
        )

    assert [padded_length(3), padded_length(4)] == [16, 4]
    assert pack_documents(no_docs, encoder, 0).collect() == []


def test_query_packs_all_tokens_with_low_padding_overhead(spark, medium_dir, encoder):
    ids = encode_documents(
        read_rows(medium_dir, "documents", "doc_id", "text"), encoder
    )
    pieces = packed_pieces(spark, medium_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4")
        )
    n_tokens = sum(map(len, ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == n_tokens
        > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
    )
