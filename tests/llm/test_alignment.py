import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from halfstar.llm.alignment import LinkStatistics, TokenAligner
from halfstar.llm.encoding import Encoder, parse_vocabulary, get_vocabulary_path
from halfstar.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, aligned_tokens
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_docs_df, make_edge_case_rows, read_rows


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(
        *[
            Encoder(spark, get_vocabulary_path(name), True)
            for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)
        ]
    )


@cache
def tokenizers():
    """Load the reference BPE and SentencePiece tokenizers. The BPE one uses the same vocabulary via another library."""
    bpe = parse_vocabulary(
        get_vocabulary_path("byte_bpe_50k.tiktoken").read_bytes()
    ).encoding
    return bpe, SentencePieceProcessor(
        model_file=str(get_vocabulary_path(PIECE_VOCABULARY))
    )


def get_groups_and_links(text):
    bpe, sp = tokenizers()
    ids_a = bpe.encode_ordinary(f" {text}")
    ids_b = sp.encode(text or "")
    bytes_a = bpe.decode_tokens_bytes(ids_a)
    pieces = zip(ids_b, map(sp.id_to_piece, ids_b))
    bytes_b = [
        bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in pieces
    ]
    if not text or b"".join(bytes_b) != f" {text}".encode():
        return [], []
    byte_to_token = [
        [i for i, token in enumerate(tokens) for _ in token] + [len(tokens)]
        for tokens in (bytes_a, bytes_b)
    ]
    boundaries = sorted(
        set(accumulate(map(len, bytes_a), initial=0))
        & set(accumulate(map(len, bytes_b), initial=0))
    )
    groups = [
        [
            ids[index[start] : index[end]]
            for ids, index in zip((ids_a, ids_b), byte_to_token)
        ]
        for start, end in pairwise(boundaries)
    ]
    return groups, [
        (ids_a[i], ids_b[j]) for i, j in sorted(set(zip(*byte_to_token)))[:-1]
    ]


def brute_force_alignment(rows):
    aligned = [get_groups_and_links(text) for _, text, *_ in rows]
    counts = Counter(pair for _, links in aligned for pair in set(links))
    max_counts = {id_a: count for (id_a, _), count in reversed(counts.most_common())}
    for (doc_id, *_), (groups, links) in zip(rows, aligned):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        yield (
            doc_id,
            *token_counts,
            len(groups),
            len(links),
            n_best,
            sum(map(counts.get, links)),
        ), groups


def extract_groups(row):
    def unpack(ids, sizes):
        *groups, _ = np.split(
            np.frombuffer(ids, "<u4"), np.frombuffer(sizes, "<i4").cumsum()
        )
        return [group.tolist() for group in groups]

    return list(
        map(
            list,
            zip(
                unpack(row.ids_a, row.group_sizes_a),
                unpack(row.ids_b, row.group_sizes_b),
            ),
        )
    )


@pytest.mark.parametrize("max_broadcast", [0, 10**6], ids=["joined", "broadcast"])
def test_edge_case_alignments_and_scores_match_brute_force(
    spark, aligner, max_broadcast
):
    texts = [
        "a <|endoftext|> b </s><unk> <0x41>",
        "low▁block",
        "  two  spaces \n\n",
        "中文 \U0001f600 ﬁ é\xa0x",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 20))
    aligned_df = aligner.align(make_docs_df(spark, rows), keep=("doc_id", "score"))
    actual = (
        LinkStatistics(
            aligner, aligned_df.withColumnRenamed("score", "row"), max_broadcast
        )
        .scores()
        .collect()
    )
    summaries = [
        ((row.doc_id, *row[2:6], row.n_best, row.count_sum), extract_groups(row))
        for row in actual
    ]
    assert sorted(summaries, key=repr) == sorted(brute_force_alignment(rows), key=repr)
    assert {row.row for row in actual} == {"extra"} and {
        row.doc_id for row in actual if not row.n_a
    } == {1, 2, 21}


def test_pair_counts_use_document_frequency_and_mark_all_ties_as_best(spark, aligner):
    statistics = LinkStatistics(
        aligner, aligner.align(make_docs_df(spark, [(1, "12 12"), (2, "12")]))
    )
    bpe, sp = tokenizers()
    (id_a,) = bpe.encode_ordinary(" 12")
    assert collect_sorted_rows(statistics.pair_counts.drop("pair")) == [
        (id_a, id_b, 2, True) for id_b in sorted(sp.encode("12"))
    ]


def test_empty_input_returns_no_rows(aligner, no_docs):
    assert LinkStatistics(aligner, aligner.align(no_docs)).scores().collect() == []


def test_query_matches_brute_force(spark, small_dir):
    expected = []
    for summary, groups in brute_force_alignment(
        read_rows(small_dir, "documents", "doc_id", "text")
    ):
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        expected.append(
            (*summary, serialised and hashlib.sha256(serialised.encode()).hexdigest())
        )
    assert collect_sorted_rows(aligned_tokens(spark, small_dir)) == sorted(expected)
