import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from halfstar.llm.encoding import PieceCache, parse_vocabulary, get_vocabulary_path
from halfstar.llm.queries import (
    BYTE_VOCABULARY,
    MULTILINGUAL_VOCABULARY,
    WORD_VOCABULARY,
)
from halfstar.llm.words import Words, encode_utf8
from tests.llm.samples import runs_of, split_words

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85  　́aB.,'1$éΣİ中\U0001f600",
    "'s",
    "<|endoftext|>",
    "long" * 13,
    "eight888",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_and_ngram_hashes_match_iff_contents_match(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:], lower=True)
    expected = [split_words(text, lower=True) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.encode() for word in words.strings().to_pylist()] == sum(expected, [])
    for length in (1, 3):
        ngrams = [ngram for text in expected for ngram in runs_of(text, length)]
        hashes = words.windows(length)[1].tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


@pytest.fixture(
    scope="module",
    params=[WORD_VOCABULARY, BYTE_VOCABULARY, MULTILINGUAL_VOCABULARY, None],
)
def tiny_cache(request):
    """Return a cache small enough to force collisions and resets. The last tokenizer's input must not be split."""
    supports_splitting = request.param is not None
    vocabulary = parse_vocabulary(
        get_vocabulary_path(request.param or BYTE_VOCABULARY).read_bytes()
    )
    if not supports_splitting:
        vocabulary.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True
        )
    cache = PieceCache(vocabulary, slots=8, capacity=200)
    assert cache.may_cut == supports_splitting
    return cache


@settings(deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_cached_encoding_matches_full_text_encoding(tiny_cache, texts):
    ids, offsets = tiny_cache.encode(*encode_utf8(pa.array(texts, pa.string())))
    expected = [tiny_cache.vocabulary.encode(text or "") for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


def test_long_whitespace_run_round_trips_with_rank_vocabulary():
    vocabulary = parse_vocabulary(
        get_vocabulary_path(MULTILINGUAL_VOCABULARY).read_bytes()
    )
    text = f"a{' ' * 1_200_000}b"
    ids, _ = PieceCache(vocabulary, slots=8).encode(*encode_utf8(pa.array([text])))
    assert vocabulary.encoding.decode(ids.tolist()) == text
