"""Encode texts to token ids using a vocabulary file, with caching that is much cheaper than encoding each text in full.

Common tokenizers never merge across word boundaries, and most words in a corpus repeat. Texts are therefore split into
pieces at those boundaries, and each Python worker caches the token ids of the pieces it has seen in a fixed-size table.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.arrays import sizes_to_bounds, factorize, slice_by_size, concat_ranges
from halfstar.llm.corpus import cache_for_stage
from halfstar.llm.words import (
    byte_class,
    hash_spans,
    byte_class_mask,
    span_strings,
    encode_utf8,
)

CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23
STEP_BYTES = 1 << 20
PIECES_PER_CALL = 128

# GPT-2's pre-tokenization pattern. tiktoken rank files do not include one.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace runs much longer than this overflow the stack in tiktoken's regex engine.
_LONG_WHITESPACE_LENGTH = 1000

# Appended to a SentencePiece model, this sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Byte-level vocabularies map these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SPACE = byte_class(rb"[ \n]")
_VISIBLE = byte_class(rb"[\x21-\x7E\x80-\xFF]")
_PUNCTUATION = byte_class(rb'[.,;:!?")*#$%&]')
_LETTER = byte_class(rb"[A-Za-z]")

# Splitting into pieces is enabled for a tokenizer only if it does not change the token ids of this text.
_PROBE_TEXT = "It's one,  two.\n\nThree (4.5%) \n café! <|endoftext|> x  y; end. "


def get_vocabulary_path(name: str) -> Path:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class JsonVocabulary:
    """A ``tokenizers`` JSON vocabulary. Special token strings map to their ids unless ``plain`` is set."""

    def __init__(self, definition: bytes, plain: bool = False):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        self.size = max(self.tokenizer.get_vocab().values()) + 1

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pieces(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        """Return all token ids and the count per piece. Pre-tokenized input keeps pieces separate within one call."""
        encoded = self.tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pieces)
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The byte-level decoding of each token. Tokens outside that alphabet fall back to their UTF-8 bytes."""
        shifted = enumerate(
            (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100
        )
        alphabet = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(code): byte for code, byte in shifted
        }
        tokens = (
            self.tokenizer.id_to_token(token_id) or "" for token_id in range(self.size)
        )
        return pa.array(
            [
                bytes(map(alphabet.get, t)) if set(t) <= alphabet.keys() else t.encode()
                for t in tokens
            ]
        )


class TiktokenVocabulary:
    """A ``tiktoken`` vocabulary, with one Base64-encoded token and its rank per line."""

    def __init__(self, definition: bytes):
        lines = (line.split(b" ") for line in definition.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = self._encoding(SPLIT_PATTERN)
        self.size = self.encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        """Encode a text. If tiktoken cannot split it, pre-tokenize here with the same pattern and encode each word."""
        if len(text) < _LONG_WHITESPACE_LENGTH or not regex.search(
            rf"\s{{{_LONG_WHITESPACE_LENGTH}}}", text
        ):
            return self.encoding.encode_ordinary(text)
        return list(
            chain.from_iterable(
                map(self._unsplit.encode_ordinary, regex.findall(SPLIT_PATTERN, text))
            )
        )

    def encode_pieces(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        return _flatten_lists(list(map(self.encode, pieces)))

    @cached_property
    def token_bytes(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array([tokens.get(rank, b"") for rank in range(self.size)])

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"[\s\S]+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


class SentencePieceVocabulary:
    """A SentencePiece model. Like the other formats it adds nothing, so callers must supply the usual leading space."""

    def __init__(self, definition: bytes):
        self.processor = SentencePieceProcessor(
            model_proto=definition + _NO_DUMMY_PREFIX
        )
        self.size = self.processor.get_piece_size()

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text)

    def encode_pieces(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        return _flatten_lists(self.processor.encode(pieces, num_threads=1))

    @cached_property
    def token_bytes(self) -> pa.Array:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self.processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self.processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array(map(id_to_bytes, range(self.size)), pa.binary())


Vocabulary = JsonVocabulary | TiktokenVocabulary | SentencePieceVocabulary


def parse_vocabulary(definition: bytes, plain: bool = False) -> Vocabulary:
    """Detect the vocabulary format and parse it. Of the three formats, only SentencePiece is binary."""
    if b"\0" in definition:
        return SentencePieceVocabulary(definition)
    return (
        JsonVocabulary(definition, plain)
        if definition.lstrip().startswith(b"{")
        else TiktokenVocabulary(definition)
    )


class Encoder:
    """A tokenizer for use in Spark tasks. Its file is broadcast, so only the driver needs access to it.

    If ``plain`` is set, special token strings are encoded as ordinary text. Workers keep the tokenizer and its piece
    cache across jobs unless ``transient`` is set, in which case both are evicted when the worker runs another stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        plain: bool = False,
        transient: bool = False,
    ):
        self.name = Path(path).name
        self.plain = plain
        self.transient = transient
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())

    def vocabulary(self) -> Vocabulary:
        return self._cache().vocabulary

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return 32-bit token ids and per-text bounds, appending ``eos_id`` to each text if set. Nulls act as empty."""
        cache = self._cache()
        data, text_bounds = encode_utf8(texts)
        ids = [np.empty(0, "<u4")]
        sizes = np.empty(len(texts), np.int64)
        for batch_slice in slice_by_size(np.diff(text_bounds), STEP_BYTES):
            offsets = text_bounds[batch_slice.start : batch_slice.stop + 1]
            token_ids, bounds = cache.encode(
                data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            ids.append(
                token_ids
                if eos_id is None
                else np.insert(token_ids.astype("<u4"), bounds[1:], eos_id)
            )
            sizes[batch_slice] = np.diff(bounds) + (eos_id is not None)
        return np.concatenate(ids), sizes_to_bounds(sizes)

    def _cache(self) -> PieceCache:
        args = self._definition.value, self.plain
        return (
            cache_for_stage(_new_piece_cache, *args)
            if self.transient
            else _piece_cache(*args)
        )


def word_end_mask(data: bytes) -> np.ndarray:
    """Return a mask of the bytes that are whitespace after a visible character, or punctuation after a letter."""
    codes = np.frombuffer(data, np.uint8)
    mask = np.zeros(len(data), bool)
    mask[1:] = byte_class_mask(data, _SPACE)[1:] & byte_class_mask(data, _VISIBLE)[:-1]
    # Non-ASCII whitespace starts with the byte C2, E1, E2 or E3, and whitespace runs must not be split.
    mask[2:] &= codes[:-2] != 0xC2
    mask[3:] &= codes[:-3] - np.uint8(0xE1) > 2
    mask[1:] |= (
        byte_class_mask(data, _PUNCTUATION)[1:] & byte_class_mask(data, _LETTER)[:-1]
    )
    return mask


class PieceCache:
    """Caches token ids by piece hash. Each slot holds its two newest entries, and the cache is cleared when full."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        slots: int = CACHE_SLOTS,
        capacity: int = CACHE_IDS,
    ):
        self.vocabulary = vocabulary
        self.slots = slots
        self.capacity = capacity
        self.hashes = np.zeros((2, slots), np.uint64)
        self.spans = np.zeros((2, slots, 2), np.int32)
        self.ids = np.empty(capacity, np.min_scalar_type(vocabulary.size - 1))
        self.used = 0

        probe = _PROBE_TEXT.encode()
        splits = np.concatenate(
            [[0], np.flatnonzero(word_end_mask(probe)), [len(probe)]]
        )
        piecewise_ids, _ = self._tokenize(span_strings(probe, splits[:-1], splits[1:]))
        self.may_cut = piecewise_ids.tolist() == vocabulary.encode(_PROBE_TEXT)

    def encode(
        self, data: bytes, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.used >= self.capacity:
            self.hashes[:], self.used = 0, 0
        is_split = np.append(word_end_mask(data) & self.may_cut, True)
        is_split[text_bounds] = True
        splits = np.flatnonzero(is_split)
        hashes = hash_spans(data, splits[:-1], splits[1:])
        slots = ((hashes >> 32) * self.slots >> 32).view(np.int64)

        spans = self.spans[0].take(slots, axis=0)
        misses = np.flatnonzero(self.hashes[0][slots] != hashes)
        spans[misses] = self.spans[1].take(slots[misses], axis=0)
        misses = misses[self.hashes[1][slots[misses]] != hashes[misses]]
        codes, first_indices = factorize(hashes[misses])
        unique_misses = misses[first_indices]
        new_spans = self._append(
            *self._tokenize(
                span_strings(data, splits[unique_misses], splits[unique_misses + 1])
            )
        )
        spans[misses] = new_spans[codes]
        self._remember(slots[unique_misses], hashes[unique_misses], new_spans)

        starts, sizes = spans.T
        return (
            self.ids.take(concat_ranges(starts, sizes)),
            sizes_to_bounds(sizes)[np.searchsorted(splits, text_bounds)],
        )

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, self.ids.dtype)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(pieces), PIECES_PER_CALL):
            strings = (
                pieces[start : start + PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            token_ids, counts = self.vocabulary.encode_pieces(strings)
            ids.append(np.array(token_ids, self.ids.dtype))
            sizes.append(counts)
        return np.concatenate(ids), np.concatenate(sizes)

    def _remember(
        self, slots: np.ndarray, hashes: np.ndarray, spans: np.ndarray
    ) -> None:
        _, first_indices = factorize(slots)
        for table, entries in ((self.hashes, hashes), (self.spans, spans)):
            table[1][slots[first_indices]] = table[0][slots[first_indices]]
            table[0][slots[first_indices]] = entries[first_indices]

    def _append(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], ids])
        self.ids[start : self.used] = ids
        return np.column_stack([start + sizes_to_bounds(sizes)[:-1], sizes])


def _flatten_lists(lists: list[list[int]]) -> tuple[list[int], np.ndarray]:
    return list(chain.from_iterable(lists)), np.fromiter(map(len, lists), np.int64)


def _new_piece_cache(definition: bytes, plain: bool) -> PieceCache:
    return PieceCache(parse_vocabulary(definition, plain))


_piece_cache = lru_cache(maxsize=2)(_new_piece_cache)
