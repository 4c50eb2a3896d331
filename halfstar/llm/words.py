"""Tokenize and hash batches of texts directly on UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.llm.arrays import combine, from_binary, mix64, owners, to_binary


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# Spans up to this many bytes use vectorized hashing, eight bytes at a time. Longer ones are rare and hashed in a loop.
SHORT_SPAN = 48
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def encode_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Null texts are treated as empty."""
    data, offsets = from_binary(
        texts.fill_null("") if texts.null_count else texts, np.uint8
    )
    return data.tobytes(), offsets


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    sizes = ends - starts
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(lanes[starts] & _LANE_MASKS[np.minimum(sizes, 8)])
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, SHORT_SPAN, 8):
        remaining = sizes[pending] - offset
        lane = lanes[starts[pending] + offset] & _LANE_MASKS[np.minimum(remaining, 8)]
        hashes[pending] = combine(hashes[pending], lane)
        pending = pending[remaining > 8]
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in long_spans],
        np.uint64,
    )
    return combine(hashes, sizes)


def span_strings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte spans as an Arrow string array. The spans must be in ascending order and must not overlap."""
    offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    spans_and_gaps = to_binary(np.frombuffer(data, np.uint8), offsets)
    return spans_and_gaps.take(np.arange(0, 2 * len(starts), 2)).view(pa.string())


@dataclass
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t+1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_WHITESPACE, lower: bool = False
    ) -> Words:
        """Tokenize texts into maximal runs of bytes in ``alphabet``. ``lower`` only lowercases ASCII letters."""
        data, text_offsets = encode_utf8(texts)
        in_word = np.concatenate([[False], byte_class_mask(data, alphabet), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        return cls(
            data.lower() if lower else data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return owners(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words as strings, optionally filtered by a boolean mask or ascending indices."""
        return span_strings(self.data, self.starts[selection], self.ends[selection])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words. N-grams never cross text boundaries."""
        start_idx = np.flatnonzero(
            np.arange(length, len(self) + length) <= self.bounds[1:][self.rows]
        )
        hashes = self.hashes
        for offset in range(1, length):
            hashes = combine(hashes[:-1], self.hashes[offset:])
        return start_idx, hashes[start_idx]
