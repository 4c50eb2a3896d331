"""Normalize leetspeak, spaced-out letters and repeated characters by Viterbi decoding with a noisy channel model.

Each word becomes a *lattice* in which every character has one arc per candidate: the character itself, a letter it
resembles, or a deletion. Each arc carries the channel cost of that obfuscation in bits, and a character language model
adds the cost of the path's output. All words in a batch are decoded together, one character position at a time.

Long lattices, such as a fully spaced-out text, are split into *chunks* that are searched in parallel. Each chunk passes
its surviving states to the next, which is searched again if they differ from the entry state it assumed (Maleki et al.,
2014). The best path is therefore independent of the chunk length.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.llm.arrays import (
    sizes_to_bounds,
    factorize,
    slice_by_size,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_lists,
)
from halfstar.llm.characters import (
    COST_UNITS_PER_BIT,
    BOUNDARY_SYMBOL,
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    to_code_points,
    compact_symbol_table,
    from_code_points,
)
from halfstar.llm.words import Words

# Maps leetspeak digits and symbols to candidate letters. An asterisk can mask any vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
    "ι": "i",
    "ο": "o",
}

# Channel costs in bits. Deleting a character avoids its language model cost, so deletions must not be too cheap.
SUBSTITUTION_BITS = 3.0
BROKEN_WORD_BITS = 6.0
SEPARATOR_BITS = 2.0
STRAY_CHAR_BITS = 10.0
DOUBLED_LETTER_BITS = 8.0
STRETCHED_LETTER_BITS = 2.0

# Spaced-out letters have no visible word boundaries. Prefer over-segmenting, and emit each inferred break as a tab.
MIN_SPACED_LETTERS = 3
SPACING_BITS = 4.0
INFERRED_WORD_BREAK = b"\t"

# The model must have been trained on these symbols.
ALPHABET = compact_symbol_table

# A lattice whose chunks have not converged after SWEEPS passes is retried with longer chunks.
CHUNK_LENGTH = 64
SWEEPS = 5
CHUNK_GROWTH = 8

# Maximum number of arcs per batch of chunks, which bounds the number of paths held in memory.
ARCS_PER_SEARCH = 1 << 16

EPSILON = sys.maxunicode + 1
_HISTORY_BITS = SYMBOL_BITS * (ORDER - 1)
_HISTORY = np.uint64((1 << _HISTORY_BITS) - 1)


@dataclass(frozen=True)
class Lattices:
    """Flattened lattices. Lattice ``i`` starts at ``bounds[i]``, and position ``p``'s arcs at ``arc_bounds[p]``."""

    bounds: np.ndarray
    arc_bounds: np.ndarray
    arc_codes: np.ndarray
    arc_bits: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, bounds: np.ndarray) -> Lattices:
        """Build lattices. A position's first arc keeps the character; if it is deletable, the last is ``EPSILON``."""
        n_substitutes, offsets, substitutes = _build_substitution_table()
        is_letter = ALPHABET()[codes] != BOUNDARY_SYMBOL
        n_substitutes = n_substitutes[codes] * np.repeat(
            row_sums(is_letter, bounds) > 0, np.diff(bounds)
        )
        between_letters = _is_between_marks(is_letter, bounds)
        between_letterlike = _is_between_marks(is_letter | (n_substitutes > 0), bounds)
        breaks_word = ~is_letter & np.where(
            n_substitutes > 0, between_letters, between_letterlike
        )

        equals_prev = np.zeros(len(codes) + 2, bool)
        equals_prev[2:-1] = codes[1:] == codes[:-1]
        equals_prev[bounds + 1] = False
        is_repeated = equals_prev[1:-1] & (is_letter | (n_substitutes > 0))
        is_stretched = is_repeated & (equals_prev[:-2] | equals_prev[2:])
        is_deletable = is_repeated | breaks_word

        arc_bounds = sizes_to_bounds(1 + n_substitutes + is_deletable)
        arc_codes = np.empty(arc_bounds[-1], np.uint32)
        arc_bits = np.zeros(arc_bounds[-1], np.float32)
        arc_codes[arc_bounds[:-1]] = codes
        is_spacing = breaks_word & (codes <= ord(" "))
        arc_codes[arc_bounds[:-1][is_spacing]] = ord(INFERRED_WORD_BREAK)
        arc_bits[arc_bounds[:-1][breaks_word & ~is_spacing]] = BROKEN_WORD_BITS

        pos = np.flatnonzero(n_substitutes)
        arcs = concat_ranges(arc_bounds[pos] + 1, n_substitutes[pos])
        arc_codes[arcs], arc_bits[arcs] = (
            substitutes[concat_ranges(offsets[codes[pos]], n_substitutes[pos])],
            SUBSTITUTION_BITS,
        )

        pos = np.flatnonzero(is_deletable)
        conditions = [
            is_stretched[pos],
            is_repeated[pos],
            n_substitutes[pos] > 0,
            is_spacing[pos],
        ]
        arc_codes[arc_bounds[pos + 1] - 1] = EPSILON
        arc_bits[arc_bounds[pos + 1] - 1] = np.select(
            conditions,
            [STRETCHED_LETTER_BITS, DOUBLED_LETTER_BITS, STRAY_CHAR_BITS, SPACING_BITS],
            SEPARATOR_BITS,
        )
        return cls(bounds, arc_bounds, arc_codes, arc_bits)

    def best_paths(
        self, model: CharacterModel, chunk_length: int = CHUNK_LENGTH
    ) -> np.ndarray:
        """Return each position's arc on its lattice's minimum-cost path. Ties go to the lowest history, then arc."""
        best_arcs = self.arc_bounds[:-1].copy()
        pending = np.flatnonzero(
            np.diff(self.arc_bounds[self.bounds]) > np.diff(self.bounds)
        )
        while len(pending):
            pending = ChunkSearch(self, model, pending, chunk_length).decode_into(
                best_arcs
            )
            chunk_length *= CHUNK_GROWTH
        return best_arcs


class SearchStep(NamedTuple):
    """The survivor paths at one position: their sorted states, costs, last arcs and backpointers to the previous step.

    A state packs the chunk's index within its batch into the high bits and the last emitted symbols into the low bits.
    """

    states: np.ndarray
    costs: np.ndarray
    arcs: np.ndarray
    parents: np.ndarray

    @property
    def numbers(self) -> np.ndarray:
        return (self.states >> _HISTORY_BITS).astype(np.int64)


# The (history, cost) pairs of the paths entering a chunk, with costs relative to the best path.
EntryState = tuple[tuple[int, int], ...]
_INITIAL_ENTRY_STATE: EntryState = ((BOUNDARY_SYMBOL, 0),)


class ChunkTransition(NamedTuple):
    """The next chunk's entry state, and a map from each path's exit history to its entry history."""

    onward: EntryState
    origins: dict[int, int]


class ChunkSearch:
    """Viterbi search over fixed-length lattice chunks. Chunks with the same arcs and entry state are searched once."""

    def __init__(
        self,
        lattices: Lattices,
        model: CharacterModel,
        lattice_ids: np.ndarray,
        chunk_length: int,
    ):
        n_chunks = -(-np.diff(lattices.bounds)[lattice_ids] // chunk_length)
        self.lattices = lattices
        self.model = model
        self.owners = np.repeat(lattice_ids, n_chunks)
        self.starts = lattices.bounds[self.owners] + chunk_length * concat_ranges(
            0, n_chunks
        )
        remaining = lattices.bounds[self.owners + 1] - self.starts
        self.sizes = np.minimum(remaining, chunk_length)
        self.closes = remaining <= chunk_length

        linked_chunks = np.flatnonzero(np.repeat(n_chunks > 1, n_chunks)).tolist()
        self.contents = {chunk: self._digest(chunk) for chunk in linked_chunks}
        self.entries = dict.fromkeys(linked_chunks, _INITIAL_ENTRY_STATE)
        self.crossings: dict[tuple[bytes, EntryState], ChunkTransition] = {}

    def decode_into(self, best_arcs: np.ndarray) -> np.ndarray:
        """Write the best paths of converged lattices to ``best_arcs`` and return the ids of the remaining lattices."""
        stale = self._hand_over()
        for _ in range(SWEEPS):
            unique_chunks = {self._question(chunk): chunk for chunk in stale}
            for batch in self._portions(
                np.array(list(unique_chunks.values()), np.int64)
            ):
                self._cross(batch)
            stale = stale and self._hand_over()
        converged = ~np.isin(self.owners, self.owners[stale])
        exit_histories = np.zeros(len(self.owners), np.uint64)
        for chunk in np.flatnonzero(converged & ~self.closes)[::-1].tolist():
            exit_histories[chunk] = self.crossings[self._question(chunk + 1)].origins[
                int(exit_histories[chunk + 1])
            ]
        for batch in self._portions(np.flatnonzero(converged)):
            self._trace(batch, exit_histories[batch], best_arcs)
        return np.unique(self.owners[stale])

    def _digest(self, chunk: int) -> bytes:
        lattices = self.lattices
        start = self.starts[chunk]
        bounds = lattices.arc_bounds[start : start + self.sizes[chunk] + 1]
        arcs = slice(bounds[0], bounds[-1])
        parts = (
            self.closes[chunk],
            bounds - bounds[0],
            lattices.arc_codes[arcs],
            lattices.arc_bits[arcs],
        )
        return xxhash.xxh3_128_digest(b"".join(part.tobytes() for part in parts))

    def _question(self, chunk: int) -> tuple[bytes, EntryState]:
        return self.contents[chunk], self.entries[chunk]

    def _hand_over(self) -> list[int]:
        """Propagate entry states through cached transitions and return the chunks with no cached transition."""
        stale = []
        for chunk in self.entries:
            if not (transition := self.crossings.get(self._question(chunk))):
                stale.append(chunk)
            elif not self.closes[chunk]:
                self.entries[chunk + 1] = transition.onward
        return stale

    def _portions(self, chunks: np.ndarray) -> list[np.ndarray]:
        arc_bounds = self.lattices.arc_bounds
        starts = self.starts[chunks]
        n_arcs = arc_bounds[starts + self.sizes[chunks]] - arc_bounds[starts]
        return [
            chunks[batch_slice]
            for batch_slice in slice_by_size(n_arcs, ARCS_PER_SEARCH)
        ]

    def _forward(self, chunks: np.ndarray) -> list[SearchStep]:
        """Run the forward pass. Return the entry states, then the best path into each state at each position."""
        lattices = self.lattices
        sizes = self.sizes[chunks]
        entries = (
            self.entries.get(chunk, _INITIAL_ENTRY_STATE) for chunk in chunks.tolist()
        )
        paths = [
            (idx << _HISTORY_BITS | state, cost)
            for idx, entry in enumerate(entries)
            for state, cost in entry
        ]
        states, costs = np.array(paths, np.uint64).T
        steps = [
            SearchStep(
                states, costs.astype(np.int64), *np.zeros((2, len(paths)), np.int64)
            )
        ]
        for offset in range(sizes.max()):
            active = np.flatnonzero(sizes[steps[-1].numbers] > offset)
            positions = self.starts[chunks[steps[-1].numbers[active]]] + offset
            fanouts = (
                lattices.arc_bounds[positions + 1] - lattices.arc_bounds[positions]
            )
            parents = np.repeat(active, fanouts)
            arcs = concat_ranges(lattices.arc_bounds[positions], fanouts)
            chunk_idx = steps[-1].numbers[parents]
            histories = steps[-1].states[parents] & _HISTORY
            costs = steps[-1].costs[parents] + (
                lattices.arc_bits[arcs] * COST_UNITS_PER_BIT
            ).astype(np.int64)

            emitting = np.flatnonzero(lattices.arc_codes[arcs] != EPSILON)
            _extend_paths(
                self.model,
                histories,
                costs,
                emitting,
                ALPHABET()[lattices.arc_codes[arcs[emitting]]],
            )
            if len(
                final_paths := np.flatnonzero(
                    self.closes[chunks[chunk_idx]] & (sizes[chunk_idx] == offset + 1)
                )
            ):
                _extend_paths(
                    self.model, histories, costs, final_paths, BOUNDARY_SYMBOL
                )

            states = chunk_idx.astype(np.uint64) << _HISTORY_BITS | histories
            order = np.lexsort((costs, states))
            best = order[find_run_bounds(states[order])[:-1]]
            steps.append(
                SearchStep(states[best], costs[best], arcs[best], parents[best])
            )
        return steps

    def _cross(self, chunks: np.ndarray) -> None:
        """Compute and cache the transitions of the given chunks.

        Paths that continue along the same arcs differ only in the costs of their next few symbols. A path that trails
        the best one by more than the maximum cost of those symbols can never win, so it is pruned.
        """
        max_symbol_cost = SYMBOL_BITS * COST_UNITS_PER_BIT + ORDER * int(
            self.model.entry_costs.max()
        )
        steps = self._forward(chunks)
        entry_histories = steps[0].states & _HISTORY
        for size, step in enumerate(steps[1:], 1):
            entry_histories, exiting = entry_histories[step.parents], np.flatnonzero(
                self.sizes[chunks[step.numbers]] == size
            )
            columns = (
                chunks[step.numbers],
                step.states & _HISTORY,
                step.costs,
                entry_histories,
            )
            chunk_ids, histories, costs, origin_histories = (
                column[exiting].tolist() for column in columns
            )
            for start, end in pairwise(find_run_bounds(step.numbers[exiting]).tolist()):
                exit_histories, min_cost = histories[start:end], min(costs[start:end])
                deltas = zip(
                    exit_histories, (cost - min_cost for cost in costs[start:end])
                )
                next_entry = tuple(
                    (history, cost)
                    for history, cost in deltas
                    if cost <= ORDER * max_symbol_cost
                )
                origins = dict(zip(exit_histories, origin_histories[start:end]))
                self.crossings[self._question(chunk_ids[start])] = ChunkTransition(
                    next_entry, origins
                )

    def _trace(
        self, chunks: np.ndarray, exit_histories: np.ndarray, best_arcs: np.ndarray
    ) -> None:
        """Backtrack from each chunk's exit history and write the path to ``best_arcs``."""
        final_states = (
            np.arange(len(chunks), dtype=np.uint64) << _HISTORY_BITS | exit_histories
        )
        paths = np.empty(0, np.int64)
        for offset, step in reversed(list(enumerate(self._forward(chunks)[1:]))):
            paths = np.append(
                paths,
                np.searchsorted(
                    step.states, final_states[self.sizes[chunks] == offset + 1]
                ),
            )
            best_arcs[self.starts[chunks[step.numbers[paths]]] + offset] = step.arcs[
                paths
            ]
            paths = step.parents[paths]


def deobfuscate_texts(
    texts: pa.Array, model: CharacterModel, chunk_length: int = CHUNK_LENGTH
) -> pa.Array:
    """Return the most likely deobfuscated form of each text, in lowercase. Null texts are treated as empty.

    Words are separated by a single space, or by ``INFERRED_WORD_BREAK`` where the input had no explicit boundary.
    """
    words = _join_spaced_letters(Words.of(texts))
    word_codes, first_indices = factorize(words.hashes)
    codes, bounds = to_code_points(pc.utf8_lower(words.strings(first_indices)))
    lattices = Lattices.of(codes, bounds)
    emitted = lattices.arc_codes[lattices.best_paths(model, chunk_length)]
    decoded_words = from_code_points(
        emitted[emitted != EPSILON], sizes_to_bounds(emitted != EPSILON)[bounds]
    )
    return pc.binary_join(to_lists(decoded_words.take(word_codes), words.bounds), " ")


def _join_spaced_letters(words: Words) -> Words:
    """Merge runs such as ``w o r d`` into a single word. The last letter may have trailing punctuation."""
    singles = np.flatnonzero(words.ends - words.starts <= 4)
    singles = singles[
        pc.match_substring_regex(words.strings(singles), r"^.[.,;:!?]*$").to_numpy(
            zero_copy_only=False
        )
    ]
    is_adjacent = (words.starts[singles[1:]] - words.ends[singles[:-1]] == 1) & (
        np.diff(words.rows[singles]) == 0
    )
    run_bounds = find_run_bounds(sizes_to_bounds(~is_adjacent)[: len(singles)])
    long_runs = np.flatnonzero(np.diff(run_bounds) >= MIN_SPACED_LETTERS)
    merged = singles[
        concat_ranges(run_bounds[long_runs] + 1, np.diff(run_bounds)[long_runs] - 1)
    ]
    bounds = words.bounds - np.searchsorted(merged, words.bounds)
    return Words(
        words.data,
        np.delete(words.starts, merged),
        np.delete(words.ends, merged - 1),
        bounds,
    )


def _is_between_marks(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return whether ``mask`` is set somewhere both before and after each position within the same lattice."""
    cumsum = sizes_to_bounds(mask).astype(np.int32)
    sizes = np.diff(bounds)
    return (cumsum[:-1] > np.repeat(cumsum[bounds[:-1]], sizes)) & (
        cumsum[1:] < np.repeat(cumsum[bounds[1:]], sizes)
    )


def _extend_paths(
    model: CharacterModel,
    histories: np.ndarray,
    costs: np.ndarray,
    paths: np.ndarray,
    symbols,
) -> None:
    """Extend each given path by one symbol in place. A boundary resets the history; repeated boundaries are free."""
    ngrams = histories[paths] << SYMBOL_BITS | symbols
    codes, first_indices = factorize(ngrams)
    costs[paths] += (model.costs(ngrams[first_indices]) * (ngrams[first_indices] != 0))[
        codes
    ]
    histories[paths] = (ngrams & _HISTORY) * (symbols != BOUNDARY_SYMBOL)


@cache
def _build_substitution_table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each code point's substitute count and start offset, and the flat array of substitute letters."""
    # The Unicode ranges of circled, full-width and mathematical letters.
    styled = map(
        chr, [*range(0x24B6, 0x24EA), *range(0xFF21, 0xFF5B), *range(0x1D400, 0x1D6A4)]
    )
    normalized = {char: unicodedata.normalize("NFKC", char).lower() for char in styled}
    table = dict(
        sorted(
            (
                LEETSPEAK
                | HOMOGLYPHS
                | {char: base for char, base in normalized.items() if base.isalpha()}
            ).items()
        )
    )
    counts = np.zeros(sys.maxunicode + 1, np.uint8)
    counts[list(map(ord, table))] = list(map(len, table.values()))
    return (
        counts,
        sizes_to_bounds(counts).astype(np.int32),
        np.array(list(map(ord, "".join(table.values()))), np.uint32),
    )
