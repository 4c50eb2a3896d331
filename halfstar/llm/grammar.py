"""Re-Pair grammar compression (Larsson and Moffat, 1999) of multiple sequences with a shared set of rules."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

_NONE = -1


class Grammar(NamedTuple):
    """Rules and compressed sequences. Rule ``i`` expands symbol ``n_terminals + i`` to a pair of earlier symbols."""

    rules: list[tuple[int, int]]
    sequences: list[list[int]]


def re_pair(sequences: Sequence[Iterable[int]], n_terminals: int) -> Grammar:
    """Repeatedly replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Ties go to the smallest pair, and no pair spans two sequences. Runtime is roughly linear in the total input length.
    """
    terminated_sequences = [[*sequence, _NONE] for sequence in sequences]
    symbols = [symbol for sequence in terminated_sequences for symbol in sequence]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols)))
    positions_by_pair: dict[tuple[int, int], set[int]] = defaultdict(set)
    for position, pair in enumerate(pairwise(symbols)):
        positions_by_pair[pair].add(position)
    heap = sorted(
        (-len(positions), pair)
        for pair, positions in positions_by_pair.items()
        if _NONE not in pair
    )
    rules = []

    while heap and heap[0][0] <= -2:
        negated_count, pair = heapq.heappop(heap)
        positions = _remove_overlaps(positions_by_pair[pair], next_index)
        if len(positions) < -negated_count:
            heapq.heappush(heap, (-len(positions), pair))
            continue
        new_symbol = n_terminals + len(rules)
        new_pairs = set()
        rules.append(pair)
        for first in positions:
            left = prev_index[first]
            second = next_index[first]
            right = next_index[second]
            positions_by_pair[symbols[left], pair[0]].discard(left)
            positions_by_pair[pair[1], symbols[right]].discard(second)
            symbols[first], symbols[second], next_index[first], prev_index[right] = (
                new_symbol,
                _NONE,
                right,
                first,
            )
            for start, new_pair in (
                (left, (symbols[left], new_symbol)),
                (first, (new_symbol, symbols[right])),
            ):
                positions_by_pair[new_pair].add(start)
                new_pairs.add(new_pair)
        for new_pair in new_pairs:
            if _NONE not in new_pair:
                heapq.heappush(heap, (-len(positions_by_pair[new_pair]), new_pair))

    spans = pairwise(accumulate(map(len, terminated_sequences), initial=0))
    return Grammar(
        rules,
        [
            [symbol for symbol in symbols[start:end] if symbol != _NONE]
            for start, end in spans
        ],
    )


def _remove_overlaps(positions: set[int], next_index: list[int]) -> list[int]:
    """Return a pair's non-overlapping positions. In a run of one symbol, only every second pair can be replaced."""
    non_overlapping = []
    for position in sorted(positions):
        if not non_overlapping or next_index[non_overlapping[-1]] != position:
            non_overlapping.append(position)
    return non_overlapping
