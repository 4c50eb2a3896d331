"""Hierarchical softmax over the full vocabulary, following Morin and Bengio (2005).

Tokens are the leaves of a k-ary Huffman tree. Each node has a learned softmax over its branches, and a token's
probability is the product of the branch probabilities along its path. Token counts determine only the shape of the
tree, so that frequent tokens cost one small softmax and most others cost two.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from halfstar.llm.arrays import sizes_to_bounds, concat_ranges, find_run_bounds

# Logits use base 2 because exp2 is faster than exp. Clipping them avoids computing each row's maximum in the softmax.
LOG2_E = math.log2(math.e)
MAX_LOGIT = 30 * LOG2_E

# Matrix multiplication is several times faster in tiles of at most this many rows.
TILE_ROWS = 256


@dataclass(frozen=True)
class TokenTree:
    """A Huffman tree of tokens. Branch ``b`` of node ``n`` is *edge* ``n * branches + b``, and node 0 is the root.

    ``paths[d, t]`` is the edge at depth ``d`` on the path to token ``t``, or -1 if the path has already ended.
    """

    branches: int
    n_nodes: int
    paths: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, branches: int) -> TokenTree:
        """Build the tree from token counts, padding it with zero-count leaves after the last token to fill every node."""
        n_nodes = max(1, -(-(len(counts) - 1) // (branches - 1)))
        n_leaves = n_nodes * (branches - 1) + 1
        heap = [
            (count, 1, leaf)
            for leaf, count in enumerate(
                [*counts.tolist(), *[0] * (n_leaves - len(counts))]
            )
        ]
        heapq.heapify(heap)
        parent_edges = np.full(n_leaves + n_nodes, -1)
        for node in reversed(range(n_nodes)):
            totals, sizes, children = zip(
                *[heapq.heappop(heap) for _ in range(branches)]
            )
            parent_edges[list(children)] = node * branches + np.arange(branches)
            heapq.heappush(heap, (sum(totals), sum(sizes), n_leaves + node))

        edges_to_root = [parent_edges[: len(counts)]]
        while (edges_to_root[-1] >= branches).any():
            edges_to_root.append(
                parent_edges[n_leaves + edges_to_root[-1].clip(0) // branches]
            )
        # Nodes are numbered from the root down, so edge ids increase along a path. Viewed as unsigned, -1 sorts last.
        return cls(
            branches,
            n_nodes,
            np.sort(np.array(edges_to_root).view(np.uint64), axis=0).view(np.int64),
        )

    def __len__(self) -> int:
        return self.paths.shape[1]


class TreeForwardPass:
    """The forward pass from ``hidden`` vectors to their target ``tokens``. ``weights`` has one row per edge.

    Each position visits every node on its token's path. Visits are assigned buffer rows (*slots*), grouped by node and
    padded to *tiles* of a few fixed sizes, so all tiles of one size need only a single batched matrix multiplication.
    """

    def __init__(
        self,
        tree: TokenTree,
        weights: np.ndarray,
        hidden: np.ndarray,
        tokens: np.ndarray,
    ):
        self.visitors = [np.arange(len(tokens))]
        edges = [tree.paths[0].take(tokens)]
        for level in tree.paths[1:]:
            next_edges = level.take(tokens.take(self.visitors[-1]))
            if not len(active_indices := np.flatnonzero(next_edges >= 0)):
                break
            self.visitors.append(self.visitors[-1].take(active_indices))
            edges.append(next_edges.take(active_indices))
        edges = np.concatenate(edges)
        self.positions = np.concatenate(self.visitors)
        nodes = edges // tree.branches
        self._lay_out(nodes.astype(np.min_scalar_type(tree.n_nodes)))

        slot_positions = np.zeros(self.slot_bounds[-1], np.intp)
        slot_positions[self.slots] = self.positions
        self.vectors = hidden.take(slot_positions, axis=0)
        self.matrices = weights.reshape(tree.n_nodes, tree.branches, -1).take(
            self.tile_nodes, axis=0
        )
        self.odds, scaled_weights = np.empty(
            (len(slot_positions), tree.branches), hidden.dtype
        ), to_base_2(self.matrices)
        for tiles, vectors, logits in self._by_size(self.vectors, self.odds):
            np.matmul(vectors, scaled_weights[tiles], out=logits)
        self.totals = sum_last_axis(exp2_in_place(self.odds)).take(self.slots)
        self.cells = (self.slots - nodes) * tree.branches + edges

    def log_chances(self) -> np.ndarray:
        return np.bincount(
            self.positions, np.log(self.odds.take(self.cells) / self.totals)
        )

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden vector gradients, the edges of all visited nodes, and the weight gradients for those edges.

        Gradients are of the summed loss. This overwrites the forward buffers, so the pass cannot be reused.
        """
        grad_logits = self.odds
        scales = np.zeros(len(self.odds), self.odds.dtype)
        scales[self.slots] = 1 / self.totals
        grad_logits *= scales[:, None]
        grad_logits.ravel()[self.cells] -= 1
        grad_slots = self.vectors
        grad_tiles = np.empty_like(self.matrices)
        for tiles, vectors, grad_tile_logits in self._by_size(
            self.vectors, grad_logits
        ):
            np.matmul(grad_tile_logits.swapaxes(1, 2), vectors, out=grad_tiles[tiles])
            np.matmul(grad_tile_logits, self.matrices[tiles], out=vectors)

        # Accumulate each position's gradient along its path, from the deepest level up to the root.
        level_slots = np.split(
            self.slots, sizes_to_bounds(list(map(len, self.visitors)))[1:-1]
        )
        grad_hidden = grad_slots.take(level_slots.pop(), axis=0)
        for slots, (parent_positions, child_positions) in zip(
            reversed(level_slots), reversed(list(pairwise(self.visitors)))
        ):
            source_rows = np.full(len(self.visitors[0]), len(child_positions))
            source_rows[child_positions] = np.arange(len(child_positions))
            grad_hidden = np.append(grad_hidden, 0 * grad_hidden[:1], axis=0).take(
                source_rows.take(parent_positions), axis=0
            )
            grad_hidden += grad_slots.take(slots, axis=0)

        (_, branches, hidden_size), bounds = grad_tiles.shape, find_run_bounds(
            self.tile_nodes
        )
        grad_nodes = grad_tiles.take(bounds[:-1], axis=0)
        for node in np.flatnonzero(np.diff(bounds) > 1).tolist():
            grad_nodes[node] = grad_tiles[bounds[node] : bounds[node + 1]].sum(axis=0)
        edges = self.tile_nodes[bounds[:-1], None] * branches + np.arange(branches)
        return grad_hidden, edges.ravel(), grad_nodes.reshape(-1, hidden_size)

    def _lay_out(self, nodes: np.ndarray) -> None:
        """Assign slots. A node's tile size is its visit count rounded up to a power of two, capped at ``TILE_ROWS``."""
        visit_counts = np.bincount(nodes)
        visited_nodes = np.flatnonzero(visit_counts)
        visit_counts = visit_counts[visited_nodes]
        tile_sizes = np.minimum(1 << np.frexp(visit_counts - 1)[1], TILE_ROWS)
        size_order = np.argsort(tile_sizes, kind="stable")
        n_tiles = -(-visit_counts // tile_sizes)
        slot_starts = np.empty_like(visit_counts)
        node_indices = np.repeat(size_order, n_tiles[size_order])
        self.tile_nodes, self.slot_bounds = visited_nodes[
            node_indices
        ], sizes_to_bounds(tile_sizes[node_indices])
        self.size_bounds = find_run_bounds(tile_sizes[node_indices]).tolist()
        slot_starts[size_order] = sizes_to_bounds((n_tiles * tile_sizes)[size_order])[
            :-1
        ]
        self.slots = np.empty(len(nodes), np.intp)
        self.slots[np.argsort(nodes, kind="stable")] = concat_ranges(
            slot_starts, visit_counts
        )

    def _by_size(self, *slot_arrays: np.ndarray) -> Iterator[tuple]:
        """For each tile size, yield the tile slice and the matching rows of each per-slot array as a batch of matrices."""
        for start, end in pairwise(self.size_bounds):
            rows = slice(self.slot_bounds[start], self.slot_bounds[end])
            yield slice(start, end), *[
                array[rows].reshape(end - start, -1, array.shape[1])
                for array in slot_arrays
            ]


def to_base_2(matrices: np.ndarray) -> np.ndarray:
    """Transpose the matrices and scale them to produce base-2 logits. A copy multiplies faster than a view."""
    transposed = matrices.swapaxes(1, 2).copy()
    transposed *= LOG2_E
    return transposed


def exp2_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > MAX_LOGIT:
        logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
    return np.exp2(logits, out=logits)


def sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows, multiplying by a vector of ones is several times faster than ``sum``."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
