"""A small causal self-attention language model over subword ids, with its forward and backward pass in NumPy.

The model has one attention head with a learned relative position bias and a residual connection. A hierarchical softmax
over the full vocabulary maps the hidden state to next-token probabilities. All parameters are stored as rows of one
matrix and trained with row-wise AdaGrad, which keeps one squared-gradient accumulator per row in ``energies``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from halfstar.llm.arrays import sizes_to_bounds, row_sums, find_run_bounds
from halfstar.llm.softmax import (
    LOG2_E,
    TILE_ROWS,
    TokenTree,
    TreeForwardPass,
    exp2_in_place,
    sum_last_axis,
    to_base_2,
)

EMBEDDING_DIM = 16
CONTEXT_LENGTH = 16
BRANCHING_FACTOR = 24

SCORING_BATCH_TOKENS = 8192
TRAINING_BATCH_TOKENS = 4096

# Every position depends on the two projections, so they use a lower learning rate.
LEARNING_RATE = 0.5
PROJECTION_LEARNING_RATE = 0.05

# A nonzero initial AdaGrad accumulator keeps the first updates for rare tokens small.
INITIAL_ACCUMULATOR_VALUE = 0.1

# Scale each update as if its gradient had already been seen this many times, so a spike cannot destabilize a row.
DAMPING = 30


class Layers(NamedTuple):
    """Per-layer views of the parameter matrix."""

    embeddings: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    tree: TokenTree
    context: int
    parameters: np.ndarray
    energies: np.ndarray

    @classmethod
    def untrained(
        cls,
        token_counts: np.ndarray,
        width: int = EMBEDDING_DIM,
        context: int = CONTEXT_LENGTH,
        branches: int = BRANCHING_FACTOR,
        seed: int = 0,
    ) -> AttentionModel:
        """Initialize a model with uniform branch probabilities. The last count belongs to the end-of-text token."""
        if min(context, width, branches) < 2 or context % 2 or width % 2:
            raise ValueError(
                "the context and the width must be positive and even, and a node needs two branches"
            )
        tree = TokenTree.of(token_counts, branches)
        n_rows = _first_rows(tree, width, context)[-1]
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.5 / np.sqrt(width), (n_rows, width))
            .astype(np.float32)
        )
        model = cls(
            tree,
            context,
            parameters,
            np.full(n_rows, INITIAL_ACCUMULATOR_VALUE, np.float32),
        )
        model.layers.distance_bias[:], model.layers.edges[:] = (
            -np.log1p(np.arange(context)),
            0,
        )
        # A component shared by all embeddings acts as a bias term for the tree edges.
        model.layers.embeddings[:, 0] = 1
        return model

    @property
    def end_id(self) -> int:
        return len(self.tree) - 1

    @property
    def layers(self) -> Layers:
        layers = Layers(*np.split(self.parameters, self._first_rows[1:-1]))
        return layers._replace(
            distance_bias=layers.distance_bias.ravel()[: self.context]
        )

    def log_probabilities(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each text. Every text must end with ``end_id``.

        Windows overlap by half and only their second half is scored. Each token is therefore scored once, with at
        least half a window of preceding context where the text is long enough.
        """
        stride, layers = self.context // 2, self.layers
        inputs, targets, valid_mask, block_bounds = self._blocks(
            token_ids, bounds, stride
        )
        inputs = np.vstack([inputs[:1], inputs])
        is_text_start = np.zeros(len(targets), bool)
        is_text_start[block_bounds[:-1]] = True

        block_log_probs = np.empty(len(targets))
        batch_size = max(1, SCORING_BATCH_TOKENS // stride)
        for start in range(0, len(targets), batch_size):
            batch = slice(start, start + batch_size)
            embeddings = layers.embeddings.take(
                inputs[start : start + batch_size + 1], axis=0
            )
            windows = as_strided(
                embeddings,
                (len(embeddings) - 1, self.context, embeddings.shape[2]),
                embeddings.strides,
            )
            hidden = AttentionPass(layers, windows, stride, is_text_start[batch]).hidden
            log_probs = TreeForwardPass(
                self.tree, layers.edges, hidden, targets[batch].ravel().astype(np.intp)
            ).log_chances()
            block_log_probs[batch] = sum_last_axis(
                log_probs.reshape(-1, stride) * valid_mask[batch]
            )
        return row_sums(block_log_probs, block_bounds)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, valid_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the loss summed over valid positions, as distinct row indices and values."""
        layers = self.layers
        tokens = inputs.astype(np.intp)
        valid_indices = np.flatnonzero(valid_mask)
        attention = AttentionPass(
            layers, layers.embeddings.take(tokens, axis=0), self.context
        )
        hidden = attention.hidden.take(valid_indices, axis=0)
        target_ids = targets.take(valid_indices).astype(np.intp)
        grad_valid, edges, grad_edges = TreeForwardPass(
            self.tree, layers.edges, hidden, target_ids
        ).gradients()
        grad_hidden = grad_valid.take(np.cumsum(valid_mask) - 1, axis=0)
        grad_hidden[np.flatnonzero(~valid_mask)] = 0
        grad_inputs, grad_dense = attention.gradients(grad_hidden)

        packed = np.sort(tokens.ravel() << 32 | np.arange(tokens.size))
        bounds, (_, dense_offset, *_, edge_offset, _) = (
            find_run_bounds(packed >> 32),
            self._first_rows,
        )
        grad_embeddings = _sum_runs(
            grad_inputs.take(packed & 0xFFFFFFFF, axis=0), bounds
        )
        rows = [
            packed[bounds[:-1]] >> 32,
            np.arange(dense_offset, edge_offset),
            edge_offset + edges,
        ]
        return np.concatenate(rows), np.concatenate(
            [grad_embeddings, grad_dense, grad_edges]
        )

    def trained(
        self,
        token_ids: np.ndarray,
        bounds: np.ndarray,
        progress: tuple[float, float] = (0, 1),
    ) -> AttentionModel:
        """Return a copy of the model trained for one pass over the given tokens in shuffled windows.

        The learning rate decays linearly to zero over the full training run. ``progress`` gives the start and end of
        this pass as fractions of that run.
        """
        blocks = self._blocks(token_ids, bounds, self.context)[:3]
        order = np.random.default_rng(0).permutation(len(blocks[0]))
        batch_size = -(-TRAINING_BATCH_TOKENS // self.context)
        model = replace(
            self, parameters=self.parameters.copy(), energies=self.energies.copy()
        )
        learning_rates = np.full(len(self.energies), LEARNING_RATE, np.float32)
        learning_rates[self._first_rows[1] : self._first_rows[3]] = (
            PROJECTION_LEARNING_RATE
        )
        for start in range(0, len(order), batch_size):
            rows, gradient = model.gradient(
                *[
                    array.take(order[start : start + batch_size], axis=0)
                    for array in blocks
                ]
            )
            mean_squares = np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            model.energies[rows] += mean_squares
            decay = 1 - float(np.interp(start, (0, len(order)), progress))
            gradient *= (
                decay
                * learning_rates[rows]
                / np.sqrt(model.energies[rows] + DAMPING * mean_squares)
            )[:, None]
            model.parameters[rows] = np.subtract(
                model.parameters.take(rows, axis=0), gradient, out=gradient
            )
        return model

    @cached_property
    def _first_rows(self) -> np.ndarray:
        return _first_rows(self.tree, self.parameters.shape[1], self.context)

    def _blocks(
        self, token_ids: np.ndarray, bounds: np.ndarray, block_size: int
    ) -> tuple[np.ndarray, ...]:
        """Pad each text to whole blocks and return inputs, targets, the non-padding mask and per-text block bounds."""
        block_bounds = sizes_to_bounds(-(-np.diff(bounds) // block_size))
        valid_mask = np.ones((block_bounds[-1], block_size), bool)
        valid_mask[block_bounds[1:] - 1] = (
            np.arange(block_size) <= ((np.diff(bounds) - 1) % block_size)[:, None]
        )
        targets = np.full(valid_mask.shape, self.end_id, token_ids.dtype)
        targets[valid_mask] = token_ids
        # After the shift, each text's first input is end_id: either the previous text's terminator or its padding.
        return np.roll(targets, 1), targets, valid_mask, block_bounds


class AttentionPass:
    """Forward pass that computes ``hidden`` states for the last ``scored`` positions of each input window.

    With a single head, the query and key projections only appear as a product, so they are fused into one matrix. The
    value projection is applied after the weighted sum, so it runs only once per scored position.
    """

    def __init__(
        self,
        layers: Layers,
        windows: np.ndarray,
        scored: int,
        is_text_start: np.ndarray | None = None,
    ):
        self.layers, self.windows, (_, context, width) = layers, windows, windows.shape
        self.own = windows[:, -scored:]
        self.queries = self.own @ layers.query_key

        self.keys = to_base_2(windows)
        self.distances = _relative_positions(scored, context)
        self.attention = exp2_in_place(self.queries @ self.keys)
        self.attention *= np.exp(layers.distance_bias)[self.distances] * (
            self.distances >= 0
        )
        if is_text_start is not None:
            self.attention[is_text_start, :, : context - scored] = 0
        self.attention *= (1 / sum_last_axis(self.attention)).reshape(-1, scored, 1)
        self.attended = self.attention @ windows
        hidden = self.attended @ layers.value
        hidden += self.own
        self.hidden = hidden.reshape(-1, width)

    def gradients(self, grad_hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients with respect to the input vectors and dense layer rows. All positions must be scored."""
        layers, windows, (n_windows, context, width) = (
            self.layers,
            self.windows,
            self.windows.shape,
        )
        grad_attended = grad_hidden.reshape(windows.shape) @ layers.value.T.copy()
        grad_scores = grad_attended @ self.keys
        grad_scores -= sum_last_axis(grad_scores * self.attention).reshape(
            n_windows, context, 1
        )
        grad_scores *= self.attention
        grad_scores *= 1 / LOG2_E
        grad_queries = grad_scores @ windows
        grad_windows = grad_scores.swapaxes(1, 2) @ self.queries
        grad_windows += self.attention.swapaxes(1, 2) @ grad_attended
        grad_windows += grad_queries @ layers.query_key.T.copy()
        grad_inputs = grad_windows.reshape(-1, width)
        grad_inputs += grad_hidden

        def sum_outer_products(
            inputs: np.ndarray, grad_outputs: np.ndarray
        ) -> np.ndarray:
            tiled_shape = -1, math.gcd(len(grad_inputs), TILE_ROWS), width
            return (
                inputs.reshape(tiled_shape).swapaxes(1, 2)
                @ grad_outputs.reshape(tiled_shape)
            ).sum(axis=0)

        grad_pairs = np.ones(n_windows, windows.dtype) @ grad_scores.reshape(
            n_windows, -1
        )
        grad_bias = np.bincount(
            self.distances.clip(0).ravel(), grad_pairs, -(-context // width) * width
        )
        grad_dense = [
            sum_outer_products(self.own, grad_queries),
            sum_outer_products(self.attended, grad_hidden),
        ]
        return grad_inputs, np.concatenate(
            [*grad_dense, grad_bias.reshape(-1, width)], dtype=windows.dtype
        )


def _sum_runs(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of rows, using a complex view to add two columns at once. Runs must be non-empty."""
    pairs = rows.view(np.result_type(rows.dtype, np.complex64))
    return np.add.reduceat(pairs, bounds[:-1], axis=0).view(rows.dtype)


def _first_rows(tree: TokenTree, width: int, context: int) -> np.ndarray:
    """Return each layer's row offset in the parameter matrix, followed by the total row count."""
    return sizes_to_bounds(
        np.array(
            [
                len(tree),
                width,
                width,
                -(-context // width),
                tree.n_nodes * tree.branches,
            ]
        )
    )


@cache
def _relative_positions(scored: int, context: int) -> np.ndarray:
    """Return the distance from each scored position back to each window position. Future positions are negative."""
    return np.arange(context - scored, context)[:, None] - np.arange(context)
