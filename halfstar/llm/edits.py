"""Find minimum-cost edits that repair a conversation into an optional system turn followed by user/assistant pairs.

A four-state automaton accepts valid conversations. Every span of turns has a *transfer matrix* that stores, for each
pair of states, the cost and *audit* of the cheapest edits leading from one to the other. An audit is an edit script
with one letter per operation: Delete, Insert, Keep or Rerole. The matrix of two adjacent spans is the min-plus product
of their matrices, so each grammar rule needs only one product no matter how often it is used. Long audits are stored as
ropes, which share their substrings instead of copying them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import product

from halfstar.llm.grammar import re_pair

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING = (START, AFTER_ASSISTANT)

# Transitions keyed by (state, role initial), and the role assigned to an inserted or reroled turn in each state.
STEPS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
DUE_ROLES = ("user", "user", "assistant", "user")

# A turn's symbol is twice its role's index in INITIALS (len(INITIALS) for unknown roles), plus 1 if it is truncated.
INITIALS = "sua"
UNUSABLE = 2 * len(INITIALS) + 2

# Audits up to this length are stored as plain strings.
LEAF_LETTERS = 64

Rope = str | tuple["Rope", "Rope"]
Edits = tuple[float, Rope]
Matrix = Sequence[Sequence[Edits]]

IMPOSSIBLE: Edits = (math.inf, "")
IDENTITY: Matrix = [
    [(0, "") if state == target else IMPOSSIBLE for target in STATES]
    for state in STATES
]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but any retained truncated turn adds the ``truncated`` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and a truncated turn at least 0"
            )


def compute_transfer_matrices(
    sequences: Sequence[bytes], prefixes: Sequence[Matrix], costs: EditCosts
) -> list[Matrix]:
    """Multiply each prefix matrix by its symbol sequence's matrix, evaluating one shared grammar bottom-up."""
    grammar = re_pair(sequences, UNUSABLE + 1)
    matrices = [_turn_matrix(symbol, costs) for symbol in range(UNUSABLE + 1)]
    for left, right in grammar.rules:
        matrices.append(multiply(matrices[left], matrices[right]))
    sequence_factors = (
        map(matrices.__getitem__, sequence) for sequence in grammar.sequences
    )
    return [
        reduce(multiply, factors, prefix)
        for factors, prefix in zip(sequence_factors, prefixes, strict=True)
    ]


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Return the min-plus product, breaking ties by the lexicographically smallest audit."""
    result = [[IMPOSSIBLE] * len(right[0]) for _ in left]
    for left_row, result_row in zip(left, result):
        for (left_cost, prefix), right_row in zip(left_row, right):
            for target, (right_cost, suffix) in enumerate(
                right_row if left_cost < math.inf else ()
            ):
                total, (best_cost, best_audit) = (
                    left_cost + right_cost,
                    result_row[target],
                )
                if total < best_cost or (
                    total == best_cost < math.inf
                    and rope_less_than(_concat_ropes(prefix, suffix), best_audit)
                ):
                    result_row[target] = total, _concat_ropes(prefix, suffix)
    return result


@cache
def closing(costs: EditCosts) -> Matrix:
    """Return a column vector of the insertions needed to reach an accepting state from each state."""
    return multiply(
        _insertion_matrix(costs),
        [[(0, "") if state in ACCEPTING else IMPOSSIBLE] for state in STATES],
    )


def rope_less_than(audit: Rope, other: Rope) -> bool:
    """Compare two ropes lexicographically, skipping shared subtrees."""
    left_stack, right_stack = [audit], [other]
    while left_stack and right_stack:
        left_node = left_stack.pop()
        right_node = right_stack.pop()
        if left_node is right_node:
            continue
        if isinstance(left_node, tuple) or isinstance(right_node, tuple):
            for stack, node in ((left_stack, left_node), (right_stack, right_node)):
                stack += reversed(node) if isinstance(node, tuple) else [node]
            continue
        size = min(len(left_node), len(right_node))
        if left_node[:size] != right_node[:size]:
            return left_node < right_node
        left_stack += filter(None, [left_node[size:]])
        right_stack += filter(None, [right_node[size:]])
    return bool(right_stack)


def flatten_rope(audit: Rope) -> str:
    leaves, stack = [], [audit]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += reversed(node)
        else:
            leaves.append(node)
    return "".join(leaves)


def _concat_ropes(left: Rope, right: Rope) -> Rope:
    if (
        isinstance(left, str)
        and isinstance(right, str)
        and len(left) + len(right) <= LEAF_LETTERS
    ):
        return left + right
    return (left, right) if left and right else left or right


@cache
def _insertion_matrix(costs: EditCosts) -> Matrix:
    """Return the transfer matrix for up to two insertions. A third would only revisit an earlier state."""
    single_insert = [list(row) for row in IDENTITY]
    for state in STATES:
        single_insert[state][STEPS[state, DUE_ROLES[state][0]]] = costs.insert, "I"
    return multiply(single_insert, single_insert)


@cache
def _turn_matrix(symbol: int, costs: EditCosts) -> Matrix:
    edits = [
        [(costs.delete, "D") if state == target else IMPOSSIBLE for target in STATES]
        for state in STATES
    ]
    role_initial = INITIALS[symbol // 2 :][:1]
    penalty = symbol % 2 * costs.truncated
    for state, (cost, op) in product(
        STATES if symbol != UNUSABLE else (), [(costs.rerole, "R"), (0, "K")]
    ):
        if (
            transition := (state, role_initial if op == "K" else DUE_ROLES[state][0])
        ) in STEPS:
            edits[state][STEPS[transition]] = cost + penalty, op
    return multiply(_insertion_matrix(costs), edits)
