"""Detect structural faults in chat logs and repair each conversation with a minimum-cost edit script (its *audit*).

Turns are range-partitioned and sorted, so a very large conversation is spread over many tasks. Each batch encodes its
turns as role/fault symbols and compresses the distinct sequences into one grammar, which ``edits`` evaluates.
Conversations in the interior of a batch are solved locally. Those at a batch boundary may be incomplete, so they are
treated as *fragments* and emit their full transfer matrix. Each conversation's fragments are chained afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from halfstar.llm import edits
from halfstar.llm.arrays import (
    sizes_to_bounds,
    owners,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_lists,
)
from halfstar.llm.corpus import (
    BATCH_BYTES,
    Columns,
    map_each_batch,
    map_groups,
    text_column,
)
from halfstar.llm.edits import (
    DUE_ROLES,
    IDENTITY,
    INITIALS,
    START,
    STATES,
    STEPS,
    UNUSABLE,
    EditCosts,
    Matrix,
)
from halfstar.operators.lookup import lookup, sized
from halfstar.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = ".!?"

# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_FAULT_TYPES = ("blank", "duplicate", "truncated", "illegal")
_LIST_COLUMNS = ("turns", "roles", "texts", "copies")
_SEGMENTS_SCHEMA = f"""
    conv_id long, {", ".join(f"{name} long" for name in _FAULT_TYPES)}, n_turns long, first_turn long, last_turn long,
    first_initial string, last_initial string, fragment boolean, costs array<long>, audits array<string>,
    turns array<long>, roles array<string>, texts array<string>, copies array<long>"""
_CHAINED_SCHEMA = "segment long, state int, cost long, audit string, illegal_seam long, shared_turn long"
_REPAIRED_SCHEMA = "conv_id long, segment long, step long, edit string, source_turn long, role string, text string"


class ConversationRepair:
    """Repair chat logs with an integer ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each conversation is ordered by turn (nulls first), with ties broken by role and text. Null roles and texts become
    a space, and rows with a null ``conv_id`` are dropped. Texts are read in full regardless of length, and empty input
    produces empty output.

    Only a row's first matching fault is counted: *blank* if its text is empty or whitespace, *duplicate* if an earlier
    row has the same role and text (including identical rows), or *truncated* if its last non-whitespace character is
    not a sentence terminator. Blank and duplicate rows are always deleted. Roles are identified by their initial.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        batch_bytes: int = BATCH_BYTES,
    ):
        role = make_valid_utf8(col("role").cast("string"))
        space = lit(" ")
        self.rows = turns.select(
            col("conv_id").cast("long"),
            col("turn").cast("long"),
            coalesce(role, space).alias("role"),
            coalesce(text_column(), space).alias("text"),
        ).where(isnotnull("conv_id"))
        self.costs, self.batch_bytes = costs, batch_bytes

    def report(self) -> DataFrame:
        """Return per-conversation counts of ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated``
        rows and ``illegal`` role transitions, along with the ``cost`` and ``audit`` of the repair.

        Ties in cost are broken by the lexicographically smallest audit. ``gaps`` is 0 if all turns are null, and null
        if it overflows 64 bits.
        """
        turn_span = F.max("last_turn").cast("decimal(20)") - F.min("first_turn") + 1
        audits = sort_array(collect_list(struct("segment", "audit")))
        return self._settled.groupBy("conv_id").agg(
            zeroifnull(turn_span - F.sum("n_turns")).try_cast("long").alias("gaps"),
            *[F.sum(name).alias(name) for name in (*_FAULT_TYPES, "cost")],
            array_join(audits["audit"], "").alias("audit"),
        )

    def repaired(self) -> DataFrame:
        """Return the repaired turns, whose order within a ``conv_id`` is given by ``segment`` and ``step``.

        Each row has a ``role``, ``text``, one-letter ``edit`` code and ``source_turn``. Inserted turns have an empty
        text and a null ``source_turn``.
        """
        segments = self._settled.select(
            "conv_id", "segment", "state", "audit", *_LIST_COLUMNS
        )
        return map_each_batch(segments, _apply_audits, _REPAIRED_SCHEMA)

    @cached_property
    def _settled(self) -> DataFrame:
        """One segment per conversation and batch, with its starting ``state`` and resolved ``cost`` and ``audit``."""
        # Collapse identical rows into one with a count, since range partitioning cannot split equal sort keys.
        distinct = self.rows.groupBy(*self.rows.columns).count()
        messages = materialize(distinct.withColumn("digest", sha2("text", 256)))
        dedup_keys = ["conv_id", "role", "digest"]
        earliest_turn = when(F.count("turn") == F.count("*"), F.min("turn")).alias(
            "earliest"
        )
        duplicates = (
            messages.groupBy(*dedup_keys)
            .agg(earliest_turn, (F.count("*") > 1).alias("repeated"))
            .where("repeated")
        )
        is_duplicate = (
            isnotnull("repeated") & ~col("turn").eqNullSafe(col("earliest"))
        ).alias("seen")
        flagged = lookup(messages, materialize(duplicates), dedup_keys).select(
            *distinct.columns, is_duplicate
        )

        ordered = flagged.orderBy(*self.rows.columns)
        summaries = map_each_batch(
            ordered,
            partial(_summarize_segments, self.costs),
            _SEGMENTS_SCHEMA,
            self.batch_bytes,
        )
        segments = materialize(
            summaries.withColumn("segment", monotonically_increasing_id())
        )

        fragments = segments.where("fragment").drop(*_LIST_COLUMNS)
        chained = materialize(
            map_groups(
                fragments,
                ["conv_id"],
                partial(_chain_fragments, self.costs),
                _CHAINED_SCHEMA,
            )
        )
        resolved_exprs = {
            "state": f"coalesce(state, {START})",
            "cost": "coalesce(cost, costs[0])",
            "audit": "coalesce(audit, audits[0])",
            "illegal": "illegal + coalesce(illegal_seam, 0)",
            "n_turns": "n_turns - coalesce(shared_turn, 0)",
        }
        joined = segments.join(sized(chained), "segment", "left")
        return joined.withColumns(
            {name: F.expr(expr) for name, expr in resolved_exprs.items()}
        )


def _summarize_segments(costs: EditCosts, batch: pa.RecordBatch) -> Columns:
    """Return one row per conversation in a sorted batch. Fragments have 16 costs and audits; other rows have one."""
    bounds = find_run_bounds(batch["conv_id"].to_numpy())
    row_counts = batch["count"].to_numpy()
    initials = pc.utf8_slice_codeunits(batch["role"], 0, 1)
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim(batch["text"], WHITE_SPACE), -1)
    is_blank = _is_in(last_chars, [""])
    is_duplicate = batch["seen"].to_numpy(zero_copy_only=False)
    is_truncated = ~(is_blank | is_duplicate | _is_in(last_chars, SENTENCE_TERMINATORS))
    is_illegal_transition = np.append(
        False,
        ~_is_in(
            pc.binary_join_element_wise(initials[:-1], initials[1:], ""),
            VALID_ROLE_TRANSITIONS,
        ),
    )
    is_illegal_transition[bounds[:-1]] = False
    fault_counts = (
        is_blank * row_counts,
        ~is_blank * (row_counts - 1 + is_duplicate),
        is_truncated,
        is_illegal_transition + row_counts - 1,
    )

    turns = batch["turn"]
    has_turn = batch["turn"].is_valid().to_numpy(zero_copy_only=False)
    is_new_turn = np.append(True, pc.not_equal(turns[1:], turns[:-1]).fill_null(True))
    is_new_turn[bounds[:-1]] = True
    first_turn_indices = bounds[1:] - np.maximum(row_sums(has_turn, bounds), 1)

    role_ids = (
        pc.index_in(initials, pa.array(INITIALS)).fill_null(len(INITIALS)).to_numpy()
    )
    offsets = sizes_to_bounds(row_counts)
    symbols = np.full(row_counts.sum(), UNUSABLE, np.uint8)
    symbols[offsets[:-1]] = np.where(
        is_blank | is_duplicate, UNUSABLE, 2 * role_ids + is_truncated
    )
    sequences = [
        symbols[start:end].tobytes() for start, end in pairwise(offsets[bounds])
    ]
    is_fragment = [index in (0, len(sequences) - 1) for index in range(len(sequences))]
    return (
        batch["conv_id"].take(bounds[:-1]),
        *[
            row_sums(counts, bounds)
            for counts in (*fault_counts, is_new_turn & has_turn)
        ],
        *[turns.take(indices) for indices in (first_turn_indices, bounds[1:] - 1)],
        *[initials.take(indices) for indices in (bounds[:-1], bounds[1:] - 1)],
        is_fragment,
        *zip(*_solve_repairs(list(zip(sequences, is_fragment)), costs)),
        *[to_lists(batch[name], bounds) for name in ("turn", "role", "text", "count")],
    )


def _solve_repairs(
    problems: list[tuple[bytes, bool]], costs: EditCosts
) -> Iterator[tuple[list, list]]:
    """Return costs and audits per sequence: the full transfer matrix for fragments, otherwise the optimal repair."""
    distinct = list(dict.fromkeys(problems))
    solutions = {}
    initial_matrices = [
        IDENTITY if is_fragment else [IDENTITY[START]] for _, is_fragment in distinct
    ]
    for problem, matrix in zip(
        distinct,
        edits.compute_transfer_matrices(
            [sequence for sequence, _ in distinct], initial_matrices, costs
        ),
    ):
        cells = sum(
            matrix if problem[1] else edits.multiply(matrix, edits.closing(costs)), []
        )
        audits = [edits.flatten_rope(audit) for _, audit in cells]
        solutions[problem] = [
            cost if cost < math.inf else None for cost, _ in cells
        ], audits
    return map(solutions.get, problems)


def _chain_fragments(costs: EditCosts, group: pa.RecordBatch) -> Columns:
    """Find the minimum-cost path through a conversation's fragments. The group uses a few bytes per audit character."""
    fragments = group.sort_by("segment").to_pylist()
    matrices = list(map(_get_fragment_matrix, fragments))
    matrices[-1] = edits.multiply(matrices[-1], edits.closing(costs))
    suffix_products = accumulate(
        reversed(matrices),
        lambda acc, matrix: edits.multiply(matrix, acc),
        initial=[[(0, "")]],
    )

    results, state, previous = [], START, None
    for fragment, matrix, suffix in zip(
        fragments, matrices, list(suffix_products)[-2::-1]
    ):
        best, next_state = edits.IMPOSSIBLE, None
        for candidate_state, (
            (cost, audit),
            ((suffix_cost, suffix_audit),),
        ) in enumerate(zip(matrix[state], suffix)):
            total_cost = cost + suffix_cost
            combined_audit = (audit, suffix_audit)
            if total_cost < best[0] or (
                total_cost == best[0] and edits.rope_less_than(combined_audit, best[1])
            ):
                best = (total_cost, combined_audit)
                next_state = candidate_state
        cost, audit = matrix[state][next_state]
        is_illegal_transition = (
            previous
            and previous["last_initial"] + fragment["first_initial"]
            not in VALID_ROLE_TRANSITIONS
        )
        has_shared_turn = (
            previous
            and previous["last_turn"] is not None
            and previous["last_turn"] == fragment["first_turn"]
        )
        results.append(
            (
                fragment["segment"],
                state,
                cost,
                edits.flatten_rope(audit),
                int(bool(is_illegal_transition)),
                int(bool(has_shared_turn)),
            )
        )
        state, previous = next_state, fragment
    return list(zip(*results))


def _get_fragment_matrix(fragment: dict) -> Matrix:
    cells = [
        (math.inf if cost is None else cost, audit)
        for cost, audit in zip(fragment["costs"], fragment["audits"])
    ]
    return [cells[state * len(STATES) :][: len(STATES)] for state in STATES]


def _apply_audits(batch: pa.RecordBatch) -> Columns:
    """Apply each segment's audit. Only the first of several identical rows can be kept; the rest produce no output."""
    original_roles = batch["roles"].flatten().to_pylist()
    row_counts = batch["copies"].flatten().to_pylist()
    row_indices = (
        index for index, count in enumerate(row_counts) for _ in range(count)
    )
    edit_codes, source_indices, roles, sizes = [], [], [], []
    for state, audit in zip(batch["state"].to_pylist(), batch["audit"].to_pylist()):
        sizes.append(len(audit) - audit.count("D"))
        for edit_code in audit:
            source_index = None if edit_code == "I" else next(row_indices)
            if edit_code != "D":
                edit_codes.append(edit_code)
                source_indices.append(source_index)
                roles.append(
                    original_roles[source_index]
                    if edit_code == "K"
                    else DUE_ROLES[state]
                )
                state = STEPS[state, roles[-1][0]]
    segment_indices, source_indices = owners(sizes_to_bounds(sizes)), pa.array(
        source_indices, pa.int64()
    )
    turns, texts = (
        batch[name].flatten().take(source_indices) for name in ("turns", "texts")
    )
    ids = [batch[name].take(segment_indices) for name in ("conv_id", "segment")]
    return *ids, concat_ranges(0, sizes), edit_codes, turns, roles, texts.fill_null("")


def _is_in(strings: pa.Array, values) -> np.ndarray:
    return pc.is_in(strings, pa.array(values, pa.string())).to_numpy(
        zero_copy_only=False
    )
