"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache, reduce
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from halfstar.llm import edits
from halfstar.llm.conversations import ConversationRepair
from halfstar.llm.edits import IDENTITY, START, UNUSABLE, EditCosts
from halfstar.llm.grammar import re_pair
from halfstar.session import create_local_dataframe
from tests.comparison import collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def find_violations(messages):
    for index, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\v\f\r")
        checks = {"blank": not stripped, "duplicate": (role, text) in messages[:index]}
        checks["truncated"] = not stripped.endswith(tuple(".!?"))
        yield next((violation for violation in checks if checks[violation]), None)


def find_min_cost_repair(messages):
    """Search over single edits, tracking the last role emitted. Return the cost, edit script and repaired messages."""
    violations = list(find_violations(messages))

    @cache
    def search(index, last_role, n_inserted):
        candidates = (
            [(0, "", ())] if index == len(messages) and last_role in "^a" else []
        )
        transitions = [
            (3, "I", role, "", 0) for role in ("user", "assistant") if n_inserted < 3
        ]
        if index < len(messages):
            (original_role, text), penalty = messages[index], 3 * (
                violations[index] == "truncated"
            )
            cost, edit_script, rest = search(index + 1, last_role, 0)
            candidates.append((cost + 4, f"D{edit_script}", rest))
            if violations[index] in (None, "truncated"):
                transitions.append((penalty, "K", original_role, text, 1))
                transitions += [
                    (penalty + 3, "R", new_role, text, 1)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, opcode, role, text, step in transitions:
            if last_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                cost, edit_script, rest = search(
                    index + step, role[0], 0 if step else n_inserted + 1
                )
                candidates.append(
                    (cost + edit_cost, opcode + edit_script, ((role, text), *rest))
                )
        return min(candidates, default=(10**9, "", ()))

    for index in reversed(range(len(messages))):
        search(index, "a", 0)
    return search(0, "^", 0)


def brute_force_repairs(rows):
    """Yield the expected report row and repaired messages for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            filled = [" " if value is None else value for value in (role, text)]
            conversations[conv_id].append((turn is not None, turn, *filled))
    for conv_id, conv_rows in sorted(conversations.items()):
        messages, turns = [row[2:] for row in sorted(conv_rows)], {
            turn for has_turn, turn, *_ in conv_rows if has_turn
        }
        violations, (cost, edit_script, repaired) = list(
            find_violations(messages)
        ), find_min_cost_repair(messages)
        n_missing = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        n_illegal = sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for (prev, _), (curr, _) in pairwise(messages)
        )
        yield (
            conv_id,
            n_missing,
            *map(violations.count, ("blank", "duplicate", "truncated")),
            n_illegal,
            cost,
            edit_script,
        ), repaired


def make_edge_case_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    rows = [
        (None, 1, "user", "Lost."),
        (-1, None, None, None),
        (-2, 2**63 - 1, "user", "long " * 200_000 + "é?\n"),
    ]
    for conv_id in range(150):
        n_turns = 300 if conv_id == 70 else rng.randrange(1, 10)
        for turn in range(n_turns):
            text = rng.choice(
                [f"Turn {turn}."] * 6
                + [f"cut {turn}", "Again!", "Why?\t", " \n", "", None, "\xa0"]
            )
            row = (
                conv_id,
                rng.choice([turn] * 8 + [turn + 1, 3 * n_turns, None]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1] * 9 + [3])
    return rng.sample(rows, len(rows))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences, 3)
    expansions = reduce(
        lambda acc, rule: [*acc, acc[rule[0]] + acc[rule[1]]], rules, [[0], [1], [2]]
    )
    assert [
        [leaf for symbol in sequence for leaf in expansions[symbol]]
        for sequence in compressed
    ] == sequences
    text = " ".join(
        "".join(chr(65 + symbol) for symbol in sequence) for sequence in compressed
    )
    assert not re.search(r"(\S\S).*\1", text)


def test_long_repetitive_conversation_yields_full_edit_script_with_few_multiplications(
    monkeypatch,
):
    user, assistant, calls = 2, 4, []
    sequence = bytes(
        [user, assistant] * 5000 + [UNUSABLE, assistant] + [user, assistant] * 5000
    )
    multiply = edits.multiply
    monkeypatch.setattr(
        edits, "multiply", lambda *factors: calls.append(1) or multiply(*factors)
    )
    matrices = edits.compute_transfer_matrices(
        [sequence, sequence[2:]], [[IDENTITY[START]]] * 2, EditCosts()
    )
    (((cost, edit_script),),) = multiply(matrices[0], edits.closing(EditCosts()))
    assert (cost, edits.flatten_rope(edit_script)) == (
        7,
        "K" * 10_000 + "DIK" + "K" * 10_000,
    ) and len(calls) < 80


def test_rope_ordering_matches_string_ordering():
    ropes = [
        "DK",
        "K",
        ("D", "K"),
        ("DK", ("I", "KR")),
        (("D", "KIK"), "K"),
        ("DKIK", "R"),
    ]
    for left, right in product(ropes, repeat=2):
        assert edits.rope_less_than(left, right) == (
            edits.flatten_rope(left) < edits.flatten_rope(right)
        )


@pytest.mark.parametrize("batch_bytes", [40, 1 << 20], ids=["in_fragments", "whole"])
def test_edge_case_repairs_match_brute_force(spark, no_broadcast, batch_bytes):
    rows = make_edge_case_turns()
    turns = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {name: lit("x") for name in ("count", "seen", "segment")}
    )
    repair = ConversationRepair(turns, batch_bytes=batch_bytes)
    expected = list(brute_force_repairs(rows))
    assert collect_sorted_rows(repair.report()) == [report for report, _ in expected]
    actual = [
        (conv_id, role, text)
        for conv_id, *_, role, text in collect_sorted_rows(repair.repaired())
    ]
    assert actual == [
        (report[0], *message) for report, repaired in expected for message in repaired
    ]


def test_edit_costs_determine_repair_and_edits_trace_to_source_turns(spark):
    turns = create_local_dataframe(
        spark, [(1, 3, "user", "One."), (1, 7, "user", "Two.")], SCHEMA
    )
    assert collect_sorted_rows(ConversationRepair(turns).report()) == [
        (1, 3, 0, 0, 0, 1, 3, "KR")
    ]
    repaired_df = ConversationRepair(turns, EditCosts(insert=1)).repaired()
    assert [row[3:6] for row in collect_sorted_rows(repaired_df)] == [
        ("K", 3, "user"),
        ("I", None, "assistant"),
        ("K", 7, "user"),
        ("I", None, "assistant"),
    ]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_empty_input_returns_no_conversations(spark):
    repair = ConversationRepair(create_local_dataframe(spark, [], SCHEMA))
    assert repair.report().collect() == repair.repaired().collect() == []
