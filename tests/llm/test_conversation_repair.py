"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from candleodds.llm.conversation_repair import FAULT_TYPES, repair_conversations
from candleodds.llm.repair_automaton import EditCosts, SuffixAutomaton
from candleodds.sources.small import create_local_df
from tests.llm.corpora import to_multiset

SCHEMA = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
COLLIDING_COLUMNS = (
    "conversation",
    "content",
    "place",
    "slot",
    "copy",
    "cost",
    "audit",
    "edit",
    "odd.name",
)
WHITESPACE = " \t\n\x0b\x0c\r"


def make_conversations_df(spark, rows):
    df = create_local_df(
        spark, (dict(zip(SCHEMA, row, strict=True)) for row in rows), SCHEMA
    )
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def brute_force_min_cost_edits(turns, costs=EditCosts()):
    """Search edit scripts for (role, text, fault) turns by cost, then lexicographically, until the role order is valid."""
    heap = [(0, "", 0, ())]
    while True:
        cost, edit_script, position, repaired_turns = heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired_turns
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        for new_role in ("user", "assistant"):
            heappush(
                heap,
                (
                    cost + costs.insert,
                    edit_script + "I",
                    position,
                    (*repaired_turns, (new_role, "")),
                ),
            )
        for role, text, fault in turns[position : position + 1]:
            heappush(
                heap,
                (cost + costs.delete, edit_script + "D", position + 1, repaired_turns),
            )
            if fault not in ("blank", "duplicate"):
                cost += costs.truncated * (fault == "truncated")
                heappush(
                    heap,
                    (
                        cost,
                        edit_script + "K",
                        position + 1,
                        (*repaired_turns, (role, text)),
                    ),
                )
                for new_role in ("user", "assistant"):
                    heappush(
                        heap,
                        (
                            cost + costs.rerole,
                            edit_script + "R",
                            position + 1,
                            (*repaired_turns, (new_role, text)),
                        ),
                    )


def brute_force_repair(rows, expected=()):
    """Yield each conversation's report row, including its digest, and its repaired (role, text) turns."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, records in conversations.items():
        messages, turn_numbers = [record[2:] for record in sorted(records)], {
            record[1] for record in records if record[0]
        }
        turns = []
        for index, (role, text) in enumerate(messages):
            fault_flags = (
                not text.strip(WHITESPACE),
                (role, text) in messages[:index],
                text.rstrip(WHITESPACE)[-1:] not in ".!?",
            )
            turns.append(
                (
                    role,
                    text,
                    next(
                        (
                            fault
                            for fault, has_fault in zip(FAULT_TYPES, fault_flags)
                            if has_fault
                        ),
                        None,
                    ),
                )
            )
        fault_counts = Counter(fault for _, _, fault in turns)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (prev_role, _), (next_role, _) in pairwise(messages)
        )
        cost, edit_script, repaired_turns = brute_force_min_cost_edits(turns)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        yield (
            conv_id,
            gaps,
            *(fault_counts[fault] for fault in FAULT_TYPES),
            invalid_transitions,
            cost,
            edit_script,
            digest,
        ), repaired_turns


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=9, insert=2, truncated=1)]
)
def test_automaton_matches_brute_force_and_has_one_node_per_suffix(costs):
    suffixes = sorted(
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUAx", repeat=length)
    )
    automaton = SuffixAutomaton(costs)
    for suffix in suffixes:
        faults = (
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in suffix
        )
        turns = [
            (symbol.lower(), "", fault)
            for symbol, fault in zip(suffix, faults, strict=True)
        ]
        assert (
            automaton.repair(suffix)
            == brute_force_min_cost_edits(turns[::-1], costs)[:2]
        )
    assert automaton.nodes == len(suffixes)


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello"),
        (None, " "),
        ("user", "Why?"),
    ]
    repair = repair_conversations(
        make_conversations_df(
            spark, [(1, 2 * turn, *message) for turn, message in enumerate(messages)]
        )
    )
    # Deleting the truncated turn costs 4 versus 3 + 3 to relabel it as assistant, so the last turn is relabelled instead.
    assert repair.report.collect() == [(1, 5, 1, 1, 1, 4, 15, "KKDDDR")]
    assert repair.turns.orderBy("turn").collect() == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hi!", "K", 2),
        (1, 2, "assistant", "Why?", "R", 10),
    ]


def test_repair_matches_brute_force_on_edge_cases(spark, any_size):
    rng = random.Random(0)
    roles = [
        "system",
        "user",
        "user",
        "assistant",
        "assistant",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    texts = ["Yes.", "No!", "Why? \n", "so", "é…", "end. ", "", " \t\r\n", None]
    rows = [
        (
            conv_id,
            rng.choice([None, -3, *range(9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randrange(1, 7))
    ]
    rows += [
        *rows[:20],
        (200, 0, "user", "long " * 200_000 + "b."),
        (200, 0, "user", "long " * 200_000 + "a."),
    ]
    repair = repair_conversations(
        make_conversations_df(spark, rows),
        expected=make_conversations_df(spark, [(500, 0, "", "")] * 2),
    )
    expected = list(brute_force_repair(rows, expected=[500]))
    assert to_multiset(repair.with_digests()) == to_multiset(
        report for report, _ in expected
    )
    assert to_multiset(repair.turns.select(*SCHEMA)) == to_multiset(
        (report[0], turn, *message)
        for report, repaired_turns in expected
        for turn, message in enumerate(repaired_turns)
    )


def test_repairs_long_conversation_across_chunks(spark, any_size):
    rows = [
        (7, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for turn in range(9_000)
    ]
    expected_lines = [
        f"{role}:{text * (turn != 5_000)}" for _, turn, role, text in rows
    ]
    del rows[5_000]
    (actual,) = (
        repair_conversations(make_conversations_df(spark, rows))
        .with_digests()
        .collect()
    )
    digest = hashlib.sha256("\n".join(expected_lines).encode()).hexdigest()
    assert actual == (7, 1, 0, 0, 0, 1, 3, "K" * 5_000 + "I" + "K" * 3_999, digest)


def test_handles_empty_input_and_rejects_zero_insertion_cost(spark):
    assert (
        repair_conversations(make_conversations_df(spark, [])).with_digests().collect()
        == []
    )
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(make_conversations_df(spark, []), EditCosts(insert=0))
