"""Tests for conversation repair. All turns are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
from itertools import product

import pytest

from shelfloom.llm import chat_parts
from shelfloom.llm.conversation_repair import (
    METRIC_COLUMNS,
    EMPTY_LABEL,
    EditCosts,
    repair_conversations,
)
from shelfloom.llm.queries import build_repair_report
from shelfloom.llm.weighted_cyk import Parser
from tests.llm.corpus import table
from tests.llm.repair_by_search import (
    group_by_conversation,
    find_min_cost_repair,
    build_report_row,
)
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def make_turn_rows(symbols: str) -> list[tuple]:
    texts = (
        "" if s == "x" else f"{i}" + "." * s.islower() for i, s in enumerate(symbols)
    )
    return [
        (0, ROLES.get(symbol.lower()), text) for symbol, text in zip(symbols, texts)
    ]


def get_min_cost_entry(cell: dict) -> tuple[int, str]:
    return min(
        entry for label, entry in cell.items() if label in (EMPTY_LABEL, "ua", "sa")
    )


def make_random_turns(
    rng: random.Random, conv_id: int | None, count: int
) -> list[tuple]:
    roles = [*["user", "assistant"] * 4, "system", "agent", "User", "", None]
    templates = ["{}.", "{}?\n", "é {}!", "{}", "{}. ", "again.", " \t", "", None]
    samples = ((rng.choice(roles), rng.choice(templates)) for _ in range(count))
    turn_numbers = [None, *range(2 * count)]
    return [
        (conv_id, rng.choice(turn_numbers), r, t and t.format(n))
        for n, (r, t) in enumerate(samples)
    ]


def test_parser_repairs_non_regular_language():
    rules = [("S", "(", ")"), ("S", "(", "T"), ("T", "S", ")"), ("S", "S", "S")]
    leaves = {bracket: {bracket: (0, "K")} for bracket in "()"}
    parser = Parser(rules, leaves, {bracket: (1, bracket) for bracket in "()"})
    assert parser.parse("(())()")["S"] == (0, "KKKKKK")
    assert parser.parse("))(")["S"] == (3, "((KKK)")
    assert parser.parse("")["S"] == (2, "()")


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(5, 1, 1, 0)])
def test_short_sequences_get_min_cost_repair_with_ties_broken_by_audit(costs):
    parser = costs.parser()
    for length in range(1, 5):
        for symbols in map("".join, product("suaoSUAx", repeat=length)):
            assert (
                get_min_cost_entry(parser.parse(symbols))
                == find_min_cost_repair(make_turn_rows(symbols), costs)[:2]
            ), symbols


def test_windowed_parse_matches_full_parse():
    rng = random.Random(1)
    parser = EditCosts().parser()
    for _ in range(25):
        symbols = "".join(rng.choices("suuuaaaoUAx", k=rng.randint(1, 24)))
        assert parser.parse_in_windows(symbols, rng.randint(1, 7)) == parser.parse(
            symbols
        )


def test_repairs_match_hand_computed_results(spark):
    conversations = {
        1: [(0, "system", "s."), (1, "user", "u?"), (2, "assistant", "a! ")],
        2: [(0, "user", "u?"), (0, "user", "u?"), (3, "user", "v.")],
        3: [(5, "assistant", "cut off")],
        4: [(None, "assistant", "a."), (0, None, None)],
        None: [(0, "system", "s.")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    actual = {
        r.conv_id: r
        for r in repair_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    }
    assert {
        c: [row[name] for name in (*METRIC_COLUMNS, "audit")]
        for c, row in actual.items()
    } == {
        1: [0, 0, 0, 0, 0, 0, "KKK"],
        2: [2, 0, 1, 0, 2, 7, "KDR"],
        3: [0, 0, 0, 1, 0, 4, "D"],
        4: [0, 1, 0, 0, 1, 7, "IKD"],
        None: [0, 0, 0, 0, 0, 4, "D"],
    }
    assert actual[2].turns == [(0, "user", "u?", "K"), (3, "assistant", "v.", "R")]
    assert actual[4].turns == [(None, "user", "", "I"), (None, "assistant", "a.", "K")]


def test_report_matches_reference_implementation(spark, either_join):
    rng = random.Random(2)
    rows = [
        row
        for c in (None, *range(300))
        for row in make_random_turns(rng, c, rng.randint(1, 16))
    ]
    rows += make_random_turns(rng, -1, 1100) + [(-2, 7, "user", "a flood.")] * 1500
    rows += [(-3, i, "user", "😀 " * 600_000 + "." * i) for i in range(3)]
    expected = [
        build_report_row(*conversation)
        for conversation in group_by_conversation(rows).items()
    ]
    assert_same_rows(build_repair_report(table(spark, rows, TURNS_SCHEMA)), expected)


def test_combined_parts_match_whole_conversation_repair(spark, monkeypatch):
    monkeypatch.setattr(chat_parts, "_FAN_IN", 4)
    rng = random.Random(3)
    rows = [
        row
        for c in (None, *range(150))
        for row in make_random_turns(rng, c, rng.randint(1, 30))
    ]
    repairs_df = repair_conversations(table(spark, rows, TURNS_SCHEMA), part_turns=2)
    parts = sorted(repairs_df.collect(), key=lambda part: part.part)
    for conv_id, turns in group_by_conversation(rows).items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        metrics = [sum(part[name] for part in conv_parts) for name in METRIC_COLUMNS]
        assert len(conv_parts) == (len(turns) + 1) // 2
        assert (
            *metrics,
            "".join(part.audit for part in conv_parts),
        ) == build_report_row(conv_id, turns)[1:-1]
        assert [t[1:3] for part in conv_parts for t in part.turns] == [
            *find_min_cost_repair(turns)[2]
        ]


def test_empty_input_returns_no_rows(spark):
    assert build_repair_report(table(spark, [], TURNS_SCHEMA)).collect() == []
