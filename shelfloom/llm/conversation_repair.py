"""Minimum-cost repair of conversation structure using weighted CYK parsing.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
Each nonterminal of the repair grammar is a valid *span* of turns, labelled with the initials of its
first and last roles, or ``EMPTY_LABEL``. Edits are the terminal rules: keep a row (K), reassign its
role (R), delete it (D), or insert an empty turn (I). The *audit* is the sequence of these edit codes.

Spark detects faults and encodes each conversation as a signature (its *shape*), one symbol per row.
Only signatures are sent to Python, which parses each distinct one once, and Spark applies the edits
to the texts. The parts of a very long conversation are parsed by separate tasks, and their chart
cells are combined by the same rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfloom.llm.batches import make_text_udf
from shelfloom.llm.chat_parts import (
    OPTIONS_SCHEMA,
    PART_KEY,
    select_min_cost_labels,
    collect_part_turns,
    split_chats,
)
from shelfloom.llm.weighted_cyk import Cell, Parser
from shelfloom.plans.staging import stage

FAULT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Roles are identified by their initials: the valid transitions, and the names that edits assign.
_NEXT_ROLE = {"s": "u", "u": "a", "a": "u"}
_ROLE_NAMES = {"u": "user", "a": "assistant"}

EMPTY_LABEL = "-"
_SPAN_LABELS = ("ss", *(first + last for first in _NEXT_ROLE for last in _ROLE_NAMES))
_ACCEPTED_LABELS = (EMPTY_LABEL, "ua", "sa")
_LABEL_COMPOSITIONS = {
    **{
        (x, y): x[0] + y[1]
        for x in _SPAN_LABELS
        for y in _SPAN_LABELS
        if _NEXT_ROLE[x[1]] == y[0]
    },
    **{
        pair: x
        for x in (EMPTY_LABEL, *_SPAN_LABELS)
        for pair in ((x, EMPTY_LABEL), (EMPTY_LABEL, x))
    },
}

# A row's symbol is its role's initial or else _OTHER, in upper case if the row is truncated.
_OTHER, _UNUSABLE = "o", "x"
# Up to this many rows, every split of every span is tried.
_CHART_ROWS = 12

_SPACE, _SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
_PLAN_SCHEMA = (
    "cost long, audit string, turns array<struct<row: int, role: string, edit: string>>"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; ``truncated`` is added per retained truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "insertions must have a price, and no cost may be negative"
            )

    def parser(self) -> Parser:
        def make_leaf(initial: str, penalty: int) -> Cell:
            role_edits = {
                2 * role: (self.rerole + penalty, "R") for role in _ROLE_NAMES
            }
            return (
                delete_edit
                | role_edits
                | ({2 * initial: (penalty, "K")} if initial in _NEXT_ROLE else {})
            )

        delete_edit = {EMPTY_LABEL: (self.delete, "D")}
        leaves = {_UNUSABLE: delete_edit}
        for initial in (*_NEXT_ROLE, _OTHER):
            leaves |= {
                initial: make_leaf(initial, 0),
                initial.upper(): make_leaf(initial, self.truncated),
            }
        rules = ((head, *children) for children, head in _LABEL_COMPOSITIONS.items())
        return Parser(
            rules, leaves, {2 * role: (self.insert, "I") for role in _ROLE_NAMES}
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, part_turns: int = 1024
) -> DataFrame:
    """Repair rows of ``conv_id, turn, role, text`` and return one row per conversation.

    The output has ``conv_id, part, in_parts``, the ``METRIC_COLUMNS``, ``audit`` and the repaired
    ``turns``, each with ``turn, role, text, edit``. A row is counted under its first matching fault:
    ``blank`` has only ASCII whitespace, ``duplicate`` has the role and text of an earlier row, and
    ``truncated`` ends in none of ``.!?``. The first two are always deleted. ``gaps`` counts skipped
    turn numbers and ``illegal`` counts invalid role transitions between adjacent rows. Ties between
    equal-cost repairs prefer the lexicographically smallest audit.

    A conversation with more than ``part_turns`` turns, or megabytes of text, has ``in_parts`` set
    and one row per ``part``. Summing their metrics and concatenating their audits and turns gives
    the unsplit result.

    Rows are sorted by ``turn``, role and text, with nulls first, so a repeated row is a duplicate.
    Null text is blank, a null role is treated as unknown, and rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows.
    """
    text = F.ifnull("text", F.lit("")).alias("text")
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", text)
    single_part_df, multipart_df = split_chats(turns, turn, part_turns)
    repaired_df = _repair_parts(
        _prepare_single_part_chats(single_part_df), costs
    ).withColumn("in_parts", F.lit(False))
    if multipart_df is not None:
        repaired_multipart_df = _repair_parts(
            _prepare_multipart_chats(multipart_df, costs), costs
        )
        repaired_df = repaired_df.union(
            repaired_multipart_df.withColumn("in_parts", F.lit(True))
        )
    return repaired_df.select(
        "conv_id", "part", "in_parts", *METRIC_COLUMNS, "audit", "turns"
    )


def _prepare_single_part_chats(df: DataFrame) -> DataFrame:
    def get_dedup_key(row: Column) -> Column:
        return F.struct(row.role.alias("role"), row.text.alias("text"))

    def flag_fault(row: Column, index: Column) -> Column:
        return _with_fault(row, F.array_position("said", get_dedup_key(row)) <= index)

    chats_df = collect_part_turns(df).withColumn(
        "said", F.transform("turns", get_dedup_key)
    )
    single_part_cols = {"before": F.get("turns", F.lit(-1)), "label": F.lit("")}
    return chats_df.withColumn("turns", F.transform("turns", flag_fault)).withColumns(
        single_part_cols
    )


def _prepare_multipart_chats(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each part with its preceding row (``before``) and its target span ``label``."""
    dedup_keys = "chat", "turn.role", F.sha2("turn.text", 256)
    first_seen_df = df.groupBy(*dedup_keys).agg(
        F.min("place").alias("place"), F.lit(True).alias("first")
    )
    flagged_df = df.join(
        first_seen_df.select("chat", "place", "first"), ["chat", "place"], "left"
    )
    parts_df = stage(
        collect_part_turns(
            flagged_df.withColumn("turn", _with_fault(F.col("turn"), F.isnull("first")))
        )
    )
    options = _make_parser_udf(_compute_label_options, costs, OPTIONS_SCHEMA)(
        _part_signature()
    ).alias("options")
    labels_df = select_min_cost_labels(
        parts_df.select(*PART_KEY, options), _LABEL_COMPOSITIONS, _ACCEPTED_LABELS
    )
    last_turn = F.element_at("turns", -1).withField("text", F.lit(""))
    previous_turns_df = parts_df.select("chat", F.col("part") + 1, last_turn).toDF(
        *PART_KEY, "before"
    )
    return parts_df.join(labels_df.join(previous_turns_df, PART_KEY, "left"), PART_KEY)


def _with_fault(row: Column, is_duplicate: Column) -> Column:
    last_char = F.right(F.rtrim(row.text, F.lit(_SPACE)), F.lit(1))
    conditions = last_char == "", is_duplicate, ~last_char.isin(*_SENTENCE_ENDS)
    return row.withField("fault", F.coalesce(*map(F.when, conditions, FAULT_TYPES)))


def _role_symbol(row: Column) -> Column:
    initial = F.left(row.role, F.lit(1))
    return F.when(initial.isin(*_NEXT_ROLE), initial).otherwise(_OTHER)


def _part_signature() -> Column:
    """Concatenate a part's row symbols, appending ``.`` if it is the conversation's last part."""

    def encode_row(row: Column) -> Column:
        when_valid = F.when(row.fault.isNull(), _role_symbol(row))
        return when_valid.when(
            row.fault == "truncated", F.upper(_role_symbol(row))
        ).otherwise(_UNUSABLE)

    return F.concat_ws("", F.transform("turns", encode_row), F.when(F.col("last"), "."))


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def sum_adjacent_pairs(metric_fn: Callable[[Column, Column], Column]) -> Column:
        def compare_to_previous(row: Column, index: Column) -> Column:
            previous = F.ifnull(F.get("turns", index - 1), "before")
            return F.zeroifnull(
                F.when(previous.isNotNull(), metric_fn(previous, row).cast("bigint"))
            )

        pair_metrics = F.transform("turns", compare_to_previous)
        return F.aggregate(
            pair_metrics, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("turns", lambda row: row.fault == fault))
            .cast("bigint")
            .alias(fault)
        )

    def apply_edit(step: Column) -> Column:
        row = F.get("turns", step.row)
        fields = (
            row.turn,
            F.ifnull(step.role, row.role),
            F.ifnull(row.text, F.lit("")),
            step.edit,
        )
        return F.struct(
            *(f.alias(n) for f, n in zip(fields, ("turn", "role", "text", "edit")))
        )

    def count_skipped_turns(previous: Column, row: Column) -> Column:
        return F.greatest(row.turn - previous.turn - 1, F.lit(0))

    def is_invalid_transition(previous: Column, row: Column) -> Column:
        return ~F.concat(_role_symbol(previous), _role_symbol(row)).isin(
            *map("".join, _NEXT_ROLE.items())
        )

    plan = _make_parser_udf(_plan_repair, costs, _PLAN_SCHEMA)(
        F.concat_ws(":", "label", _part_signature())
    )
    return parts.withColumn("plan", plan).select(
        *(
            "chat.conv_id",
            "part",
            "plan.cost",
            "plan.audit",
            *map(count_faults, FAULT_TYPES),
        ),
        sum_adjacent_pairs(count_skipped_turns).alias("gaps"),
        sum_adjacent_pairs(is_invalid_transition).alias("illegal"),
        F.transform("plan.turns", apply_edit).alias("turns"),
    )


def _make_parser_udf(
    parse_fn: Callable[[Parser, str], object], costs: EditCosts, return_type: str
) -> Callable[[Column], Column]:
    """Build a UDF that calls ``parse_fn`` per distinct string in a batch, with one parser per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def parse_batch(parser: Parser, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        results = [
            parse_fn(parser, string) for string in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(encoded.indices)

    return make_text_udf(lambda: partial(parse_batch, costs.parser()), return_type)


def _compute_label_options(parser: Parser, shape: str) -> list[tuple[str, int]]:
    """Return a part's candidate span labels and their costs, sorted by audit.

    An insertion between two parts is assigned to the second. This ensures that no audit of a part is
    a prefix of another, so the first part where two repairs differ determines their full audit order.
    """
    cell = parser.parse_in_windows(shape.rstrip("."), _CHART_ROWS)
    candidates = sorted((audit, label, cost) for label, (cost, audit) in cell.items())
    return [
        (label, cost)
        for audit, label, cost in candidates
        if shape[-1] == "." or audit[-1] != "I"
    ]


def _plan_repair(parser: Parser, request: str) -> tuple[int, str, list[tuple]]:
    """Plan the repair of ``label:shape`` to that span label, or to any valid chat if unlabelled."""
    target_label, shape = request.split(":")
    cell = parser.parse_in_windows(shape.rstrip("."), _CHART_ROWS)
    label = target_label or min(
        (label for label in _ACCEPTED_LABELS if label in cell), key=cell.get
    )
    (cost, audit), role, row_index, steps = cell[label], label[0], 0, []
    for edit in audit:
        if edit != "D":
            role_name = None if edit == "K" else _ROLE_NAMES[role]
            steps.append((None if edit == "I" else row_index, role_name, edit))
            role = _NEXT_ROLE[role]
        row_index += edit != "I"
    return cost, audit, steps
