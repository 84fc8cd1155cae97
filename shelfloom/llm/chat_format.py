"""Chat formatting: repair each conversation's roles at minimum cost, then render it.

Only roles and text lengths are sent to Python, which repairs a whole batch of conversations at once
and returns a prefix for each turn. Spark concatenates the prefixes with the texts.

A very long conversation is processed in *parts*. Each part first computes its minimum-cost path
between every pair of automaton states. These small tables determine the state at each boundary,
with the same tie-breaking as within a part, so the concatenated parts match the unsplit text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    list_lengths,
    to_list_array,
    owners,
    sums,
)
from shelfloom.llm.chat_parts import (
    OPTIONS_SCHEMA,
    PART_KEY,
    select_min_cost_labels,
    collect_part_turns,
    split_chats,
)
from shelfloom.llm.role_repair import (
    ASSISTANT,
    END,
    FOREIGN,
    INFINITE_COST,
    START,
    STATES,
    SYSTEM,
    UNNAMED,
    USER,
    Transition,
    RepairCosts,
    find_min_cost_paths,
)
from shelfloom.plans.staging import stage

# Aliases that chat datasets use for the three roles. The first of each is used for rendering.
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

# A part's label encodes its start and end states.
_STATE_PAIRS = np.array([*product(STATES, STATES)])
_LABELS = [f"{start}{stop}" for start, stop in _STATE_PAIRS]
_LABEL_COMPOSITIONS = {
    (x, y): x[0] + y[1] for x, y in product(_LABELS, _LABELS) if x[1] == y[0]
}
_COMPLETE_CHAT_LABEL = f"{START}{ASSISTANT}"

_LAYOUT_SCHEMA = """leads array<string>, n_turns long, n_messages long, n_merged long, n_relabelled long,
    n_inserted long, cost long, assistant_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters that wrap each message; ChatML by default.

    ``marker`` starts every control token. In a turn's text it is replaced with ``escaped``, so that
    message content cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    marker: str = "<|"
    escaped: str = "< |"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    *,
    part_turns: int = 4096,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` into one row per conversation.

    The output has ``conv_id, part, text``, the turn, message and repair counts, the repair
    ``cost``, and ``assistant_spans``: the assistant's content as code point offsets in ``text``,
    for a loss mask. Turns that name any other role, such as a tool, are never in the spans. A
    conversation with more than ``part_turns`` turns, or megabytes of text, has one row per
    zero-based ``part``. Concatenating their texts gives the same rendering for any ``part_turns``.

    No turn is dropped. Turns are sorted by ``turn`` with nulls last, then by role in valid
    conversation order, then by text; a duplicate row is another turn of the same role. Role matching
    is case-insensitive, and a null or unknown role gets the best-fitting label. Ties between
    equal-cost repairs prefer system, then user, then assistant at the first difference. Null text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input returns
    no rows.
    """
    role_name = F.lower(F.trim(F.ifnull("role", F.lit(""))))
    role_matches = (
        F.when(role_name.isin(*names), role) for role, names in ROLE_NAMES.items()
    )
    symbol = F.coalesce(
        *role_matches, F.when(role_name == "", UNNAMED).otherwise(FOREIGN)
    )
    text = F.replace(
        F.ifnull("text", F.lit("")), F.lit(template.marker), F.lit(template.escaped)
    )
    turn = F.struct(
        F.isnull("turn"), "turn", symbol.alias("symbol"), text.alias("text")
    )
    single_part_df, multipart_df = split_chats(turns, turn, part_turns)

    transitions = costs.moves()
    parts_df = collect_part_turns(single_part_df).withColumn(
        "label", F.lit(_COMPLETE_CHAT_LABEL)
    )
    if multipart_df is not None:
        split_parts_df = stage(collect_part_turns(multipart_df))
        labels_df = select_min_cost_labels(
            split_parts_df.withColumn("options", _compute_label_options(transitions)),
            _LABEL_COMPOSITIONS,
            [_COMPLETE_CHAT_LABEL],
        )
        parts_df = parts_df.unionByName(split_parts_df.join(labels_df, PART_KEY))
    rendered_turns = F.zip_with(
        "layout.leads",
        "turns.text",
        lambda prefix, content: F.concat_ws("", prefix, content),
    )
    return (
        parts_df.withColumn("layout", _compute_layout(transitions, template))
        .select(
            "chat.conv_id",
            "part",
            F.array_join(rendered_turns, "").alias("text"),
            "layout.*",
        )
        .drop("leads")
    )


def _append_if_last_part(values: Column, sentinel: int) -> Column:
    return F.when(F.col("last"), F.array_append(values, sentinel)).otherwise(values)


def _compute_label_options(transitions: list[Transition]) -> Column:
    """Return a part's feasible labels and minimum costs, sorted by the paths that achieve them."""

    @F.arrow_udf(OPTIONS_SCHEMA)
    def options_udf(parts: pa.Array) -> pa.Array:
        symbols = parts.flatten().to_numpy()
        lengths = list_lengths(parts)
        candidates_by_label = []
        for label, state_pair in zip(_LABELS, _STATE_PAIRS):
            costs, transition_ids = find_min_cost_paths(
                transitions, symbols, lengths, np.tile(state_pair, (len(parts), 1))
            )
            paths = to_binary_array(
                transition_ids.astype(np.uint8), counts_to_offsets(lengths)
            ).to_pylist()
            candidates_by_label.append(
                [(path, label, cost) for path, cost in zip(paths, costs.tolist())]
            )
        return pa.array(
            [
                {"label": label, "cost": cost}
                for _, label, cost in sorted(candidates)
                if cost < INFINITE_COST
            ]
            for candidates in zip(*candidates_by_label)
        )

    return options_udf(_append_if_last_part(F.col("turns.symbol"), END))


def _compute_layout(transitions: list[Transition], template: ChatTemplate) -> Column:
    """Compute a part's turn prefixes (``leads``), metrics and assistant spans."""
    prefixes = pa.array(
        _render_turn_prefix(transition, template) for transition in transitions
    )
    transition_metrics = {
        "n_turns": [t.symbol != END for t in transitions],
        "n_messages": [
            (t.symbol != END) - t.merged + len(t.inserted) for t in transitions
        ],
        "n_merged": [t.merged for t in transitions],
        "n_relabelled": [t.symbol not in (t.target, END) for t in transitions],
        "n_inserted": [len(t.inserted) for t in transitions],
    }
    in_loss_mask = np.array(
        [
            t.target == ASSISTANT and t.symbol in (ASSISTANT, UNNAMED)
            for t in transitions
        ]
    )
    separator_lengths = len(template.between_merged) * np.array(
        transition_metrics["n_merged"]
    )

    @F.arrow_udf(_LAYOUT_SCHEMA)
    def layout_udf(
        parts: pa.Array, text_lengths: pa.Array, labels: pa.Array
    ) -> pa.Array:
        lengths = list_lengths(parts)
        char_counts = text_lengths.flatten().to_numpy()
        state_pairs = _STATE_PAIRS[pc.index_in(labels, pa.array(_LABELS)).to_numpy()]
        costs, transition_ids = find_min_cost_paths(
            transitions, parts.flatten().to_numpy(), lengths, state_pairs
        )
        part_offsets = counts_to_offsets(lengths)
        char_offsets = counts_to_offsets(
            pc.utf8_length(prefixes).to_numpy()[transition_ids] + char_counts
        )
        ends = char_offsets[1:] - char_offsets[part_offsets[owners(lengths)]]
        spans = pa.StructArray.from_arrays(
            [ends - char_counts - separator_lengths[transition_ids], ends],
            ["start", "end"],
        )
        is_assistant_span = in_loss_mask[transition_ids] & (char_counts > 0)
        columns = {
            "leads": to_list_array(prefixes.take(transition_ids), lengths),
            **{
                name: sums(np.take(counts, transition_ids), part_offsets)
                for name, counts in transition_metrics.items()
            },
            "cost": costs,
            "assistant_spans": to_list_array(
                spans.filter(is_assistant_span), sums(is_assistant_span, part_offsets)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    text_lengths = F.transform("turns", lambda turn: F.length(turn.text))
    return layout_udf(
        _append_if_last_part(F.col("turns.symbol"), END),
        _append_if_last_part(text_lengths, 0),
        "label",
    )


def _render_turn_prefix(transition: Transition, template: ChatTemplate) -> str:
    """Render the template text that precedes a turn.

    A message is closed only when the next begins, since a later turn may be merged into it.
    """
    if transition.merged:
        return template.between_merged
    headers = {
        role: template.opening.format(role=names[0])
        for role, names in ROLE_NAMES.items()
    }
    empty_turns = "".join(
        headers[role] + template.closing for role in transition.inserted
    )
    turn_header = "" if transition.symbol == END else headers.get(transition.target, "")
    return template.closing * (transition.state != START) + empty_turns + turn_header
