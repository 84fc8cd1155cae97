"""Split conversations into *parts* of bounded size, so that no task has to hold a very long one."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfloom.plans.joins import skew_join, prefiltered_anti_join
from shelfloom.plans.ordering import assign_range_blocks, running_totals
from shelfloom.plans.staging import stage, stage_with_metrics

PART_KEY = ["chat", "part"]
OPTIONS_SCHEMA = "array<struct<label: string, cost: long>>"

# A turn's weight increases by one for each full multiple of this many bytes in its text.
_TURN_BYTES = 4096
# How many parts, or groups of parts, one task combines.
_FAN_IN = 256

_MERGED_OPTIONS_TYPE = pa.list_(
    pa.struct(
        {"label": pa.string(), "cost": pa.int64(), "children": pa.list_(pa.string())}
    )
)

LabelCompositions = Mapping[tuple[str, str], str]


def split_chats(
    turns: DataFrame, turn_struct: Column, part_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of single-part conversations and of multipart ones (``None`` if absent).

    ``turn_struct`` is the sort key within a conversation. Both results include it as ``turn``, along
    with ``chat`` (``conv_id`` wrapped in a struct as a null-safe join key), a zero-based ``part``
    and ``last``. The second is staged, and has a ``place`` that increases within each conversation.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    keyed_df = turns.select(
        F.struct("conv_id").alias("chat"), turn_struct.alias("turn")
    )
    turn_weight = F.least(
        F.floor(F.octet_length("turn.text") / _TURN_BYTES) + 1, F.lit(part_turns)
    )
    totals_df = keyed_df.groupBy("chat").agg(F.sum(turn_weight).alias("total"))
    oversized_chats = stage_with_metrics(totals_df.where(F.col("total") > part_turns))
    single_part_cols = {"part": F.lit(0).cast("bigint"), "last": F.lit(True)}
    if not oversized_chats.count:
        return keyed_df.withColumns(single_part_cols), None

    # ``copy`` is a unique tie-breaker, so ranges stay balanced even with many duplicate rows.
    oversized_df = skew_join(keyed_df, oversized_chats.as_lookup(), "chat")
    with_ids_df = stage(
        oversized_df.withColumn("copy", F.monotonically_increasing_id())
    )
    blocks = assign_range_blocks(with_ids_df, ["chat", "turn", "copy"])
    cumulative_df = running_totals(
        blocks, within=["chat"], order=["turn", "copy"], place=turn_weight
    )
    part, last_part = (
        F.expr(f"({name} - 1) DIV {part_turns}") for name in ("place", "total")
    )
    multipart_df = cumulative_df.withColumns({"part": part, "last": part == last_part})
    single_part_df = prefiltered_anti_join(
        keyed_df, oversized_chats, ["chat"]
    ).withColumns(single_part_cols)
    return single_part_df, stage(multipart_df.select(*single_part_df.columns, "place"))


def collect_part_turns(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with a sorted ``turns`` array."""
    return rows.groupBy(*PART_KEY, "last").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def select_min_cost_labels(
    parts: DataFrame, compositions: LabelCompositions, accepted_labels: Collection[str]
) -> DataFrame:
    """Return ``chat, part, label``, choosing from each part's ``options`` to minimize total cost.

    An option has a ``label`` and a ``cost``. ``compositions`` maps two adjacent labels to their
    combined label, and the whole conversation's label must be in ``accepted_labels``. Ties prefer
    the earlier option in the first part that differs. Options are merged by tree aggregation with
    bounded fan-in, and the selected labels are propagated back down to the parts.
    """
    level = stage_with_metrics(parts.select(*PART_KEY, "options"), last=F.max("part"))
    if not level.metrics["last"]:
        valid_options = F.filter(
            "options", lambda option: option.label.isin(*accepted_labels)
        )
        best_position = F.array_position(
            valid_options.cost, F.array_min(valid_options.cost)
        ).cast("int")
        return level.rows.select(
            *PART_KEY, F.element_at(valid_options, best_position).label.alias("label")
        )

    child_options = F.sort_array(F.collect_list(F.struct("part", "options"))).options
    parent = F.expr(f"part DIV {_FAN_IN}").alias("part")
    grouped_df = level.rows.groupBy("chat", parent).agg(child_options.alias("children"))

    @F.arrow_udf(from_arrow_type(_MERGED_OPTIONS_TYPE))
    def merge_options_udf(children: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_options(group.as_py(), compositions) for group in children],
            _MERGED_OPTIONS_TYPE,
        )

    merged_df = stage(
        grouped_df.select(*PART_KEY, merge_options_udf("children").alias("options"))
    )
    selected_option = F.filter(
        "options", lambda option: option.label == F.col("label")
    )[0]
    child_labels = F.posexplode(selected_option.children).alias("child", "label")
    return (
        merged_df.join(
            select_min_cost_labels(merged_df, compositions, accepted_labels), PART_KEY
        )
        .select(*PART_KEY, child_labels)
        .select(
            "chat", (F.col("part") * _FAN_IN + F.col("child")).alias("part"), "label"
        )
    )


def _merge_options(
    children: list[list[dict]], compositions: LabelCompositions
) -> list[dict]:
    """Return the merged options of adjacent parts in tie-break order, each with its child labels."""
    best = {
        option["label"]: (option["cost"], (index,))
        for index, option in enumerate(children[0])
    }
    for options in children[1:]:
        next_best = {}
        for label, (cost, indices) in best.items():
            for index, option in enumerate(options):
                if merged_label := compositions.get((label, option["label"])):
                    candidate = cost + option["cost"], (*indices, index)
                    next_best[merged_label] = min(
                        candidate, next_best.get(merged_label, candidate)
                    )
        best = next_best
    merged_options = []
    for indices, label, cost in sorted(
        (indices, label, cost) for label, (cost, indices) in best.items()
    ):
        child_labels = [
            options[index]["label"] for options, index in zip(children, indices)
        ]
        merged_options.append({"label": label, "cost": cost, "children": child_labels})
    return merged_options
