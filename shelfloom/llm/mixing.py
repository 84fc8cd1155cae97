"""Mix sources to target weights using entropy balancing.

Document ``i`` is sampled at rate ``r_i``. Among all rates that give each source its target word
count, the mixer picks those closest to a uniform rate of 1 in relative entropy (Hainmueller,
"Entropy Balancing for Causal Effects", 2012). The convex dual has one Lagrange multiplier per
source, its exponential *tilt*::

    r_i = min(max_copies, exp(tilt * size_i))

Newton's method solves for the tilts, with one aggregation over a histogram of document sizes per
iteration. The rates are then rounded to integer copy counts. No table of documents or sources is
ever collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.words import word_count
from shelfloom.plans.joins import skew_join
from shelfloom.plans.ordering import (
    assign_range_blocks,
    number_rows,
    running_totals,
    assign_sequential_ids,
)
from shelfloom.plans.staging import Staged, stage, stage_with_metrics

_MAX_ITERATIONS = 100
_WORD_COUNT_TOLERANCE = 0.01
_ROWS_PER_TASK = 500_000

WeightFn = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a function that looks up weights by source name; ``None`` matches the null source."""
    return lambda source, _: F.coalesce(
        *(F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        F.lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns ``weights`` round-robin to sources in sorted order."""
    return lambda _, rank: F.get(
        F.lit(list(weights)), ((rank - 1) % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class Mixer:
    """Resample sources by weight to a total of ``budget`` times the corpus word count.

    ``weigh`` takes a source name and its 1-based rank (code point order, nulls last) and returns
    its weight. No document is sampled more than ``max_copies`` times, which caps each source's
    target; the excess is redistributed to the other sources by weight. Sources without a positive
    weight are excluded. Newton's method stops when every source is within ``tolerance`` of its
    target.
    """

    weigh: WeightFn
    budget: float = 1.0
    max_copies: int = 2
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "the budget must not be negative, and max_copies at least 1"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, rate, copies`` for every row of ``docs``.

        Reads ``doc_id``, ``source`` and ``text``; ``size`` is the word count. Rounding is
        deterministic and leaves each source within half a document of its target. Null is treated
        as its own source. Null or blank text has size 0 and is never sampled. Rows duplicated
        across all three columns receive extra copies individually, like any other rows. Empty input
        returns no rows.
        """
        replicated = _replicate_rows(self._rounded(docs), F.col("rows"), "place")
        copies = F.col("whole") + (F.col("place") <= F.col("extras")).cast("int")
        columns = "doc_id", "size", "source_size", "target", "rate"
        return replicated.select(*columns, copies.alias("copies"))

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return all columns of ``docs``, with each row repeated by its planned copy count."""
        doc_groups = self._rounded(docs).filter(F.col("whole") + F.col("extras") > 0)
        by_key = doc_groups.select(
            F.struct("doc_id", "draw").alias("key"), "whole", "extras"
        )
        copy_counts = stage_with_metrics(by_key, uneven=F.count_if(F.col("extras") > 0))
        join_key = F.struct("doc_id", self._draw().alias("draw")).alias("key")
        keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
        sampled = keyed_docs.join(
            copy_counts.as_lookup().filter("extras = 0"), "key"
        ).select("row", "whole")
        if copy_counts.metrics["uneven"]:
            with_extras = skew_join(
                keyed_docs, copy_counts.as_lookup().filter("extras > 0"), "key"
            )
            sampled = sampled.union(_allocate_extra_copies(with_extras))
        return _replicate_rows(
            sampled.filter("whole > 0"), F.col("whole"), "copy"
        ).select("row.*")

    def _draw(self) -> Column:
        return F.xxhash64(
            F.lit(self.seed), "doc_id", F.isnull("source"), "source", "text"
        )

    def _rounded(self, docs: DataFrame) -> DataFrame:
        size = word_count("text").alias("size")
        sample_hash = self._draw().alias("draw")
        # Wrap the source in a struct so null joins and sorts like any other value.
        source = F.struct(
            F.isnull("source").alias("absent"), F.col("source").alias("name")
        )
        doc_sizes = docs.select("doc_id", source.alias("source"), size, sample_hash)
        doc_groups = stage(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
        )
        total_words = F.sum(F.col("rows") * F.col("size")).alias("words")
        histogram = stage_with_metrics(
            doc_groups.groupBy("source", "size").agg(total_words), words=F.sum("words")
        )
        sources = self._tilts(
            _coalesce_by_row_count(histogram), self._targets(histogram)
        )
        rate = F.when(
            (F.col("size") > 0) & (F.col("target") > 0), self._rate()
        ).otherwise(0.0)
        return _round_to_targets(
            doc_groups.join(sources.as_lookup(), "source").withColumn("rate", rate)
        )

    def _targets(self, histogram: Staged) -> DataFrame:
        """Compute ``source, number, source_size, least_size, target`` by water-filling."""
        source_sizes = (
            _coalesce_by_row_count(histogram)
            .groupBy("source")
            .agg(
                F.sum("words").alias("source_size"),
                F.min(F.nullifzero("size")).alias("least_size"),
            )
        )
        weight = self.weigh(F.col("source.name"), F.col("number")).cast("double")
        numbered = assign_sequential_ids(source_sizes, "number", order=["source"])
        weighted = numbered.withColumn("weight", F.greatest(weight, F.lit(0.0)))
        sources = _coalesce_by_row_count(stage_with_metrics(weighted))
        word_budget = self.budget * (histogram.metrics["words"] or 0)
        cap = self.max_copies * F.col("source_size")
        level = 0.0
        while True:
            is_capped = level * F.col("weight") >= cap
            capped_words, uncapped_weight = sources.agg(
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            next_level = (
                (word_budget - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else level
            )
            if next_level <= level * (1 + 1e-12):
                return sources.withColumn(
                    "target", F.least(level * F.col("weight"), cap)
                )
            level = next_level

    def _rate(self) -> Column:
        exponent = F.col("tilt") * F.col("size")
        is_capped = exponent >= math.log(self.max_copies)
        return F.when(is_capped, float(self.max_copies)).otherwise(F.exp(exponent))

    def _tilts(self, histogram: DataFrame, targets: DataFrame) -> Staged:
        """Solve the dual by Newton's method, bisecting when a step would leave the bracket."""
        target_ratio = F.try_divide("target", "source_size")
        low = F.least(F.log(target_ratio), F.lit(0.0)) / F.col("least_size")
        high = F.lit(math.log(self.max_copies)) / F.col("least_size")
        initial_tilt = F.when(
            target_ratio >= self.max_copies, F.lit(math.log(self.max_copies))
        ).otherwise(0.0)
        source_cols = "source", "number", "source_size", "target"
        state = stage_with_metrics(
            targets.select(
                *source_cols,
                initial_tilt.alias("tilt"),
                low.alias("low"),
                high.alias("high"),
            )
        )

        expected_words = F.col("words") * self._rate()
        is_uncapped = F.col("tilt") * F.col("size") <= math.log(self.max_copies)
        residual = F.col("taken") - F.col("target")
        max_residual = F.greatest(
            self.tolerance * F.col("target"), F.lit(_WORD_COUNT_TOLERANCE)
        )
        converged = (F.abs(residual) <= max_residual) | (F.col("target") == 0)
        low = F.when(residual < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(residual > 0, F.col("tilt")).otherwise(F.col("high"))
        newton_tilt = F.col("tilt") - F.try_divide(residual, "curvature")
        next_tilt = F.when(newton_tilt.between(low, high), newton_tilt).otherwise(
            (low + high) / 2
        )
        tilt = F.when(converged, F.col("tilt")).otherwise(next_tilt)
        updates = {"tilt": tilt, "low": low, "high": high, "open": ~converged}
        for _ in range(_MAX_ITERATIONS):
            moments = (
                histogram.join(state.as_lookup(), "source")
                .groupBy(*source_cols, "tilt", "low", "high")
                .agg(
                    _deterministic_sum(expected_words).alias("taken"),
                    _deterministic_sum(
                        F.when(is_uncapped, expected_words * F.col("size"))
                    ).alias("curvature"),
                )
            )
            next_state = moments.withColumns(updates).drop("taken", "curvature")
            state = state.replaced_by(next_state, open=F.count_if("open"))
            if not state.metrics["open"]:
                return state
        raise ArithmeticError(
            f"the tilts of {state.metrics['open']} sources did not converge"
        )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so the result is independent of row order and reproducible across runs."""
    return F.sum(values.cast("decimal(38,9)")).cast("double")


def _coalesce_by_row_count(table: Staged) -> DataFrame:
    return table.rows.coalesce(table.count // _ROWS_PER_TASK + 1)


def _round_to_targets(doc_groups: DataFrame) -> DataFrame:
    """Round rates per duplicate group: all rows get ``whole`` copies, ``extras`` rows one more.

    Each group's expected copy count is rounded down. Groups are then ranked by the odds of a
    uniform draw divided by the odds of their fractional part, and each receives one more copy until
    the source's target is reached. This is Pareto sampling (Rosén, 1997), where the inclusion
    probability approximates the fractional part. Running totals are computed in blocks, so a skewed
    source is spread over many tasks.
    """
    expected_copies = F.col("rate") * F.col("rows")
    size = F.col("size")
    fraction = expected_copies - F.floor(expected_copies)
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    pareto_key = F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    columns = (
        "number",
        "doc_id",
        "draw",
        "rows",
        "size",
        "source_size",
        "target",
        "rate",
    )
    order_cols = ["turn", "draw", "doc_id"]
    candidates = assign_range_blocks(
        doc_groups.select(*columns, pareto_key.alias("turn")), ["number", *order_cols]
    )
    base_words = candidates.groupBy("number").agg(
        F.sum(F.floor(expected_copies) * size).alias("certain")
    )
    extra_words = F.when(fraction > 0, size).otherwise(0)
    with_totals = running_totals(
        candidates, within=["number"], order=order_cols, asked=extra_words
    )
    within_target = F.col("certain") + F.col("asked") - size / 2 <= F.col("target")
    return (
        with_totals.join(stage_with_metrics(base_words).as_lookup(), "number")
        .withColumn(
            "copies",
            F.floor(expected_copies) + ((fraction > 0) & within_target).cast("int"),
        )
        .withColumns(
            {"whole": F.expr("copies DIV rows"), "extras": F.expr("copies % rows")}
        )
    )


def _allocate_extra_copies(df: DataFrame) -> DataFrame:
    """Return each ``row`` and its copy count, numbering in blocks to handle skew on ``key``."""
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "copy": F.monotonically_increasing_id(),
    }
    numbered = number_rows(
        stage(df.withColumns(sort_keys)), "place", within=["key"], order=[*sort_keys]
    )
    return numbered.select(
        "row", F.col("whole") + (F.col("place") <= F.col("extras")).cast("int")
    )


def _replicate_rows(df: DataFrame, copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``copies`` times with a 1-based index. Two explodes keep the arrays small."""
    offset, chunk_size = F.col("before"), 1 << 16
    chunks = df.withColumn(
        "before", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(chunk_size)))
    )
    return chunks.withColumn(
        index_col,
        F.explode(F.sequence(offset + 1, F.least(copies, offset + chunk_size))),
    )
