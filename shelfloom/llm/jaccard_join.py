"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

1. Filter out texts with too many private shingles (found in no other text) to match anything.
   Deduplicate identical sets so that each is joined only once.
2. Delta-encode each set against a highly similar *pivot*. Sets that share a pivot form a family,
   which is split into *blocks* of bounded size.
3. Find candidate block pairs with a prefix index. Posting lists are scanned in runs of equal set
   size, and a positional filter skips the rest of each run.
4. For each candidate pair, intersect only the pivots and derive all member overlaps from that
   intersection. Tasks emit spanning edges and link counts, never the full list of pairs.

Sets that are known to be connected and span several blocks are *settled*. They are never compared
with each other and are indexed as a single *unit*. Every other block is its own unit. Initially,
sets are settled only if their distance to the pivot guarantees their links. If comparing the rest
is too expensive relative to their number, the join runs in *rounds*: each unit is compared with a
few candidates, newly connected sets are settled, and only unresolved units continue to the next
round, with a larger sample.

Pivots are chosen by MinHash, but a poor choice only affects performance. The result is exact up to
64-bit hash collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.llm import jaccard_tasks as tasks
from shelfloom.llm.private_shingles import count_private_shingles
from shelfloom.plans.components import connected_components
from shelfloom.plans.joins import (
    skew_join,
    prefiltered_inner_join,
    prefiltered_anti_join,
)
from shelfloom.plans.ordering import top_k
from shelfloom.plans.staging import (
    Staged,
    stage,
    stage_with_metrics,
    stage_and_clean_up,
)

# Fixed load per member, on top of its delta size. Bounds the number of members in a block.
_MEMBER_COST = 64
# Approximate overhead of pairing two blocks, measured in member comparisons.
_COMPARISON_COST = 16
# Run another round if each set would be compared with more than this block fraction per attempt.
_ALLOWED_FRACTION = 1 / 16
# Candidates compared per unit in the first round, and the growth factor between rounds.
_FIRST_TRIES, _MORE_TRIES = 2, 16
_NO_UNIT = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``words``-word shingle sets have Jaccard similarity >= ``percent``.

    ``block_load`` bounds the total delta size of a block and ``list_load`` the entries per posting
    list chunk. Neither affects the result. ``count_links`` also requires comparing sets that are
    already connected, which is quadratic for a large family with similarities near the threshold.
    """

    words: int = 5
    percent: int = 80
    count_links: bool = False
    block_load: int = 1 << 15
    list_load: int = 256

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` per row, plus ``n_links`` if enabled.

        ``text`` is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the
        shingle size yields one shingle. ``component_id`` is the smallest ``doc_id`` in the
        connected component, and ``n_links`` is the number of other rows linked directly.

        Null or blank texts have no shingles and never match. Rows with a null ``doc_id`` never
        match either, and get a null component. Each row is a separate document matched only on its
        text, even if the row or its id is duplicated. Empty input returns no rows.
        """
        return self._with_leaders(docs).select(
            *("doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")),
            *(["n_links"] if self.count_links else []),
        )

    def unique(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

        Rows with a null ``doc_id`` or no words never match and are always kept. All other
        repeated rows are deduplicated.
        """

        def find_duplicates() -> DataFrame:
            clustered = self._with_leaders(docs).filter(F.isnotnull("doc_id"))
            is_leader = F.every(F.col("leader") == F.struct("doc_id", "owner")).alias(
                "leads"
            )
            counts = clustered.groupBy("doc_id", "owner").agg(
                F.count("*").alias("rows"), is_leader
            )
            return counts.filter("rows > 1 OR NOT leads").drop("rows")

        duplicates = stage_and_clean_up(
            docs.sparkSession, find_duplicates, repeated=F.count_if("leads")
        )
        keyed_docs = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
        join_keys = ["doc_id", "owner"]
        unique_docs = prefiltered_anti_join(keyed_docs, duplicates, join_keys).select(
            "row.*"
        )
        if not duplicates.metrics["repeated"]:
            return unique_docs
        deduped_leaders = (
            prefiltered_inner_join(keyed_docs, duplicates, join_keys)
            .filter("leads")
            .dropDuplicates(join_keys)
        )
        return unique_docs.union(deduped_leaders.select("row.*"))

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id, owner`` key and its component's minimum key as ``leader``."""
        sets = stage(self._sets(docs))
        doc_key = F.struct("doc_id", "owner")
        linkable = sets.filter(F.col("fingerprint").isNotNull())
        dedup_aggs = [F.min(doc_key).alias("first"), F.count("*").alias("copies")]
        candidates = stage(
            linkable.filter(F.size("tokens") > 0)
            .groupBy("fingerprint")
            .agg(
                *dedup_aggs,
                F.first("tokens").alias("tokens"),
                F.first("bands").alias("bands"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        edges = self._answers(candidates)

        set_keys = candidates.select("set_id", "fingerprint", "first")
        grouped = stage_with_metrics(_assign_groups(set_keys, edges)).compact()
        leaders = grouped.groupBy("group").agg(F.min("first").alias("leader"))
        link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
        linked = skew_join(grouped.drop("first"), leaders, "group").join(
            link_counts, "set_id", "left"
        )
        set_results = (
            linkable.groupBy("fingerprint")
            .agg(*dedup_aggs)
            .join(linked, "fingerprint", "left")
        )
        return skew_join(sets, set_results, "fingerprint", "left").select(
            *("doc_id", "owner", F.col("size").alias("n_shingles")),
            F.coalesce("leader", "first", doc_key).alias("leader"),
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                "n_links"
            ),
        )

    def _sets(self, docs: DataFrame) -> DataFrame:
        """Compute each row's set size and fingerprint, plus tokens if another set could match."""
        texts = docs.select(*_document_key_columns(), "text")
        fraction = min(1.1 - self.percent / 100, 1)
        private_counts = stage_with_metrics(
            count_private_shingles(texts.drop("doc_id"), self.words, fraction)
        )
        return skew_join(texts, private_counts.as_lookup(), "owner", "left").mapInArrow(
            partial(tasks.describe_sets, words=self.words, percent=self.percent),
            """doc_id long, owner long, size long, fingerprint binary, tokens array<long>,
            bands array<long>""",
        )

    def _members(self, candidates: DataFrame) -> DataFrame:
        """Return ``set_id, copies, size, pivot, changed`` and a ``group`` of sets known to link."""
        pivot_lookup = stage_with_metrics(_propose_pivots(candidates)).as_lookup()
        assigned_sets = candidates.select("set_id", "copies", "tokens").join(
            pivot_lookup, "set_id"
        )
        pivots = candidates.select("set_id", "tokens").toDF("pivot", "pivot_tokens")
        used_pivots = pivots.join(pivot_lookup, "pivot", "semi")
        delta_encoded = skew_join(assigned_sets, used_pivots, "pivot").mapInArrow(
            partial(
                tasks.as_changes, percent=self.percent, count_links=self.count_links
            ),
            "set_id long, copies long, size long, pivot long, close boolean, changed array<long>",
        )
        self_pivots = candidates.join(pivot_lookup, "set_id", "left_anti").select(
            "set_id", "copies", F.size("tokens"), "set_id", F.lit(True), F.array()
        )
        group = F.when(F.col("close"), F.col("pivot")).otherwise(
            F.bitwise_not("set_id")
        )
        return delta_encoded.union(self_pivots).withColumn("group", group)

    def _blocks(self, members: DataFrame, pivots: DataFrame) -> Staged:
        """Return ``block, unit, settled, pivot, crowded, part, members`` and the pivot ``tokens``.

        A family is ``crowded`` if it has more than two unsettled blocks. The lookup tables hold
        only the few groups and families that overflow a block, so member deltas are shuffled once.
        """
        members = stage_with_metrics(members).compact()
        load = F.sum(_MEMBER_COST + F.size("changed"))
        is_large = (load > self.block_load) & (F.count("*") > 1)
        groups = members.groupBy("group").agg(
            F.when(is_large, F.min("set_id")).alias("unit")
        )
        unit_lookup = stage_with_metrics(groups.dropna()).as_lookup()
        unit_members = skew_join(members, unit_lookup, "group", "left").fillna(
            _NO_UNIT, ["unit"]
        )
        num_parts = (F.floor(load / self.block_load) + 1).alias("parts")
        is_crowded = F.bool_or((F.col("unit") == _NO_UNIT) & (F.col("parts") > 2))
        families = unit_members.groupBy("pivot", "unit").agg(num_parts)
        families = families.withColumn(
            "crowded", is_crowded.over(Window.partitionBy("pivot"))
        )
        split_lookup = stage_with_metrics(
            families.filter("parts > 1 OR crowded")
        ).as_lookup()
        part = F.pmod(F.xxhash64("set_id"), "parts").alias("part")
        blocks = (
            skew_join(unit_members, split_lookup, ["pivot", "unit"], "left")
            .fillna({"parts": 1, "crowded": False})
            .groupBy("pivot", "unit", "crowded", part)
            .agg(
                F.min("set_id").alias("block"),
                F.collect_list(F.struct("set_id", "copies", "size", "changed")).alias(
                    "members"
                ),
            )
        )
        is_settled = F.col("unit") != _NO_UNIT
        unit = F.when(is_settled, F.col("unit")).otherwise(F.col("block"))
        return stage_with_metrics(
            skew_join(blocks, pivots, "pivot").withColumns(
                {"settled": is_settled, "unit": unit}
            ),
            sets=F.sum(F.size("members")),
            crowded=F.count_if("crowded"),
        )

    def _index(self, blocks: DataFrame) -> DataFrame:
        """Build the prefix index, with the minimum ``position`` per ``token, unit, size``."""
        all_tokens = F.array_union("tokens", F.flatten("members.changed"))
        block_tokens = blocks.select(
            "block", "unit", F.explode(all_tokens).alias("token")
        )
        shared_tokens = stage(
            block_tokens.groupBy("token")
            .agg(
                F.count("*").alias("spread"),
                (F.min("unit") < F.max("unit")).alias("crosses"),
            )
            .filter("crosses")
            .drop("crosses")
        )
        token_frequencies = (
            skew_join(block_tokens, shared_tokens, "token")
            .groupBy("block")
            .agg(
                F.sort_array(F.collect_list(F.struct("token", "spread"))).alias(
                    "common"
                )
            )
        )
        can_match = 100 * F.size("common").cast("bigint") >= self.percent * F.array_min(
            "members.size"
        )
        entries = (
            blocks.join(token_frequencies, "block")
            .filter(can_match)
            .mapInArrow(
                partial(tasks.index_entries, percent=self.percent),
                "token long, unit long, size long, position long",
            )
        )
        return entries.groupBy("token", "unit", "size").agg(
            F.min("position").alias("position")
        )

    def _unit_pairs(self, blocks: DataFrame) -> DataFrame:
        """Return candidate pairs as ``unit, other_unit, other_blocks, cost``.

        ``other_unit`` is the larger of the two. Long posting lists are processed in chunks.
        """
        entries = stage(self._index(blocks))
        list_lengths = entries.groupBy("token").count().filter(F.col("count") > 1)
        num_chunks = F.ceil(F.col("count") / self.list_load)
        replicated = skew_join(entries, list_lengths, "token").select(
            "token",
            F.struct("unit", "size", "position").alias("entry"),
            F.pmod(F.xxhash64("unit", "size"), num_chunks).alias("piece"),
            F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("meets"),
        )
        chunk_pairs = replicated.groupBy(
            "token", F.least("piece", "meets"), F.greatest("piece", "meets")
        )
        posting_lists = chunk_pairs.agg(
            F.collect_list("entry").alias("entries")
        ).select("entries")
        probe = partial(tasks.probe_index, percent=self.percent)
        pairs = posting_lists.mapInArrow(probe, "one long, two long").distinct()

        size_aggs = F.count("*").alias("blocks"), F.sum(F.size("members")).alias("sets")
        unit_sizes = stage_with_metrics(
            blocks.groupBy("unit").agg(F.struct(*size_aggs, "unit").alias("size"))
        )
        for side in ("one", "two"):
            pairs = skew_join(
                pairs, unit_sizes.as_lookup().toDF(side, f"{side}_size"), side
            )
        small = F.least("one_size", "two_size")
        large = F.greatest("one_size", "two_size")
        cost = (
            1.0 * small.sets * large.sets
            + _COMPARISON_COST * small.blocks * large.blocks
        )
        pair_costs = pairs.select(small.unit, large.unit, large.blocks, cost)
        return pair_costs.toDF("unit", "other_unit", "other_blocks", "cost")

    def _answers(self, candidates: DataFrame) -> DataFrame:
        """Return spanning edges and partial link counts as ``set_id, partner, links``."""
        pivots = candidates.select(F.col("set_id").alias("pivot"), "tokens")
        initial = self._blocks(self._members(candidates), pivots)
        blocks = initial.rows
        num_sets = initial.metrics["sets"] or 0
        max_attempts = _FIRST_TRIES
        edges = _infer_pivot_links(blocks)
        if initial.metrics["crowded"] and not self.count_links:
            crowded = blocks.filter("crowded")
            uncrowded = blocks.filter("NOT crowded")
            edges = edges.union(self._compared(_pair_with_next_block(crowded)))
            blocks = uncrowded.unionByName(self._resettled(crowded, edges).rows)
        while True:
            pairs = stage_with_metrics(self._unit_pairs(blocks), cost=F.sum("cost"))
            if self.count_links or not self._is_worth_a_round(
                pairs, num_sets * max_attempts
            ):
                return edges.union(self._compared(_meetings(pairs.rows, blocks)))
            order = [
                F.desc("other_blocks"),
                F.xxhash64("unit", "other_unit", F.lit(max_attempts)),
            ]
            sampled_pairs = stage(
                top_k(
                    pairs.rows,
                    max_attempts,
                    within=["unit"],
                    order=order,
                    rank="attempt",
                )
            )
            edges = edges.union(
                self._compared(_meetings(sampled_pairs, blocks, max_attempts))
            )
            completed_pairs = sampled_pairs.filter(
                F.col("other_blocks") <= max_attempts
            )
            pending_pairs = pairs.rows.join(
                completed_pairs, ["unit", "other_unit"], "left_anti"
            )
            endpoints = pending_pairs.select(
                F.explode(F.array("unit", "other_unit")).alias("unit")
            )
            pending_units = stage_with_metrics(endpoints.distinct())
            if not pending_units.count:
                return edges
            pending_blocks = self._resettled(
                skew_join(blocks, pending_units.as_lookup(), "unit"), edges
            )
            blocks = pending_blocks.rows
            num_sets = pending_blocks.metrics["sets"]
            max_attempts = max_attempts * _MORE_TRIES

    def _is_worth_a_round(self, pairs: Staged, total_attempts: int) -> bool:
        """Check if ``pairs`` cost more than both a sampled round and one block pair per task."""
        block_capacity = self.block_load / _MEMBER_COST
        num_partitions = int(
            pairs.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        cost_budget = block_capacity * max(
            total_attempts * _ALLOWED_FRACTION, num_partitions * block_capacity
        )
        return (pairs.metrics["cost"] or 0) > cost_budget

    def _resettled(self, blocks: DataFrame, edges: DataFrame) -> Staged:
        """Rebuild the blocks, treating each connected component of ``edges`` as a group."""
        members = _assign_groups(blocks.select("pivot", F.inline("members")), edges)
        return self._blocks(
            members, blocks.select("pivot", "tokens").dropDuplicates(["pivot"])
        )

    def _compared(self, block_pairs: DataFrame) -> DataFrame:
        compare = partial(tasks.compare_blocks, percent=self.percent)
        return stage(
            block_pairs.mapInArrow(compare, "set_id long, partner long, links long")
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one full row per group of exact and near duplicates; see ``JaccardJoin.unique``."""
    return JaccardJoin(words, percent).unique(docs)


def _document_key_columns() -> tuple[Column, Column]:
    """Return ``doc_id`` and ``owner``, a text hash that distinguishes rows with the same id."""
    return F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("owner")


def _assign_groups(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group``, the smallest ``set_id`` in each set's connected component."""
    components = connected_components(edges.select("set_id", "partner")).toDF(
        "set_id", "group"
    )
    return sets.join(components, "set_id", "left").withColumn(
        "group", F.ifnull("group", "set_id")
    )


def _infer_pivot_links(blocks: DataFrame) -> DataFrame:
    """Return edges and link counts for sets settled by their distance to the pivot."""
    settled_members = blocks.filter("settled").select("pivot", F.inline("members"))
    totals = settled_members.groupBy("pivot").agg(F.sum("copies").alias("total"))
    edges = skew_join(settled_members, totals, "pivot").withColumnRenamed(
        "pivot", "partner"
    )
    return edges.select(
        "set_id", "partner", (F.col("total") - F.col("copies")).alias("links")
    )


def _pair_with_next_block(blocks: DataFrame) -> DataFrame:
    """Pair each block with its family's next unsettled block. This connects most large families."""
    unsettled = blocks.filter("NOT settled AND part > 0")
    shifted = unsettled.select("pivot", F.col("part") - 1, "tokens", "members")
    next_blocks = shifted.toDF("pivot", "part", "other_tokens", "other_members")
    return blocks.join(next_blocks, ["pivot", "part"])


def _meetings(
    pairs: DataFrame, blocks: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Expand unit pairs into block pairs, and add unsettled blocks for self-comparison.

    If ``sample_size`` is set, sample about that many blocks of the other unit, always including
    its first block.
    """
    left = blocks.select("unit", "tokens", "members")
    right = blocks
    if sample_size:
        is_sampled = (
            F.pmod(F.xxhash64("block", F.lit(sample_size)), "count") < sample_size
        )
        with_counts = skew_join(blocks, blocks.groupBy("unit").count(), "unit")
        right = with_counts.filter(is_sampled | (F.col("block") == F.col("unit")))
    right = right.select(*left.columns).toDF(
        "other_unit", "other_tokens", "other_members"
    )
    cross_pairs = skew_join(skew_join(pairs, left, "unit"), right, "other_unit")
    self_pairs = blocks.filter(~F.col("settled") & (F.size("members") > 1)).select(
        *left.columns
    )
    return cross_pairs.unionByName(self_pairs, allowMissingColumns=True)


def _propose_pivots(candidates: DataFrame) -> DataFrame:
    """Return ``set_id, pivot``, choosing the other set that ranks first in the most LSH bands.

    Sets with more duplicates rank higher.
    """
    rank = F.struct((-F.col("copies")).alias("rarity"), "first.doc_id", "set_id")
    bands = candidates.select(
        "set_id", rank.alias("rank"), F.explode("bands").alias("band")
    )
    leader = F.min("rank").set_id.alias("leader")
    band_leaders = bands.groupBy("band").agg(leader, F.count("*").alias("n"))
    return (
        skew_join(bands.drop("rank"), band_leaders.filter(F.col("n") > 1), "band")
        .filter(F.col("leader") != F.col("set_id"))
        .groupBy("set_id")
        .agg(F.mode("leader", deterministic=True).alias("pivot"))
    )
