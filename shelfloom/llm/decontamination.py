"""Benchmark decontamination using rare n-gram seeds and local alignment.

1. Compute the corpus frequency of each benchmark word. A spaced n-gram is *rare* if, given those
   frequencies, its words are unlikely to co-occur by chance. Unlike the n-gram's own count, this
   is stable even if an item has leaked a thousand times. The items' rare n-grams are the seeds.
2. Group items that share a passage, such as an instruction, into a class, and index only the
   shortest item under that passage. It has the lowest leak threshold, so one alignment covers the
   class, whether it has two items or millions. The other items are indexed by their remaining seeds.
3. Prefilter the corpus n-grams with a bounded-size bitmap that drops most non-seeds. Spark joins
   the remaining hits to the index, so the benchmark can be of any size.
4. Align the passages around the seeds with their items using Smith-Waterman, which tolerates word
   substitutions, insertions and deletions. Each document's candidate items are bundled, so a page
   containing a whole benchmark is neither read once per item nor processed by a single task.

Words are lowercased and stripped of punctuation before comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.llm.alignment import GAP, MATCH, Alignment, align
from shelfloom.llm.batches import (
    Batches,
    counts_to_offsets,
    rebatch_by_text_size,
    list_lengths,
    to_list_array,
    owners,
    make_text_udf,
)
from shelfloom.llm.seeds import (
    SeedShape,
    select_item_seeds,
    occurrences,
    get_seed_shapes,
)
from shelfloom.llm.words import Hashes, hash_normalized_words
from shelfloom.plans.joins import (
    skew_join,
    prefiltered_inner_join,
    prefiltered_anti_join,
)
from shelfloom.plans.staging import Staged, stage, stage_with_metrics

# Number of hash buckets for word counts, and the maximum size of the seed bitmap. Together they
# bound the data collected and broadcast, regardless of corpus and benchmark size.
_WORD_HASH_BUCKETS = 1 << 20
_MAX_BITMAP_BITS = 1 << 28
# Limit on the average number of item words plus seed occurrences per bundle of a document's items.
_BUNDLE_COST_LIMIT = 1 << 15
# Align an item once matched seeds cover this many of its words; a single seed can match by chance.
_MIN_EVIDENCE_WORDS = 4

_MATCHES_SCHEMA = (
    "doc_id long, item long, points long, length long, first_word long, end_word long"
)


@dataclass(frozen=True)
class Decontaminator:
    """Detects documents that contain an exact or edited copy of a benchmark item.

    An alignment's ``score`` is its points divided by those of a verbatim copy of the item. It counts
    as a leak if it reaches ``min_score`` (0.5 allows every third word to be replaced) or, for longer
    items, is worth ``long_words`` verbatim words. In either case it must be worth at least
    ``short_words`` verbatim words, or the whole item if that is shorter. This rule applies to every
    non-empty item, however short or common it is and however many items share its words.

    A seed is rare at ``seed_bits`` of surprisal; the rarer half of an item's seeds is always used.
    """

    seed_bits: int = 26
    min_score: float = 0.5
    short_words: int = 8
    long_words: int = 25

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id, item_id, score, leaked, first_word, end_word`` for each aligned pair.

        ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. Null
        or empty texts and documents with a null id never match. Items with the same words are
        deduplicated, keeping the smallest id. A passage shared by several items matches the shortest
        one; another item matches only if the document also contains words specific to that item.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        words = make_text_udf(lambda: _to_word_hashes, "array<long>")("text").alias(
            "words"
        )
        unique_items = (
            benchmark.select("item_id", words).groupBy("words").agg(F.min("item_id"))
        )
        length = F.col("length")
        staged_items = stage_with_metrics(
            unique_items.toDF("words", "item_id")
            .withColumns({"item": F.xxhash64("words"), "length": F.size("words")})
            .filter(length > 0),
            short=F.collect_set(F.when(length <= max(self.short_words, 2), length)),
        )
        items = staged_items.rows
        shapes = get_seed_shapes(staged_items.metrics["short"])
        index = stage_with_metrics(
            self._index(self._seeds(items, _compute_surprisal(texts, items)))
        )
        candidates = stage(_find_candidate_pairs(texts, index, shapes))
        alignments = _bundle_candidates(candidates, items, texts).mapInArrow(
            _align_batches, _MATCHES_SCHEMA
        )

        verbatim_words = F.col("points") / MATCH
        return skew_join(alignments, items.select("item", "item_id"), "item").select(
            *("doc_id", "item_id", (verbatim_words / length).alias("score")),
            *(
                (verbatim_words >= self._leaks_at()).alias("leaked"),
                "first_word",
                "end_word",
            ),
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id, contaminated, n_items`` for each row, plus its top-scoring leak, if any.

        The leak columns are ``item_id, score, first_word, end_word``; ties go to the smaller item
        id. Duplicate rows are preserved, and rows with the same id get the same result. With an
        empty benchmark, every document is clean.
        """
        leak = F.struct("item_id", "score", "first_word", "end_word")
        top_leaks = (
            self.matches(docs, benchmark)
            .filter("leaked")
            .groupBy("doc_id")
            .agg(
                F.count_distinct(F.struct("item_id")).alias("n_items"),
                F.min_by(leak, F.struct(-F.col("score"), leak)).alias("leak"),
            )
        )
        return (
            docs.select("doc_id")
            .join(top_leaks, "doc_id", "left")
            .select(
                "doc_id",
                F.col("leak").isNotNull().alias("contaminated"),
                F.zeroifnull("n_items").alias("n_items"),
                "leak.*",
            )
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out contaminated rows, preserving all columns."""
        contaminated_ids = (
            self.matches(docs, benchmark).filter("leaked").select("doc_id").distinct()
        )
        return prefiltered_anti_join(
            docs, stage_with_metrics(contaminated_ids), ["doc_id"]
        )

    def _leaks_at(self) -> Column:
        """Return the leak threshold, in verbatim words, based on the item's ``length``."""
        threshold = F.least(self.min_score * F.col("length"), F.lit(self.long_words))
        return F.greatest(threshold, F.least("length", F.lit(self.short_words)))

    def _seeds(self, items: DataFrame, surprisal: np.ndarray) -> DataFrame:
        """Return ``item, item_id, length, seed, covers`` for each item's rare n-grams."""
        surprisal_bc = items.sparkSession.sparkContext.broadcast(surprisal)
        item_cols = ["item", "item_id", "length"]
        thresholds = (self.seed_bits, self.short_words)

        def extract_seeds(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = batch["words"].flatten().to_numpy().view(np.uint64)
                words = Hashes(hashes, counts_to_offsets(list_lengths(batch["words"])))
                row_indices, *seed_arrays = select_item_seeds(
                    words, surprisal_bc.value[hashes % _WORD_HASH_BUCKETS], *thresholds
                )
                columns = [
                    *batch.select(item_cols).take(row_indices).columns,
                    *seed_arrays,
                ]
                yield pa.record_batch(columns, [*item_cols, "seed", "covers"])

        seed_exprs = "bigint(NULL) AS seed", "CAST(NULL AS array<int>) AS covers"
        return items.mapInArrow(
            extract_seeds, items.selectExpr(*item_cols, *seed_exprs).schema
        )

    def _index(self, seeds: DataFrame) -> DataFrame:
        """Build the inverted index from seeds to items: ``seed, item, length, own, needed``.

        Each item's seeds are sorted from most to least shared. Items with the same prefix up to a
        seed form a class, and the seed is suppressed for all but the class representative. Any set
        of an item's seeds found in a document therefore maps to an item that has them all and is of
        equal or shorter length.

        ``own`` holds the words a seed covers, excluding those covered by suppressed seeds. An item
        is aligned once ``needed`` of them match. This threshold is lower if the item has few such
        words, or if only a few would push a shared passage over the leak threshold.
        """
        prefix_window = Window.partitionBy("item").orderBy(F.desc("count"), "seed")
        seeds_with_counts = skew_join(seeds, seeds.groupBy("seed").count(), "seed")
        seeds_with_class = stage(
            seeds_with_counts.withColumn(
                "class", F.bit_xor(F.xxhash64("seed")).over(prefix_window)
            )
        )
        representative = F.min(F.struct("length", "item_id", "item")).item.alias(
            "leader"
        )
        representatives = (
            seeds_with_class.filter(F.col("count") > 1)
            .groupBy("class")
            .agg(representative)
        )
        is_representative = F.ifnull("leader", "item") == F.col("item")
        seeds_by_item = (
            skew_join(seeds_with_class, representatives, "class", "left")
            .groupBy("item", "length")
            .agg(
                F.collect_list(
                    F.when(is_representative, F.struct("seed", "covers"))
                ).alias("led"),
                _collect_array_union(F.when(~is_representative, F.col("covers"))).alias(
                    "held"
                ),
            )
        )
        half_own_words = F.ceil(
            F.size(F.array_except(F.flatten("led.covers"), "held")) / 2
        )
        words_to_threshold = F.ceil(self._leaks_at()) - F.size("held")
        required_words = F.least(
            F.lit(_MIN_EVIDENCE_WORDS),
            half_own_words,
            F.when(words_to_threshold > 0, words_to_threshold),
        )
        entries = F.transform(
            "led", lambda e: e.withField("own", F.array_except(e.covers, "held"))
        )
        item_entries = seeds_by_item.select(
            "item", "length", required_words.alias("needed"), entries.alias("entries")
        )
        return item_entries.select(
            "item", "length", "needed", F.inline("entries")
        ).drop("covers")


def _collect_array_union(array_col: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _to_word_hashes(texts: pa.Array) -> pa.Array:
    words = hash_normalized_words(texts)
    return to_list_array(words.values.view(np.int64), words.counts)


def _compute_surprisal(texts: DataFrame, items: DataFrame) -> np.ndarray:
    """Return each benchmark word's corpus surprisal in bits, indexed by hash bucket."""
    bucket = F.pmod("word", F.lit(_WORD_HASH_BUCKETS))
    benchmark_buckets = (
        items.select(F.explode("words").alias("word"))
        .select(bucket)
        .distinct()
        .toArrow()
    )
    bucket_ids = benchmark_buckets[0].to_numpy()

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_HASH_BUCKETS + 1, np.int64)
        for batch in rebatch_by_text_size(batches):
            words = hash_normalized_words(batch["text"]).values.view(np.int64)
            np.add.at(counts, words & (_WORD_HASH_BUCKETS - 1), 1)
            counts[_WORD_HASH_BUCKETS] += len(words)
        seen_buckets = np.append(bucket_ids[counts[bucket_ids] > 0], _WORD_HASH_BUCKETS)
        yield pa.record_batch({"cell": seen_buckets, "count": counts[seen_buckets]})

    partial_counts = texts.select("text").mapInArrow(
        count_words, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").sum("count").toArrow()
    counts = np.zeros(_WORD_HASH_BUCKETS + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (
        np.log2((counts[-1] + _WORD_HASH_BUCKETS) / (counts[:-1] + 1))
        .round()
        .astype(np.int8)
    )


def _find_candidate_pairs(
    texts: DataFrame, index: Staged, shapes: list[SeedShape]
) -> DataFrame:
    """Return ``doc_id, item, length, places`` for document-item pairs with enough seed matches."""
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(_build_seed_bitmap(index))

    def find_seed_hits(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            for row_indices, *hits in occurrences(
                hash_normalized_words(batch["text"]), shapes, bitmap_bc.value
            ):
                columns = [batch["doc_id"].take(row_indices), *hits]
                yield pa.record_batch(columns, ["doc_id", "seed", "place"])

    hits = texts.dropna().mapInArrow(
        find_seed_hits, "doc_id long, seed long, place long"
    )
    return (
        skew_join(hits, index.as_lookup(), "seed")
        .groupBy("doc_id", "item", "length", "needed")
        .agg(
            F.collect_set("place").alias("places"),
            _collect_array_union("own").alias("own"),
        )
        .filter(F.size("own") >= F.col("needed"))
        .drop("own", "needed")
    )


def _build_seed_bitmap(seeds: Staged) -> np.ndarray:
    """Build a byte-packed bitmap with a bit set for each seed, indexed by the seed's low bits."""
    num_bits = min(256 << seeds.count.bit_length(), _MAX_BITMAP_BITS)
    bit_positions = seeds.rows.select(
        F.pmod("seed", F.lit(num_bits)).cast("int").alias("bit")
    )
    mask = F.expr("bit_or(shiftleft(1L, bit % 64))")
    block_masks = bit_positions.groupBy(F.shiftright("bit", 6)).agg(mask).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return bitmap.view(np.uint8)


def _bundle_candidates(
    candidates: DataFrame, items: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return a ``doc_id, text, items`` row per document and bundle of ``item, words, places``."""
    cost = F.sum(F.col("length") + F.size("places"))
    bundle_counts = candidates.groupBy("doc_id").agg(
        F.ceil(cost / _BUNDLE_COST_LIMIT).alias("bundles")
    )
    staged_counts = stage_with_metrics(bundle_counts)
    bundles = (
        skew_join(
            skew_join(candidates, staged_counts.as_lookup(), "doc_id"), items, "item"
        )
        .groupBy("doc_id", F.pmod("item", "bundles").alias("bundle"))
        .agg(F.collect_list(F.struct("item", "words", "places")).alias("items"))
    )
    bundle_id = F.explode(F.sequence(F.lit(0), F.col("bundles") - 1)).alias("bundle")
    replicated_docs = prefiltered_inner_join(texts, staged_counts, ["doc_id"]).select(
        "doc_id", "text", bundle_id
    )
    # Force a sort-merge join: broadcasting the bundles would keep a document's work in its scan task.
    return skew_join(replicated_docs, bundles.hint("merge"), ["doc_id", "bundle"]).drop(
        "bundle"
    )


def _align_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts = hash_normalized_words(batch["text"])
        row_indices = owners(list_lengths(batch["items"]))
        items, words, position_lists = batch["items"].flatten().flatten()
        alignments = [
            _find_best_alignment(
                item_words.values.to_numpy(),
                texts.of(row_index),
                positions.values.to_numpy(),
            )
            for row_index, item_words, positions in zip(
                row_indices, words, position_lists
            )
        ]
        points, starts, ends = zip(*alignments)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "item": items,
                "points": points,
                "length": list_lengths(words),
                "first_word": starts,
                "end_word": ends,
            }
        )


def _find_best_alignment(
    item_words: np.ndarray, doc_words: np.ndarray, positions: np.ndarray
) -> Alignment:
    """Return an item's best alignment across the windows around the seeds at ``positions``.

    The windows are wide enough to contain any positive-scoring alignment through a seed.
    """
    radius = len(item_words) * (1 + MATCH // GAP)
    positions = np.sort(positions)
    alignments = []
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
    ):
        offset = max(int(cluster[0]) - radius, 0)
        points, start, end = align(
            item_words, doc_words[offset : cluster[-1] + radius].view(np.int64)
        )
        alignments.append(Alignment(points, offset + start, offset + end))
    return max(alignments, key=lambda alignment: alignment.points)
