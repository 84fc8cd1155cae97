"""Incrementally load dump files as they arrive.

Files must arrive in name order; an out-of-order batch fails. After each batch, the tables match a
full load of all files so far, including surrogate keys. A batch parses only its own files. Any
state it needs from earlier batches, beyond the catalog itself, is kept in three auxiliary tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom import schema
from shelfloom.operators import dump, feeds, normalize
from shelfloom.plans.joins import find_new_rows, skew_join, semi_join_batch, union_all
from shelfloom.plans.parallel import run_concurrently
from shelfloom.plans.staging import stage
from shelfloom.schema import Table
from shelfloom.sources.dump import assign_scan_blocks
from shelfloom.sources.store import Draft
from shelfloom.streaming.job import StreamJob

LEDGER = Table.of(
    "load_ledger",
    ("file_name",),
    file_name="string",
    records="bigint",
    sound_records="bigint",
    products_added="bigint",
    reviews_added="bigint",
    categories_added="bigint",
    links_added="bigint",
    pairs_added="bigint",
)

# Ids of all records flagged ``kept``, including rejected ones. Later records may not reuse them.
CLAIMED_IDS = Table.of(
    "claimed_ids", ("source_id", "asin"), source_id="bigint", asin="string"
)
# All category ids seen, including unnamed ones, since only the first occurrence is used.
SEEN_CATEGORIES = Table.of(
    "seen_categories", ("category_source_id",), category_source_id="bigint"
)
# Forward references to similar products that had not been loaded yet.
PENDING_MENTIONS = Table.of(
    "early_mentions", ("listed", "asin"), listed="string", asin="string"
)


def load_dump(stream: DataFrame) -> StreamJob:
    """Merge a ``stream_dump`` into the six tables, recording per-file row counts in ``LEDGER``."""

    def parse_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
        return dump.parse_lines(
            dump.classify_lines(assign_scan_blocks(batch_df)), spark
        )

    def apply_batch(draft: Draft, lines: DataFrame) -> None:
        if schema.PRODUCTS in draft and LEDGER not in draft:
            raise ValueError(
                f"{draft.store.root} holds a catalog that this stream did not load"
            )
        _IncrementalLoad(draft, lines).run()

    return StreamJob("load_dump", stream, apply_batch, materialize=parse_batch)


class _IncrementalLoad:
    """Loads one micro-batch. Each step queues its writes and returns rows with ``file_name``."""

    def __init__(self, draft: Draft, lines: DataFrame):
        self.draft = draft
        self.lines = lines
        self.stored = draft.store.published().read_or_empty

    def run(self) -> None:
        spark = self.lines.sparkSession
        totals = (
            F.zeroifnull(F.sum(name)) for name in ("reviews_added", "categories_added")
        )
        high_water_marks = self.stored(LEDGER).agg(*totals, F.max("file_name"))
        last_review_id, last_category_id, last_file = high_water_marks.first()
        if last_file is not None:
            self._require_names_after(last_file)
        results = run_concurrently(
            spark,
            {
                "records": self._judge_records,
                "categories_added": lambda: self._add_categories(last_category_id),
            },
        )
        validated = results["records"]
        new_products = self._upsert_products(validated)
        self.draft.append(schema.REJECTS, normalize.rejects(self.lines, validated))
        results |= run_concurrently(
            spark,
            {
                "reviews_added": lambda: self._add_reviews(validated, last_review_id),
                "links_added": lambda: self._add_links(
                    validated, results["categories_added"]
                ),
                "pairs_added": lambda: self._add_pairs(validated, new_products),
            },
        )
        results |= {
            "sound_records": validated.filter("sound"),
            "products_added": new_products,
        }
        self._add_to_ledger(results)

    def _require_names_after(self, last_file: str) -> None:
        if (
            late := self.lines.filter(F.col("file_name") <= last_file)
            .select("file_name")
            .first()
        ):
            raise ValueError(
                f"files must arrive in name order, but {late[0]} follows {last_file}"
            )

    def _judge_records(self) -> DataFrame:
        records = stage(dump.records(self.lines))
        source_ids = records.select("source_id").distinct()
        existing_ids = skew_join(
            self.stored(CLAIMED_IDS), source_ids, "source_id", "left_semi"
        )
        validated = stage(normalize.validate_records(records, existing_ids))
        ids = CLAIMED_IDS.conform(
            validated.filter(F.col("kept") & F.isnotnull("source_id"))
        )
        self.draft.append(
            CLAIMED_IDS, ids.distinct().join(existing_ids, ids.columns, "left_anti")
        )
        return validated

    def _add_categories(self, id_offset: int) -> DataFrame:
        occurrences = normalize.first_category_occurrences(self.lines)
        unseen = stage(
            skew_join(
                occurrences,
                self.stored(SEEN_CATEGORIES),
                "category_source_id",
                "left_anti",
            )
        )
        new_categories = stage(normalize.categories(unseen, id_offset))
        edges = normalize.hierarchy_edges(
            new_categories, self._all_categories(new_categories)
        )
        self.draft.append(SEEN_CATEGORIES, unseen)
        self.draft.append(schema.CATEGORIES, new_categories)
        self.draft.append(schema.CATEGORY_HIERARCHY, edges)
        return new_categories

    def _upsert_products(self, validated: DataFrame) -> DataFrame:
        updates = normalize.products(validated)
        merged = stage(feeds.preserve_stored_ids(updates, self.stored(schema.PRODUCTS)))
        self.draft.upsert(schema.PRODUCTS, merged)
        return merged.filter("is_new")

    def _add_reviews(self, validated: DataFrame, id_offset: int) -> DataFrame:
        new_reviews = normalize.reviews(self.lines, validated, id_offset)
        self.draft.append(schema.REVIEWS, new_reviews)
        return new_reviews

    def _add_links(self, validated: DataFrame, new_categories: DataFrame) -> DataFrame:
        all_categories = self._all_categories(new_categories)
        mentions = normalize.category_mentions(self.lines, validated, all_categories)
        return self._insert_absent(schema.PRODUCT_CATEGORY, mentions)

    def _add_pairs(self, validated: DataFrame, new_products: DataFrame) -> DataFrame:
        """Insert related-product pairs, deferring those whose referenced product is not loaded.

        A pair is attributed to the file that lists it or the file that loads the referenced
        product, whichever is later.
        """
        new_asins = new_products.select("asin", "file_name").toDF("listed", "loaded_by")
        mentions = normalize.similar_mentions(validated.filter("sound"), "file_name")
        stored_asins = self.stored(schema.PRODUCTS).select(
            F.col("asin").alias("listed")
        )
        referenced_asins = semi_join_batch(stored_asins, mentions, ["listed"])
        loaded_asins = union_all([new_asins, referenced_asins]).withColumn(
            "is_loaded", F.lit(True)
        )
        joined = skew_join(mentions, loaded_asins, "listed", "left")
        unresolved = joined.filter(F.isnull("is_loaded"))
        self.draft.append(
            PENDING_MENTIONS, PENDING_MENTIONS.conform(unresolved).distinct()
        )
        newly_resolved = skew_join(self.stored(PENDING_MENTIONS), new_asins, "listed")
        resolved = union_all([joined.filter("is_loaded"), newly_resolved]).withColumn(
            "file_name", F.greatest("file_name", "loaded_by")
        )
        return self._insert_absent(
            schema.RELATED_PRODUCTS, normalize.to_undirected_pairs(resolved)
        )

    def _insert_absent(self, table: Table, candidates: DataFrame) -> DataFrame:
        key = table.primary_key
        deduplicated = stage(
            candidates.groupBy(*key).agg(F.min("file_name").alias("file_name"))
        )
        new_rows = stage(find_new_rows(self.stored(table), deduplicated, key))
        self.draft.append(table, new_rows)
        return new_rows

    def _add_to_ledger(self, metric_dfs: dict[str, DataFrame]) -> None:
        """Append per-file row counts to the ledger.

        The input lines are unioned in but not counted, so files with all-zero counts get a row.
        """
        entries = [
            df.select("file_name", F.lit(column).alias("column"))
            for column, df in metric_dfs.items()
        ]
        counts = [
            F.count_if(F.col("column") == column).alias(column) for column in metric_dfs
        ]
        by_file = union_all([*entries, self.lines.select("file_name")]).groupBy(
            "file_name"
        )
        self.draft.append(LEDGER, by_file.agg(*counts))

    def _all_categories(self, new_categories: DataFrame) -> DataFrame:
        return union_all([self.stored(schema.CATEGORIES), new_categories])
