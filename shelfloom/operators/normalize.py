"""Normalize parsed dump lines into the catalog tables.

A record is flagged ``kept`` if it has an ASIN and a title; the others are placeholders and are
skipped silently. A kept record or a review line is valid (``sound``) if it conforms to the storage
schema. Invalid rows are rejected, with their first validation error (``fault``) as the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.dump_format import extract_category_ids
from shelfloom.functions.rules import first_matching_condition, is_blank, is_id_too_long
from shelfloom.operators import dump
from shelfloom.operators.dump import RECORD_KEY, RECORD_ORDER
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.ordering import running_totals, top_k
from shelfloom.plans.staging import stage
from shelfloom.schema import PRODUCT_ATTRIBUTES

# Number of file lines per chunk when assigning category ids.
_LINES_PER_CHUNK = 2**20


def record_error_conditions() -> dict[str, Column]:
    """Return the record validation conditions by error code, in reporting order."""
    return {
        "bad_id": F.isnull("source_id"),
        "reused_id": F.col("reused_id"),
        "long_asin": is_id_too_long("asin"),
        "no_group": F.isnull("group_name"),
        "bad_number": F.col("bad_number"),
    }


def validate_records(
    records: DataFrame, existing_ids: DataFrame | None = None
) -> DataFrame:
    """Add ``kept``, ``reused_id``, ``fault`` and ``sound`` to parsed records.

    An id is reused if an earlier kept record has it with a different ASIN. This flags exactly the
    id's records from the first occurrence of its second ASIN onward. ``existing_ids`` holds the
    ``source_id, asin`` pairs of kept records from previous loads.
    """
    records = records.withColumn("kept", ~is_blank("asin") & ~is_blank("title"))
    position = F.struct(F.lit(1).alias("load"), *RECORD_ORDER)
    occurrences = records.filter(F.col("kept") & F.isnotnull("source_id")).select(
        "source_id", "asin", position.alias("since")
    )
    if existing_ids is not None:
        min_position = F.expr(
            "named_struct('load', 0, 'file_name', '', 'record_no', 0L)"
        )
        occurrences = occurrences.unionByName(
            existing_ids.withColumn("since", min_position)
        )
    first_occurrences = occurrences.groupBy("source_id", "asin").agg(
        F.min("since").alias("since")
    )
    conflicting_ids = (
        top_k(
            first_occurrences, 2, within=["source_id"], order=["since"], rank="claimant"
        )
        .filter(F.col("claimant") == 2)
        .select("source_id", "since")
    )
    return (
        skew_join(records, conflicting_ids, "source_id", "left")
        .withColumn("reused_id", F.ifnull(position >= F.col("since"), F.lit(False)))
        .withColumn(
            "fault",
            F.when(F.col("kept"), first_matching_condition(record_error_conditions())),
        )
        .withColumn("sound", F.col("kept") & F.isnull("fault"))
        .drop("since")
    )


def collapse_versions(
    versions: DataFrame, order: Column, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ASIN, keeping the first version's id and the latest version's attributes.

    ``extra_aggs`` are additional aggregates over each ASIN's versions.
    """
    deduplicated = versions.groupBy("asin").agg(
        F.min_by("source_id", order).alias("source_id"),
        F.max_by(F.struct(*PRODUCT_ATTRIBUTES), order).alias("last"),
        *extra_aggs,
    )
    return deduplicated.select("*", "last.*").drop("last")


def products(validated: DataFrame) -> DataFrame:
    """Build products from the valid records, each with the first file it appears in."""
    first_file = F.min("file_name").alias("file_name")
    return collapse_versions(
        validated.filter("sound"), F.struct(*RECORD_ORDER), first_file
    )


def reviews(lines: DataFrame, validated: DataFrame, id_offset: int = 0) -> DataFrame:
    """Return the valid reviews of valid records, with ids in dump order from ``id_offset + 1``.

    Id ranges are first allocated per *run*: the reviews of one record within one block. The reviews
    themselves then need only one join, with a bounded number of rows per join key.
    """
    run_key = [*RECORD_KEY, "block"]
    valid_reviews = dump.filter_lines_by_kind(lines, "review").filter(F.isnull("fault"))
    run_stats = valid_reviews.groupBy(*run_key).agg(
        F.count("*").alias("size"), F.max("sound_seen").alias("end")
    )
    runs = stage(run_stats.join(_valid_record_asins(validated), RECORD_KEY))
    run_offsets = running_totals(
        runs,
        blocks=["file_name", "block"],
        blocks_per_span=4096,
        order=["record_no"],
        last_id=F.col("size"),
    ).select(
        *run_key,
        "product_asin",
        (F.col("last_id") - F.col("end") + id_offset).alias("shift"),
    )
    review_id = (F.col("sound_seen") + F.col("shift")).alias("review_id")
    return valid_reviews.join(run_offsets, run_key).select(
        "file_name", review_id, "product_asin", "review.*"
    )


def first_category_occurrences(lines: DataFrame) -> DataFrame:
    """Return the position, name and parent of each category source id's first token in the dump."""
    first_token = F.min(F.struct("place", "category_name", "parent_source_id")).alias(
        "first"
    )
    occurrences = (
        dump.count_category_tokens(lines).groupBy("category_source_id").agg(first_token)
    )
    return occurrences.select(
        "category_source_id",
        "first.category_name",
        "first.parent_source_id",
        "first.place.*",
    )


def categories(first_occurrences: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign category ids in dump order, starting at ``id_offset + 1``.

    Categories whose first occurrence has a blank name are dropped.
    """
    named_categories = first_occurrences.filter(~is_blank("category_name"))
    numbered = running_totals(
        named_categories.withColumn(
            "stretch", F.expr(f"line_no DIV {_LINES_PER_CHUNK}")
        ),
        blocks=["file_name", "stretch"],
        order=["line_no", "depth"],
        serial=F.lit(1),
    )
    return numbered.withColumn("category_id", F.col("serial") + id_offset).drop(
        "stretch", "serial"
    )


def hierarchy_edges(children: DataFrame, known_categories: DataFrame) -> DataFrame:
    """Build parent-child edges by looking up the parents of ``children`` in ``known_categories``.

    A parent source id of 0 means no parent. Self-references are dropped.
    """
    parent = F.col("parent_source_id")
    child_ids = children.filter(
        (parent != 0) & (parent != F.col("category_source_id"))
    ).select(parent, F.col("category_id").alias("child_category_id"))
    parent_ids = known_categories.select(
        F.col("category_source_id").alias("parent_source_id"),
        F.col("category_id").alias("parent_category_id"),
    )
    return skew_join(child_ids, parent_ids, "parent_source_id").drop("parent_source_id")


def category_mentions(
    lines: DataFrame, validated: DataFrame, known_categories: DataFrame
) -> DataFrame:
    """Return ``file_name, product_asin, category_id`` for every path node of a valid record."""
    paths = dump.filter_lines_by_kind(lines, "path").select(
        *RECORD_KEY, extract_category_ids(F.col("text")).alias("ids")
    )
    path_nodes = skew_join(paths, _valid_record_asins(validated), RECORD_KEY).select(
        "file_name", "product_asin", F.explode_outer("ids").alias("category_source_id")
    )
    id_lookup = known_categories.select("category_source_id", "category_id")
    return skew_join(path_nodes, id_lookup, "category_source_id").drop(
        "category_source_id"
    )


def similar_mentions(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``similar_asins`` into ``asin, listed`` rows, excluding self-references."""
    mentions = versions.select(
        *extra_cols, "asin", F.explode("similar_asins").alias("listed")
    )
    return mentions.filter(F.col("listed") != F.col("asin"))


def to_undirected_pairs(
    df: DataFrame, src_col: str = "asin", dst_col: str = "listed"
) -> DataFrame:
    """Canonicalize two ASIN columns as an undirected pair, with the smaller ASIN first."""
    other_cols = [name for name in df.columns if name not in (src_col, dst_col)]
    smaller = F.least(src_col, dst_col)
    larger = F.greatest(src_col, dst_col)
    return df.select(
        *other_cols, smaller.alias("product1_asin"), larger.alias("product2_asin")
    )


def related_pairs(versions: DataFrame, known_products: DataFrame) -> DataFrame:
    """Return the distinct related pairs in ``versions`` whose listed ASIN is a known product."""
    known_asins = known_products.select(F.col("asin").alias("listed")).distinct()
    return to_undirected_pairs(
        skew_join(similar_mentions(versions), known_asins, "listed", "left_semi")
    ).distinct()


def rejects(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Return invalid kept records (with ``review_no`` 0) and invalid reviews of valid records."""
    invalid_reviews = dump.extract_numbered_reviews(lines).filter(F.isnotnull("fault"))
    review_rejects = skew_join(
        invalid_reviews,
        validated.filter("sound").select(*RECORD_KEY, "asin"),
        RECORD_KEY,
    )
    record_rejects = validated.filter(F.isnotnull("fault")).withColumn(
        "review_no", F.lit(0)
    )
    return union_all(
        df.select(*RECORD_KEY, "review_no", "asin", "fault")
        for df in (review_rejects, record_rejects)
    )


def fault_counts(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Count the ``violations`` per ``fault`` across kept records and their review lines."""
    kept_records = validated.filter("kept")
    invalid_reviews = dump.filter_lines_by_kind(lines, "review").filter(
        F.isnotnull("fault")
    )
    review_errors = skew_join(
        invalid_reviews, kept_records.select(*RECORD_KEY), RECORD_KEY
    )
    return union_all(
        df.agg(
            *(F.count_if(condition).alias(name) for name, condition in rules.items())
        ).unpivot([], list(rules), "fault", "violations")
        for df, rules in (
            (kept_records, record_error_conditions()),
            (review_errors, dump.review_error_conditions()),
        )
    )


def _valid_record_asins(validated: DataFrame) -> DataFrame:
    return validated.filter("sound").select(
        *RECORD_KEY, F.col("asin").alias("product_asin")
    )
