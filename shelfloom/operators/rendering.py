"""Render a catalog as dump records that any dump loader can read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.operators.hierarchy import build_full_paths
from shelfloom.operators.reports import to_bidirectional_pairs
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.staging import stage, stage_bulky, stage_with_metrics
from shelfloom.schema import Catalog

_RECORD_PREFIX = "Id: "


def render_record_lines(catalog: Catalog) -> DataFrame:
    """Render the catalog as ``source_id, section, place, line_text`` rows.

    A record consists of one product's lines ordered by ``section`` and ``place``. Line breaks in
    values are replaced with spaces so that a value cannot start a new line.
    """
    source_ids = catalog.products.select(
        F.col("asin").alias("product_asin"), "source_id"
    )
    review_line = F.concat_ws(
        " ",
        F.col("review_date").cast("string"),
        *(F.lit("cutomer:"), "customer_id", F.lit("rating:"), "rating"),
        *(F.lit("votes:"), "votes", F.lit("helpful:"), "helpful"),
    )
    summary_line = F.format_string(
        "reviews: total: %s downloaded: %s avg rating: %s",
        F.zeroifnull("total_reviews"),
        F.zeroifnull("downloaded_reviews"),
        F.col("average_rating").cast("string"),
    )
    paths = skew_join(_leaf_category_paths(catalog), source_ids, "product_asin")
    rated_products = catalog.products.filter(F.isnotnull("average_rating"))
    sections = [
        _fields(catalog),
        paths.select("source_id", "category_id", "path"),
        rated_products.select("source_id", F.lit(0), summary_line),
        skew_join(catalog.reviews, source_ids, "product_asin").select(
            "source_id", "review_id", review_line
        ),
    ]
    lines = union_all(
        df.toDF("source_id", "place", "line_text").withColumn(
            "section", F.lit(section_no)
        )
        for section_no, df in enumerate(sections)
    )
    return lines.withColumn("line_text", F.regexp_replace("line_text", r"[\r\n]", " "))


def number_lines_in_records(lines: DataFrame) -> DataFrame:
    """Return ``source_id, line_no, line_text`` for rendered records loaded with ``read_dump``.

    The lines are never shuffled. Those that continue a record from an earlier block get their
    source id and line offset from a lookup table with one row per block.
    """
    numbered = stage_bulky(_number_lines_in_blocks(lines))
    block_key = ["file_name", "block"]
    block_stats = numbered.groupBy(*block_key).agg(
        F.count("*").alias("lines"),
        F.max(F.struct("record", "line_no", "source_id")).alias("last"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    record_start = (F.col("before") + F.col("lines") - F.col("last.line_no")).alias(
        "start"
    )
    last_record = F.when(
        F.col("last.record") > 0, F.struct("last.source_id", record_start)
    )
    block_offsets = (
        block_stats.withColumn(
            "before", F.zeroifnull(F.sum("lines").over(preceding_blocks))
        )
        .withColumn(
            "open", F.last(last_record, ignorenulls=True).over(preceding_blocks)
        )
        .select(*block_key, "open.source_id", F.col("before") - F.col("open.start"))
        .toDF(*block_key, "open_id", "offset")
    )
    is_continuation = F.col("record") == 0
    record_lines = numbered.join(
        stage_with_metrics(block_offsets).as_lookup(), block_key
    ).select(
        F.when(is_continuation, F.col("open_id"))
        .otherwise(F.col("source_id"))
        .alias("source_id"),
        (
            F.col("line_no") + F.when(is_continuation, F.col("offset")).otherwise(0)
        ).alias("line_no"),
        "line_text",
    )
    return record_lines.filter(F.isnotnull("line_no"))


def _number_lines_in_blocks(lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` index, ``source_id`` and ``line_no``, computed within its block.

    Lines before a block's first record header belong to record 0.
    """

    def number_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_key = None
        for batch in filter(len, batches):
            files = batch["file_name"]
            blocks = batch["block"].to_numpy()
            file_changed = pc.not_equal(files[1:], files[:-1]).to_numpy(
                zero_copy_only=False
            )
            boundaries = [
                0,
                *np.flatnonzero(file_changed | (np.diff(blocks) != 0)) + 1,
                len(batch),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                if block_key != (block_key := (files[start].as_py(), blocks[start])):
                    record_no = 0
                    line_no = 0
                    source_id = pa.nulls(1, pa.int64())
                chunk = batch[start:end]
                is_header = chunk["source_id"].is_valid().to_numpy(zero_copy_only=False)
                record_idx = np.cumsum(is_header)
                ids = pa.concat_arrays([source_id, chunk["source_id"].drop_null()])
                record_starts = np.append(-line_no, np.flatnonzero(is_header))
                line_nos = np.arange(len(chunk)) - record_starts[record_idx] + 1
                new_cols = [
                    ids.take(record_idx),
                    pa.array(record_no + record_idx),
                    pa.array(line_nos),
                ]
                yield pa.record_batch(
                    chunk.columns[:3] + new_cols, [*chunk.column_names, *counter_cols]
                )
                record_no = record_no + record_idx[-1]
                line_no = line_nos[-1]
                source_id = ids[-1:]

    counter_cols = "record", "line_no"
    is_header = F.col("line_text").startswith(_RECORD_PREFIX)
    header_id = F.when(
        is_header, F.substring_index("line_text", " ", -1).cast("bigint")
    )
    tagged_lines = lines.select(
        "file_name", "block", "line_text", header_id.alias("source_id")
    )
    input_schema = "file_name string, block long, line_text string, source_id long"
    return tagged_lines.mapInArrow(
        number_lines, f"{input_schema}, record long, line_no long"
    )


def _fields(catalog: Catalog) -> DataFrame:
    neighbours = (
        to_bidirectional_pairs(catalog.related_products)
        .groupBy("product_asin")
        .agg(F.sort_array(F.collect_set("asin")))
        .toDF("asin", "neighbours")
    )
    fields = {
        _RECORD_PREFIX: F.col("source_id"),
        "ASIN: ": F.col("asin"),
        "title: ": F.col("title"),
        "group: ": F.col("group_name"),
        "salesrank: ": F.ifnull("salesrank", F.lit(-1)),
        "similar: ": F.concat_ws(" ", "similar_products_count", "neighbours"),
    }
    lines = (
        F.concat(F.lit(label), value.cast("string")) for label, value in fields.items()
    )
    products_with_neighbours = catalog.products.join(neighbours, "asin", "left")
    return products_with_neighbours.select("source_id", F.posexplode(F.array(*lines)))


def _leaf_category_paths(catalog: Catalog) -> DataFrame:
    """Return the ``path`` of each product-category link where the product has no child link."""
    sanitized_name = F.translate("category_name", "|[", "  ")
    token = F.format_string("%s[%s]", sanitized_name, "category_source_id")
    hierarchy = catalog.category_hierarchy
    rooted_paths = build_full_paths(
        catalog.categories.withColumn("category_name", token), hierarchy
    ).dropna()
    paths = stage(
        rooted_paths.select(
            "category_id", F.concat(F.lit("|"), "full_path").alias("path")
        )
    )
    links = catalog.product_category
    parents = hierarchy.withColumnRenamed("child_category_id", "category_id")
    parent_links = skew_join(links, parents, "category_id").select(
        "product_asin", "parent_category_id"
    )
    return skew_join(links.subtract(parent_links), paths, "category_id")
