"""Parse dump lines into records, reviews and category tokens.

Parsing is line-based, so neither a huge file nor a product with millions of review lines
ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions import dump_format as fmt
from shelfloom.functions.rules import (
    first_matching_condition,
    is_invalid_rating,
    is_id_too_long,
)
from shelfloom.plans.joins import skew_join
from shelfloom.plans.ordering import running_counts, running_totals

# Spark sorts are fast only when the leading key has high cardinality, so the file name comes last.
RECORD_KEY = ["record_no", "file_name"]
RECORD_ORDER = ["file_name", "record_no"]

# Line kinds that populate record-level fields.
RECORD_KINDS = (*fmt.FIELD_LABELS, "path", "summary")

_TOKEN_COLUMNS = ["category_source_id", "category_name", "parent_source_id"]


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def review_error_conditions() -> dict[str, Column]:
    """Return the error conditions for a parsed review line, in order of precedence."""
    return {
        "bad_date": F.isnull("review.review_date"),
        "bad_rating": is_invalid_rating("review.rating"),
        "long_customer": is_id_too_long("review.customer_id"),
        "bad_votes": F.isnull("review.votes") | F.isnull("review.helpful"),
    }


def classify_lines(lines: DataFrame, *required_kinds: str) -> DataFrame:
    """Replace ``line_text`` with the stripped ``text`` and its ``kind``.

    If ``required_kinds`` are given, a prefilter drops most other lines before further processing.
    Record start lines are always kept. Requiring ``path`` also keeps every line with a token.
    """
    if required_kinds:
        lines = lines.filter(
            fmt.may_match_line_types(
                F.col("line_text"), (fmt.RECORD_START_LABEL, *required_kinds)
            )
        )
    stripped = lines.withColumn("text", fmt.strip(F.col("line_text"))).drop("line_text")
    return stripped.withColumn("kind", fmt.kind(F.col("text")))


def number_lines(
    classified_lines: DataFrame,
    spark: SparkSession | None = None,
    by_kind: bool = False,
    **count_conditions: Column,
) -> DataFrame:
    """Add ``line_no``, ``record_no`` (0 in a preamble) and other running counts within each file.

    Lines must arrive block by block, as produced by ``sources.dump``. They are read once,
    without a shuffle, and staged in ``spark``. Staging them ``by_kind`` costs a local sort, but
    lets each downstream reader skip the kinds that it does not need.
    """
    count_conditions = {
        "line_no": F.lit(True),
        "record_no": is_kind(fmt.RECORD_START_LABEL),
        **count_conditions,
    }
    staging_options = {"session": spark, "split_by": "kind" if by_kind else None}
    return running_counts(
        classified_lines, count_conditions, within=["file_name"], **staging_options
    )


def parse_lines(
    classified_lines: DataFrame,
    spark: SparkSession | None = None,
    by_kind: bool = False,
) -> DataFrame:
    """Number the lines and parse review lines into a ``review`` struct and a ``fault`` error code.

    ``reviews_seen`` is a file's running count of review lines; ``sound_seen`` counts valid ones.
    """
    is_review = is_kind("review")
    parsed = (
        classified_lines.withColumn(
            "values", F.when(is_review, fmt.extract_review_fields(F.col("text")))
        )
        .withColumn("review", F.when(is_review, fmt.review(F.col("values"))))
        .withColumn(
            "fault",
            F.when(is_review, first_matching_condition(review_error_conditions())),
        )
        .withColumn("text", F.when(~is_review, F.col("text")))
        .drop("values")
    )
    is_valid_review = is_review & F.isnull("fault")
    return number_lines(
        parsed, spark, by_kind, reviews_seen=is_review, sound_seen=is_valid_review
    )


def filter_lines_by_kind(lines: DataFrame, *kinds: str) -> DataFrame:
    """Return the parsed lines of the given kinds that belong to a record."""
    return lines.filter(is_kind(*kinds) & (F.col("record_no") > 0))


def records(lines: DataFrame) -> DataFrame:
    """Return one row of parsed fields per record, using the last line that sets each field.

    A number that cannot be cast to its column type becomes null and sets ``bad_number``.
    """
    rank = fmt.extract_field_value(F.col("rank_line"))
    fields = _get_last_field_lines(lines).select(
        *RECORD_ORDER,
        fmt.source_id(fmt.extract_field_value(F.col("id_line"))).alias("source_id"),
        fmt.extract_field_value(F.col("asin_line")).alias("asin"),
        fmt.extract_field_value(F.col("title_line")).alias("title"),
        fmt.extract_field_value(F.col("group_line")).alias("group_name"),
        F.when(fmt.is_digits(rank), rank).alias("rank_digits"),
        F.ifnull(fmt.extract_similar_count(F.col("count_line")), F.lit("0")).alias(
            "count_digits"
        ),
        fmt.extract_similar_asins(F.col("list_line")).alias("similar_asins"),
        fmt.summary(F.col("summary_line")).alias("summary"),
        F.col("path_nodes").try_cast("int").alias("categories_count"),
    )
    typed = fields.withColumns(
        {
            "salesrank": F.col("rank_digits").try_cast("int"),
            "total_reviews": F.nvl2("summary", "summary.total_reviews", F.lit(0)),
            "downloaded_reviews": F.nvl2(
                "summary", "summary.downloaded_reviews", F.lit(0)
            ),
            "average_rating": F.col("summary.average_rating"),
            "similar_products_count": F.col("count_digits").try_cast("int"),
        }
    )
    is_malformed = F.col("summary").isNotNull() & (
        F.isnull("total_reviews")
        | F.isnull("downloaded_reviews")
        | F.isnull("average_rating")
    )
    has_bad_number = (
        is_malformed
        | (F.isnotnull("rank_digits") & F.isnull("salesrank"))
        | F.isnull("similar_products_count")
        | F.isnull("categories_count")
    )
    flagged = typed.withColumns(
        {"malformed": is_malformed, "bad_number": has_bad_number}
    )
    return flagged.drop("rank_digits", "count_digits", "summary")


def _get_last_field_lines(lines: DataFrame) -> DataFrame:
    """Return the last line that sets each field, and the path node count, for each record."""
    text = F.col("text")
    conditions = {
        "id_line": is_kind(fmt.RECORD_START_LABEL),
        "asin_line": is_kind("asin"),
        "title_line": is_kind("title"),
        "group_line": is_kind("group"),
        "rank_line": is_kind("salesrank"),
        "count_line": is_kind("similar") & fmt.has_similar_count(text),
        "list_line": is_kind("similar") & fmt.has_similar_list(text),
        "summary_line": is_kind("summary") & fmt.has_summary(text),
    }
    node_count = F.when(is_kind("path"), fmt.token_count(text)).otherwise(0)
    by_record = filter_lines_by_kind(
        lines, fmt.RECORD_START_LABEL, *RECORD_KINDS
    ).groupBy(*RECORD_KEY)
    return by_record.agg(
        *(
            F.max_by(text, F.when(conditions[name], F.col("line_no"))).alias(name)
            for name in conditions
        ),
        F.sum(node_count).alias("path_nodes"),
    )


def assemble_record_texts(lines: DataFrame) -> DataFrame:
    """Concatenate each record's non-empty lines. Loading never requires the full record text."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    return (
        lines.filter((F.col("record_no") > 0) & (F.col("text") != ""))
        .groupBy(*RECORD_KEY)
        .agg(sorted_texts.alias("texts"))
        .select(
            *RECORD_ORDER,
            fmt.extract_field_value(F.col("texts")[0]).alias("id_text"),
            F.size("texts").cast("bigint").alias("line_count"),
            F.array_join("texts", "\n").alias("record_text"),
        )
    )


def explode_similar_entries(parsed_records: DataFrame) -> DataFrame:
    """Explode each record's similar ASINs, numbered from 1. An empty list gives one row with 0."""
    entries = parsed_records.select(
        *RECORD_KEY,
        "similar_products_count",
        F.posexplode_outer("similar_asins").alias("index", "similar_asin"),
    )
    list_no = F.zeroifnull(F.col("index") + 1).cast("bigint").alias("list_no")
    return entries.select(
        *RECORD_ORDER, list_no, "similar_asin", "similar_products_count"
    )


def extract_numbered_reviews(lines: DataFrame) -> DataFrame:
    """Return every review line's unvalidated values, ``fault`` and position within its record."""
    record_offsets = filter_lines_by_kind(lines, fmt.RECORD_START_LABEL).select(
        *RECORD_KEY, F.col("reviews_seen").alias("reviews_before")
    )
    review_no = (F.col("reviews_seen") - F.col("reviews_before")).alias("review_no")
    with_offsets = skew_join(
        filter_lines_by_kind(lines, "review"), record_offsets, RECORD_KEY
    )
    return with_offsets.select(*RECORD_ORDER, review_no, "review.*", "fault")


def tokens(lines: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per category token, with the preceding token as its parent."""
    text, index = F.col("text"), F.col("index")
    return (
        lines.withColumns(
            {
                "ids": fmt.extract_category_ids(text),
                "names": fmt.extract_category_names(text),
            }
        )
        .select("*", F.posexplode("ids").alias("index", "category_source_id"))
        .withColumns(
            {
                "depth": index + 1,
                "category_name": fmt.strip(F.get("names", index)),
                "parent_source_id": F.get("ids", index - 1),
            }
        )
        .drop("ids", "names", "index")
    )


def count_category_tokens(lines: DataFrame) -> DataFrame:
    """Return category tokens with their occurrence count (``seen``) and first position (``place``).

    A dump repeats the same few paths, so identical lines are aggregated first and tokenized once.
    ``lines`` only needs the columns ``file_name, line_no, kind, text``.
    """
    distinct_lines = (
        lines.filter(
            ~is_kind("review", "summary", "other") & F.col("text").contains("|")
        )
        .groupBy("text", "file_name")
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("seen"))
    )
    position = F.struct("file_name", "line_no", "depth").alias("place")
    return tokens(distinct_lines).select(*_TOKEN_COLUMNS, "seen", position)


def extract_numbered_tokens(lines: DataFrame) -> DataFrame:
    """Return the tokens from lines of any kind, numbered within their record or preamble."""
    token_lines = _with_token_count(lines.filter(F.col("text").contains("|")))
    with_totals = running_totals(
        token_lines, within=RECORD_KEY, order=["line_no"], seen=F.col("token_count")
    )
    token_no = (F.col("seen") - F.col("token_count") + F.col("depth")).alias("token_no")
    return tokens(with_totals).select(*RECORD_ORDER, token_no, *_TOKEN_COLUMNS)


def path_nodes(lines: DataFrame) -> DataFrame:
    """Return the nodes of each record's category paths, with the record's total node count."""
    paths = _with_token_count(filter_lines_by_kind(lines, "path"))
    totals = paths.groupBy(*RECORD_KEY).agg(
        F.sum("token_count").cast("int").alias("categories_count")
    )
    has_tokens = (F.col("token_count") > 0).cast("int")
    numbered = running_totals(
        paths, within=RECORD_KEY, order=["line_no"], path_no=has_tokens
    )
    nodes = tokens(skew_join(numbered, totals, RECORD_KEY))
    return nodes.select(
        *RECORD_ORDER, "path_no", "depth", *_TOKEN_COLUMNS, "categories_count"
    )


def _with_token_count(lines: DataFrame) -> DataFrame:
    return lines.withColumn("token_count", fmt.token_count(F.col("text")))


def count_lines_by_kind(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind, which shows how much of it the load ignores."""
    record_no = F.nullifzero("record_no")
    kind = F.nvl2(record_no, "kind", F.lit("preamble")).alias("line_kind")
    return lines.groupBy("file_name", kind).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("text") == "").alias("blank_lines"),
        F.count_distinct(record_no).alias("record_count"),
    )
