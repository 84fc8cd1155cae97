"""Product lookups by ASIN, source id or title, for a single request or a batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfloom.functions import title_search
from shelfloom.functions.rules import is_blank
from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.staging import stage, stage_with_metrics

_MATCH_COLUMNS = ["lookup_id", "asin", "source_id", "title"]

# Up to this many title searches, a scan is cheaper than building an index. Results are the same.
MAX_SCANNED_SEARCHES = 128


@dataclass(frozen=True)
class Selector:
    """A product lookup with at most one criterion. Empty strings count as unset; id 0 is valid."""

    asin: str | None = None
    source_id: int | None = None
    title: str | None = None

    def __post_init__(self):
        if self._given() > 1:
            raise ValueError("select a product by only one of ASIN, id and title")

    def __bool__(self) -> bool:
        return self._given() == 1

    def _given(self) -> int:
        return sum(
            value not in (None, "") for value in (self.asin, self.source_id, self.title)
        )

    def find(self, products: DataFrame) -> DataFrame:
        """Return the matching products using a filtered scan."""
        if self.asin:
            return products.filter(F.col("asin") == self.asin)
        if self.source_id is not None:
            return products.filter(F.col("source_id") == self.source_id)
        if self.title:
            pattern = title_search.build_search_pattern(F.lit(self.title)).alias(
                "pattern"
            )
            searches = _compile_patterns(
                products.sparkSession.range(1).select(pattern)
            ).collect()
            return _search_by_scan(products, searches).drop("pattern")
        return products.limit(0)


def find_by_asin(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product whose ASIN exactly matches each request's ``product_asin``."""
    asin_requests = requests.filter(~is_blank("product_asin"))
    lookup_keys = asin_requests.select("lookup_id", F.col("product_asin").alias("asin"))
    return skew_join(lookup_keys, products, "asin").select(*_MATCH_COLUMNS)


def find_by_id(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product whose source id matches each request's ``product_id``."""
    lookup_keys = requests.select("lookup_id", F.col("product_id").alias("source_id"))
    return skew_join(lookup_keys, products, "source_id").select(*_MATCH_COLUMNS)


def find_by_title(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return all products whose title contains a request's ``product_title``, ignoring case.

    Patterns are deduplicated, so repeated requests share one search.
    """
    title_requests = requests.filter(~is_blank("product_title")).select(
        "lookup_id",
        title_search.build_search_pattern(F.col("product_title")).alias("pattern"),
    )
    searches = _compile_patterns(title_requests)
    titles = products.select("asin", "title")
    collected_searches = searches.take(MAX_SCANNED_SEARCHES + 1)
    if len(collected_searches) <= MAX_SCANNED_SEARCHES:
        matches = _search_by_scan(titles, collected_searches)
    else:
        matches = _search_by_index(titles, searches)
    return skew_join(matches, title_requests, "pattern").select(
        "lookup_id", "asin", "title"
    )


def _compile_patterns(patterns: DataFrame) -> DataFrame:
    distinct_patterns = patterns.select("pattern").distinct()
    return distinct_patterns.withColumn("matcher", title_search.matcher("pattern"))


def _search_by_scan(products: DataFrame, searches: list[Row]) -> DataFrame:
    """Pair each product with every ``pattern`` its title matches, in one scan without a shuffle."""
    lower_title = F.col("lowered")

    def get_pattern_if_matched(search: Row) -> Column:
        literal, regex = search.matcher
        has_literal = lower_title.contains(literal)
        return F.when(
            has_literal if regex is None else has_literal & lower_title.rlike(regex),
            search.pattern,
        )

    patterns = F.array(*map(get_pattern_if_matched, searches)).cast("array<string>")
    normalized = products.withColumn("lowered", F.lower("title"))
    return normalized.select(
        *products.columns, F.explode(patterns).alias("pattern")
    ).dropna(subset=["pattern"])


def _search_by_index(titles: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``asin, title, pattern`` matches using an inverted n-gram index.

    Each pattern is tested only against the titles that contain its rarest n-gram.
    """
    segments = F.transform(
        title_search.extract_literal_segments("pattern"), lambda s: s.cast("binary")
    )
    max_length = F.zeroifnull(F.array_max(F.transform(segments, lambda s: F.length(s))))
    with_width = searches.withColumn(
        "width", F.least(max_length, F.lit(title_search.NGRAM_BYTES))
    )
    staged = stage_with_metrics(with_width, widths=F.collect_set(F.nullifzero("width")))
    ngrams = F.flatten(
        F.transform(segments, lambda s: title_search.byte_ngrams(s, F.col("width")))
    )
    query_ngrams = stage(
        staged.rows.select("pattern", F.explode(F.array_distinct(ngrams)).alias("gram"))
    )

    def extract_distinct_ngrams(data: Column) -> Column:
        ngram_arrays = (
            title_search.byte_ngrams(data, width) for width in staged.metrics["widths"]
        )
        # Spark deduplicates strings by hashing, but falls back to pairwise comparison for binaries.
        return F.array_distinct(
            F.concat(F.array(), *ngram_arrays).cast("array<string>")
        )

    distinct_ngrams = F.transform(
        F.array(F.lower("title").cast("binary")), extract_distinct_ngrams
    )[0]
    title_ngrams = titles.select(
        "asin", F.explode(distinct_ngrams.cast("array<binary>")).alias("gram")
    )
    postings = stage(
        skew_join(
            title_ngrams, query_ngrams.select("gram").distinct(), "gram", "left_semi"
        )
    )
    rarest_ngrams = (
        skew_join(query_ngrams, postings.groupBy("gram").count(), "gram", "left")
        .groupBy("pattern")
        .agg(F.min(F.struct(F.zeroifnull("count"), "gram")).gram.alias("gram"))
    )
    candidates = skew_join(
        postings, rarest_ngrams.join(staged.rows, "pattern"), "gram"
    ).drop("gram")
    candidate_titles = skew_join(candidates.distinct(), titles, "asin")
    matches = candidate_titles.filter(
        title_search.matches_title(F.lower("title"), F.col("matcher"))
    )
    wildcard_matches = _search_by_length(
        titles, staged.rows.filter(F.col("width") == 0)
    )
    return union_all(
        df.select("asin", "title", "pattern") for df in (matches, wildcard_matches)
    )


def _search_by_length(titles: DataFrame, searches: DataFrame) -> DataFrame:
    """Match wildcard-only patterns by minimum title length, with its bit length as the join key."""
    min_length = F.regexp_count("pattern", F.lit("_"))
    binned_searches = searches.withColumn(
        "bits", F.explode(F.sequence(F.length(F.bin(min_length)), F.lit(31)))
    )
    binned_titles = titles.withColumn("bits", F.length(F.bin(F.length("title"))))
    return skew_join(binned_titles, binned_searches, "bits").filter(
        F.length("title") >= min_length
    )


def _selector_count() -> Column:
    is_set_flags = (
        ~is_blank("product_asin"),
        F.isnotnull("product_id"),
        ~is_blank("product_title"),
    )
    return sum(flag.cast("int") for flag in is_set_flags)


def find_matches(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return all ``lookup_id, asin, title`` matches for requests with exactly one selector."""
    valid_requests = requests.filter(_selector_count() == 1)
    return union_all(
        find(valid_requests, products).select("lookup_id", "asin", "title")
        for find in (find_by_asin, find_by_id, find_by_title)
    )


def resolve(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each request's ``outcome``, and its ``asin`` if it has exactly one match."""
    match_counts = matches.groupBy("lookup_id").agg(
        F.count("*").alias("matches"), F.min("asin").alias("first_asin")
    )
    selector_count = _selector_count()
    match_count = F.zeroifnull("matches")
    outcome = (
        F.when(selector_count == 0, "no_selector")
        .when(selector_count > 1, "too_many_selectors")
        .when(match_count == 0, "not_found")
        .when(match_count == 1, "found")
        .otherwise("ambiguous")
    )
    return requests.join(match_counts, "lookup_id", "left").select(
        "lookup_id",
        outcome.alias("outcome"),
        F.when(selector_count == 1, match_count).alias("match_count"),
        F.when(match_count == 1, F.col("first_asin")).alias("asin"),
    )


def ambiguous_candidates(resolved: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the candidate products for each ambiguous request."""
    ambiguous_ids = resolved.filter(F.col("outcome") == "ambiguous").select("lookup_id")
    return skew_join(matches, ambiguous_ids, "lookup_id", "left_semi")
