"""Entry points that take ``(spark, data_dir)`` and run each operator with production settings.

``data_dir`` is read-only and holds the tables as ``<name>.parquet``. Token files and ledgers go to
a scratch folder under ``spark.checkpoint.dir``; the operators themselves accept persistent paths.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.llm import (
    conversation_repair,
    language_id,
    quality_rules,
    token_alignment,
    token_files,
    vector_search,
)
from shelfloom.llm.batches import in_small_batches
from shelfloom.llm.chat_format import format_chats
from shelfloom.llm.decontamination import Decontaminator
from shelfloom.llm.digests import sha256_of_parts
from shelfloom.llm.jaccard_join import JaccardJoin
from shelfloom.llm.main_text import extract_main_text
from shelfloom.llm.mixing import Mixer, round_robin_weights
from shelfloom.llm.url_filter import UrlRule, filter_urls
from shelfloom.plans.staging import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
MIXER = Mixer(round_robin_weights([3, 1, 2]), budget=1.5, max_copies=2)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@in_small_batches
def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(words=3, percent=90).components(read_corpus(spark, data_dir))


@in_small_batches
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched item and its position."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return Decontaminator().report(read_corpus(spark, data_dir), benchmark)


@in_small_batches
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix sized at 150% of the corpus.

    Documents are sampled at most twice. Source weights cycle through 3, 1, 2 in sorted order.
    """
    plan = MIXER.plan(read_corpus(spark, data_dir))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


@in_small_batches
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed quality rules and ``kept`` flag.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    evaluated = quality_rules.apply_rules(read_corpus(spark, data_dir))
    base_rule_names = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


@in_small_batches
def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's location and checksum."""
    return round_trip_tokens(read_corpus(spark, data_dir))


def round_trip_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``folder`` (a scratch folder by default) and read back their index."""
    spark = docs.sparkSession
    folder = folder or str(scratch_folder(spark, "tokens"))
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_tokens(docs, folder, tokenizer_file, end_id=EOS_TOKEN_ID)
    return token_files.read_tokens(spark, folder, with_ids=False)


@in_small_batches
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.fit_language_model(docs.filter(~held_out))
    prediction = model.predict("text").alias("guess")
    predicted = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predicted.select("doc_id", "held_out", "guess.*")


@in_small_batches
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


@in_small_batches
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation.

    A page counts against its host if its main text fails the quality rules.
    """
    pages = read_corpus(spark, data_dir, "pages")
    fetched = pages.filter(F.col("html").isNotNull()).select(
        "url", extract_main_text("html").alias("text")
    )
    outcomes = quality_rules.apply_rules(fetched, carry=["url"]).withColumn(
        "bad", ~F.col("kept")
    )
    return filter_urls(pages, outcomes, URL_RULES)


@in_small_batches
def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with roles repaired and assistant spans marked."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def build_repair_report(turns: DataFrame) -> DataFrame:
    """Report each conversation's errors, minimum-cost repair and digest of ``role:text`` lines."""
    metric_cols = conversation_repair.METRIC_COLUMNS
    transcript = F.array_join(
        F.transform("turns", lambda t: F.concat_ws(":", t.role, t.text)), "\n"
    )
    repairs = conversation_repair.repair_conversations(turns)
    unsplit = repairs.filter("NOT in_parts").withColumn(
        "sha256", F.sha2(transcript, 256)
    )

    parts = repairs.filter("in_parts").withColumn("chat", F.struct("conv_id"))
    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "audit"))).audit, ""
    )
    totals = parts.groupBy("chat", "conv_id").agg(
        *_sum_columns(metric_cols), audit.alias("audit")
    )
    texts = parts.select(
        "chat", "part", F.when(F.size("turns") > 0, transcript).alias("lines")
    )
    joined = totals.join(sha256_of_parts(texts, "\n"), "chat")
    columns = "conv_id", *metric_cols, "audit", F.col("sha256").alias("repaired_sha256")
    return unsplit.select(*columns).union(joined.select(*columns))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, return the top 10 other vectors by integer inner product."""
    vectors = vector_search.quantize_vectors(read_corpus(spark, data_dir, "embeddings"))
    return vector_search.search(
        vectors.filter("vec_id % 100 = 0"), vectors, skip_own=True
    )


@in_small_batches
def aligned_tokenizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and return alignment metrics and a digest."""
    tokenizer_files = map(tokenizer_path, (TOKENIZER_FILE, SECOND_TOKENIZER_FILE))
    alignment = token_alignment.align_tokenizers(
        read_corpus(spark, data_dir), *tokenizer_files
    )
    derived_cols = {"figures": alignment.figures(), "groups": alignment.spelled()}
    runs = alignment.runs.withColumns(derived_cols).select("*", "figures.*")
    unsplit = runs.filter("split_id IS NULL").withColumn(
        "sha256", F.sha2("groups", 256)
    )

    parts = runs.filter("split_id IS NOT NULL")
    totals = parts.groupBy("split_id", "doc_id").agg(
        *_sum_columns(token_alignment.FIGURES)
    )
    digests = sha256_of_parts(parts.select("split_id", "start", "groups"), ";")
    digest = F.when(F.col("n_groups") > 0, F.col("sha256")).otherwise("")
    columns = "doc_id", *token_alignment.FIGURES, digest.alias("groups_sha256")
    return unsplit.select(*columns).union(
        totals.join(digests, "split_id").select(*columns)
    )


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
