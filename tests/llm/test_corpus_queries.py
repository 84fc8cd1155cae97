"""Tests for the corpus queries against the sample tables."""

from __future__ import annotations

import html
import re

from pyspark.sql import functions as F

from shelfloom.llm import expected, queries
from shelfloom.llm.queries import read_corpus
from tests.support import assert_matches_sql, assert_same_rows, sample_dir

SAMPLE_DIR = sample_dir("sf0.01")


def share(df, condition) -> float:
    return df.agg(F.avg(condition.cast("int"))).first()[0]


def test_similar_documents_match_reference_sql(spark):
    clusters_df = queries.similar_documents(spark, SAMPLE_DIR)
    assert_matches_sql(clusters_df, expected.SIMILAR_DOCUMENTS_SQL, SAMPLE_DIR)


def test_nearest_vectors_match_reference_sql(spark):
    assert_matches_sql(
        queries.find_nearest_vectors(spark, SAMPLE_DIR),
        expected.NEAREST_VECTORS_SQL,
        SAMPLE_DIR,
    )


def test_document_quality_matches_reference_sql_and_labels(spark):
    quality_df = queries.document_quality(spark, SAMPLE_DIR)
    assert_matches_sql(
        quality_df.drop("kept", "failed_rules"),
        expected.DOCUMENT_COUNTS_SQL,
        SAMPLE_DIR,
    )
    labelled_df = quality_df.join(read_corpus(spark, SAMPLE_DIR, "labels"), "doc_id")
    assert share(labelled_df, F.col("kept") == (F.col("quality") == 1)) > 0.95


def test_url_rules_match_reference_sql(spark):
    verdicts_df = queries.url_verdicts(spark, SAMPLE_DIR).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(verdicts_df, expected.URL_RULES_SQL, SAMPLE_DIR)


def test_benchmark_leaks_flags_documents_containing_an_item(spark):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(item.text)
        for item in read_corpus(spark, SAMPLE_DIR, "benchmark").collect()
    ]
    docs = {
        doc.doc_id: normalize_text(doc.text)
        for doc in read_corpus(spark, SAMPLE_DIR).collect()
    }
    expected_rows = [
        (doc_id, any(item in text for item in items)) for doc_id, text in docs.items()
    ]
    leaks_df = queries.benchmark_leaks(spark, SAMPLE_DIR)
    assert_same_rows(leaks_df.select("doc_id", "contaminated"), expected_rows)


def test_language_accuracy_on_held_out_documents(spark):
    held_out_df = queries.document_languages(spark, SAMPLE_DIR).filter("held_out")
    labelled_df = held_out_df.join(read_corpus(spark, SAMPLE_DIR), "doc_id")
    assert share(labelled_df, F.col("lang_pred") == F.col("lang")) > 0.97


def test_page_texts_match_article_elements(spark):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_corpus(spark, SAMPLE_DIR, "pages").collect()
    expected_rows = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_same_rows(queries.page_texts(spark, SAMPLE_DIR), expected_rows)
