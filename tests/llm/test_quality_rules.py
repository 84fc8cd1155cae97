from __future__ import annotations

import random
from collections import Counter

from shelfloom.llm.quality_rules import QualityRule, apply_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_clean_words(count: int) -> list[str]:
    return [
        word
        for content_word in generate_words(random.Random(0), count // 2)
        for word in (content_word, "the")
    ]


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n", "é#", " "], k=80))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        " ".join(generate_words(rng, 100_000, "a b c")),
    ]
    actual = apply_rules(documents(spark, texts)).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        actual, [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    words = make_clean_words(80)
    lines = [" ".join(words[i : i + 16]) for i in range(0, 80, 16)]
    cases = {
        "": " ".join(words),
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:20]),
        "word_length": " ".join(word * 9 if word != "the" else word for word in words),
        "symbols": " ".join(words) + " #########",
        "few_stop_words": " ".join(generate_words(random.Random(0), 80)),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "… \n".join(lines),
    }
    actual = apply_rules(documents(spark, cases.values())).orderBy("doc_id").collect()
    assert [",".join(row.failed_rules) for row in actual] == list(cases)
    assert [row.kept for row in actual] == [not name for name in cases]


def test_ratio_at_threshold_passes(spark):
    words = make_clean_words(46)[:45]
    texts = [
        " ".join(words + words[:5]),
        " ".join(words[:-1] + words[:5]),
        " ".join(words[:10]),
    ]
    actual = apply_rules(documents(spark, texts)).select(
        "doc_id", "n_repeat_words", "kept"
    )
    assert_same_rows(actual, [(0, 10, True), (1, 10, False), (2, 0, True)])


def test_supports_custom_rules_and_preserves_null_and_duplicate_rows(spark):
    docs = table(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id long, text string"
    )
    actual = apply_rules(docs, [QualityRule("wordy", "n_words", high=1)]).select(
        "doc_id", "kept"
    )
    assert_same_rows(actual, [(None, False), (1, True), (1, True)])
    assert apply_rules(docs, []).filter("kept").count() == 3
    assert apply_rules(docs.limit(0)).count() == 0


def test_plan_has_no_python_udf_or_shuffle_and_splits_text_once(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_final_plan(apply_rules(docs).filter("kept"))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("array_remove") == 1
