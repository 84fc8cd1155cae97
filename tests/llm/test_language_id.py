from __future__ import annotations

import random
import re

import pytest

from shelfloom.llm.language_id import _build_compressor, fit_language_model
from tests.llm.corpus import documents, generate_words, table

# Syllables for two synthetic languages.
LANGUAGE_SYLLABLES = {"aa": "ka lo mi ren tu sa vo ne", "bb": "жу да ёш ми ко ры ль зо"}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(language: str, words: int, seed: int) -> str:
    return " ".join(
        generate_words(random.Random(seed), words, LANGUAGE_SYLLABLES[language])
    )


def collect_predictions(spark, model, texts) -> list:
    predictions_df = documents(spark, texts).select(
        "doc_id", model.predict("text").alias("guess")
    )
    return [row.guess for row in predictions_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (language, generate_text(language, 60, n))
        for language in LANGUAGE_SYLLABLES
        for n in range(80)
    ]
    return table(
        spark,
        [*rows, (None, "no label"), ("cc", None), ("cc", "12 + 3")],
        LABELLED_SCHEMA,
    )


def test_predict_uses_full_text_and_rejects_low_margins(spark, labelled):
    model = fit_language_model(labelled)
    assert list(model.dictionaries) == ["aa", "bb"]
    mixed_text = generate_text("aa", 2000, -1) + " " + generate_text("bb", 100_000, -2)
    texts = [
        generate_text("aa", 30, 900),
        generate_text("bb", 30, 901).upper(),
        mixed_text,
        "quick zephyrs blow",
    ]
    predictions = collect_predictions(
        spark, model, [*texts, None, "", "12 + 3 = 15 😀"]
    )
    assert [row.lang_pred for row in predictions[:3]] == ["aa", "bb", "bb"]
    assert [row.rejected for row in predictions[:4]] == [False, False, False, True]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert predictions[3].lang_pred == "aa"
    assert set(predictions[4:]) == {("und", 0.0, True)}


def test_training_sample_is_bounded_and_ignores_duplicates_and_order(spark, labelled):
    limits = {"sample_documents": 8, "dictionary_bytes": 1000}
    model = fit_language_model(labelled, **limits)
    assert [len(dictionary) for dictionary in model.dictionaries.values()] == [
        1000,
        1000,
    ]
    assert (
        fit_language_model(labelled.union(labelled).repartition(5), **limits) == model
    )
    with pytest.raises(ValueError):
        fit_language_model(labelled, max_languages=1)


def test_dictionary_includes_every_sampled_text(spark):
    texts = [
        f"{letter * 9} " * (90 if letter > "c" else 1) for letter in "abcdefghijklmnop"
    ]
    train_df = table(spark, [("aa", text) for text in texts], LABELLED_SCHEMA)
    dictionary = fit_language_model(
        train_df, sample_documents=16, dictionary_bytes=800
    ).dictionaries["aa"]
    assert len(dictionary) == 800 and all(
        text[:9].encode() in dictionary for text in texts
    )


def test_predictions_match_brute_force_compression(spark, labelled):
    def get_compressed_size(text: str, language: str) -> int:
        data = b" %b " % re.sub("[0-9,]", "", text.lower()).replace("\n", " ").encode()
        chunks = (data[offset : offset + 2048] for offset in range(0, len(data), 2048))
        return sum(
            len(compressors[language](bytes(32) + chunk + bytes(32)))
            for chunk in chunks
        )

    rng = random.Random(1)
    model = fit_language_model(labelled)
    compressors = {
        name: _build_compressor(dictionary).compress
        for name, dictionary in model.dictionaries.items()
    }
    text_pairs = (
        [generate_text(x, rng.randint(1, 300), seed) for x in LANGUAGE_SYLLABLES]
        for seed in range(100, 160)
    )
    texts = [f"{first.upper()}, 12\n{second}" for first, second in text_pairs]
    for text, prediction in zip(
        texts, collect_predictions(spark, model, texts), strict=True
    ):
        (best_size, best_language), (runner_up_size, _) = sorted(
            (get_compressed_size(text, name), name) for name in LANGUAGE_SYLLABLES
        )
        assert prediction == (
            best_language,
            pytest.approx(1 - best_size / runner_up_size),
            1 - best_size / runner_up_size < 0.02,
        )


def test_handles_single_language_and_empty_training_sets(spark, labelled):
    texts = [generate_text("aa", 30, 900), generate_text("bb", 30, 901)]
    predictions = collect_predictions(
        spark, fit_language_model(labelled.filter("lang = 'aa'")), texts
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("aa", False),
        ("aa", True),
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert set(collect_predictions(spark, untrained_model, texts)) == {
        ("und", 0.0, True)
    }
    assert collect_predictions(spark, untrained_model, []) == []
