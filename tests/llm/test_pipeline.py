from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_words, table
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_tables(spark, data_dir, doc_rows, benchmark_rows) -> str:
    table(spark, doc_rows, DOCS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    benchmark = table(spark, benchmark_rows, "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet", mode="append")
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def run_with_stages(*indices: int):
        patched_stages = [
            (name, f if i in indices else interrupt)
            for i, (name, f) in enumerate(stages)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")

    rng = random.Random(1)
    stages = corpus_pipeline.STAGES
    clean_texts = [
        " ".join(generate_words(rng, 20_000 if i == 7 else 90)) for i in range(40)
    ]
    benchmark_text = " ".join(generate_words(rng, 30))
    contaminated_text = " ".join([*generate_words(rng, 50), benchmark_text])
    rejected_texts = [
        None,
        "",
        "12 34",
        clean_texts[0],
        clean_texts[1] + " more",
        contaminated_text,
    ]
    rows = [
        (i, text, "aa" if i % 5 else None, None)
        for i, text in enumerate(clean_texts + rejected_texts)
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[3]], [(1, benchmark_text)])

    with pytest.raises(InterruptedError):
        run_with_stages(0, 1, 2)
    result = run_with_stages(3, 4)
    copies = dict(result.groupBy("doc_id").count().collect())
    assert sorted(copies) == list(range(40))
    assert set(copies.values()) == {1, 2}
    assert (tmp_path / "tokens" / "manifest").exists()
    assert_same_rows(run_with_stages(), result)

    write_tables(spark, tmp_path, rows[:1], [])
    with pytest.raises(FileExistsError):
        run_with_stages()


def test_language_filter_does_not_drop_entire_unlabelled_corpus(
    spark, tmp_path, caplog
):
    docs = table(
        spark,
        [(1, "some words", None, None), (2, "12", None, "a"), (None,) * 4],
        DOCS_SCHEMA,
    )
    filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert_same_rows(filtered_docs, docs.filter("doc_id = 1"))
    assert "no document has a language label" in caplog.text


def test_each_stage_handles_nulls_duplicate_rows_and_duplicate_ids(spark, tmp_path):
    text_a, text_b, text_c = (
        " ".join(generate_words(random.Random(seed), 80)) for seed in range(3)
    )
    rows = [
        *[(1, text_a, "aa", "s")] * 2,
        (1, text_b, None, "s"),
        (None, text_c, "aa", None),
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, (2, None, "aa", None), (3, "", None, "s")], []
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = {
        "language_id": [1, 1, 1, None],
        "near_duplicates": [1, 1, None, 2, 3],
        "decontamination": [1, 1, 1, None, 2, 3],
        "token_files": [1, 1, 1, None, 2, 3],
    }
    for name, stage_fn in corpus_pipeline.STAGES:
        result = stage_fn(spark, docs, data_dir)
        assert name == "token_files" or result.dtypes == docs.dtypes
        ids = [row.doc_id for row in result.collect()]
        if name == "source_mix":
            assert (
                ids.count(1) in (4, 5)
                and ids.count(None) in (1, 2)
                and len({*ids}) == 2
            )
        else:
            assert_same_rows(zip(ids), zip(expected[name]))


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
