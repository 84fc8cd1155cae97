"""Build token files from raw documents: language filtering, deduplication, decontamination, mixing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds ``documents.parquet``
and ``benchmark.parquet``. All stages except the last preserve the columns of ``docs``.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Rerunning an interrupted command resumes after the last completed stage. Every stage returns empty
output for empty input, accepts extra columns with any name, and reads texts without truncation.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.llm.batches import in_small_batches
from shelfloom.llm.decontamination import Decontaminator
from shelfloom.llm.jaccard_join import drop_near_duplicates
from shelfloom.llm.language_id import fit_language_model, has_letter
from shelfloom.llm.queries import MIXER, read_corpus, round_trip_tokens
from shelfloom.llm.stages import files_digest, run_stages
from shelfloom.llm.token_files import is_dataset_complete, read_tokens
from shelfloom.plans.staging import scratch_folder, scratch_scope
from shelfloom.session import build_session
from shelfloom.sources.files import SharedPath

log = logging.getLogger("corpus_pipeline")


@in_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those with no confident match.

    Duplicate rows and rows with a null ``lang`` are classified like any other. A document is
    rejected if languages tie or its text is null or has no letters. Without any labels there is no
    training data, so a warning is logged and all documents containing a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.dictionaries:
        log.warning(
            "no document has a language label, so none is dropped for its language"
        )
        return docs.filter(has_letter("text"))
    return docs.filter(~model.predict(F.col("text")).rejected)


@in_small_batches
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Identical rows are reduced to one. Unrelated texts that share an id are all kept, as are rows
    with a null id or a null or blank text.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


@in_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item.

    Rows that share an id are dropped together. Uncontaminated duplicates are kept, as are rows with
    a null id or a null or empty text. Nothing is dropped if the benchmark is empty.
    """
    return Decontaminator().clean(docs, read_corpus(spark, sf_dir, "benchmark"))


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count.

    Null sources and ids are ordinary values, and every duplicate row counts. Null or blank texts
    have no words and are dropped. Ties are broken by a row hash, so reruns are deterministic.
    """
    return MIXER.mix(docs)


@in_small_batches
def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files to ``output`` (default: a scratch folder) and list their contents.

    Every row is written, including duplicates, with null ids first. A null or empty text yields
    only the end token. A complete dataset already in ``output`` is listed without being rewritten.
    """
    if output and is_dataset_complete(spark, output):
        return read_tokens(spark, output, with_ids=False)
    return round_trip_tokens(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages and return ``doc_id, start, n_tokens, ids_crc32`` for the token files.

    Stage results are checkpointed under ``stages`` in ``output``, which defaults to a scratch
    folder under ``spark.checkpoint.dir``. A rerun on the same input files skips completed stages.
    Raises ``FileExistsError`` if ``output`` contains results for different input files.
    """
    docs, output = read_corpus(spark, sf_dir), output or str(
        scratch_folder(spark, "tokens")
    )
    input_digest = files_digest(docs, read_corpus(spark, sf_dir, "benchmark"))
    stages_dir = SharedPath(spark, output) / "stages"
    if not (stages_dir / input_digest).exists() and (
        stages_dir.exists() or is_dataset_complete(spark, output)
    ):
        raise FileExistsError(f"{output} holds a run on other input files")

    def bind_stage(
        stage_fn: Callable[..., DataFrame],
    ) -> Callable[[DataFrame], DataFrame]:
        extra_args = [output] if stage_fn is write_token_files else []
        return lambda df: stage_fn(spark, df, sf_dir, *extra_args)

    return run_stages(
        docs,
        {name: bind_stage(stage_fn) for name, stage_fn in STAGES},
        stages_dir / input_digest,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token files."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the token files, new or of a stopped run"
    )
    arguments = parser.parse_args()
    with scratch_scope():
        written = run(
            build_session("corpus pipeline"), arguments.tables, arguments.output
        )
        written.agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()
