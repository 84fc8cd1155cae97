"""Compression-based language identification.

Each language has a zstandard raw-content dictionary made of sample text. A text is split into
chunks and assigned the language whose dictionary gives the smallest total compressed size. The
prediction is rejected if the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.batches import counts_to_offsets, make_text_udf
from shelfloom.plans.ordering import top_k
from shelfloom.plans.staging import scratch_scope, stage_with_metrics

UNDETERMINED = "und"

# Without chunking, a long text would mostly match itself and mask the effect of the dictionary.
_CHUNK_BYTES = 2048
# Chunks that barely compress are stored raw. Padding makes them compress, so every match counts.
_PADDING = bytes(32)

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_CONTROL_TO_SPACE = bytes(max(byte, 0x20) for byte in range(256))
_NON_LETTER_BYTES = bytes(byte for byte in range(0x21, 0x80) if not chr(byte).isalpha())


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language. Ties go to the language listed first."""

    dictionaries: dict[str, bytes]

    def predict(self, text: Column | str, min_margin: float = 0.02) -> Column:
        """Classify each full text and return a struct of ``lang_pred``, ``score`` and ``rejected``.

        ``score`` (0 to 1) is the fraction of bytes the best dictionary saves over the second best,
        or over no dictionary for a single-language model. Below ``min_margin``, the prediction is
        ``rejected`` and ``lang_pred`` is unreliable. If the text is null or has no letters, or the
        model has no languages, the result is ``und`` with score 0 and is rejected.
        """
        return make_text_udf(lambda: self._classifier(min_margin), _PREDICTION_SCHEMA)(
            text
        )

    def _classifier(self, min_margin: float) -> Callable[[pa.Array], pa.Array]:
        num_languages = len(self.dictionaries)
        labels = pa.array([*self.dictionaries, UNDETERMINED])
        contents = [*self.dictionaries.values(), b"", b""][: max(num_languages, 2)]
        compressors = [_build_compressor(content).compress for content in contents]

        def classify(texts: pa.Array) -> pa.Array:
            chunks = [_pieces(text) for text in _normalize_texts(texts)]
            chunk_sizes = [
                [len(compress(chunk)) for chunk in chain(*chunks)]
                for compress in compressors
            ]
            sizes = np.add.reduceat(
                chunk_sizes, counts_to_offsets([*map(len, chunks)])[:-1], axis=1
            )
            best_idx = sizes[: max(num_languages, 1)].argmin(axis=0)
            best_size = sizes[best_idx, np.arange(len(texts))]
            runner_up_size = np.sort(sizes, axis=0)[1]
            letter_mask = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            is_classifiable = letter_mask.to_numpy(zero_copy_only=False) & (
                num_languages > 0
            )
            score = np.where(is_classifiable, 1 - best_size / runner_up_size, 0.0)
            language = labels.take(np.where(is_classifiable, best_idx, num_languages))
            fields = [language, score, ~is_classifiable | (score < min_margin)]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "rejected"]
            )

        return classify


def has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    sample_documents: int = 512,
    dictionary_bytes: int = 1 << 18,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``sample_documents`` texts per language.

    Sampling takes the distinct texts with the smallest hashes, so it is unaffected by duplicates
    and row order. An excerpt is taken from the middle of each text, where boilerplate is least
    common. ``dictionary_bytes`` is split evenly among a language's excerpts, and space unused by
    short ones is redistributed, up to four times the even share. Every sampled text is therefore
    represented in the dictionary.

    Rows with a null ``lang`` or no letters are skipped, and empty input gives a model with no
    languages. Languages are ordered by descending text count. Raises ``ValueError`` if there are
    more than ``max_languages``.
    """
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & has_letter("text"))
    hashed_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    excerpt_length = max(4 * dictionary_bytes // sample_documents, 1)
    excerpt_start = (
        F.greatest(((F.length("text") - excerpt_length) / 2).cast("int"), F.lit(0)) + 1
    )
    with scratch_scope():
        hashes = stage_with_metrics(hashed_docs.select("lang", "draw").distinct()).rows
        language_counts = (
            hashes.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        languages = [row.lang for row in language_counts.take(max_languages + 1)]
        if len(languages) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        sample = top_k(
            hashes, sample_documents, within=["lang"], order=["draw"], rank="place"
        )
        excerpts = (
            hashed_docs.join(stage_with_metrics(sample).as_lookup(), ["lang", "draw"])
            .groupBy("lang", "place")
            .agg(
                F.min(F.substring("text", excerpt_start, excerpt_length)).alias(
                    "excerpt"
                )
            )
            .toArrow()
            .sort_by("place")
        )

    def build_dictionary(language: str) -> bytes:
        language_excerpts = excerpts.filter(pc.field("lang") == language)[
            "excerpt"
        ].combine_chunks()
        return b"".join(
            _truncate_to_budget(_normalize_texts(language_excerpts), dictionary_bytes)
        )

    return LanguageModel(
        {language: build_dictionary(language) for language in languages}
    )


def _truncate_to_budget(excerpts: list[bytes], byte_budget: int) -> list[bytes]:
    """Truncate the longest ``excerpts`` evenly so that the total size fits ``byte_budget``."""
    truncated = list(excerpts)
    for num_processed, idx in enumerate(
        np.argsort([*map(len, excerpts)], kind="stable")
    ):
        truncated[idx] = excerpts[idx][: byte_budget // (len(excerpts) - num_processed)]
        byte_budget -= len(truncated[idx])
    return truncated


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and strip ASCII digits and punctuation, which carry no language signal."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [
        b" %b " % text.translate(_CONTROL_TO_SPACE, _NON_LETTER_BYTES)
        for text in lowercased
    ]


def _pieces(text: bytes) -> list[bytes]:
    offsets = range(0, len(text), _CHUNK_BYTES)
    return [
        _PADDING + text[offset : offset + _CHUNK_BYTES] + _PADDING for offset in offsets
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Lazy matching with a 5-byte minimum separates languages better than faster or slower settings.
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=5,
        search_log=4,
        window_log=22,
        hash_log=18,
        chain_log=18,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
