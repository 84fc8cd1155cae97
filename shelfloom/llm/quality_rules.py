"""Threshold-based text quality rules, compiled to native Spark expressions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. The whole job is one
projection over the scan, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.words import WORD

# The most common function words in each language.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it of on or that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


@dataclass(frozen=True)
class QualityRule:
    """Require ``count / per``, or ``count`` if ``per`` is unset, to lie in ``[low, high]``.

    ``count`` and ``per`` name output columns of ``apply_rules``. The rule passes when ``per`` is
    below ``min_per``, because the sample is too small for a meaningful ratio.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_per: int = 1

    def broken(self) -> Column:
        denominator = F.col(self.per) if self.per else F.lit(1)
        ratio = F.try_divide(self.count, denominator)
        below_min = F.lit(False) if self.low is None else ratio < self.low
        above_max = F.lit(False) if self.high is None else ratio > self.high
        return (denominator >= self.min_per) & (below_min | above_max)


BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", high=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", low=2.5, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", low=0.05, min_per=50),
    QualityRule("shouting", "n_capitals", "word_chars", high=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.3, min_per=4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, min_per=4),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3, min_per=4),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute statistics for each ``text`` and evaluate ``rules`` against them.

    The default ``stop_words`` cover four languages. Clean text of 50 or more words in any other
    language fails ``few_stop_words`` unless its stop words are passed or that rule is omitted.

    Returns one row per input row, including duplicates, with the ``carry`` columns,
    ``failed_rules`` in rule order, ``kept``, and the following counts:

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>`` and in A-Z, respectively
    - ``n_stop_words``: words in ``stop_words``, in lower, title or upper case
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end in an ellipsis

    Null text is treated as empty, so all its counts are 0.
    """
    text = F.ifnull("text", F.lit(""))
    stop_word_variants = sorted(
        {case(w) for w in stop_words for case in (str.lower, str.title, str.upper)}
    )
    # Splitting on a single literal character is faster than matching every word with a regex.
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    stats = _let(
        words,
        lambda w: _let(
            lines, lambda ls: _compute_text_stats(text, w, ls, stop_word_variants)
        ),
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.broken(), rule.name) for rule in rules))
    )
    # ``inline`` blocks predicate pushdown, so a later ``where("kept")`` won't recompute the stats.
    return docs.select(*carry, F.inline(F.array(stats))).withColumns(
        {
            "failed_rules": failed_rules.cast("array<string>"),
            "kept": F.size(failed_rules) == 0,
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and its nested lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def _compute_text_stats(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, f"[{char_class}]", "")
        )

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_capitals": count_chars("A-Z"),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(*stop_words))),
        "n_repeat_words": _count_repeated_words(words, 5),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n).

    Most texts have no repeats and exit early because their n-gram hashes are distinct. Otherwise,
    n-grams with duplicate hashes are compared as strings, so collisions do not affect the result.
    """

    def count_covered_words(hashes: Column) -> Column:
        def get_ngram(pos: Column) -> Column:
            ngram = F.array_join(F.slice(words, pos + 1, ngram_size), " ")
            return F.struct(ngram.alias("run"), pos.alias("at"))

        candidates = F.transform(_find_duplicate_hash_positions(hashes), get_ngram)
        starts = F.sort_array(
            _find_duplicate_entries(candidates, lambda entry: entry.run).at
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, _let(starts, lambda s: _union_length(s, ngram_size))
        ).otherwise(0)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _let(
        _let(word_hashes, lambda hashes: _hash_ngrams(hashes, ngram_size)),
        count_covered_words,
    )


def _hash_ngrams(word_hashes: Column, ngram_size: int) -> Column:
    def combine_hashes(first_hash: Column, pos: Column) -> Column:
        shifted = (
            F.shiftleft(word_hashes[pos + offset], offset)
            for offset in range(1, ngram_size)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted, first_hash)

    num_ngrams = F.greatest(F.size(word_hashes) - (ngram_size - 1), F.lit(0))
    return F.transform(F.slice(word_hashes, 1, num_ngrams), combine_hashes)


def _find_duplicate_hash_positions(hashes: Column) -> Column:
    """Return positions of duplicate hashes, packing hash and position into one long for sorting."""
    packed = F.transform(
        hashes, lambda hash_value, pos: F.shiftleft(hash_value, 32) + pos
    )
    duplicates = _find_duplicate_entries(packed, lambda entry: F.shiftright(entry, 32))
    return F.transform(
        duplicates, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``entries`` with a duplicate ``key``. Entries must naturally sort by that key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def has_equal_neighbour(entry: Column, pos: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, pos - 1)), key(F.get(sorted_entries, pos + 1))
            )

        return F.filter(sorted_entries, has_equal_neighbour)

    return _let(F.sort_array(entries), filter_duplicates)


def _union_length(starts: Column, width: int) -> Column:
    disjoint_lengths = F.transform(
        starts, lambda s, pos: F.least(F.get(starts, pos + 1) - s, F.lit(width))
    )
    return F.aggregate(disjoint_lengths, F.lit(0), lambda total, length: total + length)
