"""Tests comparing scan-based and indexed title search against a reference matcher."""

from __future__ import annotations

import re
import time
from random import Random

import pytest

from shelfloom import schema
from shelfloom.operators import lookups
from tests.samples import EDGE_CASE_TITLES, frame, product
from tests.support import assert_same_rows


@pytest.fixture(params=[1000, 0], ids=["scan", "index"])
def search(spark, monkeypatch, request):
    monkeypatch.setattr(lookups, "MAX_SCANNED_SEARCHES", request.param)

    def run_search(patterns: list[str], titles: list[str]) -> list[tuple[int, int]]:
        lookup_rows = [
            (lookup_id, None, None, pattern)
            for lookup_id, pattern in enumerate(patterns)
        ]
        product_rows = [
            product(str(index), title=title) for index, title in enumerate(titles)
        ]
        matches_df = lookups.find_by_title(
            frame(spark, schema.PRODUCT_LOOKUPS, lookup_rows),
            frame(spark, schema.PRODUCTS, product_rows),
        )
        return [(row.lookup_id, int(row.asin)) for row in matches_df.collect()]

    return run_search


def matches_title(pattern: str, title: str) -> bool:
    tokens = re.findall(r"(?s)\\.|.", f"%{pattern}%".lower())
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return re.fullmatch(regex, title.lower(), re.DOTALL) is not None


def test_random_patterns(search):
    rng, alphabet = Random(1), "aaabBÉ😀%_\\.$(\n"

    def make_random_strings(count: int, max_length: int) -> list[str]:
        lengths = rng.choices(range(1, max_length + 1), k=count)
        return ["".join(rng.choices(alphabet, k=length)) for length in lengths]

    patterns = [
        *make_random_strings(300, 6),
        "%",
        "_",
        "________",
        "plain",
        "école жук",
        "in \\",
    ]
    titles = [*make_random_strings(200, 14), *EDGE_CASE_TITLES]
    expected = [
        (i, j)
        for i, pattern in enumerate(patterns)
        for j, title in enumerate(titles)
        if matches_title(pattern, title)
    ]
    assert_same_rows(search(patterns, titles), expected)


def test_wildcards_do_not_backtrack(search):
    start_time = time.monotonic()
    assert search(["b%b%b%a", "b%" * 30 + "c"], ["b" * 4000, "b" * 4000 + "a"]) == [
        (0, 1)
    ]
    assert time.monotonic() - start_time < 60


def test_wildcard_only_patterns(search):
    assert_same_rows(
        search(["%", "_%_"], ["", "a", "😀😀"]), [(0, 0), (0, 1), (0, 2), (1, 2)]
    )
