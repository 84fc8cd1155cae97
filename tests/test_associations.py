"""Test that frequent itemset mining scans all baskets for pairs but not for larger itemsets."""

from __future__ import annotations

from itertools import combinations

from shelfloom.operators import associations
from tests.samples import make_dataframe
from tests.support import assert_same_rows


def test_larger_itemsets_are_built_from_previous_level_baskets(spark, monkeypatch):
    input_files = []
    output_files = []
    stage_bulky = associations.stage_bulky

    def stage_spy(df):
        staged_df = stage_bulky(df)
        input_files.append(set(df.inputFiles()))
        output_files.append(set(staged_df.inputFiles()))
        return staged_df

    monkeypatch.setattr(associations, "stage_bulky", stage_spy)
    reviews = [(asin, f"C{n}") for n in range(10) for asin in "ABC"]
    reviews_df = make_dataframe(
        spark, reviews, product_asin="string", customer_id="string"
    )
    actual = associations.frequent_sets(reviews_df).collect()
    expected = [
        (itemset, 10) for size in (1, 2, 3) for itemset in combinations("ABC", size)
    ]
    assert_same_rows([(tuple(asins), support) for asins, support in actual], expected)
    assert [bool(files & output_files[1]) for files in input_files[2:]] == [True, False]
