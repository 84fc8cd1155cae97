"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shelfloom import schema
from shelfloom.models import product_group, rings
from tests.samples import frame, make_dataframe
from tests.support import assert_same_rows, connect_duckdb, sample_dir

TRAIN_DATE_FILTER = "review_date < DATE '2021-01-01'"


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def ask(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda sql: connection.execute(sql).fetchall()


def compute_relative_rmse(rows: list, baseline: float) -> float:
    """Return the RMSE of ``(id, actual, predicted)`` rows relative to a constant baseline's."""
    _, actual, predicted = np.array(rows, dtype=float).T
    return float(
        np.sqrt(np.mean((actual - predicted) ** 2) / np.mean((actual - baseline) ** 2))
    )


def build_ranked_lists(rows: list) -> dict[str, list]:
    items_by_owner = defaultdict(list)
    for owner, rank, item in sorted(rows):
        items_by_owner[owner].append(item)
        assert rank == len(set(items_by_owner[owner]))
    return items_by_owner


def listed(spark, items_by_key: dict, key_column: str):
    rows = [(key, item) for key, items in items_by_key.items() for item in items]
    return make_dataframe(spark, rows, **{key_column: "string", "item": "string"})


def relabel_held_out_groups(tables: dict) -> dict:
    rows = tables[schema.PRODUCTS]
    return {
        schema.PRODUCTS: [
            (*r[:3], "Other", *r[4:]) if r[0] % 5 == 0 else r for r in rows
        ]
    }


def link_all_held_out_pairs(tables: dict) -> dict:
    ids = [row[:2] for row in tables[schema.PRODUCTS]]
    held_out = {
        (a, b)
        for (id_a, a), (id_b, b) in combinations(ids, 2)
        if (id_a + id_b) % 10 == 0
    }
    return {
        schema.RELATED_PRODUCTS: sorted(held_out.union(tables[schema.RELATED_PRODUCTS]))
    }


def test_out_of_vocabulary_title_falls_back_to_majority_class(spark):
    train_rows = [
        ("piano songs", "Music"),
        ("river guide", ""),
        ("river maps", ""),
        ("?", ""),
    ]
    unlabelled_df = make_dataframe(
        spark, [("PIANO",), ("unseen",), ("",)], title="string"
    )
    predictions = product_group.predict_group(
        make_dataframe(spark, train_rows, title="string", group_name="string"),
        unlabelled_df,
    )
    assert_same_rows(predictions, [("PIANO", "Music"), ("unseen", ""), ("", "")])


def test_detects_injected_rings_but_not_review_bursts_or_heavy_reviewers(spark):
    """Use synthetic data: random reviews, bursts, and rings, half with camouflage reviews."""
    rng, start_date = Random(5), date(2020, 1, 1)

    def generate_events(customer: str, count: int) -> list[tuple]:
        return [
            (f"P{rng.randrange(600)}", customer, rng.randint(3, 5), rng.randrange(1800))
            for _ in range(count)
        ]

    events = [
        e
        for n in range(1500)
        for e in generate_events(f"C{n}", rng.choice([1, 2, 5, 40]))
    ]
    for burst_product in range(100, 110):
        events += [
            (f"P{burst_product}", f"C{n}", 1, 500) for n in rng.sample(range(1500), 30)
        ]
    for reviewer in ("BUSY1", "BUSY2", "BUSY3"):
        events += [
            (f"P{p}", reviewer, 1, 10 * p) for p in range(0, 24, 3)
        ] + generate_events(reviewer, 2500)
    injected_rings = [{f"R{ring}-{n}" for n in range(4 + ring)} for ring in range(6)]
    for ring, members in enumerate(injected_rings):
        for member in sorted(members):
            targets = range(4 * ring, 4 * ring + 4)
            events += [(f"P{p}", member, 1, 10 * p + rng.randrange(3)) for p in targets]
            events += generate_events(member, 50 * (ring % 2))

    reviews = [
        (n, *e[:3], start_date + timedelta(e[3]), 0, 0) for n, e in enumerate(events)
    ]
    rows = rings.detect_review_rings(frame(spark, schema.REVIEWS, reviews)).collect()
    detected_rings = defaultdict(set)
    for row in rows:
        detected_rings[row.ring_id].add(row.customer_id)
    # Precision and recall are both 1, and every member is assigned to the correct ring.
    assert sorted(map(sorted, detected_rings.values())) == sorted(
        map(sorted, injected_rings)
    )
    assert all(row.rating_shift < 0 and row.ring_products == 4 for row in rows)
