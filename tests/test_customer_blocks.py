"""Test adjusted ratings computed from customer blocks against the closed-form solution."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from shelfloom.models import customer_blocks, effects
from shelfloom.plans import tasks
from tests.samples import make_dataframe


def test_only_hot_key_customer_is_joined_in_each_iteration(spark, monkeypatch):
    monkeypatch.setattr(customer_blocks, "BLOCK_PAIRS", 400)
    monkeypatch.setattr(tasks, "TASK_ROWS", 200)
    join_inputs = []
    original_absorbed = effects._absorbed
    monkeypatch.setattr(
        effects,
        "_absorbed",
        lambda *args: join_inputs.append(args[0]) or original_absorbed(*args),
    )
    rng = Random(2)
    pairs = [(rng.randrange(40), rng.randrange(1, 300)) for _ in range(1200)]
    pairs += [(product, 0) for product in range(700)]
    ratings = np.array([rng.randint(1, 5) for _ in pairs])
    design = np.zeros((len(pairs), 1000))
    for row, (product, customer) in enumerate(pairs):
        design[row, [product, 700 + customer]] = 1
    mean = ratings.mean()
    expected = mean + np.linalg.solve(
        design.T @ design + 5 * np.eye(1000), (ratings - mean) @ design
    )

    reviews = [
        (f"P{p}", f"C{c}", int(rating)) for (p, c), rating in zip(pairs, ratings)
    ]
    df = make_dataframe(
        spark, reviews, product_asin="string", customer_id="string", rating="int"
    )
    actual = {
        asin: value for asin, _, value in effects.adjusted_product_ratings(df).collect()
    }
    assert actual == pytest.approx({f"P{p}": expected[p] for p in range(700)}, abs=5e-4)
    assert {row.customer_id for row in join_inputs[0].collect()} == {"C0"}
