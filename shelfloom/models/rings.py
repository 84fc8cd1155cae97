"""Detect review rings: customers who give the same products the same rating at the same time.

A *wave* is a burst of days on which a product receives one rating far above its baseline rate.
A ring takes part in waves repeatedly, across several products; a burst on one product is not a ring.
Active reviewers appear in some waves by chance, so membership is tested against the count expected
from a customer's activity. Customers are only joined to waves, never to each other, so the cost
stays linear regardless of wave or ring size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.plans.components import connected_components
from shelfloom.plans.joins import skew_join
from shelfloom.plans.staging import Staged, stage, stage_with_metrics

_DAY_KEY = ["product_asin", "rating", "review_date"]


def detect_review_rings(
    reviews: DataFrame,
    *,
    min_members: int = 3,
    min_products: int = 3,
    false_alarms: float = 1.0,
) -> DataFrame:
    """Return one row per ring and member, with ring statistics and its effect on mean ratings.

    A ring's id is its first wave. ``surprise`` is the negative log probability that an equally
    active customer appears in that many of its waves by chance. The membership threshold is set so
    that only ``false_alarms`` customers are expected to pass by chance. ``rating_shift`` is the
    ring's largest change to a product's mean rating, or null if nobody else reviewed its products.
    """
    burst_days = stage_with_metrics(find_burst_days(reviews, min_members)).as_lookup()
    burst_reviews = stage(
        skew_join(reviews, burst_days, _DAY_KEY)
        .groupBy("customer_id", "wave", *_DAY_KEY)
        .count()
    )
    activity = stage_with_metrics(
        reviews.groupBy("customer_id").count(), reviews=F.sum("count")
    )
    final_threshold = math.log(max(activity.count, 1) / false_alarms)

    participations = burst_reviews.select(
        "customer_id", "wave", "product_asin"
    ).distinct()
    rings = _score_rings(participations, activity, min_members, min_products)
    # Chance participants merge unrelated rings and distort scores, so prune the lowest scores first.
    for threshold in (final_threshold / 4, final_threshold / 2, final_threshold):
        while rings.count and rings.metrics["least"] < threshold:
            significant = rings.rows.filter(F.col("surprise") >= threshold).select(
                *participations.columns
            )
            rings = _score_rings(significant, activity, min_members, min_products)
    members = rings.rows.select("ring_id", "customer_id", "surprise").distinct()
    ring_reviews = burst_reviews.join(rings.rows, participations.columns)
    return skew_join(members, _summarize_rings(ring_reviews, reviews), "ring_id")


def find_burst_days(
    reviews: DataFrame,
    min_reviews: int,
    window_days: int = 3,
    baseline_days: int = 90,
    burst_factor: float = 5,
) -> DataFrame:
    """Return ``product_asin, rating, review_date, wave`` for each day that belongs to a wave.

    A day qualifies if, within ``window_days`` of it, the rating was given at least ``min_reviews``
    times and at ``burst_factor`` times its rate on the other days within ``baseline_days``. Window
    functions run on counts pre-aggregated by product, rating and day.
    """
    day_window = Window.partitionBy("product_asin", "rating").orderBy("day")
    short_window_count = F.sum("count").over(
        day_window.rangeBetween(-window_days, window_days)
    )
    long_window_count = F.sum("count").over(
        day_window.rangeBetween(-baseline_days, baseline_days)
    )
    expected_count = (
        (F.col("around") - F.col("near"))
        * (2 * window_days + 1)
        / (2 * (baseline_days - window_days))
    )
    continues_wave = F.col("day") - F.lag("day").over(day_window) <= window_days
    wave_start = F.max(F.when(F.col("starts"), F.col("review_date"))).over(day_window)
    return (
        reviews.groupBy(*_DAY_KEY)
        .count()
        .withColumn("day", F.unix_date("review_date"))
        .withColumns({"near": short_window_count, "around": long_window_count})
        .filter(
            F.col("near")
            >= F.greatest(F.lit(min_reviews), expected_count * burst_factor)
        )
        .withColumn("starts", ~continues_wave.eqNullSafe(True))
        .withColumn("wave", F.concat_ws("/", wave_start, "product_asin", "rating"))
        .select(*_DAY_KEY, "wave")
    )


def _score_rings(
    participations: DataFrame, activity: Staged, min_members: int, min_products: int
) -> Staged:
    """Keep waves with at least ``min_members`` repeat participants; add ring id and surprise.

    A repeat participant appears in such waves on at least ``min_products`` products. Dropping a
    wave can disqualify a customer and vice versa, so both are pruned until convergence. Waves that
    share a participant form one ring.
    """
    core = stage_with_metrics(participations)
    previous_count = None
    while core.count not in (0, previous_count):
        repeat_participations = _filter_by_distinct_count(
            core.rows, "customer_id", min_products, "product_asin"
        )
        previous_count = core.count
        core = core.replaced_by(
            _filter_by_distinct_count(
                repeat_participations, "wave", min_members, "customer_id"
            )
        )
    first_waves = core.rows.groupBy("customer_id").agg(
        F.min("wave").alias("first_wave")
    )
    edges = (
        skew_join(core.rows, first_waves, "customer_id")
        .select("wave", "first_wave")
        .distinct()
    )
    rings = connected_components(edges).toDF("wave", "ring_id")
    with_ring_id = skew_join(core.rows, rings, "wave", "left")
    with_ring_id = stage(
        with_ring_id.withColumn("ring_id", F.ifnull("ring_id", "wave"))
    )

    review_share = F.count("*") / activity.metrics["reviews"]
    ring_shares = with_ring_id.groupBy("ring_id").agg(review_share.alias("share"))
    wave_counts = with_ring_id.groupBy("ring_id", "customer_id").agg(
        F.count("*").alias("rides")
    )
    surprise = _poisson_surprise(F.col("rides"), F.col("share") * F.col("count"))
    scores = skew_join(
        wave_counts.join(activity.rows, "customer_id"), ring_shares, "ring_id"
    ).select("customer_id", F.round(surprise, 4).alias("surprise"))
    return stage_with_metrics(
        skew_join(with_ring_id, scores, "customer_id"), least=F.min("surprise")
    )


def _poisson_surprise(observed: Column, expected: Column) -> Column:
    """Approximate the Poisson ``-log P(X >= observed)`` with Stirling and a geometric tail bound."""
    neg_log_pmf = (
        observed * F.log(observed / expected)
        - observed
        + expected
        + F.log(2 * math.pi * observed) / 2
    )
    return F.when(
        observed > expected, neg_log_pmf + F.log1p(-expected / (observed + 1))
    ).otherwise(0.0)


def _filter_by_distinct_count(
    df: DataFrame, key: str, min_count: int, value_column: str
) -> DataFrame:
    """Keep rows whose ``key`` has at least ``min_count`` distinct values of ``value_column``."""
    counts = df.groupBy(key).agg(F.count_distinct(value_column).alias("values"))
    return skew_join(df, counts.filter(F.col("values") >= min_count), key, "left_semi")


def _summarize_rings(ring_reviews: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each ring's member, product and review counts, date range and largest rating shift."""
    product_totals = reviews.groupBy("product_asin").agg(
        F.count("*").alias("all_count"), F.sum("rating").alias("all_sum")
    )
    ring_product_totals = ring_reviews.groupBy("ring_id", "product_asin").agg(
        F.sum("count").alias("own_count"),
        F.sum(F.col("count") * F.col("rating")).alias("own_sum"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
    mean_without_ring = F.try_divide(
        F.col("all_sum") - F.col("own_sum"), F.col("all_count") - F.col("own_count")
    )
    shift = F.round(F.col("all_sum") / F.col("all_count") - mean_without_ring, 4)
    largest_shift = F.max(F.struct(F.abs(shift).alias("size"), shift.alias("shift")))[
        "shift"
    ]
    ring_stats = (
        skew_join(ring_product_totals, product_totals, "product_asin")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_products"),
            F.sum("own_count").alias("ring_reviews"),
            F.min("first_review").alias("first_review"),
            F.max("last_review").alias("last_review"),
            largest_shift.alias("rating_shift"),
        )
    )
    ring_sizes = ring_reviews.groupBy("ring_id").agg(
        F.count_distinct("customer_id").alias("ring_size")
    )
    return ring_sizes.join(ring_stats, "ring_id")
