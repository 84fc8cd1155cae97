"""Ridge regression of a per-review value on product and customer effects.

The model is ``mean + product effect + customer effect``. The ridge penalty shrinks the effects of
products and customers with few reviews towards 0. Unseen products and customers have effect 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.models.customer_blocks import customer_blocks
from shelfloom.plans.joins import skew_join
from shelfloom.plans.staging import stage, stage_with_metrics
from shelfloom.plans.tasks import split_hot_keys
from shelfloom.schema import MAX_RATING, MIN_RATING


@dataclass(frozen=True)
class Effects:
    """A fitted model: ``product_effect`` with ``review_count``, and ``customer_effect``."""

    mean: float
    products: DataFrame
    customers: DataFrame

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the prediction for each row's ``product_asin`` and ``customer_id`` as ``name``."""
        rows = skew_join(
            rows, self.products.drop("review_count"), "product_asin", "left"
        )
        rows = skew_join(rows, self.customers, "customer_id", "left")
        prediction = (
            self.mean + F.zeroifnull("product_effect") + F.zeroifnull("customer_effect")
        )
        return rows.withColumn(name, prediction).drop(
            "product_effect", "customer_effect"
        )


def fit_effects(
    reviews: DataFrame,
    value: Column,
    *,
    ridge: float,
    tolerance: float | None = None,
    default: float = 0.0,
) -> Effects:
    """Fit product and customer effects. The mean is ``default`` if ``reviews`` is empty.

    Customer effects have a closed form given the product effects, so eliminating them leaves one
    linear equation per product. If ``tolerance`` is set, the system is solved to that tolerance by
    preconditioned conjugate gradients. Otherwise a diagonal approximation is used, which takes a
    single pass and predicts almost as well, since any two products share few customers.
    """
    pair_stats = stage_with_metrics(
        reviews.groupBy("product_asin", "customer_id").agg(
            F.count("*").alias("n"), F.sum(value).alias("total")
        ),
        mean=F.try_divide(F.sum("total"), F.sum("n")),
    )
    mean = pair_stats.metrics["mean"] if pair_stats.count else default
    pairs = pair_stats.rows.withColumn("excess", F.col("total") - F.col("n") * mean)
    equations = _build_product_equations(pairs, ridge)
    if tolerance is None:
        diagonal_estimate = F.col("residual") / F.col("diagonal")
        solution = stage(equations.withColumn("product_effect", diagonal_estimate))
    else:
        solution = _solve(pairs, equations, ridge, tolerance)
    products = solution.select("product_asin", "review_count", "product_effect")
    residual_sum = F.sum(F.col("excess") - F.col("n") * F.col("product_effect"))
    customers = (
        skew_join(pairs, products, "product_asin")
        .groupBy("customer_id")
        .agg((residual_sum / (F.sum("n") + ridge)).alias("customer_effect"))
    )
    return Effects(mean, products, customers)


def _build_product_equations(pairs: DataFrame, ridge: float) -> DataFrame:
    """Compute the linear system's right-hand side, diagonal and row sum for each product."""
    customers = pairs.groupBy("customer_id").agg(
        (F.sum("n") + ridge).alias("weight"), F.sum("excess").alias("customer_excess")
    )
    share = F.col("n") / F.col("weight")
    return (
        skew_join(pairs, customers, "customer_id")
        .groupBy("product_asin")
        .agg(
            F.sum("n").alias("review_count"),
            F.sum(F.col("excess") - share * F.col("customer_excess")).alias("residual"),
            (ridge + F.sum(F.col("n") * (1 - share))).alias("diagonal"),
            (ridge + ridge * F.sum(share)).alias("row_sum"),
        )
    )


def _solve(
    pairs: DataFrame, equations: DataFrame, ridge: float, tolerance: float
) -> DataFrame:
    """Solve the system. Only hot-key customers too large for one task are shuffled every step."""
    regular_pairs, hot_pairs = split_hot_keys(
        pairs.select("product_asin", "customer_id", "n"), "customer_id"
    )
    if hot_pairs is not None:
        hot_pairs = stage(hot_pairs)
    matvec = (F.col("review_count") + ridge) * F.col("guess") - F.col("absorbed")
    with customer_blocks(regular_pairs, ridge) as compute_block_corrections:

        def multiply(state: DataFrame) -> DataFrame:
            corrections = compute_block_corrections(state)
            if hot_pairs is not None:
                partial_corrections = corrections.unionByName(
                    _absorbed(hot_pairs, state, ridge)
                )
                corrections = partial_corrections.groupBy("product_asin").agg(
                    F.sum("absorbed").alias("absorbed")
                )
            return (
                state.join(corrections, "product_asin")
                .withColumn("image", matvec)
                .drop("absorbed")
            )

        return _conjugate_gradients(equations, multiply, tolerance)


def _absorbed(pairs: DataFrame, state: DataFrame, ridge: float) -> DataFrame:
    """Compute each product's customer bias correction, ``absorbed``, from the ``guess`` column."""
    customer_bias = (
        skew_join(pairs, state.select("product_asin", "guess"), "product_asin")
        .groupBy("customer_id")
        .agg(
            (F.sum(F.col("n") * F.col("guess")) / (F.sum("n") + ridge)).alias(
                "leniency"
            )
        )
    )
    return (
        skew_join(pairs, customer_bias, "customer_id")
        .groupBy("product_asin")
        .agg(F.sum(F.col("n") * F.col("leniency")).alias("absorbed"))
    )


def _conjugate_gradients(
    equations: DataFrame, multiply: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve for ``product_effect`` with the Chronopoulos-Gear variant, in one pass per iteration.

    ``multiply`` adds the ``image`` column, the product of the system matrix and ``guess``.
    The matrix has a non-negative inverse, so the error in each effect is bounded by the
    largest ratio of a residual to its row sum.
    """
    residual = F.col("residual")
    guess = F.col("guess")
    error_bound = F.zeroifnull(F.max(F.abs(residual) / F.col("row_sum")))
    zeros = dict.fromkeys(
        ["product_effect", "direction", "direction_image"], F.lit(0.0)
    )
    state = stage_with_metrics(equations.withColumns(zeros))
    rows, prev_norm, alpha = state.rows, None, 1.0
    while rows.agg(error_bound).first()[0] > tolerance:
        state = state.replaced_by(
            multiply(rows.withColumn("guess", residual / F.col("diagonal"))),
            norm=F.sum(residual * guess),
            curvature=F.sum(F.col("image") * guess),
        )
        norm = state.metrics["norm"]
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (state.metrics["curvature"] - beta * norm / alpha)
        prev_norm = norm
        direction = guess + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        rows = state.rows.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "product_effect": F.col("product_effect") + alpha * direction,
                "residual": residual - alpha * direction_image,
            }
        )
    return rows


def adjusted_product_ratings(reviews: DataFrame, ridge: float = 5.0) -> DataFrame:
    """Return each product's rating, adjusted for customer bias and low review counts."""
    model = fit_effects(reviews, F.col("rating"), ridge=ridge, tolerance=5e-4)
    adjusted = (model.mean + F.col("product_effect")).alias("adjusted_rating")
    return model.products.select("product_asin", "review_count", adjusted)


def predict_ratings(
    training: DataFrame, rows: DataFrame, ridge: float = 5.0
) -> DataFrame:
    """Add ``predicted_rating`` to ``rows``, using only their product and customer ids."""
    midpoint = (MIN_RATING + MAX_RATING) / 2
    model = fit_effects(training, F.col("rating"), ridge=ridge, default=midpoint)
    rating = _clip_and_round(F.col("predicted_rating"), MIN_RATING, MAX_RATING)
    return model.predict(rows, "predicted_rating").withColumn(
        "predicted_rating", rating
    )


def with_helpful_share(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with valid vote counts and add their ``helpful_share``."""
    valid_reviews = reviews.filter(
        (F.col("votes") > 0) & F.col("helpful").between(0, F.col("votes"))
    )
    return valid_reviews.withColumn("helpful_share", F.try_divide("helpful", "votes"))


def predict_helpful_share(
    training: DataFrame, rows: DataFrame, ridge: float = 10.0
) -> DataFrame:
    """Add ``predicted_share`` to ``rows`` without using their votes.

    The baseline is the mean share per rating, since readers tend to vote positive reviews more
    helpful. Product and customer effects are fitted to the residual.
    """
    voted_reviews = with_helpful_share(training)
    rating_stats = stage_with_metrics(
        voted_reviews.groupBy("rating").agg(
            F.avg("helpful_share").alias("usual"), F.count("*").alias("n")
        ),
        overall=F.try_divide(F.sum(F.col("usual") * F.col("n")), F.sum("n")),
    )
    baseline = F.ifnull(
        "usual", F.lit(rating_stats.metrics["overall"] if rating_stats.count else 0.5)
    )

    def join_baseline(reviews: DataFrame) -> DataFrame:
        return skew_join(reviews, rating_stats.as_lookup().drop("n"), "rating", "left")

    residual = F.col("helpful_share") - baseline
    model = fit_effects(join_baseline(voted_reviews), residual, ridge=ridge)
    share = _clip_and_round(baseline + F.col("surprise"), 0, 1)
    predictions = model.predict(join_baseline(rows), "surprise").withColumn(
        "predicted_share", share
    )
    return predictions.drop("usual", "surprise")


def _clip_and_round(value: Column, low: float, high: float) -> Column:
    """Clip to ``[low, high]`` and round to remove floating-point noise from summation order."""
    return F.round(F.least(F.greatest(value, F.lit(low)), F.lit(high)), 6)
