"""Predict a product's group from the words in its title using multinomial naive Bayes.

The model is a table of word counts and prediction is a join, so neither the vocabulary nor the
set of groups has to fit in one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.joins import skew_join
from shelfloom.plans.ordering import top_k
from shelfloom.plans.staging import stage


def _words(title_col: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(title_col), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def predict_group(
    training: DataFrame, products: DataFrame, smoothing: float = 0.3
) -> DataFrame:
    """Add ``predicted_group`` to ``products`` using a model fitted on the ``training`` titles.

    A group is a candidate if its training titles share a word with the product's title. Titles
    with only out-of-vocabulary words fall back to the largest group.
    """
    word_counts = stage(
        training.select("group_name", F.explode(_words("title")).alias("word"))
        .groupBy("group_name", "word")
        .count()
    )
    vocabulary = word_counts.select("word").distinct()
    group_stats = stage(
        training.groupBy("group_name").agg(
            F.count("*").alias("titles"), F.sum(F.size(_words("title"))).alias("words")
        )
    )
    largest_group = group_stats.orderBy(F.desc("titles"), "group_name").first()

    # Key by title hash so duplicates are scored once and word rows do not carry the full title.
    keyed_products = products.withColumn("digest", F.unhex(F.md5("title")))
    words = keyed_products.select(
        "digest", F.explode(_words("title")).alias("word")
    ).distinct()
    in_vocab_counts = (
        skew_join(words, vocabulary, "word")
        .groupBy("digest")
        .agg(F.count("*").alias("known"))
    )
    partial_scores = (
        skew_join(words, word_counts, "word")
        .groupBy("digest", "group_name")
        .agg(F.sum(F.log1p(F.col("count") / smoothing)).alias("evidence"))
    )
    log_normalizer = F.log(F.col("words") / smoothing + vocabulary.count())
    score = F.log("titles") + F.col("evidence") - F.col("known") * log_normalizer
    candidates = skew_join(partial_scores, group_stats, "group_name").join(
        in_vocab_counts, "digest"
    )
    order = [score.cast("float").desc(), "group_name"]
    predictions = top_k(
        candidates, 1, within=["digest"], order=order, rank="place"
    ).select("digest", F.col("group_name").alias("predicted_group"))
    predicted_group = F.ifnull(
        "predicted_group", F.lit(largest_group.group_name if largest_group else None)
    )
    joined = skew_join(keyed_products, predictions, "digest", "left")
    return joined.withColumn("predicted_group", predicted_group).drop("digest")
