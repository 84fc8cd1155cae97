"""Filter URLs by explicit rules, falling back to host reputation.

Reputation is an empirical Bayes estimate. The bad-page rate is beta-binomial at three levels: a
suffix is shrunk towards the whole crawl, a registered domain towards its suffix, and a host towards
its domain. Prior strength is estimated per level by the method of moments over all labelled pages.
A host is blocked only if its posterior lower bound exceeds the threshold, so a small sample alone
does not block a host, while a new host on a known bad domain inherits the domain's reputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.llm.hosts import (
    ascii_lower,
    host_suffixes,
    label_count,
    split_url,
    with_domains,
)
from shelfloom.plans.joins import skew_join
from shelfloom.plans.staging import stage, stage_with_metrics

LEVELS = ("suffix", "domain", "host")

# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
_DEFAULT_STRENGTH = 10.0
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0


class UrlRule(NamedTuple):
    """Applies ``verdict`` to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def compute_host_reputation(
    outcomes: DataFrame, *, confidence: float = 0.95, suffixes: DataFrame | None = None
) -> DataFrame:
    """Compute ``host, domain, suffix, labelled, bad_rate, bad_rate_low`` from ``url, bad`` rows.

    A null ``bad`` marks an unlabelled page; a host with no labels inherits its domain's rate.
    Rows are not deduplicated. ``bad_rate`` is the posterior mean, and ``bad_rate_low`` is the
    one-sided Wilson lower bound at ``confidence``, which approximates the beta quantile.
    ``suffixes`` is a public suffix table in the format ``with_domains`` expects.
    """
    host, _ = split_url("url")
    counts = outcomes.groupBy(host).agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("k")
    )
    hosts = stage(with_domains(stage(counts), suffixes))
    n, k = hosts.agg(F.zeroifnull(F.sum("n")), F.zeroifnull(F.sum("k"))).first()

    posterior = None
    sums = [F.sum(name).alias(name) for name in "nk"]
    for depth in range(len(LEVELS)):
        nodes = hosts.groupBy(*LEVELS[: depth + 1]).agg(*sums)
        if posterior is None:
            nodes = nodes.withColumns(
                {"prior": F.lit((k + 0.5) / (n + 1)), "kin": F.lit(n)}
            )
        else:
            parents = posterior.select(*LEVELS[:depth], "bad_rate", "n")
            nodes = skew_join(
                nodes, parents.toDF(*LEVELS[:depth], "prior", "kin"), LEVELS[:depth]
            )
        nodes = stage(nodes)
        prior_strength = _estimate_prior_strength(nodes)
        effective_total = F.col("n") + prior_strength
        effective_bad = F.col("k") + prior_strength * F.col("prior")
        posterior = nodes.withColumn("bad_rate", effective_bad / effective_total)

    lower_bound = _wilson_lower_bound(
        F.col("bad_rate"), effective_total, NormalDist().inv_cdf(confidence)
    )
    labelled = F.col("n").alias("labelled")
    return posterior.select(
        *reversed(LEVELS), labelled, "bad_rate", lower_bound.alias("bad_rate_low")
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame | Sequence[UrlRule] = (),
    *,
    suffixes: DataFrame | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, bad_rate, bad_rate_low`` for every page.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``url`` and ``bad`` for labelled pages,
    which need not appear in ``pages``. ``rules`` is a list of ``UrlRule`` or a DataFrame of any
    size with the same fields. The longest matching rule takes precedence, with ties going to the
    longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is
    ``block`` when the host's ``bad_rate_low`` exceeds ``max_bad_rate``, otherwise ``allow``.

    URLs that are null or lack ``://`` are grouped under the empty host. A null rule path is
    treated as empty, and rules with a null host or verdict are ignored. Duplicate rows are
    preserved. If ``outcomes`` is empty, only rules can block a page.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean"))
    all_outcomes = outcomes.select("url", "bad").union(unlabelled)
    reputation = compute_host_reputation(
        all_outcomes, confidence=confidence, suffixes=suffixes
    )
    rates = stage_with_metrics(reputation.select("host", "bad_rate", "bad_rate_low"))
    urls = pages.select("page_id", *split_url("url"))
    rule_matches = stage_with_metrics(
        _match_url_rules(
            urls, rates.rows, _rules_to_dataframe(pages.sparkSession, rules)
        )
    )
    fallback_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    urls_with_rates = skew_join(urls, rates.as_lookup(), "host", "left")
    return skew_join(
        urls_with_rates, rule_matches.as_lookup(), ["host", "path"], "left"
    ).select(
        *(
            "page_id",
            "host",
            "path",
            "rule",
            F.ifnull("verdict", fallback_verdict).alias("verdict"),
        ),
        *("bad_rate", "bad_rate_low"),
    )


def _rules_to_dataframe(
    spark: SparkSession, rules: DataFrame | Sequence[UrlRule]
) -> DataFrame:
    if isinstance(rules, DataFrame):
        return rules
    schema = pa.schema(dict.fromkeys(UrlRule._fields, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([r._asdict() for r in rules], schema)
    )


def _match_url_rules(urls: DataFrame, hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host, path, rule, verdict`` for each distinct URL that matches a rule.

    Uses only equi-joins. Each host is joined once to its suffixes that have rules and their path
    lengths. Each URL then needs one prefix lookup per length, regardless of the number of rules.
    """
    keys = ascii_lower("host").alias("ending"), F.ifnull("path", F.lit("")).alias(
        "prefix"
    )
    deduplicated_rules = (
        rules.dropna(subset=["host", "verdict"]).groupBy(*keys).agg(F.max("verdict"))
    )
    staged_rules = stage_with_metrics(
        deduplicated_rules.toDF("ending", "prefix", "verdict"),
        labels=F.max(label_count("ending")),
    )
    prefix_lengths = staged_rules.rows.groupBy("ending").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    suffix = F.explode(
        host_suffixes("host", staged_rules.metrics["labels"] or 1)
    ).alias("ending")
    matched_hosts = stage_with_metrics(
        skew_join(hosts.select("host", suffix), prefix_lengths, "ending")
    )

    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    candidates = skew_join(urls, matched_hosts.as_lookup(), "host").withColumn(
        "prefix", F.explode(prefixes)
    )
    rule = F.concat("ending", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("ending"), rule.alias("rule"), "verdict"
    )
    return (
        skew_join(candidates, staged_rules.as_lookup(), ["ending", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("deciding"))
        .select("host", "path", "deciding.rule", "deciding.verdict")
    )


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the concentration of a level's beta prior.

    With ``rho = 1 / (strength + 1)``, a node's squared Pearson residual against its parent has
    mean ``1 + (n - 1) * rho``, scaled down by the node's own share of that parent. Large nodes
    get about equal weight so that a single large host cannot dominate the prior.
    """
    n, prior = F.col("n"), F.col("prior")
    squared_residual = (F.col("k") - n * prior) ** 2 / (n * prior * (1 - prior))
    sibling_share = 1 - n / F.col("kin")
    weight = (n - 1) / n / n
    excess_variance, scale = (
        nodes.filter((n > 0) & (n < F.col("kin")))
        .agg(
            F.sum(weight * (squared_residual - sibling_share)),
            F.sum(weight * (n - 1) * sibling_share),
        )
        .first()
    )
    if not scale:
        return _DEFAULT_STRENGTH
    strength = scale / excess_variance - 1 if excess_variance > 0 else _MAX_STRENGTH
    # Round to remove floating-point noise from nondeterministic summation order.
    return round(min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH), 6)


def _wilson_lower_bound(mean: Column, sample_size: Column, z: float) -> Column:
    """Return the Wilson bound for posterior variance ``mean * (1 - mean) / (sample_size + 1)``."""
    correction = z * z / (sample_size + 1)
    return (
        mean
        + correction / 2
        - F.sqrt(correction * mean * (1 - mean) + correction * correction / 4)
    ) / (1 + correction)
