"""Parse URLs into host and path, and hosts into registered domain and public suffix."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.plans.joins import skew_join
from shelfloom.plans.staging import stage_with_metrics

# Common second-level labels under country-code TLDs, as in co.il or com.br.
SECOND_LEVEL_DOMAINS = "ac co com edu go gob gov mil ne net or org".split()


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without a ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        F.ifnull(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def label_count(host: Column | str) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def host_suffixes(host: Column | str, max_labels: int) -> Column:
    """Return an array of the host's suffixes, from one label up to ``max_labels`` labels."""
    counts = F.sequence(F.lit(1), F.least(label_count(host), F.lit(max_labels)))
    return F.transform(counts, lambda count: _last_labels(host, count))


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format, returning one ``suffix`` row per rule."""
    rules = spark.read.text(path).select(
        F.regexp_extract("value", r"\S+", 0).alias("suffix")
    )
    return rules.filter((F.col("suffix") != "") & ~F.col("suffix").startswith("//"))


def with_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add the public ``suffix`` and ``domain`` (suffix plus one label) for each distinct ``host``.

    ``suffixes`` can be of any size and include wildcards (``*.ck``) and exceptions (``!www.ck``).
    Exceptions take precedence, followed by the longest match. If no rule matches, the suffix is the
    last label, or the last two if they are one of ``SECOND_LEVEL_DOMAINS`` and a country code. For
    an IP address, the domain is the address itself.
    """
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    has_country_sld = _last_labels(hostname, F.lit(2)).rlike(
        rf"\A({'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}\z"
    )
    depth = has_country_sld.cast("int") + 1
    if suffixes is not None:
        suffix_depths = _match_suffix_depths(
            hosts.select("host", hostname.alias("name")), suffixes
        )
        hosts = hosts.join(suffix_depths, "host", "left")
        depth = F.ifnull("listed_depth", depth)
    is_ip_address = hostname.rlike(r"\A(\[.*|[\d.]*)\z")
    suffix = F.when(is_ip_address, "").otherwise(_last_labels(hostname, depth))
    domain = F.when(is_ip_address, hostname).otherwise(
        _last_labels(hostname, depth + 1)
    )
    return hosts.withColumns({"suffix": suffix, "domain": domain}).drop("listed_depth")


def _match_suffix_depths(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return ``host, listed_depth`` (the suffix's label count) for hosts that match a rule."""
    is_exception = F.col("suffix").startswith("!")
    parsed_rules = suffixes.select(
        ascii_lower(F.regexp_replace("suffix", r"\A(!|\*\.)", "")).alias("ending"),
        is_exception.alias("is_exception"),
        (label_count("suffix") - is_exception.cast("int")).alias("depth"),
    )
    rules = stage_with_metrics(parsed_rules, labels=F.max(label_count("ending")))
    candidate_suffix = F.explode(
        host_suffixes("name", rules.metrics["labels"] or 1)
    ).alias("ending")
    matches = skew_join(
        hosts.select("host", candidate_suffix), rules.as_lookup(), "ending"
    )
    prevailing_rule = F.max(F.struct("is_exception", "depth"))
    return matches.groupBy("host").agg(prevailing_rule.depth.alias("listed_depth"))


def _last_labels(host: Column | str, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)
