"""Tests for URL filtering and host reputation. All hosts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfloom.llm.hosts import read_suffix_list, with_domains
from shelfloom.llm.queries import URL_RULES, url_verdicts
from shelfloom.llm.url_filter import filter_urls, compute_host_reputation
from tests.llm.corpus import generate_words, table
from tests.support import assert_same_rows

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def make_url_outcomes(**counts: tuple[int, int]) -> list[tuple]:
    return [
        (f"http://{host.replace('_', '.')}/{i}", i < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for i in range(n_pages)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    www = "www.example.com"
    cases = {
        "https://WWW.Example.COM/en/A?b#c": (www, "/en/A", f"{www}/en/", "allow"),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/\nhttp://b.com/": (
            "É.net",
            "/fr/\nhttp://b.com/",
            "net/fr/",
            "block",
        ),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://"
        + "a." * 20_000
        + "net/es/": ("a." * 20_000 + "net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(spark, [*enumerate(cases)] * 2, PAGES)
    actual = filter_urls(pages, table(spark, [], OUTCOMES), URL_RULES)
    expected = [(page_id, *row) for page_id, row in enumerate(cases.values())]
    assert_same_rows(actual.drop("bad_rate", "bad_rate_low"), expected * 2)


def test_reputation_requires_enough_samples_and_is_pooled_by_domain(spark):
    good_hosts = {f"h{n}_good{n % 6}_org": (n % 3, 30) for n in range(18)}
    spam_hosts = {f"h{n}_spam_org": (28 + n % 3, 30) for n in range(8)}
    outlier_hosts = {
        "once_good1_org": (1, 1),
        "hacked_good2_org": (190, 200),
        "a_spam_com": (200, 200),
    }
    outcomes = [
        *make_url_outcomes(**good_hosts, **spam_hosts, **outlier_hosts),
        (None, True),
        ("http://h0.good0.org/", None),
    ]
    verdicts = {
        "h1.good1.org": "allow",
        "once.good1.org": "allow",
        "hacked.good2.org": "block",
        "h1.spam.org": "block",
        "new.spam.org": "block",
        "new.unknown.org": "allow",
        "a.spam.com": "allow",
    }
    pages = table(spark, enumerate(f"http://{host}/" for host in verdicts), PAGES)
    actual = filter_urls(pages, table(spark, outcomes, OUTCOMES), URL_RULES)
    assert_same_rows(actual.select("host", "verdict"), verdicts.items())


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(0)
    domain_means = rng.beta(2, 4, 30)
    rates = [rng.beta(20 * mean, 20 * (1 - mean)) for mean in np.tile(domain_means, 20)]
    true_rates = {f"h{n}.d{n % 30}.org": rate for n, rate in enumerate(rates)}
    host_counts = {
        host: (rng.binomial(8, rate), 8) for host, rate in true_rates.items()
    }
    rows = compute_host_reputation(
        table(spark, make_url_outcomes(**host_counts), OUTCOMES)
    ).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in rows]
    )
    raw_mse = np.mean(
        [
            (n_bad / n_pages - true_rates[host]) ** 2
            for host, (n_bad, n_pages) in host_counts.items()
        ]
    )
    assert shrinkage_mse < raw_mse / 2
    coverage = np.mean([row.bad_rate_low <= true_rates[row.host] for row in rows])
    assert coverage == pytest.approx(0.95, abs=0.06)


def compute_posteriors(
    host_counts: dict[str, tuple[int, int]],
) -> dict[str, tuple[float, float]]:
    """Return the two beta posterior parameters for each host. Hosts must have three DNS labels."""
    n_bad, n_pages = Counter(), Counter()
    for host, (k, n) in host_counts.items():
        for depth in range(4):
            node = tuple(host.split(".")[depth:])
            n_bad[node], n_pages[node] = n_bad[node] + k, n_pages[node] + n
    rates = {(): (n_bad[()] + 0.5) / (n_pages[()] + 1)}
    for depth in (1, 2, 3):
        nodes, excess_variance, scale = (
            [node for node in n_pages if len(node) == depth],
            0,
            0,
        )
        for node in (node for node in nodes if n_pages[node] < n_pages[node[1:]]):
            n = n_pages[node]
            prior = rates[node[1:]]
            sibling_fraction = 1 - n_pages[node] / n_pages[node[1:]]
            residual = (n_bad[node] - n * prior) ** 2 / (n * prior * (1 - prior))
            excess_variance += (n - 1) / n**2 * (residual - sibling_fraction)
            scale += (n - 1) ** 2 / n**2 * sibling_fraction
        prior_strength = (
            min(max(scale / excess_variance - 1, 2), 1000)
            if excess_variance > 0
            else 1000
        )
        rates |= {
            x: (n_bad[x] + prior_strength * rates[x[1:]])
            / (n_pages[x] + prior_strength)
            for x in nodes
        }
    weights = {node: n_pages[node] + prior_strength for node in nodes}
    return {".".join(x): (rates[x] * w, (1 - rates[x]) * w) for x, w in weights.items()}


def test_posterior_matches_reference_and_lower_bound_matches_beta_quantile(spark):
    rng, host_counts = np.random.default_rng(1), {}
    for i, n_pages in enumerate(rng.integers(1, 60, 200).tolist()):
        bad_rate = 0.1 + i % 4 / 10 + i % 28 / 100 + rng.uniform(0, 0.25)
        host_counts[f"h{i}.d{i % 28}.s{i % 4}"] = (
            rng.binomial(n_pages, bad_rate),
            n_pages,
        )
    expected = compute_posteriors(host_counts)
    for row in compute_host_reputation(
        table(spark, make_url_outcomes(**host_counts), OUTCOMES)
    ).collect():
        a, b = expected.pop(row.host)
        quantile = np.quantile(rng.beta(a, b, 9999), 0.05)
        assert row.bad_rate == pytest.approx(a / (a + b))
        assert row.bad_rate_low == pytest.approx(quantile, abs=0.02)
    assert not expected


def test_large_rule_table_matches_brute_force(spark, either_join):
    def generate_host_and_path(n_labels: int, n_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=n_labels))
        return host, "".join(f"/{rng.randrange(12)}" for _ in range(n_segments))

    rng = random.Random(2)
    shapes = ((rng.randint(2, 5), rng.randint(2, 3)) for _ in range(100_000))
    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(*shape))
        for shape in shapes
    ]
    rules += [("block", "a", ""), ("allow", "b.a", "")]
    urls = [
        generate_host_and_path(rng.randint(1, 5), rng.randrange(5)) for _ in range(150)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        candidates = [rule for rule in rules if path.startswith(rule[2])]
        matches = [
            (len(h + p), len(h), h + p, v) for v, h, p in candidates if host.endswith(h)
        ]
        expected.append((page_id, *max(matches, default=(None, "allow"))[-2:]))
    rules_df = table(
        spark, [*rules, (None,) * 3], "verdict string, host string, path string"
    )
    pages = table(
        spark, enumerate(f"http://{host}{path}" for host, path in urls), PAGES
    )
    actual = filter_urls(pages, table(spark, [], OUTCOMES), rules_df)
    assert_same_rows(actual.select("page_id", "rule", "verdict"), expected)


def test_query_blocks_low_quality_host_by_reputation(spark, tmp_path):
    def make_page(host: str) -> str:
        lines = (
            f"The {' '.join(generate_words(rng, 9))} of {' '.join(generate_words(rng, 2))}."
            for _ in range(9)
        )
        return f"<p>{'buy now ' * 40 if 'junk' in host else ' '.join(lines)}</p>"

    rng = random.Random(3)
    verdicts = {
        "a.co.il": "allow",
        "b.co.il": "allow",
        "junk.co.il": "block",
        "junk.com": "allow",
    }
    rows = [
        (page_id, f"http://{host}/", make_page(host))
        for page_id, host in enumerate([*verdicts] * 25)
    ]
    table(spark, rows, f"{PAGES}, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = url_verdicts(spark, str(tmp_path)).select("host", "verdict").distinct()
    assert_same_rows(actual, verdicts.items())


def test_extracts_registered_domains_with_and_without_suffix_list(spark, tmp_path):
    def assert_domains(expected: dict, suffixes=None) -> None:
        hosts = table(spark, [(host,) for host in expected], "host string")
        actual = with_domains(hosts, suffixes).select("host", "domain", "suffix")
        assert_same_rows(
            actual,
            [
                (host, *domain_and_suffix)
                for host, domain_and_suffix in expected.items()
            ],
        )

    heuristic_cases = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "a.co.il": ("a.co.il", "co.il"),
        "b.co.il": ("b.co.il", "co.il"),
        "me@www.shop.org.:8080": ("shop.org", "org"),
        "10.0.0.1": ("10.0.0.1", ""),
        "localhost": ("localhost", "localhost"),
    }
    suffix_list_cases = {
        "x.me.pages.test": ("me.pages.test", "pages.test"),
        "x.other.test": ("other.test", "test"),
        "x.shop.any.zz": ("shop.any.zz", "any.zz"),
        "x.www.zz": ("www.zz", "zz"),
    }
    (tmp_path / "list.dat").write_text(
        "// Made up\ntest\npages.test\n\n*.zz\n!www.zz\n"
    )
    assert_domains(heuristic_cases)
    assert_domains(
        heuristic_cases | suffix_list_cases,
        read_suffix_list(spark, str(tmp_path / "list.dat")),
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(table(spark, [], PAGES), table(spark, [], OUTCOMES)).count() == 0
