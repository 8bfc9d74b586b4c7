"""Test URL rules and link-graph trust propagation on synthetic hosts and pages."""

import random

import numpy as np
import pytest

from leaksieve.llm import link_graph
from leaksieve.llm.jobs import URL_RULES
from leaksieve.llm.url_filter import filter_urls


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/A?x=/#y": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/://b.com/": ("net", "/fr/://b.com/", "net/fr/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(url, None) for url in expected], "url string, html string"
    )
    rows = (
        filter_urls(pages_df, URL_RULES)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert {row.url: row[1:] for row in rows} == expected


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_exceeds_distrust(spark):
    def make_link(host):
        return f'<a class="x" HREF="https://{host}/page">see</a>'

    pages = {
        "http://bad.net/es/": (make_link("victim.org"), "block"),
        "http://good.com/": (make_link("vouched.org"), "allow"),
        "http://farm.org/": (make_link("BAD.net") + make_link("farm.org"), "block"),
        "http://feeder.org/": ("<a href=//farm.org>", "block"),
        "http://vouched.org/": (make_link("bad.net"), "allow"),
        "http://victim.org/": ('<a href="/bad.net">', "allow"),
        "http://quiet.org/": (
            f"<!-- {make_link('bad.net')} --><script>{make_link('bad.net')}</script>",
            "allow",
        ),
        "http://listed.org/": ("", "block"),
    }
    pages_df = spark.createDataFrame(
        [(url, html) for url, (html, _) in pages.items()], "url string, html string"
    )
    seeds_df = spark.createDataFrame(
        [("listed.org", False)], "host string, trusted boolean"
    )
    verdicts = dict(
        filter_urls(pages_df, URL_RULES, seeds_df).select("url", "verdict").collect()
    )
    assert verdicts == {url: verdict for url, (_, verdict) in pages.items()}


def test_propagation_matches_exact_pagerank_solution(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "LINKS_PER_PART", 4)
    rng, n_hosts, damping = random.Random(3), 30, 0.3
    links = [
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(120)
    ]
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    edges_df = spark.createDataFrame([*links, (None, 1)], "src string, dst string")
    seeds_df = spark.createDataFrame(
        [(1, True), (2, True), (0, False)], "host string, trusted boolean"
    )
    rows = link_graph.propagate_trust(edges_df, seeds_df, damping).collect()
    for column, link_matrix, seed_hosts in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition_matrix = link_matrix / np.maximum(
            link_matrix.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T,
            np.isin(np.arange(n_hosts), seed_hosts),
        )
        actual = {int(row.host): row[column] for row in rows}
        assert [actual.get(host, 0) for host in range(n_hosts)] == pytest.approx(
            expected, abs=1e-3
        )
