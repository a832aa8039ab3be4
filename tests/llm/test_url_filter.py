"""Addresses, rules and the reputation of hosts against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pytest

from farebox.llm import url_filter
from farebox.llm.url_filter import RULES, Rule

SCHEMA = "page_id long, url string, html string, host string, verdict int"
# Made-up addresses.
URLS = [
    "https://a.example.com/fr/1", "HTTP://A.Example.COM/de/2?q=://x", "https://a.example.com/en/3", "http://example.org/en/12", "http://sub.example.org/en/2",
    "http://example.org/es/", "http://notexample.org/es/", "https://b.net", "https://b.net?x=/fr/", "https://b.net#/fr/", "no address", "", None, "://", "x://org/",
    "https://ÄB.org/é/ü?x", "https://com/fr/", "https://telecom/fr/", "ftp://a.com:80/fr/x://y/", "http://a.org",
]


def plain_address(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match("[^?#]*", rest[len(host) :])[0]


def plain_rule(host: str, path: str) -> Rule | None:
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.name), default=None)


def test_addresses_and_rules(spark):
    rows = [(i, u, None, "x", 1) for i, u in enumerate(URLS)]
    found = {r["page_id"]: r for r in url_filter.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = plain_address(url)
        rule = plain_rule(host, path)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule and rule.name)
        if rule:
            assert found[i]["verdict"] == rule.verdict


def link(host: str) -> str:
    return f"<p>see <A class=x href='https://{host}/page'>this</a> and <a href=/own>that</a>"


def test_hosts_are_judged_by_their_links(spark):
    # Made-up pages: a farm links to blocked pages, a good site links to a friend.
    rows = [
        (1, "http://good.org/", link("friend.net")), (2, "http://bad.com/de/", "<a href='//bad.com/x'>"), (3, "http://farm.net/", link("BAD.com") * 3),
        (4, "http://friend.net/", None), (5, "http://other.net/", link("farm.net")), (6, "http://alone.net/", ""), (7, "http://bad.com/en/", None),
        (3, "http://farm.net/", link("BAD.com")),
    ]
    found = url_filter.judged(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in found) == [
        (1, "allow"), (2, "block"), (3, "block"), (3, "block"), (4, "allow"), (5, "block"), (6, "allow"), (7, "block"),
    ]


@pytest.mark.parametrize("steps", [3, 20])
def test_reputation_equals_power_iteration(spark, steps):
    rng = np.random.default_rng(4)
    hosts = [f"h{i}.net" for i in range(12)]
    rows = [(i, f"http://{hosts[i % 12]}/{i}", "".join(link(hosts[j]) for j in rng.integers(0, 9, rng.integers(0, 4)))) for i in range(40)]
    pages = url_filter.with_address(spark.createDataFrame(rows, "page_id long, url string, html string"))
    counts = np.zeros((12, 12))
    for i, _, html in rows:
        for to in re.findall(r"https://(h\d+)", html):
            counts[i % 12, int(to[1:])] += 1
    np.fill_diagonal(counts, 0)
    forward = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    back = (counts > 0).T / np.maximum((counts > 0).T.sum(axis=1, keepdims=True), 1)
    start = rng.integers(0, 4, (12, 2)).astype(float)
    seeds = spark.createDataFrame([(h, *s) for h, s in zip(hosts, start.tolist(), strict=True)], "host string, trust double, distrust double")
    want = start.copy()
    for _ in range(steps):
        want = start + 0.85 * np.stack([want[:, 0] @ forward, want[:, 1] @ back], axis=1)
    found = {r["host"]: (r["trust"], r["distrust"]) for r in url_filter.reputation(url_filter.host_links(pages), seeds, steps=steps).collect()}
    assert np.allclose([found.get(h, (0, 0)) for h in hosts], want)


def test_no_pages_and_no_rules(spark):
    assert url_filter.judged(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "http://a.com/de/", link("b.com"), None, None)]
    assert [tuple(r) for r in url_filter.judged(spark.createDataFrame(rows, SCHEMA), ()).collect()] == [(None, "a.com", "/de/", None, "allow")]
