"""Iterative jobs and estimates against brute-force versions."""

from collections import defaultdict
from urllib.parse import urlsplit

import pytest

from tests.test_urls import canonical_by_rule
from trawl.functions.urls import trim_blanks
from trawl.operators import reports
from trawl.sources.tables import CrawlStore


def _is_map(u):
    return "sitemap.xml" in urlsplit(u.strip(" \t\n\r\f\v")).path


def test_quantile_estimates_within_bounds(spark, sf001):
    s = CrawlStore(spark, sf001)
    got = {r.site_id: r for r in reports.approx_content_length_quantiles(s.web_page).collect()}
    vals = defaultdict(list)
    for r in s.web_page.filter("page_type_code = 'HTML' and html_content is not null").collect():
        vals[r.site_id].append(len(r.html_content))
    for sid, v in vals.items():
        v.sort()
        n = len(v)
        for q, est in ((0.5, got[sid].p50), (0.9, got[sid].p90)):
            exact = next(x for x in v if sum(1 for y in v if y <= x) >= q * n)
            if n <= 100:
                assert est == exact, (sid, q)
            else:
                lo = sum(1 for y in v if y < est)
                hi = sum(1 for y in v if y <= est)
                r_exact = sum(1 for y in v if y <= exact)
                assert lo - 0.01 * n <= r_exact <= hi + 0.01 * n
        assert got[sid].n == n


def test_distinct_estimates_within_bounds(spark, sf001):
    s = CrawlStore(spark, sf001)
    got = {r.host: r.approx_urls for r in reports.approx_distinct_urls_per_host(s.url_candidate).collect()}
    exact = defaultdict(set)
    for r in s.url_candidate.select("url").distinct().collect():
        c = canonical_by_rule(r.url)
        if c is not None:
            exact[c.split("://", 1)[1].split("/", 1)[0]].add(c)
    assert set(got) == set(exact)
    for h, urls in exact.items():
        if len(urls) <= 100:
            assert got[h] == len(urls), h
        else:
            assert abs(got[h] - len(urls)) <= 0.05 * len(urls), h
