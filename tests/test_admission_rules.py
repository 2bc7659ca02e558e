"""Admission, site registration and link edges against versions that apply the
rules row by row in plain Python."""

import datetime as dt
import re
import urllib.robotparser

import pytest

from tests.test_urls import canonical_by_rule
from trawl.operators import admission
from trawl.sources.tables import CrawlStore

BOT = "pagebot-ui"
BLANKS = " \t\n\r\f\v"


def netloc(url):
    m = re.match(r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", url.strip(BLANKS))
    return m.group(1).lower() if m else ""


def newest(rows, key, time, value):
    """Per key the row with the latest time, ties by the greatest value, nulls last."""
    best = {}
    for r in rows:
        k = getattr(r, key)
        if k is not None:
            rank = (getattr(r, time), getattr(r, value) is not None, getattr(r, value) or "")
            if k.lower() not in best or rank > best[k.lower()][0]:
                best[k.lower()] = (rank, r)
    return {k: r for k, (_, r) in best.items()}


def usable(body):
    return body is not None and "<html" not in body and "<body" not in body and len(body) >= 5


class Rules:
    """Answers of one data folder, looked up host by host."""

    def __init__(self, s):
        self.dns = newest(s.dns_answer.collect(), "host", "resolved_at", "ip")
        self.robots = newest(s.robots_response.collect(), "domain", "fetched_at", "body")
        self.sites, self.parsed = {}, {}
        for r in sorted(s.web_site.collect(), key=lambda r: r.id, reverse=True):
            if r.domain is not None:
                self.sites[r.domain.lower()] = r  # the smallest id stays

    def ip(self, host):
        return self.dns[host].ip if host in self.dns else None

    def new_site(self, host):
        """(robots text, delay, sitemaps) that a new site for the host gets."""
        answer = self.robots.get(host)
        body = answer.body if answer and answer.status == 200 and usable(answer.body) else None
        if body is None:
            return None, 2, None
        rp = self.parser(body)
        return body, max(2, int(rp.crawl_delay(BOT) or 0)), rp.site_maps()

    def parser(self, body):
        if body not in self.parsed:
            self.parsed[body] = urllib.robotparser.RobotFileParser()
            self.parsed[body].parse(body.splitlines())
        return self.parsed[body]

    def admits(self, url, host):
        if host in self.sites:
            body, sitemaps = self.sites[host].robots_content, self.sites[host].sitemap_content
        else:
            body, _, sitemaps = self.new_site(host)
        return sitemaps is None and (not usable(body) or self.parser(body).can_fetch(BOT, url))


@pytest.fixture(scope="module", params=["sf001", "odd"])
def store(spark, request):
    return CrawlStore(spark, request.getfixturevalue(request.param))


def test_admitted_pages_and_new_sites(store):
    rules = Rules(store)
    urls = {r.url.strip(BLANKS) for r in store.url_candidate.select("url").distinct().collect()}
    hosts = {u: netloc(u) for u in urls}
    stored = {r.url for r in store.web_page.select("url").collect()}
    want = {(u, h, rules.ip(h), "FRONTIER") for u, h in hosts.items() if h and rules.ip(h) and u not in stored and rules.admits(u, h)}
    got = admission.admit_frontier_pages(store.url_candidate, store.dns_answer, store.web_site, store.robots_response, store.web_page).collect()
    assert len(got) == len(want) and {(r.url, r.host, r.ip, r.page_type_code) for r in got} == want

    want = {h: (rules.ip(h), *rules.new_site(h)) for h in set(hosts.values()) if h and rules.ip(h) and h not in rules.sites}
    got = admission.register_new_sites(store.url_candidate, store.dns_answer, store.web_site, store.robots_response).collect()
    assert len(got) == len(want) and {r.domain: (r.ip, r.robots_content, r.delay, r.sitemap_content) for r in got} == want


def test_new_urls(store):
    stored = {r.url for r in store.web_page.select("url").collect()}
    want = {}
    for r in store.url_candidate.collect():
        url = canonical_by_rule(r.url) if r.origin in ("link", "sitemap") else None
        if url is not None and url not in stored:
            first, n = want.get(url, (r.found_at, 0))
            want[url] = (min(first, r.found_at), n + 1)
    got = admission.new_urls_not_in_store(store.url_candidate, store.web_page).collect()
    assert {r.url: (r.first_found, r.n_rows) for r in got} == want and len(got) == len(want)
