"""Reports added on top of the crawl jobs, against row-by-row versions."""

from collections import Counter, defaultdict
from urllib.parse import unquote, urlsplit

import pytest

from trawl.operators import dedup, reports, robots
from trawl.operators.admission import seeds_from_setting
from trawl.operators.checks import (StoreCheckFailed, assert_store_healthy, page_state_transitions,
                                   store_health_summary)
from trawl.sources.tables import CrawlStore


def test_robots_rule_coverage_by_first_match(spark, sf001):
    s = CrawlStore(spark, sf001)
    cov = robots.robots_rule_coverage(s.web_page, s.web_site, s.robots_response).collect()
    rules = defaultdict(list)
    for r in cov:
        rules[r.domain].append((r.pos, r.path))
    want = Counter()
    urls = {r.url.strip(" \t\n\r\f\v") for r in s.web_page.filter("page_type_code = 'FRONTIER'").collect()}
    for u in urls:
        p = urlsplit(unquote(u))
        dom = urlsplit(u).netloc.lower()
        target = p.path + ("?" + p.query if p.query else "") \
            + ("#" + p.fragment if p.fragment else "") or "/"
        for pos, path in sorted(rules.get(dom, [])):
            if target.startswith(path):
                want[(dom, pos)] += 1
                break
    got = {(r.domain, r.pos): r.decided_urls for r in cov}
    assert {k: v for k, v in got.items() if v} == dict(want)


def test_duplicate_share_by_site(spark, sf001):
    s = CrawlStore(spark, sf001)
    upd = dedup.process_fetched_pages(s.fetched_html, s.fetch_response, s.web_page)
    got = {r.site_id: r for r in reports.duplicate_share_by_site(upd, s.web_page).collect()}
    site_of = {r.id: r.site_id for r in s.web_page.collect()}
    pages, dups, keep = Counter(), Counter(), defaultdict(Counter)
    for r in upd.collect():
        sid = site_of.get(r.page_id)
        pages[sid] += 1
        if r.page_type_code == "DUPLICATE":
            dups[sid] += 1
            keep[sid][r.duplicate_page_id] += 1
    for sid, n in pages.items():
        g = got[sid]
        assert (g.pages, g.duplicates) == (n, dups[sid])
        assert abs(g.duplicate_share - dups[sid] / n) < 1e-12
        if dups[sid]:
            top = max(keep[sid].items(), key=lambda kv: (kv[1], -kv[0]))
            assert (g.top_keeper_id, g.top_keeper_pages) == top
        else:
            assert g.top_keeper_id is None


def test_page_state_transitions(spark):
    before = spark.createDataFrame(
        [(1, "FRONTIER"), (2, "PROCESSING"), (3, "PROCESSING"), (4, "HTML"), (5, None), (6, "HTML")],
        "id bigint, page_type_code string")
    after = spark.createDataFrame(
        [(1, "PROCESSING"), (2, None), (3, "DUPLICATE"), (4, "FRONTIER"), (5, "HTML"), (6, "HTML")],
        "id bigint, page_type_code string")
    got = {r.id: (r.from_type, r.to_type, r.allowed)
           for r in page_state_transitions(before, after).collect()}
    assert got == {1: ("FRONTIER", "PROCESSING", True), 2: ("PROCESSING", None, True),
                   3: ("PROCESSING", "DUPLICATE", True), 4: ("HTML", "FRONTIER", False),
                   5: (None, "HTML", False)}


def test_seed_setting_and_health_gate(spark, sf001):
    got = sorted(r.url for r in seeds_from_setting(
        spark, "https://WWW.Example.test/a ,http://x.test:80/./b,, https://x.test/a").collect())
    assert got == ["http://x.test:80/./b", "https://WWW.Example.test/a", "https://x.test/a"]
    s = CrawlStore(spark, sf001)
    summary = store_health_summary(s.web_page, s.web_site, s.web_server, s.web_link, s.web_image)
    counts = {r.check_name: r.findings for r in summary.collect()}
    assert len(counts) == 22
    dirty = [k for k, v in counts.items() if v > 0]
    clean = [k for k, v in counts.items() if v == 0]
    if clean:
        assert_store_healthy(summary, clean)
    if dirty:
        with pytest.raises(StoreCheckFailed):
            assert_store_healthy(summary, dirty[:1])
