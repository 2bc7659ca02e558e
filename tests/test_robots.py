"""robots.txt parsing and permission, checked against the standard library's
robots parser run row by row over the same bodies and URLs."""

import urllib.robotparser

import pytest

from trawl.operators import robots as R
from trawl.sources.tables import CrawlStore

BOT = "pagebot-ui"


def _parser(body):
    rp = urllib.robotparser.RobotFileParser()
    rp.parse(body.splitlines())
    return rp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_permission_delay_sitemaps_match_stdlib(spark, request, which):
    s = CrawlStore(spark, request.getfixturevalue(which))
    bodies = R.site_robots_bodies(s.web_site, s.robots_response)
    body_of = {r.domain: r.body for r in bodies.collect()}
    perm = R.robots_url_permission(s.url_candidate, s.web_site, s.robots_response, BOT).collect()
    bad = []
    for r in perm:
        body = body_of.get(r.domain)
        want = True if body is None else _parser(body).can_fetch(BOT, r.url)
        if want != r.allowed:
            bad.append((r.url, r.allowed, want))
    assert not bad, bad[:10]

    delays = {r.domain: r.crawl_delay for r in R.robots_crawl_delay(bodies, BOT).collect()}
    maps = {r.domain: r.sitemaps for r in R.robots_sitemap_directives(bodies).collect()}
    for d, body in body_of.items():
        if body is None:
            assert delays[d] is None
            continue
        rp = _parser(body)
        assert delays[d] == rp.crawl_delay(BOT), d
        assert maps[d] == rp.site_maps(), d


def _bodies(spark, rows):
    return spark.createDataFrame(rows, "domain string, body string")


# Made-up robots files, one per parsing rule.
CASES = {
    "records": "User-agent: a\nDisallow: /a\n\nUser-agent: *\nDisallow: /x\nAllow: /x/y\n",
    "agent_substring": "User-agent: ui\nAllow: /en/1\nDisallow: /en\n\nUser-agent: *\nDisallow: /\n",
    "first_match": "User-agent: *\nDisallow: /p\nAllow: /p/q\n",
    "empty_disallow": "User-agent: *\nDisallow:\nDisallow: /z\n",
    "two_star": "User-agent: *\nDisallow: /one\n\nUser-agent: *\nDisallow: /two\n",
    "rule_before_agent": "Disallow: /early\nUser-agent: *\nDisallow: /late\n",
    "crlf_case": "USER-AGENT: *\r\nDISALLOW: /Private\r\nCrawl-delay: 7\r\n",
    "float_delay": "User-agent: *\nCrawl-delay: 2.5\nDisallow: /d\n",
    "star_literal": "User-agent: *\nDisallow: /*.pdf$\nDisallow: *\n",
    "percent": "User-agent: *\nDisallow: /caf%C3%A9/\n",
    "comment_agent": "User-agent: a\nUser-agent: fri # note\nDisallow: /fr\nCrawl-delay: 4\n",
    "blank_agents": "User-agent: x\n\nUser-agent: y\nDisallow: /y\n",
}
URLS = ["https://h/", "https://h/a", "https://h/x", "https://h/x/y/z", "https://h/en/1/2", "https://h/en/2",
        "https://h/p/q", "https://h/p/r", "https://h/z", "https://h/one", "https://h/two",
        "https://h/early", "https://h/late", "https://h/Private/x", "https://h/private/x", "https://h/d",
        "https://h/f.pdf", "https://h/*.pdf$", "https://h/café/", "https://h/caf%C3%A9/x",
        "https://h/fr/x", "https://h/y", "https://h/?q=1", "https://h/x#frag"]


@pytest.mark.parametrize("case", sorted(CASES))
def test_rule_cases_match_stdlib(spark, case):
    body = CASES[case]
    bodies = _bodies(spark, [("h", body)])
    rules = R.parse_robots_rules(bodies, BOT)
    urls = spark.createDataFrame([(u, "h") for u in URLS], "url string, domain string")
    got = {r.url: r.allowed for r in R.url_permissions(urls, rules).collect()}
    rp = _parser(body)
    for u in URLS:
        assert got[u] == rp.can_fetch(BOT, u), (case, u)
    d = R.robots_crawl_delay(bodies, BOT).first()
    assert d.crawl_delay == rp.crawl_delay(BOT)
    assert d.delay == max(2, rp.crawl_delay(BOT) or 2)


def test_body_validity(spark):
    df = spark.createDataFrame([("<html><body>x</body></html>",), ("<HTML>ok ok",), ("abcd",),
                                (None,), ("User-agent: *",)], "b string")
    got = [r.v for r in df.select(R.robots_body_valid("b").alias("v")).collect()]
    assert got == [False, True, False, False, True]


def test_parse_rules_positions(spark):
    bodies = _bodies(spark, [("h", CASES["agent_substring"])])
    rows = R.parse_robots_rules(bodies, BOT).orderBy("pos").collect()
    assert [(r.pos, r.allow, r.path) for r in rows] == [(2, True, "/en/1"), (3, False, "/en")]
    bodies = _bodies(spark, [("h", CASES["empty_disallow"])])
    rows = R.parse_robots_rules(bodies, BOT).orderBy("pos").collect()
    assert [(r.pos, r.allow, r.path) for r in rows] == [(2, True, ""), (3, False, "/z")]


def test_no_row_by_row_python(spark, sf001):
    s = CrawlStore(spark, sf001)
    plan = R.robots_url_permission(s.url_candidate, s.web_site, s.robots_response)._jdf \
        .queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
