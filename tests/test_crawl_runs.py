"""Composite crawl runs over a snapshot store."""

import os
import tempfile

from trawl.operators import admission
from trawl.plans import crawl
from trawl.session import drop_materialized, materialize
from trawl.sources.tables import SCHEMAS


def test_stored_sites_take_robots_answers_that_land_later(spark):
    # made-up sites and answers
    site = spark.createDataFrame([(1, "a.test", 1, None, None, 2), (2, "b.test", 1, "User-agent: *\nDisallow: /x", None, 2), (3, None, 1, None, None, 2),
                                  (4, "c.test", 1, "User-agent: *\nDisallow: /y", None, 3), (5, "new.test", 1, None, None, 2)],
                                 SCHEMAS["web_site"])
    body = "User-agent: *\nCrawl-delay: 9\nDisallow: /private\nSitemap: https://a.test/sitemap.xml"
    answers = spark.createDataFrame([("A.test", 200, body, None), ("b.test", 200, body, None), ("c.test", 500, None, None)], SCHEMAS["robots_response"])
    got = {r.id: r for r in admission.refresh_site_robots(site, answers).collect()}
    assert (got[1].robots_content, got[1].delay, got[1].sitemap_content) == (body, 9, ["https://a.test/sitemap.xml"])
    assert got[2].robots_content == body and got[3].delay == 2
    assert [got[i].awaits_robots for i in (1, 2, 3, 4, 5)] == [False, False, True, False, True]
    assert {r.id for r in admission.answered_sites(site, answers).collect()} == {1, 2, 4}
    assert got[4].robots_content.endswith("/y") and got[4].delay == 3  # a failed fetch leaves the known rules


def test_drop_materialized_removes_only_own_folders(spark):
    df = materialize(spark.range(5))
    path = df.inputFiles()[0].split("/part-")[0].replace("file:", "")
    assert os.path.isdir(path)
    assert drop_materialized(spark) >= 1
    assert not os.path.exists(path)
    assert drop_materialized(spark) == 0


def test_candidate_urls_are_spread_and_each_host_comes_once(spark):
    rows = [(f" http://host{k % 7}/p{k % 900} ",) for k in range(3000)] + [("HTTP://HOST1/x",), ("https://host1/x",), (None,), ("",)]
    urls, one = admission.distinct_urls(spark.createDataFrame(rows, "url string"))
    assert sorted(str(r.url) for r in urls.collect()) == sorted({str(u and u.strip()) for u, in rows})
    assert len(urls.inputFiles()) > 1  # later steps read them in more than one task
    hosts = admission.candidate_hosts(one).select("scheme", "host").collect()
    assert sorted(map(tuple, hosts)) == sorted([("http", f"host{k}") for k in range(7)] + [("https", "host1")])
