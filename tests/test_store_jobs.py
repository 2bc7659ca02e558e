"""Store upkeep, link rank and sitemap reports against row-by-row versions."""

from collections import Counter

import pytest
from trawl.operators import robots, store
from trawl.plans import maintenance
from trawl.sources.tables import SCHEMAS, CrawlStore

BLANKS = " \t\n\r\f\v"


def test_frontier_pages_that_new_rules_forbid(spark):
    # made-up sites: the first two hold one domain with different stored texts
    old, new = "User-agent: *\nDisallow: /old", "User-agent: *\nAllow: /p/ok\nDisallow: /p\nDisallow: /old"
    site = spark.createDataFrame([(1, "A.test", 1, old, None, 2), (2, "a.test", 1, None, None, 2), (3, "b.test", 1, new, None, 2), (4, None, 1, None, None, 2)],
                                 SCHEMAS["web_site"])
    answers = spark.createDataFrame([("a.TEST", 200, new, None), ("b.test", 200, new, None)], SCHEMAS["robots_response"])
    urls = [(1, "/p/x"), (1, "/p/ok"), (1, "/old"), (2, "/old"), (3, "/p/x"), (4, "/p"), (9, "/p")]
    page = spark.createDataFrame([(i, s, "FRONTIER", f"https://other.test{u}") for i, (s, u) in enumerate(urls)]
                                 + [(50, 1, "HTML", "https://a.test/p"), (51, 1, "FRONTIER", None)], "id long, site_id long, page_type_code string, url string")
    got = {r.page_id: (r.site_id, r.domain, r.rule) for r in robots.robots_recheck_frontier(page, site, answers).collect()}
    assert got == {0: (1, "a.test", "/p"), 3: (2, "a.test", "/old")}


def test_recovery_leaves_nothing_to_recover(spark, sf001, tmp_path):
    assert maintenance.recover_store(spark, sf001, str(tmp_path)).count() > 0
    assert maintenance.recover_store(spark, sf001, str(tmp_path)).count() == 0


def test_exports(spark, sf001, tmp_path):
    maintenance.export_documents(spark, sf001, str(tmp_path))
    docs = {r.page_id: r.n_pages for r in spark.read.parquet(f"{tmp_path}/documents").collect()}
    assert docs == Counter(r.document for r in spark.read.parquet(f"{tmp_path}/document_pages").collect())
    s = CrawlStore(spark, sf001)
    maintenance.export_changes(s.web_page, s.web_page_next, f"{tmp_path}/load")
    upserts, removed = (spark.read.parquet(f"{tmp_path}/load/{x}") for x in ("upserts", "removed"))
    after = s.web_page.join(removed, "id", "left_anti").join(upserts.select("id"), "id", "left_anti").select(s.web_page.columns).unionByName(upserts)
    assert after.exceptAll(s.web_page_next).isEmpty() and after.count() == s.web_page_next.count()
