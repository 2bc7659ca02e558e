"""Frontier rounds against a step-by-step replay, and duplicate-label laws."""

import datetime as dt

from pyspark.sql import functions as F

from trawl.operators import dedup, frontier
from trawl.sources.tables import CrawlStore

START = "2026-03-16 00:00:00"


def test_schedule_rounds_equal_round_by_round_replay(spark, sf001):
    s = CrawlStore(spark, sf001)
    page, site, server = s.web_page, s.web_site, s.web_server
    rounds = 6
    want = {}
    for k in range(1, rounds + 1):
        as_of = dt.datetime.fromisoformat(START) + dt.timedelta(seconds=k - 1)
        batch = frontier.next_fetch_batch(page, site, server, as_of).collect()
        for r in batch:
            want[r.page_id] = (r.server_id, k)
        chosen = spark.createDataFrame([(r.page_id, r.server_id) for r in batch],
                                       "page_id bigint, server_id bigint")
        page = spark.createDataFrame(frontier.claim_batch_pages(page, chosen).collect(), page.schema)
        server = spark.createDataFrame(
            frontier.update_server_visits(server, chosen, as_of).collect(), server.schema)
    got = {r.page_id: (r.server_id, r.round)
           for r in frontier.crawl_schedule_rounds(s.web_page, s.web_site, s.web_server, START,
                                                   rounds).collect()}
    assert got == want


def test_batch_has_one_page_per_server_and_lowest_id(spark, sf001):
    s = CrawlStore(spark, sf001)
    batch = frontier.next_fetch_batch(s.web_page, s.web_site, s.web_server).collect()
    servers = [r.server_id for r in batch]
    assert len(servers) == len(set(servers))
    elig = frontier.frontier_eligible_pages(s.web_page, s.web_site, s.web_server)
    lowest = {r.server_id: r.m for r in elig.groupBy("server_id").agg(F.min("page_id").alias("m")).collect()}
    assert {r.server_id: r.page_id for r in batch} == lowest


def test_duplicate_labels_laws(spark, sf001):
    s = CrawlStore(spark, sf001)
    lab = dedup.exact_duplicate_labels(s.fetched_html, s.web_page)
    reg = dedup.stored_registry(s.web_page)
    keepers = lab.filter(~F.col("is_duplicate")).count()
    new_hashes = lab.select("html_hash").distinct().join(reg, "html_hash", "left_anti").count()
    assert keepers == new_hashes
    reg_ids = {r.id for r in reg.collect()}
    for r in lab.filter("is_duplicate").collect():
        assert r.keeper_id < r.page_id or r.keeper_id in reg_ids


def test_process_fetched_pages_laws(spark, sf001):
    s = CrawlStore(spark, sf001)
    upd = dedup.process_fetched_pages(s.fetched_html, s.fetch_response, s.web_page).collect()
    assert len(upd) == s.fetched_html.select("page_id").distinct().count()
    by_id = {r.page_id: r for r in upd}
    reg = {r.id for r in dedup.stored_registry(s.web_page).collect()}
    for r in upd:
        if r.page_type_code == "DUPLICATE":
            assert r.html_content is None and r.html_hash is None and r.http_status_code == 200
            tgt = r.duplicate_page_id
            assert tgt in reg or (tgt < r.page_id and by_id[tgt].page_type_code == "HTML")
        elif r.page_type_code == "HTML":
            assert r.html_hash is not None and r.duplicate_page_id is None
        else:
            assert r.html_content is None and r.html_hash is None


def test_apply_page_updates_overwrites_with_nulls(spark):
    page = spark.createDataFrame(
        [(1, 10, "PROCESSING", "u1", "old", "h", None, None, None),
         (2, 10, "FRONTIER", "u2", None, None, None, None, None)],
        "id bigint, site_id bigint, page_type_code string, url string, html_content string, "
        "html_hash string, duplicate_page_id bigint, http_status_code int, accessed_time timestamp_ntz")
    upd = spark.createDataFrame([(1, None, None, None, None, None), (3, "HTML", 200, "t", "h", None)],
                                "page_id bigint, page_type_code string, http_status_code int, "
                                "html_content string, html_hash string, duplicate_page_id bigint")
    out = {r.id: r for r in dedup.apply_page_updates(page, upd, START).collect()}
    assert set(out) == {1, 2}
    assert out[1].page_type_code is None and out[1].html_content is None and out[1].url == "u1"
    assert out[1].accessed_time == dt.datetime(2026, 3, 16)
    assert out[2].page_type_code == "FRONTIER" and out[2].accessed_time is None
