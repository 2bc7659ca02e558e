"""Jobs that change a whole store: what they return follows from small made-up
rows, what they write keeps the store's laws."""

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from trawl.operators import claims, search
from trawl.operators.dedup import process_fetched_pages
from trawl.plans import maintenance
from trawl.sources.tables import SCHEMAS, CrawlStore

AT = dt.datetime(2026, 3, 1)


def new_store():
    return tempfile.mkdtemp(prefix="trawl-store-")


def test_a_claim_without_page_source(spark):
    page = spark.createDataFrame([(i, 1, "PROCESSING", f"u{i}", None, None, None, None, None) for i in range(1, 6)] + [(6, 1, "FRONTIER", "u6", None, None, None, None, None)], SCHEMAS["web_page"])
    resp = spark.createDataFrame([(1, 0, 404, "text/html", AT), (2, 0, None, None, AT), (3, 0, 200, "text/html", AT), (5, 0, 200, "application/pdf", AT), (6, 0, 500, None, AT)], SCHEMAS["fetch_response"])
    html = spark.createDataFrame([], SCHEMAS["fetched_html"])
    got = claims.claim_states(page, claims.claimed_page_updates(page, html, resp))
    assert {r.page_id: (r.settled, r.page_type_code, r.http_status_code) for r in got.collect()} == {
        1: (True, "HTML", 404), 2: (True, None, None), 3: (False, "PROCESSING", None), 4: (False, "PROCESSING", None), 5: (False, "PROCESSING", None)}
    assert {r.page_id for r in claims.claimed_page_updates(page, html, resp, typed=True).collect()} == {1, 2, 5}


def test_search_index_lists_every_word(spark, sf001):
    texts = [(1, "Über den Wolken, über 3 Wolken"), (2, "wolken"), (3, "-- !"), (4, "\u00e9t\u00e9 e\u0301te\u0301 Δ2"), (5, "a_b a-b")]
    got = {(r.word, r.page_id): (r.positions, r.page_words, r.n_pages) for r in search.search_index(spark.createDataFrame(texts, "page_id long, text string")).collect()}
    assert got[("über", 1)] == ([1, 4], 6, 1) and got[("wolken", 1)] == ([3, 6], 6, 2) and got[("wolken", 2)] == ([1], 1, 2)
    assert got[("\u00e9t\u00e9", 4)][0] == [1] and got[("e\u0301te\u0301", 4)][0] == [2] and got[("a", 5)] == ([1, 3], 4, 1)
    assert all(k[1] != 3 for k in got)
    index = maintenance.search_index(spark, sf001, new_store())
    page = index.groupBy("page_id").agg(F.flatten(F.collect_list("positions")).alias("p"), F.max("page_words").alias("n"))
    assert page.filter(F.sort_array("p") != F.sequence(F.lit(1), F.col("n").cast("int"))).isEmpty()
    word = "the"
    docs = {r.id for r in CrawlStore(spark, sf001).web_page.filter("page_type_code = 'HTML'").collect() if word in re.findall(r"\w+", (r.html_content or "").lower())}
    assert {r.page_id for r in index.filter(F.col("word") == word).collect()} <= docs
