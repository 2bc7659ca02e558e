"""Crawl reports: site summaries, politeness, server clocks, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.urls import url_host, with_canonical
from ..session import materialize
from .fetch import final_response_per_page

# Fetches of one server are split into minute buckets for ordering work, so a
# hot server never becomes one window partition (politeness keeps a minute of
# one server to a few dozen fetches); the gap at each bucket border is taken
# from the previous non-empty bucket's last visit.
GAP_BUCKET = "minute"


def site_crawl_summary(web_page: DataFrame, web_site: DataFrame) -> DataFrame:
    """Per site: pages in each crawl state and distinct stored contents."""
    t = F.col("page_type_code")
    known = ["FRONTIER", "PROCESSING", "HTML", "DUPLICATE", "BINARY"]
    g = web_page.groupBy("site_id").agg(
        *[F.count_if(t == k).alias(k.lower()) for k in known],
        F.count_if(t.isNull()).alias("failed"),
        F.count_if(t.isNotNull() & ~t.isin(*known)).alias("other"),
        F.countDistinct(F.when(t == "HTML", F.col("html_hash"))).alias("distinct_hashes"))
    s = web_site.select(F.col("id").alias("site_id"), F.struct("id", "domain").alias("s")) \
        .groupBy("site_id").agg(F.min("s").alias("s")).select("site_id", F.col("s.domain").alias("domain"))
    return g.join(s, "site_id", "left").select(
        "site_id", "domain", "frontier", "processing", "html", "duplicate", "binary", "failed",
        "other", "distinct_hashes")


def server_visits(fetched_html: DataFrame, web_page: DataFrame, web_site: DataFrame) -> DataFrame:
    """page_id, fetched_at, server_id, delay: distinct deliveries mapped to
    their server through the page and site stores."""
    v = fetched_html.select("page_id", "fetched_at").distinct()
    p = web_page.select(F.col("id").alias("page_id"), "site_id")
    s = web_site.select(F.col("id").alias("site_id"), "server_id", "delay")
    return v.join(p, "page_id").join(s, "site_id").filter(F.col("server_id").isNotNull()) \
        .select("page_id", "fetched_at", "server_id", "delay")


def politeness_gaps(fetched_html: DataFrame, web_page: DataFrame, web_site: DataFrame,
                    bucket: str = GAP_BUCKET) -> DataFrame:
    """page_id, server_id, fetched_at, gap_seconds, wait_seconds per visit.

    gap: seconds since the server's previous visit (ordered by time, then
    page id); wait: delay - gap when that exceeds 1 s, else 0.
    """
    v = server_visits(fetched_html, web_page, web_site).withColumn(
        "b", F.date_trunc(bucket, "fetched_at"))
    key = F.struct("fetched_at", "page_id")
    w = Window.partitionBy("server_id", "b").orderBy("fetched_at", "page_id")
    v = v.withColumn("prev_in", F.lag(key).over(w))
    last = v.groupBy("server_id", "b").agg(F.max(key).alias("last"))
    wb = Window.partitionBy("server_id").orderBy("b")
    last = last.withColumn("prev_b", F.lag("last").over(wb)).select("server_id", "b", "prev_b")
    v = v.join(last, ["server_id", "b"])
    prev = F.coalesce(F.col("prev_in"), F.col("prev_b"))
    gap = (F.expr("timestampdiff(MICROSECOND, __p, fetched_at)") / 1e6)
    v = v.withColumn("__p", prev["fetched_at"]).withColumn("gap_seconds", gap)
    need = F.col("delay") - F.col("gap_seconds")
    wait = F.when(F.col("gap_seconds").isNull() | F.col("delay").isNull(), F.lit(None).cast("double")) \
        .when(need > 1, need).otherwise(F.lit(0.0))
    return v.select("page_id", "server_id", "fetched_at", "gap_seconds", wait.alias("wait_seconds"),
                    "delay")


def politeness_violations(fetched_html: DataFrame, web_page: DataFrame,
                          web_site: DataFrame) -> DataFrame:
    """Visits that came no later than the site's delay after the previous one."""
    g = politeness_gaps(fetched_html, web_page, web_site)
    return g.filter(F.col("gap_seconds").isNotNull() & F.col("delay").isNotNull()
                    & (F.col("gap_seconds") <= F.col("delay"))).select(
        "page_id", "server_id", "fetched_at", "gap_seconds", "delay")


def server_outages(fetch_response: DataFrame, fetched_html: DataFrame, web_page: DataFrame, web_site: DataFrame) -> DataFrame:
    """server_id, first_page, started, ended, failed, recovered_at of each run
    of failed fetches (no answer, or status 500 and above) of a server.

    Fetches are ordered by time, then page id. Those of one run have the same
    next good fetch, so a run is a plain group; that fetch is looked for within
    the server's minute, then among its later minutes, so that a busy server's
    fetches never gather in one task.
    """
    times = fetch_response.select("page_id", F.col("received_at").alias("at")).unionByName(fetched_html.select("page_id", F.col("fetched_at").alias("at")))
    server = web_page.select(F.col("id").alias("page_id"), "site_id").join(
        web_site.select(F.col("id").alias("site_id"), "server_id").filter("server_id is not null"), "site_id").select("page_id", "server_id")
    status = F.col("status_code")
    fetches = (final_response_per_page(fetch_response, fetched_html).join(times.groupBy("page_id").agg(F.max("at").alias("at")), "page_id").join(server, "page_id")
               .select("server_id", F.date_trunc(GAP_BUCKET, "at").cast("timestamp_ntz").alias("b"), F.struct("at", "page_id").alias("fetch"),
                       (status.isNull() | (status >= 500)).alias("bad")))
    fetches = materialize(fetches)
    good = F.when(~F.col("bad"), F.col("fetch"))
    later = Window.partitionBy("server_id").orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    minutes = fetches.groupBy("server_id", "b").agg(F.min(good).alias("first")).withColumn("next_minute", F.min("first").over(later)).drop("first")
    own = Window.partitionBy("server_id", "b").orderBy("fetch").rowsBetween(1, Window.unboundedFollowing)
    runs = fetches.withColumn("next", F.min(good).over(own)).filter("bad").join(minutes, ["server_id", "b"])
    runs = runs.groupBy("server_id", F.coalesce("next", "next_minute").alias("next")).agg(
        F.min("fetch").alias("first"), F.max("fetch").alias("last"), F.count("*").alias("failed"))
    return runs.select("server_id", F.col("first.page_id").alias("first_page"), F.col("first.at").alias("started"), F.col("last.at").alias("ended"),
                       "failed", F.col("next.at").alias("recovered_at"))


def last_visit_per_server(fetched_html: DataFrame, web_page: DataFrame, web_site: DataFrame,
                          web_server: DataFrame) -> DataFrame:
    """server_id, last_fetch, n_fetches, stored_last_visit, behind."""
    v = server_visits(fetched_html, web_page, web_site)
    g = v.groupBy("server_id").agg(F.max("fetched_at").alias("last_fetch"),
                                   F.count(F.lit(1)).alias("n_fetches"))
    s = web_server.groupBy(F.col("id").alias("server_id")).agg(
        F.max("last_visit").alias("stored_last_visit"))
    j = g.join(s, "server_id", "left")
    behind = F.col("stored_last_visit").isNull() | (F.col("stored_last_visit") < F.col("last_fetch"))
    return j.select("server_id", "last_fetch", "n_fetches", "stored_last_visit",
                    behind.alias("behind"))


def approx_content_length_quantiles(web_page: DataFrame, accuracy: int = 1000) -> DataFrame:
    """site_id, n, p50, p90 of stored text length per site.

    Quantile sketches merge partially before the shuffle; with ``accuracy``
    1000 the rank error is at most 0.1 % of n, and groups of up to 500
    values are kept whole, so small sites are exact.
    """
    p = web_page.filter((F.col("page_type_code") == "HTML") & F.col("html_content").isNotNull()) \
        .select("site_id", F.length("html_content").alias("len"))
    g = p.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.9], accuracy).alias("q"))
    return g.select("site_id", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"))


def approx_distinct_urls_per_host(url_candidate: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """host, approx_urls: distinct canonical URLs per host, estimated.

    A theta sketch per host merges partially before the shuffle; below 2^14
    distinct URLs it holds every hash and is exact, above it its relative
    standard error is under 1 %.
    """
    c = with_canonical(url_candidate.select("url"), "url", "canonical").filter(F.col("canonical").isNotNull())
    c = c.select("canonical", url_host("canonical").alias("host"))
    g = c.groupBy("host").agg(F.theta_sketch_agg("canonical", lg_nom_entries).alias("s"))
    return g.select("host", F.theta_sketch_estimate("s").cast("double").alias("approx_urls"))


def frontier_drain_estimate(web_page: DataFrame, web_site: DataFrame, web_server: DataFrame,
                            as_of="2026-03-16 00:00:00") -> DataFrame:
    """server_id, waiting, eligible_now, locked, min_delay, max_delay, drain_seconds.

    A capacity view of each server's queue: how many FRONTIER pages wait, how
    many could be taken at ``as_of``, and the seconds a polite crawl needs to
    take them all one per round, with each take waiting more than its site's
    delay (one-second rounds): the sum of (delay + 1) over the waiting pages.
    Null drain_seconds means some waiting page has no delay or the server is
    locked, so the queue cannot drain.
    """
    from .frontier import eligible_now, frontier_with_servers

    f = frontier_with_servers(web_page, web_site, web_server)
    return f.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.count_if(eligible_now(as_of)).alias("eligible_now"),
        F.max(F.coalesce(F.col("lock"), F.lit(True))).alias("locked"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.when((F.count_if(F.col("delay").isNull()) == 0)
               & ~F.max(F.coalesce(F.col("lock"), F.lit(True))),
               F.sum(F.col("delay").cast("long") + 1)).alias("drain_seconds"))


def duplicate_share_by_site(updates: DataFrame, web_page: DataFrame) -> DataFrame:
    """site_id, pages, duplicates, duplicate_share, top_keeper_id, top_keeper_pages.

    Over page-store updates of a fetched batch: per site, how many processed
    pages were labelled DUPLICATE, and the keeper page most of them point to
    (ties: smallest id), which spots template or error pages served as
    content. Sites come from the page store (null when the page is unknown).
    """
    u = updates.join(web_page.select(F.col("id").alias("page_id"), "site_id"), "page_id", "left")
    dup = F.col("page_type_code") == "DUPLICATE"
    per_site = u.groupBy("site_id").agg(F.count(F.lit(1)).alias("pages"),
                                        F.count_if(dup).alias("duplicates"))
    keep = (u.filter(dup).groupBy("site_id", "duplicate_page_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("site_id").agg(F.max(F.struct(
                F.col("n"), (-F.col("duplicate_page_id")).alias("neg_id"))).alias("t")))
    return per_site.join(keep, "site_id", "left").select(
        "site_id", "pages", "duplicates",
        (F.col("duplicates") / F.col("pages")).alias("duplicate_share"),
        (-F.col("t.neg_id")).alias("top_keeper_id"), F.col("t.n").alias("top_keeper_pages"))
