"""Composite crawl runs over a store folder: start a crawl, run the work loop.

The store is a folder of snapshots (see ``sources.snapshots``). A run reads the
newest snapshot of each store table (falling back to the initial tables of
``data_dir``), computes the next state as DataFrames and writes new snapshots,
never overwriting the one it reads. New rows get ids above the current
maximum; the rows are materialised before other tables refer to their ids, so
recomputation after a lost executor cannot renumber them.

Fetching pages over the network is outside Spark: the fetch layer lands page
sources and response chains (``fetched_html``, ``fetch_response``), and the
loop consumes those that belong to the pages it claimed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import URL_GRAMMAR, strip_host_mask, trim_blanks
from ..operators import admission, checks, claims, dedup, fetch, frontier, images, links, robots, sitemaps
from ..session import checkpoint_dir, materialize, spread
from ..sources.snapshots import append_rows, next_ids, path_exists, read_latest, write_snapshot
from ..sources.tables import SCHEMAS, CrawlStore, page_rows

DEFAULT_AS_OF = frontier.DEFAULT_AS_OF


class StoreState:
    """Newest snapshot of each store table, with the initial tables as base."""

    def __init__(self, spark: SparkSession, data_dir: str, store_dir: str):
        self.spark, self.base, self.store = spark, CrawlStore(spark, data_dir), store_dir

    def table(self, name: str) -> DataFrame:
        snap = read_latest(self.spark, self.store, name)
        if snap is None and name == "page_data":  # made by the crawl alone
            return self.spark.createDataFrame([], SCHEMAS[name])
        return snap if snap is not None else self.base.read(name)

    def open_sites(self) -> DataFrame:
        """Sites whose pages may be fetched: their robots.txt was answered."""
        return admission.answered_sites(self.table("web_site"), self.base.robots_response)

    @property
    def removed_hosts_path(self) -> str:
        return f"{self.store.rstrip('/')}/removed_hosts"

    def not_removed(self, urls: DataFrame) -> DataFrame:
        """The ``urls`` rows whose host was not removed for good."""
        if not path_exists(self.spark, self.removed_hosts_path):
            return urls
        removed = self.spark.read.schema("host string").parquet(self.removed_hosts_path).distinct()
        host = F.coalesce(F.lower(F.regexp_extract(trim_blanks("url"), URL_GRAMMAR, 3)), F.lit(""))
        return urls.withColumn("host", host).join(removed, "host", "left_anti").select(urls.columns)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        write_snapshot(df, self.store, name)
        return self.table(name)


def admit_into_store(state: StoreState, candidates: DataFrame, allow=None) -> dict:
    """Admit candidate rows into the store: new servers, sites and FRONTIER pages.

    Stored sites first take the robots.txt answers that have landed since:
    pages that the new rules forbid leave the frontier (links may lead to them,
    so their rows stay), and the robots.txt fetches count as
    visits of their servers.
    Candidates that can never be admitted go to ``<store>/rejects/url_candidate``,
    and robots.txt files that nobody has fetched yet to ``<store>/robots_to_fetch``.
    Returns the new rows of each table (already written as new snapshots).
    """
    dns, robots_response = state.base.dns_answer, state.base.robots_response
    candidates = state.not_removed(candidates)
    site, page = state.table("web_site"), state.table("web_page")
    forbidden = materialize(robots.robots_recheck_frontier(page, site, robots_response).select("page_id"))
    if not forbidden.isEmpty():
        page = state.write("web_page", robots.withdraw_pages(page, forbidden))
    server = state.write("web_server", robots.robots_visit_clock(robots_response, site, state.table("web_server"), dns))
    site = state.write("web_site", admission.refresh_site_robots(site, robots_response))
    append_rows(admission.quarantine_bad_candidates(candidates), f"{state.store}/rejects/url_candidate")
    urls, one_per_host = admission.distinct_urls(candidates)
    answered = robots_response.select(F.lower("domain").alias("host"))
    append_rows(robots.robots_txt_urls(one_per_host, dns, site).join(answered, "host", "left_anti"), f"{state.store}/robots_to_fetch")

    new_srv = admission.register_new_servers(one_per_host, dns, server, allow)
    new_srv = next_ids(new_srv, server)
    server = state.write("web_server", server.unionByName(new_srv.select(server.columns)))

    new_sites = admission.register_new_sites(one_per_host, dns, site, robots_response, allow)
    by_ip = server.select(F.col("id").alias("server_id"),
                          strip_host_mask("ip_address").alias("ip")).groupBy("ip").agg(
        F.min("server_id").alias("server_id"))
    new_sites = new_sites.join(by_ip, "ip", "left").select(
        "domain", "server_id", "robots_content", "sitemap_content", "delay")
    new_sites = next_ids(new_sites, site)
    site = state.write("web_site", site.unionByName(new_sites.select(site.columns)))

    adm = admission.admit_frontier_pages(urls, dns, site, robots_response, page, allow)
    site_of = site.select(F.lower("domain").alias("host"), F.col("id")).groupBy("host").agg(
        F.min("id").alias("site_id"))
    rows = next_ids(page_rows(adm.join(site_of, "host", "left")), page)
    state.write("web_page", page.unionByName(rows.select(page.columns)))
    return {"web_server": new_srv, "web_site": new_sites, "web_page": rows}


def feed_sitemap_sites(state: StoreState) -> DataFrame:
    """Sites that publish a sitemap get no link-found pages (the sitemap gate);
    expand their sitemaps and append the found URLs as FRONTIER pages under
    the sitemap's site (of several, the smallest id), with no host or robots
    test. Returns the new rows."""
    site, page = state.table("web_site"), state.table("web_page")
    found = sitemaps.expand_sitemaps(site, state.base.sitemap_response, page)
    found = state.not_removed(found.groupBy("url").agg(F.min("site_id").alias("site_id")))
    rows = next_ids(page_rows(found), page)
    state.write("web_page", page.unionByName(rows.select(page.columns)))
    return rows


def enforce_unique_urls(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Keep one page per URL (smallest id) in a new page snapshot; the other
    rows go to ``<store>/rejects/web_page``. Returns the kept snapshot."""
    state = StoreState(spark, data_dir, store_dir)
    kept, dropped = checks.split_unique_pages(state.table("web_page"))
    append_rows(dropped, f"{store_dir.rstrip('/')}/rejects/web_page")
    return state.write("web_page", kept)


def run_round(state: StoreState, as_of) -> DataFrame:
    """One worker round: choose the polite batch, claim its pages, stamp servers."""
    page, server = state.table("web_page"), state.table("web_server")
    batch = materialize(frontier.next_fetch_batch(page, state.open_sites(), server, as_of))
    state.write("web_page", frontier.claim_batch_pages(page, batch))
    state.write("web_server", frontier.update_server_visits(server, batch, as_of))
    return batch


def _at(as_of, k: int) -> str:
    """``as_of`` plus ``k`` seconds, as wall-clock text (no time zone involved)."""
    t = _dt.datetime.fromisoformat(str(as_of)) + _dt.timedelta(seconds=k)
    return t.isoformat(sep=" ")


def store_folder(spark, store_dir):
    """``store_dir``, or a new folder beside the cluster's checkpoints."""
    return store_dir or f"{checkpoint_dir(spark).rstrip('/')}/crawl-store-{uuid.uuid4().hex[:12]}"


def crawl_start(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                rounds: int = 1, as_of=DEFAULT_AS_OF, allow=None) -> DataFrame:
    """Start or restart a crawl: admit the seed URLs as written, feed sites
    that publish a sitemap from it, then run ``rounds`` worker rounds one
    second apart over the stored frontier.

    Returns the pages claimed, with page_id, url, site_id, server_id, round.
    """
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    seeds = state.base.url_candidate.filter(F.col("origin") == "seed")
    admit_into_store(state, seeds, allow)
    feed_sitemap_sites(state)
    out = None
    for k in range(rounds):
        ts = _at(as_of, k)
        b = run_round(state, ts).withColumn("round", F.lit(k + 1))
        out = b if out is None else out.unionByName(b)
    return out


def crawl_work_loop(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                    as_of=DEFAULT_AS_OF, allow=None, typed: bool = False) -> DataFrame:
    """Run the crawl until no landed fetch result is left to process.

    Each turn takes the claimed pages and those of the frontier whose result
    the fetch layer has landed: classify, clean, hash and de-duplicate them,
    update the page store, record images, admit the links found, and record the
    edges. Pages of the frontier are taken however long their servers had to
    wait between them, and move their servers' clocks on. Pages without a
    result stay as they are, and the run after it has landed processes them; so
    do pages of locked servers and of sites whose robots.txt nobody has
    answered for. With ``typed``, document downloads become BINARY pages with a
    page_data row.

    Returns the final page snapshot.
    """
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    fetched, responses = state.base.fetched_html, state.base.fetch_response
    landed = materialize(claims.landed_results(fetched, responses, typed))
    while True:
        page, server = state.table("web_page"), state.table("web_server")
        news = materialize(claims.awaited_results(page, landed))
        batch = materialize(frontier.drainable_pages(page, state.open_sites(), server).join(news, "page_id", "left_semi"))
        claimed = materialize(news.filter("claimed").select("page_id").unionByName(batch.select("page_id")))
        if claimed.isEmpty():
            return page
        state.write("web_server", frontier.clocks_after_draining(server, batch, as_of))
        got = fetched.join(claimed, "page_id", "left_semi")
        resp = responses.join(claimed, "page_id", "left_semi")
        page = frontier.claim_batch_pages(page, batch)
        upd = claims.claimed_page_updates(page, got, resp, typed)
        state.write("web_page", dedup.apply_page_updates(page, upd, as_of))
        if typed:
            stored = state.table("page_data")
            docs = next_ids(fetch.page_data_rows(fetch.binary_page_records(resp, got)), stored)
            state.write("page_data", stored.unionByName(docs.select(stored.columns)))
        stored = state.table("web_image")
        imgs = next_ids(images.image_rows(images.extract_page_images(got), as_of), stored)
        state.write("web_image", stored.unionByName(imgs.select(stored.columns)))
        found = materialize(spread(links.extract_page_links(got).join(
            got.groupBy("page_id").agg(F.max("fetched_at").alias("found_at")), "page_id")))
        admit_into_store(state, found.select("url", F.lit("link").alias("origin"),
                                             F.col("page_id").alias("from_page"), "found_at"), allow)
        stored = state.table("web_link")
        page = state.table("web_page")
        led = admission.admit_page_links(found, page, state.table("web_site"), state.base.dns_answer, state.base.robots_response, allow)
        edges = links.new_edges(led.select(F.col("from_page").alias("page_id"), F.col("to_url").alias("url")), page, stored)
        state.write("web_link", stored.unionByName(edges.select(stored.columns)))
