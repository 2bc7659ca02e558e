"""Batch entry points: ``job(spark, data_dir, **params) -> DataFrame``.

Each reads the tables it needs from a store folder (``<data_dir>/<table>.parquet``)
and runs one job, returning its result with the documented columns. Parameters
have the crawl's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import split_url, trim_blanks, with_canonical, is_static_asset
from ..operators import (admission, checks, content, dedup, fetch, frontier, images, links,
                         reports, robots, sitemaps, store)
from ..operators.common import trimmed_candidates
from ..sources.tables import CrawlStore

DEFAULT_AS_OF = frontier.DEFAULT_AS_OF
DEFAULT_ALLOW = ["reelvault.example", "www.reelvault.example"]


def _s(spark, d) -> CrawlStore:
    return CrawlStore(spark, d)


# --- URLs -------------------------------------------------------------------

def split_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """url, scheme, netloc, path, query, fragment of each distinct trimmed URL."""
    u = _s(spark, data_dir).url_candidate.select(trim_blanks("url").alias("url")).distinct()
    p = u.withColumn("p", split_url("url"))
    return p.select("url", *[F.col(f"p.{c}").alias(c)
                             for c in ("scheme", "netloc", "path", "query", "fragment")])


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """url, canonical for each distinct candidate URL text."""
    u = _s(spark, data_dir).url_candidate.select("url").distinct()
    return with_canonical(u, "url", "canonical")


def resolve_relative_links(spark, data_dir):
    s = _s(spark, data_dir)
    return links.resolve_relative_links(s.url_candidate, s.web_page)


def host_allow_filter(spark, data_dir, prefixes=None):
    return admission.host_allow_filter(_s(spark, data_dir).url_candidate,
                                       DEFAULT_ALLOW if prefixes is None else prefixes)


def resolve_host_ip(spark, data_dir):
    s = _s(spark, data_dir)
    return admission.resolve_host_ip(s.url_candidate, s.dns_answer)


def static_asset_filter(spark, data_dir):
    u = trimmed_candidates(_s(spark, data_dir).url_candidate).select("url").distinct()
    return u.select("url", is_static_asset("url").alias("is_asset"))


def is_sitemap_url(spark, data_dir):
    s = _s(spark, data_dir)
    return sitemaps.is_sitemap_url_table(s.web_site, s.sitemap_response)


def robots_txt_urls(spark, data_dir):
    s = _s(spark, data_dir)
    return robots.robots_txt_urls(s.url_candidate, s.dns_answer, s.web_site)


def new_urls_not_in_store(spark, data_dir):
    s = _s(spark, data_dir)
    return admission.new_urls_not_in_store(s.url_candidate, s.web_page)


def quarantine_bad_candidates(spark, data_dir):
    return admission.quarantine_bad_candidates(_s(spark, data_dir).url_candidate)


def seed_frontier(spark, data_dir):
    return admission.seed_frontier(_s(spark, data_dir).url_candidate)


def sitemap_gate_filter(spark, data_dir):
    s = _s(spark, data_dir)
    return admission.sitemap_gate_filter(s.url_candidate, s.web_site)


# --- admission ----------------------------------------------------------------

def admit_frontier_pages(spark, data_dir, allow=None, bot=robots.DEFAULT_BOT):
    s = _s(spark, data_dir)
    return admission.admit_frontier_pages(s.url_candidate, s.dns_answer, s.web_site,
                                          s.robots_response, s.web_page, allow, bot)


def register_new_servers(spark, data_dir, allow=None):
    s = _s(spark, data_dir)
    return admission.register_new_servers(s.url_candidate, s.dns_answer, s.web_server, allow)


def register_new_sites(spark, data_dir, allow=None, bot=robots.DEFAULT_BOT):
    s = _s(spark, data_dir)
    return admission.register_new_sites(s.url_candidate, s.dns_answer, s.web_site,
                                        s.robots_response, allow, bot)


# --- robots -------------------------------------------------------------------

def _bodies(spark, data_dir):
    s = _s(spark, data_dir)
    return robots.site_robots_bodies(s.web_site, s.robots_response)


def parse_robots_rules(spark, data_dir, bot=robots.DEFAULT_BOT):
    return robots.parse_robots_rules(_bodies(spark, data_dir), bot)


def robots_crawl_delay(spark, data_dir, bot=robots.DEFAULT_BOT, default_delay=robots.DEFAULT_DELAY):
    return robots.robots_crawl_delay(_bodies(spark, data_dir), bot, default_delay)


def robots_sitemap_directives(spark, data_dir):
    return robots.robots_sitemap_directives(_bodies(spark, data_dir))


def robots_url_permission(spark, data_dir, bot=robots.DEFAULT_BOT):
    s = _s(spark, data_dir)
    return robots.robots_url_permission(s.url_candidate, s.web_site, s.robots_response, bot)


def robots_fetch_bodies(spark, data_dir):
    return robots.robots_fetch_bodies(_s(spark, data_dir).robots_response)


def robots_body_valid(spark, data_dir):
    return _s(spark, data_dir).web_site.select(
        "id", robots.robots_body_valid("robots_content").alias("valid"))


# --- frontier -------------------------------------------------------------------

def _fss(spark, data_dir):
    s = _s(spark, data_dir)
    return s.web_page, s.web_site, s.web_server


def frontier_eligible_pages(spark, data_dir, as_of=DEFAULT_AS_OF):
    return frontier.frontier_eligible_pages(*_fss(spark, data_dir), as_of=as_of)


def next_fetch_batch(spark, data_dir, as_of=DEFAULT_AS_OF):
    return frontier.next_fetch_batch(*_fss(spark, data_dir), as_of=as_of)


def claim_batch_pages(spark, data_dir, as_of=DEFAULT_AS_OF):
    p, s, v = _fss(spark, data_dir)
    return frontier.claim_batch_pages(p, frontier.next_fetch_batch(p, s, v, as_of))


def update_server_visits(spark, data_dir, as_of=DEFAULT_AS_OF):
    p, s, v = _fss(spark, data_dir)
    return frontier.update_server_visits(v, frontier.next_fetch_batch(p, s, v, as_of), as_of)


def frontier_head_per_server(spark, data_dir):
    s = _s(spark, data_dir)
    return frontier.frontier_head_per_server(s.web_page, s.web_site)


def fifo_frontier_top(spark, data_dir, as_of=DEFAULT_AS_OF, n=100):
    return frontier.fifo_frontier_top(*_fss(spark, data_dir), as_of=as_of, n=n)


def crawl_schedule_rounds(spark, data_dir, start=DEFAULT_AS_OF, rounds=50):
    return frontier.crawl_schedule_rounds(*_fss(spark, data_dir), start=start, rounds=rounds)


def politeness_gaps(spark, data_dir):
    s = _s(spark, data_dir)
    return reports.politeness_gaps(s.fetched_html, s.web_page, s.web_site).drop("delay")


def politeness_violations(spark, data_dir):
    s = _s(spark, data_dir)
    return reports.politeness_violations(s.fetched_html, s.web_page, s.web_site)


def server_outages(spark, data_dir):
    s = _s(spark, data_dir)
    return reports.server_outages(s.fetch_response, s.fetched_html, s.web_page, s.web_site)


def last_visit_per_server(spark, data_dir):
    s = _s(spark, data_dir)
    return reports.last_visit_per_server(s.fetched_html, s.web_page, s.web_site, s.web_server)


# --- fetch results ----------------------------------------------------------------

def final_response_per_page(spark, data_dir):
    s = _s(spark, data_dir)
    return fetch.final_response_per_page(s.fetch_response, s.fetched_html)


def redirect_hops(spark, data_dir):
    return fetch.redirect_hops(_s(spark, data_dir).fetch_response)


def mime_class(spark, data_dir):
    return fetch.mime_classes(_s(spark, data_dir).fetch_response)


def classify_fetch_result(spark, data_dir):
    s = _s(spark, data_dir)
    return fetch.classify_fetch_result(s.fetch_response, s.fetched_html)


def binary_page_records(spark, data_dir):
    s = _s(spark, data_dir)
    return fetch.binary_page_records(s.fetch_response, s.fetched_html)


def fetch_status_by_site(spark, data_dir):
    s = _s(spark, data_dir)
    return fetch.fetch_status_by_site(s.fetch_response, s.fetched_html, s.web_page)


# --- page content -------------------------------------------------------------------

def page_body_text(spark, data_dir):
    return content.page_body_text(_s(spark, data_dir).fetched_html)


def clean_page_text(spark, data_dir):
    return content.clean_page_text(_s(spark, data_dir).fetched_html)


def collapse_newlines(spark, data_dir):
    return content.collapse_page_newlines(_s(spark, data_dir).fetched_html)


def content_hash(spark, data_dir):
    return content.page_hashes(_s(spark, data_dir).fetched_html)


def valid_utf8_html(spark, data_dir):
    return content.valid_utf8_html(_s(spark, data_dir).fetched_html)


def exact_duplicate_labels(spark, data_dir):
    s = _s(spark, data_dir)
    return dedup.exact_duplicate_labels(s.fetched_html, s.web_page)


def duplicate_lookup_registry(spark, data_dir):
    s = _s(spark, data_dir)
    return dedup.duplicate_lookup_registry(s.fetched_html, s.web_page)


def first_page_per_hash(spark, data_dir):
    return dedup.first_page_per_hash(_s(spark, data_dir).fetched_html)


def process_fetched_pages(spark, data_dir):
    s = _s(spark, data_dir)
    return dedup.process_fetched_pages(s.fetched_html, s.fetch_response, s.web_page)


def apply_page_updates(spark, data_dir, as_of=DEFAULT_AS_OF):
    s = _s(spark, data_dir)
    upd = dedup.process_fetched_pages(s.fetched_html, s.fetch_response, s.web_page)
    return dedup.apply_page_updates(s.web_page, upd, as_of)


def duplicate_cluster_sizes(spark, data_dir):
    return dedup.duplicate_cluster_sizes(_s(spark, data_dir).web_page)


# --- links, images, sitemaps ------------------------------------------------------------

def extract_hrefs(spark, data_dir):
    return links.extract_hrefs(_s(spark, data_dir).fetched_html)


def extract_js_locations(spark, data_dir):
    return links.extract_js_locations(_s(spark, data_dir).fetched_html)


def extract_page_links(spark, data_dir):
    return links.extract_page_links(_s(spark, data_dir).fetched_html)


def link_edges_resolve(spark, data_dir):
    s = _s(spark, data_dir)
    return links.link_edges_resolve(s.fetched_html, s.web_page, s.web_link)


def link_in_degree(spark, data_dir):
    return links.link_in_degree(_s(spark, data_dir).web_link)


def top_linked_pages(spark, data_dir, k=100):
    s = _s(spark, data_dir)
    return links.top_linked_pages(s.web_link, s.web_page, k)


def site_link_graph(spark, data_dir):
    s = _s(spark, data_dir)
    return links.site_link_graph(s.web_link, s.web_page)


def crawl_depth_from_seeds(spark, data_dir):
    s = _s(spark, data_dir)
    return links.crawl_depth_from_seeds(s.url_candidate, s.web_page, s.web_link)


def extract_image_srcs(spark, data_dir):
    return images.extract_image_srcs(_s(spark, data_dir).fetched_html)


def image_name_and_type(spark, data_dir):
    return images.image_name_and_type(_s(spark, data_dir).fetched_html)


def image_row_validity(spark, data_dir):
    return images.image_row_validity(_s(spark, data_dir).web_image)


def extract_page_images(spark, data_dir):
    return images.extract_page_images(_s(spark, data_dir).fetched_html)


def sitemap_locs(spark, data_dir):
    return sitemaps.sitemap_locs(_s(spark, data_dir).sitemap_response)


def expand_sitemaps(spark, data_dir):
    s = _s(spark, data_dir)
    return sitemaps.expand_sitemaps(s.web_site, s.sitemap_response, s.web_page)


# --- checks and reports ---------------------------------------------------------------

def _five(spark, data_dir):
    s = _s(spark, data_dir)
    return s.web_page, s.web_site, s.web_server, s.web_link, s.web_image


def duplicate_key_report(spark, data_dir):
    return checks.duplicate_key_report(*_five(spark, data_dir))


def orphan_key_report(spark, data_dir):
    return checks.orphan_key_report(*_five(spark, data_dir))


def length_limit_report(spark, data_dir):
    s = _s(spark, data_dir)
    return checks.length_limit_report(s.web_page, s.web_site, s.web_image)


def page_state_check(spark, data_dir):
    return checks.page_state_check(_s(spark, data_dir).web_page)


def store_health_summary(spark, data_dir):
    return checks.store_health_summary(*_five(spark, data_dir))


def enforce_unique_page_urls(spark, data_dir):
    return checks.enforce_unique_page_urls(_s(spark, data_dir).web_page)


def verify_stored_hashes(spark, data_dir):
    return checks.verify_stored_hashes(_s(spark, data_dir).web_page)


def stuck_processing_pages(spark, data_dir):
    s = _s(spark, data_dir)
    return checks.stuck_processing_pages(s.web_page, s.fetched_html, s.fetch_response)


def site_dns_drift(spark, data_dir):
    s = _s(spark, data_dir)
    return checks.site_dns_drift(s.web_site, s.web_server, s.dns_answer)


def site_crawl_summary(spark, data_dir):
    s = _s(spark, data_dir)
    return reports.site_crawl_summary(s.web_page, s.web_site)


def approx_content_length_quantiles(spark, data_dir):
    return reports.approx_content_length_quantiles(_s(spark, data_dir).web_page)


def approx_distinct_urls_per_host(spark, data_dir):
    return reports.approx_distinct_urls_per_host(_s(spark, data_dir).url_candidate)


def frontier_drain_estimate(spark, data_dir, as_of=DEFAULT_AS_OF):
    return reports.frontier_drain_estimate(*_fss(spark, data_dir), as_of=as_of)


def robots_rule_coverage(spark, data_dir, bot=robots.DEFAULT_BOT):
    s = _s(spark, data_dir)
    return robots.robots_rule_coverage(s.web_page, s.web_site, s.robots_response, bot)


def duplicate_share_by_site(spark, data_dir):
    s = _s(spark, data_dir)
    upd = dedup.process_fetched_pages(s.fetched_html, s.fetch_response, s.web_page)
    return reports.duplicate_share_by_site(upd, s.web_page)


def page_update_transitions(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Type changes the fetched batch's page updates would make to the store."""
    s = _s(spark, data_dir)
    upd = dedup.process_fetched_pages(s.fetched_html, s.fetch_response, s.web_page)
    after = dedup.apply_page_updates(s.web_page, upd, as_of)
    return checks.page_state_transitions(s.web_page, after)


# --- store upkeep and hand-over -----------------------------------------------------------

def load_crawl_store(spark, data_dir):
    """Rows that loading the raw store tables sets aside, with the reason
    (``plans.maintenance.load_store`` also writes the new store)."""
    return store.rejected_rows(store.load_verdicts(*_five(spark, data_dir)))


def page_store_changes(spark, data_dir):
    s = _s(spark, data_dir)
    return store.page_store_changes(s.web_page, s.web_page_next)


def recover_interrupted_crawl(spark, data_dir):
    s = _s(spark, data_dir)
    return store.recover_interrupted_crawl(s.web_page, s.web_server, s.fetched_html, s.fetch_response)


def crawled_documents(spark, data_dir):
    s = _s(spark, data_dir)
    return store.crawled_documents(s.web_page, s.web_site)


def broken_links(spark, data_dir):
    s = _s(spark, data_dir)
    return links.broken_links(s.web_link, s.web_page)


def page_link_rank(spark, data_dir):
    s = _s(spark, data_dir)
    return links.page_link_rank(s.web_page, s.web_link)


def admit_page_links(spark, data_dir, allow=None):
    """Links of the fetched pages that lead to stored pages or to new ones
    (``plans.crawl.crawl_work_loop`` stores both)."""
    s = _s(spark, data_dir)
    return admission.admit_page_links(links.extract_page_links(s.fetched_html), s.web_page, s.web_site, s.dns_answer,
                                      s.robots_response, allow)


def refresh_site_robots(spark, data_dir):
    s = _s(spark, data_dir)
    return admission.refresh_site_robots(s.web_site, s.robots_response)


def robots_recheck_frontier(spark, data_dir):
    s = _s(spark, data_dir)
    return robots.robots_recheck_frontier(s.web_page, s.web_site, s.robots_response)


def robots_visit_clock(spark, data_dir):
    s = _s(spark, data_dir)
    return robots.robots_visit_clock(s.robots_response, s.web_site, s.web_server, s.dns_answer)


def sitemap_freshness(spark, data_dir):
    s = _s(spark, data_dir)
    return sitemaps.sitemap_freshness(s.web_site, s.sitemap_response, s.web_page, s.url_candidate)
