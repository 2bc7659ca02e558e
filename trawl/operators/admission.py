"""Frontier admission: seeds, DNS, servers, sites, robots, known URLs.

Admission follows the crawl's order of checks, cheapest first: the host
allow-list and DNS filter the candidates before any robots work; server and
site rows are made for every resolved host (a URL later denied by robots
still creates its site); robots permission, the sitemap gate and the
known-URL anti-join come last. Candidate URL text is de-duplicated before any
per-URL work, so the hot home page that makes up a large share of candidate
rows is handled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import (URL_GRAMMAR, host_allowed, strip_host_mask, trim_blanks,
                              with_canonical)
from ..session import materialize, spread
from .common import newest_per_key
from .known_urls import absent_urls
from .robots import (DEFAULT_BOT, DEFAULT_DELAY, parse_robots_rules, robots_crawl_delay,
                     robots_fetch_bodies, robots_sitemap_directives, site_robots_bodies,
                     url_permissions)

NEVER_VISITED = "1970-01-01 00:00:00"


def seed_frontier(url_candidate: DataFrame) -> DataFrame:
    """url, first_found of the configured start URLs, kept exactly as written."""
    s = url_candidate.filter(F.col("origin") == "seed").select(
        trim_blanks("url").alias("url"), "found_at").filter(F.col("url") != "")
    return s.groupBy("url").agg(F.min("found_at").alias("first_found"))


def seeds_from_setting(spark, seed_urls: str) -> DataFrame:
    """url rows from a comma-separated seed setting, each taken as written."""
    df = spark.createDataFrame([(seed_urls,)], "s string")
    return df.select(F.explode(F.split("s", ",")).alias("url")).select(trim_blanks("url").alias("url")) \
        .filter(F.col("url") != "").distinct()


def candidate_hosts(url_candidate: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """url, scheme, host: distinct trimmed candidate URLs with a netloc that
    passes the allow-list; host is the lower-cased netloc (port kept)."""
    u = url_candidate.select(trim_blanks("url").alias("url")).distinct()
    u = u.select("url", F.lower(F.regexp_extract("url", URL_GRAMMAR, 1)).alias("scheme"),
                 F.lower(F.regexp_extract("url", URL_GRAMMAR, 3)).alias("host"))
    return u.filter((F.col("host") != "") & host_allowed("host", allow))


def distinct_urls(url_candidate: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(url: every distinct trimmed candidate URL; url: one of them for each
    scheme and host), both written out. The second is all that servers, sites
    and robots.txt addresses need."""
    urls = materialize(spread(url_candidate.select(trim_blanks("url").alias("url")).distinct()))
    part = lambda i: F.lower(F.regexp_extract("url", URL_GRAMMAR, i))
    return urls, materialize(urls.groupBy(part(1), part(3)).agg(F.min("url").alias("url")).select("url"))


def host_allow_filter(url_candidate: DataFrame, prefixes: list[str]) -> DataFrame:
    """url, host of distinct trimmed candidate URLs whose host starts with an
    allowed prefix (case-insensitive prefix test)."""
    return candidate_hosts(url_candidate, prefixes).select("url", "host")


def dns_latest(dns_answer: DataFrame) -> DataFrame:
    """host (lower-cased), ip of the newest DNS answer (ties: greatest ip,
    nulls last)."""
    d = dns_answer.withColumn("host", F.lower("host"))
    return newest_per_key(d, "host", [F.col("resolved_at"), F.col("ip").isNotNull(), F.col("ip")],
                          ["ip"])


def resolve_host_ip(url_candidate: DataFrame, dns_answer: DataFrame) -> DataFrame:
    """host, ip, resolved for every distinct candidate host."""
    hosts = candidate_hosts(url_candidate).select("host").distinct()
    return hosts.join(dns_latest(dns_answer), "host", "left").select(
        "host", "ip", F.col("ip").isNotNull().alias("resolved"))


def _resolved_hosts(url_candidate, dns_answer, allow):
    hosts = candidate_hosts(url_candidate, allow).select("host").distinct()
    return hosts.join(dns_latest(dns_answer).filter(F.col("ip").isNotNull()), "host")


def register_new_servers(url_candidate: DataFrame, dns_answer: DataFrame, web_server: DataFrame,
                         allow: list[str] | None = None) -> DataFrame:
    """ip_address, last_visit, lock of servers to add: addresses of resolved
    candidate hosts that no stored server holds (stored '/32' ignored)."""
    ips = _resolved_hosts(url_candidate, dns_answer, allow).select(F.col("ip").alias("ip_address")).distinct()
    known = web_server.select(strip_host_mask("ip_address").alias("ip_address"))
    return ips.join(known, "ip_address", "left_anti").select(
        "ip_address", F.lit(NEVER_VISITED).cast("timestamp_ntz").alias("last_visit"),
        F.lit(False).alias("lock"))


def sites_for_hosts(hosts: DataFrame, robots_response: DataFrame, bot: str = DEFAULT_BOT,
                    default_delay: int = DEFAULT_DELAY) -> DataFrame:
    """domain, ip, robots_content, delay, sitemap_content for (host, ip) rows:
    the site rows registration makes from each host's newest robots fetch."""
    fetched = robots_fetch_bodies(robots_response).select(
        F.col("domain").alias("host"), F.when(F.col("valid"), F.col("body")).alias("body"))
    b = hosts.join(fetched, "host", "left").select(F.col("host").alias("domain"), "ip", "body")
    bodies = b.select("domain", "body")
    delay = robots_crawl_delay(bodies, bot, default_delay)
    maps = robots_sitemap_directives(bodies)
    return (b.join(delay, "domain", "left").join(maps, "domain", "left")
            .select("domain", "ip", F.col("body").alias("robots_content"),
                    F.coalesce("delay", F.lit(default_delay)).cast("int").alias("delay"),
                    F.when(F.col("body").isNotNull(), F.col("sitemaps")).alias("sitemap_content")))


def register_new_sites(url_candidate: DataFrame, dns_answer: DataFrame, web_site: DataFrame,
                       robots_response: DataFrame, allow: list[str] | None = None,
                       bot: str = DEFAULT_BOT, default_delay: int = DEFAULT_DELAY) -> DataFrame:
    """domain, ip, robots_content, delay, sitemap_content of sites to add:
    resolved candidate hosts whose domain no stored site holds."""
    known = web_site.select(F.lower("domain").alias("host"))
    hosts = _resolved_hosts(url_candidate, dns_answer, allow).join(known, "host", "left_anti")
    return sites_for_hosts(hosts, robots_response, bot, default_delay)


def _site_gate(web_site: DataFrame, new_sites: DataFrame) -> DataFrame:
    """host, sitemap_content of the site each host belongs to (stored site with
    the smallest id, else the site registration would make)."""
    held = web_site.select(F.lower("domain").alias("host"),
                           F.struct("id", "sitemap_content").alias("s")) \
        .filter(F.col("host").isNotNull()).groupBy("host").agg(F.min("s").alias("s")) \
        .select("host", F.col("s.sitemap_content").alias("sitemap_content"))
    new = new_sites.select(F.col("domain").alias("host"), "sitemap_content")
    return held.unionByName(new.join(held.select("host"), "host", "left_anti"))


def _tested_hosts(url_candidate: DataFrame, dns_answer: DataFrame, web_site: DataFrame, robots_response: DataFrame,
                  allow: list[str] | None, bot: str) -> tuple[DataFrame, DataFrame]:
    """(url, host, ip of the candidates whose host is allowed and resolves;
    host, sitemap_content of their sites), both written out: the first feeds
    several branches, and joins with the second can be split at a hot host."""
    dns = materialize(dns_latest(dns_answer).filter(F.col("ip").isNotNull()))
    res = materialize(candidate_hosts(url_candidate, allow).join(dns, "host").select("url", "host", "ip"))
    known = web_site.select(F.lower("domain").alias("host"))
    new_hosts = res.select("host", "ip").distinct().join(known, "host", "left_anti")
    return res, materialize(_site_gate(web_site, sites_for_hosts(new_hosts, robots_response, bot)))


def _permitted(urls: DataFrame, web_site: DataFrame, robots_response: DataFrame, bot: str) -> DataFrame:
    """The (url, host, ip) rows that robots.txt of their site lets ``bot`` fetch."""
    rules = parse_robots_rules(site_robots_bodies(web_site, robots_response), bot)
    perm = url_permissions(urls.select("url", F.col("host").alias("domain"), "ip"), rules, carry=("ip",))
    return perm.filter("allowed").select("url", F.col("domain").alias("host"), "ip")


def admit_frontier_pages(url_candidate: DataFrame, dns_answer: DataFrame, web_site: DataFrame,
                         robots_response: DataFrame, web_page: DataFrame,
                         allow: list[str] | None = None, bot: str = DEFAULT_BOT) -> DataFrame:
    """url, host, ip, page_type_code 'FRONTIER' of candidate URLs to admit.

    A candidate (trimmed, taken as given) is admitted when its host passes the
    allow-list and resolves, robots.txt of its site lets ``bot`` fetch it,
    its site publishes no sitemap, and no stored page has exactly that URL.
    """
    res, gate = _tested_hosts(url_candidate, dns_answer, web_site, robots_response, allow, bot)
    open_ = absent_urls(res.join(gate, "host", "left").filter(F.col("sitemap_content").isNull()), web_page)
    return _permitted(open_, web_site, robots_response, bot).withColumn("page_type_code", F.lit("FRONTIER"))


def admit_page_links(found: DataFrame, web_page: DataFrame, web_site: DataFrame, dns_answer: DataFrame,
                     robots_response: DataFrame, allow: list[str] | None = None, bot: str = DEFAULT_BOT) -> DataFrame:
    """from_page, to_url, to_page, is_new for the (page_id, url) links of
    stored pages that lead to a stored page or to one to admit.

    A link counts when its host passes the allow-list and resolves and
    robots.txt lets ``bot`` fetch it. to_page is the smallest id of the stored
    page with that URL; without one the page is new, unless its site publishes
    a sitemap, which alone feeds that site.
    """
    links = materialize(found.join(web_page.select(F.col("id").alias("page_id")), "page_id", "left_semi").select("page_id", "url"))
    res, gate = _tested_hosts(links, dns_answer, web_site, robots_response, allow, bot)
    stored = web_page.join(res, "url", "left_semi").groupBy("url").agg(F.min("id").alias("to_page"))
    targets = _permitted(res, web_site, robots_response, bot).join(stored, "url", "left").join(gate, "host", "left")
    targets = materialize(targets.filter(F.col("to_page").isNotNull() | F.col("sitemap_content").isNull()).select("url", "to_page"))
    return links.join(targets, "url").select(F.col("page_id").alias("from_page"), F.col("url").alias("to_url"), "to_page",
                                             F.col("to_page").isNull().alias("is_new"))


def refresh_site_robots(web_site: DataFrame, robots_response: DataFrame, bot: str = DEFAULT_BOT,
                        default_delay: int = DEFAULT_DELAY) -> DataFrame:
    """``web_site`` rows with the robots text, sitemaps and crawl delay of
    their domain's newest robots.txt answer, and awaits_robots.

    A failed or unusable answer leaves what is stored. awaits_robots marks
    sites without robots text whose robots.txt nobody has answered for yet:
    their pages have to wait.
    """
    answers = robots_fetch_bodies(robots_response).select(F.col("domain").alias("host"), "valid")
    hosts = answers.filter("valid").select("host", F.lit(None).cast("string").alias("ip"))
    found = sites_for_hosts(hosts, robots_response, bot, default_delay).withColumnRenamed("domain", "host").drop("ip")
    new = ("robots_content", "sitemap_content", "delay")
    found = materialize(answers.join(found, "host", "left").select("host", "valid", *[F.col(c).alias(f"__{c}") for c in new]))
    j = web_site.withColumn("host", F.lower("domain")).join(found, "host", "left")
    valid = F.coalesce("valid", F.lit(False))
    return j.select("id", "domain", "server_id", *[F.when(valid, F.col(f"__{c}")).otherwise(F.col(c)).alias(c) for c in new],
                    (F.col("robots_content").isNull() & F.col("valid").isNull()).alias("awaits_robots"))


def answered_sites(web_site: DataFrame, robots_response: DataFrame) -> DataFrame:
    """The ``web_site`` rows that :func:`refresh_site_robots` would not mark as
    awaiting their robots.txt."""
    answered = robots_response.select(F.lower("domain").alias("host"), F.lit(True).alias("answered")).distinct()
    j = web_site.withColumn("host", F.lower("domain")).join(answered, "host", "left")
    return j.filter(F.col("robots_content").isNotNull() | F.col("answered")).select(web_site.columns)


def sitemap_gate_filter(url_candidate: DataFrame, web_site: DataFrame) -> DataFrame:
    """url, site_id, gated for http(s) candidates of stored sites; gated when the
    site publishes a sitemap (an empty list counts)."""
    u = candidate_hosts(url_candidate).filter(F.col("scheme").isin("http", "https"))
    s = web_site.select(F.lower("domain").alias("host"), F.struct("id", "sitemap_content").alias("s")) \
        .filter(F.col("host").isNotNull()).groupBy("host").agg(F.min("s").alias("s"))
    s = materialize(s)  # lets the join be split at a hot host
    return u.join(s, "host").select("url", F.col("s.id").alias("site_id"),
                                    F.col("s.sitemap_content").isNotNull().alias("gated"))


def new_urls_not_in_store(url_candidate: DataFrame, web_page: DataFrame) -> DataFrame:
    """url, first_found, n_rows of canonical discovered URLs the store lacks.

    Candidate rows are first folded per raw text (partial aggregation absorbs
    the hot URL), each distinct text is canonicalised once, then folded again
    per canonical URL.
    """
    c = url_candidate.filter(F.col("origin").isin("link", "sitemap")).groupBy("url").agg(
        F.min("found_at").alias("ff"), F.count(F.lit(1)).alias("n"))
    c = with_canonical(c, "url", "canonical").filter(F.col("canonical").isNotNull())
    g = c.groupBy(F.col("canonical").alias("url")).agg(
        F.min("ff").alias("first_found"), F.sum("n").alias("n_rows"))
    return absent_urls(g, web_page)


QUARANTINE_REASONS = ["blank", "scheme", "relative", "netloc", "too_long"]
MAX_URL_LEN = 3000


def quarantine_bad_candidates(url_candidate: DataFrame) -> DataFrame:
    """url, origin, found_at, reason for candidate rows that can never be
    admitted (repeats kept); passing rows are absent.

    Reasons, first that applies: blank, scheme (not http/https), relative (no
    scheme and no linking page), netloc (canonical form rejected), too_long
    (canonical form over 3000 characters).
    """
    t = trim_blanks("url")
    sch = F.lower(F.regexp_extract(t, URL_GRAMMAR, 1))
    pre = (F.when(t == "", F.lit("blank"))
           .when((sch != "") & ~sch.isin("http", "https"), F.lit("scheme"))
           .when((sch == "") & F.col("from_page").isNull(), F.lit("relative")))
    rows = url_candidate.withColumn("reason", pre)
    early = rows.filter(F.col("reason").isNotNull()).select("url", "origin", "found_at", "reason")
    rest = rows.filter(F.col("reason").isNull())
    texts = with_canonical(spread(rest.select("url").distinct()), "url", "canonical")
    late_reason = (F.when(F.col("canonical").isNull(), F.lit("netloc"))
                   .when(F.length("canonical") > MAX_URL_LEN, F.lit("too_long")))
    bad = texts.select("url", late_reason.alias("reason")).filter(F.col("reason").isNotNull())
    late = rest.drop("reason").join(bad, "url").select("url", "origin", "found_at", "reason")
    return early.unionByName(late)
