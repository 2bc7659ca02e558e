"""robots.txt: body selection, parsing into records and rules, permission.

A robots.txt body is parsed once per domain with windows over its lines
(partitioned by domain, so the work is bounded by one file's size):

* lines are split at CRLF, LF, CR, VT, FF, U+001C-U+001E, U+0085, U+2028,
  U+2029; '#' and what follows is cut; key = text before the first ':',
  lower-cased; value trimmed and percent-decoded;
* a raw empty line, or a user-agent line after a rule line, starts a new
  record; rule lines before any user-agent of their record are ignored;
  records without rule lines are dropped; the first record naming '*' is the
  default, later '*' records are ignored;
* the record for a bot is the first other record with an agent that is a
  substring of the bot's lower-cased name token, else the default;
* the first allow/disallow rule in file order whose path is a plain prefix of
  the URL's decoded path decides ('*' and '$' are literal); no match allows.

URL permission is an equi-join on (domain, prefix): each URL is expanded only
to the distinct rule lengths of its domain, so a hot domain with many URLs and
a long rule list never forms a URL x rule product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE_CLASS
from ..functions.urls import (URL_GRAMMAR, col_, drop_params, path_params, percent_decode,
                              strip_host_mask, trim_blanks)
from ..session import materialize, spread
from .common import newest_per_key

# Name the crawler announces; only its token before '/' is matched.
DEFAULT_BOT = "pagebot-ui"
DEFAULT_DELAY = 2
MIN_ROBOTS_LEN = 5

LINE_BREAKS = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]"
RULE_KEYS = ["allow", "disallow", "crawl-delay", "request-rate"]


def bot_token(bot: str) -> str:
    return bot.split("/")[0].lower()


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def robots_body_valid(body) -> Column:
    """Usable as robots rules: not null, no '<html' and no '<body' (case-
    sensitive), at least 5 characters."""
    b = col_(body)
    return F.coalesce(b.isNotNull() & ~b.contains("<html") & ~b.contains("<body")
                      & (F.length(b) >= MIN_ROBOTS_LEN), F.lit(False))


def robots_fetch_bodies(robots_response: DataFrame) -> DataFrame:
    """domain, status, body, valid from the newest robots.txt fetch per domain.

    body is kept only for status 200; earlier fetches are ignored.
    """
    r = robots_response.withColumn("domain", F.lower("domain"))
    n = newest_per_key(r, "domain",
                       [F.col("fetched_at"), F.col("body").isNotNull(), F.col("body")],
                       ["status", "body"])
    body = F.when(F.col("status") == 200, F.col("body"))
    return n.select("domain", "status", body.alias("body"), robots_body_valid(body).alias("valid"))


def site_robots_bodies(web_site: DataFrame, robots_response: DataFrame) -> DataFrame:
    """domain, body, held: the robots body that governs each lower-cased domain.

    A domain held by the site store uses the robots_content of its smallest
    site id; other domains use their newest fetch. Bodies that are not usable
    become null.
    """
    held = web_site.select(F.lower("domain").alias("domain"),
                           F.struct("id", "robots_content").alias("s")) \
        .filter(F.col("domain").isNotNull()) \
        .groupBy("domain").agg(F.min("s").alias("s")) \
        .select("domain", F.col("s.robots_content").alias("body"), F.lit(True).alias("held"))
    fetched = robots_fetch_bodies(robots_response).select(
        "domain", "body", F.lit(False).alias("held"))
    fetched = fetched.join(held.select("domain"), "domain", "left_anti")
    allb = held.unionByName(fetched)
    return allb.select("domain", F.when(robots_body_valid("body"), F.col("body")).alias("body"),
                       "held")


def robots_lines(bodies: DataFrame) -> DataFrame:
    """domain, pos, raw, cls, key, value for each line of each usable body.

    cls: 'E' raw empty line, 'U' user-agent, 'R' rule line, 'S' sitemap,
    null for lines that carry nothing.
    """
    lines = spread(bodies.filter(F.col("body").isNotNull())).select(
        "domain", F.posexplode(F.split("body", LINE_BREAKS)).alias("i", "raw"))
    stripped = _trim_ws(F.regexp_replace("raw", r"#.*$", ""))
    key = F.lower(_trim_ws(F.substring_index(stripped, ":", 1)))
    value = percent_decode(_trim_ws(F.regexp_extract(stripped, r"^[^:]*:(.*)$", 1)))
    usable = (stripped != "") & stripped.contains(":")
    cls = (F.when(F.col("raw") == "", F.lit("E"))
           .when(~usable, F.lit(None).cast("string"))
           .when(key == "user-agent", F.lit("U"))
           .when(key.isin(*RULE_KEYS), F.lit("R"))
           .when(key == "sitemap", F.lit("S")))
    return lines.select("domain", (F.col("i") + 1).cast("int").alias("pos"), "raw",
                        cls.alias("cls"), key.alias("key"), value.alias("value"))


def robots_records(bodies: DataFrame, bot: str = DEFAULT_BOT) -> DataFrame:
    """domain, pos, key, value of the accepted rule lines of the record that
    applies to ``bot`` (including crawl-delay and request-rate lines)."""
    eur = robots_lines(bodies).filter(F.col("cls").isin("E", "U", "R"))
    w = Window.partitionBy("domain").orderBy("pos")
    prev = F.lag("cls").over(w)
    new_rec = (F.col("cls") == "U") & (prev.isNull() | (prev != "U"))
    last_eu = F.last(F.when(F.col("cls").isin("E", "U"), F.col("cls")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    x = (eur.withColumn("new_rec", new_rec.cast("int"))
         .withColumn("last_eu", last_eu)
         .withColumn("rec", F.sum("new_rec").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    # Lines of robots files are few next to the URLs they govern, and four
    # branches below read them: materialise once.
    x = materialize(x)
    rules = x.filter((F.col("cls") == "R") & (F.col("last_eu") == "U"))
    agents = x.filter(F.col("cls") == "U").groupBy("domain", "rec").agg(
        F.max(F.col("value") == "*").alias("star"),
        F.max(F.lit(bot_token(bot)).contains(F.lower("value"))).alias("hit"))
    with_rules = rules.select("domain", "rec").distinct()
    recs = agents.join(with_rules, ["domain", "rec"])
    chosen = recs.groupBy("domain").agg(
        F.coalesce(F.min(F.when(~F.col("star") & F.col("hit"), F.col("rec"))),
                   F.min(F.when(F.col("star"), F.col("rec")))).alias("rec"))
    return rules.join(chosen.filter(F.col("rec").isNotNull()), ["domain", "rec"]) \
        .select("domain", "pos", "key", "value")


def parse_robots_rules(bodies: DataFrame, bot: str = DEFAULT_BOT) -> DataFrame:
    """domain, pos, allow, path: allow/disallow lines of the record for ``bot``.

    An empty Disallow allows everything (allow true, path '').
    """
    r = robots_records(bodies, bot).filter(F.col("key").isin("allow", "disallow"))
    return r.select("domain", "pos",
                    ((F.col("key") == "allow") | (F.col("value") == "")).alias("allow"),
                    F.col("value").alias("path"))


def robots_crawl_delay(bodies: DataFrame, bot: str = DEFAULT_BOT,
                       default_delay: int = DEFAULT_DELAY) -> DataFrame:
    """domain, crawl_delay, delay for every domain of ``bodies``.

    crawl_delay: last all-digit crawl-delay value of the record for ``bot``;
    delay: the greater of it and the default.
    """
    r = robots_records(bodies, bot).filter(
        (F.col("key") == "crawl-delay") & F.col("value").rlike(r"^[0-9]+$"))
    cd = r.groupBy("domain").agg(F.max_by("value", "pos").alias("v")).select(
        "domain", F.expr("try_cast(v as int)").alias("crawl_delay"))
    out = bodies.select("domain").distinct().join(cd, "domain", "left")
    return out.select("domain", "crawl_delay",
                      F.greatest(F.lit(default_delay), F.coalesce("crawl_delay", F.lit(default_delay)))
                      .cast("int").alias("delay"))


def robots_sitemap_directives(bodies: DataFrame) -> DataFrame:
    """domain, sitemaps: Sitemap values in file order for each usable body
    (null when there are none)."""
    s = robots_lines(bodies).filter(F.col("cls") == "S").groupBy("domain").agg(
        F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("s"))
    out = bodies.filter(F.col("body").isNotNull()).select("domain").distinct().join(s, "domain", "left")
    return out.select("domain", F.transform("s", lambda x: x["value"]).alias("sitemaps"))


def robots_target(url) -> Column:
    """The part of a URL that robots rules match: decoded path, ';params',
    '?query', '#fragment' (each only when non-empty); '' becomes '/'."""
    dec = percent_decode(col_(url))
    path = F.regexp_extract(dec, URL_GRAMMAR, 4)
    q = F.regexp_extract(dec, URL_GRAMMAR, 6)
    f = F.regexp_extract(dec, URL_GRAMMAR, 8)
    params = path_params(path)
    t = F.concat(drop_params(path),
                 F.when(params != "", F.concat(F.lit(";"), params)).otherwise(F.lit("")),
                 F.when(q != "", F.concat(F.lit("?"), q)).otherwise(F.lit("")),
                 F.when(f != "", F.concat(F.lit("#"), f)).otherwise(F.lit("")))
    return F.when(t == "", F.lit("/")).otherwise(t)


def url_permissions(urls: DataFrame, rules: DataFrame, carry: tuple = ()) -> DataFrame:
    """url, domain, allowed, rule_pos for (url, domain) rows, given parsed rules
    (rule_pos: line of the deciding rule, null when no rule matched).

    The rules of a domain (bounded by its one robots file) travel as an array
    in file order, and the first whose path starts the target decides. The
    per-domain table is written out, so that the one join on the domain can be
    split where a domain holds a large share of all URLs. ``carry`` columns
    ride along unchanged.
    """
    of_domain = materialize(rules.groupBy("domain").agg(
        F.sort_array(F.collect_list(F.struct("pos", "allow", "path"))).alias("rules")))
    u = urls.select("url", "domain", *carry).withColumn("target", robots_target("url")).join(of_domain, "domain", "left")
    first = F.get(F.filter("rules", lambda r: F.col("target").startswith(r["path"])), F.lit(0))
    return u.withColumn("r", first).select(
        "url", "domain", *carry, F.coalesce(F.col("r.allow"), F.lit(True)).alias("allowed"), F.col("r.pos").alias("rule_pos"))


def candidate_urls_with_netloc(url_candidate: DataFrame) -> DataFrame:
    """url, domain: distinct trimmed candidate URLs with a non-empty netloc."""
    u = url_candidate.select(trim_blanks("url").alias("url")).distinct()
    return u.select("url", F.lower(F.regexp_extract("url", URL_GRAMMAR, 3)).alias("domain")) \
        .filter(F.col("domain") != "")


def robots_url_permission(url_candidate: DataFrame, web_site: DataFrame,
                          robots_response: DataFrame, bot: str = DEFAULT_BOT) -> DataFrame:
    """url, domain, allowed for every distinct candidate URL with a netloc."""
    bodies = site_robots_bodies(web_site, robots_response)
    return url_permissions(candidate_urls_with_netloc(url_candidate),
                           parse_robots_rules(bodies, bot)).drop("rule_pos")


def robots_txt_urls(url_candidate: DataFrame, dns_answer: DataFrame,
                    web_site: DataFrame) -> DataFrame:
    """scheme, host, robots_url to fetch for resolving hosts without a site."""
    from .admission import dns_latest

    u = url_candidate.select(trim_blanks("url").alias("url")).distinct()
    sh = u.select(F.lower(F.regexp_extract("url", URL_GRAMMAR, 1)).alias("scheme"),
                  F.lower(F.regexp_extract("url", URL_GRAMMAR, 3)).alias("host")) \
        .filter(F.col("scheme").isin("http", "https") & (F.col("host") != "")).distinct()
    ok = dns_latest(dns_answer).filter(F.col("ip").isNotNull()).select("host")
    known = web_site.select(F.lower("domain").alias("host"))
    return (sh.join(ok, "host", "left_semi").join(known, "host", "left_anti")
            .select("scheme", "host",
                    F.concat("scheme", F.lit("://"), "host", F.lit("/robots.txt")).alias("robots_url")))


def robots_rule_coverage(web_page: DataFrame, web_site: DataFrame, robots_response: DataFrame,
                         bot: str = DEFAULT_BOT) -> DataFrame:
    """domain, pos, allow, path, decided_urls: for every rule that applies to
    ``bot``, how many stored FRONTIER URLs of its domain it decides (as the
    first matching rule). Rules deciding nothing appear with 0, so a rule that
    blocks most of a site, or one that never fires, stands out."""
    rules = parse_robots_rules(site_robots_bodies(web_site, robots_response), bot)
    urls = (web_page.filter(F.col("page_type_code") == "FRONTIER")
            .select(trim_blanks("url").alias("url")).distinct()
            .select("url", F.lower(F.regexp_extract("url", URL_GRAMMAR, 3)).alias("domain"))
            .filter(F.col("domain") != ""))
    dec = url_permissions(urls, rules).filter(F.col("rule_pos").isNotNull()) \
        .groupBy("domain", F.col("rule_pos").alias("pos")).agg(F.count(F.lit(1)).alias("decided_urls"))
    return rules.join(dec, ["domain", "pos"], "left").select(
        "domain", "pos", "allow", "path", F.coalesce("decided_urls", F.lit(0)).alias("decided_urls"))


def robots_recheck_frontier(web_page: DataFrame, web_site: DataFrame, robots_response: DataFrame,
                            bot: str = DEFAULT_BOT) -> DataFrame:
    """page_id, url, site_id, domain, rule of FRONTIER pages that the stored
    robots text of their site allows and its newest answer forbids.

    rule is the path of the rule that forbids the page. Both texts belong to
    the page's site, whatever host its URL names.
    """
    site = web_site.select(F.col("id").alias("site_id"), F.lower("domain").alias("host"), "robots_content")
    pages = web_page.filter((F.col("page_type_code") == "FRONTIER") & F.col("url").isNotNull()) \
        .select(F.col("id").alias("page_id"), F.col("url").alias("stored_url"), trim_blanks("url").alias("url"), "site_id")
    pages = pages.join(site.select("site_id", "host"), "site_id")
    new = robots_fetch_bodies(robots_response).filter("valid").select("domain", "body")
    new = materialize(parse_robots_rules(new, bot))
    now = url_permissions(pages.withColumn("domain", F.col("host")), new, ("page_id", "stored_url", "site_id"))
    now = materialize(now.filter(~F.col("allowed")).join(new.select("domain", F.col("pos").alias("rule_pos"), F.col("path").alias("rule")), ["domain", "rule_pos"])
                      .select("page_id", "stored_url", "url", "site_id", F.col("domain").alias("host"), "rule"))
    # Two sites may hold one domain with different texts, so stored rules go by site.
    key = F.col("site_id").cast("string").alias("domain")
    old = site.filter(robots_body_valid("robots_content")).join(now.select("site_id"), "site_id", "left_semi").select(key, F.col("robots_content").alias("body"))
    before = url_permissions(now.select("*", key), parse_robots_rules(old, bot), ("page_id", "stored_url", "site_id", "host", "rule"))
    return before.filter("allowed").select("page_id", F.col("stored_url").alias("url"), "site_id", F.col("host").alias("domain"), "rule")


def withdraw_pages(web_page: DataFrame, forbidden: DataFrame) -> DataFrame:
    """``web_page`` with the ``forbidden`` (page_id) pages taken off the frontier.

    Their rows stay, since links may lead to them, with neither a type nor a
    status: they are not waiting, and were not fetched either.
    """
    out = forbidden.select(F.col("page_id").alias("id"), F.lit(True).alias("__out")).distinct()
    cleared = ("page_type_code", "html_content", "html_hash", "duplicate_page_id", "http_status_code")
    return web_page.join(out, "id", "left").select(*[F.when(F.col("__out").isNull(), F.col(c)).alias(c) if c in cleared else c for c in web_page.columns])


def robots_visit_clock(robots_response: DataFrame, web_site: DataFrame, web_server: DataFrame, dns_answer: DataFrame) -> DataFrame:
    """web_server rows whose last_visit also counts robots.txt fetches.

    A fetch, answered or not, visits the server of the domain's site (smallest
    id), or for a domain without site the server that its newest address names.
    """
    from .admission import dns_latest

    visits = robots_response.groupBy(F.lower("domain").alias("host")).agg(F.max("fetched_at").alias("seen"))
    site = web_site.filter(F.col("domain").isNotNull()).groupBy(F.lower("domain").alias("host")).agg(F.min(F.struct("id", "server_id")).alias("site"))
    by_ip = web_server.groupBy(strip_host_mask("ip_address").alias("ip")).agg(F.min("id").alias("by_ip"))
    seen = visits.join(site, "host", "left").join(dns_latest(dns_answer), "host", "left").join(by_ip, "ip", "left")
    server = F.when(F.col("site").isNotNull(), F.col("site.server_id")).otherwise(F.col("by_ip"))
    seen = seen.groupBy(server.alias("id")).agg(F.max("seen").alias("seen"))
    return web_server.join(seen, "id", "left").select("id", "ip_address", F.greatest("last_visit", "seen").alias("last_visit"), "lock")
