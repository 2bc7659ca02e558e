"""Integrity checks: the store's declared keys, references, limits and states.

The store's schema declares primary keys, a unique URL, foreign keys and
length limits, but Parquet snapshots enforce none of them; these jobs report
violations as data. Each check is a ``groupBy``/``left_anti`` over one key
column, so it shuffles narrow rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import content_hash
from ..functions.urls import strip_host_mask
from ..sources.tables import PAGE_TYPES

DUPLICATE_KEY_CHECKS = ["web_page.id", "web_site.id", "web_server.id", "web_image.id",
                        "web_link.pair", "web_page.url", "web_site.domain",
                        "web_server.ip_address"]
FOREIGN_KEYS = ["web_image.page_id", "web_link.from_page", "web_link.to_page",
                "web_page.site_id", "web_site.server_id"]
# Column limits of the store's schema, in characters.
LENGTH_LIMITS = [("web_site", "domain", 500), ("web_page", "page_type_code", 100),
                 ("web_page", "url", 3000), ("web_image", "filename", 255),
                 ("web_image", "content_type", 50)]
PAGE_STATE_REASONS = ["bad_type", "dup_no_target", "html_no_hash", "queued_with_content"]


def _dups(df: DataFrame, name: str, key) -> DataFrame:
    return (df.select(key.alias("k")).filter(F.col("k").isNotNull())
            .groupBy("k").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(name).alias("check_name"), F.col("k").alias("key_value"), "n_rows"))


def duplicate_key_report(web_page, web_site, web_server, web_link, web_image) -> DataFrame:
    """check_name, key_value, n_rows for key values held by two or more rows."""
    pair = F.when(F.col("from_page").isNotNull() & F.col("to_page").isNotNull(),
                  F.concat_ws(",", F.col("from_page").cast("string"), F.col("to_page").cast("string")))
    parts = [
        _dups(web_page, "web_page.id", F.col("id").cast("string")),
        _dups(web_site, "web_site.id", F.col("id").cast("string")),
        _dups(web_server, "web_server.id", F.col("id").cast("string")),
        _dups(web_image, "web_image.id", F.col("id").cast("string")),
        _dups(web_link, "web_link.pair", pair),
        _dups(web_page, "web_page.url", F.col("url")),
        _dups(web_site, "web_site.domain", F.lower("domain")),
        _dups(web_server, "web_server.ip_address", strip_host_mask("ip_address")),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, name: str, col: str, parent: DataFrame) -> DataFrame:
    c = child.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    c = c.groupBy("v").agg(F.count(F.lit(1)).alias("n_rows"))
    p = parent.select(F.col("id").alias("v"))
    return c.join(p, "v", "left_anti").select(F.lit(name).alias("fk"),
                                              F.col("v").alias("child_value"), "n_rows")


def orphan_key_report(web_page, web_site, web_server, web_link, web_image) -> DataFrame:
    """fk, child_value, n_rows for foreign key values with no parent row."""
    parts = [
        _orphans(web_image, "web_image.page_id", "page_id", web_page),
        _orphans(web_link, "web_link.from_page", "from_page", web_page),
        _orphans(web_link, "web_link.to_page", "to_page", web_page),
        _orphans(web_page, "web_page.site_id", "site_id", web_site),
        _orphans(web_site, "web_site.server_id", "server_id", web_server),
    ]
    return reduce(DataFrame.unionByName, parts)


def length_limit_report(web_page, web_site, web_image) -> DataFrame:
    """tbl, col, id, length of stored values over their column limit."""
    tables = {"web_page": web_page, "web_site": web_site, "web_image": web_image}
    parts = []
    for tbl, col, lim in LENGTH_LIMITS:
        n = F.length(col)
        parts.append(tables[tbl].filter(n > lim).select(
            F.lit(tbl).alias("tbl"), F.lit(col).alias("col"), "id", n.cast("int").alias("length")))
    return reduce(DataFrame.unionByName, parts)


def page_state_reason() -> F.Column:
    t = F.col("page_type_code")
    return (F.when(t.isNotNull() & ~t.isin(*PAGE_TYPES), F.lit("bad_type"))
            .when((t == "DUPLICATE") & F.col("duplicate_page_id").isNull(), F.lit("dup_no_target"))
            .when((t == "HTML") & (F.col("html_hash").isNull() | F.col("html_content").isNull()),
                  F.lit("html_no_hash"))
            .when(t.isin("FRONTIER", "PROCESSING") & F.col("html_content").isNotNull(),
                  F.lit("queued_with_content")))


def page_state_check(web_page: DataFrame) -> DataFrame:
    """id, reason for page rows with an unknown type or columns that contradict it."""
    return web_page.select("id", page_state_reason().alias("reason")).filter(
        F.col("reason").isNotNull())


def store_health_summary(web_page, web_site, web_server, web_link, web_image) -> DataFrame:
    """check_name, findings for all 22 checks (0 when clean)."""
    spark = web_page.sparkSession
    names = (DUPLICATE_KEY_CHECKS + FOREIGN_KEYS
             + [f"len:{t}.{c}" for t, c, _ in LENGTH_LIMITS]
             + [f"state:{r}" for r in PAGE_STATE_REASONS])
    counts = reduce(DataFrame.unionByName, [
        duplicate_key_report(web_page, web_site, web_server, web_link, web_image)
        .groupBy(F.col("check_name")).agg(F.count(F.lit(1)).alias("findings")),
        orphan_key_report(web_page, web_site, web_server, web_link, web_image)
        .groupBy(F.col("fk").alias("check_name")).agg(F.count(F.lit(1)).alias("findings")),
        length_limit_report(web_page, web_site, web_image)
        .groupBy(F.concat(F.lit("len:"), "tbl", F.lit("."), "col").alias("check_name"))
        .agg(F.count(F.lit(1)).alias("findings")),
        page_state_check(web_page)
        .groupBy(F.concat(F.lit("state:"), "reason").alias("check_name"))
        .agg(F.count(F.lit(1)).alias("findings")),
    ])
    all_names = spark.createDataFrame([(n,) for n in names], "check_name string")
    return all_names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("findings", F.lit(0)).cast("long").alias("findings"))


class StoreCheckFailed(RuntimeError):
    pass


def assert_store_healthy(summary: DataFrame, checks: list[str]) -> None:
    """Fail the run when any of ``checks`` has findings."""
    bad = summary.filter(F.col("check_name").isin(*checks) & (F.col("findings") > 0)).collect()
    if bad:
        raise StoreCheckFailed(", ".join(f"{r.check_name}={r.findings}" for r in bad))


def enforce_unique_page_urls(web_page: DataFrame) -> DataFrame:
    """id, url, kept: one page per URL (smallest id) as the unique key would keep."""
    named = web_page.filter(F.col("url").isNotNull())
    first = named.groupBy("url").agg(F.min("id").alias("first_id"))
    kept = named.join(first, "url").select("id", "url", (F.col("id") == F.col("first_id")).alias("kept"))
    # rows without a URL are always kept and never meet the join (a null key
    # would put them all in one partition)
    unnamed = web_page.filter(F.col("url").isNull()).select("id", "url", F.lit(True).alias("kept"))
    return kept.unionByName(unnamed)


def split_unique_pages(web_page: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept page rows, dropped page rows) under the unique-URL rule."""
    k = enforce_unique_page_urls(web_page).select("id", "kept")
    j = web_page.join(k, "id")
    return j.filter("kept").drop("kept"), j.filter(~F.col("kept")).drop("kept")


def verify_stored_hashes(web_page: DataFrame) -> DataFrame:
    """id, stored, computed, matches for pages with content."""
    c = content_hash("html_content")
    return web_page.filter(F.col("html_content").isNotNull()).select(
        "id", F.col("html_hash").alias("stored"), c.alias("computed"),
        F.coalesce(F.col("html_hash") == c, F.lit(False)).alias("matches"))


def stuck_processing_pages(web_page: DataFrame, fetched_html: DataFrame,
                           fetch_response: DataFrame) -> DataFrame:
    """id, url, site_id of PROCESSING pages with no fetch result at all."""
    p = web_page.filter(F.col("page_type_code") == "PROCESSING").select("id", "url", "site_id")
    got = fetched_html.select(F.col("page_id").alias("id")).unionByName(
        fetch_response.select(F.col("page_id").alias("id")))
    return p.join(got, "id", "left_anti")


def site_dns_drift(web_site: DataFrame, web_server: DataFrame, dns_answer: DataFrame) -> DataFrame:
    """site_id, domain, stored, dns for sites whose newest DNS answer differs
    from their server's stored address."""
    from .admission import dns_latest

    srv = web_server.groupBy("id").agg(F.min("ip_address").alias("ip"))
    s = web_site.select(F.col("id").alias("site_id"), "domain", "server_id").join(
        srv.select(F.col("id").alias("server_id"), strip_host_mask("ip").alias("stored")), "server_id")
    d = dns_latest(dns_answer).select(F.col("host").alias("dkey"), F.col("ip").alias("dns"))
    j = s.withColumn("dkey", F.lower("domain")).join(d, "dkey")
    return j.filter(F.col("dns").isNotNull() & (F.col("dns") != F.col("stored"))).select(
        "site_id", "domain", "stored", "dns")


# Page type changes a crawl makes: claim, then the outcome of the fetch
# (None = fetch failed).
ALLOWED_TRANSITIONS = [("FRONTIER", "PROCESSING"), ("PROCESSING", "HTML"),
                       ("PROCESSING", "DUPLICATE"), ("PROCESSING", "BINARY"),
                       ("PROCESSING", None)]


def page_state_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """id, from_type, to_type, allowed for page rows whose page_type_code
    differs between two page snapshots (null counts as a state), with allowed
    telling whether the change is one the crawl makes."""
    a = before.select("id", F.col("page_type_code").alias("from_type"))
    b = after.select("id", F.col("page_type_code").alias("to_type"))
    j = a.join(b, "id").filter(~F.col("from_type").eqNullSafe(F.col("to_type")))
    ok = F.lit(False)
    for f, t in ALLOWED_TRANSITIONS:
        to_ok = F.col("to_type").isNull() if t is None else (F.col("to_type") == t)
        ok = ok | ((F.col("from_type") == f) & to_ok)
    return j.select("id", "from_type", "to_type", F.coalesce(ok, F.lit(False)).alias("allowed"))
