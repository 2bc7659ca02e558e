"""Jobs over whole store snapshots: load, compare, recover, hand over.

Page text is compared and grouped by a SHA-256 taken where the text lies, so
only narrow rows are shuffled; text itself moves once, for the rows returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fetch import SUCCESS_MAX_STATUS
from ..session import materialize
from .checks import LENGTH_LIMITS, stuck_processing_pages

# --- load ---------------------------------------------------------------------


def _too_long(table: str) -> Column:
    """Some value of the row exceeds its column limit."""
    return reduce(Column.__or__, [F.coalesce(F.length(c) > n, F.lit(False)) for t, c, n in LENGTH_LIMITS if t == table])


def _faults(table: DataFrame, name: str, key: str, parents: DataFrame, *carry: str) -> DataFrame:
    """id, ``carry``, reason of every row: too long, or without a kept parent."""
    rows = table.select("id", *carry, F.col(key).alias("__key"), _too_long(name).alias("__long"))
    kept = parents.select(F.col("id").alias("__key"), F.lit(True).alias("__has")).distinct()
    orphan = F.col("__key").isNotNull() & F.col("__has").isNull()
    return rows.join(kept, "__key", "left").select(
        "id", *carry, F.when(F.col("__long"), "too_long").when(orphan, "no_parent").alias("reason"))


def load_verdicts(web_page: DataFrame, web_site: DataFrame, web_server: DataFrame, web_link: DataFrame,
                  web_image: DataFrame) -> dict[str, DataFrame]:
    """Per table the verdict on its rows: reason is null where a row is kept.

    web_site, web_page and web_image: id, reason. web_link, per pair:
    from_page, to_page, n_rows, reason; a kept pair is kept once. Rejections
    cascade from sites to pages to links and images. Each verdict is written
    out, so that the next table's join can be split at a hot parent.
    """
    site = materialize(_faults(web_site, "web_site", "server_id", web_server))
    page = materialize(_faults(web_page, "web_page", "site_id", site.where("reason is null"), "url"))
    first = materialize(page.where("reason is null and url is not null").groupBy("url").agg(F.min("id").alias("first")))
    page = page.join(first, "url", "left").select(
        "id", F.coalesce("reason", F.when(F.col("id") > F.col("first"), "repeated")).alias("reason"))
    page = materialize(page)
    kept = page.where("reason is null").select("id")
    image = materialize(_faults(web_image, "web_image", "page_id", kept))
    link = web_link.groupBy("from_page", "to_page").agg(F.count("*").alias("n_rows"))
    for end in ("from_page", "to_page"):
        link = link.join(kept.select(F.col("id").alias(end), F.lit(True).alias(f"has_{end}")), end, "left")
    orphan = F.col("has_from_page").isNull() | F.col("has_to_page").isNull()
    link = materialize(link.select("from_page", "to_page", "n_rows", F.when(orphan, "no_parent").alias("reason")))
    return {"web_site": site, "web_page": page, "web_link": link, "web_image": image}


def rejected_rows(verdicts: dict[str, DataFrame]) -> DataFrame:
    """tbl, id, to_page, reason, n_rows of all rows that a load sets aside.

    Links count per pair; of a kept pair, the further copies are 'repeated'.
    """
    rows = [v.where("reason is not null").select(F.lit(t).alias("tbl"), "id", F.lit(None).cast("long").alias("to_page"), "reason",
                                                 F.lit(1).cast("long").alias("n_rows"))
            for t, v in verdicts.items() if t != "web_link"]
    link = verdicts["web_link"].where("reason is not null or n_rows > 1")
    rows.append(link.select(F.lit("web_link").alias("tbl"), F.col("from_page").alias("id"), "to_page",
                            F.coalesce("reason", F.lit("repeated")).alias("reason"),
                            F.when(F.col("reason").isNull(), F.col("n_rows") - 1).otherwise(F.col("n_rows")).alias("n_rows")))
    return reduce(DataFrame.unionByName, rows)


# --- compare ------------------------------------------------------------------

FETCH_OUTCOMES = ["HTML", "DUPLICATE", "BINARY"]


def page_store_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """id, change, old_type, new_type, content_changed, expected of page rows
    that were added, removed or changed in any column between two snapshots.

    expected: the row is new, or the same page moved on as a crawl moves it:
    claimed, or fetched with any outcome (null: the fetch failed).
    """
    def narrow(df: DataFrame) -> DataFrame:
        return df.select("id", F.struct(
            "site_id", F.sha2("url", 256).alias("url"), F.col("page_type_code").alias("type"), F.sha2("html_content", 256).alias("text"),
            "html_hash", "duplicate_page_id", "http_status_code", "accessed_time").alias("row"))

    j = narrow(before).withColumnRenamed("row", "old").join(narrow(after).withColumnRenamed("row", "new"), "id", "full")
    same = lambda c: F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    claimed = (F.col("old.type") == "FRONTIER") & (F.col("new.type") == "PROCESSING")
    fetched = F.col("old.type").isin("FRONTIER", "PROCESSING") & (F.col("new.type").isNull() | F.col("new.type").isin(FETCH_OUTCOMES))
    moved = same("site_id") & same("url") & (claimed | fetched)
    return j.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change.alias("change"), F.col("old.type").alias("old_type"), F.col("new.type").alias("new_type"), (~same("text")).alias("content_changed"),
        F.when(change == "changed", F.coalesce(moved, F.lit(False))).otherwise(change == "added").alias("expected"))


# --- recover ------------------------------------------------------------------


def recover_interrupted_crawl(web_page: DataFrame, web_server: DataFrame, fetched_html: DataFrame, fetch_response: DataFrame) -> DataFrame:
    """tbl, id, old_value, new_value of what a stopped crawl left behind.

    Claimed pages without any fetch result go back to the frontier, and every
    server is unlocked. Run it while no worker runs.
    """
    pages = stuck_processing_pages(web_page, fetched_html, fetch_response).select(
        F.lit("web_page").alias("tbl"), "id", F.lit("PROCESSING").alias("old_value"), F.lit("FRONTIER").alias("new_value"))
    servers = web_server.where(F.col("lock") | F.col("lock").isNull()).select(
        F.lit("web_server").alias("tbl"), "id", F.col("lock").cast("string").alias("old_value"), F.lit("false").alias("new_value"))
    return pages.unionByName(servers)


# --- hand over ----------------------------------------------------------------


def _text_pages(web_page: DataFrame) -> DataFrame:
    """Pages that hold text and are no error pages, with the text's digest."""
    ok = F.col("http_status_code").isNull() | (F.col("http_status_code") <= SUCCESS_MAX_STATUS)
    return web_page.where((F.col("page_type_code") == "HTML") & (F.col("html_content") != "") & ok).withColumn("digest", F.sha2("html_content", 256))


def crawled_documents(web_page: DataFrame, web_site: DataFrame) -> DataFrame:
    """page_id, url, domain, text, n_pages, last_accessed: each distinct page
    text once, under its smallest page id.

    n_pages counts the pages with the text and the stored duplicates of them.
    Duplicates are counted per page that they point to before they meet it,
    so a page with very many costs one row.
    """
    copies = (web_page.where("page_type_code = 'DUPLICATE' and duplicate_page_id is not null").groupBy(F.col("duplicate_page_id").alias("id"))
              .agg(F.count("*").alias("n"), F.max("accessed_time").alias("last")))
    docs = (_text_pages(web_page).select("id", "digest", "accessed_time").join(copies, "id", "left").groupBy("digest")
            .agg(F.min("id").alias("id"), F.sum(1 + F.coalesce("n", F.lit(0))).alias("n_pages"), F.max(F.greatest("accessed_time", "last")).alias("last_accessed")))
    site = web_site.select(F.col("id").alias("site_id"), "domain")
    return (docs.drop("digest").join(web_page.select("id", "url", "site_id", "html_content"), "id").join(site, "site_id", "left")
            .select(F.col("id").alias("page_id"), "url", "domain", F.col("html_content").alias("text"), "n_pages", "last_accessed"))


def document_pages(web_page: DataFrame) -> DataFrame:
    """document, page_id, url of every page that served a document of
    :func:`crawled_documents`; document is that document's page_id."""
    texts = _text_pages(web_page).select("id", "url", "digest")
    first = materialize(texts.groupBy("digest").agg(F.min("id").alias("document")))
    own = materialize(texts.join(first, "digest").select("document", F.col("id").alias("page_id"), "url"))
    copies = web_page.where("page_type_code = 'DUPLICATE'").select("id", "url", F.col("duplicate_page_id").alias("page_id"))
    copies = copies.join(own.select("document", "page_id"), "page_id").select("document", F.col("id").alias("page_id"), "url")
    return own.unionByName(copies)
