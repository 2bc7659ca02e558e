"""Exact duplicate detection by content hash, and the page-store update.

The first page with a given cleaned-text hash keeps the content; later ones
point to it. Only narrow (page_id, hash) rows are shuffled for the grouping,
never page text. Keepers are found with ``min`` aggregates (partial before the
shuffle) and joined back on the hash, instead of a window per hash: the hash
of empty text can hold a large share of all pages, and a window would put
that whole group in one task, while an aggregate plus a join is split by
adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import wall_clock
from ..functions.text import content_hash, page_text
from ..session import materialize
from .common import pick_newest, source_key
from .content import page_hashes
from .fetch import classify_fetch_result


def stored_registry(web_page: DataFrame) -> DataFrame:
    """id, html_hash of stored HTML pages (hashes as stored)."""
    return (web_page.filter((F.col("page_type_code") == "HTML") & F.col("html_hash").isNotNull())
            .select("id", "html_hash"))


def _registry_min(registry: DataFrame, hashes: DataFrame) -> DataFrame:
    """html_hash, reg_min, reg_n for the hashes of ``hashes``."""
    r = registry.join(hashes.select("html_hash").distinct(), "html_hash", "left_semi")
    return r.groupBy("html_hash").agg(F.min("id").alias("reg_min"),
                                      F.count(F.lit(1)).alias("reg_n"))


def label_duplicates(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """page_id, html_hash, keeper_id, is_duplicate for (page_id, html_hash) rows.

    keeper = smallest registry id with the hash, else smallest page_id of
    ``pages`` with it. The keeper per hash is settled on the small per-hash
    side first, so the pages meet it in one join on the hash, which adaptive
    execution can split when one hash is hot.
    """
    batch_min = pages.groupBy("html_hash").agg(F.min("page_id").alias("batch_min"))
    reg = _registry_min(registry, pages)
    # written out: its real size decides broadcast or shuffle, and as a plain
    # read it can be re-shuffled beside the pages, which lets adaptive
    # execution split the partition of a hot hash
    keepers = materialize(batch_min.join(reg, "html_hash", "left").select(
        "html_hash", F.coalesce("reg_min", "batch_min").alias("keeper_id")))
    return (pages.join(keepers, "html_hash", "left")
            .select("page_id", "html_hash", "keeper_id",
                    (F.col("keeper_id") != F.col("page_id")).alias("is_duplicate")))


def exact_duplicate_labels(fetched_html: DataFrame, web_page: DataFrame) -> DataFrame:
    """Label each fetched page as keeper or duplicate of an earlier page."""
    pages = page_hashes(fetched_html).select("page_id", "html_hash")
    return label_duplicates(pages, stored_registry(web_page))


def duplicate_lookup_registry(fetched_html: DataFrame, web_page: DataFrame) -> DataFrame:
    """page_id, html_hash, stored_id, n_stored: the stored HTML pages that
    already hold each fetched page's hash."""
    pages = page_hashes(fetched_html).select("page_id", "html_hash")
    reg = materialize(_registry_min(stored_registry(web_page), pages))  # lets the join be split at a hot hash
    return pages.join(reg, "html_hash", "left").select(
        "page_id", "html_hash", F.col("reg_min").alias("stored_id"),
        F.coalesce("reg_n", F.lit(0)).cast("long").alias("n_stored"))


def first_page_per_hash(fetched_html: DataFrame) -> DataFrame:
    """html_hash, first_page_id, n_pages over the fetched batch."""
    return page_hashes(fetched_html).groupBy("html_hash").agg(
        F.min("page_id").alias("first_page_id"), F.count(F.lit(1)).alias("n_pages"))


def stored_keeper_excluding_self(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """html_hash, m1, m2: the smallest stored HTML id with each hash of
    ``pages`` and, where that page is itself in ``pages``, the next smallest.

    The keeper of page p is m1, or m2 when m1 is p itself. Everything here is
    per hash (small); pages meet it in a single join on the hash.
    """
    reg = registry.join(pages.select("html_hash").distinct(), "html_hash", "left_semi")
    m1 = reg.groupBy("html_hash").agg(F.min("id").alias("m1"))
    own = m1.join(pages.select("html_hash", F.col("page_id").alias("m1")), ["html_hash", "m1"],
                  "left_semi")
    m2 = (reg.join(own, "html_hash").filter(F.col("id") > F.col("m1"))
          .groupBy("html_hash").agg(F.min("id").alias("m2")))
    return m1.join(m2, "html_hash", "left")


def process_fetched_pages(fetched_html: DataFrame, fetch_response: DataFrame,
                          web_page: DataFrame, typed: bool = False) -> DataFrame:
    """Page-store updates for the fetched batch.

    One row per fetched page_id (newest delivery): page_type_code,
    http_status_code, html_content, html_hash, duplicate_page_id. HTML pages
    get cleaned text and its hash; a page whose hash is held by a stored HTML
    page (not itself) or by a smaller page of the batch becomes DUPLICATE
    (status 200, no content, pointer to the stored page, else to the smallest
    batch page). Other pages carry no content. ``typed`` records successful
    document downloads as BINARY (see ``fetch.classify``).
    """
    landed = materialize(deliveries(fetched_html))
    newest = pick_newest(landed.drop("text"), ["html_hash", "place"], fetched_html)
    cls = classify_fetch_result(fetch_response, fetched_html, typed)
    return with_text(settled_pages(newest, cls, stored_registry(web_page)), landed, ["place"])


def deliveries(fetched_html: DataFrame) -> DataFrame:
    """page_id, fetched_at, source key, place, text, html_hash of every page
    source, worked out where it lies. ``place`` numbers the rows."""
    rows = fetched_html.select("page_id", "fetched_at", source_key().alias("__k"), page_text("html").alias("text"))
    return rows.withColumns({"html_hash": content_hash("text"), "place": F.monotonically_increasing_id()})


def settled_pages(newest: DataFrame, cls: DataFrame, registry: DataFrame) -> DataFrame:
    """What becomes of each page, without its text: page_id, page_type_code,
    http_status_code, html_hash, duplicate_page_id, and the columns that tell
    where the text lies.

    ``newest`` holds page_id, html_hash and those columns, ``cls`` the pages'
    classes. The keeper of a hash is the smallest stored HTML page other than
    the page itself, else the smallest HTML page of ``newest``.
    """
    is_html = F.col("page_type_code") == "HTML"
    place = [c for c in newest.columns if c not in ("page_id", "html_hash")]
    p = materialize(newest.join(cls, "page_id").select("page_id", "page_type_code", "http_status_code", "html_hash", *place))
    html_pages = p.filter(is_html).select("page_id", "html_hash")
    batch_min = html_pages.groupBy("html_hash").agg(F.min("page_id").alias("batch_min"))
    per_hash = materialize(
        batch_min.join(stored_keeper_excluding_self(html_pages, registry), "html_hash", "left"))
    stored = F.when(F.col("m1") == F.col("page_id"), F.col("m2")).otherwise(F.col("m1"))
    # Only HTML rows carry a hash; joining the others on it would send them all
    # to a few partitions, so they bypass the hash join.
    hj = (p.filter(is_html).join(per_hash, "html_hash", "left")
          .withColumn("keeper", F.coalesce(stored, F.col("batch_min")))
          .drop("m1", "m2", "batch_min"))
    rest = p.filter(~is_html | F.col("page_type_code").isNull()).withColumn(
        "keeper", F.lit(None).cast("bigint"))
    dup = is_html & (F.col("keeper") != F.col("page_id"))
    return hj.unionByName(rest).select(
        "page_id",
        F.when(dup, F.lit("DUPLICATE")).otherwise(F.col("page_type_code")).alias("page_type_code"),
        F.when(dup, F.lit(200)).otherwise(F.col("http_status_code")).alias("http_status_code"),
        F.when(is_html & ~dup, F.col("html_hash")).alias("html_hash"),
        F.when(dup, F.col("keeper")).alias("duplicate_page_id"), *place)


def with_text(pages: DataFrame, texts: DataFrame, place: list[str]) -> DataFrame:
    """Page-store updates: settled ``pages`` with the text of those that keep
    theirs. This is the only step that moves text, and where the pages are few
    enough to be broadcast, it stays where it lies."""
    pages = materialize(pages)
    keeps = F.col("html_hash").isNotNull()
    kept = pages.filter(keeps).join(texts.select(*place, F.col("text").alias("html_content")), place)
    rest = pages.filter(~keeps).withColumn("html_content", F.lit(None).cast("string"))
    return kept.unionByName(rest).select("page_id", "page_type_code", "http_status_code", "html_content", "html_hash", "duplicate_page_id")


def apply_page_updates(web_page: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """New page snapshot: rows with an update take its type, status, content,
    hash, pointer and accessed_time = ``as_of`` even when null; site_id and url
    stay; updates for unknown ids are ignored; other rows are unchanged."""
    u = updates.select(
        F.col("page_id").alias("id"),
        *[F.col(c).alias(f"u_{c}") for c in ("page_type_code", "http_status_code",
                                             "html_content", "html_hash", "duplicate_page_id")],
        F.lit(True).alias("u_hit"))
    j = web_page.join(u, "id", "left")
    hit = F.col("u_hit").isNotNull()

    def pick(c):
        return F.when(hit, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c)

    return j.select(
        "id", "site_id", pick("page_type_code"), "url", pick("html_content"), pick("html_hash"),
        pick("duplicate_page_id"), pick("http_status_code"),
        F.when(hit, wall_clock(as_of)).otherwise(F.col("accessed_time"))
        .alias("accessed_time"))


def duplicate_cluster_sizes(web_page: DataFrame) -> DataFrame:
    """target_id, n_duplicates, target_ok for each page that duplicates point to.

    target_ok: the target exists, is HTML and has a smaller id than every page
    pointing to it.
    """
    d = (web_page.filter((F.col("page_type_code") == "DUPLICATE")
                         & F.col("duplicate_page_id").isNotNull())
         .groupBy(F.col("duplicate_page_id").alias("target_id"))
         .agg(F.count(F.lit(1)).alias("n_duplicates"), F.min("id").alias("min_src")))
    t = web_page.select(F.col("id").alias("target_id"), F.col("page_type_code").alias("t_type"))
    t = t.groupBy("target_id").agg(F.max(F.col("t_type") == "HTML").alias("t_html"))
    j = d.join(t, "target_id", "left")
    ok = F.coalesce(F.col("t_html"), F.lit(False)) & (F.col("target_id") < F.col("min_src"))
    return j.select("target_id", "n_duplicates", ok.alias("target_ok"))
