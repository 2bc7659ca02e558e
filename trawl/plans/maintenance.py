"""Runs that change or hand over a whole crawl store.

Each reads the newest snapshots of ``store_dir`` (the initial tables of
``data_dir`` where it has none) and writes new ones, or writes to a folder of
its own; nothing that it reads is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import claims, dedup, robots, search, sitemaps, store, upkeep
from ..operators.frontier import DEFAULT_AS_OF
from ..session import materialize
from ..sources.snapshots import append_rows, next_ids
from ..operators.admission import NEVER_VISITED
from .crawl import StoreState, store_folder


def load_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Load raw tables as a new store: rows that keep the schema's keys,
    references and length limits become snapshots, the others go to
    ``<store>/rejects/load`` with their reason. Returns the rejected rows."""
    state = StoreState(spark, data_dir, store_dir)
    names = ("web_page", "web_site", "web_server", "web_link", "web_image")
    tables = {t: state.base.read(t) for t in names}
    verdicts = store.load_verdicts(*(tables[t] for t in names))
    rejected = materialize(store.rejected_rows(verdicts))
    append_rows(rejected, f"{store_dir.rstrip('/')}/rejects/load")
    for name in names:
        if name == "web_link":
            kept = verdicts[name].where("reason is null")
        else:
            bad = rejected.where(F.col("tbl") == name).select("id")
            kept = tables[name].join(bad, "id", "left_anti")
        state.write(name, kept)
    return rejected


def recover_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Make a stopped crawl fit to go on, in new page and server snapshots.
    Returns the changed rows."""
    state = StoreState(spark, data_dir, store_dir)
    page, server = state.table("web_page"), state.table("web_server")
    changes = materialize(store.recover_interrupted_crawl(page, server, state.base.fetched_html, state.base.fetch_response))
    for name, table, column in (("web_page", page, "page_type_code"), ("web_server", server, "lock")):
        new = changes.where(F.col("tbl") == name).select("id", F.col("new_value").cast(table.schema[column].dataType).alias("__new"))
        if not new.isEmpty():
            state.write(name, table.join(new, "id", "left").withColumn(column, F.coalesce("__new", column)))
    return changes


def export_documents(spark: SparkSession, data_dir: str, out_dir: str, store_dir: str | None = None) -> None:
    """Write the crawl's distinct texts to ``<out>/documents`` and the pages
    that served each to ``<out>/document_pages``."""
    state = StoreState(spark, data_dir, store_dir or data_dir)
    page = state.table("web_page")
    store.crawled_documents(page, state.table("web_site")).write.parquet(f"{out_dir.rstrip('/')}/documents")
    store.document_pages(page).write.parquet(f"{out_dir.rstrip('/')}/document_pages")


def export_changes(before: DataFrame, after: DataFrame, out_dir: str) -> DataFrame:
    """Write an incremental load between two page snapshots: the later version
    of added and changed rows to ``<out>/upserts``, the ids of removed ones to
    ``<out>/removed``. Returns the changes."""
    changes = materialize(store.page_store_changes(before, after))
    after.join(changes.where("change <> 'removed'").select("id"), "id", "left_semi").write.parquet(f"{out_dir.rstrip('/')}/upserts")
    changes.where("change = 'removed'").select("id").write.parquet(f"{out_dir.rstrip('/')}/removed")
    return changes


STORE_TABLES = ("web_server", "web_site", "web_page", "web_link", "web_image")


def settle_claimed_pages(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """End the claims on pages whose fetch result has landed, however late, in
    a new page snapshot. Returns every claimed page with its state after it."""
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    page = state.table("web_page")
    updates = materialize(claims.claimed_page_updates(page, state.base.fetched_html, state.base.fetch_response))
    state.write("web_page", dedup.apply_page_updates(page, updates, as_of))
    return claims.claim_states(page, updates)


def robots_withdrawn_pages(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take the pages that a newer robots.txt forbids off the frontier, in a new
    page snapshot. Returns them as they stand there."""
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    page = state.table("web_page")
    forbidden = materialize(robots.robots_recheck_frontier(page, state.table("web_site"), state.base.robots_response).select("page_id"))
    new = state.write("web_page", robots.withdraw_pages(page, forbidden))
    return new.join(forbidden.withColumnRenamed("page_id", "id"), "id", "left_semi").select(
        "id", "site_id", "url", "page_type_code", "http_status_code", "accessed_time")


def rebind_moved_sites(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bind sites to the server their domain resolves to now, in new server and
    site snapshots. Returns id, domain, ip, server_id, moved of every site;
    server_id is null where a server was added for it."""
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    server, site = state.table("web_server"), state.table("web_site")
    bound = materialize(upkeep.rebind_moved_sites(site, server, state.base.dns_answer))
    unknown = bound.filter("moved and server_id is null").select(F.col("ip").alias("ip_address")).distinct()
    added = next_ids(unknown.select("ip_address", F.lit(NEVER_VISITED).cast("timestamp_ntz").alias("last_visit"), F.lit(False).alias("lock")), server)
    state.write("web_server", server.unionByName(added.select(server.columns)))
    new = added.select(F.col("ip_address").alias("ip"), F.col("id").alias("__new"))
    own = F.when(F.col("moved"), F.coalesce("server_id", "__new")).otherwise(F.col("server_id"))
    state.write("web_site", bound.join(new, "ip", "left").withColumn("server_id", own))
    return bound.select("id", "domain", "ip", "server_id", "moved")


def merge_store_duplicates(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge servers, sites and pages that the store holds twice, in new
    snapshots of all tables. Returns the merged copies."""
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    tables = {name: state.table(name) for name in STORE_TABLES}
    copies = materialize(upkeep.store_duplicates(tables))
    for name, table in upkeep.merged_store(tables, copies).items():
        state.write(name, table)
    return copies


def remove_site(spark: SparkSession, data_dir: str, store_dir: str | None = None, domains: tuple[str, ...] = ("www.reelvault.example",)) -> DataFrame:
    """Remove the sites of ``domains`` with their pages, links and images, in
    new snapshots, and keep them from being admitted again. Texts that other
    sites serve too stay. Returns the pages removed or changed."""
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    site, page = state.table("web_site"), state.table("web_page")
    changes = materialize(upkeep.site_removal(site, page, list(domains)))
    gone = changes.filter("change = 'removed'").select("page_id").distinct()
    for name, columns in (("web_link", ("from_page", "to_page")), ("web_image", ("page_id",))):
        table = state.table(name)
        for column in columns:
            table = table.join(gone.withColumnRenamed("page_id", column), column, "left_anti")
        state.write(name, table)
    state.write("web_page", upkeep.pages_after_removal(page, changes))
    state.write("web_site", site.join(upkeep.sites_of(site, list(domains)).select("id"), "id", "left_anti"))
    append_rows(spark.createDataFrame([(d.lower(),) for d in domains], "host string"), state.removed_hosts_path)
    return changes.select("page_id", "change", "keeper_id")


def recrawl_changed_pages(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Queue the fetched pages that their sitemap says have changed since, in a
    new page snapshot. They keep their text until the new one replaces it.
    Returns all fetched pages that a sitemap dates."""
    state = StoreState(spark, data_dir, store_folder(spark, store_dir))
    page = state.table("web_page")
    dated = materialize(sitemaps.recrawl_changed_pages(page, state.table("web_site"), state.base.sitemap_response))
    again = dated.filter("refetch").select(F.col("page_id").alias("id"), F.lit("FRONTIER").alias("__type")).distinct()
    state.write("web_page", page.join(again, "id", "left").withColumn("page_type_code", F.coalesce("__type", "page_type_code")))
    return dated


def search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Write an index of the crawled texts' words to ``<out>/search_index``,
    sorted by word, so that a lookup reads few of its files. Returns it."""
    state = StoreState(spark, data_dir, store_dir or data_dir)
    docs = store.crawled_documents(state.table("web_page"), state.table("web_site")).select("page_id", "text")
    path = f"{store_folder(spark, out_dir)}/search_index"
    search.search_index(docs).repartitionByRange("word", "page_id").sortWithinPartitions("word", "page_id").write.parquet(path)
    return spark.read.parquet(path)
