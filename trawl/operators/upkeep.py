"""Keeping the store's sites, servers and references straight.

Each job comes in two parts: what changes, as narrow rows, and the new tables
that follow from them. Tables of changes are small beside the store and are
joined to it on the changed reference; they are written out first, so that a
join can be split where one site or page is referred to by a large share of
all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.urls import strip_host_mask
from ..session import materialize
from .admission import dns_latest

# --- moved sites ----------------------------------------------------------------


def rebind_moved_sites(web_site: DataFrame, web_server: DataFrame, dns_answer: DataFrame) -> DataFrame:
    """``web_site`` rows with the server that their domain resolves to now, and
    ip and moved.

    A site moves when its newest DNS answer gives an address that its stored
    server doesn't have. Its server is then the stored one with that address
    (smallest id), or null where none has it yet. A failed lookup moves nothing.
    """
    address = web_server.select(F.col("id").alias("server_id"), strip_host_mask("ip_address").alias("ip")).filter("ip is not null")
    holder = materialize(address.groupBy("ip").agg(F.min("server_id").alias("holder")))
    stays = materialize(address.distinct().withColumn("stays", F.lit(True)))
    j = (web_site.withColumn("host", F.lower("domain")).join(dns_latest(dns_answer), "host", "left")
         .join(stays, ["server_id", "ip"], "left").join(holder, "ip", "left"))
    moved = F.col("ip").isNotNull() & F.col("stays").isNull()
    return j.select(*[F.when(moved, F.col("holder")).otherwise(F.col(c)).alias(c) if c == "server_id" else c for c in web_site.columns],
                    "ip", moved.alias("moved"))


# --- rows held twice --------------------------------------------------------------


def _copies(table: DataFrame, name: str, key: Column, state: list[Column] | None = None) -> DataFrame:
    """tbl, id, kept_id, state_from of the rows that repeat the key of another.
    The kept row has the smallest id; state_from is the one with the greatest
    ``state`` (ties: smallest id), or the kept one."""
    rows = table.select("id", key.alias("key"), F.struct(*(state or []), (-F.col("id")).alias("first")).alias("state")).filter("key is not null")
    groups = rows.groupBy("key").agg(F.min("id").alias("kept_id"), F.max("id").alias("last"), (-F.max("state")["first"]).alias("state_from"))
    groups = materialize(groups.filter("kept_id < last").drop("last"))
    return rows.join(groups, "key").filter("id <> kept_id").select(F.lit(name).alias("tbl"), "id", "kept_id", "state_from")


REFERENCES = [("web_site", "server_id", "web_server"), ("web_page", "site_id", "web_site"), ("web_page", "duplicate_page_id", "web_page"),
              ("web_link", "from_page", "web_page"), ("web_link", "to_page", "web_page"), ("web_image", "page_id", "web_page")]


def store_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """tbl, id, kept_id, n_refs, state_from of every server, site and page that
    the store holds once more than it should.

    Copies have the same address, lower-cased domain or URL. n_refs counts the
    stored values that name the copy's id. The kept row goes on with the state
    of state_from: the server visited last, and the page with text that was
    fetched last.
    """
    latest = lambda c: [F.col(c).isNotNull(), F.col(c)]  # nulls last
    html = F.coalesce(F.col("page_type_code") == "HTML", F.lit(False))
    found = materialize(reduce(DataFrame.unionByName, [
        _copies(tables["web_server"], "web_server", strip_host_mask("ip_address"), latest("last_visit")),
        _copies(tables["web_site"], "web_site", F.lower("domain")),
        _copies(tables["web_page"], "web_page", F.col("url"), [html, *latest("accessed_time")])]).distinct())
    refs = reduce(DataFrame.unionByName, [tables[t].select(F.lit(parent).alias("tbl"), F.col(c).alias("id")) for t, c, parent in REFERENCES])
    refs = refs.filter("id is not null").groupBy("tbl", "id").agg(F.count("*").alias("n_refs"))
    return found.join(refs, ["tbl", "id"], "left").select("tbl", "id", "kept_id", F.coalesce("n_refs", F.lit(0)).alias("n_refs"), "state_from")


def merged_store(tables: dict[str, DataFrame], copies: DataFrame) -> dict[str, DataFrame]:
    """The tables without the ``copies`` that :func:`store_duplicates` lists:
    kept rows have taken over their state, and every reference names the kept row."""
    out = dict(tables)
    for name in ("web_server", "web_site", "web_page"):
        own = copies.filter(F.col("tbl") == name)
        state = own.filter("state_from <> kept_id").select(F.col("state_from").alias("id"), F.col("kept_id").alias("new_id")).distinct()
        gone = own.select("id").unionByName(state.select(F.col("new_id").alias("id"))).distinct()
        taken = tables[name].join(state, "id").withColumn("id", F.col("new_id")).select(tables[name].columns)
        out[name] = tables[name].join(gone, "id", "left_anti").unionByName(taken)
    for name, column, parent in REFERENCES:
        own = copies.filter(F.col("tbl") == parent).select(F.col("id").alias(column), "kept_id").distinct()
        out[name] = out[name].join(own, column, "left").withColumn(column, F.coalesce("kept_id", column)).select(tables[name].columns)
    return out | {"web_link": out["web_link"].distinct()}


# --- removed sites ----------------------------------------------------------------


def sites_of(web_site: DataFrame, domains: list[str]) -> DataFrame:
    return web_site.filter(F.lower("domain").isin([d.lower() for d in domains]))


def site_removal(web_site: DataFrame, web_page: DataFrame, domains: list[str]) -> DataFrame:
    """page_id, change, keeper_id, text_from of the pages that removing the
    sites of ``domains`` removes or changes.

    Stored duplicates of a removed page with text keep the text: the smallest
    id among them is its 'heir' (text_from names the removed page), the others
    are 'repointed' to the heir. Duplicates of a removed page of another type
    have lost their text and are 'requeued'.
    """
    sites = materialize(sites_of(web_site, domains).select(F.col("id").alias("site_id")).distinct())
    gone = materialize(web_page.join(sites, "site_id", "left_semi").select("id", (F.col("page_type_code") == "HTML").alias("had_text")))
    left = web_page.filter("page_type_code = 'DUPLICATE'").select(F.col("id").alias("page_id"), F.col("duplicate_page_id").alias("id"))
    left = materialize(left.join(gone, "id").join(gone.select(F.col("id").alias("page_id")), "page_id", "left_anti"))
    heirs = materialize(left.filter("had_text").groupBy("id").agg(F.min("page_id").alias("heir")))
    changed = left.join(heirs, "id", "left")
    is_heir = F.col("heir") == F.col("page_id")
    nobody = F.lit(None).cast("long")
    return gone.select(F.col("id").alias("page_id"), F.lit("removed").alias("change"), nobody.alias("keeper_id"), nobody.alias("text_from")).unionByName(
        changed.select("page_id", F.when(F.col("heir").isNull(), "requeued").when(is_heir, "heir").otherwise("repointed").alias("change"),
                       F.when(~is_heir, F.col("heir")).alias("keeper_id"), F.when(is_heir, F.col("id")).alias("text_from")))


def pages_after_removal(web_page: DataFrame, changes: DataFrame) -> DataFrame:
    """The page table after :func:`site_removal`'s ``changes``."""
    texts = web_page.select(F.col("id").alias("text_from"), F.col("html_content").alias("text"), F.col("html_hash").alias("hash"))
    heirs = changes.filter("change = 'heir'").join(texts, "text_from").select(F.col("page_id").alias("id"), "text", "hash")
    j = (web_page.join(changes.select(F.col("page_id").alias("id"), "change", "keeper_id"), "id", "left")
         .filter("change is null or change <> 'removed'").join(heirs, "id", "left"))
    change = F.col("change")
    new = {"page_type_code": F.when(change == "heir", "HTML").when(change == "requeued", "FRONTIER").otherwise(F.col("page_type_code")),
           "html_content": F.when(change == "heir", F.col("text")).otherwise(F.col("html_content")),
           "html_hash": F.when(change == "heir", F.col("hash")).otherwise(F.col("html_hash")),
           "duplicate_page_id": F.when(change.isNull(), F.col("duplicate_page_id")).otherwise(F.col("keeper_id"))}
    return j.select(*[new[c].alias(c) if c in new else c for c in web_page.columns])
