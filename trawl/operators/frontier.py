"""Frontier selection: eligibility, polite batches, claims, schedules.

A page may be fetched when its server is unlocked and more than the site's
delay has passed since the server's last visit. One batch takes, per server,
the eligible FRONTIER page with the smallest id (first-in first-out, i.e.
breadth-first). Everything is a join plus a per-server ``min`` aggregate,
which combines partially before the shuffle, so a server holding a large
share of the frontier does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import wall_clock

DEFAULT_AS_OF = "2026-03-16 00:00:00"

def _ts(v) -> F.Column:
    return wall_clock(v)


def frontier_with_servers(web_page: DataFrame, web_site: DataFrame,
                          web_server: DataFrame) -> DataFrame:
    """FRONTIER pages joined to their site and server (all matching rows)."""
    p = web_page.filter(F.col("page_type_code") == "FRONTIER").select(
        F.col("id").alias("page_id"), "url", "site_id")
    s = web_site.select(F.col("id").alias("site_id"), "server_id", "delay")
    v = web_server.select(F.col("id").alias("server_id"), "last_visit", "lock")
    return p.join(s, "site_id").join(v, "server_id")


def eligible_now(as_of) -> F.Column:
    """Server unlocked and as_of - last_visit > delay seconds (strict); nulls fail."""
    waited = F.timestamp_add("SECOND", F.col("delay"), F.col("last_visit")) < _ts(as_of)
    return F.coalesce((F.col("lock") == F.lit(False)) & waited, F.lit(False))


def frontier_eligible_pages(web_page: DataFrame, web_site: DataFrame, web_server: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """page_id, site_id, server_id, delay, last_visit of pages fetchable at as_of."""
    f = frontier_with_servers(web_page, web_site, web_server)
    return f.filter(eligible_now(as_of)).select("page_id", "site_id", "server_id", "delay",
                                                "last_visit")


def next_fetch_batch(web_page: DataFrame, web_site: DataFrame, web_server: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """page_id, url, site_id, server_id: per server the eligible page with the
    smallest id."""
    f = frontier_with_servers(web_page, web_site, web_server).filter(eligible_now(as_of))
    g = f.groupBy("server_id").agg(F.min(F.struct("page_id", "url", "site_id")).alias("p"))
    return g.select(F.col("p.page_id").alias("page_id"), F.col("p.url").alias("url"),
                    F.col("p.site_id").alias("site_id"), "server_id")


def drainable_pages(web_page: DataFrame, web_site: DataFrame, web_server: DataFrame) -> DataFrame:
    """page_id, site_id, server_id, delay of every FRONTIER page that its
    server will serve sooner or later: the server is unlocked, and its clock
    and the site's delay are known."""
    f = frontier_with_servers(web_page, web_site, web_server)
    f = f.filter(~F.col("lock") & F.col("last_visit").isNotNull() & F.col("delay").isNotNull())
    one = f.groupBy("page_id").agg(F.min(F.struct("server_id", "site_id", "delay")).alias("s"))
    return one.select("page_id", "s.site_id", "s.server_id", "s.delay")


def clocks_after_draining(web_server: DataFrame, pages: DataFrame, as_of) -> DataFrame:
    """New server snapshot after all ``pages`` were fetched one by one: the
    first at ``as_of`` or once the last visit's delay is over, each further
    one more than its site's delay later."""
    spent = pages.groupBy(F.col("server_id").alias("id")).agg(F.sum(F.col("delay") + 1).alias("__s"))
    j = web_server.join(spent, "id", "left")
    end = F.timestamp_add("SECOND", F.col("__s"), F.greatest("last_visit", _ts(as_of)))
    return j.select("id", "ip_address", F.when(F.col("__s").isNotNull(), end).otherwise(F.col("last_visit")).alias("last_visit"), "lock")


def claim_batch_pages(web_page: DataFrame, batch: DataFrame) -> DataFrame:
    """New page snapshot with the chosen pages set to PROCESSING."""
    chosen = batch.select(F.col("page_id").alias("id")).distinct().withColumn("__hit", F.lit(True))
    j = web_page.join(chosen, "id", "left")
    return j.select(
        "id", "site_id",
        F.when(F.col("__hit"), F.lit("PROCESSING")).otherwise(F.col("page_type_code"))
        .alias("page_type_code"),
        "url", "html_content", "html_hash", "duplicate_page_id", "http_status_code",
        "accessed_time")


def update_server_visits(web_server: DataFrame, batch: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New server snapshot: servers that got a page get last_visit = as_of and
    their lock released; others unchanged."""
    chosen = batch.select(F.col("server_id").alias("id")).distinct().withColumn("__hit", F.lit(True))
    j = web_server.join(chosen, "id", "left")
    hit = F.col("__hit").isNotNull()
    return j.select("id", "ip_address",
                    F.when(hit, _ts(as_of)).otherwise(F.col("last_visit")).alias("last_visit"),
                    F.when(hit, F.lit(False)).otherwise(F.col("lock")).alias("lock"))


def frontier_head_per_server(web_page: DataFrame, web_site: DataFrame) -> DataFrame:
    """server_id, head_page_id, waiting: each server's queue, eligible or not."""
    p = web_page.filter(F.col("page_type_code") == "FRONTIER").select(
        F.col("id").alias("page_id"), "site_id")
    s = web_site.select(F.col("id").alias("site_id"), "server_id")
    return p.join(s, "site_id").groupBy("server_id").agg(
        F.min("page_id").alias("head_page_id"), F.count(F.lit(1)).alias("waiting"))


def fifo_frontier_top(web_page: DataFrame, web_site: DataFrame, web_server: DataFrame,
                      as_of=DEFAULT_AS_OF, n: int = 100) -> DataFrame:
    """page_id, url, rank of the n oldest eligible pages (rank 1 = smallest id).

    A top-n (TakeOrderedAndProject): each task keeps its n smallest, so only
    n rows per task reach the final merge.
    """
    f = frontier_with_servers(web_page, web_site, web_server).filter(eligible_now(as_of))
    top = f.select("page_id", "url").orderBy("page_id").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("page_id")).cast("int"))


def crawl_schedule_rounds(web_page: DataFrame, web_site: DataFrame, web_server: DataFrame,
                          start=DEFAULT_AS_OF, rounds: int = 50) -> DataFrame:
    """page_id, server_id, round of every page chosen in rounds 1..R.

    Round k runs the batch selection at start + (k-1) s on the state the
    earlier rounds left: chosen pages leave the frontier and their server's
    last visit becomes that time. Within one server and one delay value pages
    are always taken in id order, so at most R pages per (server, delay) can
    ever be chosen: a per-group top-R (``row_number``, limited before the
    shuffle) bounds each server's queue, and the rounds fold over that queue.
    """
    f = frontier_with_servers(web_page, web_site, web_server).filter(
        F.col("delay").isNotNull() & ~F.col("lock") & F.col("last_visit").isNotNull())
    w = Window.partitionBy("server_id", "delay").orderBy("page_id")
    top = f.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= rounds)
    micros = lambda t: F.timestamp_diff("MICROSECOND", wall_clock("1970-01-01 00:00:00"), t)
    queues = top.groupBy("server_id").agg(
        F.sort_array(F.collect_list(F.struct("page_id", (F.col("delay").cast("long") * 1_000_000).alias("wait")))).alias("queue"),
        micros(F.max("last_visit")).alias("last"))
    first = micros(_ts(start))

    def fetch(state: F.Column, round_: F.Column) -> F.Column:
        """The state after a round: the first page whose delay is over is taken."""
        now = first + (round_ - 1) * 1_000_000
        page = F.get(F.filter(state["queue"], lambda p: now - state["last"] > p["wait"]), F.lit(0))["page_id"]
        return F.when(page.isNull(), state).otherwise(F.struct(
            now.alias("last"), F.filter(state["queue"], lambda p: p["page_id"] != page).alias("queue"),
            F.array_append(state["taken"], F.struct(page.alias("page_id"), round_.cast("int").alias("round"))).alias("taken")))

    begin = F.struct("last", "queue", F.array().cast("array<struct<page_id: bigint, round: int>>").alias("taken"))
    taken = F.aggregate(F.sequence(F.lit(1).cast("long"), F.lit(rounds).cast("long")), begin, fetch, lambda state: state["taken"])
    return queues.select("server_id", F.inline(taken)).select("page_id", "server_id", "round")
