"""Ending the claims on pages once their fetch results have landed.

A worker claims a page (PROCESSING) before it fetches it, and the result may
land much later. A claim therefore ends with the result, not with the run that
made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fetch import SUCCESS_MAX_STATUS
from .dedup import process_fetched_pages
from .fetch import classify_fetch_result


def ended_fetches(fetched_html: DataFrame, fetch_response: DataFrame, typed: bool = False) -> DataFrame:
    """page_id, page_type_code, http_status_code of the pages whose fetch is
    over without a page source: no answer, an error status or, with ``typed``,
    a document download. A page with a good answer alone still awaits its text."""
    alone = fetch_response.join(fetched_html.select("page_id"), "page_id", "left_anti")
    cls = classify_fetch_result(alone, fetched_html.limit(0), typed)
    over = F.col("observed_status").isNull() | (F.col("observed_status") > SUCCESS_MAX_STATUS) | (F.col("page_type_code") == "BINARY")
    return cls.filter(over).select("page_id", "page_type_code", "http_status_code")


def landed_results(fetched_html: DataFrame, fetch_response: DataFrame, typed: bool = False) -> DataFrame:
    """page_id, landed_at of every page whose fetch is over."""
    over = ended_fetches(fetched_html, fetch_response, typed).select("page_id")
    times = fetched_html.select("page_id", F.col("fetched_at").alias("at")).unionByName(
        fetch_response.join(over, "page_id", "left_semi").select("page_id", F.col("received_at").alias("at")))
    return times.groupBy("page_id").agg(F.max("at").alias("landed_at"))


def awaited_results(web_page: DataFrame, landed: DataFrame) -> DataFrame:
    """page_id, claimed of the queued and claimed pages that have a result
    newer than their last visit. A page queued again waits for a new one."""
    queued = web_page.filter("page_type_code in ('FRONTIER', 'PROCESSING')").select(
        F.col("id").alias("page_id"), "accessed_time", (F.col("page_type_code") == "PROCESSING").alias("claimed"))
    return queued.join(landed, "page_id").filter("accessed_time is null or landed_at > accessed_time").select("page_id", "claimed")


def claimed_page_updates(web_page: DataFrame, fetched_html: DataFrame, fetch_response: DataFrame, typed: bool = False) -> DataFrame:
    """Page-store updates of the claimed pages whose fetch result has landed.
    Results of other pages are ignored."""
    claimed = web_page.filter("page_type_code = 'PROCESSING'").select(F.col("id").alias("page_id"))
    got = fetched_html.join(claimed, "page_id", "left_semi")
    resp = fetch_response.join(claimed, "page_id", "left_semi")
    failed = ended_fetches(got, resp, typed)
    nothing = {"html_content": "string", "html_hash": "string", "duplicate_page_id": "long"}
    return process_fetched_pages(got, resp, web_page, typed).unionByName(
        failed.select("*", *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()]))


def claim_states(web_page: DataFrame, updates: DataFrame) -> DataFrame:
    """page_id, settled, page_type_code, http_status_code, html_hash,
    duplicate_page_id of every claimed page after ``updates``; one without an
    update stays claimed."""
    names = ("page_type_code", "http_status_code", "html_hash", "duplicate_page_id")
    new = updates.select(F.col("page_id").alias("id"), F.lit(True).alias("hit"), *[F.col(c).alias(f"new_{c}") for c in names])
    j = web_page.filter("page_type_code = 'PROCESSING'").select("id", *names).join(new, "id", "left")
    return j.select(F.col("id").alias("page_id"), F.col("hit").isNotNull().alias("settled"),
                    *[F.when(F.col("hit"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in names])
