"""Per-page text jobs over the newest delivery of each fetched page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (body_text, clean_text, collapse_newlines, content_hash,
                              drop_invalid_utf8_bytes)
from .common import newest_delivery


def page_body_text(fetched_html: DataFrame) -> DataFrame:
    """page_id, body_text: visible body text of each page, before cleaning."""
    return newest_delivery(fetched_html, {"body_text": body_text("html")})


def clean_page_text(fetched_html: DataFrame) -> DataFrame:
    """page_id, text: the body text as the store keeps it."""
    return newest_delivery(fetched_html, {"text": clean_text(body_text("html"))})


def collapse_page_newlines(fetched_html: DataFrame) -> DataFrame:
    """page_id, text: body text with runs of blank lines collapsed."""
    return newest_delivery(fetched_html, {"text": collapse_newlines(body_text("html"))})


def page_hashes(fetched_html: DataFrame) -> DataFrame:
    """page_id, html_hash, n_chars of the cleaned text of each page.

    Text is hashed where the page source lies; only (page_id, hash, length)
    rows are shuffled.
    """
    text = clean_text(body_text("html"))
    # one projection: the shared text expression is evaluated once per row
    return newest_delivery(fetched_html, {"html_hash": content_hash(text),
                                          "n_chars": F.length(text).cast("int")})


def valid_utf8_html(fetched_html: DataFrame) -> DataFrame:
    """page_id, fetched_at, html with byte sequences that are not UTF-8 dropped.

    Valid rows stay in the JVM; only rows holding invalid bytes (rare) go
    through a vectorised decoder, as raw bytes.
    """
    ok = F.is_valid_utf8("html") | F.col("html").isNull()
    good = fetched_html.filter(ok).select("page_id", "fetched_at", "html")
    bad = fetched_html.filter(~ok).select(
        "page_id", "fetched_at", drop_invalid_utf8_bytes(F.col("html").cast("binary")).alias("html"))
    return good.unionByName(bad)
