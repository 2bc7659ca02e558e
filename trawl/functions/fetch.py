"""Fetch-result Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .urls import col_

# Content-Type prefixes and the page class each maps to, first match wins.
MIME_PREFIXES = [
    ("text/html", "html"),
    ("application/pdf", "PDF"),
    ("application/msword", "DOC"),
    ("application/vnd.openxmlformats-officedocument.wordprocessingml.document", "DOCX"),
    ("application/vnd.ms-powerpoint", "PPT"),
    ("application/vnd.openxmlformats-officedocument.presentationml.presentation", "PPTX"),
]

# Status codes that redirect the browser to another request.
REDIRECT_STATUSES = [301, 302, 303, 307, 308]

# Highest status the crawl treats as a successful fetch.
SUCCESS_MAX_STATUS = 310


def mime_class(content_type) -> Column:
    """Page class of a raw Content-Type header by ordered, case-sensitive prefix;
    unknown types are kept as written, null stays null."""
    ct = col_(content_type)
    out = None
    for prefix, cls in MIME_PREFIXES:
        cond = ct.startswith(prefix)
        out = F.when(cond, F.lit(cls)) if out is None else out.when(cond, F.lit(cls))
    return out.otherwise(ct)


def is_redirect(status) -> Column:
    return col_(status).isin(*REDIRECT_STATUSES)

