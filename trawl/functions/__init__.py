"""Column expressions: URLs, page text, markup extraction, fetch results."""

from .fetch import is_redirect, mime_class
from .text import (body_text, clean_text, collapse_newlines, collapse_whitespace, content_hash,
                   page_text)
from .urls import (canonicalize_url, host_allowed, is_sitemap_url, is_static_asset, resolve_link,
                   split_url, trim_blanks, url_host, url_scheme, with_canonical)

__all__ = [
    "body_text", "canonicalize_url", "clean_text", "collapse_newlines", "collapse_whitespace",
    "content_hash", "host_allowed",
    "is_redirect", "is_sitemap_url", "is_static_asset", "mime_class", "page_text",
    "resolve_link", "split_url", "trim_blanks", "url_host", "url_scheme",
    "with_canonical",
]
