"""Page text Column functions: visible body text, cleaning, hashing.

The browser's "visible text" of a page is re-expressed as a fixed chain of
regular-expression rewrites over the raw HTML; every step is a native
``regexp_replace``/``regexp_extract`` so the whole chain runs in the JVM.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .urls import col_

# Python functions of this module run on executors (vectorised UDF / grouped
# map); ship them by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tags that the browser renders as a break between words.
BLOCK_TAGS = ["p", "div", "br", "li", "ul", "nav", "article", "h[1-6]", "tr", "td", "table",
              "section"]

# Named entities decoded in page text, in decoding order (&amp; last so that
# '&amp;lt;' stays '&lt;').
TEXT_ENTITIES = [("&nbsp;", "\u00a0"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                 ("&amp;", "&")]

# Whitespace as Python's str.split() sees it (a regex \s is ASCII only).
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_BODY = r"(?is)<body[^>]*>(.*)</body>"
_COMMENT = r"(?s)<!--.*?-->"
_SCRIPT_STYLE = (r"(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>"
                 r"|<noscript[^>]*>.*?</noscript>")
_BLOCK = r"(?i)</?(" + "|".join(BLOCK_TAGS) + r")[^>]*>"
_ANY_TAG = r"<[^>]*>"
_TAG_LIKE = r"</?[a-zA-Z!][^>]*>"

EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def decode_text_entities(c) -> Column:
    s = col_(c)
    for ent, ch in TEXT_ENTITIES:
        s = F.replace(s, F.lit(ent), F.lit(ch))
    return s


def body_text(html) -> Column:
    """Visible body text of a page, before whitespace cleaning.

    (1) text between the first ``<body ...>`` and the last ``</body>`` ('' when
    absent); (2) comments removed; (3) script, style and noscript elements
    removed with their content; (4) block tags become one space; (5) every
    other tag removed; (6) ``&nbsp;``, ``&lt;``, ``&gt;``, ``&quot;``, then
    ``&amp;`` decoded. Numeric entities stay; CSS-hidden text is kept.
    """
    s = F.regexp_extract(F.coalesce(col_(html), F.lit("")), _BODY, 1)
    s = F.regexp_replace(s, _COMMENT, "")
    s = F.regexp_replace(s, _SCRIPT_STYLE, "")
    s = F.regexp_replace(s, _BLOCK, " ")
    s = F.regexp_replace(s, _ANY_TAG, "")
    return decode_text_entities(s)


def collapse_whitespace(c) -> Column:
    """Each run of whitespace becomes one space; outer spaces trimmed."""
    return F.trim(F.regexp_replace(col_(c), WHITESPACE_CLASS + "+", " "))


def clean_text(body) -> Column:
    """Text as the store keeps it.

    Tag-like text (``<`` or ``</`` + letter or ``!`` up to ``>``) is removed,
    entities are decoded once more and whitespace is collapsed, so ``a < b``
    survives and the result has no newline, no doubled and no outer space.
    """
    s = F.regexp_replace(col_(body), _TAG_LIKE, "")
    return collapse_whitespace(decode_text_entities(s))


def collapse_newlines(c) -> Column:
    """Runs of two or more LF become exactly two LF (one empty line)."""
    return F.regexp_replace(col_(c), r"\n{2,}", "\n\n")


def page_text(html) -> Column:
    """clean_text(body_text(html)): the stored text of a fetched page."""
    return clean_text(body_text(html))


def content_hash(text) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the text."""
    return F.md5(col_(text))


def _drop_invalid_utf8(b):
    import pandas as pd

    return pd.Series([None if x is None else bytes(x).decode("utf-8", "ignore") for x in b])


drop_invalid_utf8_bytes = F.pandas_udf(_drop_invalid_utf8, T.StringType())
drop_invalid_utf8_bytes.__doc__ = (
    "Decode raw bytes as UTF-8, dropping byte sequences that do not decode.")
