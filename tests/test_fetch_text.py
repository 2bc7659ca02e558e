"""Fetch classification and page text on small inputs built here."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from trawl.functions import text as X
from trawl.operators.content import valid_utf8_html

T0 = dt.datetime(2026, 3, 2)
FR = "page_id bigint, seq int, status_code int, content_type string, received_at timestamp_ntz"
FH = "page_id bigint, url string, html string, fetched_at timestamp_ntz"


def _fr(spark, rows):
    return spark.createDataFrame([(p, s, c, t, T0 + dt.timedelta(seconds=s)) for p, s, c, t in rows], FR)


def _one(spark, col, value):
    return spark.createDataFrame([(value,)], "v string").select(col(F.col("v")).alias("o")).first().o


def test_body_text_rules(spark):
    # a made-up page exercising each text rule
    html = ("<html><head><title>T</title></head><body class=x>A<!-- c --><script>s()</script>"
            "<p>B&nbsp;C</p><b>D</b> &lt;i&gt; &amp;lt; <style>x{}</style><noscript>n</noscript>"
            "<pre>E</pre></body></html>")
    assert _one(spark, X.body_text, html) == "A B\u00a0C D <i> &lt;  E "
    # the second pass strips "<i>" as tag-like text and decodes "&lt;" again
    assert _one(spark, X.page_text, html) == "A B C D < E"
    assert _one(spark, X.page_text, "<html>no body</html>") == ""
    assert _one(spark, X.page_text, "<body>a &lt; b and c &gt; d</body>") == "a < b and c > d"


def test_collapse_newlines(spark):
    for n, want in [(1, 1), (2, 2), (3, 2), (5, 2)]:
        assert _one(spark, X.collapse_newlines, "a" + "\n" * n + "b") == "a" + "\n" * want + "b"
    assert _one(spark, X.collapse_newlines, "a\r\n\r\nb") == "a\r\n\r\nb"


def test_whitespace_and_hash(spark):
    assert _one(spark, X.clean_text, " a  b\n\tc\u3000 ") == "a b c"
    assert _one(spark, X.content_hash, "") == X.EMPTY_MD5
    assert _one(spark, X.content_hash, "é") == hashlib.md5("é".encode("utf-8")).hexdigest()


def test_invalid_utf8_bytes_are_dropped(spark):
    # made-up page sources holding byte sequences that are not UTF-8
    raw = [b"<p>caf\xc3\xa9</p>", b"ok \xff\xfe bytes", b"cut \xe2\x82", None, b"\xed\xa0\x80x"]
    df = spark.createDataFrame([(i, r, T0) for i, r in enumerate(raw)],
                               "page_id bigint, b binary, fetched_at timestamp_ntz") \
        .withColumn("html", F.col("b").cast("string")).drop("b")
    got = {r.page_id: r.html for r in valid_utf8_html(df).collect()}
    want = {i: (None if r is None else r.decode("utf-8", "ignore")) for i, r in enumerate(raw)}
    assert got == want
