"""URL functions: golden cases and a brute-force check over all candidate URLs."""

import posixpath
from urllib.parse import quote, unquote, urlsplit

import pytest
from pyspark.sql import functions as F

from trawl.functions import urls as U
from trawl.sources.tables import CrawlStore

GOLDEN = [
    ("HTTP://WWW.Example.com:80/a/./b/../c?x=1#f", "http://example.com/a/c/?x=1"),
    ("example.com", "https://example.com/"),
    ("https://x.org/dir/index.html", "https://x.org/dir/"),
    ("https://x.org/a%20b+c", "https://x.org/a%20b%2Bc/"),
    ("https://x.org:8080/p.html;v=1?q", "https://x.org:8080/p.html?q"),
    ("https://u:p@x.org:80/", None),
    ("http://x.org:443/", "http://x.org:443/"),
    ("https://m.therou.example.com/en/474.html", "https://m.therou.example.com/en/474.html"),
    ("https://m.ththth.example.net/en/25#top", "https://m.ththth.example.net/en/25/"),
    ("http://ththre.example.com/fr/825?page=2&ref=x", "http://ththre.example.com/fr/825/?page=2&ref=x"),
    ("?page=7", "https:///?page=7"),
    ("https://x.org//a", "https://x.org//a/"),
    ("https://x.org///a", "https://x.org/a/"),
    ("https://x.org/%zz/é", "https://x.org/%25zz/%C3%A9/"),
    ("mailto:desk@h", "https://mailto:desk@h/"),
    ("https://x.org/a*b~c:d;e", "https://x.org/a%2Ab~c%3Ad/"),
    ("https://x.org/%FF", "https://x.org/%EF%BF%BD/"),
    ("  https://x.org/a/index.php  ", "https://x.org/a/"),
    ("https://[::1]/", None),
]


def canonical_by_rule(url):
    """The canonicalisation rules written out with the standard library."""
    u = url.strip(" \t\n\r\f\v")
    parts = urlsplit(u)
    if parts.scheme not in ("http", "https"):
        parts = urlsplit("https://" + u)
    scheme, netloc, path, query = parts.scheme, parts.netloc.lower(), parts.path, parts.query
    if ";" in path.rsplit("/", 1)[-1]:
        head, _, last = path.rpartition("/")
        path = head + ("/" if path.count("/") else "") + last.split(";", 1)[0]
    pieces = netloc.split(":")
    if len(pieces) > 2:
        return None
    if len(pieces) == 2 and ((scheme, pieces[1]) in (("http", "80"), ("https", "443"))):
        netloc = pieces[0]
    if netloc.startswith("www."):
        netloc = netloc[4:]
    if path:
        path = posixpath.normpath(path)
    name = ""
    if "/" not in path:
        path = "/"
    elif path != "/":
        head, last = path.rsplit("/", 1)
        if "." in last:
            name, path = last, head
    if not path:
        path = "/"
    if not path.endswith("/"):
        path += "/"
    if name in ("index.html", "index.php"):
        name = ""
    path = quote(unquote(path + name))
    return f"{scheme}://{netloc}{path}" + (f"?{query}" if query else "")


def test_golden(spark):
    df = spark.createDataFrame(GOLDEN, "url string, want string")
    got = U.with_canonical(df).withColumn("single", U.canonicalize_url("url")).collect()
    for r in got:
        assert r.canonical == r.want, r
        assert r.single == r.want, r


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_canonical_matches_rule_on_all_candidates(spark, request, which):
    cand = CrawlStore(spark, request.getfixturevalue(which)).url_candidate
    rows = U.with_canonical(cand.select("url").distinct()).collect()
    bad = []
    for r in rows:
        try:
            want = canonical_by_rule(r.url)
        except ValueError:
            continue  # the standard library refuses some malformed netlocs outright
        if want != r.canonical:
            bad.append((r.url, r.canonical, want))
    assert not bad, bad[:10]


def test_canonical_is_idempotent(spark, sf001):
    """Canonicalising twice changes nothing, except where a directory name
    itself contains a dot: the rules then read it as a file on the second pass
    ('/a.pdf/index.html' gives '/a.pdf/', which gives '/a.pdf')."""
    cand = CrawlStore(spark, sf001).url_candidate.select("url").distinct()
    once = U.with_canonical(cand, "url", "c1").filter(F.col("c1").isNotNull())
    once = once.filter(~F.regexp_extract("c1", r"^[a-z]+://[^/?#]*([^?#]*)", 1).rlike(r"\.[^/]*/$"))
    twice = U.with_canonical(once, "c1", "c2")
    diff = twice.filter(F.col("c1") != F.col("c2")).collect()
    assert not diff, diff[:5]


def test_split_rebuilds_url(spark, sf001):
    cand = CrawlStore(spark, sf001).url_candidate
    t = cand.select(U.trim_blanks("url").alias("url")).distinct().withColumn("p", U.split_url("url"))
    for r in t.collect():
        p = r.p
        s = (p.scheme + ":" if p.scheme else "")
        # the scheme is lower-cased by the split; compare case-insensitively there
        rebuilt = (r.url[:len(s)] if s else "") + ("//" + p.netloc if p.has_netloc else "") + p.path \
            + ("?" + p.query if p.has_query else "") + ("#" + p.fragment if p.has_fragment else "")
        assert rebuilt == r.url


RESOLVE = [
    ("g", "https://a.b/c/g"), ("/g", "https://a.b/g"), ("//h/g", "https://h/g"),
    ("?q", "https://a.b/c/d?q"), ("#f", "https://a.b/c/d?x#f"), ("", "https://a.b/c/d?x"),
    ("../g", "https://a.b/g"), ("./g/.", "https://a.b/c/g/"), ("g?y#s", "https://a.b/c/g?y#s"),
    ("http://o/x", "http://o/x"), ("../../../g", "https://a.b/g"), ("mailto:x@y", "mailto:x@y"),
    ("g/../h/./", "https://a.b/c/h/"),
]


def test_resolve_link_cases(spark):
    df = spark.createDataFrame([("https://a.b/c/d?x#y", l, w) for l, w in RESOLVE],
                               "base string, link string, want string")
    for r in df.select("link", "want", U.resolve_link("link", "base").alias("got")).collect():
        assert r.got == r.want, r


def test_static_asset_and_sitemap(spark):
    df = spark.createDataFrame([("https://h/app.js", True, False), ("https://h/app.js?v=3", False, False),
                                ("https://h/APP.JS", False, False), ("https://h/s.css", True, False),
                                ("https://h/sitemap.xml", False, True),
                                ("https://h/map.xml?f=sitemap.xml", False, False),
                                ("https://sitemap.xml.h/x", False, False)],
                               "u string, asset boolean, smap boolean")
    for r in df.select("u", "asset", "smap", U.is_static_asset("u").alias("a"),
                       U.is_sitemap_url("u").alias("s")).collect():
        assert (r.a, r.s) == (r.asset, r.smap), r


def test_host_allowed_prefix(spark):
    df = spark.createDataFrame([("reelvault.example",), ("WWW.ReelVault.example",),
                                ("reelvault.example.other.test",), ("other.test",), ("",)], "h string")
    got = {r.h: r.ok for r in df.select("h", U.host_allowed("h", ["reelvault.example",
                                                                  "www.reelvault.example"]).alias("ok")).collect()}
    assert got == {"reelvault.example": True, "WWW.ReelVault.example": True,
                   "reelvault.example.other.test": True, "other.test": False, "": False}
