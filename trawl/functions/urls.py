"""URL Column functions: split, canonicalise, resolve, classify.

All are native Spark expressions (regex, string and higher-order functions),
so they run inside the JVM with no Python per row. Higher-order functions run
interpreted rather than code-generated, so jobs canonicalise *distinct* URL
texts once (``with_canonical`` on a de-duplicated frame) and join the result
back, instead of canonicalising every repeated row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outer ASCII blanks trimmed from raw URLs.
_BLANKS = r"[ \t\n\r\f\x0B]"

# Generic URL grammar: scheme ':' , '//' netloc, path, '?' query, '#' fragment.
URL_GRAMMAR = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"

# File endings of static assets the crawl does not follow.
STATIC_ASSET_SUFFIXES = [".js", ".css", ".ico"]

# Index file names that canonicalisation drops from a path.
INDEX_FILES = ["index.html", "index.php"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _grp(u: Column, i: int) -> Column:
    return F.regexp_extract(u, URL_GRAMMAR, i)


def trim_blanks(c) -> Column:
    """Trim outer ASCII blanks (space, tab, LF, CR, FF, VT)."""
    return F.regexp_replace(col_(c), rf"^{_BLANKS}+|{_BLANKS}+$", "")


def split_url(c) -> Column:
    """Struct (scheme, netloc, path, query, fragment, has_netloc, has_query, has_fragment).

    scheme is lower-cased; missing parts are ''. Case of the other parts is kept.
    """
    u = col_(c)
    return F.struct(
        F.lower(_grp(u, 1)).alias("scheme"),
        _grp(u, 3).alias("netloc"),
        _grp(u, 4).alias("path"),
        _grp(u, 6).alias("query"),
        _grp(u, 8).alias("fragment"),
        (_grp(u, 2) != "").alias("has_netloc"),
        (_grp(u, 5) != "").alias("has_query"),
        (_grp(u, 7) != "").alias("has_fragment"),
    )


def url_host(c) -> Column:
    """Lower-cased netloc of a URL ('' when it has none)."""
    return F.lower(_grp(col_(c), 3))


def url_scheme(c) -> Column:
    """Lower-cased scheme of a URL ('' when it has none)."""
    return F.lower(_grp(col_(c), 1))


def drop_params(path) -> Column:
    """Drop ';params' of the last path segment (first ';' after the last '/')."""
    return F.regexp_replace(col_(path), r";[^/]*$", "")


def path_params(path) -> Column:
    return F.regexp_extract(col_(path), r";([^/]*)$", 1)


def normpath(p: Column) -> Column:
    """POSIX path normalisation: drop '.', resolve '..', merge '//', no trailing '/'.

    Exactly two leading slashes survive; '..' never climbs above the root of an
    absolute path and is kept at the front of a relative one; '' gives '.'.
    """
    is_abs = p.startswith("/")
    two = p.startswith("//") & ~p.startswith("///")
    segs = F.filter(F.split(p, "/"), lambda x: (x != "") & (x != "."))

    def step(acc, x):
        last = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(""))
        can_pop = (F.size(acc) > 0) & (last != "..")
        return F.when(
            x == "..",
            F.when(can_pop, F.slice(acc, F.lit(1), F.size(acc) - 1))
            .when(is_abs, acc)
            .otherwise(F.concat(acc, F.array(x))),
        ).otherwise(F.concat(acc, F.array(x)))

    folded = F.aggregate(segs, F.array().cast("array<string>"), step)
    prefix = F.when(two, F.lit("//")).when(is_abs, F.lit("/")).otherwise(F.lit(""))
    res = F.concat(prefix, F.array_join(folded, "/"))
    return F.when(res == "", F.lit(".")).otherwise(res)


def remove_dot_segments(p) -> Column:
    """RFC 3986 section 5.2.4 dot-segment removal (empty segments are kept)."""
    p = col_(p)
    lead = p.startswith("/")
    segs = F.split(p, "/")
    body = F.when(lead, F.slice(segs, F.lit(2), F.size(segs) - 1)).otherwise(segs)

    def step(acc, x):
        pop = F.when(F.size(acc) > 0, F.slice(acc, F.lit(1), F.size(acc) - 1)).otherwise(acc)
        return F.when(x == ".", acc).when(x == "..", pop).otherwise(F.concat(acc, F.array(x)))

    folded = F.aggregate(body, F.array().cast("array<string>"), step)
    tail_dot = F.coalesce(F.try_element_at(body, F.lit(-1)), F.lit("")).isin(".", "..")
    folded = F.when(tail_dot, F.concat(folded, F.array(F.lit("")))).otherwise(folded)
    return F.concat(F.when(lead, F.lit("/")).otherwise(F.lit("")), F.array_join(folded, "/"))


def percent_decode(c) -> Column:
    """Percent-decode like Python's ``unquote``: '+' stays '+', a '%' that does
    not start a valid escape stays literal, invalid UTF-8 becomes U+FFFD."""
    s = F.regexp_replace(col_(c), r"\+", "%2B")
    s = F.regexp_replace(s, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(s)


def percent_encode_path(c) -> Column:
    """Percent-encode every byte except letters, digits, '_.-~' and '/'.

    Spark's ``url_encode`` is form encoding; four replacements turn it into
    path encoding (space as %20, '*' encoded, '/' and '~' literal).
    """
    e = F.url_encode(col_(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%2F"), F.lit("/"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return e


def _canon_parts(c) -> Column:
    """First stage of canonicalisation: scheme, netloc, raw path, query, reject flag."""
    u = trim_blanks(c)
    u2 = F.concat(F.lit("https://"), u)
    s1 = F.lower(_grp(u, 1))
    ok1 = s1.isin("http", "https")

    def pick(i):
        return F.when(ok1, _grp(u, i)).otherwise(_grp(u2, i))

    scheme = F.when(ok1, s1).otherwise(F.lit("https"))
    netloc = F.lower(pick(3))
    n_colons = F.length(netloc) - F.length(F.replace(netloc, F.lit(":"), F.lit("")))
    host = F.substring_index(netloc, ":", 1)
    port = F.substring_index(netloc, ":", -1)
    default_port = ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    netloc = F.when((n_colons == 1) & default_port, host).otherwise(netloc)
    netloc = F.regexp_replace(netloc, r"^www\.", "")
    return F.struct(
        scheme.alias("scheme"),
        netloc.alias("netloc"),
        drop_params(pick(4)).alias("path"),
        pick(6).alias("query"),
        (n_colons > 1).alias("reject"),
    )


def _canon_finish(parts: Column, p: Column) -> Column:
    """Last stage: file/directory handling, re-encoding and join.

    ``p`` is the normalised path ('' when the URL has none); each input is
    referenced a fixed, small number of times so the expression stays flat.
    """
    has_slash = p.contains("/")
    last = F.substring_index(p, "/", -1)
    is_file = has_slash & last.contains(".")
    d = F.when(is_file, F.regexp_extract(p, r"(?s)^(.*)/", 1)).when(has_slash, p).otherwise(F.lit(""))
    d = F.when(d.endswith("/"), d).otherwise(F.concat(d, F.lit("/")))
    fname = F.when(is_file & ~last.isin(*INDEX_FILES), last).otherwise(F.lit(""))
    full = percent_encode_path(percent_decode(F.concat(d, fname)))
    q = parts["query"]
    out = F.concat(parts["scheme"], F.lit("://"), parts["netloc"], full,
                   F.when(q != "", F.concat(F.lit("?"), q)).otherwise(F.lit("")))
    return F.when(parts["reject"], F.lit(None).cast("string")).otherwise(out)


def _norm_or_empty(path: Column) -> Column:
    return F.when(path == "", F.lit("")).otherwise(normpath(path))


def canonicalize_all(urls: Column) -> Column:
    """Canonical forms of an array of URLs, element by element.

    The three stages run as chained ``transform`` calls, so every stage is
    evaluated once per element and the optimizer cannot copy the whole chain
    into each predicate that reads the result.
    """
    a = F.transform(urls, lambda u: _canon_parts(u))
    a = F.transform(a, lambda x: F.struct(x.alias("c"), _norm_or_empty(x["path"]).alias("p")))
    return F.transform(a, lambda x: _canon_finish(x["c"], x["p"]))


def canonicalize_url(c) -> Column:
    """The crawl's canonical form of a URL, or null when it is rejected.

    Rules, in order: trim outer blanks; if the scheme is not http/https, read
    'https://' + url instead; lower-case the netloc; more than one ':' in it
    rejects the URL; drop ':80' for http and ':443' for https, then one
    leading 'www.'; drop fragment and ';params', keep the query; normalise a
    non-empty path; a last segment containing '.' is a file name (dropped when
    'index.html' or 'index.php'), every directory ends with '/'; re-encode the
    path (decode, then encode all but letters, digits, '_.-~/'); join as
    scheme://netloc path [?query].
    """
    return canonicalize_all(F.array(col_(c)))[0]


def with_canonical(df: DataFrame, src: str = "url", dst: str = "canonical") -> DataFrame:
    """Add column ``dst`` = canonical form of ``src``.

    The value is produced by a one-element generator, so filters on ``dst``
    run on the computed value instead of re-running the canonicalisation.
    """
    return df.select("*", F.explode(canonicalize_all(F.array(F.col(src)))).alias(dst))


def resolve_link(link, base) -> Column:
    """Make ``link`` absolute against the page URL ``base``.

    A link with a scheme is kept; '//rest' takes the base scheme; '/p' takes the
    base scheme and netloc; '?q' replaces the base query; '#f' replaces the base
    fragment; '' is the base without fragment; any other link is merged with
    the base directory. Dot segments are removed (RFC 3986) from '/p' and merged
    paths.
    """
    link, base = col_(link), col_(base)
    b_scheme, b_netloc, b_path = F.lower(_grp(base, 1)), _grp(base, 3), _grp(base, 4)
    b_has_netloc = _grp(base, 2) != ""
    b_nofrag = F.regexp_replace(base, r"(?s)#.*$", "")
    b_noquery = F.regexp_replace(b_nofrag, r"(?s)\?.*$", "")
    l_scheme = _grp(link, 1)
    l_path = _grp(link, 4)
    l_tail = F.concat(_grp(link, 5), _grp(link, 7))
    authority = F.concat(b_scheme, F.lit(":"),
                         F.when(b_has_netloc, F.concat(F.lit("//"), b_netloc)).otherwise(F.lit("")))
    base_dir = F.when(b_has_netloc & (b_path == ""), F.lit("/")).otherwise(
        F.regexp_extract(b_path, r"(?s)^(.*/)", 1))
    merged = F.concat(authority, remove_dot_segments(F.concat(base_dir, l_path)), l_tail)
    rooted = F.concat(authority, remove_dot_segments(l_path), l_tail)
    return (
        F.when(base.isNull(), F.lit(None).cast("string"))
        .when(l_scheme != "", link)
        .when(link.startswith("//"), F.concat(b_scheme, F.lit(":"), link))
        .when(link.startswith("/"), rooted)
        .when(link.startswith("?"), F.concat(b_noquery, link))
        .when(link.startswith("#"), F.concat(b_nofrag, link))
        .when(link == "", b_nofrag)
        .otherwise(merged)
    )


def is_static_asset(c) -> Column:
    """The whole URL text ends with '.js', '.css' or '.ico' (case-sensitive)."""
    return reduce(Column.__or__, [col_(c).endswith(suffix) for suffix in STATIC_ASSET_SUFFIXES])


def is_sitemap_url(c) -> Column:
    """The URL's path (before '?'/'#', host excluded) contains 'sitemap.xml'."""
    return _grp(trim_blanks(c), 4).contains("sitemap.xml")


def host_allowed(host, prefixes: list[str] | None) -> Column:
    """Host starts with one of ``prefixes``, case-insensitive; empty list = all."""
    h = F.lower(col_(host))
    if not prefixes:
        return F.lit(True)
    out = F.lit(False)
    for p in prefixes:
        out = out | h.startswith(p.lower())
    return out


def strip_host_mask(ip) -> Column:
    """Address text without a trailing '/32' (store prints host addresses as CIDR)."""
    return F.regexp_replace(col_(ip), r"/32$", "")
