"""Helpers to compare a Spark result with DuckDB rows as multisets."""

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["web_server", "web_site", "web_page", "web_page_next", "web_link", "web_image", "fetched_html",
          "fetch_response", "robots_response", "sitemap_response", "dns_answer", "url_candidate"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def rows_of(df, cols):
    return [tuple(norm(x) for x in r) for r in df.select(*cols).collect()]


def same_rows(df, cols, other_rows):
    a = Counter(rows_of(df, cols))
    b = Counter(tuple(norm(x) for x in r) for r in other_rows)
    return a == b, a - b, b - a
