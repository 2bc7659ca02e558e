"""Schemas and readers of the crawl store and of the fetch layer's landings.

A store folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read declares its schema, so a scan never infers types and only the
columns a job selects are read (Parquet column pruning), with filters pushed
down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, I, B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # store snapshots
    "web_server": _schema(("id", L), ("ip_address", S), ("last_visit", TS), ("lock", B)),
    "web_site": _schema(("id", L), ("domain", S), ("server_id", L), ("robots_content", S),
                        ("sitemap_content", T.ArrayType(S)), ("delay", I)),
    "web_page": _schema(("id", L), ("site_id", L), ("page_type_code", S), ("url", S),
                        ("html_content", S), ("html_hash", S), ("duplicate_page_id", L),
                        ("http_status_code", I), ("accessed_time", TS)),
    "web_link": _schema(("from_page", L), ("to_page", L)),
    "web_image": _schema(("id", L), ("page_id", L), ("filename", S), ("content_type", S),
                         ("data", T.BinaryType()), ("accessed_time", TS)),
    "page_data": _schema(("id", L), ("page_id", L), ("data_type_code", S), ("data", T.BinaryType())),
    # raw inputs landed by the fetch layer
    "fetched_html": _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS)),
    "fetch_response": _schema(("page_id", L), ("seq", I), ("status_code", I),
                              ("content_type", S), ("received_at", TS)),
    "robots_response": _schema(("domain", S), ("status", I), ("body", S), ("fetched_at", TS)),
    "sitemap_response": _schema(("url", S), ("status", I), ("body", S), ("fetched_at", TS)),
    "dns_answer": _schema(("host", S), ("ip", S), ("resolved_at", TS)),
    "url_candidate": _schema(("url", S), ("origin", S), ("from_page", L), ("found_at", TS)),
}
SCHEMAS["web_page_next"] = SCHEMAS["web_page"]  # the page store as a later run saved it

# The store's document type dimension (five codes of binary page data).
DATA_TYPES = ["PDF", "DOC", "DOCX", "PPT", "PPTX"]

# Page states of the store; null is a sixth state meaning the fetch failed.
PAGE_TYPES = ["FRONTIER", "PROCESSING", "HTML", "DUPLICATE", "BINARY"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def page_rows(df: DataFrame) -> DataFrame:
    """FRONTIER page rows (without ids) from (site_id, url) rows."""
    return df.select(
        "site_id", F.lit("FRONTIER").alias("page_type_code"), "url",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("html_content", "string"), ("html_hash", "string"), ("duplicate_page_id", "bigint"),
           ("http_status_code", "int"), ("accessed_time", "timestamp_ntz")]])


class CrawlStore:
    """Lazy readers for the tables under one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.root, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
