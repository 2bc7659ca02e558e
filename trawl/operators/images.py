"""Image discovery and the image table's row rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import wall_clock
from ..functions.html import image_filename, image_type, img_srcs
from .common import newest_delivery

MAX_FILENAME = 255
MAX_CONTENT_TYPE = 50


def extract_image_srcs(fetched_html: DataFrame) -> DataFrame:
    """page_id, src: distinct ``<img src>`` values per page, without ','."""
    p = newest_delivery(fetched_html, {"s": img_srcs("html")})
    return p.select("page_id", F.explode("s").alias("src"))


def image_name_and_type(fetched_html: DataFrame) -> DataFrame:
    """page_id, src, filename, content_type as the image table records them."""
    s = extract_image_srcs(fetched_html)
    return s.select("page_id", "src", image_filename("src").alias("filename")) \
        .withColumn("content_type", image_type("filename"))


def image_reject_reason(filename="filename", content_type="content_type") -> F.Column:
    """First failing rule of an image row, or null when it is valid."""
    f, t = F.col(filename), F.col(content_type)
    return (F.when(f.isNull(), F.lit("null_name"))
            .when(F.length(f) > MAX_FILENAME, F.lit("long_name"))
            .when(f.contains("?"), F.lit("query_in_name"))
            .when(t.isNotNull() & (F.length(t) > MAX_CONTENT_TYPE), F.lit("long_type")))


def image_row_validity(web_image: DataFrame) -> DataFrame:
    """id, valid, reason for every stored image row."""
    r = image_reject_reason()
    return web_image.select("id", r.isNull().alias("valid"), r.alias("reason"))


def extract_page_images(fetched_html: DataFrame) -> DataFrame:
    """page_id, src, filename, content_type of valid image rows to add."""
    return image_name_and_type(fetched_html).filter(image_reject_reason().isNull())


def image_rows(images: DataFrame, as_of) -> DataFrame:
    """Image store rows (data null, accessed_time = as_of) for discovered images."""
    return images.select("page_id", "filename", "content_type",
                         F.lit(None).cast("binary").alias("data"),
                         wall_clock(as_of).alias("accessed_time"))
