"""Attributes are read from tags alone, name by name."""

import pytest
from trawl.functions.urls import canonicalize_url


@pytest.mark.parametrize("url,want", [("https://x.test//a.html", "https://x.test/a.html"), ("https://x.test//index.html", "https://x.test/"),
                                      ("https://x.test/d/a.html", "https://x.test/d/a.html"), ("https://x.test", "https://x.test/")])
def test_files_below_double_slashes(spark, url, want):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(canonicalize_url("url")).first()[0] == want
