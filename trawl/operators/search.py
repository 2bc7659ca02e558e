"""An inverted index over the crawl's texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"


def search_index(documents: DataFrame) -> DataFrame:
    """word, page_id, positions, page_words, n_pages for every word of every
    (page_id, text) row; page_id names one text.

    A word is a run of letters, marks and numbers, lower-cased. positions are
    its places in the text, from 1; page_words the number of words of the text;
    n_pages the number of texts that hold the word. A word that most texts hold
    costs one row a text, and its count is combined before it is shuffled.
    """
    words = documents.select("page_id", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"))
    places = words.select("page_id", F.size("words").cast("long").alias("page_words"), F.posexplode("words").alias("at", "word"))
    own = materialize(places.groupBy("page_id", F.lower("word").alias("word")).agg(
        F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions"), F.first("page_words").alias("page_words")))
    having = materialize(own.groupBy("word").agg(F.count("*").alias("n_pages")))
    return own.join(having, "word").select("word", "page_id", "positions", "page_words", "n_pages")
