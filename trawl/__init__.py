"""trawl: the data side of a web crawl, as Spark DataFrame jobs.

The crawl store (pages, sites, servers, links, images) and the raw results a
fetch layer lands (page sources, response chains, robots.txt bodies, sitemaps,
DNS answers, candidate URLs) are tables. Every job here is a Spark plan over
them: URL canonicalisation, frontier admission under host, DNS and robots
rules, polite batch selection per server, fetch classification, page text
cleaning, exact duplicate labelling, link and image discovery, sitemap
expansion and integrity checks, in batch form and, where the work is
continuous, as Structured Streaming jobs.

Layout:
    functions/  Column expressions (no DataFrame in, Column out).
    sources/    Table schemas, readers and snapshot writers.
    operators/  DataFrame -> DataFrame jobs.
    streaming/  Structured Streaming forms of the continuous jobs.
    plans/      Entry points of shape (spark, data_dir) that read the store
                and run one job; composite crawl runs.
"""

__version__ = "0.1.0"
