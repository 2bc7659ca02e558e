"""Readers and writers of the crawl store."""
