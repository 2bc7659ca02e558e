"""Structured Streaming forms of the continuous crawl jobs."""
