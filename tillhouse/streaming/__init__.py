"""Structured Streaming queries that maintain the silver and gold tables in the ``live`` zone.

A duplicate can arrive months after the original line, and a line can be dated decades ahead, so no
watermark could evict state without losing or double-counting sales. To avoid keeping every line in
the state store, the queries run in two stages:

* Each raw micro-batch is cleaned by the batch operators and deduplicated against the stored lines
  for the same invoice dates. Only new lines are appended, so the write is idempotent.
* Aggregations read the silver table as a separate stream, in which each line appears exactly once.
  Their state has one entry per result row.
"""
