"""Structured Streaming jobs over the hit feed.

* ``ingest``: declared-schema file stream into a clean table, a quarantine
  table for rows without event time, and cross-batch deduplication.
* ``closing``: per-key counts emitted exactly once, when the key's deadline
  has passed in arrival time (the feed's ``received_at``).
* ``jobs``: daily user hits, hourly host hits and the streaming
  ``users_cumulated`` snapshots built on those pieces.
"""
