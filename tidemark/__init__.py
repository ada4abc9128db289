"""tidemark: warehouse data-modelling jobs on Apache Spark.

The library turns raw feeds (film credits, basketball box scores, web hits
and their devices) into the tables a warehouse team maintains:

* cumulative yearly dimensions and type-2 slowly changing history,
* deduplicated fact tables with derived flags and measures,
* cumulative activity date lists, per-browser date maps and 32-bit masks,
* monthly metric arrays and their roll-ups,
* a property graph of vertices and edges,
* the upserts, snapshot writers and key checks that keep them correct,
* streaming ingestion and day-closing aggregates.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own column functions, so Catalyst plans, prunes and pushes down the
work. ``tidemark.operators`` holds the reusable operators,
``tidemark.plans`` the named jobs over the raw tables, and
``tidemark.streaming`` the Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
