"""Named jobs over the raw feeds.

Each job is a function ``(spark, tables, ...) -> DataFrame`` where ``tables``
is the folder holding the feeds as ``<name>.parquet``.  Jobs that persist a
table take an ``out_dir``; without one they write below the session's
``spark.checkpoint.dir`` in a fresh folder and return the table read back.
Next to each job lives the SQL, for DuckDB over the same feeds, that states
what the job returns (``tidemark/plans/sql/<job>.sql``).
"""

from tidemark.plans.reference_sql import reference_sql

__all__ = ["reference_sql"]
