"""Election-night results analytics on Spark.

The package turns landed wire-service snapshots and raw state-feed files into
normalised result tables, race analytics (leaders, margins, calls, seat
balances), print products (tables, text summaries, tagged listings, map
colourings) and change-gated published versions.  Every job is a composition
of DataFrame operations, so the same code serves one county or every state and
snapshot of a night.

Layout:

* ``sources``   -- readers for landed tables and raw feed lines, and sinks.
* ``functions`` -- Column -> Column formatters, parsers and classifiers.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming publishers over landed snapshots.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
