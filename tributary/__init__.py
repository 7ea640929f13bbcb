"""tributary: lakehouse data jobs written as Spark DataFrame, SQL and Structured Streaming plans.

Subpackages:

- ``sources``   reading tables, incremental file ingestion, file listings
- ``functions`` column expressions (time grids, JSON, text cleaning, name rules)
- ``operators`` generic DataFrame-to-DataFrame operators (merge, change feeds,
  quality checks, layout rewrites, protection, statistics, monitoring, models)
- ``streaming`` streaming sinks that stay correct across restarts and replays
- ``plans``     the domain jobs, one function ``(spark, root)`` per job
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
