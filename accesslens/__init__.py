"""Access analytics on Spark.

Reads data-access audit records, attributes each accessed path to a database
table through a path-prefix catalog, and reports who accessed what and when.
Also summarises memory and vcore allocation per cluster host next to log volume.

Layout:
  functions/  column expressions (path normalisation, UTC time handling, parsing)
  sources/    readers and writers (Parquet tables, JSON audit files, catalog CSV,
              stores matched by wildcard, single-file CSV reports)
  operators/  DataFrame-to-DataFrame transformations (catalog, attribution,
              enrichment, reports, host and log analytics, approximate sketches)
  plans/      whole jobs and named queries that read a folder of tables
  streaming/  Structured Streaming versions of the ingest and alerting jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
