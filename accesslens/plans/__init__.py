"""Whole jobs and named queries over a folder of tables.

Every query function takes ``(spark, folder)``, where ``folder`` holds one
Parquet file per table (``access_audit``, ``path_catalog``, ``node_metrics``,
``node_logs``), and returns a DataFrame without running it.  Next to a query
may sit a DuckDB SQL text (a module constant ending in ``_SQL``) that states
the same result over views named like the tables; the tests compare the two.
"""
