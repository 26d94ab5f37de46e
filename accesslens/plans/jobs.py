"""The three batch jobs: ingest, the report bundle and the host summary.

Each job takes its sources and destinations as arguments; the caller owns
the SparkSession.  Connector formats (for example ``es`` with its options)
pass straight through to Spark's reader and writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import hosts, reports
from accesslens.operators.catalog import validate_catalog
from accesslens.operators.enrich import enrich
from accesslens.session import shared_dir
from accesslens.sources import stores
from accesslens.sources.audit_json import read_audit_json
from accesslens.sources.catalog_csv import read_catalog_csv
from accesslens.sources.schemas import ENRICHED_SCHEMA, LOG_DOC_SCHEMA, METRIC_DOC_SCHEMA

REPORT_SCHEMAS = {
    "user_resource_summary": "user STRING, db_name STRING, table_name STRING, access_count BIGINT, "
                             "first_event STRING, last_event STRING",
    "top_users": "user STRING, total_events BIGINT",
    "resource_access_frequency": "db_name STRING, table_name STRING, access_count BIGINT",
}


def load_catalog_source(spark: SparkSession, source: str, fmt: str = "csv") -> DataFrame:
    """Validated catalog lines from a CSV file (row order = file order) or a table
    with a ``line_no`` column."""
    if fmt == "csv":
        return read_catalog_csv(spark, source)
    return validate_catalog(spark.read.format(fmt).load(source))


def load_audit_source(spark: SparkSession, source: str, fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Audit records with every field that the source has."""
    if fmt == "json":
        return read_audit_json(spark, source, options=options)
    return spark.read.format(fmt).options(**(options or {})).load(source)


def run_ingest(spark: SparkSession, audit_source: str, catalog_source: str, target: str,
               path_column: str = "resource_path", audit_format: str = "json", catalog_format: str = "csv",
               target_format: str = "parquet", target_options: dict | None = None, match: str = "first",
               audit_options: dict | None = None) -> DataFrame:
    """Enrich all audit records and append them to the enriched-event store.

    The catalog is validated first, so a catalog without its required
    columns fails before anything is written.  Records without a path or a
    match are kept.  Appends never replace: a second run over the same input
    stores every row twice.  ``audit_options`` go to the reader.  Returns the enriched rows this run appended.
    """
    catalog = load_catalog_source(spark, catalog_source, catalog_format)
    enriched = enrich(load_audit_source(spark, audit_source, audit_format, audit_options), catalog, path_column, match)
    stores.append(enriched, target, target_format, options=target_options)
    return enriched


def run_report_bundle(spark: SparkSession, store: str, store_format: str = "parquet", output_dir: str | None = None,
                      top_n: int = 10, single_file: bool = False, store_options: dict | None = None) -> dict[str, DataFrame]:
    """Read the enriched store once and produce the three access reports.

    The user/resource summary is computed from the store and saved as a
    reliable checkpoint; the top users and the resource frequency are sums
    over it, so the store is scanned once.  With ``output_dir`` each report
    replaces ``<output_dir>/<report>/`` as headed CSV parts, written in
    parallel and in report order; small reports have one part.  With
    ``single_file`` every report is one file, written by one task.  Without
    ``output_dir`` the first rows are printed.
    """
    schema = ENRICHED_SCHEMA if store_format in stores.TEXT_FORMATS else None
    enriched = stores.read_store(spark, store, store_format, schema, store_options)
    shared_dir(spark)
    summary = reports.user_resource_summary(enriched).checkpoint(eager=True)
    bundle = {
        "user_resource_summary": (summary, [F.asc_nulls_first("user"), F.asc_nulls_first("db_name"),
                                            F.asc_nulls_first("table_name")]),
        "top_users": (reports.top_users_from_summary(summary, top_n),
                      [F.desc("total_events"), F.asc_nulls_last("user")]),
        "resource_access_frequency": (reports.resource_frequency_from_summary(summary),
                                      [F.desc("access_count"), F.asc_nulls_first("db_name"),
                                       F.asc_nulls_first("table_name")]),
    }
    out = {}
    for name, (df, order) in bundle.items():
        if output_dir is None:
            stores.preview(df)
            out[name] = df
        else:
            folder = f"{output_dir.rstrip('/')}/{name}"
            stores.write_report_csv(df, folder, order, single_file)
            out[name] = stores.read_report_csv(spark, folder, REPORT_SCHEMAS[name])
    return out


def run_host_summary(spark: SparkSession, metrics_pattern: str = "metrics-hadoop.*", logs_pattern: str | None = None,
                     output: str | None = None, source_format: str = "parquet", output_format: str = "parquet",
                     output_options: dict | None = None, source_options: dict | None = None) -> DataFrame | None:
    """Average allocated memory and vcores per host with each host's log count.

    Reads every metric (and log) store matching the patterns.  With no metric
    documents nothing is written and None is returned.  With no (or empty)
    logs the ``log_count`` column is omitted.  The summary is appended to
    ``output`` when given, else its first rows are printed.
    """
    metrics = stores.read_pattern(spark, metrics_pattern, source_format, METRIC_DOC_SCHEMA, options=source_options)
    if metrics.isEmpty():
        return None
    counts = None
    if logs_pattern is not None:
        logs = stores.read_pattern(spark, logs_pattern, source_format, LOG_DOC_SCHEMA, options=source_options)
        if not logs.isEmpty():
            counts = hosts.logs_per_host(logs)
    summary = hosts.host_summary(hosts.host_allocation_averages(metrics), counts)
    if output is not None:
        stores.append(summary, output, output_format, options=output_options)
    else:
        stores.preview(summary)
    return summary
