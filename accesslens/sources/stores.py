"""Stores of documents or enriched records: read, append, pattern scans, reports.

A store is a location plus a format (``parquet``, ``json``, or any format a
connector provides, such as ``es`` or ``delta`` when its jar is present).
Locations can be any Hadoop filesystem path; a pattern is a glob.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources.schemas import TIMESTAMP_FORMAT

TEXT_FORMATS = {"json", "csv"}

# CSV keeps null and '' apart only by quoting: a null cell is written empty,
# an empty string as "".  Spark's reader would turn both into null, so quoted
# empty cells are read as this marker and turned back into ''.
EMPTY_MARKER = "\u0001"

# Writer options that keep cells exactly as they are.
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "emptyValue": EMPTY_MARKER, "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker back into '' in every string column."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string":
            c = F.when(c == EMPTY_MARKER, F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def _reader(spark: SparkSession, fmt: str, schema: str | None, options: dict | None):
    r = spark.read.format(fmt)
    if fmt in TEXT_FORMATS:
        r = r.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        r = r.schema(schema)
    return r.options(**(options or {}))


def read_store(spark: SparkSession, location: str, fmt: str = "parquet", schema: str | None = None,
               options: dict | None = None) -> DataFrame:
    """Load a store; a location that holds no store raises instead of returning rows.

    Text formats need ``schema`` to keep types (timestamps with microseconds,
    arrays) without an inference pass.
    """
    df = _reader(spark, fmt, schema, options).load(location)
    if fmt in TEXT_FORMATS and not df.inputFiles():
        raise FileNotFoundError(f"no {fmt} store at {location}")
    return df


def read_pattern(spark: SparkSession, pattern: str, fmt: str = "parquet", schema: str | None = None,
                 merge_schema: bool = True, options: dict | None = None) -> DataFrame:
    """Every store matching a wildcard pattern as one table; no match reads as empty.

    Stores may hold different fields; Parquet schemas are merged.  With no
    match the result is empty with ``schema`` (which must then be given).
    """
    opts = dict(options or {})
    if fmt == "parquet":
        opts.setdefault("mergeSchema", str(merge_schema).lower())
    try:
        return _reader(spark, fmt, schema if fmt in TEXT_FORMATS else None, opts).load(pattern)
    except AnalysisException as err:
        if schema is None or err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append(df: DataFrame, location: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
           options: dict | None = None) -> None:
    """Append rows to a store, creating it if absent.

    Appends carry no document id, so running a job twice stores its rows
    twice; use the keyed merge in ``plans.stores`` where reruns must not
    duplicate.
    """
    w = df.write.format(fmt).mode("append").options(**(options or {}))
    if fmt in TEXT_FORMATS:
        w = w.option("timestampFormat", TIMESTAMP_FORMAT)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(location)


def write_report_csv(df: DataFrame, folder: str, order_by: Sequence[Column] = (), single_file: bool = True) -> str:
    """Replace ``folder`` with ``df`` as headed CSV, in report order.

    With ``single_file`` (the default) the folder holds one file: the
    aggregation upstream stays parallel and only the finished report goes
    through the single writer task.  Without it, a large report is written by
    many tasks as range-sorted parts whose file order is the report order.
    Null cells are written empty and empty strings quoted, so the two stay
    apart when read back.
    """
    if single_file:
        out = df.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    else:
        out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(folder))
    return folder


def read_report_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a report written by ``write_report_csv`` with its declared schema."""
    raw = spark.read.options(**CSV_READ_OPTIONS).option("timestampFormat", TIMESTAMP_FORMAT).schema(schema).csv(folder)
    return restore_empty_strings(raw)


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows with cells untruncated (for runs without a destination)."""
    df.show(rows, truncate=False)
