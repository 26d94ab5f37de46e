"""Raw audit records from JSON-lines files.

Audit files usually sit in nested day folders (``yyyy/MM/dd``); the reader
descends into every folder under the root.  Without a declared schema the
fields are found in the files, which reads them twice and keeps all of them.
Malformed lines stay visible as rows whose ``_corrupt_record`` holds the raw
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.sources.schemas import CORRUPT_RECORD, TIMESTAMP_FORMAT


def read_audit_json(spark: SparkSession, root: str, schema: str | None = None,
                    mode: str = "PERMISSIVE", recursive: bool = True, options: dict | None = None) -> DataFrame:
    """Read every JSON-lines file under ``root``, with all its fields or those of ``schema``.

    ``mode`` is Spark's JSON parse mode: PERMISSIVE keeps malformed lines,
    DROPMALFORMED drops them, FAILFAST stops at the first one.  Recursive
    reading disables ``key=value`` partition discovery; pass
    ``recursive=False`` to read a partitioned layout instead.  ``options``
    are further reader options and win over these.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (
        reader.option("mode", mode)
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", str(recursive).lower())
        .options(**(options or {}))
        .json(root)
    )
