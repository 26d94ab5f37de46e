"""Per-batch contributions: the exactly-once sink behind ``foreachBatch``.

Each micro-batch's rows go to the partition ``batch_id=<id>`` of a Parquet
store with dynamic partition overwrite.  When a query restarts and replays
its last batch, the same partition is replaced, so nothing is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, location: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
     .parquet(location))


def read_batches(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """All stored contributions, with their ``batch_id``; empty when nothing was stored."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + f", {BATCH} BIGINT")


def latest_per_key(contributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode output: each key's row from the latest batch that updated it."""
    values = [c for c in contributions.columns if c not in keys and c != BATCH]
    latest = contributions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def checkpointed_stream(df: DataFrame, checkpoint: str, trigger: dict | None = None, output_mode: str = "update"):
    """Writer with the checkpoint location and trigger set (availableNow by default)."""
    return (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})))
