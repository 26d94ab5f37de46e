"""Continuous audit processing: ingest, dedup, alerts, hourly counts, sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.time import parse_event_time, utc_hour
from accesslens.operators.attribution import longest_prefix
from accesslens.operators.catalog import canonical_catalog
from accesslens.operators.enrich import enrich_with_canonical
from accesslens.session import shared_dir
from accesslens.operators.sessions import merge_pieces, session_pieces
from accesslens.streaming.batch_store import (
    BATCH,
    checkpointed_stream,
    latest_per_key,
    read_batches,
    write_batch,
)


class StaticCatalog:
    """A validated catalog prepared once for every micro-batch: its canonical
    entries are written as a reliable checkpoint (nothing stays in memory)
    and its longest prefix is computed up front."""

    def __init__(self, catalog_lines: DataFrame):
        shared_dir(catalog_lines.sparkSession)
        self.canonical = canonical_catalog(catalog_lines).checkpoint(eager=True)
        self.longest = longest_prefix(self.canonical)

    def enrich(self, batch: DataFrame, path_column: str = "resource_path") -> DataFrame:
        return enrich_with_canonical(batch, self.canonical, path_column, self.longest)


def start_enriched_ingest(stream: DataFrame, catalog: StaticCatalog, target: str, checkpoint: str,
                          trigger: dict | None = None, path_column: str = "resource_path") -> StreamingQuery:
    """Enrich each micro-batch against the static catalog and store it under its batch id."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(catalog.enrich(batch, path_column), target, batch_id)

    return checkpointed_stream(stream, checkpoint, trigger, "append").foreachBatch(each).start()


def read_enriched_store(spark: SparkSession, target: str) -> DataFrame:
    """The enriched rows stored by ``start_enriched_ingest``."""
    return spark.read.parquet(target).drop(BATCH)


DEDUP_COLUMNS = ("logged_at", "evtTime", "user", "resource_path", "result")


def start_dedup(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, key: str = "event_id",
                order: str = "logged_at", keep: Sequence[str] = DEDUP_COLUMNS) -> StreamingQuery:
    """Pass each record on only if no record with the same id passed before.

    Of copies in one micro-batch the one with the smallest ``order`` passes,
    wherever it stands.  The state store holds, for every id, its earliest
    copy (the columns ``keep``) and the time of the micro-batch that brought
    it; an id passes in that micro-batch only.  No watermark bounds the
    state, so a repeat is dropped however late it comes, also after a
    restart (at scale, use the RocksDB state store provider).  Results are
    stored per micro-batch, so one that is repeated replaces its own.
    """
    now = F.current_timestamp()  # the same for all of a micro-batch, also when it is repeated
    seen = stream.withColumn("_now", now).groupBy(key).agg(F.min_by(F.struct(*keep), F.col(order)).alias("_first"), F.min("_now").alias("_since"))
    fresh = seen.where(F.col("_since") == now).select(key, "_first.*")
    return checkpointed_stream(fresh, checkpoint, trigger).foreachBatch(_upsert(target)).start()


def read_deduped(spark: SparkSession, target: str) -> DataFrame:
    """The records that ``start_dedup`` passed on."""
    return spark.read.parquet(target).drop(BATCH)


def _upsert(target: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return each


def start_denial_alerts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                        window: str = "5 minutes", lateness: str | None = None) -> StreamingQuery:
    """Denials per user and tumbling event-time window, kept current in the state store.

    Without ``lateness`` no record is ever dropped for being late (window
    state is kept); with it, windows older than the allowance are closed.
    """
    ts = parse_event_time(F.col("evtTime"))
    denials = stream.where(F.col("user").isNotNull() & (F.col("result") == 0)).withColumn("event_ts", ts).where(
        F.col("event_ts").isNotNull()
    )
    if lateness:
        denials = denials.withWatermark("event_ts", lateness)
    counts = denials.groupBy("user", F.window("event_ts", window).alias("w")).agg(F.count(F.lit(1)).alias("denied"))
    out = counts.select("user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "denied")
    return checkpointed_stream(out, checkpoint, trigger).foreachBatch(_upsert(target)).start()


ALERT_SCHEMA = "user STRING, window_start TIMESTAMP, window_end TIMESTAMP, denied BIGINT"


def read_alerts(spark: SparkSession, target: str, threshold: int = 5) -> DataFrame:
    latest = latest_per_key(read_batches(spark, target, ALERT_SCHEMA), ["user", "window_start"])
    return latest.where(F.col("denied") >= threshold).select("user", "window_start", "window_end", "denied")


def start_hourly_table_counts(stream: DataFrame, catalog: StaticCatalog, target: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Hourly records and denials per table, however late a record arrives.

    Each micro-batch is enriched and aggregated; its counts are stored under
    the batch id and summed when read, so late records add to old hours.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        enriched = catalog.enrich(batch)
        ts = parse_event_time(F.col("evtTime"))
        counts = (
            enriched.where(F.col("table_name").isNotNull())
            .select("db_name", "table_name", utc_hour(ts).alias("hour"), "result")
            .where(F.col("hour").isNotNull())
            .groupBy("db_name", "table_name", "hour")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("result") == 0).alias("denied"))
        )
        write_batch(counts, target, batch_id)

    return checkpointed_stream(stream, checkpoint, trigger, "append").foreachBatch(each).start()


HOURLY_SCHEMA = "db_name STRING, table_name STRING, hour TIMESTAMP, records BIGINT, denied BIGINT"


def read_hourly_table_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, HOURLY_SCHEMA).groupBy("db_name", "table_name", "hour").agg(
        F.sum("records").alias("records"), F.sum("denied").alias("denied")
    )


LATE_SCHEMA = "kind STRING, db_name STRING, table_name STRING, hour TIMESTAMP, records BIGINT"
_EVENT_TIME_SCHEMA = "max_event_us BIGINT"


def _event_time_log(target: str) -> str:
    """Where each micro-batch's largest event time is kept, one row per batch."""
    return target.rstrip("/") + "-event-times"


def start_late_drop_counts(stream: DataFrame, catalog: StaticCatalog, target: str, checkpoint: str,
                           lateness_hours: int = 24, trigger: dict | None = None) -> StreamingQuery:
    """Hourly table counts under a lateness allowance; later records are counted apart.

    Like an event-time watermark: the limit for a micro-batch is the largest
    event time of all earlier batches minus the allowance.  Records older
    than the limit are dropped from the counts and tallied per hour as
    ``dropped``; the rest are ``kept``.  Each batch's largest event time is
    stored as one row under its batch id, so finding the limit reads one row
    per earlier batch.
    """
    allowance = lateness_hours * 3_600_000_000
    spark = stream.sparkSession
    times = _event_time_log(target)

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, times, _EVENT_TIME_SCHEMA).where(F.col(BATCH) < batch_id)
        limit = seen.agg(F.max("max_event_us")).first()[0]
        enriched = catalog.enrich(batch)
        ts = parse_event_time(F.col("evtTime"))
        rows = (
            enriched.where(F.col("table_name").isNotNull())
            .select("db_name", "table_name", ts.alias("event_ts"))
            .where(F.col("event_ts").isNotNull())
            .withColumn("_us", F.unix_micros("event_ts"))
        )
        late = F.lit(False) if limit is None else F.col("_us") < F.lit(limit - allowance)
        counts = (
            rows.withColumn("kind", F.when(late, "dropped").otherwise("kept"))
            .groupBy("kind", "db_name", "table_name", utc_hour(F.col("event_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"))
        )
        write_batch(counts, target, batch_id)
        write_batch(batch.agg(F.max(F.unix_micros(ts)).alias("max_event_us")), times, batch_id)

    return checkpointed_stream(stream, checkpoint, trigger, "append").foreachBatch(each).start()


def read_late_drop_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, LATE_SCHEMA).groupBy("kind", "db_name", "table_name", "hour").agg(
        F.sum("records").alias("records")
    )


SESSION_PIECE_SCHEMA = "user STRING, _s BIGINT, _e BIGINT, _n BIGINT, _d BIGINT"


def start_user_sessions(stream: DataFrame, catalog: StaticCatalog, target: str, checkpoint: str,
                        gap_minutes: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Session pieces per micro-batch; reading merges pieces that touch or bridge.

    No record is dropped for lateness: a late record's piece merges with the
    sessions it falls into or connects when the store is read.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(session_pieces(catalog.enrich(batch), gap_minutes), target, batch_id)

    return checkpointed_stream(stream, checkpoint, trigger, "append").foreachBatch(each).start()


def read_user_sessions(spark: SparkSession, target: str, gap_minutes: int = 30) -> DataFrame:
    pieces = read_batches(spark, target, SESSION_PIECE_SCHEMA).drop(BATCH)
    return merge_pieces(pieces, gap_minutes).select("user", "session_start", "session_end", "records")
