"""Declared schemas of the inputs and stores, so no read needs an inference pass."""

# Raw audit record as the authorization plug-ins emit it.
AUDIT_COLUMNS = (
    "event_id STRING, evtTime STRING, logged_at TIMESTAMP, user STRING, repoType INT, repo STRING, "
    "agent STRING, agentHost STRING, cliIP STRING, clusterName STRING, access STRING, action STRING, "
    "resType STRING, resource_path STRING, dbname STRING, tbl STRING, result INT, policy_id BIGINT, "
    "enforcer STRING, seq_num BIGINT, event_count BIGINT, event_dur_ms BIGINT, tags ARRAY<STRING>, "
    "req_data STRING, additional_info STRING"
)

# Column holding the raw text of a line that is not valid JSON.
CORRUPT_RECORD = "_corrupt_record"
AUDIT_JSON_SCHEMA = AUDIT_COLUMNS + f", {CORRUPT_RECORD} STRING"

# Enriched audit record: the raw record with canonical names instead of the aliases.
ENRICHED_SCHEMA = (
    "event_id STRING, evtTime STRING, logged_at TIMESTAMP, user STRING, repoType INT, repo STRING, "
    "agent STRING, agentHost STRING, cliIP STRING, clusterName STRING, access STRING, action STRING, "
    "resType STRING, resource_path STRING, result INT, policy_id BIGINT, enforcer STRING, seq_num BIGINT, "
    "event_count BIGINT, event_dur_ms BIGINT, tags ARRAY<STRING>, req_data STRING, additional_info STRING, "
    "db_name STRING, table_name STRING"
)

# Metric document shipped by the per-host agents.
METRIC_DOC_SCHEMA = (
    "doc_id STRING, ts TIMESTAMP, host STRUCT<name: STRING>, "
    "event STRUCT<dataset: STRING, module: STRING, ingested: TIMESTAMP>, "
    "hadoop STRUCT<"
    "application: STRUCT<id: STRING, name: STRING, user: STRING, queue: STRING, state: STRING, "
    "progress: DOUBLE, running_containers: BIGINT, allocated: STRUCT<mb: BIGINT, v_cores: BIGINT>>, "
    "node_manager: STRUCT<containers_running: BIGINT, allocated_mb: BIGINT, allocated_v_cores: BIGINT, "
    "available_mb: BIGINT>, "
    "datanode: STRUCT<bytes_read: BIGINT, bytes_written: BIGINT, dfs_used_pct: DOUBLE, volume_failures: BIGINT>, "
    "namenode: STRUCT<gc_time_ms: BIGINT, gc_count: BIGINT, heap_used_mb: BIGINT, live_datanodes: BIGINT, "
    "missing_blocks: BIGINT>>"
)

# Log document: only the host is needed by the host job.
LOG_DOC_SCHEMA = (
    "doc_id STRING, ts TIMESTAMP, host STRUCT<name: STRING>, "
    "event STRUCT<dataset: STRING, module: STRING, ingested: TIMESTAMP>, "
    "log STRUCT<level: STRING, logger: STRING>, message STRING"
)

# Timestamps in JSON and CSV keep all six fraction digits and an explicit UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
