"""Explicit schemas for all library inputs. Schemas are never inferred.

``ipadress`` is spelled with one "d" to match the field name in the wire format.
"""

# Login record field names and Avro types, in wire order.
RECORD_TYPES = {
    "username": "string",
    "ipadress": "string",
    "loginattempt": "int",
    "timestamp": "string",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

# ``seq`` is the unique position in a log and defines arrival order. Stream time is tracked per ``shard``.
_ENVELOPE = "seq bigint, shard int, received_at timestamp, record_key string"

LOGINS = f"{_ENVELOPE}, {RECORD_SCHEMA}"
LOGIN_FRAMES = f"{_ENVELOPE}, frame binary"
UNDECODED_FRAMES = f"{LOGIN_FRAMES}, schema_id bigint"
# A partitioned log, ordered only by offset within each partition.
PARTITIONED_LOGINS = f"{LOGINS}, partition_id int, log_offset bigint"
LOGIN_SCHEMAS = "schema_id bigint, schema_json string"
LOGIN_LINES = "line_id bigint, file_name string, line string"
STORE_CHANGES = (
    "change_seq bigint, username string, window_start timestamp, payload binary"
)
PUBLISHED_RESULTS = (
    "result_seq bigint, published_at timestamp, record_key string, record_value string"
)
SHARD_RESULTS = "result_seq bigint, shard int, published_at timestamp, record_key string, record_value string"
LOOKUP_REQUESTS = "request_id bigint, asked_at timestamp, endpoint string, username string, from_time string, to_time string"
ADDRESS_LABELS = "ipadress string, reviewed_at timestamp, hostile boolean"

INPUT_TABLES = {
    "logins": LOGINS,
    "login_frames": LOGIN_FRAMES,
    "login_schemas": LOGIN_SCHEMAS,
    "login_lines": LOGIN_LINES,
    "store_changes": STORE_CHANGES,
    "published_results": PUBLISHED_RESULTS,
    "lookup_requests": LOOKUP_REQUESTS,
    "address_labels": ADDRESS_LABELS,
    "site_logins": PARTITIONED_LOGINS,
    "site_results": SHARD_RESULTS,
}
