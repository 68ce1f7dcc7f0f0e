"""Queries that validate records and convert them between JSON, Avro frames and typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.batch.changelog import parse_change_history
from knockwatch.batch.codecs import (
    decode_log,
    encode_log,
    export_json,
    import_results,
    read_result_files,
    validate_log,
)
from knockwatch.operators.events import to_failure_counts
from knockwatch.operators.windows import tumbling_totals
from knockwatch.plans.sql_terms import (
    RESULT_COLUMNS,
    instant_ms_sql,
    parsed_json_sql,
    events_cte,
)
from knockwatch.schemas import RECORD_FIELDS
from knockwatch.session import new_run_folder
from knockwatch.sources.inputs import input_path, read_events, read_input
from knockwatch.streaming.ingest import load_lines, load_report
from knockwatch.streaming.job import StreamJob


def _varint_sql(zigzag: str) -> str:
    return f"""array_to_string([
        printf('%02x', ({zigzag} >> bit & 127) + if({zigzag} >> bit > 127, 128, 0))
        FOR bit IN [0, 7, 14, 21, 28] IF bit = 0 OR {zigzag} >> bit > 0], '')"""


def _string_sql(name: str) -> str:
    return f"{_varint_sql(f'(2 * strlen({name}))')} || hex({name})"


_FRAME_SQL = f"""CASE WHEN loginattempt IS NOT NULL THEN unhex(
    '0000000001' || {_string_sql("username")} || {_string_sql("ipadress")}
    || {_varint_sql("if(loginattempt < 0, -2 * loginattempt::BIGINT - 1, 2 * loginattempt::BIGINT)")}
    || {_string_sql('"timestamp"')}) END"""


def load_login_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON lines into the input log as frames, and report each line as loaded or rejected.

    A malformed line must not block its file or be dropped silently. Only the schema is validated here;
    timestamp validation is left to downstream jobs.
    """
    job = StreamJob.under(
        new_run_folder(spark, "load"),
        input_path(data_dir, "login_lines"),
        quarantined=True,
    )
    load_lines(spark, job, text_files=False)
    return load_report(spark, job)


LOAD_LOGIN_FILES_SQL = f"""
SELECT line_id, file_name, if(ok, 'loaded', 'rejected') AS status, {_FRAME_SQL} AS frame
FROM {parsed_json_sql("login_lines", "line", "line_id, file_name")}"""


def decode_login_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each frame with its writer schema, or report why decoding failed.

    Producers upgrade at different times, so one log mixes schema versions. Returns one row per frame,
    with a ``status`` and, if that is ``ok``, the decoded record.
    """
    run_dir = new_run_folder(spark, "decode")
    frames = read_input(spark, data_dir, "login_frames")
    registry = read_input(spark, data_dir, "login_schemas")
    decoded, failed = decode_log(
        frames, registry, f"{run_dir}/logins", f"{run_dir}/quarantine"
    )
    results = (
        decoded.read()
        .withColumn("reason", F.lit("ok"))
        .unionByName(failed.read(), allowMissingColumns=True)
    )
    return results.select(
        "seq", F.col("reason").alias("status"), "schema_id", *RECORD_FIELDS
    )


DECODE_LOGIN_FRAMES_SQL = """
WITH RECURSIVE layouts AS (
    SELECT schema_id, schema_json ->> '$.fields[*].name' AS names, schema_json ->> '$.fields[*].type' AS kinds,
        list_has_all(['string', 'int'], kinds) AND list_has_all(
            [name || ' ' || kinds[place] FOR name, place IN names],
            ['username string', 'ipadress string', 'loginattempt int', 'timestamp string']
        ) AS usable
    FROM login_schemas
),
headed AS (
    SELECT * FROM (
        SELECT seq, hex(frame) AS digits,
            CASE WHEN digits LIKE '00________%' THEN ('0x' || digits[3:10])::BIGINT END AS schema_id
        FROM login_frames
    ) LEFT JOIN layouts USING (schema_id)
),
walk AS (
    SELECT seq, kinds, digits[11:] AS rest, []::VARCHAR[] AS fields FROM headed WHERE usable
    UNION ALL
    SELECT seq, kinds[2:], rest[len(head) + 2 * size + 1:], list_append(fields, field)
    FROM (
        SELECT *, regexp_extract(rest, '^([89A-F].){0,4}[0-7].') AS head,
            list_sum([
                ('0x' || head[2 * i + 1:2 * i + 2])::BIGINT % 128 << 7 * i FOR i IN range(len(head) // 2)
            ]) AS zigzag,
            TRY_CAST(if(zigzag % 2 = 0, zigzag, -zigzag - 1) // 2 AS INT)::BIGINT AS number,
            if(kinds[1] = 'string', number, 0) AS size,
            if(kinds[1] = 'string', try(decode(unhex(substr(rest, len(head) + 1, 2 * size)))), number::VARCHAR) AS field
        FROM walk WHERE len(kinds) > 0
    ) WHERE field IS NOT NULL AND 2 * size BETWEEN 0 AND len(rest) - len(head)
)
SELECT seq,
    CASE WHEN digits IS NULL THEN 'no_value' WHEN schema_id IS NULL THEN 'bad_header'
        WHEN usable IS NULL THEN 'unknown_schema' WHEN NOT usable THEN 'unusable_schema'
        WHEN fields IS NULL THEN 'bad_body' ELSE 'ok' END AS status,
    schema_id,
    fields[list_position(names, 'username')] AS username,
    fields[list_position(names, 'ipadress')] AS ipadress,
    fields[list_position(names, 'loginattempt')]::INT AS loginattempt,
    fields[list_position(names, 'timestamp')] AS "timestamp"
FROM headed LEFT JOIN (SELECT seq, fields FROM walk WHERE len(kinds) = 0) USING (seq)"""


def encode_login_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete record as a frame; incomplete records get a null frame.

    Converts a table back to wire format for replay into a log. Returns one row per ``seq``.
    """
    run_dir = new_run_folder(spark, "encode")
    frames, incomplete = encode_log(
        read_input(spark, data_dir, "logins"),
        f"{run_dir}/frames",
        f"{run_dir}/quarantine",
    )
    return (
        frames.read()
        .select("seq", "frame")
        .unionByName(incomplete.read().select("seq"), allowMissingColumns=True)
    )


ENCODE_LOGIN_FRAMES_SQL = f"SELECT seq, {_FRAME_SQL} AS frame FROM logins"


def validate_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's event time and window, or the reason it is invalid.

    All other jobs skip invalid records; this one shows how many there are and why they fail
    validation. Returns one row per ``seq``.
    """
    validated = validate_log(
        read_input(spark, data_dir, "logins"), new_run_folder(spark, "rejects")
    )
    return validated.select("seq", "status", "event_ms", "window_start_ms")


VALIDATE_EVENT_TIMES_SQL = f"""
SELECT seq,
    CASE WHEN coalesce(username, ipadress, loginattempt::VARCHAR, "timestamp") IS NULL THEN 'no_value'
        WHEN username || ipadress || loginattempt || "timestamp" IS NULL THEN 'missing_field'
        WHEN event_ms IS NULL THEN 'bad_timestamp' WHEN event_ms < 0 THEN 'before_epoch' ELSE 'ok' END AS status,
    event_ms, CASE WHEN status = 'ok' THEN event_ms - event_ms % 10000 END AS window_start_ms
FROM (SELECT *, {instant_ms_sql('"timestamp"')} AS event_ms FROM logins)"""


def event_fail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event in the lookup result schema, keyed by username and with a label.

    No aggregation or late-event filtering is applied, so this shows the individual failures behind a total.
    """
    return to_failure_counts(read_events(spark, data_dir))


EVENT_FAIL_COUNTS_SQL = f"""{events_cte()}
SELECT seq, username AS "key", {RESULT_COLUMNS},
    'LoginFailCount(' || username || ',' || loginattempt || ',' || ipadress || ')' AS label
FROM events"""


def export_totals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every window total as compact JSON, both as a store record and as a lookup result.

    Intended for consumers that do not read Parquet. Returns one row per username and window, including
    late events.
    """
    exported = export_json(
        tumbling_totals(read_events(spark, data_dir)), new_run_folder(spark, "export")
    )
    return exported.select("username", "window_start_ms", "record_json", "result_json")


EXPORT_TOTALS_JSON_SQL = f"""{events_cte()}
SELECT username, window_start_ms,
    to_json(struct_pack(username, ipadress, loginattempt, "timestamp"))::VARCHAR AS record_json,
    json_object('username', username, 'failattemptCount', loginattempt, 'ipAddress', ipadress)::VARCHAR AS result_json
FROM totals"""


def reimport_exported_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every window total as a lookup result, and read the files back into typed rows.

    Demonstrates that the round trip is lossless, regardless of the characters in a username or the size
    of a total. Returns one row per exported line.
    """
    run_dir = new_run_folder(spark, "export")
    export_json(tumbling_totals(read_events(spark, data_dir)), run_dir)
    return import_results(
        read_result_files(spark, f"{run_dir}/results"), f"{run_dir}/damaged"
    ).drop("file_name", "item")


REIMPORT_EXPORTED_RESULTS_SQL = (
    f"{events_cte()} SELECT 'ok' AS status, username, {RESULT_COLUMNS} FROM totals"
)


def ingest_store_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a store's changelog into typed rows, distinguishing tombstones from malformed payloads.

    Returns each entry's history, one row per change. A null payload is a tombstone, which a parser
    alone would treat as malformed.
    """
    return parse_change_history(read_input(spark, data_dir, "store_changes"))


INGEST_STORE_JSON_SQL = f"""
SELECT change_seq, CASE WHEN payload IS NULL THEN 'deleted' WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
    username, ipadress, loginattempt, "timestamp"
FROM {parsed_json_sql("store_changes", "try(decode(payload))", "change_seq, payload")}"""
