"""Queries that run a streaming job over its input table as a backlog and read back the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.application import load_profile, run_application, build_window_overview
from knockwatch.operators.frames import RECORD_SCHEMA_ID
from knockwatch.operators.windows import Tumbling
from knockwatch.plans.codecs import DECODE_LOGIN_FRAMES_SQL
from knockwatch.plans.sql_terms import (
    HOPPING_WINDOWS_CTE,
    RESULT_COLUMNS,
    SESSIONS_CTE,
    TOTAL_AGGREGATES,
    parsed_json_sql,
    utc_sql,
    events_cte,
)
from knockwatch.schemas import RECORD_FIELDS
from knockwatch.session import new_run_folder
from knockwatch.sources.inputs import input_path, read_input
from knockwatch.sources.store import SHARD_TOTALS, totals_table
from knockwatch.sources.tables import Table
from knockwatch.streaming import (
    alerts,
    expiry,
    ingest,
    sessions,
    watermarked,
    windowing,
)
from knockwatch.streaming.drill import simulate_restart, simulate_schema_rollout
from knockwatch.streaming.job import StreamJob

# Time at which the restart simulation stops the job, halfway through a window.
DRILL_STOP = "2021-03-17T09:02:05Z"
# Time at which the rollout simulation registers all schemas except the first.
DRILL_ROLLOUT = "2021-03-11T00:00:00Z"


def failed_login_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the input log and publish each user's 10-second total as a text record when its window closes.

    This is the main job. Consumers get one final value per shard, username and window instead of every
    update. Late events are dropped, and a window is not emitted until a later event closes it.
    """
    job = _create_job(spark, data_dir, "login_frames", quarantined=True)
    windowing.publish_closed_windows(
        spark, job, registry=input_path(data_dir, "login_schemas")
    )
    return job.output_table(spark, windowing.PUBLISHED_WINDOWS).read()


FAILED_LOGIN_STREAM_SQL = f"""{events_cte(f"({DECODE_LOGIN_FRAMES_SQL}) JOIN login_frames USING (seq)")}
SELECT shard, username AS "key", window_start_ms,
    printf(
        '{{"username": %s, "ipadress": %s, "loginattempt": %d, "timestamp": %s}}',
        to_json(username), to_json(ipadress), loginattempt, to_json("timestamp")
    ) AS "value"
FROM (
    SELECT shard, username, window_start_ms, {TOTAL_AGGREGATES}
    FROM kept WHERE window_start_ms + 10005 <= final_time_ms GROUP BY ALL
)"""


def live_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the queryable window totals table from the stream, including open windows.

    Lookups read this table because they cannot wait for windows to close. It has one row per username
    and window, aggregated across shards and excluding late events.
    """
    job = _create_job(spark, data_dir, quarantined=True)
    windowing.maintain_window_table(spark, job)
    return (
        totals_table(spark, job.output)
        .read()
        .select(
            "username",
            "window_start_ms",
            Tumbling().end().alias("window_end_ms"),
            "loginattempt",
            "ipadress",
            "timestamp",
        )
    )


LIVE_WINDOW_TABLE_SQL = f"""{events_cte()}
SELECT username, window_start_ms, window_start_ms + 10000 AS window_end_ms, loginattempt, ipadress, "timestamp"
FROM live_totals"""


def files_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application end to end on the pending input lines and return the status of every window.

    This verifies that ingestion, aggregation, publishing and lookup work together. Each row indicates
    whether the window was ``published`` and whether the default lookup returns it.
    """
    profile = load_profile(
        "table",
        root=new_run_folder(spark, "application"),
        lines=input_path(data_dir, "login_lines"),
    )
    run_application(spark, profile)
    return build_window_overview(spark, profile)


FILES_TO_LOOKUP_SQL = f"""{events_cte(parsed_json_sql("login_lines", "line", "line_id AS seq, 0 AS shard"))}
SELECT username, window_start_ms, {RESULT_COLUMNS}, window_start_ms + 10005 <= (SELECT max(event_ms) FROM events) AS published,
    epoch_ms(window_start_ms) BETWEEN TIMESTAMP '2021-03-17 09:02:00' AND TIMESTAMP '2021-03-17 09:02:02.5' AS in_answer
FROM live_totals"""


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the window job with windows open, restart it with more input, and return all published records.

    Deployments and crashes interrupt the job mid-window. The output must match that of an uninterrupted
    run; ``closed_in_run`` indicates whether each window closed before or after the restart.
    """
    return simulate_restart(
        read_input(spark, data_dir, "logins"),
        DRILL_STOP,
        new_run_folder(spark, "drill"),
    )


RESUME_AFTER_STOP_SQL = f"""{events_cte()},
first_run AS (
    SELECT shard, max(event_ms) AS clock FROM events
    WHERE seq <= (SELECT max(seq) FROM logins WHERE received_at < TIMESTAMPTZ '{DRILL_STOP}') GROUP BY shard
)
SELECT shard, username, window_start_ms, {TOTAL_AGGREGATES}, if(window_start_ms + 10005 <= clock, 1, 2) AS closed_in_run
FROM kept LEFT JOIN first_run USING (shard) WHERE window_start_ms + 10005 <= final_time_ms GROUP BY ALL"""


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window table's change stream: the running total after each accepted event.

    Consumers can use it to replicate the table or trace a total's history. Updates are never coalesced,
    even when an event with zero attempts leaves the total unchanged.
    """
    job = _create_job(spark, data_dir)
    windowing.log_running_totals(spark, job)
    return job.output_table(spark, windowing.TOTAL_UPDATES).read()


RUNNING_TOTALS_SQL = f"""{events_cte()}
SELECT seq, username, window_start_ms,
    (sum(loginattempt) OVER (PARTITION BY username, window_start_ms ORDER BY seq))::BIGINT AS running_total,
    ipadress, "timestamp"
FROM kept"""


def tumbling_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final totals for 10-second tumbling windows using a global watermark.

    Prefer this to the exact job when a standard streaming aggregation is enough and small differences in
    late-event handling are acceptable. Returns one row per username and closed window.
    """
    job = _create_job(spark, data_dir)
    watermarked.publish_tumbling_windows(spark, job)
    return (
        spark.read.schema(watermarked.CLOSED_WINDOWS)
        .parquet(job.output)
        .drop("timestamp")
    )


TUMBLING_WINDOW_STREAM_SQL = f"""{events_cte()}
SELECT username, window_start_ms, event_count, loginattempt, ipadress
FROM totals WHERE window_start_ms + 10005 <= (SELECT max(event_ms) FROM events)"""


def hopping_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final totals for 5-second hopping windows with a 4-second slide as they close.

    Overlapping windows report short bursts sooner and split them less often. Returns one row per
    username and closed window.
    """
    job = _create_job(spark, data_dir)
    watermarked.publish_hopping_windows(spark, job)
    return (
        spark.read.schema(watermarked.CLOSED_WINDOWS)
        .parquet(job.output)
        .drop("event_count")
    )


HOPPING_WINDOW_STREAM_SQL = f"""{events_cte()}, {HOPPING_WINDOWS_CTE}
SELECT * EXCLUDE (window_end_ms, event_count) FROM hops WHERE window_end_ms + 5 <= (SELECT max(event_ms) FROM events)"""


def session_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's failures and publish each session after a 5-second inactivity gap.

    A continuous attack produces one row regardless of its duration. Sessions that are still open are
    not emitted.
    """
    job = _create_job(spark, data_dir)
    sessions.publish_sessions(spark, job)
    return job.output_table(spark, sessions.CLOSED_SESSIONS).read()


SESSION_WINDOW_STREAM_SQL = f"""{events_cte()}, {SESSIONS_CTE}
SELECT * FROM sessions WHERE last_ms + 5005 <= (SELECT max(event_ms) FROM events)"""


def account_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per account with its lifetime failure count and latest IP address.

    This serves account status queries without aggregating windows. Late events are always included.
    """
    job = _create_job(spark, data_dir)
    watermarked.maintain_account_status(spark, job)
    return job.output_table(spark, watermarked.ACCOUNT_STATUS).read()


ACCOUNT_STATUS_STREAM_SQL = f"""{events_cte()}
SELECT username, count(*) AS event_count, sum(loginattempt)::BIGINT AS "failattemptCount",
    min(event_ms) AS first_ms, max(event_ms) AS last_ms, arg_max(ipadress, seq) AS "ipAddress"
FROM events GROUP BY username"""


def threshold_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per user and window as soon as the running total reaches 5.

    Waiting for the window to close would give an attacker extra time. Each alert identifies the event
    that reached the threshold and is never repeated or retracted.
    """
    job = _create_job(spark, data_dir)
    alerts.alert_on_window_total(spark, job)
    return job.output_table(spark, alerts.THRESHOLD_ALERTS).read()


THRESHOLD_ALERT_STREAM_SQL = f"""
SELECT username, window_start_ms, seq, ipadress, running_total FROM ({RUNNING_TOTALS_SQL}) WHERE running_total >= 5
QUALIFY seq = min(seq) OVER (PARTITION BY username, window_start_ms)"""


def sliding_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every failure whose user has 5 or more attempts in the trailing 5 seconds.

    Unlike a tumbling window alert, this cannot be evaded by splitting a burst across a window boundary.
    Returns one row per flagged event.
    """
    job = _create_job(spark, data_dir)
    alerts.alert_on_trailing_total(spark, job)
    return job.output_table(spark, alerts.SLIDING_ALERTS).read()


SLIDING_ALERT_STREAM_SQL = f"""{events_cte()},
in_order AS (SELECT * FROM events QUALIFY event_ms = max(event_ms) OVER (PARTITION BY username ORDER BY seq))
SELECT seq, username, ipadress, event_ms,
    (coalesce(sum(loginattempt) OVER earlier, 0) + sum(loginattempt) OVER tied)::BIGINT AS trailing_total
FROM in_order
WINDOW earlier AS (PARTITION BY username ORDER BY event_ms RANGE BETWEEN 5000 PRECEDING AND 1 PRECEDING),
    tied AS (PARTITION BY username, event_ms ORDER BY seq)
QUALIFY trailing_total >= 5"""


def spray_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IP addresses that target 5 or more distinct accounts within a one-minute window.

    Password spraying keeps per-account totals low, so this aggregates by address. There is one row per
    address and minute, updated as events arrive.
    """
    job = _create_job(spark, data_dir)
    alerts.alert_on_spraying(spark, job)
    return job.output_table(spark, alerts.SPRAY_ALERTS).read()


SPRAY_ALERT_STREAM_SQL = f"""{events_cte()}
SELECT ipadress, event_ms - event_ms % 60000 AS minute_start_ms, count(DISTINCT username) AS user_count,
    count(*) AS event_count, sum(loginattempt)::BIGINT AS attempts
FROM events WHERE ipadress <> '' GROUP BY ALL HAVING user_count >= 5"""


def shared_address_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair failures for different accounts that come from the same IP address at most 5 seconds apart.

    Legitimate users rarely fail on two accounts within seconds. Each pair appears once, with the earlier
    arrival as ``a``.
    """
    job = _create_job(spark, data_dir)
    alerts.pair_shared_addresses(spark, job)
    return job.output_table(spark, alerts.SHARED_ADDRESS_PAIRS).read()


SHARED_ADDRESS_JOIN_STREAM_SQL = f"""{events_cte()}
SELECT a.seq AS seq_a, b.seq AS seq_b, ipadress, a.username AS username_a, b.username AS username_b,
    b.event_ms - a.event_ms AS gap_ms
FROM events a JOIN events b USING (ipadress)
WHERE ipadress <> '' AND a.seq < b.seq AND a.username <> b.username AND abs(gap_ms) <= 5000"""


def new_address_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a known account's first failure from each IP address not previously seen for that account.

    Use this to notify the account owner of an unfamiliar source. Each row includes the number of
    previously seen addresses and the most recently used one.
    """
    job = _create_job(spark, data_dir)
    alerts.notify_new_addresses(spark, job)
    return job.output_table(spark, alerts.NEW_ADDRESS_NOTICES).read()


NEW_ADDRESS_STREAM_SQL = f"""{events_cte()},
firsts AS (
    SELECT *, lag(ipadress) OVER (PARTITION BY username ORDER BY seq) AS previous_address
    FROM events WHERE ipadress <> ''
    QUALIFY seq = min(seq) OVER (PARTITION BY username, ipadress)
)
SELECT username, ipadress, seq, event_ms, row_number() OVER (PARTITION BY username ORDER BY seq) AS known_addresses,
    previous_address
FROM firsts WHERE previous_address IS NOT NULL"""


def archive_login_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log by date, quarantine invalid rows, and return a reconciliation report.

    Logs have limited retention, but backfills need the full history. Counts per received date and shard
    are computed from the written output and sum to the input row count.
    """
    job = _create_job(spark, data_dir, quarantined=True)
    ingest.archive_log(spark, job)
    return ingest.archive_report(spark, job)


ARCHIVE_LOGIN_STREAM_SQL = f"""{events_cte()}
SELECT {utc_sql("l.received_at")}::DATE AS received_date, l.shard, count(event_ms) AS archived,
    count(*) - count(event_ms) AS quarantined, min(seq) AS first_seq, max(seq) AS last_seq
FROM logins l LEFT JOIN events USING (seq) GROUP BY ALL"""


def drop_resends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, keeping the first occurrence, so downstream totals count each failure once.

    Producers resend a record when they miss its acknowledgement. Records are duplicates if all four
    fields are equal.
    """
    job = _create_job(spark, data_dir)
    ingest.drop_resends(spark, job)
    return (
        job.output_table(spark, ingest.CLEAN_LOG).read().select("seq", *RECORD_FIELDS)
    )


DROP_RESENDS_STREAM_SQL = f"""{events_cte()}
SELECT min(seq) AS seq, username, ipadress, loginattempt, "timestamp" FROM events GROUP BY ALL"""


def ingest_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert published results into one row per user and window, tolerating redelivery.

    A resent result overwrites the earlier one instead of adding to it. ``publications`` counts how often
    it was published. The source site's totals are 32-bit, so larger values are treated as corrupt.
    """
    job = _create_job(spark, data_dir, "published_results", quarantined=True)
    ingest.consume_results(spark, job, wide=False)
    return job.output_table(spark, ingest.RECEIVED_RESULTS).read()


INGEST_PUBLISHED_RESULTS_SQL = f"""
{events_cte(parsed_json_sql("published_results", "record_value", "result_seq AS seq, 0 AS shard"))}
SELECT username, window_start_ms, arg_max(loginattempt, seq)::BIGINT AS loginattempt,
    arg_max(ipadress, seq) AS ipadress,
    arg_max("timestamp", seq) AS "timestamp", count(DISTINCT seq) AS publications
FROM events GROUP BY ALL"""


def merge_partitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an unkeyed, partitioned log into a single arrival order and reshard its events by username.

    Lateness depends on order, which is undefined across partitions. Returns one row per event, with its
    ``position`` in the merged log, the ``arrival_ms`` used to order it, and its ``new_shard``.
    """
    job = _create_job(spark, data_dir, "site_logins", quarantined=True)
    ingest.merge_partitions(spark, job)
    return (
        job.output_table(spark, ingest.MERGED_LOG)
        .read()
        .selectExpr(
            "source_seq AS seq",
            "seq AS position",
            "arrival_ms",
            "shard AS new_shard",
            *RECORD_FIELDS,
        )
    )


def schema_rollout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the input log while new writer schemas are registered, and return each frame's outcome.

    Producers often deploy before their schema is registered. Their frames are buffered as raw bytes and
    ``recovered`` without a restart.
    """
    frames, registry = (
        read_input(spark, data_dir, name) for name in ("login_frames", "login_schemas")
    )
    is_initial = F.col("schema_id") == RECORD_SCHEMA_ID
    initial_schemas = registry.where(is_initial)
    new_schemas = registry.where(~is_initial)
    return simulate_schema_rollout(
        frames,
        initial_schemas,
        new_schemas,
        DRILL_ROLLOUT,
        new_run_folder(spark, "drill"),
    )


SCHEMA_ROLLOUT_STREAM_SQL = f"""
SELECT seq,
    CASE WHEN status = 'unknown_schema' THEN 'waiting' WHEN status <> 'ok' THEN 'rejected'
        WHEN schema_id <> {RECORD_SCHEMA_ID}
            AND seq <= (SELECT max(seq) FROM login_frames WHERE received_at < TIMESTAMPTZ '{DRILL_ROLLOUT}')
        THEN 'recovered' ELSE 'decoded' END AS outcome,
    schema_id, username, ipadress, loginattempt, "timestamp"
FROM ({DECODE_LOGIN_FRAMES_SQL})"""


def store_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a window store with a one-day TTL and return both active and expired entries.

    Expiry is automatic and every eviction is logged: ``expired_by_seq`` identifies the event whose
    timestamp expired the entry, and is null for active entries.
    """
    job = _create_job(spark, data_dir)
    expiry_log = Table(spark, new_run_folder(spark, "expired"), expiry.EXPIRY_LOG)
    expiry.maintain_expiring_store(spark, job, expiry_log.location)
    return (
        job.output_table(spark, SHARD_TOTALS)
        .read()
        .union(expiry_log.read())
        .drop("timestamp", "seq")
    )


STORE_EXPIRY_STREAM_SQL = f"""{events_cte()},
advances AS (SELECT shard, seq, event_ms FROM events WHERE event_ms > coalesce(stream_time_ms, -1))
SELECT t.* EXCLUDE ("timestamp"), a.seq AS expired_by_seq
FROM (SELECT shard, username, window_start_ms, {TOTAL_AGGREGATES} FROM kept GROUP BY ALL) t
ASOF LEFT JOIN advances a ON a.shard = t.shard AND t.window_start_ms + 86400000 <= a.event_ms"""


def _create_job(
    spark: SparkSession, data_dir: str, table: str = "logins", quarantined: bool = False
) -> StreamJob:
    return StreamJob.under(
        new_run_folder(spark, "stream"), input_path(data_dir, table), quarantined
    )
