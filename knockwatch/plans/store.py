"""Lifecycle operations for the window totals table: backfill, restore, merge, correction and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.batch.changelog import as_changes, restore_totals
from knockwatch.batch.totals import (
    apply_corrections,
    backfill,
    expire,
    merge_backlog,
    rebuild_live_totals,
    get_stream_time,
)
from knockwatch.operators.clock import live_totals, with_lateness
from knockwatch.operators.windows import Tumbling, tumbling_totals
from knockwatch.plans.sql_terms import (
    TOTAL_AGGREGATES,
    epoch_ms_sql,
    parsed_json_sql,
    events_cte,
)
from knockwatch.session import new_run_folder, run_together
from knockwatch.sources.inputs import read_events, read_input
from knockwatch.sources.store import totals_table
from knockwatch.sources.tables import Table


def backfill_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the complete 10-second totals per user, including late events.

    Use this to backfill history with the exact totals that the live job approximates. Returns one row
    per username and window, whether open or closed.
    """
    table = backfill(read_events(spark, data_dir), new_run_folder(spark, "totals"))
    window_end = Tumbling().end().alias("window_end_ms")
    return table.read().select(
        "username",
        "window_start_ms",
        window_end,
        "event_count",
        "loginattempt",
        "ipadress",
        "timestamp",
    )


BACKFILL_WINDOW_TOTALS_SQL = f"""{events_cte()}
SELECT username, window_start_ms, window_start_ms + 10000 AS window_end_ms, event_count, loginattempt,
    ipadress, "timestamp"
FROM totals"""


def restore_window_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the totals table from its JSON changelog.

    This lets a site recover a lost table without reprocessing all of its input. Returns one row per key
    whose latest change is not a tombstone.
    """
    table = _restore_foreign_store(spark, data_dir, new_run_folder(spark, "restore"))
    change_seq = F.col("seq").alias("change_seq")
    return table.read().select(
        "username",
        "window_start_ms",
        change_seq,
        "loginattempt",
        "ipadress",
        "timestamp",
    )


RESTORE_WINDOW_STORE_SQL = f"""
SELECT entry AS username, {epoch_ms_sql("window_start")} AS window_start_ms, change_seq,
    loginattempt::BIGINT AS loginattempt, ipadress, "timestamp"
FROM {parsed_json_sql("store_changes", "try(decode(payload))", "change_seq, username AS entry, window_start, payload")}
WHERE ok OR payload IS NULL
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY entry, window_start_ms) AND ok"""


def dump_window_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live totals as a compacted JSON changelog that another site can restore from.

    Returns one change per username and window, with the sequence number of the last event in its total.
    """
    changes = as_changes(live_totals(read_events(spark, data_dir)))
    return changes.select(
        "change_seq",
        "username",
        F.unix_millis("window_start").alias("window_start_ms"),
        "payload",
    )


DUMP_WINDOW_STORE_SQL = rf"""{events_cte()}
SELECT change_seq, username, window_start_ms,
    encode(list_reduce(
        ['<', '>', '&', '=', chr(39)], lambda text, c: replace(text, c, printf('\u%04x', ascii(c))),
        to_json(struct_pack(username, ipadress, loginattempt, "timestamp"))::VARCHAR
    )) AS payload
FROM (SELECT max(seq) AS change_seq, username, window_start_ms, {TOTAL_AGGREGATES} FROM kept GROUP BY ALL)"""


def merge_events_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the totals table, then merge a backlog of new events into it.

    The backlog arrived while the store was down, so no event is treated as late. ``outcome`` indicates
    whether each total was inserted, updated or left unchanged.
    """
    run_dir = new_run_folder(spark, "merge")
    table = _restore_foreign_store(spark, data_dir, run_dir)
    merged = merge_backlog(
        read_input(spark, data_dir, "logins"),
        table.location,
        f"{run_dir}/bad_records",
        "logins",
    )
    return merged.select(
        "username",
        "window_start_ms",
        "loginattempt",
        "ipadress",
        "timestamp",
        "outcome",
    )


MERGE_EVENTS_INTO_STORE_SQL = f"""{events_cte()}
SELECT username, window_start_ms, coalesce(old.loginattempt, 0) + coalesce(new.loginattempt, 0) AS loginattempt,
    coalesce(new.ipadress, old.ipadress) AS ipadress, coalesce(new."timestamp", old."timestamp") AS "timestamp",
    CASE WHEN old.loginattempt IS NULL THEN 'inserted' WHEN new.loginattempt IS NULL THEN 'kept'
        ELSE 'updated' END AS outcome
FROM ({RESTORE_WINDOW_STORE_SQL}) old FULL JOIN totals new USING (username, window_start_ms)"""


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live totals, correct every window that dropped late events, and return the corrections.

    A short grace period keeps latency low but undercounts, so this reconciles the totals afterwards.
    ``live_total`` is null if every event in the window was late.
    """
    flagged_events = with_lateness(read_events(spark, data_dir))
    table = totals_table(spark, new_run_folder(spark, "totals"))
    table.replace(tumbling_totals(flagged_events.where(~F.col("late"))))
    return apply_corrections(flagged_events, table.location, "late-events").select(
        "username",
        "window_start_ms",
        "late_count",
        "live_total",
        F.col("loginattempt").alias("corrected_total"),
        "ipadress",
        "timestamp",
    )


LATE_EVENT_CORRECTIONS_SQL = f"""{events_cte()}
SELECT username, window_start_ms, count(*) FILTER (late) AS late_count,
    (sum(loginattempt) FILTER (NOT late))::BIGINT AS live_total, sum(loginattempt)::BIGINT AS corrected_total,
    arg_max(ipadress, seq) AS ipadress, arg_max("timestamp", seq) AS "timestamp"
FROM events GROUP BY ALL HAVING late_count > 0"""


def window_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live totals, apply a one-day event-time retention period, and return the remaining rows.

    Lookups target recent data, and the table would otherwise grow without bound. Age is measured from
    the latest event time, so nothing expires while the input is idle.
    """
    events = read_events(spark, data_dir)
    table, stream_time_ms = run_together(
        spark,
        lambda: rebuild_live_totals(events, new_run_folder(spark, "totals")),
        lambda: get_stream_time(events),
    )
    expire(table, stream_time_ms)
    return table.read().drop("seq")


WINDOW_RETENTION_SQL = f"""{events_cte()}
SELECT * FROM live_totals WHERE window_start_ms > (SELECT max(event_ms) FROM events) - 86400000"""


def _restore_foreign_store(spark: SparkSession, data_dir: str, folder: str) -> Table:
    """Restore another site's totals table. Its totals are 32-bit, so larger values are treated as corrupt."""
    changes = read_input(spark, data_dir, "store_changes")
    return restore_totals(
        changes, f"{folder}/totals", f"{folder}/bad_payloads", wide=False
    )
