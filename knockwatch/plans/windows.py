"""Batch window aggregations and self-joins over the full event history."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators.clock import final_totals
from knockwatch.operators.matching import matching_totals, same_user_pairs
from knockwatch.operators.windows import (
    hopping_totals,
    session_totals,
    sliding_totals,
    tumbling_totals,
    with_event_time,
)
from knockwatch.plans.sql_terms import (
    HOPPING_WINDOWS_CTE,
    SESSIONS_CTE,
    TOTAL_AGGREGATES,
    epoch_ms_sql,
    events_cte,
)
from knockwatch.sources.inputs import read_events


def replay_final_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live job's published totals, with each window's closing event and emit latency.

    Use this to validate or rebuild an output log without running a stream. A high ``wait_ms`` indicates
    an idle shard, since only a later event can close a window.
    """
    return final_totals(read_events(spark, data_dir)).select(
        "shard",
        "username",
        "window_start_ms",
        "loginattempt",
        "ipadress",
        "timestamp",
        "closed_by_seq",
        "wait_ms",
    )


REPLAY_FINAL_WINDOWS_SQL = f"""{events_cte()},
advances AS (SELECT shard, seq, event_ms, received_at FROM events WHERE event_ms > coalesce(stream_time_ms, -1))
SELECT t.*, a.seq AS closed_by_seq, {epoch_ms_sql("a.received_at")} - t.window_start_ms - 10000 AS wait_ms
FROM (SELECT shard, username, window_start_ms, {TOTAL_AGGREGATES} FROM kept GROUP BY ALL) t
ASOF JOIN advances a ON a.shard = t.shard AND t.window_start_ms + 10005 <= a.event_ms"""


def hopping_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user totals over 5-second hopping windows with a 4-second slide.

    The overlap captures short bursts that tumbling windows would split. Each event counts in full toward
    each of its one or two windows, and no event is treated as late.
    """
    return hopping_totals(with_event_time(read_events(spark, data_dir))).select(
        "username",
        "window_start_ms",
        "window_end_ms",
        "event_count",
        "loginattempt",
        "ipadress",
        "timestamp",
    )


HOPPING_WINDOW_TOTALS_SQL = f"{events_cte()}, {HOPPING_WINDOWS_CTE} SELECT * FROM hops"


def session_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's failures into sessions separated by more than 5 seconds of inactivity.

    Session length follows the activity rather than a fixed window size. Each event belongs to exactly
    one session, and no event is treated as late.
    """
    sessions = session_totals(read_events(spark, data_dir))
    return sessions.select(
        "username", "first_ms", "last_ms", "event_count", "loginattempt", "ipadress"
    )


SESSION_WINDOW_TOTALS_SQL = f"{events_cte()}, {SESSIONS_CTE} SELECT * FROM sessions"


def sliding_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its user's total over the trailing 5 seconds.

    This is the rate a rate limiter would have seen if events had arrived in event-time order. A user's
    events in the same millisecond get the same values.
    """
    trailing_totals = sliding_totals(read_events(spark, data_dir))
    return trailing_totals.select(
        "seq", "username", "event_ms", "event_count", "trailing_total"
    )


SLIDING_WINDOW_TOTALS_SQL = f"""{events_cte()}
SELECT seq, username, event_ms, count(*) OVER span AS event_count,
    (sum(loginattempt) OVER span)::BIGINT AS trailing_total
FROM events WINDOW span AS (PARTITION BY username ORDER BY event_ms RANGE 5000 PRECEDING)"""


def interval_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user's failures that are at most 5 seconds apart, and flag whether their IP addresses match.

    An address change within seconds suggests a proxy pool rather than a person. Each pair appears once,
    with the earlier arrival as ``a``.
    """
    return same_user_pairs(read_events(spark, data_dir))


INTERVAL_JOIN_PAIRS_SQL = f"""{events_cte()}
SELECT a.seq AS seq_a, b.seq AS seq_b, username, b.event_ms - a.event_ms AS gap_ms,
    a.ipadress = b.ipadress AS same_address
FROM events a JOIN events b USING (username) WHERE a.seq < b.seq AND abs(gap_ms) <= 5000"""


def match_user_or_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair window totals within the same minute that share a username or an IP address.

    This links related results for investigation. Each pair appears once, with the earlier window as
    ``a`` and the match type in ``matched_on``.
    """
    return matching_totals(tumbling_totals(read_events(spark, data_dir)))


MATCH_USER_OR_IP_SQL = f"""{events_cte()}
SELECT a.username AS username_a, a.window_start_ms AS start_a_ms, b.username AS username_b,
    b.window_start_ms AS start_b_ms,
    CASE WHEN a.username <> b.username THEN 'ip' WHEN a.ipadress = b.ipadress THEN 'both' ELSE 'user' END AS matched_on
FROM totals a JOIN totals b ON a.window_start_ms // 60000 = b.window_start_ms // 60000
WHERE (a.window_start_ms, a.username) < (b.window_start_ms, b.username)
    AND (a.username = b.username OR a.ipadress = b.ipadress)"""
