"""Shared SQL expressions and CTEs for the built-in queries."""

from knockwatch.schemas import RECORD_FIELDS


def instant_ms_sql(text: str) -> str:
    """Build a SQL expression that parses an ISO 8601 UTC instant to epoch milliseconds, or null if malformed."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?Z')
            AND {text} NOT LIKE '0000%'
        THEN epoch_ms(TRY_CAST({text}[1:19] AS TIMESTAMP))
            + TRY_CAST(rpad(rtrim({text}[21:23], 'Z'), 3, '0') AS INT) END"""


def utc_sql(timestamp: str) -> str:
    """Build a SQL expression that converts a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def epoch_ms_sql(timestamp: str) -> str:
    """Build a SQL expression that converts a timestamp column to epoch milliseconds, rounded down."""
    return f"epoch_ms(date_trunc('millisecond', {utc_sql(timestamp)}))"


def events_cte(source: str = "logins") -> str:
    """Build a WITH clause defining ``events`` (valid), ``kept`` (on time), and their ``totals`` and ``live_totals``."""
    return f"""
WITH RECURSIVE events AS (
    SELECT *, event_ms - event_ms % 10000 AS window_start_ms, epoch_ms(event_ms)::DATE AS event_date,
        max(event_ms) OVER (PARTITION BY shard ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS stream_time_ms,
        max(event_ms) OVER (PARTITION BY shard) AS final_time_ms,
        coalesce(window_start_ms + 10005 <= stream_time_ms, false) AS late
    FROM (SELECT *, {instant_ms_sql('"timestamp"')} AS event_ms FROM {source})
    WHERE username IS NOT NULL AND ipadress IS NOT NULL AND loginattempt IS NOT NULL AND event_ms >= 0
),
kept AS (SELECT * FROM events WHERE NOT late),
totals AS (SELECT username, window_start_ms, event_date, count(*) AS event_count, {TOTAL_AGGREGATES} FROM events GROUP BY ALL),
live_totals AS (SELECT username, window_start_ms, {TOTAL_AGGREGATES} FROM kept GROUP BY ALL)"""


def parsed_json_sql(table: str, text: str, columns: str, total: str = "INT") -> str:
    """Build a subquery that parses ``text`` as a JSON record: ``columns``, an ``ok`` flag and, if valid, its fields."""
    string_type_checks = " AND ".join(
        f"json_type(doc, '$.{name}') = 'VARCHAR'"
        for name in RECORD_FIELDS
        if name != "loginattempt"
    )
    return f"""(
    SELECT {columns},
        coalesce({string_type_checks} AND json_type(doc, '$.loginattempt') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(doc ->> 'loginattempt' AS {total}) IS NOT NULL
            AND len(json_keys(doc)) = list_unique(json_keys(doc)), false) AS ok,
        CASE WHEN ok THEN doc ->> 'username' END AS username,
        CASE WHEN ok THEN doc ->> 'ipadress' END AS ipadress,
        CASE WHEN ok THEN TRY_CAST(doc ->> 'loginattempt' AS {total}) END AS loginattempt,
        CASE WHEN ok THEN doc ->> 'timestamp' END AS "timestamp"
    FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS doc FROM {table})
)"""


TOTAL_AGGREGATES = """sum(loginattempt)::BIGINT AS loginattempt, arg_max(ipadress, seq) AS ipadress,
    arg_max("timestamp", seq) AS "timestamp" """

RESULT_COLUMNS = 'loginattempt::BIGINT AS "failattemptCount", ipadress AS "ipAddress"'

SESSIONS_CTE = """
steps AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY username ORDER BY event_ms) AS step FROM events),
numbered AS (SELECT *, count(*) FILTER (step > 5000) OVER (PARTITION BY username ORDER BY event_ms) AS run FROM steps),
sessions AS (
    SELECT username, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS event_count,
        sum(loginattempt)::BIGINT AS loginattempt, arg_max(ipadress, seq) AS ipadress
    FROM numbered GROUP BY username, run
)"""

HOPPING_WINDOWS_CTE = f"""
hops AS (
    SELECT username, start AS window_start_ms, start + 5000 AS window_end_ms, count(*) AS event_count, {TOTAL_AGGREGATES}
    FROM (SELECT *, event_ms - event_ms % 4000 - unnest([0, 4000]) AS start FROM events)
    WHERE start >= 0 AND event_ms < start + 5000 GROUP BY username, start
)"""
