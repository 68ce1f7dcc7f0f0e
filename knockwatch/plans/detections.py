"""Queries that detect attack patterns across the full event history."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.analytics import detections, lockouts
from knockwatch.operators.windows import tumbling_totals
from knockwatch.plans.sql_terms import events_cte
from knockwatch.sources.inputs import read_events


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's consecutive high-failure windows into incidents.

    A ten-minute attack should raise one ticket, not sixty. A window qualifies with a total of at least 5;
    any other window ends the incident.
    """
    return detections.detect_incidents(tumbling_totals(read_events(spark, data_dir)))


ATTACK_EPISODES_SQL = f"""{events_cte()},
flagged AS (
    SELECT username, window_start_ms, sum(loginattempt) AS total, max(seq) AS last_seq,
        arg_max(ipadress, seq) AS address,
        window_start_ms - 10000 * row_number() OVER (PARTITION BY username ORDER BY window_start_ms) AS run
    FROM events GROUP BY username, window_start_ms HAVING total >= 5
)
SELECT username, min(window_start_ms) AS start_ms, max(window_start_ms) + 10000 AS end_ms, count(*) AS window_count,
    sum(total)::BIGINT AS attempts, max(total)::BIGINT AS peak_total, arg_max(address, last_seq) AS ipadress
FROM flagged GROUP BY username, run"""


def boundary_split_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts that stay below the per-window threshold only because they span a window boundary.

    Measures what tumbling windows miss: 5 or more attempts within 10 seconds, but fewer than 5 in each
    of the two windows.
    """
    return detections.detect_cross_window_bursts(read_events(spark, data_dir))


BOUNDARY_SPLIT_BURSTS_SQL = f"""{events_cte()},
summed AS (SELECT *, sum(loginattempt) OVER (PARTITION BY username ORDER BY event_ms RANGE 9999 PRECEDING) AS span
    FROM events)
SELECT e.username, e.window_start_ms, coalesce(p.loginattempt, 0) AS previous_total,
    sum(e.loginattempt)::BIGINT AS window_total, max(span)::BIGINT AS peak_trailing
FROM summed e LEFT JOIN totals p ON p.username = e.username AND p.window_start_ms = e.window_start_ms - 10000
GROUP BY 1, 2, p.loginattempt HAVING peak_trailing >= 5 AND window_total < 5 AND previous_total < 5"""


def distributed_attack_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts targeted from many IP addresses within an hour.

    A window total keeps only the last address, so a botnet appears as a single source. Returns one row
    per username and clock hour with 5 or more addresses.
    """
    return detections.detect_distributed_attacks(read_events(spark, data_dir))


DISTRIBUTED_ATTACK_ACCOUNTS_SQL = f"""{events_cte()},
weighed AS (
    SELECT *, event_ms - event_ms % 3600000 AS hour_start_ms,
        count(*) OVER (PARTITION BY username, hour_start_ms, ipadress) AS tries
    FROM events WHERE ipadress <> ''
)
SELECT username, hour_start_ms, count(DISTINCT ipadress) AS address_count, count(*) AS event_count,
    sum(loginattempt)::BIGINT AS attempts, first(ipadress ORDER BY tries DESC, ipadress) AS top_address,
    max(tries) AS top_address_events
FROM weighed GROUP BY ALL HAVING address_count >= 5"""


def slow_guessing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses that target one account for many hours while staying below the threshold.

    Slow brute-force attacks evade per-window alerts. Returns one row per username and address pair
    active in 10 or more clock hours.
    """
    return detections.detect_slow_brute_force(read_events(spark, data_dir))


SLOW_GUESSING_PAIRS_SQL = f"""{events_cte()},
weighed AS (SELECT *, sum(loginattempt) OVER (PARTITION BY username, ipadress, window_start_ms) AS total FROM events)
SELECT username, ipadress, count(DISTINCT event_ms // 3600000) AS active_hours, max(total)::BIGINT AS peak_total,
    sum(loginattempt)::BIGINT AS attempts, min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM weighed WHERE ipadress <> '' GROUP BY ALL HAVING active_hours >= 10 AND peak_total < 5"""


def machine_paced_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses whose failures occur at regular intervals.

    Regular timing suggests a script or a device with a stale password rather than a person. Returns one
    row per address and day with 10 or more intervals, at least 80% of them close to the median.
    """
    return detections.detect_regular_intervals(read_events(spark, data_dir))


MACHINE_PACED_ADDRESSES_SQL = f"""{events_cte()},
gaps AS (
    SELECT ipadress, event_date,
        event_ms - lag(event_ms) OVER (PARTITION BY ipadress, event_date ORDER BY event_ms) AS gap
    FROM events WHERE ipadress <> '' QUALIFY gap > 0
)
SELECT ipadress, event_date, count(*) AS gap_count, median_gap_ms,
    count(*) FILTER (10 * abs(gap - median_gap_ms) <= median_gap_ms) AS steady_gaps
FROM (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY ipadress, event_date) AS median_gap_ms FROM gaps)
GROUP BY ALL HAVING gap_count >= 10 AND 5 * steady_gaps >= 4 * gap_count"""


def user_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an account's failures far exceed its baseline from the previous week.

    No single threshold suits both low-traffic and shared accounts. A spike has 10 or more events and
    exceeds three times the account's daily mean.
    """
    return detections.detect_daily_spikes(read_events(spark, data_dir))


USER_DAILY_SPIKES_SQL = f"""{events_cte()},
days AS (
    SELECT event_date, (count(*) OVER week)::INT AS baseline_days FROM events GROUP BY event_date
    WINDOW week AS (ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
daily AS (
    SELECT username, event_date, count(*) AS event_count, coalesce(sum(count(*)) OVER week, 0) AS earlier
    FROM events GROUP BY username, event_date
    WINDOW week AS (
        PARTITION BY username ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT username, event_date, event_count, baseline_days, earlier / baseline_days AS baseline_mean
FROM daily JOIN days USING (event_date) WHERE event_count >= 10 AND event_count * baseline_days > 3 * earlier"""


def replay_account_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a 15-minute lockout after 5 attempts in a window, and report what it would block.

    Shows how many attempts the policy would stop and which users it would lock out before it is enabled.
    Returns one row per lockout; failures during a lockout do not extend it.
    """
    return lockouts.replay_lockouts(tumbling_totals(read_events(spark, data_dir)))


REPLAY_ACCOUNT_LOCKOUTS_SQL = f"""{events_cte()},
flagged AS MATERIALIZED (
    SELECT username, window_start_ms + 10000 AS lock_start_ms, loginattempt AS trigger_total
    FROM totals WHERE loginattempt >= 5
),
locks AS (
    SELECT username, min(lock_start_ms) AS lock_start_ms FROM flagged GROUP BY username
    UNION ALL
    SELECT username, min(f.lock_start_ms) FROM locks l JOIN flagged f USING (username)
    WHERE f.lock_start_ms - 10000 >= l.lock_start_ms + 900000 GROUP BY username
)
SELECT l.username, lock_start_ms, lock_start_ms + 900000 AS lock_end_ms, trigger_total,
    count(seq) AS blocked_events, coalesce(sum(loginattempt), 0)::BIGINT AS blocked_attempts
FROM (SELECT * FROM locks JOIN flagged USING (username, lock_start_ms)) l
LEFT JOIN events e ON e.username = l.username AND event_ms >= lock_start_ms AND event_ms < lock_start_ms + 900000
GROUP BY ALL"""
