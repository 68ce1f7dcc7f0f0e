"""Summary reports for dashboards, investigations and alert threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.analytics import reports
from knockwatch.operators.windows import tumbling_totals
from knockwatch.plans.sql_terms import events_cte
from knockwatch.session import new_run_folder
from knockwatch.sources.inputs import read_events


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and accounts that each candidate alert threshold would flag per day.

    Use this to estimate the alert volume that responders would have to handle before enabling a
    threshold.
    """
    return reports.sweep_thresholds(tumbling_totals(read_events(spark, data_dir)))


ALERT_THRESHOLD_SWEEP_SQL = f"""{events_cte()}
SELECT event_date, threshold, count(*) AS window_count, count(*) FILTER (loginattempt >= threshold) AS flagged_windows,
    count(DISTINCT username) FILTER (loginattempt >= threshold) AS flagged_users
FROM (SELECT *, unnest([3, 5, 10, 20, 50]) AS threshold FROM totals) GROUP BY ALL"""


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by failed attempts for each day.

    Intended for daily triage. Each row includes the account's peak window and latest IP address.
    Ties are broken by username in ascending order.
    """
    return reports.daily_top_users(tumbling_totals(read_events(spark, data_dir)))


TOP_USERS_PER_DAY_SQL = f"""{events_cte()},
weighed AS (SELECT *, sum(loginattempt) OVER (PARTITION BY username, window_start_ms) AS total FROM events)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY sum(loginattempt) DESC, username))::INT AS place,
    username, sum(loginattempt)::BIGINT AS attempts, max(total)::BIGINT AS peak_total,
    first(window_start_ms ORDER BY total DESC, window_start_ms) AS peak_start_ms, arg_max(ipadress, seq) AS ipadress
FROM weighed GROUP BY event_date, username QUALIFY place <= 10"""


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-user rollups of the 10-second totals at minute, hour and day grain.

    A one-month query then reads thirty rows per user instead of a quarter of a million windows. The
    highest window total is preserved as ``peak_total``.
    """
    return reports.store_rollups(
        tumbling_totals(read_events(spark, data_dir)), new_run_folder(spark, "rollups")
    ).read()


WINDOW_ROLLUPS_SQL = f"""{events_cte()},
weighed AS (SELECT *, sum(loginattempt) OVER (PARTITION BY username, window_start_ms) AS total FROM events)
SELECT grain, username, event_ms - event_ms % size AS period_start_ms, sum(loginattempt)::BIGINT AS attempts,
    count(DISTINCT window_start_ms) AS window_count, max(total)::BIGINT AS peak_total,
        arg_max(ipadress, seq) AS ipadress
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS size FROM weighed)
GROUP BY ALL"""


def failure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of system-wide failures per minute, with the previous hour's mean.

    Every minute of a day with events gets a row, so an outage appears as zeros and a large-scale attack
    as a spike.
    """
    return reports.build_minute_timeline(read_events(spark, data_dir))


FAILURE_TIMELINE_SQL = f"""{events_cte()},
grid AS (SELECT epoch_ms(event_date) + unnest(range(1440)) * 60000 AS minute_start_ms FROM events GROUP BY event_date)
SELECT minute_start_ms, count(seq) AS event_count, coalesce(sum(loginattempt), 0)::BIGINT AS attempts,
    count(DISTINCT username) AS user_count,
    coalesce(sum(count(seq)) OVER (ORDER BY minute_start_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING), 0) / 60
        AS previous_hour_mean
FROM grid LEFT JOIN events ON event_ms - event_ms % 60000 = minute_start_ms GROUP BY minute_start_ms"""


def subnet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures by day and IPv4 /24 subnet.

    This exposes attacks spread across a subnet to keep per-address volume low. Anything that is not a
    plain IPv4 address is grouped under ``other``.
    """
    return reports.aggregate_daily_subnets(read_events(spark, data_dir))


SUBNET_TOTALS_SQL = f"""{events_cte()}
SELECT event_date,
    if(len(parts) = 4 AND parts = [coalesce(TRY_CAST(part AS UTINYINT), 0)::VARCHAR FOR part IN parts],
        array_to_string(parts[1:3], '.') || '.0/24', 'other') AS subnet,
    count(*) AS event_count, sum(loginattempt)::BIGINT AS attempts,
    count(DISTINCT ipadress) AS address_count, count(DISTINCT username) AS user_count
FROM (SELECT *, split(ipadress, '.') AS parts FROM events) GROUP BY ALL"""


def address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source IP address: volume, distinct users, active period, peak window total and top target.

    Returns one row per address with the metrics needed to decide whether to block it.
    """
    return reports.profile_addresses(read_events(spark, data_dir))


ADDRESS_PROFILES_SQL = f"""{events_cte()},
weighed AS (
    SELECT *, sum(loginattempt) OVER (PARTITION BY ipadress, window_start_ms) AS total,
        count(*) OVER (PARTITION BY ipadress, username) AS tries
    FROM events WHERE ipadress <> ''
)
SELECT ipadress, count(*) AS event_count, sum(loginattempt)::BIGINT AS attempts, count(DISTINCT username) AS user_count,
    min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(DISTINCT event_date) AS active_days,
    max(total)::BIGINT AS peak_total, first(username ORDER BY tries DESC, username) AS top_username
FROM weighed GROUP BY ipadress"""
