"""Data quality queries: late events, clock skew, duplicates, username variants and result reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.analytics import feed_quality
from knockwatch.batch.reconcile import reconcile
from knockwatch.operators.clock import drop_late
from knockwatch.plans.sql_terms import (
    TOTAL_AGGREGATES,
    epoch_ms_sql,
    parsed_json_sql,
    utc_sql,
    events_cte,
)
from knockwatch.session import new_run_folder
from knockwatch.sources.inputs import read_events, read_input


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the streaming job drops because their window's grace period has expired.

    Dropped events do not appear in the totals, so check here for missing failures. ``overdue_ms`` is
    how far stream time had advanced past the window's closing time.
    """
    return feed_quality.find_late_arrivals(read_input(spark, data_dir, "logins"))


LATE_EVENTS_SQL = f"""{events_cte()}
SELECT seq, shard, username, loginattempt, event_ms, window_start_ms, stream_time_ms,
    stream_time_ms - window_start_ms - 10005 AS overdue_ms
FROM events WHERE late"""


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss under each candidate grace period.

    A longer grace period drops fewer events but delays every result. Returns one row per shard and
    grace period, from zero to one hour.
    """
    return feed_quality.sweep_grace_periods(read_input(spark, data_dir, "logins"))


GRACE_PERIOD_SWEEP_SQL = f"""{events_cte()},
trials AS (
    SELECT *, coalesce(window_start_ms + 10000 + grace_ms <= stream_time_ms, false) AS lost
    FROM (SELECT *, unnest([0, 5, 500, 5000, 60000, 3600000])::BIGINT AS grace_ms FROM events)
)
SELECT grace_ms, shard, count(*) AS event_count, count(*) FILTER (lost) AS late_count,
    sum(if(lost, loginattempt, 0))::BIGINT AS late_attempts,
    count(DISTINCT (username, window_start_ms)) FILTER (lost) AS affected_windows
FROM trials GROUP BY ALL"""


def fast_clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated events and count the drops each caused by advancing its shard's stream time.

    One producer with clock skew closes windows early for every user on the shard. Returns one row per
    event timestamped more than a second after its ingestion time.
    """
    return feed_quality.detect_clock_skew(read_input(spark, data_dir, "logins"))


FAST_CLOCK_DAMAGE_SQL = f"""{events_cte()},
holders AS (SELECT shard, event_ms AS stream_time_ms, min(seq) AS holder FROM events GROUP BY ALL),
charged AS (SELECT holder, username AS victim FROM events JOIN holders USING (shard, stream_time_ms) WHERE late)
SELECT seq, shard, username, ipadress, event_ms - {epoch_ms_sql("received_at")} AS lead_ms,
    count(victim) AS late_count, count(DISTINCT victim) AS affected_users
FROM events LEFT JOIN charged ON holder = seq WHERE lead_ms > 1000 GROUP BY ALL"""


def hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, invalid, out-of-order and late row counts, plus stream time, per shard and hour.

    Shows whether falling totals are due to fewer failures or a broken feed. Hours are based on
    ingestion time.
    """
    return feed_quality.summarise_feed_health(read_input(spark, data_dir, "logins"))


HOURLY_FEED_HEALTH_SQL = f"""{events_cte()}
SELECT l.shard, epoch_ms(date_trunc('hour', {utc_sql("l.received_at")})) AS hour_start_ms, count(*) AS row_count,
    count(*) - count(event_ms) AS unusable_count, count(*) FILTER (event_ms < e.stream_time_ms) AS out_of_order_count,
    count(*) FILTER (late) AS late_count,
    max(max(event_ms)) OVER (PARTITION BY l.shard ORDER BY hour_start_ms) AS stream_time_ms
FROM logins l LEFT JOIN events e USING (seq) GROUP BY l.shard, hour_start_ms"""


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window totals inflated by redelivered records, before and after deduplication.

    The streaming job does not deduplicate, which can raise false alerts. Only windows containing
    duplicates are returned.
    """
    return feed_quality.find_windows_with_duplicates(read_events(spark, data_dir))


RESEND_INFLATION_SQL = f"""{events_cte()},
copies AS (SELECT *, row_number() OVER (PARTITION BY username, ipadress, loginattempt, "timestamp") > 1 AS extra
    FROM events)
SELECT username, window_start_ms, count(*) FILTER (extra) AS extra_copies, sum(loginattempt)::BIGINT AS counted_total,
    (sum(loginattempt) FILTER (NOT extra))::BIGINT AS distinct_total
FROM copies GROUP BY ALL HAVING extra_copies > 0"""


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's load, its most active user, and how many of its users appear in other shards.

    Partitioning by username cannot split a hot key, so this shows whether more shards would help.
    """
    return feed_quality.measure_shard_skew(read_events(spark, data_dir))


SHARD_BALANCE_SQL = f"""{events_cte()},
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY username, shard) AS here, count(*) OVER (PARTITION BY username) AS anywhere
    FROM events
)
SELECT shard, count(*) AS event_count, count(DISTINCT username) AS user_count,
    count(DISTINCT username) FILTER (here < anywhere) AS shared_users,
    first(username ORDER BY here DESC, username) AS top_username, max(here) AS top_user_events
FROM weighed GROUP BY shard"""


def shard_split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows published as partial totals because a user's events were routed to multiple shards.

    A consumer that keeps the latest result per user and window would see only one partial total. The
    result is empty when routing is correct.
    """
    return feed_quality.find_cross_shard_windows(
        drop_late(read_events(spark, data_dir))
    )


SHARD_SPLIT_WINDOWS_SQL = f"""{events_cte()},
weighed AS (SELECT *, sum(loginattempt) OVER (PARTITION BY username, window_start_ms, shard) AS part FROM kept)
SELECT username, window_start_ms, count(DISTINCT shard) AS shard_count, sum(loginattempt)::BIGINT AS whole_total,
    max(part)::BIGINT AS largest_part
FROM weighed GROUP BY ALL HAVING shard_count > 1"""


def username_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose failures are split across multiple variants of the username.

    Totals treat variants as separate keys, while a login form may normalise them, so an attacker can use
    them to stay below a threshold. Matching ignores case and surrounding whitespace, but not accents.
    """
    return feed_quality.find_username_variants(read_events(spark, data_dir))


# DuckDB lowercases character by character, so the dotted capital I and final sigma need explicit handling.
USERNAME_VARIANTS_SQL = rf"""{events_cte()},
spelt AS (
    SELECT username, count(*) AS n, sum(loginattempt) AS weight,
        replace(trim(username, ' ' || chr(9) || chr(10) || chr(13)), 'İ', 'i' || chr(775)) AS trimmed
    FROM events GROUP BY username
)
SELECT lower(regexp_replace(trimmed, '(\pL[.'':]*)Σ([.'':]*(?:$|[^\pL.'':]))', '\1ς\2', 'g')) AS folded_name,
    count(*) AS spellings, sum(n)::BIGINT AS event_count, sum(weight)::BIGINT AS attempts,
    first(username ORDER BY n DESC, username) AS main_spelling, max(n) AS main_event_count
FROM spelt GROUP BY folded_name HAVING spellings > 1"""


def reconcile_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a site's output log against a replay of its input log, and return the discrepancies.

    A job can silently drop, duplicate or miscount results. Returns one row per shard, username and
    window with a ``finding``, along with the expected and last published values.
    """
    run_dir = new_run_folder(spark, "reconcile")
    logins, results = (
        read_input(spark, data_dir, name) for name in ("site_logins", "site_results")
    )
    return reconcile(
        logins, results, f"{run_dir}/findings", f"{run_dir}/unusable"
    ).read()


RECONCILE_PUBLISHED_RESULTS_SQL = f"""
SELECT shard, username, window_start_ms,
    CASE WHEN p.total IS NULL THEN 'missing' WHEN e.loginattempt IS NULL THEN 'unexpected'
        WHEN (e.loginattempt, e.ipadress, e."timestamp") <> (p.total, p.address, p.instant) THEN 'differing'
        WHEN p.sent > 1 THEN 'repeated' END AS finding,
    coalesce(p.sent, 0) AS publications,
    e.loginattempt AS expected_total, e.ipadress AS expected_ipadress, e."timestamp" AS expected_timestamp,
    p.total AS published_total, p.address AS published_ipadress, p.instant AS published_timestamp
FROM ({events_cte("site_logins")}
    SELECT shard, username, window_start_ms, {TOTAL_AGGREGATES}
    FROM kept WHERE window_start_ms + 10005 <= final_time_ms GROUP BY ALL
) e FULL JOIN ({events_cte(parsed_json_sql("site_results", "record_value", "result_seq AS seq, shard", total="BIGINT"))}
    SELECT shard, username, window_start_ms, count(DISTINCT seq) AS sent, arg_max(loginattempt, seq) AS total,
        arg_max(ipadress, seq) AS address, arg_max("timestamp", seq) AS instant
    FROM events GROUP BY ALL
) p USING (shard, username, window_start_ms) WHERE finding IS NOT NULL"""
