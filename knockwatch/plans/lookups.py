"""Single-user and all-users lookup queries, evaluated for every request in the access log."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch import schemas
from knockwatch.batch.totals import rebuild_live_totals
from knockwatch.operators import lookups
from knockwatch.operators.clock import drop_late, live_totals
from knockwatch.operators.events import filter_rejected
from knockwatch.plans.sql_terms import (
    RESULT_COLUMNS,
    instant_ms_sql,
    epoch_ms_sql,
    events_cte,
)
from knockwatch.session import materialize, new_run_folder, run_together
from knockwatch.sources.inputs import read_events, read_input
from knockwatch.sources.store import quarantine
from knockwatch.sources.tables import Table

_WITH_REQUESTS = f"""{events_cte()},
requests AS (
    SELECT DISTINCT *, {instant_ms_sql("from_time")} AS from_ms, {instant_ms_sql("to_time")} AS to_ms,
        from_ms + to_ms IS NOT NULL AND (endpoint = 'all' OR endpoint = 'user' AND username IS NOT NULL) AS valid
    FROM lookup_requests
),
user_answers AS (
    SELECT request_id, username, window_start_ms, {RESULT_COLUMNS}
    FROM requests JOIN live_totals USING (username)
    WHERE endpoint = 'user' AND window_start_ms BETWEEN from_ms AND to_ms
)"""


def lookup_user_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each single-user lookup, return the user's stored totals for windows starting in the requested range.

    Intended for help desk queries. Returns one row per request and window, with the full window total.
    Rejected requests are quarantined alongside the totals.
    """
    return lookups.answer_user_lookups(*_store_totals_and_requests(spark, data_dir))


LOOKUP_USER_RANGE_SQL = f"{_WITH_REQUESTS} SELECT * FROM user_answers"


def lookup_all_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each all-users lookup, return the stored totals for all windows starting in the requested range.

    Intended for incident investigation. Returns one row per request, username and window. Rejected
    requests are quarantined alongside the totals.
    """
    return lookups.answer_all_user_lookups(*_store_totals_and_requests(spark, data_dir))


LOOKUP_ALL_RANGE_SQL = f"""{_WITH_REQUESTS}
SELECT request_id, t.username, window_start_ms, {RESULT_COLUMNS}
FROM requests JOIN live_totals t ON window_start_ms BETWEEN from_ms AND to_ms WHERE endpoint = 'all'"""


def lookup_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the response to each single-user lookup as a JSON array.

    The response body lists windows oldest first. It is ``[]`` if no windows match and null if the
    request is rejected.
    """
    return lookups.json_responses(
        _live_totals(spark, data_dir), _read_requests(spark, data_dir)
    )


LOOKUP_JSON_RESPONSES_SQL = f"""{_WITH_REQUESTS}
SELECT request_id, CASE WHEN valid THEN coalesce(items, '[]') END AS body
FROM requests LEFT JOIN (
    SELECT request_id,
        to_json(list(struct_pack(username, "failattemptCount", "ipAddress") ORDER BY window_start_ms))::VARCHAR AS items
    FROM user_answers GROUP BY request_id
) USING (request_id) WHERE endpoint = 'user'"""


def lookup_all_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the response to each all-users lookup as paginated JSON.

    The full result is too large for a single string, so there is one row per request, window and page.
    """
    return lookups.json_pages(
        _live_totals(spark, data_dir), _read_requests(spark, data_dir)
    )


LOOKUP_ALL_JSON_PAGES_SQL = f"""
SELECT request_id, window_start_ms, ('0x' || md5(username)[1:12])::BIGINT % page_count AS page, page_count,
    to_json(list(struct_pack(username, "failattemptCount", "ipAddress") ORDER BY username))::VARCHAR AS body
FROM (
    SELECT *, (count(*) OVER (PARTITION BY request_id, window_start_ms) + 99) // 100 AS page_count
    FROM ({LOOKUP_ALL_RANGE_SQL})
) GROUP BY ALL"""


def refused_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rejected lookup request, with the rejection reason.

    Without this, an invalid request is indistinguishable from a lookup for a user with no failures.
    """
    return filter_rejected(_read_requests(spark, data_dir)).select(
        "request_id", "endpoint", "reason"
    )


REFUSED_LOOKUP_REQUESTS_SQL = f"""{_WITH_REQUESTS}
SELECT request_id, endpoint,
    CASE WHEN endpoint NOT IN ('user', 'all') THEN 'unknown_endpoint'
        WHEN endpoint = 'user' AND username IS NULL THEN 'missing_username'
        WHEN from_ms IS NULL THEN 'bad_from' ELSE 'bad_to' END AS reason
FROM requests WHERE NOT valid"""


def lookup_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each single-user lookup as of its request time, including partial window totals.

    Audits need to know what data was visible when someone acted. ``final_total`` holds the window's
    eventual total.
    """
    return lookups.point_in_time_answers(
        drop_late(read_events(spark, data_dir)), _read_requests(spark, data_dir)
    )


LOOKUP_AS_OF_REQUEST_SQL = f"""{_WITH_REQUESTS}
SELECT request_id, window_start_ms, (sum(loginattempt) FILTER (seen))::BIGINT AS "failattemptCount",
    arg_max(ipadress, seq) FILTER (seen) AS "ipAddress", sum(loginattempt)::BIGINT AS final_total
FROM (SELECT *, {epoch_ms_sql("received_at")} <= {epoch_ms_sql("asked_at")} AS seen FROM requests JOIN kept USING (username))
WHERE endpoint = 'user' AND window_start_ms BETWEEN from_ms AND to_ms GROUP BY ALL HAVING bool_or(seen)"""


def lookup_exact_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one total per lookup over its exact time range rather than over whole windows.

    Window lookups include events after the range and miss those in a window that started before it. This
    query filters by event time instead and includes late events.
    """
    return lookups.exact_range_totals(
        read_events(spark, data_dir), _read_requests(spark, data_dir)
    )


LOOKUP_EXACT_RANGE_SQL = f"""{_WITH_REQUESTS},
covered AS (
    SELECT request_id, loginattempt FROM requests JOIN events ON event_ms BETWEEN from_ms AND to_ms
    WHERE endpoint = 'all'
    UNION ALL
    SELECT request_id, loginattempt FROM requests JOIN events USING (username)
    WHERE endpoint = 'user' AND event_ms BETWEEN from_ms AND to_ms
)
SELECT request_id, count(loginattempt) AS event_count, coalesce(sum(loginattempt), 0)::BIGINT AS attempts
FROM requests LEFT JOIN covered USING (request_id) WHERE valid GROUP BY request_id"""


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.validate_requests(read_input(spark, data_dir, "lookup_requests"))


def _live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        live_totals(read_events(spark, data_dir)).drop(
            "timestamp", "seq", "event_count"
        )
    )


def _store_totals_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Table, DataFrame]:
    """Write the live totals and quarantine rejected requests alongside them."""
    run_dir = new_run_folder(spark, "lookups")
    requests = _read_requests(spark, data_dir)
    table, _ = run_together(
        spark,
        lambda: rebuild_live_totals(read_events(spark, data_dir), f"{run_dir}/totals"),
        lambda: quarantine(
            requests, f"{run_dir}/refused_requests", schemas.LOOKUP_REQUESTS
        ),
    )
    return table, requests
