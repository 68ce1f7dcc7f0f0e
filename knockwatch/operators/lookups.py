"""Time-range lookups, evaluated in batch over a log of requests.

A lookup selects the windows whose start lies in its range, both ends inclusive, and returns each
window's full total. Ranges are converted to equi-joins on time buckets to avoid nested loop joins.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import or_zero
from knockwatch.functions.instants import DAY_MS, HOUR_MS, floor_to, instant_ms
from knockwatch.functions.rendering import RESULT_FIELDS, compact_json, result_columns
from knockwatch.operators import scan
from knockwatch.operators.events import filter_accepted
from knockwatch.operators.joins import skew_join, broadcast_if_small, prefilter
from knockwatch.operators.windows import WINDOW_KEY, Tumbling, total_aggregates
from knockwatch.session import materialize

PAGE_ROWS = 100
# Above this count, the requested buckets may be too large to broadcast, so the totals are prefiltered by key hash.
_MANY_BUCKETS = 100_000
_ERA_MS = 1024 * DAY_MS


class StoredTotals(Protocol):
    """A table of totals partitioned by day, so that lookups can skip most of the data."""

    def days(self) -> list[int]:
        """Return the start of each day that has totals."""

    def around(self, df: DataFrame) -> DataFrame:
        """Read the totals for each day in ``df``, limited to that day's ``window_start_ms`` range in ``df``."""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``from_ms``, ``to_ms`` and a validation ``status``.

    ``status`` is ``ok``, ``unknown_endpoint``, ``missing_username``, ``bad_from`` or ``bad_to``.
    A reversed range is treated as empty, not as an error.
    """
    status = (
        F.when(~F.col("endpoint").isin("user", "all"), "unknown_endpoint")
        .when(
            (F.col("endpoint") == "user") & F.col("username").isNull(),
            "missing_username",
        )
        .when(F.col("from_ms").isNull(), "bad_from")
        .when(F.col("to_ms").isNull(), "bad_to")
        .otherwise("ok")
    )
    bounds = {"from_ms": instant_ms("from_time"), "to_ms": instant_ms("to_time")}
    return requests.distinct().withColumns(bounds).withColumn("status", status)


def answer_user_lookups(
    totals: DataFrame | StoredTotals, requests: DataFrame
) -> DataFrame:
    """Answer the single-user lookups in the validated ``requests``, with one row per request and window."""
    return _as_answers(
        _join_totals_in_range(
            totals, _valid_requests(requests, "user"), ["username"], HOUR_MS
        )
    )


def answer_all_user_lookups(
    totals: DataFrame | StoredTotals, requests: DataFrame
) -> DataFrame:
    """Answer the all-users lookups in the validated ``requests``, with one row per request, username and window."""
    return _as_answers(
        _join_totals_in_range(
            totals, _valid_requests(requests, "all"), [], Tumbling.size_ms
        )
    )


def json_responses(totals: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each single-user lookup's ``body``: a JSON array, oldest window first, or null for an invalid request.

    The only list that is collected is the response itself: one user's windows in one range.
    """
    results = (
        answer_user_lookups(totals, requests)
        .groupBy("request_id")
        .agg(_json_array("window_start_ms").alias("found"))
    )
    body = F.when(F.col("status") == "ok", F.coalesce("found", F.lit("[]")))
    user_requests = requests.where(F.col("endpoint") == "user")
    return user_requests.join(results, "request_id", "left").select(
        "request_id", body.alias("body")
    )


def json_pages(
    totals: DataFrame, requests: DataFrame, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Paginate each all-users lookup into JSON arrays of about ``page_rows`` results, each sorted by username.

    A single array for all users would be unbounded, so each window's usernames are hash-partitioned
    into ``page_count`` pages. Empty pages are omitted.
    """
    window_keys = ["request_id", "window_start_ms"]
    answers = materialize(answer_all_user_lookups(totals, requests))
    page_counts = answers.groupBy(*window_keys).agg(
        F.ceil(F.count("*") / page_rows).alias("page_count")
    )
    page = F.conv(F.substring(F.md5("username"), 1, 12), 16, 10).cast("long") % F.col(
        "page_count"
    )
    pages = skew_join(answers, page_counts, window_keys).groupBy(
        *window_keys, page.alias("page"), "page_count"
    )
    return pages.agg(_json_array("username").alias("body"))


def point_in_time_answers(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each single-user lookup's results as of ``asked_at``, along with each window's ``final_total``.

    Most windows are complete or not yet started at request time, so their totals are sufficient.
    Individual events are needed only for windows that were still receiving events at that time.
    """
    events = events.withColumn("received_ms", F.unix_millis("received_at"))
    arrival_bounds = [
        F.min("received_ms").alias("begun_ms"),
        F.max("received_ms").alias("complete_ms"),
    ]
    totals = materialize(
        events.groupBy(*WINDOW_KEY)
        .agg(*total_aggregates(), *arrival_bounds)
        .drop("timestamp", "seq")
    )
    visible = materialize(
        _join_totals_in_range(
            totals, _valid_requests(requests, "user"), ["username"], HOUR_MS
        )
        .withColumn("asked_ms", F.unix_millis("asked_at"))
        .where("asked_ms >= begun_ms")
        .select(
            "request_id",
            *WINDOW_KEY,
            "asked_ms",
            "complete_ms",
            "loginattempt",
            "ipadress",
        )
    ).withColumn("final_total", F.col("loginattempt"))

    as_of_keys = [*WINDOW_KEY, "asked_ms"]
    incomplete = visible.where("asked_ms < complete_ms").drop(
        "loginattempt", "ipadress"
    )
    partial_totals = skew_join(
        incomplete, _totals_as_of(events, incomplete.select(*as_of_keys)), as_of_keys
    )
    answers = visible.where("asked_ms >= complete_ms").unionByName(partial_totals)
    return answers.select(
        "request_id", "window_start_ms", *result_columns(), "final_total"
    )


def exact_range_totals(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``event_count`` and ``attempts`` over the exact range of each valid request.

    Each is the difference of two cumulative sums, so the cost does not grow with the length or the
    overlap of the ranges.
    """
    valid_requests = filter_accepted(requests)
    bounds = F.array(
        F.struct((F.col("from_ms") - 1).alias("event_ms"), F.lit(-1).alias("sign")),
        F.struct(F.col("to_ms").alias("event_ms"), F.lit(1).alias("sign")),
    )
    scope = _scope_key(everyone=F.col("endpoint") == "all")
    query_points = materialize(
        valid_requests.where("from_ms <= to_ms").select(
            "request_id", scope, F.inline(bounds)
        )
    )
    sums = (
        skew_join(
            query_points,
            _cumulative_sums_at(events, query_points),
            ["scope", "event_ms"],
        )
        .groupBy("request_id")
        .agg(
            F.sum(F.col("sign") * F.col("event_count")).alias("event_count"),
            F.sum(F.col("sign") * F.col("attempts")).alias("attempts"),
        )
    )
    return valid_requests.join(sums, "request_id", "left").select(
        "request_id", or_zero("event_count"), or_zero("attempts")
    )


def _valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    return filter_accepted(requests).where(F.col("endpoint") == endpoint)


def _as_answers(matches: DataFrame) -> DataFrame:
    return matches.select(
        "request_id", "username", "window_start_ms", *result_columns()
    )


def _json_array(order: str) -> Column:
    items = F.sort_array(
        F.collect_list(F.struct(order, compact_json(*RESULT_FIELDS).alias("text")))
    )
    return F.concat(F.lit("["), F.array_join(items["text"], ","), F.lit("]"))


def _join_totals_in_range(
    totals: DataFrame | StoredTotals,
    requests: DataFrame,
    keys: list[str],
    bucket_ms: int,
) -> DataFrame:
    """Join each request on ``keys`` to the totals whose window starts in its range.

    ``bucket_ms`` must divide a day evenly. Each range is first restricted to the days that have
    totals, so even an all-time request is exploded into buckets for those days only.
    """
    from_ms = F.col("from_ms")
    to_ms = F.col("to_ms")
    day = F.col("day_ms")
    is_stored = not isinstance(totals, DataFrame)
    if is_stored:
        day_starts = totals.days()
        days = requests.sparkSession.range(1).select(
            F.explode(F.lit(day_starts).cast("array<long>")).alias("day_ms")
        )
    else:
        days = materialize(
            totals.select(
                floor_to("window_start_ms", DAY_MS).alias("day_ms")
            ).distinct()
        )
    calendar = broadcast_if_small(
        days.withColumn("era", floor_to(day, _ERA_MS)),
        len(day_starts) if is_stored else None,
    )
    eras = F.explode(F.sequence(floor_to(from_ms, _ERA_MS), to_ms, F.lit(_ERA_MS)))
    request_days = (
        requests.where(from_ms <= to_ms).withColumn("era", eras).join(calendar, "era")
    )
    buckets = F.sequence(
        floor_to(F.greatest(from_ms, day), bucket_ms),
        F.least(to_ms, day + DAY_MS - 1),
        F.lit(bucket_ms),
    )
    exploded = request_days.where(
        day.between(floor_to(from_ms, DAY_MS), to_ms)
    ).withColumn("bucket", F.explode(buckets))
    request_buckets = materialize(
        exploded.select("request_id", "asked_at", from_ms, to_ms, "bucket", *keys)
    )

    if is_stored:
        bounds = F.array(
            F.greatest(from_ms, "bucket"),
            F.least(to_ms, F.col("bucket") + bucket_ms - 1),
        )
        totals = totals.around(
            request_buckets.select(F.explode(bounds).alias("window_start_ms"))
        )
    bucketed = totals.withColumn("bucket", floor_to("window_start_ms", bucket_ms))
    if request_buckets.count() > _MANY_BUCKETS:
        bucketed = prefilter(bucketed, request_buckets, ["bucket", *keys])
    return skew_join(bucketed, request_buckets, ["bucket", *keys]).where(
        F.col("window_start_ms").between(from_ms, to_ms)
    )


def _totals_as_of(events: DataFrame, query_points: DataFrame) -> DataFrame:
    """Compute the total and IP address per username and window as of each ``asked_ms`` in ``query_points``."""
    relevant_events = prefilter(events, query_points, WINDOW_KEY)
    timeline = relevant_events.withColumnRenamed("received_ms", "asked_ms").unionByName(
        query_points, allowMissingColumns=True
    )
    increments = timeline.groupBy(*WINDOW_KEY, "asked_ms").agg(
        F.coalesce(F.sum("loginattempt"), F.lit(0)).alias("added"),
        F.max(F.struct("seq", "ipadress")).alias("last"),
    )
    cumulative = scan.with_prefix_aggregates(
        increments,
        keys=WINDOW_KEY,
        block=floor_to("asked_ms", HOUR_MS),
        order=["asked_ms"],
        added_before=scan.total(F.col("added")),
        last_before=scan.max_fold(F.col("last")),
    )
    return cumulative.select(
        *WINDOW_KEY,
        "asked_ms",
        (F.col("added_before") + F.col("added")).alias("loginattempt"),
        F.greatest("last_before", "last")["ipadress"].alias("ipadress"),
    )


def _scope_key(everyone: Column) -> Column:
    """Build the grouping key for one user or all users. The prefix stops any username from colliding with ``all``."""
    return (
        F.when(everyone, "all")
        .otherwise(F.concat(F.lit("user "), "username"))
        .alias("scope")
    )


def _cumulative_sums_at(events: DataFrame, query_points: DataFrame) -> DataFrame:
    """Sum ``event_count`` and ``attempts`` per ``scope`` up to and including each ``event_ms`` in ``query_points``."""
    user_events = events.select(
        _scope_key(everyone=F.lit(False)), "event_ms", "loginattempt"
    )
    global_events = events.select(
        _scope_key(everyone=F.lit(True)), "event_ms", "loginattempt"
    )
    relevant_events = prefilter(user_events, query_points, ["scope"]).unionByName(
        global_events
    )
    timeline = relevant_events.unionByName(
        query_points.select("scope", "event_ms"), allowMissingColumns=True
    )
    increments = timeline.groupBy("event_ms", "scope").agg(
        F.count("loginattempt").alias("events"),
        F.sum(or_zero("loginattempt")).alias("weight"),
    )
    cumulative = scan.with_prefix_aggregates(
        increments,
        keys=["scope"],
        block=floor_to("event_ms", HOUR_MS),
        order=["event_ms"],
        earlier_events=scan.total(F.col("events")),
        earlier_weight=scan.total(F.col("weight")),
    )
    return cumulative.select(
        "scope",
        "event_ms",
        (F.col("earlier_events") + F.col("events")).alias("event_count"),
        (F.col("earlier_weight") + F.col("weight")).alias("attempts"),
    )
