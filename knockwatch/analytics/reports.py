"""Historical reports for dashboards, investigations and threshold tuning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import or_zero, top_by
from knockwatch.functions.identities import subnet
from knockwatch.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, utc_date
from knockwatch.operators.events import filter_has_address
from knockwatch.operators.windows import (
    Tumbling,
    last_by_seq,
    span_aggregates,
    with_trailing_sums,
)
from knockwatch.session import materialize
from knockwatch.sources.tables import Layout, Table

CANDIDATE_THRESHOLDS = (3, 5, 10, 20, 50)
GRAINS_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
ROLLUPS = Layout(
    "grain string, username string, period_start_ms bigint, attempts bigint, window_count bigint, "
    "peak_total bigint, ipadress string",
    time="period_start_ms",
    folders=("grain",),
)


def sweep_thresholds(
    totals: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the windows and usernames that each candidate threshold would flag per day."""
    per_user = totals.groupBy(
        utc_date("window_start_ms").alias("event_date"), "username"
    ).agg(
        F.count("*").alias("windows"),
        *[
            F.count_if(F.col("loginattempt") >= threshold).alias(f"flagged_{threshold}")
            for threshold in thresholds
        ],
    )
    threshold_metrics = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.sum("windows").alias("window_count"),
            F.sum(f"flagged_{threshold}").alias("flagged_windows"),
            F.count_if(F.col(f"flagged_{threshold}") > 0).alias("flagged_users"),
        )
        for threshold in thresholds
    ]
    per_day = per_user.groupBy("event_date").agg(
        F.array(*threshold_metrics).alias("effects")
    )
    return per_day.select("event_date", F.inline("effects"))


def daily_top_users(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` usernames by attempts, with their peak window and last IP address."""
    daily = totals.groupBy(
        "username", utc_date("window_start_ms").alias("event_date")
    ).agg(
        F.sum("loginattempt").alias("attempts"),
        F.max("loginattempt").alias("peak_total"),
        top_by("window_start_ms", "loginattempt").alias("peak_start_ms"),
        last_by_seq("ipadress"),
    )
    # Spark applies the limit within each task before the shuffle, so no task receives all of a day's users.
    rank = F.row_number().over(
        Window.partitionBy("event_date").orderBy(F.desc("attempts"), "username")
    )
    return (
        daily.withColumn("place", rank)
        .where(F.col("place") <= top_n)
        .select(
            "event_date",
            "place",
            "username",
            "attempts",
            "peak_total",
            "peak_start_ms",
            "ipadress",
        )
    )


def store_rollups(totals: DataFrame, location: str) -> Table:
    """Overwrite the table at ``location`` with minute, hour and day rollups, each built from the next finer grain."""
    rollup = totals.withColumns(
        {
            "period_start_ms": F.col("window_start_ms"),
            "attempts": F.col("loginattempt"),
            "peak_total": F.col("loginattempt"),
            "window_count": F.lit(1),
        }
    )
    rollups = []
    for grain, grain_ms in GRAINS_MS.items():
        rollup = (
            rollup.groupBy(
                floor_to("period_start_ms", grain_ms).alias("period_start_ms"),
                "username",
            )
            .agg(
                F.sum("attempts").alias("attempts"),
                F.sum("window_count").alias("window_count"),
                F.max("peak_total").alias("peak_total"),
                F.max(F.struct("seq", "ipadress")).alias("last"),
            )
            .select("*", "last.*")
        )
        rollups.append(rollup.withColumn("grain", F.lit(grain)))
    table = Table(totals.sparkSession, location, ROLLUPS)
    table.replace(reduce(DataFrame.union, rollups))
    return table


def build_minute_timeline(events: DataFrame) -> DataFrame:
    """Return zero-filled per-minute counts for each day with events, plus the previous hour's mean event count."""
    counts = materialize(
        events.groupBy(floor_to("event_ms", MINUTE_MS).alias("minute_start_ms")).agg(
            F.count("*").alias("event_count"),
            F.sum("loginattempt").alias("attempts"),
            F.count_distinct("username").alias("user_count"),
        )
    )
    day = F.col("day_ms")
    days = counts.select(floor_to("minute_start_ms", DAY_MS).alias("day_ms")).distinct()
    spine = days.select(
        F.explode(F.sequence(day, day + DAY_MS - 1, F.lit(MINUTE_MS))).alias(
            "minute_start_ms"
        )
    )
    minutes = spine.join(counts, "minute_start_ms", "left").select(
        "minute_start_ms", *map(or_zero, counts.columns[1:])
    )
    trailing_sums = with_trailing_sums(
        minutes, [], "minute_start_ms", HOUR_MS, through="event_count"
    )
    previous_mean = (F.col("through") - F.col("event_count")) / (HOUR_MS // MINUTE_MS)
    return trailing_sums.select(
        *minutes.columns, previous_mean.alias("previous_hour_mean")
    )


def aggregate_daily_subnets(events: DataFrame) -> DataFrame:
    """Aggregate failed logins by day and IPv4 /24 subnet, with distinct address and username counts."""
    per_address_user = events.groupBy(
        utc_date("event_ms").alias("event_date"), "ipadress", "username"
    ).agg(F.count("*").alias("events"), F.sum("loginattempt").alias("attempts"))
    return per_address_user.groupBy(
        "event_date", subnet("ipadress").alias("subnet")
    ).agg(
        F.sum("events").alias("event_count"),
        F.sum("attempts").alias("attempts"),
        F.count_distinct("ipadress").alias("address_count"),
        F.count_distinct("username").alias("user_count"),
    )


def profile_addresses(events: DataFrame, windows: Tumbling = Tumbling()) -> DataFrame:
    """Summarize each IP address: volume, distinct users, active period, peak window total and most targeted user."""
    events = filter_has_address(events)
    target_stats = (
        events.groupBy("ipadress", "username")
        .agg(*span_aggregates())
        .groupBy("ipadress")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count("*").alias("user_count"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            top_by("username", "event_count").alias("top_username"),
        )
    )
    per_window = (
        windows.assign(events)
        .groupBy("ipadress", "window_start_ms")
        .agg(F.sum("loginattempt").alias("total"))
    )
    activity_stats = per_window.groupBy("ipadress").agg(
        F.sum("total").alias("attempts"),
        F.max("total").alias("peak_total"),
        F.count_distinct(utc_date("window_start_ms")).alias("active_days"),
    )
    return target_stats.join(activity_stats, "ipadress").select(
        "ipadress",
        "event_count",
        "attempts",
        "user_count",
        "first_ms",
        "last_ms",
        "active_days",
        "peak_total",
        "top_username",
    )
