"""Data quality reports for the feed: late arrivals, clock skew, duplicates and username variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import or_zero, sum_if, top_by
from knockwatch.functions.identities import normalise_username
from knockwatch.functions.instants import HOUR_MS, floor_to
from knockwatch.operators.clock import with_stream_time
from knockwatch.operators.events import validate_records, to_events
from knockwatch.operators.joins import skew_join
from knockwatch.operators.scan import LogPartitioner
from knockwatch.operators.windows import WINDOW_KEY, Tumbling
from knockwatch.schemas import RECORD_FIELDS
from knockwatch.session import materialize

CANDIDATE_GRACES_MS = (0, 5, 500, 5_000, 60_000, 3_600_000)
CLOCK_TOLERANCE_MS = 1_000


def find_late_arrivals(logins: DataFrame, windows: Tumbling = Tumbling()) -> DataFrame:
    """Return the late events that the streaming job drops, with their stream time on arrival and their lateness."""
    events = windows.assign(with_stream_time(to_events(logins), LogPartitioner(logins)))
    lateness_ms = F.col("stream_time_ms") - windows.closing_time()
    return events.where(lateness_ms >= 0).select(
        "seq",
        "shard",
        "username",
        "loginattempt",
        "event_ms",
        "window_start_ms",
        "stream_time_ms",
        lateness_ms.alias("overdue_ms"),
    )


def sweep_grace_periods(
    logins: DataFrame,
    grace_periods_ms: Sequence[int] = CANDIDATE_GRACES_MS,
    windows: Tumbling = Tumbling(),
) -> DataFrame:
    """Count dropped events, dropped attempts and affected windows for each candidate grace period and shard.

    Stream time does not depend on the grace period, so all candidates are evaluated in a single pass.
    """
    events = windows.assign(with_stream_time(to_events(logins), LogPartitioner(logins)))
    lag_ms = F.col("stream_time_ms") - windows.end()
    # Events that are on time under every grace period collapse into one group per shard before the shuffle.
    late_window_key = F.when(lag_ms >= min(grace_periods_ms), F.struct(*WINDOW_KEY))
    per_window = events.groupBy("shard", late_window_key).agg(
        F.count("*").alias("events"),
        *[
            F.count_if(lag_ms >= grace).alias(f"late_{grace}")
            for grace in grace_periods_ms
        ],
        *[
            sum_if(lag_ms >= grace, "loginattempt").alias(f"attempts_{grace}")
            for grace in grace_periods_ms
        ],
    )
    drop_stats = [
        F.struct(
            F.lit(grace).cast("long").alias("grace_ms"),
            F.sum("events").alias("event_count"),
            F.sum(f"late_{grace}").alias("late_count"),
            F.sum(f"attempts_{grace}").alias("late_attempts"),
            F.count_if(F.col(f"late_{grace}") > 0).alias("affected_windows"),
        )
        for grace in grace_periods_ms
    ]
    per_grace = (
        per_window.groupBy("shard")
        .agg(F.array(*drop_stats).alias("losses"))
        .select("shard", F.inline("losses"))
    )
    return per_grace.select(
        "grace_ms",
        "shard",
        "event_count",
        "late_count",
        "late_attempts",
        "affected_windows",
    )


def detect_clock_skew(
    logins: DataFrame,
    tolerance_ms: int = CLOCK_TOLERANCE_MS,
    windows: Tumbling = Tumbling(),
) -> DataFrame:
    """Find events timestamped more than ``tolerance_ms`` after their arrival, and count the drops each one caused.

    A drop is attributed to the event that advanced the shard's stream time to its value when the late event arrived.
    """
    events = windows.assign(with_stream_time(to_events(logins), LogPartitioner(logins)))
    stream_time = F.col("stream_time_ms")
    event_time = F.col("event_ms")
    is_late = stream_time >= windows.closing_time()
    is_future_dated = F.col("lead_ms") > tolerance_ms
    flagged = events.withColumn(
        "lead_ms", event_time - F.unix_millis("received_at")
    ).where(is_late | is_future_dated)
    flagged = materialize(
        flagged.drop("received_at", "record_key", "loginattempt", "timestamp")
    )
    drop_stats = (
        flagged.where(is_late)
        .groupBy("shard", stream_time.alias("advanced_to"))
        .agg(
            F.count("*").alias("late_count"),
            F.count_distinct("username").alias("affected_users"),
        )
    )
    future_events = flagged.where(is_future_dated).withColumn(
        "advanced_to",
        F.when(stream_time.isNull() | (event_time > stream_time), event_time),
    )
    return skew_join(
        future_events, drop_stats, ["shard", "advanced_to"], "left"
    ).select(
        "seq",
        "shard",
        "username",
        "ipadress",
        "lead_ms",
        or_zero("late_count"),
        or_zero("affected_users"),
    )


def summarise_feed_health(
    logins: DataFrame, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Report total, invalid, out-of-order and late row counts and final stream time per shard and arrival hour."""
    valid_event_time = F.when(F.col("status") == "ok", F.col("event_ms"))
    validated = validate_records(logins).withColumn("event_ms", valid_event_time)
    records = windows.assign(with_stream_time(validated, LogPartitioner(logins)))
    stream_time = F.col("stream_time_ms")
    hourly_stats = records.groupBy(
        "shard", floor_to(F.unix_millis("received_at"), HOUR_MS).alias("hour_start_ms")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("event_ms").isNull()).alias("unusable_count"),
        F.count_if(F.col("event_ms") < stream_time).alias("out_of_order_count"),
        F.count_if(windows.closing_time() <= stream_time).alias("late_count"),
        F.max("event_ms").alias("stream_time_ms"),
    )
    # After aggregation each shard has one row per hour, so a plain window function is cheap enough.
    return hourly_stats.withColumn(
        "stream_time_ms",
        F.max(stream_time).over(Window.partitionBy("shard").orderBy("hour_start_ms")),
    )


def find_windows_with_duplicates(
    events: DataFrame, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Return windows that contain duplicate records, with their totals before and after deduplication."""
    record_counts = (
        windows.assign(events)
        .groupBy("window_start_ms", *RECORD_FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    totals = record_counts.groupBy("username", "window_start_ms").agg(
        F.sum(F.col("copies") - 1).alias("extra_copies"),
        F.sum(F.col("copies") * F.col("loginattempt")).alias("counted_total"),
        F.sum("loginattempt").alias("distinct_total"),
    )
    return totals.where(F.col("extra_copies") > 0)


def measure_shard_skew(events: DataFrame) -> DataFrame:
    """Measure the data skew from sharding by username, and count usernames that appear in multiple shards."""
    event_counts = materialize(
        events.groupBy("shard", "username").agg(F.count("*").alias("events"))
    )
    shards_per_user = event_counts.groupBy("username").agg(F.count("*").alias("shards"))
    return (
        skew_join(event_counts, shards_per_user, ["username"])
        .groupBy("shard")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("user_count"),
            F.count_if(F.col("shards") > 1).alias("shared_users"),
            top_by("username", "events").alias("top_username"),
            F.max("events").alias("top_user_events"),
        )
    )


def find_cross_shard_windows(accepted_events: DataFrame) -> DataFrame:
    """Find windows whose events span multiple shards, each of which emits only a partial total."""
    partial_totals = accepted_events.groupBy(*WINDOW_KEY, "shard").agg(
        F.sum("loginattempt").alias("part")
    )
    per_window = partial_totals.groupBy("username", "window_start_ms").agg(
        F.count("*").alias("shard_count"),
        F.sum("part").alias("whole_total"),
        F.max("part").alias("largest_part"),
    )
    return per_window.where(F.col("shard_count") > 1)


def find_username_variants(events: DataFrame) -> DataFrame:
    """Find accounts whose failures are split across usernames that differ only in case or surrounding whitespace."""
    variants = events.groupBy("username").agg(
        F.count("*").alias("events"), F.sum("loginattempt").alias("attempts")
    )
    accounts = variants.groupBy(
        normalise_username("username").alias("folded_name")
    ).agg(
        F.count("*").alias("spellings"),
        F.sum("events").alias("event_count"),
        F.sum("attempts").alias("attempts"),
        top_by("username", "events").alias("main_spelling"),
        F.max("events").alias("main_event_count"),
    )
    return accounts.where(F.col("spellings") > 1)
