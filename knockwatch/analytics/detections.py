"""Detect attack patterns that are not visible in a single window's total."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import or_zero, sum_if, top_by
from knockwatch.functions.instants import HOUR_MS, floor_to, utc_date
from knockwatch.operators.events import filter_has_address
from knockwatch.operators.joins import broadcast_if_small
from knockwatch.operators.runs import merge_runs
from knockwatch.operators.windows import (
    WINDOW_KEY,
    Tumbling,
    last_by_seq,
    millisecond_totals,
    span_aggregates,
    with_trailing_sums,
)
from knockwatch.session import materialize

WINDOW_THRESHOLD = 5


def detect_incidents(
    totals: DataFrame, threshold: int = WINDOW_THRESHOLD, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Merge each username's consecutive windows with a total of at least ``threshold`` into incidents."""
    total = F.col("loginattempt")
    flagged = totals.where(total >= threshold).withColumns(
        {
            "first_ms": F.col("window_start_ms"),
            "last_ms": windows.end(),
            "window_count": F.lit(1),
            "attempts": total,
            "peak_total": total,
        }
    )
    aggregates = [
        F.sum("window_count").alias("window_count"),
        F.sum("attempts").alias("attempts"),
        F.max("peak_total").alias("peak_total"),
        last_by_seq("ipadress"),
        F.max("seq").alias("seq"),
    ]
    incidents = merge_runs(flagged, "username", windows.size_ms, 0, aggregates)
    return incidents.withColumnsRenamed(
        {"first_ms": "start_ms", "last_ms": "end_ms"}
    ).drop("seq")


def detect_cross_window_bursts(
    events: DataFrame, threshold: int = WINDOW_THRESHOLD, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Find bursts that reach ``threshold`` within one window length, but in neither tumbling window they span."""
    trailing_totals = with_trailing_sums(
        millisecond_totals(events),
        ["username"],
        "event_ms",
        windows.size_ms - 1,
        trailing="loginattempt",
    )
    totals = (
        windows.assign(trailing_totals)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("loginattempt").alias("window_total"),
            F.max("trailing").alias("peak_trailing"),
        )
    )
    two_window_totals = with_trailing_sums(
        totals, ["username"], "window_start_ms", windows.size_ms, both="window_total"
    )
    candidates = two_window_totals.withColumn(
        "previous_total", F.col("both") - F.col("window_total")
    )
    is_split_burst = (F.col("peak_trailing") >= threshold) & (
        F.greatest("window_total", "previous_total") < threshold
    )
    return candidates.where(is_split_burst).select(
        "username", "window_start_ms", "previous_total", "window_total", "peak_trailing"
    )


def detect_distributed_attacks(events: DataFrame, min_addresses: int = 5) -> DataFrame:
    """Find usernames targeted from at least ``min_addresses`` addresses within a clock hour."""
    hour = floor_to("event_ms", HOUR_MS).alias("hour_start_ms")
    per_address = (
        filter_has_address(events)
        .groupBy("username", hour, "ipadress")
        .agg(F.count("*").alias("events"), F.sum("loginattempt").alias("attempts"))
    )
    per_hour = per_address.groupBy("username", "hour_start_ms").agg(
        F.count("*").alias("address_count"),
        F.sum("events").alias("event_count"),
        F.sum("attempts").alias("attempts"),
        top_by("ipadress", "events").alias("top_address"),
        F.max("events").alias("top_address_events"),
    )
    return per_hour.where(F.col("address_count") >= min_addresses)


def detect_slow_brute_force(
    events: DataFrame,
    min_hours: int = 10,
    threshold: int = WINDOW_THRESHOLD,
    windows: Tumbling = Tumbling(),
) -> DataFrame:
    """Find address-username pairs active in at least ``min_hours`` clock hours, with every window below ``threshold``."""
    if HOUR_MS % windows.size_ms:
        raise ValueError("The window size must divide an hour")
    per_window = (
        windows.assign(filter_has_address(events))
        .groupBy("username", "ipadress", "window_start_ms")
        .agg(F.sum("loginattempt").alias("total"), *span_aggregates())
    )
    pair_stats = per_window.groupBy("username", "ipadress").agg(
        F.count_distinct(floor_to("window_start_ms", HOUR_MS)).alias("active_hours"),
        F.max("total").alias("peak_total"),
        F.sum("total").alias("attempts"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    return pair_stats.where(
        (F.col("active_hours") >= min_hours) & (F.col("peak_total") < threshold)
    )


def detect_regular_intervals(
    events: DataFrame, min_gaps: int = 10, min_regular_ratio: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find days on which most gaps between an address's failures are within 10% of the median gap.

    Gaps are computed per hour, and only the hourly histograms are combined. The gaps within an hour
    sum to less than an hour, so each histogram has fewer than 2,700 distinct values regardless of volume.
    """
    event_times = filter_has_address(events).select("event_ms", "ipadress").distinct()
    event_times = event_times.withColumn("hour", floor_to("event_ms", HOUR_MS))
    gap, median = F.col("gap"), F.col("median_gap_ms")
    previous_ms = F.lag("event_ms").over(
        Window.partitionBy("hour", "ipadress").orderBy("event_ms")
    )
    histograms = (
        event_times.withColumn("gap", F.col("event_ms") - previous_ms)
        .groupBy("hour", "ipadress", gap)
        .agg(F.count("*").alias("count"), F.max("event_ms").alias("last_ms"))
    )
    # A null gap marks an hour's first event; measure it from the last event in the day's earlier hours.
    day_window = Window.partitionBy("ipadress", "event_date")
    cross_hour_gap = F.col("last_ms") - F.lag("last_ms").over(
        day_window.orderBy("last_ms")
    )
    gaps = histograms.withColumn("event_date", utc_date("hour")).withColumn(
        "gap", F.coalesce(gap, cross_hour_gap)
    )
    gap_counts = gaps.where(gap.isNotNull()).withColumn(
        "gap_count", F.sum("count").over(day_window)
    )
    cumulative = gap_counts.where(F.col("gap_count") >= min_gaps).withColumn(
        "at_most", F.sum("count").over(day_window.orderBy(gap))
    )
    upper_half = F.when(F.col("at_most") * 2 >= F.col("gap_count"), gap)
    daily_stats = (
        cumulative.withColumn("median_gap_ms", F.min(upper_half).over(day_window))
        .groupBy("ipadress", "event_date", "gap_count", median)
        .agg(sum_if(F.abs(gap - median) * 10 <= median, "count").alias("steady_gaps"))
    )
    is_regular = (
        F.col("steady_gaps") * min_regular_ratio.denominator
        >= F.col("gap_count") * min_regular_ratio.numerator
    )
    return daily_stats.where(is_regular)


def detect_daily_spikes(
    events: DataFrame, min_events: int = 10, factor: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find days on which a username's event count exceeds ``factor`` times its mean over the prior ``lookback_days``.

    Days with no events in the entire feed are treated as outages and excluded from the mean.
    """
    daily_counts = materialize(
        events.groupBy("username", utc_date("event_ms").alias("event_date")).agg(
            F.count("*").alias("event_count")
        )
    )
    following_dates = F.explode(
        F.sequence(F.date_add("event_date", 1), F.date_add("event_date", lookback_days))
    )
    baselines = (
        daily_counts.select("event_date")
        .distinct()
        .select(following_dates.alias("event_date"))
        .groupBy("event_date")
        .agg(F.count("*").cast("int").alias("baseline_days"))
    )
    # Window partitions stay small: one row per day, regardless of the username's event count.
    lookback_window = (
        Window.partitionBy("username")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily_counts.withColumn(
        "earlier", F.sum("event_count").over(lookback_window)
    )
    with_baseline = with_baseline.join(broadcast_if_small(baselines), "event_date")
    count = F.col("event_count")
    baseline_days = F.col("baseline_days")
    baseline_total = or_zero("earlier")
    return with_baseline.where(
        (count >= min_events) & (count * baseline_days > baseline_total * factor)
    ).select(
        "username",
        "event_date",
        "event_count",
        "baseline_days",
        (baseline_total / baseline_days).alias("baseline_mean"),
    )
