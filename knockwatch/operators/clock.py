"""Stream time, late event detection and window closing, with per-event precision.

Each shard tracks its own stream time: the maximum event time it has received. A window closes in a
shard when stream time reaches the window's end plus the grace period, and events that arrive for it
afterwards are late. Neither wall-clock time nor the end of the input closes a window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.instants import floor_to
from knockwatch.operators import scan
from knockwatch.operators.joins import skew_join
from knockwatch.operators.windows import (
    WINDOW_KEY,
    Tumbling,
    total_aggregates,
    tumbling_totals,
)
from knockwatch.session import materialize

SHARD_WINDOW_KEY = ("window_start_ms", "shard")
_WINDOWS_PER_BLOCK = 2**14
# Up to this many windows fit in one block, as in a micro-batch. Splitting them would only add two shuffles and a join.
_FEW_WINDOWS = scan.ROWS_PER_BLOCK


def find_window_closing_events(
    events: DataFrame, windows: Tumbling, closing_event: Column
) -> DataFrame:
    """Return ``last_seq`` and the closing event (``closer``, null if still open) per shard and non-empty window.

    ``closing_event`` describes an event and must sort in ``seq`` order. Each event is a candidate for the
    latest window that its event time closes. A window's closing event is the earliest candidate for it or
    any later window. This avoids sorting events, and the result scales with the time range, not event volume.
    """
    latest_closed_start = (
        windows.start(F.col("event_ms") - windows.grace_ms) - windows.size_ms
    )
    member = F.struct(
        windows.start().alias("window_start_ms"),
        F.col("seq"),
        F.lit(None).alias("nominee"),
    )
    candidate = F.struct(
        latest_closed_start.alias("window_start_ms"),
        F.lit(None).alias("seq"),
        closing_event.alias("nominee"),
    )
    per_window = materialize(
        events.select("shard", F.inline(F.array(member, candidate)))
        .groupBy(*SHARD_WINDOW_KEY)
        .agg(F.max("seq").alias("last_seq"), F.min("nominee").alias("nominee"))
    )
    newest_first = -F.col("window_start_ms")
    block = floor_to(newest_first, windows.size_ms * _WINDOWS_PER_BLOCK)
    needs_split = F.lit(per_window.count() > _FEW_WINDOWS)
    min_candidate = scan.min_fold(F.col("nominee"))
    scanned = scan.with_prefix_aggregates(
        per_window, ["shard"], block, [newest_first], needs_split, later=min_candidate
    )
    return scanned.where(F.col("last_seq").isNotNull()).select(
        *SHARD_WINDOW_KEY, "last_seq", F.least("nominee", "later").alias("closer")
    )


def with_lateness(
    events: DataFrame,
    windows: Tumbling = Tumbling(),
    initial_stream_times: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_start_ms`` and ``late`` to every event.

    ``initial_stream_times`` holds each shard's ``seq`` and ``event_ms`` from before these events arrived.
    """
    event_times = events.select("shard", "seq", "event_ms")
    if initial_stream_times is not None:
        event_times = event_times.unionByName(initial_stream_times)
    windows_with_late_events = find_window_closing_events(
        event_times, windows, F.col("seq")
    ).where(F.col("last_seq") > F.col("closer"))
    joined = skew_join(
        windows.assign(events),
        materialize(windows_with_late_events.drop("last_seq")),
        SHARD_WINDOW_KEY,
        "left",
    )
    return joined.withColumn(
        "late", F.coalesce(F.col("seq") > F.col("closer"), F.lit(False))
    ).drop("closer")


def drop_late(
    events: DataFrame,
    windows: Tumbling = Tumbling(),
    initial_stream_times: DataFrame | None = None,
) -> DataFrame:
    """Keep the events that arrived while their window was open, and add ``window_start_ms``."""
    return (
        with_lateness(events, windows, initial_stream_times)
        .where(~F.col("late"))
        .drop("late")
    )


def live_totals(events: DataFrame, windows: Tumbling = Tumbling()) -> DataFrame:
    """Aggregate on-time events per username and window, open or closed, matching the streaming job's totals."""
    return tumbling_totals(drop_late(events, windows), windows)


def final_totals(events: DataFrame, windows: Tumbling = Tumbling()) -> DataFrame:
    """Compute the totals that the streaming job publishes: one per shard, username and closed window.

    ``closed_by_seq`` identifies the event that closed the window, and ``wait_ms`` is how long after the
    window's end that event was received.
    """
    closing_event = F.struct("seq", F.unix_millis("received_at").alias("received_ms"))
    closed_windows = (
        find_window_closing_events(events, windows, closing_event)
        .where(F.col("closer").isNotNull())
        .select(
            *SHARD_WINDOW_KEY,
            F.col("closer.seq").alias("closed_by_seq"),
            (F.col("closer.received_ms") - windows.end()).alias("wait_ms"),
        )
    )
    on_time_events = skew_join(
        windows.assign(events), materialize(closed_windows), SHARD_WINDOW_KEY
    ).where("seq < closed_by_seq")
    closing_aggregates = [
        F.max(name).alias(name) for name in ("closed_by_seq", "wait_ms")
    ]
    return on_time_events.groupBy(*WINDOW_KEY, "shard").agg(
        *total_aggregates(), *closing_aggregates
    )


def with_stream_time(df: DataFrame, partitioner: scan.LogPartitioner) -> DataFrame:
    """Add ``stream_time_ms``: the shard's stream time just before the row arrived, null before its first event."""
    return partitioner.with_earlier(
        df, ["shard"], stream_time_ms=scan.max_fold(F.col("event_ms"))
    )
