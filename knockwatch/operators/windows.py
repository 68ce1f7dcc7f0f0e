"""Aggregations over tumbling, hopping, session and sliding event-time windows.

A total is the 64-bit sum of the events' ``loginattempt`` values. Its IP address and timestamp string
come from the last event in arrival order, which may not have the latest event time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.instants import floor_to
from knockwatch.operators import scan
from knockwatch.operators.joins import skew_join
from knockwatch.operators.runs import merge_runs

GRACE_MS = 5
SESSION_GAP_MS = 5_000
SLIDING_SPAN_MS = 5_000
WINDOW_KEY = ("window_start_ms", "username")
_SPANS_PER_BUCKET = 64


@dataclass(frozen=True)
class Tumbling:
    """Epoch-aligned, end-exclusive windows that accept events until ``grace_ms`` past their end."""

    size_ms: int = 10_000
    grace_ms: int = GRACE_MS

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.grace_ms < 0:
            raise ValueError(
                "A window needs a positive size and a grace that is not negative"
            )

    def start(self, time_ms: Column | str = "event_ms") -> Column:
        """Return the start of the window containing ``time_ms``."""
        return floor_to(time_ms, self.size_ms)

    def assign(self, events: DataFrame) -> DataFrame:
        """Add ``window_start_ms`` to every event."""
        return events.withColumn("window_start_ms", self.start())

    def end(self) -> Column:
        """Return the end of the window starting at ``window_start_ms``."""
        return F.col("window_start_ms") + self.size_ms

    def closing_time(self) -> Column:
        """Return the stream time at which the window starting at ``window_start_ms`` closes."""
        return self.end() + self.grace_ms

    def require_closed_within(self, retention_ms: int | None) -> None:
        """Raise ``ValueError`` if the retention period could expire a window that is still open."""
        if retention_ms and retention_ms < self.size_ms + self.grace_ms:
            raise ValueError(
                "The retention must be at least the window size plus the grace"
            )


@dataclass(frozen=True)
class Hopping:
    """Windows of ``size_ms`` that start at every multiple of ``step_ms`` since the epoch."""

    size_ms: int = 5_000
    step_ms: int = 4_000

    def __post_init__(self) -> None:
        if not 0 < self.step_ms <= self.size_ms:
            raise ValueError(
                "A hopping window needs a positive step that is at most its size"
            )


def last_by_seq(col_name: str) -> Column:
    """Return an aggregate that selects the column's value from the row with the highest ``seq``."""
    return F.max_by(col_name, "seq").alias(col_name)


def total_aggregates() -> list[Column]:
    """Return the aggregates that compute a total from events. They can also roll up existing totals."""
    return [
        F.sum("loginattempt").alias("loginattempt"),
        last_by_seq("ipadress"),
        last_by_seq("timestamp"),
        F.max("seq").alias("seq"),
    ]


def span_aggregates() -> list[Column]:
    """Return the aggregates for a group's event-time range and event count."""
    return [
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        F.count("*").alias("event_count"),
    ]


def session_aggregates() -> list[Column]:
    """Return the aggregates that merge partial sessions."""
    return [
        F.sum("event_count").alias("event_count"),
        F.sum("loginattempt").alias("loginattempt"),
        last_by_seq("ipadress"),
        F.max("seq").alias("seq"),
    ]


def tumbling_totals(
    events: DataFrame, windows: Tumbling = Tumbling(), per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events by username, tumbling window and any extra grouping columns in ``per``."""
    return (
        windows.assign(events)
        .groupBy(*WINDOW_KEY, *per)
        .agg(F.count("*").alias("event_count"), *total_aggregates())
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, the timestamp column used by Spark's built-in windows and watermarks."""
    return events.withColumn("event_time", F.timestamp_millis("event_ms"))


def hopping_totals(events: DataFrame, windows: Hopping = Hopping()) -> DataFrame:
    """Aggregate by username and hopping window. ``events`` must have ``event_time`` and may be streaming."""
    window = F.window(
        "event_time",
        f"{windows.size_ms} milliseconds",
        f"{windows.step_ms} milliseconds",
    )
    totals = events.groupBy("username", window).agg(
        F.count("*").alias("event_count"), *total_aggregates()
    )
    bounds = {
        "window_start_ms": F.unix_millis("window.start"),
        "window_end_ms": F.unix_millis("window.end"),
    }
    return (
        totals.withColumns(bounds).drop("window").where(F.col("window_start_ms") >= 0)
    )


def session_totals(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Aggregate by username and session. Consecutive events in a session are at most ``gap_ms`` apart."""
    bucket_ms = gap_ms + 1
    bucket_totals = (
        events.withColumn("event_count", F.lit(1))
        .groupBy(floor_to("event_ms", bucket_ms), "username")
        .agg(
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
            *session_aggregates(),
        )
    )
    return merge_runs(
        bucket_totals, "username", bucket_ms, gap_ms, session_aggregates()
    )


def millisecond_totals(events: DataFrame) -> DataFrame:
    """Pre-aggregate event counts and attempts by username and ``event_ms`` to bound rows per unit of time."""
    return events.groupBy("event_ms", "username").agg(
        F.count("*").alias("event_count"),
        F.sum("loginattempt").alias("loginattempt"),
        F.max("seq").alias("seq"),
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span_ms: int,
    tiebreakers: Sequence[str] = (),
    **sums: str,
) -> DataFrame:
    """Add per-key rolling sums of the given columns from ``time_col - span_ms`` to ``time_col``, inclusive.

    ``df`` must have one row per key and time, or a few ordered by ``tiebreakers``, in which case each
    sum ends at the current row. Each key is partitioned into time buckets, with the tail of each bucket
    replicated into the next, so no task processes more than one bucket of a key at a time.
    """
    bucket_ms = (span_ms + 1) * _SPANS_PER_BUCKET
    buckets = F.sequence(
        floor_to(time_col, bucket_ms), F.col(time_col) + span_ms, F.lit(bucket_ms)
    )
    window = Window.partitionBy("bucket", *keys).orderBy(time_col)
    # Subtracting two cumulative sums takes linear time; Spark would recompute a sliding frame for every row.
    cumulative_frame = window.orderBy(time_col, *tiebreakers).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_span_frame = window.rangeBetween(Window.unboundedPreceding, -span_ms - 1)
    trailing_sums = {
        name: F.sum(source_col).over(cumulative_frame)
        - F.coalesce(F.sum(source_col).over(before_span_frame), F.lit(0))
        for name, source_col in sums.items()
    }
    summed = df.withColumn("bucket", F.explode(buckets)).withColumns(trailing_sums)
    return summed.where(F.col(time_col) >= F.col("bucket")).drop("bucket")


def sliding_totals(events: DataFrame, span_ms: int = SLIDING_SPAN_MS) -> DataFrame:
    """Add the username's event count and total over the trailing ``span_ms`` to each event."""
    trailing_totals = with_trailing_sums(
        millisecond_totals(events),
        ["username"],
        "event_ms",
        span_ms,
        event_count="event_count",
        trailing_total="loginattempt",
    )
    join_keys = ["username", "event_ms"]
    return skew_join(
        events,
        trailing_totals.select(*join_keys, "event_count", "trailing_total"),
        join_keys,
    )


def with_running_total(
    events: DataFrame, partitioner: scan.LogPartitioner, initial_totals: DataFrame
) -> DataFrame:
    """Add ``running_total``, the cumulative sum per username and window up to and including each event.

    ``initial_totals`` holds each window's total before any of these events.
    """
    df = partitioner.with_earlier(
        events, WINDOW_KEY, earlier=scan.total(F.col("loginattempt"))
    )
    df = skew_join(
        df,
        initial_totals.select(*WINDOW_KEY, F.col("loginattempt").alias("opening")),
        WINDOW_KEY,
        "left",
    )
    running_total = (
        F.coalesce("opening", F.lit(0)) + F.col("earlier") + F.col("loginattempt")
    )
    return df.select(*events.columns, running_total.alias("running_total"))
