"""Sessionize login failures and publish each session when it closes.

Spark's streaming session window shuffles by username alone, so a hot key would overload one task.
This job sessionizes each micro-batch in time buckets instead, and keeps only open sessions in state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch.operators.runs import merge_spans
from knockwatch.operators.windows import (
    GRACE_MS,
    SESSION_GAP_MS,
    session_aggregates,
    session_totals,
)
from knockwatch.session import run_together
from knockwatch.sources.tables import Layout
from knockwatch.streaming.job import MicroBatch, StreamJob, run_event_batches

CLOSED_SESSIONS = Layout(
    "username string, first_ms bigint, last_ms bigint, event_count bigint, loginattempt bigint, ipadress string"
)
_OPEN_SESSIONS = CLOSED_SESSIONS.plus("seq bigint")


def publish_sessions(
    spark: SparkSession,
    job: StreamJob,
    gap_ms: int = SESSION_GAP_MS,
    grace_ms: int = GRACE_MS,
) -> StreamingQuery:
    """Append each session of a username's failures after ``gap_ms`` of inactivity plus the grace period.

    All shards share one stream time, which advances between micro-batches like a watermark. An event is
    dropped as late if a session ending with it would already have been published.
    """
    if gap_ms <= 0 or grace_ms < 0:
        raise ValueError(
            "Sessions need a positive gap and a grace that is not negative"
        )
    job.pin(spark, gap_ms=gap_ms, grace_ms=grace_ms)
    output = job.output_table(spark, CLOSED_SESSIONS)
    open_sessions = job.state_table(spark, "open_sessions", _OPEN_SESSIONS)
    timeout_ms = gap_ms + grace_ms

    def process_batch(batch: MicroBatch) -> None:
        previous_state = open_sessions.read(before=batch.label)
        stream_time_ms = _max_event_time(previous_state)
        new_sessions = session_totals(
            batch.events.where(F.col("event_ms") + timeout_ms > stream_time_ms), gap_ms
        )
        # Only a username's first few new sessions start early enough to merge with its open ones.
        may_merge = F.col("first_ms") <= stream_time_ms + gap_ms
        merged = merge_spans(
            previous_state.unionByName(new_sessions.where(may_merge)),
            ["username"],
            gap_ms,
            session_aggregates(),
        )
        sessions = merged.unionByName(new_sessions.where(~may_merge))

        is_closed = F.col("last_ms") + timeout_ms <= max(
            stream_time_ms, _max_event_time(new_sessions)
        )
        run_together(
            spark,
            lambda: output.add(sessions.where(is_closed), batch.label),
            lambda: open_sessions.replace(sessions.where(~is_closed), batch.label),
        )

    return run_event_batches(spark, job, process_batch, ordered=False)


def _max_event_time(sessions: DataFrame) -> int:
    """Return the latest event time, or -1 if there are no sessions. The latest event's session is always open."""
    return sessions.agg(F.coalesce(F.max("last_ms"), F.lit(-1))).first()[0]
