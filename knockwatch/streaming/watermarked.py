"""Streaming aggregations on Spark's built-in state store, which have the lowest cost per micro-batch.

The window jobs here use a global watermark, which advances between micro-batches. A late event
may therefore still be counted shortly after the event that closes its window. State is evicted once
a window is published. Invalid rows are skipped; the archive job accounts for them.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch.functions.rendering import result_columns
from knockwatch.operators.events import to_events
from knockwatch.operators.windows import (
    GRACE_MS,
    Hopping,
    Tumbling,
    hopping_totals,
    span_aggregates,
    total_aggregates,
    with_event_time,
)
from knockwatch.session import apply_default_settings
from knockwatch.sources.logs import Topic
from knockwatch.sources.tables import Layout
from knockwatch.streaming.job import StreamJob, run_batches

CLOSED_WINDOWS = (
    "username string, window_start_ms bigint, event_count bigint, loginattempt bigint, "
    "ipadress string, timestamp string"
)
ACCOUNT_STATUS = Layout(
    "username string, event_count bigint, failattemptCount bigint, first_ms bigint, last_ms bigint, ipAddress string",
    key=("username",),
)

# RocksDB keeps state on disk rather than on the heap, and each micro-batch checkpoints only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def publish_tumbling_windows(
    spark: SparkSession, job: StreamJob, windows: Tumbling = Tumbling()
) -> StreamingQuery:
    """Append each username's total once the watermark has passed its window."""
    return publish_hopping_windows(
        spark, job, Hopping(windows.size_ms, windows.size_ms), windows.grace_ms
    )


def publish_hopping_windows(
    spark: SparkSession,
    job: StreamJob,
    windows: Hopping = Hopping(),
    grace_ms: int = GRACE_MS,
) -> StreamingQuery:
    """Append each username's total per hopping window once the watermark has passed it."""
    job.pin(spark, size_ms=windows.size_ms, step_ms=windows.step_ms)
    events = with_event_time(_read_event_stream(spark, job)).withWatermark(
        "event_time", f"{grace_ms} milliseconds"
    )
    totals = hopping_totals(events, windows).select(*Layout(CLOSED_WINDOWS).names)
    with _temporary_state_settings(spark):
        query = job.start(
            totals.writeStream.outputMode("append")
            .format("parquet")
            .option("path", job.output)
        )
    return job.finish(query)


def maintain_account_status(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Upsert one row per account with its lifetime failure count, first and last event times and latest IP address."""
    table = job.output_table(spark, ACCOUNT_STATUS)
    accounts = (
        _read_event_stream(spark, job)
        .groupBy("username")
        .agg(*span_aggregates(), *total_aggregates())
    )
    updates = accounts.select(
        "username", "event_count", "first_ms", "last_ms", *result_columns()
    )

    def upsert(batch_df: DataFrame, label: str) -> None:
        if label in table.labels():
            # Spark commits a micro-batch's state only if its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, label)

    with _temporary_state_settings(spark):
        return run_batches(updates.writeStream.outputMode("update"), job, upsert)


def _read_event_stream(spark: SparkSession, job: StreamJob) -> DataFrame:
    if job.quarantine or job.strict:
        raise ValueError(
            "This job skips unusable rows; run the archive job on the same log to quarantine them"
        )
    events = to_events(job.read(spark))
    if Topic.at(job.source):
        # Offsets are not comparable across partitions, so the broker timestamp determines the latest event.
        return events.withColumn(
            "seq", F.struct("received_at", "partition_id", "log_offset")
        )
    return events


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the settings when it starts."""
    applied_settings = apply_default_settings(spark, _STATE_SETTINGS)
    try:
        yield
    finally:
        for name in applied_settings:
            spark.conf.unset(name)
