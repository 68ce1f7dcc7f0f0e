"""Window jobs with exact per-event semantics, independent of micro-batch boundaries and restarts."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch import schemas
from knockwatch.functions.instants import DAY_MS
from knockwatch.functions.rendering import spaced_record_json
from knockwatch.operators.clock import drop_late
from knockwatch.operators.frames import decode_frames
from knockwatch.operators.joins import skew_join, broadcast_if_small
from knockwatch.operators.scan import LogPartitioner
from knockwatch.operators.windows import (
    WINDOW_KEY,
    Tumbling,
    total_aggregates,
    tumbling_totals,
    with_running_total,
)
from knockwatch.session import run_together
from knockwatch.sources.logs import Topic, append_to_log, create_log
from knockwatch.sources.store import WINDOW_TOTALS, merge_totals
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming.decoding import LiveRegistry
from knockwatch.streaming.job import (
    ROUTED_SHARDS,
    MicroBatch,
    StreamJob,
    run_event_batches,
)

PUBLISHED_WINDOWS = Layout(
    "shard int, key string, window_start_ms bigint, value string"
)
# Consumers also get the sequence number of the last event in the total, and the publish timestamp.
_SENT_WINDOWS = PUBLISHED_WINDOWS.plus("result_seq bigint, published_at timestamp")
TOTAL_UPDATES = Layout(
    "seq bigint, username string, window_start_ms bigint, running_total bigint, ipadress string, timestamp string"
)
OPEN_WINDOWS = Layout(f"shard int, {WINDOW_TOTALS.columns}")
_RUNNING_TOTALS_STATE = Layout(
    "username string, window_start_ms bigint, loginattempt bigint",
    WINDOW_KEY,
    "window_start_ms",
)


def publish_closed_windows(
    spark: SparkSession,
    job: StreamJob,
    windows: Tumbling = Tumbling(),
    registry: DataFrame | str | None = None,
    totals: str | None = None,
) -> StreamingQuery:
    """Publish one record per shard, username and window when the shard's stream time closes the window.

    The key is the username and the value is the total as JSON. With a schema ``registry`` the
    source holds binary frames, otherwise typed records. A registry given as a path is reloaded
    for every micro-batch. With ``totals``, the job also upserts into the table at that path,
    so that lookups and published records are based on the same events.
    """
    windows.require_closed_within(job.retention_ms)
    job.pin(spark, **asdict(windows))
    create_log(spark, job.output)
    open_windows = job.state_table(spark, "open_windows", OPEN_WINDOWS)
    totals_table = job.kept_table(spark, totals, WINDOW_TOTALS) if totals else None

    def process_batch(batch: MicroBatch) -> None:
        on_time_events = drop_late(batch.events, windows, batch.clocks_before)
        previous_state = open_windows.read(before=batch.label)
        stream_times = broadcast_if_small(
            batch.clocks_after.select("shard", "event_ms"), batch.shard_count
        )
        is_closed = windows.closing_time() <= F.col("event_ms")

        def aggregate_windows(events: DataFrame, condition: Column) -> DataFrame:
            joined = skew_join(
                events.select(*previous_state.columns).unionByName(previous_state),
                stream_times,
                ["shard"],
            )
            return (
                joined.where(condition)
                .groupBy(*WINDOW_KEY, "shard")
                .agg(*total_aggregates())
            )

        # An open window has no late events, and none that lag the slowest shard by the window size plus grace period.
        recent = batch.events.where(
            F.col("event_ms")
            > (batch.slowest_ms or 0) - windows.size_ms - windows.grace_ms
        )
        closed = aggregate_windows(on_time_events, is_closed)
        still_open = aggregate_windows(windows.assign(recent), ~is_closed)
        records = closed.withColumns(
            {"key": F.col("username"), "value": spaced_record_json()}
        )
        records = records.withColumns(
            {"result_seq": F.col("seq"), "published_at": F.current_timestamp()}
        )
        writes = [
            lambda: append_to_log(
                records,
                job.output,
                _SENT_WINDOWS,
                batch.label,
                F.col("key"),
                F.col("value"),
            ),
            lambda: open_windows.replace(still_open, batch.label),
        ]
        if totals_table:
            writes.append(
                lambda: _upsert_totals(
                    totals_table, job, batch, on_time_events, windows
                )
            )
        run_together(spark, *writes)

    if registry is None:
        return run_event_batches(spark, job, process_batch)
    get_registry = (
        LiveRegistry(spark, job, registry).at
        if isinstance(registry, str)
        else lambda label: registry
    )
    return run_event_batches(
        spark,
        job,
        process_batch,
        schema=schemas.LOGIN_FRAMES,
        decode=lambda df, label: decode_frames(df, get_registry(label)),
    )


def maintain_window_table(
    spark: SparkSession, job: StreamJob, windows: Tumbling = Tumbling()
) -> StreamingQuery:
    """Upsert window totals, including open windows, into the table at ``job.output`` to serve lookups."""
    windows.require_closed_within(job.retention_ms)
    job.pin(spark, **asdict(windows))
    totals_table = job.output_table(spark, WINDOW_TOTALS)

    def process_batch(batch: MicroBatch) -> None:
        _upsert_totals(
            totals_table,
            job,
            batch,
            drop_late(batch.events, windows, batch.clocks_before),
            windows,
        )

    return run_event_batches(spark, job, process_batch)


def log_running_totals(
    spark: SparkSession, job: StreamJob, windows: Tumbling = Tumbling()
) -> StreamingQuery:
    """Append the window's updated total to a changelog after every on-time event."""
    return stream_running_totals(
        spark, job, windows, job.output_table(spark, TOTAL_UPDATES).add
    )


def stream_running_totals(
    spark: SparkSession,
    job: StreamJob,
    windows: Tumbling,
    emit: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call ``emit`` with each micro-batch's on-time events, including their ``running_total``, and its label.

    A day's totals are evicted once its windows have closed in every shard. That can only be determined if the
    job routes the events, and so knows all shards. Otherwise they expire after the job's retention period, if set.
    """
    windows.require_closed_within(job.retention_ms)
    job.pin(spark, **asdict(windows))
    totals_state = job.state_table(spark, "sums", _RUNNING_TOTALS_STATE)
    total_shards = (
        None if job.keyed else job.shards or (Topic.at(job.source) and ROUTED_SHARDS)
    )

    def process_batch(batch: MicroBatch) -> None:
        on_time_events = drop_late(batch.events, windows, batch.clocks_before)
        previous_totals = totals_state.around(on_time_events, before=batch.label)
        run_together(
            spark,
            lambda: emit(
                with_running_total(
                    on_time_events, LogPartitioner(batch.events), previous_totals
                ),
                batch.label,
            ),
            lambda: totals_state.add(
                merge_totals(tumbling_totals(on_time_events, windows), previous_totals),
                batch.label,
            ),
        )
        all_shards_seen = batch.shard_count == total_shards
        _expire_days(
            totals_state,
            batch,
            windows.size_ms + windows.grace_ms if all_shards_seen else job.retention_ms,
        )

    return run_event_batches(spark, job, process_batch)


def _upsert_totals(
    table: Table,
    job: StreamJob,
    batch: MicroBatch,
    events: DataFrame,
    windows: Tumbling,
) -> None:
    table.add(
        merge_totals(
            tumbling_totals(events, windows), table.around(events, before=batch.label)
        ),
        batch.label,
    )
    _expire_days(table, batch, job.retention_ms)


def _expire_days(table: Table, batch: MicroBatch, retention_ms: int | None) -> None:
    """Drop whole days at least ``retention_ms`` behind the slowest shard's stream time, without reading any rows."""
    if retention_ms and batch.slowest_ms is not None:
        table.drop_before((batch.slowest_ms - retention_ms) // DAY_MS * DAY_MS)
