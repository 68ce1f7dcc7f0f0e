"""A window store that expires entries by each shard's event-time clock and logs every expiry."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch.operators.clock import (
    SHARD_WINDOW_KEY,
    drop_late,
    find_window_closing_events,
)
from knockwatch.operators.joins import skew_join
from knockwatch.operators.windows import Tumbling, tumbling_totals
from knockwatch.session import materialize, run_together
from knockwatch.sources.store import RETENTION_MS, SHARD_TOTALS, merge_totals
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming.job import MicroBatch, StreamJob, run_event_batches

EXPIRY_LOG = Layout(SHARD_TOTALS.columns)


def maintain_expiring_store(
    spark: SparkSession, job: StreamJob, expiry_log: str, windows: Tumbling = Tumbling()
) -> StreamingQuery:
    """Maintain totals per shard, username and window, moving expired entries to ``expiry_log``.

    An entry expires on the first event in its shard that is at least the retention period (default one
    day) past the window start. Each micro-batch reads only the entries it updates or expires.
    """
    retention_ms = job.retention_ms or RETENTION_MS
    windows.require_closed_within(retention_ms)
    job.pin(spark, **asdict(windows), retention_ms=retention_ms)
    totals_table = job.output_table(spark, SHARD_TOTALS)
    expiry_table = Table(spark, expiry_log, EXPIRY_LOG)
    # With this grace period, a window closes exactly when its entries expire.
    retention_windows = Tumbling(windows.size_ms, retention_ms - windows.size_ms)

    def process_batch(batch: MicroBatch) -> None:
        on_time_events = drop_late(batch.events, windows, batch.clocks_before)
        batch_totals = tumbling_totals(on_time_events, windows, per=["shard"]).drop(
            "event_count"
        )
        updated = materialize(
            merge_totals(
                batch_totals,
                totals_table.around(on_time_events, batch.label),
                SHARD_TOTALS.key,
            )
        )
        expiry_candidates = totals_table.between(
            0, (batch.fastest_ms or 0) - retention_ms, batch.label
        ).drop("expired_by_seq")
        expiry_candidates = expiry_candidates.join(
            updated, list(SHARD_TOTALS.key), "left_anti"
        ).withColumn("was_stored", F.lit(True))

        expiries = materialize(
            _find_expiry_events(
                updated.unionByName(expiry_candidates), batch.events, retention_windows
            )
        )
        changes = skew_join(updated, expiries, SHARD_WINDOW_KEY, "left").unionByName(
            skew_join(expiry_candidates, expiries, SHARD_WINDOW_KEY)
        )
        has_expired = F.col("expired_by_seq").isNotNull()
        run_together(
            spark,
            lambda: totals_table.add(
                changes.where(F.col("was_stored") | ~has_expired), batch.label
            ),
            lambda: expiry_table.add(changes.where(has_expired), batch.label),
        )

    return run_event_batches(spark, job, process_batch)


def _find_expiry_events(
    entries: DataFrame, events: DataFrame, retention_windows: Tumbling
) -> DataFrame:
    """Find the first event that expires each (shard, window) in ``entries``, omitting unexpired windows."""
    event_times = events.select(
        "shard", "seq", "event_ms", F.col("seq").alias("event_seq")
    )
    window_starts = entries.select(
        "shard", "seq", F.col("window_start_ms").alias("event_ms")
    )
    closing_events = find_window_closing_events(
        event_times.unionByName(window_starts, allowMissingColumns=True),
        retention_windows,
        F.col("event_seq"),
    )
    return closing_events.where(F.col("closer").isNotNull()).select(
        *SHARD_WINDOW_KEY, F.col("closer").alias("expired_by_seq")
    )
