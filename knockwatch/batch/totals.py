"""Batch jobs that backfill, update, correct and apply retention to the window totals table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch import schemas
from knockwatch.operators.clock import live_totals
from knockwatch.operators.events import validate_records, to_events
from knockwatch.operators.windows import (
    WINDOW_KEY,
    Tumbling,
    total_aggregates,
    tumbling_totals,
)
from knockwatch.session import run_together
from knockwatch.sources.store import (
    RETENTION_MS,
    WINDOW_TOTALS,
    merge_totals,
    quarantine,
    totals_table,
)
from knockwatch.sources.tables import Table

COUNTED_TOTALS = WINDOW_TOTALS.plus("event_count bigint")
MERGED_TOTALS = WINDOW_TOTALS.plus("backlog string, was_stored boolean")
CORRECTED_TOTALS = WINDOW_TOTALS.plus("late_count bigint, live_total bigint")


def backfill(events: DataFrame, location: str, windows: Tumbling = Tumbling()) -> Table:
    """Overwrite the table with the complete totals of ``events``, including late events."""
    table = Table(events.sparkSession, location, COUNTED_TOTALS)
    table.replace(tumbling_totals(events, windows))
    return table


def rebuild_live_totals(
    events: DataFrame, location: str, windows: Tumbling = Tumbling()
) -> Table:
    """Overwrite the table with the totals the streaming job would have written, computed in batch."""
    table = totals_table(events.sparkSession, location)
    table.replace(live_totals(events, windows))
    return table


def merge_backlog(
    logins: DataFrame,
    location: str,
    rejects: str,
    backlog: str,
    windows: Tumbling = Tumbling(),
) -> DataFrame:
    """Merge the events in ``logins`` into the stored totals, using ``backlog`` as the idempotency key.

    Returns the table's rows with the ``outcome`` of this merge: ``inserted``, ``updated`` or ``kept``.
    """
    spark = logins.sparkSession
    table = Table(spark, location, MERGED_TOTALS)
    events = windows.assign(to_events(logins))
    merged = merge_totals(
        tumbling_totals(events, windows), table.around(events, before=backlog)
    )
    run_together(
        spark,
        lambda: table.add(merged.withColumn("backlog", F.lit(backlog)), backlog),
        lambda: quarantine(validate_records(logins), rejects, schemas.LOGINS, backlog),
    )
    is_upserted = F.col("backlog") == backlog
    outcome = (
        F.when(is_upserted & F.col("was_stored"), "updated")
        .when(is_upserted, "inserted")
        .otherwise("kept")
    )
    return table.read().withColumn("outcome", outcome).drop("backlog", "was_stored")


def apply_corrections(marked: DataFrame, location: str, label: str) -> DataFrame:
    """Upsert the complete totals for windows whose late events were dropped.

    ``marked`` is the full event history as returned by ``with_lateness``. Corrections are absolute values,
    so applying them is idempotent. Returns the corrections with ``late_count`` and the previous ``live_total``.
    """
    is_late = F.col("late")
    corrections = marked.groupBy(*WINDOW_KEY).agg(
        F.count_if(is_late).alias("late_count"),
        F.sum(F.when(~is_late, F.col("loginattempt"))).alias("live_total"),
        *total_aggregates(),
    )
    table = Table(marked.sparkSession, location, CORRECTED_TOTALS)
    table.add(corrections.where(F.col("late_count") > 0), label)
    return table.written_by([label])


def get_stream_time(events: DataFrame) -> int | None:
    """Return the maximum event time, or ``None`` if there are no events."""
    return events.agg(F.max("event_ms")).first()[0]


def expire(table: Table, now_ms: int | None, retention_ms: int = RETENTION_MS) -> None:
    """Delete windows that started at least ``retention_ms`` before the event time ``now_ms``.

    Only the day containing the cutoff is read and rewritten, and the streaming job can append concurrently.
    """
    if now_ms is not None:
        table.drop_before(now_ms - retention_ms + 1)
