"""Merge a partitioned log into one arrival order, independent of micro-batch boundaries.

Offsets are not comparable across partitions, and timestamps within a partition may decrease. A row's
*arrival time* is therefore the running maximum of ``received_at`` in its partition. Rows are ordered by
arrival time, partition and offset. Events are buffered in state while unread rows could still precede them.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from knockwatch.operators import scan
from knockwatch.operators.events import filter_accepted
from knockwatch.operators.joins import skew_join
from knockwatch.session import materialize
from knockwatch.sources.tables import Layout, Table

# The first four columns carry over between batches. The others describe only the latest batch.
_PARTITION_PROGRESS = Layout(
    "partition_id int, last struct<log_offset: bigint, seq: bigint>, clock_ms bigint, events bigint, "
    "new_rows bigint, reaches_back boolean"
)
_MERGED_ORDER = ("arrival_ms", "partition_id", "log_offset", "seq")
_MIN_TIME_MS = -(2**62)

BacklogDetector = Callable[[dict[int, Row]], Iterable[int]]


class PartitionMerger:
    """Reorders the micro-batches of a partitioned log into consecutive ranges of its merged order.

    ``detect_backlog`` takes each partition's progress and returns the partitions that may have unread rows.
    """

    def __init__(
        self,
        state_table: Callable[[str, Layout], Table],
        detect_backlog: BacklogDetector,
    ) -> None:
        self.progress = state_table("partitions", _PARTITION_PROGRESS)
        self._state_table = state_table
        self._unread = detect_backlog
        self._held: Table | None = None

    def holds_events(self) -> bool:
        """Return whether any events are buffered."""
        return (
            not self._state_table("held_events", Layout("seq bigint")).read().isEmpty()
        )

    def release(self, validated: DataFrame, label: str) -> DataFrame:
        """Return the next events whose position in the merged order is final, with their ``arrival_ms``.

        ``validated`` holds a micro-batch's rows with their ``status``. ``seq`` is renamed to ``source_seq``
        and replaced by a global sequence number starting at 1. An empty batch flushes the buffer.
        """
        previous_progress = self.progress.read(before=label)
        progress = self._advance(validated, previous_progress, label)
        new_events = filter_accepted(_with_arrival_time(validated, previous_progress))
        self._held = self._held or self._state_table(
            "held_events", Layout(new_events.schema.toNullable().toDDL())
        )
        buffered_events = self._held.read(before=label)
        events = materialize(new_events.unionByName(buffered_events))

        is_ready = F.lit(True)
        if any(row.new_rows for row in progress.values()) and (
            backlogged := list(self._unread(progress))
        ):
            watermark_ms, partition = min(
                (progress[p].clock_ms if p in progress else _MIN_TIME_MS, p)
                for p in backlogged
            )
            arrival = F.col("arrival_ms")
            is_ready = (arrival < watermark_ms) | (
                (arrival == watermark_ms) & (F.col("partition_id") <= partition)
            )
        self._held.replace(events.where(~is_ready), label)

        emitted_count = (
            previous_progress.agg(F.sum("events")).first()[0] or 0
        ) - buffered_events.count()
        numbered = scan.with_position(
            events.where(is_ready), _MERGED_ORDER, after=emitted_count
        )
        return numbered.withColumnRenamed("seq", "source_seq").withColumnRenamed(
            "position", "seq"
        )

    def _advance(
        self, validated: DataFrame, previous_progress: DataFrame, label: str
    ) -> dict[int, Row]:
        position = F.struct("log_offset", "seq")
        batch_stats = validated.groupBy("partition_id").agg(
            F.min(position).alias("new_first"),
            F.max(position).alias("new_last"),
            F.max(F.unix_millis("received_at")).alias("new_clock_ms"),
            F.count_if(F.col("status") == "ok").alias("new_events"),
            F.count("*").alias("rows"),
        )
        updated_progress = previous_progress.join(
            batch_stats, "partition_id", "full"
        ).selectExpr(
            "partition_id",
            "coalesce(new_last, last) AS last",
            "greatest(clock_ms, new_clock_ms) AS clock_ms",
            "coalesce(events, 0) + coalesce(new_events, 0) AS events",
            "coalesce(rows, 0) AS new_rows",
            "new_first <= last AS reaches_back",
        )
        self.progress.replace(updated_progress, label)
        progress = {
            row.partition_id: row for row in self.progress.written_by([label]).collect()
        }
        if out_of_order := sorted(
            partition for partition, row in progress.items() if row.reaches_back
        ):
            raise ValueError(
                f"The log is out of order: the partitions {out_of_order} went back to earlier offsets"
            )
        return progress


def folder_backlog_detector(log: DataFrame) -> BacklogDetector:
    """Build a detector for a folder source that reports partitions not yet read to their current end in ``log``."""
    end_offsets = dict(
        log.groupBy("partition_id").agg(F.max(F.struct("log_offset", "seq"))).collect()
    )
    return lambda progress: [
        p
        for p, end in end_offsets.items()
        if p not in progress or progress[p].last < end
    ]


def topic_backlog_detector(max_drained_rows: int) -> BacklogDetector:
    """Build a detector for a topic source, whose reader includes every backlogged partition in every batch.

    A batch of at most ``max_drained_rows`` rows is assumed to have drained the backlog.
    """

    def detect_backlog(progress: dict[int, Row]) -> list[int]:
        is_full_batch = (
            sum(row.new_rows for row in progress.values()) > max_drained_rows
        )
        return [
            partition
            for partition, row in progress.items()
            if row.new_rows and is_full_batch
        ]

    return detect_backlog


def _with_arrival_time(df: DataFrame, previous_progress: DataFrame) -> DataFrame:
    received_ms = F.unix_millis("received_at")
    with_blocks = scan.LogPartitioner(df, position="log_offset").with_block(df)
    running_max = scan.with_prefix_aggregates(
        with_blocks,
        ["partition_id"],
        F.col("arrival_block"),
        ["log_offset", "seq"],
        earlier_ms=scan.max_fold(received_ms),
    )
    running_max = skew_join(
        running_max,
        previous_progress.select("partition_id", "clock_ms"),
        ["partition_id"],
        "left",
    )
    return running_max.select(
        *df.columns,
        F.greatest(received_ms, "earlier_ms", "clock_ms").alias("arrival_ms"),
    )
