"""Shared streaming infrastructure: job locations, triggers and idempotent micro-batch processing.

Spark's watermark is global to a query and advances only between micro-batches, and its stateful
operators send all rows for a key to one task. Jobs that need exact per-event results regardless of
batching therefore run the library's batch operators inside ``foreachBatch`` and store their state
in tables. Every write is tagged with the micro-batch's label, and state is always read as of just
before that label, so a micro-batch replayed after a crash performs only its missing writes.
"""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from knockwatch import schemas
from knockwatch.operators.events import (
    filter_accepted,
    validate_records,
    require_valid,
    route_by_username,
)
from knockwatch.session import run_together, scratch_space, shuffles_sized_for
from knockwatch.sources.folders import Folder
from knockwatch.sources.logs import (
    TOPIC_BATCH_ROWS,
    BatchLimits,
    Topic,
    read_snapshot,
    read_log,
)
from knockwatch.sources.store import quarantine
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming.merging import (
    PartitionMerger,
    BacklogDetector,
    folder_backlog_detector,
    topic_backlog_detector,
)

ROUTED_SHARDS = 3
COMPACT_AFTER = 20
SHARD_CLOCKS = Layout("shard int, seq bigint, event_ms bigint")
# Each clock row also stores the latest batch's first seq and the last seq before it, to validate ordering,
# and that batch's event count, to size its shuffles.
_VALIDATED_CLOCKS = SHARD_CLOCKS.plus(
    "first_seq bigint, seq_before bigint, event_count bigint"
)
_MERGE_COLUMNS = ("partition_id", "log_offset", "received_at")
_FINAL_BATCH_PREFIX = "closing."


@dataclass(frozen=True)
class StreamJob:
    """Locations and runtime options for a streaming job.

    Attributes:
        source: Input log, read from its earliest offset.
        output: Output location.
        state: Location of the checkpoint and state tables. It must be durable and is tied to ``output``:
            with empty state, the job reprocesses the whole source and writes everything again.
        quarantine: Location for invalid rows. If unset, they are dropped.
        strict: Fail on an invalid row instead.
        interval: Processing-time trigger interval, such as ``"10 seconds"``. If unset, the job
            processes the backlog and returns.
        files_per_batch: Maximum files per micro-batch from a directory. Files must arrive in log order.
        bytes_per_batch: The same limit in bytes. If neither is set, a batch reads all new files, in any order.
        rows_per_batch: Maximum messages per micro-batch from a topic.
        compact_after: Commit count at which changed date partitions of state and upserted tables are compacted.
        vacuum: Delete data written and then superseded by this run, instead of retaining it for older readers.
        retention_ms: Retention period for stored totals, measured in event time.
        shards: For jobs with per-shard clocks, route events by username into this many shards instead of
            using the log's. Events from a partitioned log are rerouted unless ``keyed`` is set.
        keyed: Whether producers partition the log by username, making each partition a shard.
    """

    source: str
    output: str
    state: str
    quarantine: str | None = None
    strict: bool = False
    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    rows_per_batch: int = TOPIC_BATCH_ROWS
    compact_after: int | None = COMPACT_AFTER
    vacuum: bool = False
    retention_ms: int | None = None
    shards: int | None = None
    keyed: bool = False

    @classmethod
    def under(
        cls, base_dir: str, source: str, quarantined: bool = False
    ) -> "StreamJob":
        """Create a job that processes the backlog of ``source`` and writes everything under ``base_dir``."""
        return cls(
            source,
            f"{base_dir}/output",
            f"{base_dir}/state",
            f"{base_dir}/quarantine" if quarantined else None,
        )

    @property
    def limits(self) -> BatchLimits:
        """The micro-batch size limits."""
        return BatchLimits(
            self.files_per_batch, self.bytes_per_batch, self.rows_per_batch
        )

    def read(self, spark: SparkSession, schema: str = schemas.LOGINS) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return read_log(spark, self.source, schema, self.limits)

    def kept_table(self, spark: SparkSession, location: str, layout: Layout) -> Table:
        """Return a table that uses the job's compaction and vacuum settings."""
        return Table(spark, location, layout, self.compact_after, self.vacuum)

    def state_table(self, spark: SparkSession, name: str, layout: Layout) -> Table:
        """Return the state table called ``name``."""
        return self.kept_table(spark, f"{self.state}/{name}", layout)

    def output_table(self, spark: SparkSession, layout: Layout) -> Table:
        """Return the output table. Logs are never compacted, since downstream streams would reread their rows."""
        return (
            self.kept_table(spark, self.output, layout)
            if layout.key
            else Table(spark, self.output, layout)
        )

    def pin(self, spark: SparkSession, **parameters: int) -> None:
        """Record the ``parameters`` the state depends on, raising ``ValueError`` if they differ from a prior run's."""
        shards = "partitions" if self.keyed else self.shards
        requested = ",".join(
            f"{name}={value}"
            for name, value in {**parameters, "shards": shards}.items()
        )
        recorded = Folder(spark, f"{self.state}/parameters").names()
        if recorded and recorded != [requested]:
            raise ValueError(
                f"The state at {self.state} was built with {recorded[0]}, not with {requested}"
            )
        Folder(spark, f"{self.state}/parameters/{requested}").create()

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer``, resuming from the job's checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.state}/progress")
            .trigger(**trigger)
            .start()
        )

    def finish(self, query: StreamingQuery) -> StreamingQuery:
        """Block until the backlog is processed, unless the job has a trigger interval."""
        if not self.interval:
            query.awaitTermination()
        return query

    def screen(
        self,
        raw_df: DataFrame,
        validated_df: DataFrame,
        required_columns: Sequence[str],
        label: str,
        handler: Callable[[DataFrame], None],
    ) -> None:
        """Pass a micro-batch's ``required_columns`` and ``status`` to ``handler``, and quarantine invalid rows.

        ``validated_df`` is ``raw_df`` with a ``status`` column. The first column of ``raw_df`` must be the
        log position. Raw frames and lines are cached only for rows that will be quarantined.
        """
        source = raw_df.drop("status")
        columns = list(dict.fromkeys([source.columns[0], *required_columns, "status"]))
        quarantine_columns = [
            F.when(F.col("status") != "ok", F.col(name)).alias(name)
            for name in source.drop(*columns).columns
        ]
        # The cache is short-lived, and compressing the rows would cost more than decoding them did.
        validated_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        cached_df = validated_df.select(
            *columns, *(quarantine_columns if self.quarantine else ())
        ).persist()
        try:
            if self.strict:
                require_valid(cached_df, position=columns[0])
            actions = [lambda: handler(cached_df.select(*columns))]
            if self.quarantine:
                actions.append(
                    lambda: quarantine(
                        cached_df,
                        self.quarantine,
                        source.schema.toNullable().toDDL(),
                        label,
                    )
                )
            run_together(validated_df.sparkSession, *actions)
        finally:
            cached_df.unpersist()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of events.

    Ordered jobs also get its event count, each shard's clock (maximum event time) before and after
    the batch, and the minimum and maximum of the updated clocks.
    """

    events: DataFrame
    label: str
    clocks_before: DataFrame | None = None
    clocks_after: DataFrame | None = None
    shard_count: int = 0
    slowest_ms: int | None = None
    fastest_ms: int | None = None
    event_count: int = 0


def run_batches(
    writer: DataStreamWriter, job: StreamJob, handler: Callable[[DataFrame, str], None]
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a unique label that is stable across replays."""
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            handler(batch_df, f"{query_id.result()}.{batch_id}")

    query = job.start(writer.foreachBatch(process_batch))
    query_id.set_result(query.id)
    return job.finish(query)


def run_with_final_batch(
    source: DataFrame,
    job: StreamJob,
    handler: Callable[[DataFrame, str], None],
    first_written_table: Table,
    has_pending_work: Callable[[], bool],
) -> StreamingQuery:
    """Call :func:`run_batches`, then end a backlog run with an empty final batch if ``has_pending_work()``.

    Spark does not checkpoint the final batch. If it is the latest commit in the first table ``handler``
    writes to, it may have been interrupted, so it is replayed before the stream starts.
    """
    spark = source.sparkSession

    def run_final_batch(label: str) -> None:
        with scratch_space(spark):
            handler(spark.createDataFrame([], source.schema).limit(0), label)

    for label in first_written_table.labels()[-1:]:
        if label.startswith(_FINAL_BATCH_PREFIX):
            run_final_batch(label)
    query = run_batches(source.writeStream, job, handler)
    if not job.interval and has_pending_work():
        run_final_batch(_FINAL_BATCH_PREFIX + uuid.uuid4().hex)
    return query


def run_event_batches(
    spark: SparkSession,
    job: StreamJob,
    handler: Callable[[MicroBatch], None],
    *,
    ordered: bool = True,
    schema: str = schemas.LOGINS,
    decode: Callable[[DataFrame, str], DataFrame] = lambda df, label: df,
    keep: Sequence[str] = ("shard",),
) -> StreamingQuery:
    """Decode and validate each micro-batch, quarantine invalid rows, and pass the valid events to ``handler``.

    Events contain their log position, record fields, event time and the columns in ``keep``. Events
    from a topic or other partitioned log are renumbered in merged order.

    Rows may be in any order within a micro-batch. An ``ordered`` job fails if a micro-batch starts
    at or before a position that was already processed. It also increases the shuffle partition
    count when a micro-batch is too large for the session's setting.
    """
    source = job.read(spark, schema)
    clocks_table = job.state_table(spark, "clocks", _VALIDATED_CLOCKS)
    required_columns, shard_count, merger = (
        [*keep, *schemas.RECORD_FIELDS, "event_ms"],
        job.shards,
        None,
    )
    if {"seq", *_MERGE_COLUMNS} <= set(source.columns):
        merger = PartitionMerger(
            partial(job.state_table, spark), _unread_partitions(spark, job, schema)
        )
        required_columns, shard_count = [
            *required_columns,
            *_MERGE_COLUMNS,
        ], shard_count or ROUTED_SHARDS

    def process_validated(validated_df: DataFrame, label: str) -> None:
        events = (
            merger.release(validated_df, label)
            if merger
            else filter_accepted(validated_df)
        )
        if merger and job.keyed:
            events = events.withColumn("shard", F.col("partition_id"))
        elif shard_count:
            events = route_by_username(events, shard_count)
        batch = (
            _advance_clocks(clocks_table, events, label)
            if ordered
            else MicroBatch(events, label)
        )
        with shuffles_sized_for(events.sparkSession, batch.event_count):
            handler(batch)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        job.screen(
            batch_df,
            validate_records(decode(batch_df, label)),
            required_columns,
            label,
            partial(process_validated, label=label),
        )

    if merger:
        return run_with_final_batch(
            source, job, process_batch, merger.progress, merger.holds_events
        )
    return run_batches(source.writeStream, job, process_batch)


def _unread_partitions(
    spark: SparkSession, job: StreamJob, schema: str
) -> BacklogDetector:
    if Topic.at(job.source):
        # A long-running job has no final batch, so it flushes buffered events once a batch is well below the limit.
        return topic_backlog_detector(job.rows_per_batch // 2 if job.interval else 0)
    if job.files_per_batch or job.bytes_per_batch:
        return folder_backlog_detector(read_snapshot(spark, job.source, schema))
    return lambda progress: ()


def _advance_clocks(clocks_table: Table, events: DataFrame, label: str) -> MicroBatch:
    """Update the stored shard clocks from ``events`` and validate log ordering in the same pass."""
    clocks_before = clocks_table.read(before=label).select(*SHARD_CLOCKS.names)
    event_times = events.select(*clocks_before.columns, F.col("seq").alias("first_seq"))
    event_times = event_times.unionByName(
        clocks_before.withColumn("seq_before", F.col("seq")), allowMissingColumns=True
    )
    max_aggs = [F.max(name).alias(name) for name in ("seq", "event_ms", "seq_before")]
    batch_aggs = F.min("first_seq").alias("first_seq"), F.count("first_seq").alias(
        "event_count"
    )
    clocks_table.replace(
        event_times.groupBy("shard").agg(*max_aggs, *batch_aggs), label
    )

    clocks_after = clocks_table.written_by([label])
    event_count = F.zeroifnull(F.sum("event_count"))
    first_seq, last_processed_seq, *batch_stats = (
        clocks_after.coalesce(1)
        .agg(
            F.min("first_seq"),
            F.max("seq_before"),
            F.count("*"),
            F.min("event_ms"),
            F.max("event_ms"),
            event_count,
        )
        .first()
    )
    if None not in (first_seq, last_processed_seq) and first_seq <= last_processed_seq:
        raise ValueError(
            f"The log is out of order: position {first_seq} came after position {last_processed_seq}"
        )
    return MicroBatch(
        events,
        label,
        clocks_before,
        clocks_after.select(*clocks_before.columns),
        *batch_stats,
    )
