"""Streaming ingestion jobs: load files, merge partitions, archive input, deduplicate events, consume results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch import schemas
from knockwatch.functions.instants import utc_date
from knockwatch.operators.events import filter_accepted
from knockwatch.operators.frames import encode_frame
from knockwatch.operators.json_records import parse_records
from knockwatch.operators.windows import WINDOW_KEY, Tumbling
from knockwatch.session import run_together
from knockwatch.sources.logs import Topic, create_log
from knockwatch.sources.store import quarantine_table
from knockwatch.sources.tables import Layout
from knockwatch.sources.text_files import number_lines, read_text_lines
from knockwatch.streaming.job import (
    MicroBatch,
    StreamJob,
    run_batches,
    run_event_batches,
)
from knockwatch.streaming.memory import read_prior_state

LOADED_FRAMES = Layout(f"{schemas.LOGIN_FRAMES}, file_name string")
EVENT_ARCHIVE = Layout(
    f"{schemas.LOGINS}, event_ms bigint, received_ms bigint", time="received_ms"
)
CLEAN_LOG = Layout(f"{schemas.LOGINS}, event_ms bigint", time="event_ms")
MERGED_LOG = Layout(f"{schemas.LOGINS}, source_seq bigint, arrival_ms bigint")

_ENVELOPE_COLUMNS = ("shard", "received_at", "record_key")
_RESULT_SCHEMA = "username string, window_start_ms bigint, loginattempt bigint, ipadress string, timestamp string"
RECEIVED_RESULTS = Layout(
    f"{_RESULT_SCHEMA}, publications bigint", WINDOW_KEY, "window_start_ms"
)
_PUBLICATIONS = Layout(f"{_RESULT_SCHEMA}, result_seq bigint", time="window_start_ms")
_LAST_LINE = Layout("line_id bigint")


def load_lines(
    spark: SparkSession, job: StreamJob, text_files: bool = True
) -> StreamingQuery:
    """Append each valid JSON line to the input log as a frame with a null key, and quarantine the rest.

    The source is a directory of text files if ``text_files`` is set, otherwise a table of numbered lines.
    A frame's ``seq`` is its line number, and all frames share shard 0 and its event-time clock. The log
    must be a directory, since a topic would assign offsets in whatever order parallel tasks send frames.
    """
    if Topic.at(job.output):
        raise ValueError(
            "A topic would not keep the order of the lines; load them into a folder"
        )
    create_log(spark, job.output)
    log = job.output_table(spark, LOADED_FRAMES)
    last_line_table = job.state_table(spark, "last_line", _LAST_LINE)

    def assign_line_ids(raw_lines: DataFrame, label: str) -> DataFrame:
        prior_state = last_line_table.read(before=label)
        lines = number_lines(
            raw_lines, after=prior_state.agg(F.max("line_id")).first()[0] or 0
        )
        last_line_table.replace(
            lines.select("line_id")
            .union(prior_state)
            .agg(F.max("line_id").alias("line_id")),
            label,
        )
        return lines

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lines = assign_line_ids(batch_df, label) if text_files else batch_df
        required_columns = ["file_name", *schemas.RECORD_FIELDS]
        job.screen(
            lines,
            parse_records(lines, "line"),
            required_columns,
            label,
            lambda df: log.add(_as_frames(df), label),
        )

    if text_files:
        return run_batches(
            read_text_lines(spark, job.source, job.limits).writeStream,
            job,
            process_batch,
        )
    return run_batches(
        job.read(spark, schemas.LOGIN_LINES).writeStream, job, process_batch
    )


def load_report(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the status of each line read by :func:`load_lines`: ``loaded`` (with its frame) or ``rejected``."""
    frames = job.output_table(spark, LOADED_FRAMES).read()
    rejected = quarantine_table(spark, job.quarantine, schemas.LOGIN_LINES).read()
    loaded = frames.select(
        F.col("seq").alias("line_id"),
        "file_name",
        F.lit("loaded").alias("status"),
        "frame",
    )
    return loaded.union(
        rejected.select("line_id", "file_name", F.lit("rejected"), F.lit(None))
    )


def merge_partitions(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Merge a log's partitions in arrival order and append the events to a log keyed by username.

    The output can be the source of any other job. ``source_seq`` holds each event's original ``seq``.
    """
    job.pin(spark)
    create_log(spark, job.output)
    log = job.output_table(spark, MERGED_LOG)

    def process_batch(batch: MicroBatch) -> None:
        log.add(batch.events.withColumn("record_key", F.col("username")), batch.label)

    return run_event_batches(
        spark, job, process_batch, ordered=False, schema=schemas.PARTITIONED_LOGINS
    )


def archive_log(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Append all events, including late ones, to a table partitioned by received date."""
    archive_table = job.output_table(spark, EVENT_ARCHIVE)

    def process_batch(batch: MicroBatch) -> None:
        archive_table.add(
            batch.events.withColumn("received_ms", F.unix_millis("received_at")),
            batch.label,
        )

    return run_event_batches(
        spark, job, process_batch, ordered=False, keep=_ENVELOPE_COLUMNS
    )


def archive_report(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Count the rows archived and quarantined by :func:`archive_log`, per received date and shard."""
    columns = [
        "seq",
        "shard",
        utc_date(F.unix_millis("received_at")).alias("received_date"),
    ]
    archived = (
        job.output_table(spark, EVENT_ARCHIVE)
        .read()
        .select(*columns, F.lit(True).alias("is_event"))
    )
    quarantined = (
        quarantine_table(spark, job.quarantine, schemas.LOGINS)
        .read()
        .select(*columns, F.lit(False))
    )
    return (
        archived.union(quarantined)
        .groupBy("received_date", "shard")
        .agg(
            F.count_if("is_event").alias("archived"),
            F.count_if(~F.col("is_event")).alias("quarantined"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def drop_resends(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Append each record's first occurrence to a deduplicated log that any other job can use as its source.

    The output log also serves as the job's state. Duplicates share an event time, so only the dates
    in the micro-batch are scanned, no matter how late a duplicate arrives.
    """
    deduplicated_log = job.output_table(spark, CLEAN_LOG)
    dedup_key = ["event_ms", *schemas.RECORD_FIELDS]

    def process_batch(batch: MicroBatch) -> None:
        first_occurrence = F.min_by(
            F.struct("seq", "shard", "received_at", "record_key"), "seq"
        ).alias("first")
        unique_events = (
            batch.events.groupBy(*dedup_key)
            .agg(first_occurrence)
            .select(*dedup_key, "first.*")
        )
        deduplicated_log.add(
            unique_events.join(
                read_prior_state(
                    deduplicated_log, batch.events, dedup_key, batch.label
                ),
                dedup_key,
                "left_anti",
            ),
            batch.label,
        )

    return run_event_batches(spark, job, process_batch, keep=_ENVELOPE_COLUMNS)


def consume_results(
    spark: SparkSession,
    job: StreamJob,
    windows: Tumbling = Tumbling(),
    wide: bool = True,
) -> StreamingQuery:
    """Upsert the latest published result per username and window, with a count of distinct ``publications``.

    Totals may be 64-bit. If ``wide`` is false, totals that overflow 32 bits are treated as invalid.
    """
    job.pin(spark, size_ms=windows.size_ms)
    results_table = job.output_table(spark, RECEIVED_RESULTS)
    state_table = job.state_table(spark, "publications", _PUBLICATIONS)

    def process_batch(batch: MicroBatch) -> None:
        received = windows.assign(batch.events).select(*_PUBLICATIONS.names)
        latest = (
            received.unionByName(
                read_prior_state(state_table, received, WINDOW_KEY, batch.label)
            )
            .groupBy(*WINDOW_KEY)
            .agg(
                *[
                    F.max_by(name, "result_seq").alias(name)
                    for name in ("loginattempt", "ipadress", "timestamp")
                ],
                F.count_distinct("result_seq").alias("publications"),
            )
        )
        run_together(
            spark,
            lambda: results_table.add(latest, batch.label),
            lambda: state_table.add(received.distinct(), batch.label),
        )

    return run_event_batches(
        spark,
        job,
        process_batch,
        ordered=False,
        schema=schemas.PUBLISHED_RESULTS,
        keep=(),
        decode=lambda df, label: parse_records(df, "record_value", wide),
    )


def _as_frames(validated_df: DataFrame) -> DataFrame:
    return filter_accepted(validated_df).select(
        F.col("line_id").alias("seq"),
        F.lit(0).alias("shard"),
        F.current_timestamp().alias("received_at"),
        F.lit(None).cast("string").alias("record_key"),
        encode_frame().alias("frame"),
        "file_name",
    )
