"""Replay a real log to simulate a restart of the window job or a schema rollout during decoding."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch import schemas
from knockwatch.functions.instants import parse_instant
from knockwatch.operators.windows import Tumbling
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming.decoding import decode_with_recovery, decoding_report
from knockwatch.streaming.job import StreamJob
from knockwatch.streaming.windowing import PUBLISHED_WINDOWS, publish_closed_windows

_PUBLISHED_VALUE_SCHEMA = (
    "username string, loginattempt bigint, ipadress string, timestamp string"
)


def simulate_restart(
    logins: DataFrame, stop_at: str, work_dir: str, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Run the window job on the log up to the timestamp ``stop_at``, then restart it on the full log.

    All data is written under ``work_dir``, which must be unused. Returns the published windows, each
    tagged with the run that closed it. A third run has no new input and should publish nothing; any
    output from it would have ``closed_in_run`` 3.
    """
    spark = logins.sparkSession
    log = Table(spark, f"{work_dir}/log", Layout(schemas.LOGINS))
    job = StreamJob.under(work_dir, log.location)
    output = job.output_table(spark, PUBLISHED_WINDOWS)

    input_by_run = dict(enumerate(_split_log_at(logins, stop_at), start=1))
    published = []
    for run in (1, 2, 3):
        if run in input_by_run:
            log.add(input_by_run[run], f"run-{run}")
        prior_commit_count = len(output.labels())
        publish_closed_windows(spark, job, windows)
        published.append(
            output.written_by(output.labels()[prior_commit_count:]).withColumn(
                "closed_in_run", F.lit(run)
            )
        )

    records = published[0].union(published[1]).union(published[2])
    return records.withColumn(
        "total", F.from_json("value", _PUBLISHED_VALUE_SCHEMA)
    ).select(
        "shard",
        "total.username",
        "window_start_ms",
        "total.loginattempt",
        "total.ipadress",
        "total.timestamp",
        "closed_in_run",
    )


def simulate_schema_rollout(
    frames: DataFrame,
    initial_schemas: DataFrame,
    new_schemas: DataFrame,
    register_at: str,
    work_dir: str,
) -> DataFrame:
    """Decode a log with ``initial_schemas``, registering ``new_schemas`` at ``register_at`` while the job runs.

    All data is written under ``work_dir``, which must be unused. Returns the outcome of every frame.
    """
    spark = frames.sparkSession
    log = Table(spark, f"{work_dir}/log", Layout(schemas.LOGIN_FRAMES))
    registry = Table(spark, f"{work_dir}/registry", Layout(schemas.LOGIN_SCHEMAS))
    job = StreamJob.under(work_dir, log.location, quarantined=True)
    frames_before, frames_after = _split_log_at(frames, register_at)

    registry.add(initial_schemas, "early")
    log.add(frames_before, "early")
    query = decode_with_recovery(
        spark, replace(job, interval="100 milliseconds"), registry.location
    )
    try:
        query.processAllAvailable()
        registry.add(new_schemas, "late")
        log.add(frames_after, "late")
        query.processAllAvailable()
    finally:
        query.stop()
    # If no frames arrived after the new schemas, only a backlog run's final batch recovers the pending ones.
    decode_with_recovery(spark, job, registry.location)
    return decoding_report(spark, job)


def _split_log_at(log: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split the log after the last row received before the ``cutoff`` timestamp."""
    last_seq = (
        log.where(F.unix_millis("received_at") < parse_instant(cutoff))
        .agg(F.max("seq"))
        .first()[0]
    )
    is_before = F.lit(False) if last_seq is None else F.col("seq") <= last_seq
    return log.where(is_before), log.where(~is_before)
