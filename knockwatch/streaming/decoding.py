"""Decode a log of frames while producers roll out new writer schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch import schemas
from knockwatch.operators.events import filter_accepted, require_valid
from knockwatch.operators.frames import decode_frames, clear_decoded_bytes
from knockwatch.session import materialize, run_together
from knockwatch.sources.logs import Topic, read_snapshot
from knockwatch.sources.store import quarantine, quarantine_table
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming.job import StreamJob, run_with_final_batch

TYPED_LOG = Layout(f"{schemas.LOGINS}, schema_id bigint, recovered boolean")
_PENDING_FRAMES = Layout(schemas.UNDECODED_FRAMES)


class LiveRegistry:
    """A writer schema registry that is reloaded for each micro-batch and snapshotted for replay."""

    def __init__(self, spark: SparkSession, job: StreamJob, location: str) -> None:
        self.snapshots = job.state_table(
            spark, "schemas", Layout(schemas.LOGIN_SCHEMAS)
        )
        self._location = location

    def now(self) -> DataFrame:
        """Return the currently registered schemas."""
        return read_snapshot(
            self.snapshots.spark, self._location, schemas.LOGIN_SCHEMAS
        )

    def at(self, label: str) -> DataFrame:
        """Return the schema snapshot for micro-batch ``label``, creating it on the first attempt."""
        self.snapshots.replace(self.now(), label)
        return self.snapshots.written_by([label])


def decode_with_recovery(
    spark: SparkSession, job: StreamJob, registry: str
) -> StreamingQuery:
    """Decode frames into a typed log, buffering those with an unknown schema until it is registered.

    A recovered record keeps its original ``seq``, so it is appended out of order and fails downstream
    jobs that require an ordered log. Use the ``recovered`` flag to merge such records as a backlog instead.
    """
    if Topic.at(job.source):
        raise ValueError(
            "A typed log needs one order, which a topic lacks; decode frames from a folder"
        )
    live_registry = LiveRegistry(spark, job, registry)
    typed_log = job.output_table(spark, TYPED_LOG)
    pending_table = _pending_frames_table(spark, job)

    def find_new_schema_ids(
        writer_schemas: DataFrame, before: str | None = None
    ) -> DataFrame:
        return writer_schemas.select("schema_id").subtract(
            live_registry.snapshots.read(before).select("schema_id")
        )

    def process_batch(frames: DataFrame, label: str) -> None:
        writer_schemas = live_registry.at(label)
        pending = pending_table.read(before=label)
        new_schema_ids = materialize(find_new_schema_ids(writer_schemas, label))
        frames = frames.withColumn("recovered", F.lit(False))
        has_new_schemas = not new_schema_ids.isEmpty()
        if has_new_schemas:
            retry_frames = pending.join(new_schema_ids, "schema_id", "left_semi").drop(
                "schema_id"
            )
            frames = frames.unionByName(
                retry_frames.withColumn("recovered", F.lit(True))
            )

        decoded = materialize(
            clear_decoded_bytes(decode_frames(frames, writer_schemas))
        )
        has_unknown_schema = F.col("status") == "unknown_schema"
        unresolved = decoded.where(has_unknown_schema).select(*pending.columns)
        resolved = decoded.where(~has_unknown_schema)
        if job.strict:
            require_valid(resolved)
        writes = [lambda: typed_log.add(filter_accepted(resolved), label)]
        if has_new_schemas:
            writes.append(
                lambda: pending_table.replace(
                    unresolved.unionByName(
                        pending.join(new_schema_ids, "schema_id", "anti")
                    ),
                    label,
                )
            )
        else:
            writes.append(lambda: pending_table.add(unresolved, label))
        if job.quarantine:
            writes.append(
                lambda: quarantine(
                    resolved, job.quarantine, schemas.UNDECODED_FRAMES, label
                )
            )
        run_together(spark, *writes)

    source = job.read(spark, schemas.LOGIN_FRAMES)
    return run_with_final_batch(
        source,
        job,
        process_batch,
        live_registry.snapshots,
        lambda: not find_new_schema_ids(live_registry.now()).isEmpty(),
    )


def decoding_report(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return each frame's outcome: ``decoded``, ``recovered``, ``waiting`` for its schema, or ``rejected``."""
    outcome = F.when(F.col("recovered"), "recovered").otherwise("decoded")
    report = job.output_table(spark, TYPED_LOG).read().withColumn("outcome", outcome)
    rejected_table = quarantine_table(spark, job.quarantine, schemas.UNDECODED_FRAMES)
    for outcome_name, table in {
        "waiting": _pending_frames_table(spark, job),
        "rejected": rejected_table,
    }.items():
        report = report.unionByName(
            table.read().withColumn("outcome", F.lit(outcome_name)),
            allowMissingColumns=True,
        )
    return report.select("seq", "outcome", "schema_id", *schemas.RECORD_FIELDS)


def _pending_frames_table(spark: SparkSession, job: StreamJob) -> Table:
    return job.state_table(spark, "waiting_frames", _PENDING_FRAMES)
