"""Streaming sources and sinks for logs. A log is a Parquet directory or ``kafka://host:port[,host:port]/topic``.

Topics require Spark's Kafka connector on the classpath.
"""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from knockwatch import schemas
from knockwatch.operators.json_records import parse_records
from knockwatch.sources.folders import Folder
from knockwatch.sources.tables import Layout, Table

TOPIC_FORMAT = "kafka"
TOPIC_BATCH_ROWS = 5_000_000
# Each task caches its micro-batch partition as one decoded block, several times larger than the source files.
SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_TOPIC_SCHEME = "kafka://"
_MAX_PARTITIONS = 2**16


class Topic(NamedTuple):
    """A Kafka topic and its bootstrap servers."""

    servers: str
    name: str

    @staticmethod
    def at(location: str) -> "Topic | None":
        """Parse ``location`` as a topic URI, or return ``None`` if it is a file system path."""
        if not location.startswith(_TOPIC_SCHEME):
            return None
        servers, _, name = location.removeprefix(_TOPIC_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(
                f"{location!r} is not of the form {_TOPIC_SCHEME}host:port/topic"
            )
        return Topic(servers, name)


class BatchLimits(NamedTuple):
    """Micro-batch size limits: ``files`` or ``bytes`` for a file source, ``rows`` for a topic."""

    files: int | None = None
    bytes: int | None = None
    rows: int = TOPIC_BATCH_ROWS


def read_snapshot(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Batch-read the current table snapshot at ``location``, or all its files if it has no commits."""

    def read_batch(read_schema: str) -> DataFrame:
        table = Table(spark, location, Layout(read_schema))
        if table.labels():
            return table.read()
        return (
            spark.read.schema(read_schema)
            .option("recursiveFileLookup", True)
            .parquet(location)
        )

    return _read_with_schema(read_batch, schema)


def read_log(
    spark: SparkSession, location: str, schema: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Stream a log with the declared ``schema`` from its earliest offset."""
    if topic := Topic.at(location):
        options = {
            "kafka.bootstrap.servers": topic.servers,
            "subscribe": topic.name,
            "startingOffsets": "earliest",
        }
        reader = spark.readStream.format(TOPIC_FORMAT).options(
            **options, maxOffsetsPerTrigger=limits.rows
        )
        # Without minPartitions, decoding is limited to one task per Kafka partition regardless of cluster size.
        return parse_broker_messages(
            reader.option(
                "minPartitions", spark.sparkContext.defaultParallelism
            ).load(),
            schema,
        )
    if Table(spark, location, Layout(schema)).was_rewritten():
        raise ValueError(
            f"The table at {location} has been rewritten, so a stream would see rows twice"
        )
    pattern = to_exact_glob(spark, location)

    def read_stream(session: SparkSession) -> DataFrame:
        return _read_with_schema(
            lambda read_schema: file_reader(session, limits)
            .schema(read_schema)
            .parquet(pattern),
            schema,
        )

    return read_with_small_splits(spark, read_stream)


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream with ``read``, limiting each task to :data:`SPLIT_BYTES` if the files are splittable.

    Spark splits files using the config of the session that opened them. A dedicated session keeps the
    limit for the lifetime of the stream without changing the config of ``spark``, which owns the result.
    """
    reader_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(name, value)
    configured_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_SPLIT_SETTING)
        )
    )
    reader_session.conf.set(_SPLIT_SETTING, min(SPLIT_BYTES, configured_bytes))
    view_name = f"files_{uuid.uuid4().hex}"
    read(reader_session).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def file_reader(spark: SparkSession, limits: BatchLimits) -> DataStreamReader:
    """Build a recursive stream reader for non-hidden files. With no limit, a micro-batch reads all new files."""
    if limits.files and limits.bytes:
        raise ValueError("Limit a micro-batch by files or by bytes, not by both")
    trigger_limits = {
        "maxFilesPerTrigger": limits.files,
        "maxBytesPerTrigger": limits.bytes,
    }
    # By default, Spark skips a new file whose modification time is more than a week older than the latest file's.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.options(
        **{name: limit for name, limit in trigger_limits.items() if limit}
    )


def to_exact_glob(spark: SparkSession, location: str) -> str:
    """Return a glob matching only ``location``. File streams accept a single file only through a glob."""
    if not Folder(spark, location).exists():
        raise FileNotFoundError(f"There is no log at {location}")
    parent, separator, name = re.sub(
        r"([\\*?\[\]{},])", r"\\\1", location.rstrip("/")
    ).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def parse_broker_messages(messages_df: DataFrame, schema: str) -> DataFrame:
    """Convert Kafka messages to the log schema for frames, JSON records or published results.

    Rows also keep their ``partition_id`` and ``log_offset``. Sequence numbers are unique across partitions
    but only reflect ordering within a partition. JSON records include their parse ``status`` and the raw
    ``message`` for quarantining.
    """
    seq = F.col("offset") * _MAX_PARTITIONS + F.col("partition")
    key = F.col("key").cast("string").alias("record_key")
    value = F.col("value")
    position_cols = [
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("log_offset"),
    ]
    if schema == schemas.PUBLISHED_RESULTS:
        result_cols = [
            seq.alias("result_seq"),
            F.col("timestamp").alias("published_at"),
            key,
        ]
        return messages_df.select(
            *result_cols, value.cast("string").alias("record_value"), *position_cols
        )
    envelope_cols = [
        seq.alias("seq"),
        F.col("partition").alias("shard"),
        F.col("timestamp").alias("received_at"),
        key,
    ]
    if schema == schemas.LOGIN_FRAMES:
        return messages_df.select(*envelope_cols, value.alias("frame"), *position_cols)
    if schema in (schemas.LOGINS, schemas.PARTITIONED_LOGINS):
        parsed_df = parse_records(
            messages_df.select(*envelope_cols, *position_cols, value.alias("message")),
            "message",
        )
        return parsed_df.select(
            *Layout(schemas.PARTITIONED_LOGINS).names, "message", "status"
        )
    raise ValueError(f"A topic cannot carry rows of the shape {schema}")


def create_log(spark: SparkSession, location: str) -> None:
    """Create a missing log directory so readers can start before writers. Topic creation is left to the broker."""
    if not Topic.at(location):
        Folder(spark, location).create()


def append_to_log(
    df: DataFrame, location: str, layout: Layout, label: str, key: Column, value: Column
) -> None:
    """Append ``df`` to a directory exactly once per ``label``, or publish its ``key`` and ``value`` to a topic.

    Topic delivery is at-least-once: a micro-batch is resent if the job stops before checkpointing it.
    """
    if topic := Topic.at(location):
        options = {"kafka.bootstrap.servers": topic.servers, "topic": topic.name}
        messages_df = df.select(key.alias("key"), value.alias("value"))
        messages_df.write.format(TOPIC_FORMAT).options(**options).mode("append").save()
    else:
        Table(df.sparkSession, location, layout).add(df, label)


def _read_with_schema(read: Callable[[str], DataFrame], schema: str) -> DataFrame:
    """Read a directory with ``schema``, also accepting the ``key`` and ``value`` columns this library publishes."""
    if "record_value" not in Layout(schema).names:
        return read(schema)
    coalesced_cols = {
        f"record_{name}": F.coalesce(f"record_{name}", name)
        for name in ("key", "value")
    }
    return (
        read(f"{schema}, key string, value string")
        .withColumns(coalesced_cols)
        .drop("key", "value")
    )
