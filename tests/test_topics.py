"""Tests for jobs that read partitioned logs, using a fake connector with Kafka's columns and options.

All usernames, addresses and malformed messages are synthetic.
"""

import json
import random
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from knockwatch import schemas
from knockwatch.operators.frames import default_schema_registry
from knockwatch.plans import streams
from knockwatch.sources import logs
from knockwatch.sources.store import quarantine_table
from knockwatch.sources.tables import Table
from knockwatch.streaming import ingest, sessions, watermarked
from knockwatch.streaming.job import StreamJob
from knockwatch.streaming.windowing import PUBLISHED_WINDOWS, publish_closed_windows
from tests import by_hand
from tests.support import (
    T0,
    append,
    to_multiset,
    ms_to_iso,
    make_login_row,
    datetime_to_ms,
    ms_to_datetime,
    read_rows,
    write_rows,
)

TOPIC = "kafka://broker:9092/logins"


def make_fake_connector(messages: list[tuple], output_dir: Path) -> type[DataSource]:
    partitions = {
        str(key): [row for row in messages if row[2] == key]
        for key in {row[2] for row in messages}
    }

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, limit):
            self.limit = limit

        def initialOffset(self):
            return dict.fromkeys(sorted(partitions), 0)

        def read(self, start):
            # Like the Kafka connector, split the batch limit across partitions in proportion to their lag.
            lags = {key: len(partitions[key]) - offset for key, offset in start.items()}
            read_fraction = min(self.limit / max(sum(lags.values()), 1), 1)
            end = {
                key: start[key] + (lag and max(int(lag * read_fraction), 1))
                for key, lag in lags.items()
            }
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(
                [
                    row
                    for key, rows in partitions.items()
                    for row in rows[start[key] : end[key]]
                ]
            )

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, rows):
            (output_dir / uuid.uuid4().hex).write_text(
                json.dumps([row.asDict() for row in rows])
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            assert (self.options["subscribe"], self.options["startingOffsets"]) == (
                "logins",
                "earliest",
            )
            assert int(self.options["minPartitions"]) >= 1
            return FakeKafkaReader(int(self.options["maxOffsetsPerTrigger"]))

        def writer(self, schema, overwrite):
            assert (self.options["topic"], self.options["kafka.bootstrap.servers"]) == (
                "results",
                "broker:9092",
            )
            return FakeKafkaWriter()

    return FakeKafkaDataSource


@pytest.fixture
def topic_job(spark, tmp_path, monkeypatch):
    """Return a factory that seeds the fake topic with messages and creates a job that reads it."""

    def make_job(messages: list[tuple]) -> StreamJob:
        (tmp_path / "outbox").mkdir()
        spark.dataSource.register(make_fake_connector(messages, tmp_path / "outbox"))
        monkeypatch.setattr(logs, "TOPIC_FORMAT", "stand_in")
        return StreamJob.under(f"{tmp_path}/job", TOPIC)

    return make_job


def make_message(
    partition: int, offset: int, username: str, address: str, time_offset_ms: int
) -> tuple:
    value = json.dumps(
        dict(
            zip(
                schemas.RECORD_FIELDS,
                (username, address, 1, ms_to_iso(T0 + time_offset_ms)),
            )
        )
    )
    return None, value.encode(), partition, offset, ms_to_datetime(T0 + time_offset_ms)


def drain_stream(query) -> None:
    """Process all available data, then stop. Only long-running queries read the fake topic in multiple batches."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def compute_expected_merge(rows: list[dict]) -> list[tuple]:
    max_arrival_by_partition = {}
    for row in sorted(rows, key=lambda row: (row["log_offset"], row["seq"])):
        received_ms = datetime_to_ms(row["received_at"])
        row["arrival_ms"] = max_arrival_by_partition[row["partition_id"]] = max(
            received_ms, max_arrival_by_partition.get(row["partition_id"], received_ms)
        )
    events = sorted(
        by_hand.events(rows),
        key=lambda row: (row["arrival_ms"], row["partition_id"], row["log_offset"]),
    )
    return [
        (event["seq"], position, event["arrival_ms"])
        for position, event in enumerate(events, start=1)
    ]


def test_decodes_topic_frames_and_publishes_json_to_output_topic(
    spark, tmp_path, topic_job
):
    # One user's unkeyed messages span two partitions with very different offsets.
    arrivals = [
        (0, 0, "ann", 0),
        (0, 1, "ann", 20_000),
        (1, 9_000, "ann", 500),
        (1, 9_001, "ann", 20_500),
    ]
    job = topic_job(
        [
            (
                None,
                by_hand.build_frame(
                    1, username, "a", 1, ms_to_iso(T0 + time_offset_ms)
                ),
                partition,
                offset,
                ms_to_datetime(T0 + time_offset_ms),
            )
            for partition, offset, username, time_offset_ms in arrivals
        ]
    )
    publish_closed_windows(
        spark,
        replace(job, output="kafka://broker:9092/results"),
        registry=default_schema_registry(spark),
    )
    (published,) = [
        message
        for file in (tmp_path / "outbox").iterdir()
        for message in json.loads(file.read_text())
    ]
    assert (
        published["key"] == "ann"
        and json.loads(published["value"])["loginattempt"] == 2
    )


def test_skewed_topic_output_matches_file_source_for_single_and_multiple_batches(
    spark, tmp_path, larger_dir, topic_job
):
    rng = random.Random(5)
    rows = sorted(read_rows(larger_dir, "logins"), key=lambda row: row["seq"])
    for i, row in enumerate(rows):
        weights = (
            (8, 1, 1)
            if i < len(rows) / 3
            else (0, 5, 1) if i < len(rows) / 2 else (1, 1, 6)
        )
        row |= {"partition_id": rng.choices(range(3), weights)[0], "log_offset": i * 2}
    values = [
        json.dumps({name: row[name] for name in schemas.RECORD_FIELDS}).encode()
        for row in rows
    ]
    job = topic_job(
        [
            (None, v, r["partition_id"], r["log_offset"], r["received_at"])
            for v, r in zip(values, rows)
        ]
    )

    position_by_seq = {
        seq: position for seq, position, _ in compute_expected_merge(rows)
    }
    resequenced_rows = [
        (position_by_seq[row["seq"]], *list(row.values())[1:8])
        for row in rows
        if row["seq"] in position_by_seq
    ]
    file_job = replace(
        StreamJob.under(
            f"{tmp_path}/folder", write_rows(tmp_path / "log.parquet", resequenced_rows)
        ),
        shards=3,
    )
    rate_limited_job = replace(
        StreamJob.under(f"{tmp_path}/bounded", TOPIC), rows_per_batch=8_000
    )
    drain_stream(
        publish_closed_windows(
            spark, replace(rate_limited_job, interval="10 milliseconds")
        )
    )
    for stream_job in (file_job, job, rate_limited_job):
        publish_closed_windows(spark, stream_job)

    expected_table, single_batch_table, multi_batch_table = (
        stream_job.output_table(spark, PUBLISHED_WINDOWS)
        for stream_job in (file_job, job, rate_limited_job)
    )
    assert (
        len(multi_batch_table.labels()) >= 4 and expected_table.read().count() > 15_000
    )
    assert (
        to_multiset(expected_table.read())
        == to_multiset(single_batch_table.read())
        == to_multiset(multi_batch_table.read())
    )


@pytest.mark.parametrize(
    "run",
    [
        watermarked.maintain_account_status,
        watermarked.publish_tumbling_windows,
        sessions.publish_sessions,
    ],
)
def test_latest_address_is_selected_by_timestamp_not_offset(spark, topic_job, run):
    job = topic_job(
        [
            make_message(0, 9_000, "ann", "old", 0),
            make_message(1, 0, "ann", "new", 900),
            make_message(1, 1, "bob", "z", 60_000),
        ]
    )
    drain_stream(run(spark, replace(job, interval="10 milliseconds")))
    (row,) = spark.read.parquet(job.output).where("username = 'ann'").collect()
    assert "new" in row.asDict().values()


def test_keyed_topic_tracks_stream_time_per_partition_and_quarantines_raw_payload(
    spark, tmp_path, topic_job
):
    invalid_payload = (
        b'{"username": 7, "ipadress": "a", "loginattempt": 1, "timestamp": "x"}'
    )
    delayed_messages = [
        (
            *make_message(1, offset, "bob", "b", time_offset_ms)[:4],
            ms_to_datetime(T0 + 10**6),
        )
        for offset, time_offset_ms in ((0, 0), (1, 20_000))
    ]
    job = topic_job(
        [
            make_message(0, 0, "ann", "a", 99_000),
            (b"key", invalid_payload, 0, 4, ms_to_datetime(T0)),
            *delayed_messages,
        ]
    )
    job = replace(job, keyed=True, quarantine=f"{tmp_path}/quarantine")
    publish_closed_windows(spark, job)
    assert to_multiset(
        job.output_table(spark, PUBLISHED_WINDOWS).read(), "shard", "key"
    ) == to_multiset([(1, "bob")])
    quarantined_rows = to_multiset(
        spark.read.parquet(job.quarantine),
        "partition_id",
        "log_offset",
        "record_key",
        "message",
        "reason",
    )
    assert quarantined_rows == to_multiset(
        [(0, 4, "key", invalid_payload, "not_a_record")]
    )


def test_load_lines_rejects_topic_sink(spark, tmp_path):
    with pytest.raises(ValueError, match="order of the lines"):
        ingest.load_lines(spark, StreamJob(str(tmp_path), TOPIC, f"{tmp_path}/state"))


def test_merge_order_matches_reference_implementation(spark, data_dir):
    merged_rows = streams.merge_partitions_stream(spark, data_dir).collect()
    assert to_multiset([row[:3] for row in merged_rows]) == to_multiset(
        compute_expected_merge(read_rows(data_dir, "site_logins"))
    )
    shard_assignments = {(row.username, row.new_shard) for row in merged_rows}
    assert len(shard_assignments) == len(dict(shard_assignments)) and set(
        dict(shard_assignments).values()
    ) in (set(), {0, 1, 2})


def test_merge_waits_for_lagging_partitions(spark, awkward_dir, tmp_path):
    rows = sorted(
        read_rows(awkward_dir, "site_logins"),
        key=lambda r: (-r["partition_id"], r["log_offset"], r["seq"]),
    )
    job = replace(
        StreamJob.under(str(tmp_path), f"{tmp_path}/log", quarantined=True),
        bytes_per_batch=1,
    )
    for start in range(0, len(rows), 200):
        append(
            job,
            [tuple(row.values()) for row in rows[start : start + 200]],
            schemas.PARTITIONED_LOGINS,
        )
    ingest.merge_partitions(spark, job)

    merged_table = job.output_table(spark, ingest.MERGED_LOG)
    expected = compute_expected_merge([dict(row) for row in rows])
    assert len(merged_table.labels()) == 3 and to_multiset(
        merged_table.read(), "source_seq", "seq", "arrival_ms"
    ) == to_multiset(expected)
    invalid_rows = [
        tuple(row.values())
        for row in rows
        if row["seq"] not in {event[0] for event in expected}
    ]
    assert to_multiset(
        quarantine_table(spark, job.quarantine, schemas.PARTITIONED_LOGINS)
        .read()
        .drop("reason")
    ) == to_multiset(invalid_rows)

    append(
        job, [(*make_login_row(0, "ann", "a", 0), 0, -1)], schemas.PARTITIONED_LOGINS
    )
    with pytest.raises(StreamingQueryException, match="went back to earlier offsets"):
        ingest.merge_partitions(spark, job)


def test_merge_recovers_buffered_events_after_crash_during_final_flush(
    spark, topic_job, monkeypatch
):
    job = topic_job(
        [make_message(0, 0, "ann", "a", 0), make_message(1, 0, "bob", "b", 5)]
    )
    original_write = Table._write

    def fail_on_closing_commit(table, df, commit):
        if table.location == job.output and commit.label.startswith("closing"):
            raise OSError("simulated crash")
        original_write(table, df, commit)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Table, "_write", fail_on_closing_commit)
        ingest.merge_partitions(spark, job)
    ingest.merge_partitions(spark, job)
    assert to_multiset(
        job.output_table(spark, ingest.MERGED_LOG).read(), "seq", "username"
    ) == to_multiset([(1, "ann"), (2, "bob")])
