"""Check that streaming results do not depend on micro-batch boundaries or on where a job is interrupted.

The events for jean and thomas are the golden values from FIXTURES.md. All other events are synthetic.
"""

import json
import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from knockwatch import schemas
from knockwatch.operators.windows import Tumbling
from knockwatch.plans import streams
from knockwatch.plans.windows import SESSION_WINDOW_TOTALS_SQL
from knockwatch.sources.inputs import read_input
from knockwatch.sources.store import WINDOW_TOTALS, quarantine_table, totals_table
from knockwatch.sources.tables import Table
from knockwatch.streaming import alerts, ingest, sessions, watermarked, windowing
from knockwatch.streaming.job import StreamJob
from tests import by_hand
from tests.support import (
    T0,
    append,
    to_multiset,
    make_login_rows,
    make_login_row,
    ms_to_datetime,
    read_rows,
    run_in_segments,
    run_sql,
    split_into_segments,
)

ORDERED_JOBS = [
    (windowing.maintain_window_table, WINDOW_TOTALS, streams.LIVE_WINDOW_TABLE_SQL),
    (windowing.log_running_totals, windowing.TOTAL_UPDATES, streams.RUNNING_TOTALS_SQL),
    (
        alerts.alert_on_window_total,
        alerts.THRESHOLD_ALERTS,
        streams.THRESHOLD_ALERT_STREAM_SQL,
    ),
    (
        alerts.alert_on_trailing_total,
        alerts.SLIDING_ALERTS,
        streams.SLIDING_ALERT_STREAM_SQL,
    ),
    (
        alerts.notify_new_addresses,
        alerts.NEW_ADDRESS_NOTICES,
        streams.NEW_ADDRESS_STREAM_SQL,
    ),
    (ingest.drop_resends, ingest.CLEAN_LOG, streams.DROP_RESENDS_STREAM_SQL),
]
UNORDERED_JOBS = [
    (alerts.alert_on_spraying, alerts.SPRAY_ALERTS, streams.SPRAY_ALERT_STREAM_SQL),
    (
        alerts.pair_shared_addresses,
        alerts.SHARED_ADDRESS_PAIRS,
        streams.SHARED_ADDRESS_JOIN_STREAM_SQL,
    ),
    (
        watermarked.maintain_account_status,
        watermarked.ACCOUNT_STATUS,
        streams.ACCOUNT_STATUS_STREAM_SQL,
    ),
]


@pytest.fixture
def job(tmp_path):
    return StreamJob.under(str(tmp_path), f"{tmp_path}/log")


def assert_output_matches_sql(spark, job, layout, input_dir, reference_sql):
    expected = run_sql(input_dir, reference_sql)
    columns = [name for name in expected.column_names if name in layout.names]
    assert to_multiset(job.output_table(spark, layout).read(), *columns) == to_multiset(
        expected.select(columns)
    )


@pytest.mark.parametrize(
    "case", ORDERED_JOBS + UNORDERED_JOBS, ids=lambda case: case[0].__name__
)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, awkward_dir, job, case
):
    run, layout, reference_sql = case
    job = replace(job, compact_after=2)
    run_in_segments(
        partial(run, spark),
        job,
        split_into_segments(awkward_dir, "logins", in_order=case in ORDERED_JOBS),
    )
    assert_output_matches_sql(spark, job, layout, awkward_dir, reference_sql)


def test_later_batches_extend_and_merge_open_sessions(spark, awkward_dir, job):
    century_ms = 100 * 365 * 86_400_000
    segments = [
        *split_into_segments(awkward_dir, "logins", in_order=False),
        [make_login_row(2**63 - 1, "zed", "z", 2 * century_ms)],
    ]
    run_in_segments(
        partial(sessions.publish_sessions, spark, grace_ms=century_ms), job, segments
    )
    assert_output_matches_sql(
        spark, job, sessions.CLOSED_SESSIONS, awkward_dir, SESSION_WINDOW_TOTALS_SQL
    )


def test_redelivered_results_are_deduplicated_across_batches(spark, awkward_dir, job):
    segments = split_into_segments(awkward_dir, "published_results", in_order=False)
    run_in_segments(
        partial(ingest.consume_results, spark), job, segments, schemas.PUBLISHED_RESULTS
    )
    assert_output_matches_sql(
        spark,
        job,
        ingest.RECEIVED_RESULTS,
        awkward_dir,
        streams.INGEST_PUBLISHED_RESULTS_SQL,
    )


def test_archive_and_quarantine_preserve_all_input_rows(
    spark, awkward_dir, job, tmp_path
):
    job = replace(job, quarantine=f"{tmp_path}/quarantine")
    segments = split_into_segments(awkward_dir, "logins")
    run_in_segments(partial(ingest.archive_log, spark), job, segments)
    quarantined_df = (
        quarantine_table(spark, job.quarantine, schemas.LOGINS).read().drop("reason")
    )
    archived_df = job.output_table(spark, ingest.EVENT_ARCHIVE).read()
    assert to_multiset(archived_df, *quarantined_df.columns) + to_multiset(
        quarantined_df
    ) == to_multiset(sum(segments, []))
    assert list(Path(job.output).glob("*/day=2021-03-17"))


def read_decoded_events(input_dir):
    registry = {
        row["schema_id"]: row["schema_json"]
        for row in read_rows(input_dir, "login_schemas")
    }
    return by_hand.events(
        [
            row | by_hand.decode(row["frame"], registry)
            for row in read_rows(input_dir, "login_frames")
        ]
    )


def test_main_job_matches_record_at_a_time_reference(spark, data_dir):
    assert to_multiset(streams.failed_login_stream(spark, data_dir)) == to_multiset(
        by_hand.simulate_published_windows(read_decoded_events(data_dir))
    )


def test_batched_main_job_handles_grace_period_longer_than_window(
    spark, awkward_dir, job, tmp_path
):
    job = replace(job, quarantine=f"{tmp_path}/quarantine")
    events = read_decoded_events(awkward_dir)
    registry_df = read_input(spark, awkward_dir, "login_schemas")
    segments = split_into_segments(awkward_dir, "login_frames")
    run = partial(
        windowing.publish_closed_windows,
        spark,
        windows=Tumbling(7_000, 15_500),
        registry=registry_df,
    )
    run_in_segments(run, job, segments, schemas.LOGIN_FRAMES)
    output_df = job.output_table(spark, windowing.PUBLISHED_WINDOWS).read()
    assert to_multiset(output_df) == to_multiset(
        by_hand.simulate_published_windows(events, 7_000, 15_500)
    )
    valid_seqs = {event["seq"] for event in events}
    quarantined_df = quarantine_table(
        spark, job.quarantine, schemas.LOGIN_FRAMES
    ).read()
    assert to_multiset(quarantined_df.drop("reason")) == to_multiset(
        [row for row in sum(segments, []) if row[0] not in valid_seqs]
    )
    assert {("bad_body",), ("unknown_schema",), ("bad_timestamp",)} <= set(
        to_multiset(quarantined_df, "reason")
    )


def read_published_records(spark, job):
    records = job.output_table(spark, windowing.PUBLISHED_WINDOWS).read().collect()
    parsed_records = [(row.key, json.loads(row.value)) for row in records]
    return sorted(
        (key, value["loginattempt"], value["ipadress"]) for key, value in parsed_records
    )


def test_event_from_one_user_closes_windows_for_all_users(spark, job):
    jean_logins = [("jean", "192.13.12.15", offset_ms) for offset_ms in (0, 500, 1000)]
    thomas_logins = [("thomas", "192.13.14.15", offset_ms) for offset_ms in (0, 1000)]
    append(job, make_login_rows(*jean_logins, *thomas_logins, ("jean", "", 15_500)))
    windowing.publish_closed_windows(spark, job)
    assert read_published_records(spark, job) == [
        ("jean", 3, "192.13.12.15"),
        ("thomas", 2, "192.13.14.15"),
    ]
    assert job.output_table(spark, windowing.PUBLISHED_WINDOWS).read().where(
        "key = 'jean'"
    ).first().value == (
        '{"username": "jean", "ipadress": "192.13.12.15", "loginattempt": 3, "timestamp": "2021-03-17T09:02:01.000Z"}'
    )


GRACE_PERIOD_BOUNDARY_LOGINS = make_login_rows(
    ("a", "ip1", 1000),
    ("b", "ip9", 10_004),
    ("a", "ip2", 500),
    ("b", "ip9", 10_005),
    ("a", "ip3", 9999),
    ("b", "ip8", 10_000),
)


@pytest.mark.parametrize("rows_per_run", [1, 6])
def test_grace_period_expires_at_exactly_five_milliseconds(spark, job, rows_per_run):
    for start in range(0, len(GRACE_PERIOD_BOUNDARY_LOGINS), rows_per_run):
        append(job, GRACE_PERIOD_BOUNDARY_LOGINS[start : start + rows_per_run])
        windowing.publish_closed_windows(spark, job)
    assert read_published_records(spark, job) == [("a", 2, "ip2")]


@pytest.mark.parametrize("failing", ["clocks", "open_windows", "output", "totals"])
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, job, tmp_path, monkeypatch, failing
):
    run = partial(
        windowing.publish_closed_windows, spark, job, totals=f"{tmp_path}/totals"
    )
    append(job, GRACE_PERIOD_BOUNDARY_LOGINS[:2])
    run()
    append(job, GRACE_PERIOD_BOUNDARY_LOGINS[2:])
    original_write = Table._write

    def write_or_crash(table, *args):
        if table.location.endswith(failing):
            raise OSError("simulated crash")
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Table, "_write", write_or_crash)
        run()
    append(job, [make_login_row(9, "c", "ip0", 60_000)])
    run()
    assert read_published_records(spark, job) == [("a", 2, "ip2"), ("b", 3, "ip8")]
    totals_df = totals_table(spark, f"{tmp_path}/totals").read()
    assert to_multiset(totals_df, "username", "loginattempt") == to_multiset(
        [("a", 2), ("b", 3), ("c", 1)]
    )


def test_restart_reads_only_new_rows(spark, job):
    for rows in (
        GRACE_PERIOD_BOUNDARY_LOGINS[:4],
        GRACE_PERIOD_BOUNDARY_LOGINS[4:],
        [],
    ):
        if rows:
            append(job, rows)
        query = windowing.publish_closed_windows(spark, job)
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )


def test_lookups_see_current_totals_while_the_job_runs(spark, job):
    append(job, [make_login_row(1, "ann", "a", 0)])
    query = windowing.maintain_window_table(
        spark, replace(job, interval="100 milliseconds")
    )
    try:
        for seq, expected in ((2, (1, "a")), (3, (2, "b"))):
            query.processAllAvailable()
            assert to_multiset(
                totals_table(spark, job.output).read(), "loginattempt", "ipadress"
            ) == to_multiset([expected])
            append(job, [make_login_row(seq, "ann", "b", 0)])
        query.processAllAvailable()
    finally:
        query.stop()


def test_strict_job_fails_on_invalid_row_before_writing(spark, job):
    append(
        job,
        [
            *GRACE_PERIOD_BOUNDARY_LOGINS,
            (7, 0, ms_to_datetime(T0), None, "ann", None, 1, "x"),
        ],
    )
    with pytest.raises(StreamingQueryException, match="seq 7: missing_field"):
        windowing.publish_closed_windows(spark, replace(job, strict=True))
    assert not read_published_records(spark, job)


def test_ordered_job_fails_on_out_of_order_seq(spark, job):
    append(job, GRACE_PERIOD_BOUNDARY_LOGINS[3:])
    windowing.publish_closed_windows(spark, job)
    append(job, [make_login_row(2, "a", "ip1", 0, shard=1)])
    with pytest.raises(
        StreamingQueryException, match="position 2 came after position 5"
    ):
        windowing.publish_closed_windows(spark, job)


def test_resharding_by_username_aggregates_across_source_shards(spark, job):
    append(
        job,
        make_login_rows(
            ("ann", "a", 0, 1, 0), ("ann", "b", 1, 1, 1), ("ann", "c", 20_000, 1, 2)
        ),
    )
    windowing.publish_closed_windows(spark, replace(job, shards=4))
    assert read_published_records(spark, job) == [("ann", 2, "b")]


def test_resuming_with_different_window_size_raises(spark, job):
    append(job, GRACE_PERIOD_BOUNDARY_LOGINS)
    windowing.publish_closed_windows(spark, job)
    with pytest.raises(ValueError, match="built with size_ms=10000"):
        windowing.publish_closed_windows(spark, job, Tumbling(size_ms=60_000))


def test_missing_source_raises(spark, job):
    with pytest.raises(FileNotFoundError, match=re.escape(job.source)):
        windowing.publish_closed_windows(spark, job)


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (watermarked.publish_tumbling_windows, [(3, "c")]),
        (watermarked.publish_hopping_windows, [(1, "a"), (2, "c"), (1, "c"), (1, "b")]),
        (sessions.publish_sessions, [(3, "c")]),
    ],
)
def test_watermarked_jobs_retain_state_and_never_reopen_closed_windows(
    spark, job, run, expected
):
    rows = make_login_rows(
        ("ann", "a", 0),
        ("ann", "b", 9000),
        ("ann", "c", 4000),
        ("bob", "z", 60_000),
        ("ann", "late", 1),
    )
    for segment in (rows[:1], rows[1:3], rows[3:4], rows[4:]):
        append(job, segment)
        run(spark, job)
    assert to_multiset(
        spark.read.parquet(job.output), "event_count", "ipadress"
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("run", "closing_time"),
    [
        (watermarked.publish_tumbling_windows, 10_005),
        (watermarked.publish_hopping_windows, 5_005),
        (sessions.publish_sessions, 7_005),
    ],
)
def test_watermarked_jobs_close_windows_at_the_exact_millisecond(
    spark, job, run, closing_time
):
    original_conf = spark.conf.getAll
    rows = make_login_rows(
        ("ann", "a", 2000), ("bob", "z", closing_time - 1), ("bob", "z", closing_time)
    )
    for segment, expected_closed_count in ((rows[:2], 0), (rows[2:], 1)):
        append(job, segment)
        run(spark, job)
        assert spark.read.parquet(job.output).count() == expected_closed_count
    assert spark.conf.getAll == original_conf
