"""Tests for long-running and rerun jobs: compaction, expiry, vacuuming, schema evolution and idempotency.

All usernames and addresses are synthetic.
"""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from knockwatch import schemas
from knockwatch.batch.lookup import lookup_all
from knockwatch.cli import main
from knockwatch.functions.instants import DAY_MS
from knockwatch.plans import streams
from knockwatch.sources.store import SHARD_TOTALS, WINDOW_TOTALS, totals_table
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming import decoding, expiry, windowing
from knockwatch.streaming.job import StreamJob
from tests import by_hand
from tests.support import (
    T0,
    append,
    to_multiset,
    create_df,
    ms_to_iso,
    make_login_rows,
    make_login_row,
    drop_last_checkpoint_commit,
    ms_to_datetime,
    run_in_segments,
    run_sql,
    split_into_segments,
    write_rows,
)

NOTES_LAYOUT = Layout("name string, at bigint", key=("name", "at"), time="at")


@pytest.fixture
def job(tmp_path):
    return StreamJob.under(str(tmp_path), f"{tmp_path}/log")


def run(*commands: str) -> None:
    for command in commands:
        main(command.split())


def sum_login_attempts(spark, location) -> int:
    return sum(
        row.loginattempt for row in totals_table(spark, str(location)).read().collect()
    )


def test_compaction_and_expiry_do_not_rewrite_unaffected_partitions(spark, tmp_path):
    def list_partition_files(day):
        return table.between(day * DAY_MS, day * DAY_MS).inputFiles()

    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    table.add(
        create_df(
            spark, [("a", day * DAY_MS) for day in range(3)], NOTES_LAYOUT.columns
        ),
        "one",
    )
    table.add(create_df(spark, [("b", 2 * DAY_MS)], NOTES_LAYOUT.columns), "two")
    original_files = list_partition_files(1)
    table.drop_before(DAY_MS)
    table.compact()
    assert (
        list_partition_files(1) == original_files
        and len(list_partition_files(2)) == 1
        and table.days() == [DAY_MS, 2 * DAY_MS]
    )

    # Superseded directories can be deleted in any order without making an expired partition visible again.
    while superseded_dirs := table.superseded():
        shutil.rmtree(superseded_dirs[-1])
        result_df = Table(spark, str(tmp_path), NOTES_LAYOUT).read()
        assert to_multiset(result_df) == to_multiset(
            [("a", DAY_MS), ("a", 2 * DAY_MS), ("b", 2 * DAY_MS)]
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_streaming_job_can_replay_after_compaction_expiry_and_vacuum(
    spark, job, tmp_path
):
    job = replace(
        job, files_per_batch=1, compact_after=2, vacuum=True, retention_ms=DAY_MS
    )
    for seq in range(9):
        append(job, [make_login_row(seq, "ann", "a", seq // 2 * DAY_MS)])
    publish = partial(
        windowing.publish_closed_windows, spark, job, totals=f"{tmp_path}/totals"
    )
    publish()
    for table in ("totals", "state/clocks", "state/open_windows"):
        assert len(list((tmp_path / table).glob("commit=*"))) <= 5
    assert {day.name for day in tmp_path.glob("totals/*/day=*")} <= {
        f"day=2021-03-{day}" for day in (19, 20, 21)
    }

    drop_last_checkpoint_commit(job)
    append(job, [make_login_row(9, "ann", "a", 4 * DAY_MS)])
    publish()
    totals_df = totals_table(spark, f"{tmp_path}/totals").read()
    assert to_multiset(totals_df, "window_start_ms", "loginattempt") == to_multiset(
        [(T0 + 3 * DAY_MS, 2), (T0 + 4 * DAY_MS, 2)]
    )
    assert job.output_table(spark, windowing.PUBLISHED_WINDOWS).read().count() == 4


@pytest.mark.parametrize(("shards", "days_kept"), [(1, 1), (None, 2)])
def test_running_totals_state_is_evicted_only_when_all_shards_are_known(
    spark, job, shards, days_kept
):
    append(job, make_login_rows(("ann", "a", 0), ("ann", "a", 3 * DAY_MS)))
    windowing.log_running_totals(spark, replace(job, shards=shards))
    assert len(job.state_table(spark, "sums", WINDOW_TOTALS).days()) == days_kept


def test_per_shard_expiry_is_consistent_across_batches_and_replay(
    spark, awkward_dir, job, tmp_path
):
    job = replace(job, compact_after=2, vacuum=True)
    expiry_log = Table(spark, f"{tmp_path}/expired", expiry.EXPIRY_LOG)
    maintain_store = partial(
        expiry.maintain_expiring_store, spark, expiry_log=expiry_log.location
    )
    run_in_segments(maintain_store, job, split_into_segments(awkward_dir, "logins"))
    store = job.output_table(spark, SHARD_TOTALS)
    expected = run_sql(awkward_dir, streams.STORE_EXPIRY_STREAM_SQL)
    assert to_multiset(
        store.read().union(expiry_log.read()), *expected.column_names
    ) == to_multiset(expected)
    unexpired_keys = {
        (username, start)
        for _, username, start, *_, expired_by in to_multiset(expected)
        if expired_by is None
    }
    assert to_multiset(
        lookup_all(store, ms_to_iso(0), ms_to_iso(T0 + DAY_MS)),
        "username",
        "window_start_ms",
    ) == to_multiset(list(unexpired_keys))


def make_frame_row(seq: int, schema_id: int, offset_ms: int) -> tuple:
    record = ["ann", "a", 1, ms_to_iso(T0 + offset_ms)]
    return (
        seq,
        0,
        ms_to_datetime(T0),
        None,
        by_hand.build_frame(
            schema_id, *(record if schema_id == 1 else reversed(record))
        ),
    )


def register(tmp_path, schema_id: int) -> str:
    fields = (
        schemas.RECORD_TYPES
        if schema_id == 1
        else dict(reversed(schemas.RECORD_TYPES.items()))
    )
    rows = [(schema_id, by_hand.avro_schema(fields))]
    return str(
        Path(
            write_rows(
                tmp_path / f"registry/{schema_id}.parquet", rows, schemas.LOGIN_SCHEMAS
            )
        ).parent
    )


def test_publish_job_loads_schema_registered_at_runtime(spark, job, tmp_path):
    append(job, [make_frame_row(1, 1, 0)], schemas.LOGIN_FRAMES)
    long_running_job = replace(job, interval="100 milliseconds")
    query = windowing.publish_closed_windows(
        spark, long_running_job, registry=register(tmp_path, 1)
    )
    try:
        query.processAllAvailable()
        register(tmp_path, 2)
        append(
            job,
            [make_frame_row(2, 2, 1), make_frame_row(3, 2, 60_000)],
            schemas.LOGIN_FRAMES,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        '"loginattempt": 2'
        in job.output_table(spark, windowing.PUBLISHED_WINDOWS).read().first().value
    )


def test_pending_frames_are_recovered_exactly_once_without_new_frames(
    spark, job, tmp_path
):
    job = replace(job, quarantine=f"{tmp_path}/quarantine")
    append(
        job,
        [make_frame_row(1, 2, 0), make_frame_row(2, 1, 0), make_frame_row(3, 9, 0)],
        schemas.LOGIN_FRAMES,
    )
    for schema_id in (1, 2, 2):
        decoding.decode_with_recovery(spark, job, register(tmp_path, schema_id))
    assert to_multiset(
        decoding.decoding_report(spark, job), "seq", "outcome", "username"
    ) == to_multiset(
        [(1, "recovered", "ann"), (2, "decoded", "ann"), (3, "waiting", None)]
    )


def test_log_conversion_is_idempotent(spark, tmp_path, capsys):
    logins_path = write_rows(
        tmp_path / "logins.parquet",
        make_login_rows(("ann", "a", 0, 3), ("ann", "a", 1, 4)),
    )
    encode_cmd = f"log encode --output {tmp_path}/frames --rejects {tmp_path}/incomplete --logins"
    decode_cmd = f"log decode --frames {tmp_path}/frames --output {tmp_path}/decoded --rejects {tmp_path}/foreign"
    publish_cmd = f"stream publish --output {tmp_path}/out --state {tmp_path}/state --totals {tmp_path}/live --source"
    backfill_cmd = (
        f"store backfill --logins {tmp_path}/decoded --totals {tmp_path}/replayed"
    )
    run(
        *[f"{encode_cmd} {logins_path}", decode_cmd, backfill_cmd] * 2,
        f"{publish_cmd} {tmp_path}/frames",
    )
    assert (
        sum_login_attempts(spark, tmp_path / "live")
        == sum_login_attempts(spark, tmp_path / "replayed")
        == 7
    )

    other_path = write_rows(
        tmp_path / "other.parquet", make_login_rows(("bob", "b", 0))
    )
    for invalid_cmd, reason in {
        f"{encode_cmd} {other_path}": "other rows",
        f"{publish_cmd} {tmp_path}/replayed": "rewritten",
    }.items():
        with pytest.raises(SystemExit):
            run(invalid_cmd)
        assert reason in capsys.readouterr().err


def test_merge_is_idempotent_after_compaction_and_vacuum(spark, tmp_path):
    logins_path = write_rows(
        tmp_path / "logins.parquet", make_login_rows(("ann", "a", 0, 7))
    )
    merge_cmd = f"store merge --logins {logins_path} --totals {tmp_path}/totals --rejects {tmp_path}/unusable --label"
    run(
        f"{merge_cmd} monday",
        f"{merge_cmd} tuesday",
        f"store compact --totals {tmp_path}/totals",
    )
    superseded_dirs = totals_table(spark, f"{tmp_path}/totals").superseded()
    for directory in superseded_dirs:
        shutil.rmtree(directory)
    run(f"{merge_cmd} monday", f"{merge_cmd} tuesday")
    assert (
        len(superseded_dirs) == 2
        and sum_login_attempts(spark, tmp_path / "totals") == 14
    )


def test_dump_and_publish_preserve_totals_exceeding_int32(spark, tmp_path):
    logins_path = write_rows(
        tmp_path / "logins.parquet",
        make_login_rows(*[("ann", "a", 0, 2**30)] * 3, ("zed", "z", 10**5, 0)),
    )
    run(
        f"stream publish --decoded --source {logins_path} --output {tmp_path}/out --state {tmp_path}/a",
        f"store rebuild --logins {logins_path} --totals {tmp_path}/t",
        f"stream consume --source {tmp_path}/out --output {tmp_path}/consumed --state {tmp_path}/b",
        f"log reconcile --logins {logins_path} --results {tmp_path}/out --output {tmp_path}/found --rejects {tmp_path}/bad",
        f"store dump --totals {tmp_path}/t --output {tmp_path}/changes",
        f"store restore --changes {tmp_path}/changes --totals {tmp_path}/restored --rejects {tmp_path}/damaged",
    )
    assert (
        sum_login_attempts(spark, tmp_path / "consumed")
        == sum_login_attempts(spark, tmp_path / "restored")
        == 3 * 2**30
    )
    assert spark.read.parquet(f"{tmp_path}/found").collect() == []
