"""End-to-end tests for the application and its CLI, from text files to lookup results.

The demo events and expected results are the golden values from FIXTURES.md. All other data is synthetic.
"""

import gzip
import json
import os
from pathlib import Path

import pytest

from knockwatch import schemas
from knockwatch.application import load_profile, run_application, build_window_overview
from knockwatch.cli import main
from knockwatch.plans.catalog import QUERIES
from knockwatch.sources.logs import Topic, parse_broker_messages
from knockwatch.sources.store import quarantine_table, totals_table
from knockwatch.streaming.ingest import load_lines, load_report
from knockwatch.streaming.job import StreamJob
from tests import by_hand
from tests.support import (
    T0,
    to_multiset,
    create_df,
    ms_to_iso,
    make_login_rows,
    ms_to_datetime,
    write_rows,
)

DEMO_LOGINS = [
    *[("mike", "205.23.45.45", offset_ms) for offset_ms in (0, 500, 700, 1000)],
    *[
        ("andrew", "190.23.45.45", offset_ms)
        for offset_ms in (1500, 1700, 1800, 2000, 2500)
    ],
]
MIKE_ALERT = '{"username":"mike","failattemptCount":4,"ipAddress":"205.23.45.45"}'
ANDREW_ALERT = '{"username":"andrew","failattemptCount":5,"ipAddress":"190.23.45.45"}'


def make_json_line(username, address, offset_ms):
    return json.dumps(
        dict(
            zip(
                schemas.RECORD_FIELDS, (username, address, 1, ms_to_iso(T0 + offset_ms))
            )
        )
    )


def write_lines(path: Path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def run_cli(capsys, command: str) -> str:
    main(command.split())
    return capsys.readouterr().out.strip()


def test_lookups_include_open_windows_before_publication(spark, tmp_path, capsys):
    write_lines(
        tmp_path / "incoming/first.jsonl",
        [*(make_json_line(*entry) for entry in DEMO_LOGINS), "# log rotated"],
    )
    result_path = run_cli(capsys, f"run --profile dev --root {tmp_path}")
    profile = load_profile("dev", root=tmp_path)
    assert to_multiset(spark.read.text(result_path)) == to_multiset(
        [(MIKE_ALERT,), (ANDREW_ALERT,)]
    )
    assert to_multiset(
        build_window_overview(spark, profile), "published", "in_answer"
    ) == {(False, True): 2}

    lookup_cmd = f"lookup --totals {profile.totals} --from {profile.lookup_from} --to {profile.lookup_to}"
    assert run_cli(capsys, lookup_cmd) == f"[{ANDREW_ALERT},{MIKE_ALERT}]"
    assert run_cli(capsys, f"{lookup_cmd} --username mike") == f"[{MIKE_ALERT}]"
    assert run_cli(capsys, f"{lookup_cmd} --username Mike") == "[]"
    run_cli(capsys, f"{lookup_cmd} --output {tmp_path}/answer")
    run_cli(
        capsys,
        f"log import-results --payloads {tmp_path}/answer --output {tmp_path}/in --rejects {tmp_path}/bad",
    )
    imported_df = spark.read.parquet(f"{tmp_path}/in")
    assert to_multiset(imported_df, "username", "failattemptCount") == to_multiset(
        [("mike", 4), ("andrew", 5)]
    )

    write_lines(
        tmp_path / "incoming/another.jsonl",
        [make_json_line("zed", "z", 60_000), make_json_line("mike", "too late", 1)],
    )
    run_application(spark, profile)
    assert to_multiset(
        build_window_overview(spark, profile),
        "username",
        "failattemptCount",
        "published",
    ) == to_multiset([("mike", 4, True), ("andrew", 5, True), ("zed", 1, False)])


def test_line_ids_are_sequential_across_splits_files_and_runs(spark, tmp_path):
    job = StreamJob.under(str(tmp_path), f"{tmp_path}/in [box]", quarantined=True)
    lines = [make_json_line(f"user{n}", "a", 0) for n in range(300)]
    write_lines(Path(job.source) / "b.jsonl", lines[100:250])
    write_lines(Path(job.source) / "a.jsonl", [f"{line}\r" for line in lines[:100]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        load_lines(spark, job)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # The last two lines are deliberately malformed: one is blank and the other is invalid UTF-8.
    (Path(job.source) / "0.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[250:]).encode() + b"\n\n\xff")
    )
    os.utime(Path(job.source) / "0.jsonl.gz", (T0 / 1000, T0 / 1000))
    for _ in range(2):
        load_lines(spark, job)

    frames = [
        by_hand.build_frame(1, f"user{n}", "a", 1, ms_to_iso(T0)) for n in range(300)
    ]
    assert to_multiset(load_report(spark, job), "line_id", "frame") == to_multiset(
        list(enumerate([*frames, None, None], start=1))
    )
    rejects_df = quarantine_table(spark, job.quarantine, schemas.LOGIN_LINES).read()
    assert to_multiset(rejects_df, "file_name", "reason") == to_multiset(
        [("0.jsonl.gz", "not_json"), ("0.jsonl.gz", "not_unicode")]
    )


def test_profiles_extend_defaults(tmp_path):
    config_path = tmp_path / "profiles.toml"
    config_path.write_text(
        '[default]\ngrace_ms = 500\n[site]\nroot = "/site"\noutput_log = "kafka://broker:9092/out"\n'
    )
    profile = load_profile("site", str(config_path), window_ms=60_000)
    assert (profile.totals, profile.grace_ms, profile.window_ms) == (
        "/site/totals",
        500,
        60_000,
    )
    assert Topic.at(profile.output_log) == ("broker:9092", "out")
    for name in ("site", "table"):
        with pytest.raises(ValueError):
            load_profile(name)


def test_broker_messages_parse_into_each_log_schema(spark):
    value = make_json_line("ann", "a", 0).encode()
    messages_df = create_df(
        spark,
        [
            (None, value, partition, offset, ms_to_datetime(T0))
            for partition, offset in ((0, 7), (1, 7), (0, 8))
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    for schema, last_value in (
        (schemas.LOGIN_FRAMES, value),
        (schemas.LOGINS, ms_to_iso(T0)),
        (schemas.PUBLISHED_RESULTS, value.decode()),
    ):
        assert to_multiset(
            parse_broker_messages(messages_df, schema), "partition_id", "log_offset"
        ) == to_multiset([(0, 7), (1, 7), (0, 8)])
        log_df = parse_broker_messages(messages_df, schema).select(
            create_df(spark, [], schema).columns
        )
        first, second, third = log_df.collect()
        assert log_df.dtypes == create_df(spark, [], schema).dtypes
        assert first[0] < second[0] < third[0] and first[-1] == last_value
    with pytest.raises(ValueError):
        Topic.at("kafka://broker:9092")


@pytest.fixture
def logins(tmp_path):
    burst = [(f"user{n % 6}", f"a{n // 8}", n * 100, 3) for n in range(16)]
    rows = make_login_rows(*burst, ("zed", "z", 90_000), ("user0", "late", 0))
    return write_rows(tmp_path / "logins.parquet", rows)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("publish --decoded --window-ms 1000 --grace-ms 0", 12),
        ("window-table", 7),
        ("running-totals", 17),
        ("tumbling --window-ms 60000", 6),
        ("hopping --window-ms 20000 --step-ms 10000", 12),
        ("sessions --gap-ms 599", 16),
        ("account-status", 7),
        ("threshold-alerts --threshold 7", 4),
        ("sliding-alerts --threshold 6 --span-ms 600", 10),
        ("spray-alerts --min-users 6", 2),
        ("new-addresses", 7),
        ("shared-addresses --within-ms 100", 14),
        ("archive", 18),
        ("drop-resends", 18),
    ],
)
def test_stream_commands(spark, tmp_path, capsys, logins, job, rows):
    run_cli(
        capsys,
        f"stream {job} --source {logins} --output {tmp_path}/output --state {tmp_path}/state",
    )
    assert spark.read.parquet(f"{tmp_path}/output").count() == rows


def test_store_and_log_commands(spark, tmp_path, capsys, logins):
    def sum_login_attempts(location):
        return sum(
            row.loginattempt
            for row in totals_table(spark, f"{tmp_path}/{location}").read().collect()
        )

    for command, location, expected in [
        (f"store rebuild --logins {logins}", "live", 49),
        (f"store correct --logins {logins} --label fix", "live", 50),
        ("store compact", "live", 50),
        (f"store dump --output {tmp_path}/changes", "live", 50),
        (
            f"store restore --changes {tmp_path}/changes --rejects {tmp_path}/damaged",
            "copy",
            50,
        ),
        (
            f"store merge --logins {logins} --rejects {tmp_path}/unusable --label again",
            "copy",
            100,
        ),
        (
            f"store expire --now {ms_to_iso(T0 + 90_000)} --retention-ms 60000",
            "copy",
            2,
        ),
        (f"store export --output {tmp_path}/json", "copy", 2),
    ]:
        run_cli(capsys, f"{command} --totals {tmp_path}/{location}")
        assert sum_login_attempts(location) == expected
    assert (
        len(run_cli(capsys, f"store superseded --totals {tmp_path}/copy").splitlines())
        == 2
    )

    run_cli(
        capsys, f"log validate --logins {logins} --rejects {tmp_path}/invalid --strict"
    )
    run_cli(
        capsys,
        f"log encode --logins {logins} --output {tmp_path}/frames --rejects {tmp_path}/incomplete",
    )
    run_cli(
        capsys,
        f"log decode --frames {tmp_path}/frames --output {tmp_path}/decoded --rejects {tmp_path}/foreign",
    )
    run_cli(
        capsys,
        f"store backfill --logins {tmp_path}/decoded --totals {tmp_path}/replayed",
    )
    assert sum_login_attempts("replayed") == 50


def test_query_and_model_commands(spark, tmp_path, capsys, sample_dir):
    assert len(run_cli(capsys, "queries").splitlines()) == len(QUERIES)
    run_cli(
        capsys,
        f"query address_profiles --data {sample_dir} --output {tmp_path}/profiles",
    )
    common_args = f"--logins {sample_dir}/logins.parquet --model {tmp_path}/model"
    run_cli(
        capsys,
        f"model train {common_args} --labels {sample_dir}/address_labels.parquet",
    )
    run_cli(capsys, f"model score {common_args} --output {tmp_path}/scores")
    assert (
        spark.read.parquet(f"{tmp_path}/scores").count()
        == spark.read.parquet(f"{tmp_path}/profiles").count()
        > 0
    )


def test_invalid_arguments_exit_with_error_message(spark, tmp_path, capsys, logins):
    run_cli(capsys, f"store backfill --logins {logins} --totals {tmp_path}/totals")
    error_cases = [
        ("totals", "yesterday", "not an instant"),
        ("typo", ms_to_iso(T0), "no table of totals"),
    ]
    for location, start_time, message in error_cases:
        with pytest.raises(SystemExit):
            main(
                f"lookup --totals {tmp_path}/{location} --from {start_time} --to {ms_to_iso(T0)}".split()
            )
        assert message in capsys.readouterr().err
