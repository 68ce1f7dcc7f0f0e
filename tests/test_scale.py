"""Test scalability properties on small datasets by lowering the size thresholds."""

import random
import re
from contextlib import contextmanager
from itertools import accumulate, combinations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from knockwatch.analytics.reports import daily_top_users
from knockwatch.batch.lookup import lookup_user
from knockwatch.batch.totals import backfill
from knockwatch.functions.instants import DAY_MS
from knockwatch.operators import scan
from knockwatch.operators.clock import drop_late
from knockwatch.operators.frames import decode_frames, encode_frame
from knockwatch.operators.joins import skew_join, band_join
from knockwatch.operators.json_records import parse_records
from knockwatch.operators.windows import tumbling_totals
from knockwatch.plans.catalog import QUERIES, get_reference_sql
from knockwatch.session import materialize, run_together, scratch_space, shared_folder
from knockwatch.sources.inputs import read_events, read_input
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming.job import StreamJob
from knockwatch.streaming.memory import read_prior_state
from tests.support import (
    T0,
    to_multiset,
    create_df,
    ms_to_iso,
    make_login_rows,
    ms_to_datetime,
    run_sql,
    write_inputs,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
            if name in original_conf:
                spark.conf.set(name, original_conf[name])


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df) -> float:
    partition_sizes = to_multiset(
        df.select("*", F.spark_partition_id().alias("task")).toArrow().select(["task"])
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_sum_of_skewed_key_is_exact_and_distributed_across_partitions(spark):
    rng = random.Random(4)
    seqs = sorted([*rng.sample(range(10**6), 19_998), -(2**63), 2**63 - 1])
    rows = [
        (seq, rng.choice(["admin"] * 4 + [f"user{seq % 500}"]), rng.randint(-2, 5))
        for seq in seqs
    ]
    log_df = create_df(
        spark, rng.sample(rows, len(rows)), "seq bigint, username string, weight int"
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"}):
        running_sum_df = scan.LogPartitioner(log_df).with_earlier(
            log_df, ["username"], earlier=scan.total(F.col("weight"))
        )
        assert get_max_partition_fraction(running_sum_df) < 0.2
        actual = dict(running_sum_df.select("seq", "earlier").collect())
    for username in {row[1] for row in rows}:
        user_rows = [row for row in rows if row[1] == username]
        assert [actual[row[0]] for row in user_rows] == list(
            accumulate([row[2] for row in user_rows[:-1]], initial=0)
        )


def test_hot_key_is_split_even_when_joined_to_its_own_aggregate(spark):
    df = spark.range(0, 60_000, 1, 16).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        assert (
            get_max_partition_fraction(df.join(df.groupBy("key").count(), "key")) > 0.5
        )
        assert (
            get_max_partition_fraction(
                skew_join(df, df.groupBy("key").count(), ["key"])
            )
            < 0.15
        )


@pytest.mark.parametrize("unlike", [None, "username"])
@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_tiled_band_join_returns_each_pair_once(spark, unlike, tile_rows):
    rng = random.Random(6)
    rows = [
        (
            seq,
            rng.choice(["hot"] * 5 + ["a", "b"]),
            rng.choice(["x"] * 3 + ["y", "z"]),
            rng.randrange(40),
        )
        for seq in range(300)
    ]
    expected = [
        (a[0], b[0], b[3] - a[3])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and abs(a[3] - b[3]) <= 10 and not (unlike and a[2] == b[2])
    ]
    events_df = create_df(
        spark, rows, "seq bigint, ipadress string, username string, event_ms bigint"
    )
    pairs_df = band_join(events_df, "ipadress", 10, unlike, tile_rows)
    assert to_multiset(
        pairs_df.select("a.seq", "b.seq", "gap_ms").collect()
    ) == to_multiset(expected)
    assert tile_rows > len(rows) or get_max_partition_fraction(pairs_df) < 0.25


def test_band_join_skips_comparisons_within_hot_username(spark):
    username = F.when(F.col("id") == 5, "victim").otherwise("flood").alias("username")
    events_df = spark.range(400_000).select(
        F.col("id").alias("seq"),
        F.lit("gateway").alias("ipadress"),
        username,
        (F.col("id") % 100).alias("event_ms"),
    )
    assert band_join(events_df, "ipadress", 5_000, unlike="username").count() == 399_999


@pytest.mark.parametrize(
    "name",
    [
        "live_window_table",
        "lookup_as_of_request",
        "new_address_stream",
        "load_login_files",
        "sliding_window_totals",
    ],
)
def test_results_do_not_depend_on_broadcasts_or_session_config(
    spark, awkward_dir, name
):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, NO_BROADCAST_CONF | conf_overrides):
        assert to_multiset(QUERIES[name](spark, awkward_dir)) == to_multiset(
            run_sql(awkward_dir, get_reference_sql(name))
        )


@pytest.mark.parametrize("name", ["lookup_as_of_request", "lookup_exact_range"])
def test_lookups_match_sql_when_requests_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("knockwatch.operators.joins.MAX_BROADCAST_HASHES", 0)
    assert to_multiset(QUERIES[name](spark, awkward_dir)) == to_multiset(
        run_sql(awkward_dir, get_reference_sql(name))
    )


def test_totals_shuffle_partial_aggregates_once_and_parse_once(spark, sample_dir, plan):
    plan_text = plan(tumbling_totals(read_events(spark, sample_dir)))
    assert len(re.findall(r"\) Exchange", plan_text)) == plan_text.count("RLIKE") == 1
    assert "partial_sum" in plan_text and "IsNotNull(username)" in plan_text
    assert "record_key" not in plan_text and "received_at" not in plan_text


def test_late_events_are_dropped_without_shuffling_the_events(spark, sample_dir, plan):
    assert not re.findall(
        r"\) (Exchange|Sort|Window)", plan(drop_late(read_events(spark, sample_dir)))
    )


def test_daily_ranking_applies_partial_limit_before_shuffle(spark, sample_dir, plan):
    assert "Partial" in plan(
        daily_top_users(tumbling_totals(read_events(spark, sample_dir))), "simple"
    )


def test_lookup_prunes_every_scan_of_an_upserted_table(
    spark, sample_dir, tmp_path, plan
):
    table = backfill(read_events(spark, sample_dir), str(tmp_path))
    for label in ("one", "two"):
        table.add(table.read().where("loginattempt > 3"), label)
    scans = re.split(
        r"\) Scan parquet",
        plan(lookup_user(table, "admin", ms_to_iso(T0), ms_to_iso(T0 + 2_500))),
    )[1:]
    assert len(scans) == 3
    for scan_text in scans:
        assert re.search(r"PartitionFilters: .*2021-03-17", scan_text)
        assert (
            f"GreaterThanOrEqual(window_start_ms,{T0})" in scan_text
            and "EqualTo(username,admin)" in scan_text
        )


@pytest.mark.parametrize("endpoint", ["user", "all"])
def test_bulk_lookups_scan_only_the_requested_day_and_only_once(
    spark, tmp_path, plan, monkeypatch, endpoint
):
    monkeypatch.setattr("knockwatch.operators.lookups._MANY_BUCKETS", 0)
    logins = make_login_rows(*[("ann", "a", day * DAY_MS) for day in range(-2, 3)])
    input_dir = write_inputs(
        tmp_path,
        logins=logins,
        lookup_requests=[
            (1, ms_to_datetime(T0), endpoint, "ann", ms_to_iso(T0), ms_to_iso(T0))
        ],
    )
    result_df = QUERIES[f"lookup_{endpoint}_range"](spark, input_dir)
    assert (
        len(re.findall(r"PartitionFilters: .*2021-03-17", plan(result_df)))
        == result_df.count()
        == 1
    )
    assert re.findall(r"day=([\d-]+)", str(result_df.inputFiles())) == ["2021-03-17"]


def test_late_event_does_not_cause_full_day_state_scans(spark, tmp_path, plan):
    state_table = Table(spark, str(tmp_path), Layout("at bigint", time="at"))
    state_table.add(spark.range(0, 5 * DAY_MS, DAY_MS // 10).toDF("at"), "earlier")
    batch_df = create_df(spark, [(0,), (4 * DAY_MS,), (4 * DAY_MS + 9,)], "at bigint")
    prior_state_df = read_prior_state(state_table, batch_df, ["at"], "now")
    assert sorted(re.findall(r"day=([\d-]+)", str(prior_state_df.inputFiles()))) == [
        "1970-01-01",
        "1970-01-05",
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        assert "LessThanOrEqual(at,0)" in plan(
            prior_state_df
        ) and f"GreaterThanOrEqual(at,{4 * DAY_MS})" in plan(prior_state_df)
    assert state_table.around(batch_df).count() == 2


@pytest.mark.parametrize(
    "name", ["archive_login_stream", "drop_resends_stream", "live_window_table"]
)
def test_backlog_is_cached_in_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch, name
):
    input_dir = write_inputs(
        tmp_path, logins=make_login_rows(*[(f"user{i}", "a", i) for i in range(4_000)])
    )
    log_path = tmp_path / "logins.parquet"
    pq.write_table(pq.read_table(log_path), log_path, row_group_size=100)
    partition_fractions = []
    original_screen = StreamJob.screen
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes", None)

    def spy_screen(job, df, checked_df, *args):
        partition_fractions.append(get_max_partition_fraction(checked_df))
        original_screen(job, df, checked_df, *args)

    monkeypatch.setattr(StreamJob, "screen", spy_screen)
    monkeypatch.setattr(
        "knockwatch.sources.logs.SPLIT_BYTES",
        log_path.stat().st_size // 10,
        raising=False,
    )
    assert to_multiset(QUERIES[name](spark, input_dir)) == to_multiset(
        run_sql(input_dir, get_reference_sql(name))
    )
    assert max(partition_fractions) < 0.2
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes", None) == original_max_bytes
    )


@pytest.mark.parametrize("name", ["drop_resends_stream", "live_window_table"])
def test_backlog_is_shuffled_into_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch, name
):
    input_dir = write_inputs(
        tmp_path, logins=make_login_rows(*[(f"user{i}", "a", i) for i in range(2_000)])
    )
    partition_fractions, original_add = [], Table.add

    def spy_add(table, df, label):
        if table.location.endswith("/output"):
            partition_fractions.append(get_max_partition_fraction(df))
        original_add(table, df, label)

    monkeypatch.setattr(Table, "add", spy_add)
    monkeypatch.setattr("knockwatch.session.ROWS_PER_PARTITION", 200, raising=False)
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "2"}):
        assert to_multiset(QUERIES[name](spark, input_dir)) == to_multiset(
            run_sql(input_dir, get_reference_sql(name))
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert max(partition_fractions) < 0.2


def test_keyed_state_read_is_pruned_to_batch_buckets(spark, tmp_path):
    state_table = Table(
        spark, str(tmp_path), Layout("username string", spread_by="username")
    )
    state_table.add(
        spark.range(1_000).selectExpr("concat('user', id) AS username"), "earlier"
    )
    prior_state_df = read_prior_state(
        state_table,
        create_df(spark, [("user7",)], "username string"),
        ["username"],
        "now",
    )
    assert to_multiset(prior_state_df) == to_multiset([("user7",)]) and len(
        prior_state_df.inputFiles()
    ) == 1 < len(state_table.read().inputFiles())


def test_codec_codegen_stays_below_jit_method_size_limit(spark, sample_dir, plan):
    frames_df, registry_df, logins_df, lines_df = (
        read_input(spark, sample_dir, name)
        for name in ("login_frames", "login_schemas", "logins", "login_lines")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            decode_frames(frames_df, registry_df),
            logins_df.select(encode_frame()),
            parse_records(lines_df, "line"),
        ):
            assert (
                max(
                    map(
                        int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
                    )
                )
                < 8000
            )


def test_large_highly_compressible_table_is_not_broadcast(spark, plan):
    left_df = spark.range(10**9)
    small_df = materialize(spark.range(100).withColumn("username", F.lit("x" * 4_000)))
    large_df = materialize(
        spark.range(150_000).withColumn("username", F.lit("x" * 4_000))
    )
    assert "BroadcastHashJoin" in plan(skew_join(left_df, small_df, ["id"]))
    assert "BroadcastHashJoin" not in plan(skew_join(left_df, large_df, ["id"]))


def test_scratch_space_deletes_only_files_created_in_its_scope(spark):
    def materialize_to_paths(df):
        return [
            Path(uri.removeprefix("file://")) for uri in materialize(df).inputFiles()
        ]

    outer_paths = materialize_to_paths(spark.range(3))
    with scratch_space(spark):
        (inner_paths,) = run_together(
            spark, lambda: materialize_to_paths(spark.range(3))
        )
        assert all(path.exists() for path in inner_paths)
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in inner_paths
    )
    assert outer_paths[0].is_relative_to(shared_folder(spark).removeprefix("file:"))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
