"""Check that streaming jobs avoid redundant passes over a micro-batch and handle edge-case rows correctly.

All names, addresses and malformed records are synthetic.
"""

import random
import re
from functools import partial
from itertools import combinations

import pytest

from knockwatch.operators import joins
from knockwatch.plans import streams
from knockwatch.session import materialize
from knockwatch.sources.tables import Table
from knockwatch.streaming import alerts, windowing
from knockwatch.streaming.job import StreamJob
from tests.support import (
    T0,
    append,
    to_multiset,
    create_df,
    make_login_rows,
    make_login_row,
    run_in_segments,
    run_sql,
    split_into_segments,
    write_inputs,
)


@pytest.fixture
def job(tmp_path):
    return StreamJob.under(str(tmp_path), f"{tmp_path}/log")


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("users", [3, 1_000])
def test_trailing_totals_reuse_stream_time_shuffle_and_materialize_few_events(
    spark, tmp_path, monkeypatch, plan, users
):
    rows = make_login_rows(
        *[
            (f"user{i % users}", "a", i * 2_000, 1 if i % 50 else 5)
            for i in range(20_000)
        ]
    )
    input_dir = write_inputs(tmp_path, logins=rows)
    materializations = []

    def spy_materialize(df):
        shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", plan(df))
        materialized_df = materialize(df)
        materializations.append(
            (materialized_df.count(), materialized_df.columns, shuffles)
        )
        return materialized_df

    monkeypatch.setattr(alerts, "materialize", spy_materialize)
    monkeypatch.setattr(alerts, "_EVENTS_PER_SUMMING_TASK", 1_000, raising=False)
    assert to_multiset(streams.sliding_alert_stream(spark, input_dir)) == to_multiset(
        run_sql(input_dir, streams.SLIDING_ALERT_STREAM_SQL)
    )
    assert sum(count for count, _, _ in materializations) < len(rows) / 10
    _, columns, shuffles = materializations[0]
    assert "trailing_total" in columns and not re.search(
        "event_ms|bucket", str(shuffles)
    )
    assert shuffles[0].endswith(", 20")


@pytest.mark.parametrize(
    "steps",
    [(0, 0, 0, 1, 25), (0, 250, 250, 1_000, -250), (0, 1, 4_999, 5_000, 5_001, -9_000)],
)
def test_trailing_totals_span_block_boundaries_for_hot_username(
    spark, tmp_path, job, steps
):
    rng, offset_ms, entries = random.Random(3), 0, []
    for i in range(1_500):
        offset_ms += rng.choice(steps)
        entries.append(
            (
                rng.choice(["admin", "admin", "root", f"user{i % 90}"]),
                "a",
                offset_ms,
                rng.randint(-2, 4),
            )
        )
    input_dir = write_inputs(tmp_path, logins=make_login_rows(*entries))
    run_in_segments(
        partial(alerts.alert_on_trailing_total, spark),
        job,
        split_into_segments(input_dir, "logins"),
    )
    expected = to_multiset(run_sql(input_dir, streams.SLIDING_ALERT_STREAM_SQL))
    assert (
        expected
        and to_multiset(job.output_table(spark, alerts.SLIDING_ALERTS).read())
        == expected
    )


@pytest.mark.parametrize("bystanders", [0, 4_000])
def test_trailing_totals_count_duplicates_and_skip_incomplete_rows(
    spark, tmp_path, bystanders
):
    duplicate_row = make_login_row(2, "ann", "", 5_000, 2)
    null_seq_row = make_login_row(None, "bob", "a", 0, 5)
    incomplete_rows = [
        make_login_row(3, None, "a", 0, 9),
        make_login_row(4, "ann", None, 9_000, 9),
        make_login_row(5, "ann", "a", 9_000, None),
    ]
    rows = [
        make_login_row(1, "ann", "a", 0, 3),
        duplicate_row,
        duplicate_row,
        *incomplete_rows,
        make_login_row(6, "ann", "a", 5_001),
    ]
    rows += [
        null_seq_row,
        make_login_row(7, "bob", "a", 1),
        make_login_row(8, "", "a", 0, 5),
    ]
    rows += [make_login_row(10 + i, f"user{i}", "a", 0) for i in range(bystanders)]
    alerts_df = streams.sliding_alert_stream(spark, write_inputs(tmp_path, logins=rows))
    assert to_multiset(alerts_df, "seq", "trailing_total") == to_multiset(
        [(2, 5), (2, 7), (6, 5), (7, 6), (8, 5)]
    )


def test_batch_is_cached_before_pairs_and_state_are_written_concurrently(
    spark, tmp_path, monkeypatch
):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    new_rdd_ids = []
    original_run_together = alerts.run_together

    def spy_run_together(*args):
        new_rdd_ids.extend(set(get_cached_rdds()) - initial_rdd_ids)
        return original_run_together(*args)

    monkeypatch.setattr(alerts, "run_together", spy_run_together)
    input_dir = write_inputs(
        tmp_path, logins=make_login_rows(("ann", "a", 0), ("bob", "a", 1))
    )
    assert streams.shared_address_join_stream(spark, input_dir).count() == 1
    assert len(new_rdd_ids) == 1


@pytest.mark.parametrize("flood", [0, 1_100])
def test_address_pairs_count_duplicates_and_skip_incomplete_rows(
    spark, tmp_path, flood
):
    duplicate_row = make_login_row(2, "", "a", 0)
    incomplete_rows = [
        make_login_row(3, None, "a", 0),
        make_login_row(4, "cy", None, 0),
        make_login_row(5, "di", None, 0),
        make_login_row(6, "e", "a", 0, None),
    ]
    rows = [
        make_login_row(1, "ann", "a", 5_000),
        duplicate_row,
        duplicate_row,
        *incomplete_rows,
        make_login_row(7, "cy", "", 0),
        make_login_row(8, "di", "", 0),
    ]
    rows += [make_login_row(10 + i, "ann", "a", 5_001) for i in range(flood)]
    pairs_df = streams.shared_address_join_stream(
        spark, write_inputs(tmp_path, logins=rows)
    )
    assert to_multiset(pairs_df) == to_multiset([(1, 2, "a", "ann", "", -5_000)] * 2)


def test_band_join_skips_username_counts_without_hot_keys(spark, monkeypatch, plan):
    plans = []

    def spy_materialize(df):
        plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(joins, "materialize", spy_materialize)
    rows = [
        (1, "a", "ann", 0),
        (2, "a", "bob", 1),
        (3, "a", None, 1),
        (4, None, "ann", 0),
        (5, None, "bob", 0),
    ]
    events_df = create_df(
        spark, rows, "seq bigint, ipadress string, username string, event_ms bigint"
    )
    assert to_multiset(
        joins.band_join(events_df, "ipadress", 10, unlike="username"), "gap_ms"
    ) == to_multiset([(1,)])
    (count_plan,) = plans
    assert count_plan.count("Exchange") == 1 and "username" not in count_plan


def test_self_join_of_cached_rows_shuffles_once_and_skips_null_keys(spark, plan):
    duplicate_row = ("a", 0, 2)
    null_key_rows = [(None, 0, 4), (None, 0, 5), ("a", None, 6), ("a", None, 7)]
    rows = [
        ("a", 0, 1),
        duplicate_row,
        duplicate_row,
        ("a", 0, None),
        ("a", 1, 3),
        *null_key_rows,
        ("", 0, 8),
        ("", 0, 9),
    ]
    cached_df = create_df(
        spark, rows, "ipadress string, zone bigint, seq bigint"
    ).persist()
    try:
        pairs_df = joins.tiled_self_join(
            cached_df, ["ipadress", "zone"], ["seq"]
        ).select("a.seq", "b.seq")
        plan_text = plan(pairs_df)
        assert to_multiset(pairs_df.collect()) == to_multiset([(1, 2), (1, 2), (8, 9)])
        assert joins.tiled_self_join(
            cached_df.limit(0), ["ipadress", "zone"], ["seq"]
        ).isEmpty()
    finally:
        cached_df.unpersist()
    assert plan_text.count("InMemoryTableScan") == plan_text.count("Exchange") == 1


@pytest.mark.parametrize("within_ms", [0, 1, 10])
def test_band_join_limits_replication_and_finds_pairs_at_every_boundary(
    spark, monkeypatch, within_ms
):
    join_input_counts = []
    original_join = joins.tiled_self_join

    def spy_join(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "tiled_self_join", spy_join)
    rows = [
        (seq, "a", event_ms)
        for seq, event_ms in enumerate([*range(-100, 100), *range(100, -100, -1)])
    ]
    events_df = create_df(
        spark,
        [*rows, (-1, "a", None), (-2, None, 0)],
        "seq bigint, ipadress string, event_ms bigint",
    )
    actual = (
        joins.band_join(events_df, "ipadress", within_ms)
        .select("a.seq", "b.seq")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        [
            (a[0], b[0])
            for a, b in combinations(rows, 2)
            if abs(a[2] - b[2]) <= within_ms
        ]
    )
    assert join_input_counts[0] < 1.3 * len(rows)


def test_open_windows_are_aggregated_without_repeating_late_event_detection(
    spark, job, monkeypatch, plan
):
    plans, original_replace = [], Table.replace

    def spy_replace(table, df, label):
        if table.location.endswith("open_windows"):
            plans.append(plan(df))
        original_replace(table, df, label)

    monkeypatch.setattr(Table, "replace", spy_replace)
    within_grace_logins = [
        ("bob", "b", 10_004, 1, 0),
        ("ann", "a", 0, 2, 0),
        ("ann", "late", -1, 1, 0),
    ]
    expired_grace_logins = [
        ("cy", "c", 0, 1, 1),
        ("cy", "d", 10_005, 1, 1),
        ("cy", "late", 9_999, 1, 1),
    ]
    append(
        job,
        make_login_rows(
            *within_grace_logins, *expired_grace_logins, ("di", "e", 60_000, 1, 2)
        ),
    )
    windowing.publish_closed_windows(spark, job)
    open_windows_df = job.state_table(
        spark, "open_windows", windowing.OPEN_WINDOWS
    ).read()
    expected = [
        (0, "a", T0, 2),
        (0, "b", T0 + 10_000, 1),
        (1, "d", T0 + 10_000, 1),
        (2, "e", T0 + 60_000, 1),
    ]
    assert to_multiset(
        open_windows_df, "shard", "ipadress", "window_start_ms", "loginattempt"
    ) == to_multiset(expected)
    assert len(plans) == 1 and "closer" not in plans[0]


def test_restart_counts_duplicates_and_skips_incomplete_rows(spark, tmp_path):
    duplicate_row = make_login_row(1, "", "", 0, 2)
    incomplete_rows = [
        make_login_row(2, None, "a", 0),
        make_login_row(3, "ann", None, 0),
        make_login_row(4, "ann", "a", 0, None),
    ]
    rows = [
        duplicate_row,
        duplicate_row,
        *incomplete_rows,
        make_login_row(5, "ann", "a", -90_000, shard=None),
        make_login_row(6, "ann", "a", 1, shard=None),
    ]
    rows += [
        make_login_row(7, "", "b", 6_000),
        make_login_row(8, "bob", "a", 10_005),
        make_login_row(9, "", "late", 7_000),
    ]
    published_df = streams.resume_after_stop(spark, write_inputs(tmp_path, logins=rows))
    assert to_multiset(
        published_df, "username", "loginattempt", "ipadress", "closed_in_run"
    ) == to_multiset([("", 5, "b", 2)])
