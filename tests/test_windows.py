"""Tests for window operators with non-default sizes, checked against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from knockwatch import schemas
from knockwatch.analytics.feed_quality import find_late_arrivals
from knockwatch.functions.rendering import spaced_record_json
from knockwatch.operators import lookups, runs
from knockwatch.operators.clock import final_totals, live_totals, with_lateness
from knockwatch.operators.windows import (
    Hopping,
    Tumbling,
    hopping_totals,
    session_totals,
    sliding_totals,
    tumbling_totals,
    with_event_time,
)
from tests import by_hand
from tests.support import (
    T0,
    create_arrow_table,
    to_multiset,
    create_events_df,
    create_df,
    ms_to_iso,
    make_login_rows,
    ms_to_datetime,
)


@pytest.fixture(scope="module")
def rows():
    """Return dense, out-of-order login rows starting at the Unix epoch."""
    rng = random.Random(8)
    timestamps_ms = [max(0, i * 3 + rng.randint(-25, 3)) for i in range(600)]
    return make_login_rows(
        *[
            (
                rng.choice("aab"),
                f"ip{ms}",
                ms - T0,
                rng.randint(-1, 3),
                rng.randrange(2),
            )
            for ms in timestamps_ms
        ]
    )


@pytest.fixture(scope="module")
def arrivals(rows):
    return by_hand.events(create_arrow_table(rows, schemas.LOGINS).to_pylist())


@pytest.mark.parametrize(
    "windows",
    [Tumbling(1, 0), Tumbling(10, 10), Tumbling(4, 13), Tumbling(50, 1)],
    ids=str,
)
@pytest.mark.parametrize("few_windows", [0, 10_000], ids=["in blocks", "at once"])
def test_window_closing_and_late_event_detection(
    spark, rows, arrivals, windows, few_windows, monkeypatch
):
    monkeypatch.setattr("knockwatch.operators.clock._FEW_WINDOWS", few_windows)
    monkeypatch.setattr("knockwatch.operators.clock._WINDOWS_PER_BLOCK", 4)
    events_df = create_events_df(spark, rows)
    closed_windows_df = final_totals(events_df, windows).select(
        "shard", "username", "window_start_ms", spaced_record_json()
    )
    assert to_multiset(closed_windows_df) == to_multiset(
        by_hand.simulate_published_windows(arrivals, windows.size_ms, windows.grace_ms)
    )

    late_rows = find_late_arrivals(create_df(spark, rows), windows).collect()
    assert late_rows and to_multiset(
        with_lateness(events_df, windows).where("late"), "seq"
    ) == to_multiset([(row.seq,) for row in late_rows])
    combined_rows = [*late_rows, *live_totals(events_df, windows).collect()]
    assert sum(row.loginattempt for row in combined_rows) == sum(
        event["loginattempt"] for event in arrivals
    )


@pytest.mark.parametrize("gap_ms", [0, 4, 30])
def test_sessions_across_many_buckets(spark, rows, arrivals, gap_ms, monkeypatch):
    monkeypatch.setattr(runs, "CELLS_PER_BUCKET", 3)
    sessions = []
    for username, ms in sorted((event["username"], event["ms"]) for event in arrivals):
        if not sessions or sessions[-1][0] != username or ms - sessions[-1][2] > gap_ms:
            sessions.append([username, ms, ms, 0])
        sessions[-1][2:] = ms, sessions[-1][3] + 1
    actual_df = session_totals(create_events_df(spark, rows), gap_ms)
    assert to_multiset(
        actual_df, "username", "first_ms", "last_ms", "event_count"
    ) == to_multiset(sessions)


@pytest.mark.parametrize("span_ms", [0, 7])
def test_sliding_totals_across_many_buckets(spark, rows, arrivals, span_ms):
    def compute_trailing_total(event):
        user_events = [
            other for other in arrivals if other["username"] == event["username"]
        ]
        return sum(
            other["loginattempt"]
            for other in user_events
            if 0 <= event["ms"] - other["ms"] <= span_ms
        )

    actual_df = sliding_totals(create_events_df(spark, rows), span_ms)
    assert to_multiset(actual_df, "seq", "trailing_total") == to_multiset(
        [(event["seq"], compute_trailing_total(event)) for event in arrivals]
    )


def test_hopping_windows_never_start_before_the_epoch(spark, rows, arrivals):
    expected_counts = defaultdict(int)
    for event in arrivals:
        for start_ms in range(0, event["ms"] + 1, 7):
            if event["ms"] < start_ms + 30:
                expected_counts[event["username"], start_ms] += 1
    actual_df = hopping_totals(
        with_event_time(create_events_df(spark, rows)), Hopping(30, 7)
    )
    assert to_multiset(
        actual_df, "username", "window_start_ms", "event_count"
    ) == to_multiset([(*key, n) for key, n in expected_counts.items()])


def test_large_response_is_paginated_without_dropping_rows(spark):
    totals_df = tumbling_totals(
        create_events_df(
            spark, make_login_rows(*[(f"user{i}", "a", 0) for i in range(500)])
        )
    )
    requests_df = create_df(
        spark,
        [(1, ms_to_datetime(T0), "all", None, ms_to_iso(T0), ms_to_iso(T0))],
        schemas.LOOKUP_REQUESTS,
    )
    pages = lookups.json_pages(
        totals_df, lookups.validate_requests(requests_df), page_rows=50
    ).collect()
    page_sizes = [page.body.count("username") for page in pages]
    assert len(page_sizes) == 10 and sum(page_sizes) == 500 and max(page_sizes) < 100


@pytest.mark.parametrize(
    "build", [lambda: Tumbling(0), lambda: Tumbling(10, -1), lambda: Hopping(5, 6)]
)
def test_rejects_invalid_window_parameters(build):
    with pytest.raises(ValueError):
        build()
