"""Check each query against hand-computed results on small inputs, covering ties, boundaries and negative weights.

All usernames and addresses are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from knockwatch.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS
from knockwatch.plans.catalog import QUERIES
from tests.support import (
    T0,
    to_multiset,
    ms_to_iso,
    make_login_rows,
    make_login_row,
    ms_to_datetime,
    write_inputs,
)

TODAY = date(2021, 3, 17)
NINE = T0 - 2 * MINUTE_MS
MIDNIGHT = T0 - T0 % DAY_MS


class Example(NamedTuple):
    """Input tables and expected query output after filtering by ``condition`` and selecting ``columns``."""

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    columns: str = "*"
    condition: str = "true"


def logins(*entries: tuple, **extra_tables: list[tuple]) -> dict[str, list[tuple]]:
    return {"logins": make_login_rows(*entries), **extra_tables}


def make_request_row(
    request_id: int,
    username: str | None,
    start_offset_ms: int,
    end_offset_ms: int,
    asked: int = 10**6,
) -> tuple:
    return (
        request_id,
        ms_to_datetime(T0 + asked),
        "user" if username else "all",
        username,
        ms_to_iso(T0 + start_offset_ms),
        ms_to_iso(T0 + end_offset_ms),
    )


def with_arrival_time(row: tuple, offset_ms: int) -> tuple:
    return *row[:2], ms_to_datetime(T0 + offset_ms), *row[3:]


def make_json_record(username: str, total: int, offset_ms: int = 0) -> str:
    return f'{{"username":"{username}","ipadress":"a","loginattempt":{total},"timestamp":"{ms_to_iso(T0 + offset_ms)}"}}'


# The last event arrives late. The first request is duplicated, and the last has an invalid time range.
QUERIED_LOGINS = logins(
    ("ann", "a", 0, 2),
    ("ann", "b", 9_999, -3),
    ("bob", "c", 10_000),
    ("ann", "d", 10_005),
    ("ann", "late", 1, 50),
    lookup_requests=[
        *[make_request_row(1, "ann", 0, 10_000, asked=0)] * 2,
        make_request_row(2, "ann", 1, 9_999),
        make_request_row(3, "ann", 10_000, 0),
        make_request_row(4, None, 10_000, 10_000),
        make_request_row(5, "Ann", 0, 10_000),
        (6, ms_to_datetime(T0), "user", "ann", "yesterday", ms_to_iso(T0)),
    ],
)

EXAMPLES = {
    "attack_episodes": Example(
        logins(
            ("ann", "a", 10_000, 7),
            ("ann", "b", 9_999, 5),
            ("ann", "c", 20_000, 6),
            ("ann", "c", 20_001, -2),
            ("ann", "d", 30_000, 5),
            ("bob", "e", 0, 4),
        ),
        [
            ("ann", T0, T0 + 20_000, 2, 12, 7, "b"),
            ("ann", T0 + 30_000, T0 + 40_000, 1, 5, 5, "d"),
        ],
    ),
    "boundary_split_bursts": Example(
        logins(
            ("ann", "a", 1, 3),
            ("ann", "a", 10_000, 2),
            ("bob", "a", 0, 3),
            ("bob", "a", 10_000, 2),
            ("cy", "a", 9_000, 5),
            ("cy", "a", 11_000, 1),
        ),
        [("ann", T0 + 10_000, 3, 2, 5)],
    ),
    "distributed_attack_accounts": Example(
        logins(
            *[("ann", address, 0, -1) for address in "eedcbba"],
            *[("bob", address, 0) for address in ("a", "b", "c", "d", "")],
            ("bob", "e", 58 * MINUTE_MS),
        ),
        [("ann", NINE, 5, 7, -7, "b", 2)],
    ),
    "slow_guessing_pairs": Example(
        logins(
            *[
                (name, "a", hour * HOUR_MS, 4)
                for name in ("ann", "bob")
                for hour in range(10)
            ],
            ("bob", "a", 9_999),
            *[("cy", "a", min(hour, 8) * HOUR_MS) for hour in range(10)],
        ),
        [("ann", "a", 10, 4, 40, T0, T0 + 9 * HOUR_MS)],
    ),
    "machine_paced_addresses": Example(
        logins(
            *[
                ("ann", "timer", offset_ms)
                for offset_ms in (
                    0,
                    0,
                    900,
                    1900,
                    2900,
                    3900,
                    4900,
                    6000,
                    7100,
                    8200,
                    9301,
                    20_000,
                )
            ],
            *[
                ("ann", "loose", offset_ms)
                for offset_ms in (
                    0,
                    899,
                    1899,
                    2899,
                    3899,
                    4899,
                    5999,
                    7099,
                    8199,
                    9300,
                    20_000,
                )
            ],
        ),
        [("timer", TODAY, 10, 1000, 8)],
    ),
    "user_daily_spikes": Example(
        logins(
            ("old", "a", -8 * DAY_MS),
            *[("ann", "a", -7 * DAY_MS)] * 7,
            *[("bob", "a", -DAY_MS)] * 8,
            *[(name, "a", 0, 0) for name in ("ann", "bob") for _ in range(12)],
            *[("cy", "a", 0)] * 9,
        ),
        [("ann", TODAY, 12, 2, 3.5)],
    ),
    "replay_account_lockouts": Example(
        logins(
            *[
                ("ann", "a", MIDNIGHT - T0 - 20_000 + offset_ms, weight)
                for offset_ms, weight in (
                    (0, 5),
                    (10_000, 9),
                    (909_999, 6),
                    (909_999, -1),
                    (910_000, 7),
                    (2 * DAY_MS, 4),
                )
            ]
        ),
        [
            ("ann", MIDNIGHT - 10_000, MIDNIGHT + 890_000, 5, 3, 14),
            ("ann", MIDNIGHT + 900_000, MIDNIGHT + 1_800_000, 7, 0, 0),
        ],
    ),
    "alert_threshold_sweep": Example(
        logins(
            ("ann", "a", 0, 5),
            ("ann", "a", 10_000, 10),
            ("bob", "a", 0, 4),
            ("bob", "a", 1, -2),
        ),
        [
            (TODAY, 3, 3, 2, 1),
            (TODAY, 5, 3, 2, 1),
            (TODAY, 10, 3, 1, 1),
            (TODAY, 20, 3, 0, 0),
            (TODAY, 50, 3, 0, 0),
        ],
    ),
    "top_users_per_day": Example(
        logins(
            ("z", "a", 10_000, 2),
            ("z", "b", 0, 2),
            *[(name, "c", 0) for name in "abcdefghiZ"],
        ),
        [
            (TODAY, 1, "z", 4, 2, T0, "b"),
            *[
                (TODAY, rank, name, 1, 1, T0, "c")
                for rank, name in enumerate("Zabcdefgh", 2)
            ],
        ],
    ),
    "window_rollups": Example(
        logins(
            ("ann", "a", MINUTE_MS, -1), ("ann", "b", 59_999, 3), ("ann", "c", 0, 2)
        ),
        [
            ("minute", "ann", T0, 5, 2, 3, "c"),
            ("minute", "ann", T0 + MINUTE_MS, -1, 1, -1, "a"),
            ("hour", "ann", NINE, 4, 3, 3, "c"),
            ("day", "ann", MIDNIGHT, 4, 3, 3, "c"),
        ],
    ),
    "failure_timeline": Example(
        logins(("ann", "a", 0, 2), ("ann", "a", 59_999, -5), ("bob", "a", 1)),
        [
            (T0, 3, -2, 2, 0.0),
            *[(T0 + minute * MINUTE_MS, 0, 0, 0, 0.05) for minute in range(1, 61)],
        ],
        condition="event_count > 0 OR previous_hour_mean > 0",
    ),
    "subnet_totals": Example(
        logins(
            ("ann", "192.0.2.0", 0),
            ("bob", "192.0.2.255", 0, -3),
            *[
                ("ann", address, 0)
                for address in ("192.0.2.256", "192.0.2.01", "192.0.2.1:22", "", "")
            ],
        ),
        [(TODAY, "192.0.2.0/24", 2, -2, 2, 2), (TODAY, "other", 5, 5, 4, 1)],
    ),
    "address_profiles": Example(
        logins(
            ("bob", "a", 0, 4),
            ("ann", "a", 9_999, 2),
            ("cy", "a", DAY_MS, -1),
            ("ann", "", 0),
        ),
        [("a", 3, 5, 3, T0, T0 + DAY_MS, 2, 6, "ann")],
    ),
    "grace_period_sweep": Example(
        logins(
            ("ann", "a", 10_005),
            ("bob", "a", 0, -2),
            ("bob", "a", 1),
            ("ann", "a", 15_000),
            ("cy", "a", 2, 7),
        ),
        [
            (0, 0, 5, 3, 6, 2),
            (5, 0, 5, 3, 6, 2),
            (500, 0, 5, 1, 7, 1),
            (5_000, 0, 5, 1, 7, 1),
            (60_000, 0, 5, 0, 0, 0),
            (HOUR_MS, 0, 5, 0, 0, 0),
        ],
    ),
    "fast_clock_damage": Example(
        {
            "logins": [
                with_arrival_time(make_login_row(1, "near", "a", 1_000), 0),
                with_arrival_time(make_login_row(2, "fast", "b", 60_000), 0),
                with_arrival_time(make_login_row(3, "tied", "c", 60_000), 58_999),
                make_login_row(4, "ann", "d", 0),
                make_login_row(5, "ann", "d", 1),
                make_login_row(6, "bob", "d", 0, shard=1),
            ]
        },
        [(2, 0, "fast", "b", 60_000, 2, 1), (3, 0, "tied", "c", 1_001, 0, 0)],
    ),
    "hourly_feed_health": Example(
        logins(
            *[("ann", "a", offset_ms) for offset_ms in (10_005, 10_005, 10_004, 0)],
            ("ann", None, HOUR_MS),
        ),
        [
            (0, NINE, 4, 0, 2, 1, T0 + 10_005),
            (0, NINE + HOUR_MS, 1, 1, 0, 0, T0 + 10_005),
        ],
    ),
    "resend_inflation": Example(
        logins(
            *[("ann", "a", 0, -2)] * 3,
            ("ann", "a", 1, 5),
            ("bob", "a", 0),
            ("bob", "b", 0),
        ),
        [("ann", T0, 2, -1, 3)],
    ),
    "shard_balance": Example(
        logins(
            ("bob", "a", 0),
            ("ann", "a", 0),
            ("ann", "a", 0, 1, 1),
            ("ann", "a", 0, 1, 1),
        ),
        [(0, 2, 2, 1, "ann", 1), (1, 2, 1, 1, "ann", 2)],
    ),
    "shard_split_windows": Example(
        logins(
            ("ann", "a", 0, 4),
            ("ann", "a", 1, -1, 1),
            ("bob", "a", 0),
            ("cy", "a", 10**5, 1, 1),
            ("bob", "a", 0, 1, 1),
        ),
        [("ann", T0, 2, 3, 4)],
    ),
    "username_variants": Example(
        logins(
            *[
                (name, "a", 0, 2)
                for name in ("ann", "ann", "Ann", "Ann", " ANN\t", "zoe", "zoë")
            ]
        ),
        [("ann", 3, 5, 10, "Ann", 2)],
    ),
    "reconcile_published_results": Example(
        {
            "site_logins": [
                (*make_login_row(seq, name, "a", 10_005 * (name == "open")), 0, seq)
                for seq, name in enumerate(("fine", "lost", "wrong", "twice", "open"))
            ],
            "site_results": [
                (seq, 0, ms_to_datetime(T0), None, value)
                for seq, value in (
                    (1, make_json_record("fine", 1)),
                    (1, make_json_record("fine", 1)),
                    (2, make_json_record("wrong", 1)),
                    (3, make_json_record("wrong", 2**32)),
                    (4, make_json_record("twice", 9)),
                    (5, make_json_record("twice", 1)),
                    (6, make_json_record("open", 1, 10_005)),
                    (7, "{"),
                )
            ],
        },
        [
            ("lost", "missing", 0, 1, None),
            ("wrong", "differing", 2, 1, 2**32),
            ("twice", "repeated", 2, 1, 1),
            ("open", "unexpected", 1, None, 1),
        ],
        "username finding publications expected_total published_total",
    ),
    "lookup_user_range": Example(
        QUERIED_LOGINS, [(1, "ann", T0, -1, "b"), (1, "ann", T0 + 10_000, 1, "d")]
    ),
    "lookup_all_range": Example(
        QUERIED_LOGINS,
        [(4, "bob", T0 + 10_000, 1, "c"), (4, "ann", T0 + 10_000, 1, "d")],
    ),
    "lookup_json_responses": Example(
        QUERIED_LOGINS,
        [
            (
                1,
                '[{"username":"ann","failattemptCount":-1,"ipAddress":"b"},'
                '{"username":"ann","failattemptCount":1,"ipAddress":"d"}]',
            ),
            (2, "[]"),
            (3, "[]"),
            (5, "[]"),
            (6, None),
        ],
    ),
    "lookup_all_json_pages": Example(
        QUERIED_LOGINS,
        [
            (
                4,
                T0 + 10_000,
                0,
                1,
                '[{"username":"ann","failattemptCount":1,"ipAddress":"d"},'
                '{"username":"bob","failattemptCount":1,"ipAddress":"c"}]',
            )
        ],
    ),
    "refused_lookup_requests": Example(QUERIED_LOGINS, [(6, "user", "bad_from")]),
    "lookup_as_of_request": Example(QUERIED_LOGINS, [(1, T0, 2, "a", -1)]),
    "lookup_exact_range": Example(
        QUERIED_LOGINS, [(1, 3, 49), (2, 2, 47), (3, 0, 0), (4, 1, 1), (5, 0, 0)]
    ),
    "match_user_or_ip": Example(
        logins(
            ("bob", "", 0),
            ("ann", "", 1),
            ("ann", "", 10_000),
            ("bob", "x", 59_999),
            ("ann", "", MINUTE_MS),
        ),
        [
            ("ann", T0, "bob", T0, "ip"),
            ("ann", T0, "ann", T0 + 10_000, "both"),
            ("bob", T0, "ann", T0 + 10_000, "ip"),
            ("bob", T0, "bob", T0 + 50_000, "user"),
        ],
    ),
    "event_fail_counts": Example(
        logins((' a,"', "", 0, -3), ("ann", None, 0)),
        [(0, ' a,"', -3, "", 'LoginFailCount( a,",-3,)')],
    ),
    "running_totals": Example(
        QUERIED_LOGINS, [(0, 2), (1, -1), (2, 1), (3, 1)], "seq running_total"
    ),
    "threshold_alert_stream": Example(
        logins(
            ("ann", "a", 0, 4),
            ("ann", "b", 1),
            ("ann", "c", 2, -5),
            ("ann", "d", 3, 9),
            ("bob", "a", 0, 4),
            ("cy", "a", 10_005),
            ("bob", "late", 1),
        ),
        [("ann", T0, 1, "b", 5)],
    ),
    "sliding_alert_stream": Example(
        logins(
            ("ann", "a", 0, 4),
            ("ann", "b", 5_000),
            ("ann", "c", 5_000, 0),
            ("ann", "old", 4_999, 9),
            ("ann", "d", 5_001, 3),
            ("ann", "e", 5_001),
            ("ann", "f", 5_001, -1),
        ),
        [(1, 5), (2, 5), (5, 5)],
        "seq trailing_total",
    ),
    "spray_alert_stream": Example(
        logins(
            *[
                (name, address, 59_999, -1)
                for name in "aabcde"
                for address in ("x", "")
            ],
            *[(name, "y", 0) for name in "abcd"],
            ("e", "y", MINUTE_MS),
        ),
        [("x", T0, 5, 6, -6)],
    ),
    "new_address_stream": Example(
        logins(
            ("ann", "a", 9),
            ("ann", "b", 0),
            ("ann", "a", 1),
            ("ann", "", 2),
            ("ann", "c", 3),
            ("bob", "c", 4),
        ),
        [("ann", "b", 1, T0, 1, "a"), ("ann", "c", 4, T0 + 3, 2, "a")],
    ),
    "replay_final_windows": Example(
        {
            "logins": [
                *make_login_rows(("ann", "a", 0), ("bob", "a", 10_004)),
                with_arrival_time(make_login_row(3, "cy", "a", 10_005), 9_000),
            ]
        },
        [("ann", 3, -1_000)],
        "username closed_by_seq wait_ms",
    ),
    "resume_after_stop": Example(
        logins(
            ("ann", "a", -10_000),
            ("bob", "a", 4_999),
            ("bob", "a", 5_000),
            ("cy", "a", 10_005),
        ),
        [("ann", 1, 1), ("bob", 2, 2)],
        "username loginattempt closed_in_run",
    ),
    "store_expiry_stream": Example(
        logins(
            ("ann", "a", 9_999),
            ("bob", "a", 0, 1, 1),
            ("cy", "a", DAY_MS - 1),
            ("cy", "a", DAY_MS),
            ("ann", "a", 0),
        ),
        [("ann", 1, 3), ("bob", 1, None), ("cy", 1, None), ("cy", 1, None)],
        "username loginattempt expired_by_seq",
    ),
    "merge_events_into_store": Example(
        logins(
            ("both", "b", 0, -1),
            ("gone", "b", 0),
            store_changes=[
                *[
                    (n, name, ms_to_datetime(T0), make_json_record(name, 5).encode())
                    for n, name in enumerate(("both", "gone", "idle"))
                ],
                (9, "gone", ms_to_datetime(T0), None),
            ],
        ),
        [
            ("both", 4, "b", "updated"),
            ("gone", 1, "b", "inserted"),
            ("idle", 5, "a", "kept"),
        ],
        "username loginattempt ipadress outcome",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name: str, input_dir: str):
        example = EXAMPLES[name]
        return to_multiset(
            QUERIES[name](spark, input_dir).where(example.condition),
            *example.columns.split(),
        )

    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **case.tables)
        for name, case in EXAMPLES.items()
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name, input_dir)
        for name, input_dir in input_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXAMPLES[name].expected)
