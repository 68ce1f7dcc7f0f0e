"""Generate small input tables that densely cover the edge cases their schemas allow.

All names, addresses and corrupt payloads are synthetic.
"""

import json
import random
from datetime import timedelta

from knockwatch.operators.runs import CELLS_PER_BUCKET
from knockwatch.schemas import RECORD_FIELDS, RECORD_TYPES
from tests import by_hand
from tests.support import T0, ms_to_iso, ms_to_datetime

DAY_MS = 86_400_000
USERNAMES = [
    "ann",
    "Ann",
    " ann\t",
    "",
    "bob",
    "Zoë",
    "Zoe\u0308",
    "ΟΔΟΣ",
    "οδος",
    "İris",
    "i\u0307ris",
    "\U0001f600",
    "\uff5e",
    'quo"te\\',
    "[x]",
    "ctl\x00\x1f\x7f\n",
    "=",
    "x" * 9000,
    *[f"user{number}" for number in range(8)],
]
ADDRESSES = [
    "192.0.2.1",
    "192.0.2.255",
    "198.51.100.7",
    "",
    "192.0.2.01",
    "192.0.2.256",
    "192.0.2.1\n",
    " 192.0.2.1",
    "192.0.2.1:22",
    "2001:db8::1",
    "ann",
    "0.0.0.0",
    "١.٢.٣.٤",
]
WEIGHTS = [1] * 10 + [2, 3, 4, 0, -1, -6, 2**31 - 1, -(2**31)]
EDGE_CASE_TIMESTAMPS = [
    "",
    "n/a",
    "2021-03-17",
    "2021-02-30T09:02:00Z",
    "2021-03-17T24:00:00Z",
    "2021-03-17T09:02:60Z",
    "2021-03-17t09:02:00z",
    "2021-03-17T09:02:00+01:00",
    "2021-03-17T09:02:00.Z",
    "2021-03-17T09:02:00.000Z\n",
    "0000-01-01T00:00:00Z",
    "0001-01-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "1969-12-31T23:59:59.9999Z",
    "1970-01-01T00:00:00Z",
    "1970-01-01T00:00:00.9Z",
    "1970-01-01T00:00:05Z",
    "2021-03-16T09:02:00.123999999Z",
]
WRITER_FIELDS = {
    1: RECORD_TYPES,
    2: dict(reversed(RECORD_TYPES.items())),
    2**32 - 1: {"realm": "string", **RECORD_TYPES, "port": "int"},
    7: RECORD_TYPES | {"loginattempt": "string"},
    8: RECORD_TYPES | {"note": ["null", "string"]},
}


def tables(seed: int, num_rows: int = 1500) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    rows_by_table = {
        "logins": _random_logins(rng, num_rows),
        "login_frames": [
            (*row[:4], _random_frame(rng, row[4:]))
            for row in _random_logins(rng, num_rows // 2)
        ],
        "login_schemas": [
            (schema_id, by_hand.avro_schema(fields))
            for schema_id, fields in WRITER_FIELDS.items()
        ],
        "login_lines": [
            (row[0], f"gate{row[1]}.jsonl", _random_json(rng, row[4:]))
            for row in _random_logins(rng, num_rows // 2)
        ],
        "store_changes": [
            _random_change(rng, row) for row in _random_logins(rng, num_rows // 3)
        ],
        "published_results": [
            (row[0], row[2], row[4], _random_json(rng, row[4:]))
            for row in _random_logins(rng, num_rows // 3)
        ],
        "lookup_requests": [
            _random_request(rng, request_id) for request_id in range(num_rows // 8)
        ],
        "address_labels": [
            (
                address,
                ms_to_datetime(T0 - rng.randrange(5 * DAY_MS)),
                rng.choice([True, False, False, False, None]),
            )
            for address in rng.choices([*ADDRESSES, "203.0.113.9"], k=12)
        ],
    }
    for name in ("published_results", "lookup_requests", "address_labels"):
        rows_by_table[name] += rows_by_table[name][::5]
    for table in rows_by_table.values():
        rng.shuffle(table)
    return rows_by_table | _random_site_logs(rng, num_rows // 3)


def _random_site_logs(rng: random.Random, count: int) -> dict[str, list[tuple]]:
    """Generate a partitioned log with tied and out-of-order timestamps, and its output log with injected errors."""
    offsets, rows = dict.fromkeys((0, 1, 7), 0), []
    for seq, shard, received_at, *rest in _random_logins(rng, count):
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([0, 1, 1, 10**12])
        received_at = received_at.replace(microsecond=0) - timedelta(
            seconds=rng.choice([0] * 9 + [90])
        )
        rows.append((seq, shard, received_at, *rest, partition, offsets[partition]))
    events = by_hand.events(
        [
            dict(zip(("seq", "shard", "received_at", "key", *RECORD_FIELDS), row))
            for row in rows
        ]
    )
    results = []
    for shard, username, _, value in by_hand.simulate_published_windows(
        events, grace=0
    ):
        wrong = value.replace('"loginattempt": 1', '"loginattempt": 11')
        for text in rng.choice(
            [[value]] * 5
            + [[], [value, value], [value, wrong], [wrong, value], [value[:-1]]]
        ):
            results.append(
                (
                    len(results),
                    rng.choice([shard] * 20 + [9]),
                    ms_to_datetime(T0),
                    username,
                    text,
                )
            )
    return {
        "site_logins": rng.sample(rows, len(rows)),
        "site_results": results + results[::7],
    }


def _boundary_times() -> list[int]:
    """Return the timestamps that generated traffic clusters around, including day and time bucket boundaries."""
    bucket_starts = [
        T0 - T0 % (cell_ms * CELLS_PER_BUCKET) for cell_ms in (5_001, 10_000)
    ]
    return sorted(
        [T0 - 9 * DAY_MS, T0 - 3 * DAY_MS, T0 - T0 % DAY_MS, T0, *bucket_starts]
    )


def _random_logins(rng: random.Random, count: int) -> list[tuple]:
    boundaries = _boundary_times()
    arrivals = [
        (rng.choice(boundaries) + rng.randrange(-120, 120) * 500, None)
        for _ in range(count)
    ]
    # Add a device that retries periodically and a low-and-slow brute-force attack.
    arrivals += [
        (T0 - 2 * DAY_MS + i * 600_000 + i % 3, ("printer", "192.0.2.9"))
        for i in range(14)
    ]
    arrivals += [
        (T0 - 6 * DAY_MS + i * 4_000_000, ("bob", "203.0.113.5")) for i in range(12)
    ]
    rows, seq = [], -(2**63)
    for index, (received_ms, periodic_client) in enumerate(
        sorted(arrivals, key=lambda arrival: arrival[0])
    ):
        random_client = rng.choice(["admin", *rng.choices(USERNAMES, k=2)]), rng.choice(
            ADDRESSES
        )
        username, address = periodic_client or random_client
        clock_skew_ms = rng.choice(
            [0] * 12
            + [4, 5, 6, -1, -5_000, -10_000, -30_000, -DAY_MS, 1_000, 1_001, 7_000]
        )
        record = [
            username,
            address,
            rng.choice(WEIGHTS),
            ms_to_iso(received_ms + clock_skew_ms),
        ]
        if periodic_client:
            record[2:] = 1, ms_to_iso(received_ms)
        elif rng.random() < 0.05:
            record[3] = rng.choice(EDGE_CASE_TIMESTAMPS)
        elif rng.random() < 0.03:
            record = [None if rng.random() < 0.7 else value for value in record]
        elif rows and rng.random() < 0.1:
            record = list(rng.choice(rows[-20:])[4:])
        received_at = ms_to_datetime(received_ms) + timedelta(
            microseconds=rng.randrange(1000)
        )
        rows.append(
            (
                seq,
                rng.choice([0, 0, 1, 2, -4]),
                received_at,
                rng.choice([None, "key"]),
                *record,
            )
        )
        seq += 2**62 if index in (10, 200, 400) else rng.choice([1, 1, 2, 10**9])
    return rows


def _random_frame(rng: random.Random, record: tuple) -> bytes | None:
    if None in record:
        return None
    schema_id = rng.choice([1, 1, 1, 2, 2, 2**32 - 1, 2**32 - 1, 7, 8, 9])
    values = dict(zip(RECORD_FIELDS, record)) | {
        "realm": "ü",
        "port": 70_000,
        "note": 0,
    }
    frame = by_hand.build_frame(
        schema_id,
        *[values[name] for name in WRITER_FIELDS.get(schema_id, RECORD_TYPES)],
    )
    offset = rng.randrange(len(frame))
    corrupt_frames = [
        frame[:offset],
        frame[:offset] + rng.randbytes(1) + frame[offset + 1 :],
        frame + b"\xff",
    ]
    return rng.choice(corrupt_frames) if rng.random() < 0.25 else frame


def _random_json(rng: random.Random, record: tuple) -> str | None:
    fields = list(zip(RECORD_FIELDS, record)) + [
        ("agent", {"username": "relay"})
    ] * rng.randrange(2)
    text = json.dumps(
        dict(rng.sample(fields, len(fields))), ensure_ascii=rng.random() < 0.5
    )
    mutations = [
        None,
        "",
        "null",
        f"[{text}]",
        f"{text} x",
        f"{text}{text}",
        text[:-1],
        text.replace('"username"', '"Username"'),
        text[:-1] + ', "loginattempt": 1}',
        text.replace('"loginattempt": 1', '"loginattempt": 1.0'),
        f" {text}\t\r",
    ]
    return rng.choice(mutations) if rng.random() < 0.15 else text


def _random_change(rng: random.Random, row: tuple) -> tuple:
    text = _random_json(rng, row[4:])
    payload = (
        None
        if text is None or rng.random() < 0.1
        else text.encode().replace(b"user7", b"user\xff")
    )
    boundary_ms = rng.choice(_boundary_times())
    window_start = ms_to_datetime(
        boundary_ms - boundary_ms % 10_000 + rng.randrange(9) * 10_000
    )
    return row[0], rng.choice(["admin", "ann", ""]), window_start, payload


def _random_request(rng: random.Random, request_id: int) -> tuple:
    start = rng.choice(_boundary_times()) + rng.randrange(-12, 12) * 5_000
    bounds = [
        ms_to_iso(start),
        ms_to_iso(start + rng.choice([0, 2_500, 10_000, 30_000, 30_000, DAY_MS, -1])),
    ]
    if rng.random() < 0.1:
        bounds[rng.randrange(2)] = rng.choice([None, *EDGE_CASE_TIMESTAMPS])
    elif rng.random() < 0.05:
        bounds = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999999Z"]
    endpoint = rng.choice(["user"] * 6 + ["all", "all", "health"])
    username = rng.choice(["admin"] * 20 + [*USERNAMES, "nobody", None, None])
    return (
        request_id,
        ms_to_datetime(start + rng.randrange(40) * 500),
        endpoint,
        username,
        *bounds,
    )
