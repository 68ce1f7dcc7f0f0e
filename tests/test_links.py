"""Compare the graph analyses with plain Python reference implementations on the same data."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from knockwatch import schemas
from knockwatch.analytics.links import score_account_risk, detect_campaigns
from knockwatch.analytics.similarity import find_similar_addresses
from knockwatch.operators.components import connected_components
from knockwatch.operators.runs import (
    CELLS_PER_BUCKET,
    CELLS_PER_PERIOD,
    TIME_BLOCK,
    in_time_blocks,
)
from knockwatch.plans.links import (
    attack_campaigns,
    hops_from_hostile,
    linked_account_groups,
)
from knockwatch.session import materialize
from tests import by_hand
from tests.support import (
    T0,
    to_multiset,
    create_events_df,
    create_df,
    make_login_rows,
    ms_to_datetime,
    read_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def chained_dir(tmp_path_factory):
    """Write a long account-address chain with hostile endpoints that spans a time bucket boundary."""
    boundary_ms = -(T0 % (5_001 * CELLS_PER_BUCKET))
    chain_logins = [
        (f"u{step // 2}", f"a{(step + 1) // 2}", boundary_ms + (step - 20) * 5_000)
        for step in range(44)
    ]
    other_logins = [
        ("loner", "", 0),
        ("hermit", "", 0),
        ("u3", "a3", 10**7),
        ("u3", "a3", 10**7 + 5_001),
        ("far", "away", 0),
    ]
    labels = [
        ("a0", True),
        ("a0", False),
        ("a22", True),
        ("away", None),
        ("", True),
        ("unseen", True),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("chained"),
        logins=make_login_rows(*chain_logins, *other_logins),
        address_labels=[
            (address, ms_to_datetime(T0), hostile) for address, hostile in labels
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "chained_dir"])
def graph_dir(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(events, key, value=None):
    groups = defaultdict(list)
    for event in events:
        if event[key] or key != "ipadress":
            groups[event[key]].append(event[value] if value else event)
    return groups


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    node_ids = random.Random(1).sample(range(-(2**62), 2**62 - 1), 700)
    edges = [
        *pairwise(node_ids[:300]),
        *[(node_ids[300], leaf) for leaf in node_ids[301:600]],
        *zip(node_ids[600:650], node_ids[650:]),
    ]
    labels = connected_components(
        create_df(spark, [*edges, *edges[:9], (5, 5)], "a bigint, b bigint")
    ).collect()
    actual = group_values_by_key(
        [row.asDict() for row in labels], "component", "node"
    ).values()
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, by_hand.find_components(node_ids, edges))
    )


def test_linked_account_groups(spark, graph_dir):
    events = by_hand.events(read_rows(graph_dir, "logins"))
    addresses_by_user = group_values_by_key(events, "username", "ipadress")
    edges = [
        edge
        for users in group_values_by_key(events, "ipadress", "username").values()
        for edge in pairwise(users)
    ]
    expected = []
    for component in by_hand.find_components(addresses_by_user, edges):
        component_addresses = {
            address for user in component for address in addresses_by_user[user]
        } - {""}
        expected += [
            (user, min(component), len(component), len(component_addresses))
            for user in component
        ]
    assert to_multiset(linked_account_groups(spark, graph_dir)) == to_multiset(expected)


def test_campaigns(spark, graph_dir):
    events = sorted(
        by_hand.events(read_rows(graph_dir, "logins")), key=lambda event: event["ms"]
    )
    events_by_seq = {event["seq"]: event for event in events}
    timelines = [
        *group_values_by_key(events, "username").values(),
        *group_values_by_key(events, "ipadress").values(),
    ]
    edges = [
        (a["seq"], b["seq"])
        for timeline in timelines
        for a, b in pairwise(timeline)
        if b["ms"] - a["ms"] <= 5_000
    ]
    expected = []
    for component in by_hand.find_components(events_by_seq, edges):
        timestamps, attempt_counts, users, addresses = (
            [events_by_seq[seq][column] for seq in component]
            for column in ("ms", "loginattempt", "username", "ipadress")
        )
        expected.append(
            (
                min(component),
                min(timestamps),
                max(timestamps),
                len(component),
                sum(attempt_counts),
                len(set(users)),
                len(set(addresses) - {""}),
            )
        )
    assert to_multiset(attack_campaigns(spark, graph_dir)) == to_multiset(expected)


@pytest.mark.parametrize("rows_per_block", [60, 10_000])
def test_campaigns_span_time_block_and_slice_boundaries(
    spark, tmp_path, monkeypatch, rows_per_block
):
    monkeypatch.setattr("knockwatch.operators.scan.ROWS_PER_BLOCK", rows_per_block)
    rng = random.Random(5)
    period_ms = 5_001 * CELLS_PER_PERIOD
    boundaries_ms = [
        step * period_ms - T0 % (5_001 * CELLS_PER_BUCKET)
        for step in (0, 0, 0, 0, 1, 3, 5)
    ]
    addresses = ["", "", "u1", *(f"a{i}" for i in range(25))]
    offsets_ms = [
        rng.choice(boundaries_ms) + 2_500 * rng.randint(-14, 14) + rng.randint(-1, 1)
        for _ in range(800)
    ]
    logins = make_login_rows(
        *[
            (f"u{rng.randrange(25)}", rng.choice(addresses), offset_ms)
            for offset_ms in offsets_ms
        ]
    )
    test_campaigns(spark, write_inputs(tmp_path, logins=logins))


def test_events_with_same_timestamp_are_split_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr("knockwatch.operators.scan.ROWS_PER_BLOCK", 1_000)
    blocks_df = in_time_blocks(
        spark.range(20_000).selectExpr("id AS seq", "60000L AS event_ms"), 5_001
    )
    block_sizes = to_multiset(blocks_df.where("exposed"), *TIME_BLOCK)
    assert block_sizes.total() == 20_000 and max(block_sizes.values()) < 1_200


def test_campaign_detection_materializes_unrelated_failures_only_once(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("knockwatch.analytics.links.materialize", materialize_spy)
    events_df = create_events_df(
        spark, make_login_rows(*[(f"u{i}", f"a{i}", i * 700) for i in range(3_000)])
    )
    assert detect_campaigns(events_df).count() == 3_000
    assert sum(df.count() for df in materialized_dfs) < 3_300


def test_hops_from_hostile(spark, graph_dir):
    events = [
        event
        for event in by_hand.events(read_rows(graph_dir, "logins"))
        if event["ipadress"]
    ]
    users_by_address = group_values_by_key(events, "ipadress", "username")
    addresses_by_user = group_values_by_key(events, "username", "ipadress")
    nearest_hostile = {}
    for source in {
        row["ipadress"]
        for row in read_rows(graph_dir, "address_labels")
        if row["hostile"]
    } & set(users_by_address):
        frontier, visited, hops = {source}, set(), 0
        while frontier:
            nearest_hostile |= {
                address: min(
                    nearest_hostile.get(address, (hops, source)), (hops, source)
                )
                for address in frontier
            }
            visited |= frontier
            adjacent_users = {
                user for address in frontier for user in users_by_address[address]
            }
            frontier, hops = {
                address
                for user in adjacent_users
                for address in addresses_by_user[user]
            } - visited, hops + 1
    assert to_multiset(hops_from_hostile(spark, graph_dir)) == to_multiset(
        [
            (address, *hops_and_source)
            for address, hops_and_source in nearest_hostile.items()
        ]
    )


@pytest.mark.parametrize(
    ("steps", "ann", "bob"),
    [(1, 0.425, 0.425), (2, 0.06375, 0.06375), (3, 0.294046875, 0.447578125)],
)
def test_account_risk_after_odd_and_even_iteration_counts(spark, steps, ann, bob):
    events_df = create_events_df(
        spark,
        make_login_rows(
            ("ann", "bad", 0), ("bob", "bad", 0), ("bob", "ann", 0), ("eve", "", 0)
        ),
    )
    labels_df = create_df(
        spark, [("bad", ms_to_datetime(T0), True)] * 2, schemas.ADDRESS_LABELS
    )
    assert to_multiset(score_account_risk(events_df, labels_df, steps)) == to_multiset(
        [("ann", 1, ann), ("bob", 2, bob)]
    )


@pytest.mark.parametrize("least", [0.3, 0.5, 1.0])
def test_finds_all_address_pairs_meeting_jaccard_threshold(spark, least):
    rng = random.Random(3)
    user_id_ranges = [
        range(start, start + size) for start, size in ((0, 8), (4, 12), (10, 30))
    ]
    users_by_address = {
        f"a{n:02}": {
            "admin",
            *(f"u{i}" for i in user_id_ranges[n % 3] if rng.random() < 0.7),
        }
        for n in range(45)
    }
    users_by_address |= {
        f"copy{n}": users_by_address[f"a{n % 8:02}"] for n in range(20)
    }
    users_by_address |= {"gateway": {f"u{i}" for i in range(400)}}
    events_df = create_events_df(
        spark,
        make_login_rows(
            *[
                (user, address, 0)
                for address, users in users_by_address.items()
                for user in users
            ]
        ),
    )
    expected = [
        (
            address_a,
            address_b,
            len(users_a & users_b),
            len(users_a & users_b) / len(users_a | users_b),
        )
        for address_a, users_a in users_by_address.items()
        for address_b, users_b in users_by_address.items()
        if address_a < address_b
        and min(len(users_a), len(users_b)) >= 5
        and len(users_a & users_b) / len(users_a | users_b) >= least
    ]
    assert expected and to_multiset(
        find_similar_addresses(events_df, 5, least)
    ) == to_multiset(expected)
