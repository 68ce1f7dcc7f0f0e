"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from knockwatch.analytics import address_models, anomalies, forecast, sketches
from knockwatch.functions.instants import DAY_MS, HOUR_MS, parse_instant
from knockwatch.plans import estimates
from knockwatch.sources.inputs import read_events, read_input
from tests import by_hand
from tests.support import (
    T0,
    to_multiset,
    create_events_df,
    create_df,
    make_login_rows,
    datetime_to_ms,
    ms_to_datetime,
    read_rows,
)


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_events_by(data_dir, key_fn):
    groups = defaultdict(list)
    for event in by_hand.events(read_rows(data_dir, "logins")):
        groups[key_fn(event)].append(event)
    return dict(groups)


def group_events_by_day(data_dir):
    return group_events_by(data_dir, lambda event: ms_to_datetime(event["ms"]).date())


def assert_approx_distinct_count(estimate, values):
    assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def assert_quantiles(rows, values_by_group):
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(group, p) for group in values_by_group for p in sketches.PERMILLES]
    )
    for group, permille, count, estimate in rows:
        values, quantile = values_by_group[group], permille / 1000
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values) <= (quantile + 0.0005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.0005) * count - 1
        )


def test_daily_distinct_counts(spark, folder):
    events_by_day = group_events_by_day(folder)
    rows = estimates.approx_daily_distinct(spark, folder).collect()
    assert {row.event_date: row.event_count for row in rows} == {
        day: len(events) for day, events in events_by_day.items()
    }
    for row in rows:
        pairs = [
            (event["username"], event["ipadress"])
            for event in events_by_day[row.event_date]
        ]
        assert_approx_distinct_count(row.user_estimate, [user for user, _ in pairs])
        assert_approx_distinct_count(
            row.address_estimate, [address for _, address in pairs]
        )
        assert_approx_distinct_count(row.pair_estimate, pairs)


def test_rolling_distinct_users(spark, folder):
    events_by_hour = group_events_by(
        folder, lambda event: event["ms"] - event["ms"] % HOUR_MS
    )
    rows = estimates.approx_rolling_distinct_users(spark, folder).collect()
    assert sorted(row.hour_start_ms for row in rows) == sorted(events_by_hour)
    for row in rows:
        trailing_hours = [row.hour_start_ms - lag * HOUR_MS for lag in range(24)]
        trailing_usernames = [
            event["username"]
            for hour in trailing_hours
            for event in events_by_hour.get(hour, [])
        ]
        assert row.trailing_events == len(trailing_usernames)
        assert_approx_distinct_count(row.trailing_users, trailing_usernames)
        assert_approx_distinct_count(
            row.hour_users,
            [event["username"] for event in events_by_hour[row.hour_start_ms]],
        )


def test_new_sketches_merge_with_stored_sketches(spark, tmp_path):
    sketches.add_hourly_sketches(
        create_events_df(spark, make_login_rows(("ann", "a", 0), ("", "a", 0))),
        str(tmp_path),
        "first",
    )
    new_events_df = create_events_df(
        spark, make_login_rows(("ann", "a", 1), ("bob", "a", HOUR_MS))
    )
    table = sketches.add_hourly_sketches(new_events_df, str(tmp_path), "second")
    result_df = sketches.estimate_rolling_distinct_users(table.read())
    assert to_multiset(
        result_df, "trailing_events", "hour_users", "trailing_users"
    ) == to_multiset([(3, 2, 2), (4, 1, 3)])


def assert_heavy_hitters(rows, addresses):
    counts, total = Counter(addresses), len(addresses)
    assert {address for address, count in counts.items() if count >= 0.005 * total} <= {
        row.ipadress for row in rows
    }
    for row in rows:
        assert row.day_events == total and counts[row.ipadress] >= 0.0025 * total
        assert abs(row.event_estimate - counts[row.ipadress]) <= 0.0025 * total


def test_heavy_hitter_addresses(spark, folder):
    rows = estimates.approx_heavy_addresses(spark, folder).collect()
    for day, events in group_events_by_day(folder).items():
        addresses = [event["ipadress"] for event in events if event["ipadress"]]
        assert_heavy_hitters([row for row in rows if row.event_date == day], addresses)


@pytest.mark.parametrize("partitions_per_merge", [3, 512])
def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, partitions_per_merge
):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", partitions_per_merge)
    addresses = (
        ["heavy"] * 20_000
        + ["barely"] * 300
        + ["light"] * 149
        + [f"rare{n}" for n in range(39_551)]
    )
    random.Random(2).shuffle(addresses)
    events_df = create_events_df(
        spark,
        make_login_rows(
            *[
                ("ann", address, offset_ms)
                for offset_ms, address in enumerate(addresses)
            ]
        ),
    ).repartition(8)
    assert_heavy_hitters(sketches.find_heavy_hitters(events_df).collect(), addresses)
    assert_approx_distinct_count(
        sketches.estimate_daily_distinct(events_df).first().pair_estimate, addresses
    )
    quantiles_df = sketches.estimate_delay_quantiles(
        events_df.withColumn("received_at", F.lit(ms_to_datetime(T0 + len(addresses))))
    )
    assert_quantiles(quantiles_df.collect(), {0: range(1, len(addresses) + 1)})


def test_total_quantiles(spark, folder):
    events_by_window = group_events_by(
        folder,
        lambda event: (
            ms_to_datetime(event["ms"]).date(),
            event["username"],
            event["ms"] // 10_000,
        ),
    )
    totals = defaultdict(list)
    for (day, *_), events in events_by_window.items():
        totals[day].append(sum(event["loginattempt"] for event in events))
    assert_quantiles(estimates.approx_total_quantiles(spark, folder).collect(), totals)


def test_delay_quantiles(spark, folder):
    events_by_shard = group_events_by(folder, lambda event: event["shard"])
    delays = {
        shard: [datetime_to_ms(e["received_at"]) - e["ms"] for e in events]
        for shard, events in events_by_shard.items()
    }
    assert_quantiles(estimates.approx_delay_quantiles(spark, folder).collect(), delays)


def test_classifier_ranks_addresses_labelled_only_after_cutoff(
    spark, folder, larger_dir
):
    predictions = {
        row.ipadress: row
        for row in estimates.hostile_address_classifier(spark, folder).collect()
    }
    labels = read_rows(folder, "address_labels")
    cutoff = parse_instant(estimates.TRAINING_CUTOFF)
    valid_labels = [
        row
        for row in labels
        if row["hostile"] is not None and row["ipadress"] in predictions
    ]
    train_addresses = {
        row["ipadress"]
        for row in valid_labels
        if datetime_to_ms(row["reviewed_at"]) < cutoff
    }
    assert set(predictions) == set(
        group_events_by(folder, lambda event: event["ipadress"])
    ) - {""}
    assert {
        address for address, row in predictions.items() if row.in_training
    } == train_addresses
    assert all(0 <= row.score <= 1 for row in predictions.values())
    if folder == larger_dir:
        hostile = {
            row["ipadress"] for row in valid_labels if row["hostile"]
        } - train_addresses
        benign = {row["ipadress"] for row in valid_labels} - train_addresses - hostile
        margins = np.subtract.outer(
            [predictions[a].score for a in hostile],
            [predictions[a].score for a in benign],
        )
        assert (np.sign(margins).mean() + 1) / 2 >= 0.85


def test_saved_model_scores_new_traffic_without_labels(spark, sample_dir, tmp_path):
    labels_df = address_models.build_training_labels(
        read_input(spark, sample_dir, "address_labels"), estimates.TRAINING_CUTOFF
    )
    features_df = address_models.build_address_features(read_events(spark, sample_dir))
    address_models.train_hostility_model(features_df, labels_df, f"{tmp_path}/model")
    new_features_df = address_models.build_address_features(
        create_events_df(spark, make_login_rows(("ann", "192.0.2.1", 0)))
    )
    (row,) = address_models.score_addresses(
        new_features_df, f"{tmp_path}/model"
    ).collect()
    assert row.ipadress == "192.0.2.1" and 0 < row.score < 1


def test_clustering_converges_with_low_within_cluster_variance(spark, folder):
    rows = estimates.address_behaviour_clusters(spark, folder).collect()
    expected = [
        (
            address,
            len(events),
            len({e["username"] for e in events}),
            len({e["ms"] // 10_000 for e in events}),
        )
        for address, events in group_events_by(
            folder, lambda event: event["ipadress"]
        ).items()
        if address
    ]
    assert to_multiset([row[:4] for row in rows]) == to_multiset(expected)
    if rows:
        points = np.log([row[1:4] for row in rows])
        labels = np.array([row.cluster_id for row in rows])
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_sq_dist = ((points - [centroids[label] for label in labels]) ** 2).sum(
            axis=1
        )
        nearest_sq_dist = np.min(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
            axis=0,
        )
        assert (
            set(centroids) <= set(range(5))
            and (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95
        )
        assert assigned_sq_dist.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 3


@pytest.mark.parametrize("kinds", [1, 2])
def test_fewer_distinct_feature_vectors_than_clusters(spark, kinds):
    rows = make_login_rows(
        *[("ann", f"a{n}", 0) for n in range(6) for _ in range(1 + n % kinds)]
    )
    clustered_df = address_models.cluster_addresses(create_events_df(spark, rows))
    assert (
        len(to_multiset(clustered_df, "cluster_id"))
        == len(to_multiset(clustered_df, "event_count", "cluster_id"))
        == kinds
    )


def test_warns_on_poor_cluster_fit(spark):
    feature_grid = [
        (users, windows, repeats)
        for users in (1, 6)
        for windows in (1, 6)
        for repeats in (1, 2)
    ]
    rows = make_login_rows(
        *[
            (f"user{n % users}", f"a{index}", n % windows * 10_000)
            for index, (users, windows, repeats) in enumerate(feature_grid)
            for n in range(6 * repeats)
        ]
    )
    with pytest.warns(address_models.PoorClusterFit, match="unexplained"):
        address_models.cluster_addresses(create_events_df(spark, rows), clusters=2)


def compute_forecast_and_baseline_rmse(rows, received_ms):
    counts = Counter(ms // HOUR_MS for ms in received_ms)
    *train_days, test_day = sorted({hour // 24 for hour in counts})
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(h * HOUR_MS, counts[h]) for h in range(test_day * 24, test_day * 24 + 24)]
    )
    hourly_means = [
        sum(counts[day * 24 + hour] for day in train_days) / max(len(train_days), 1)
        for hour in range(24)
    ]
    _, actual, predicted = zip(*sorted(rows))
    assert min(predicted) >= 0
    return math.dist(actual, predicted) / math.sqrt(24), math.dist(
        actual, hourly_means
    ) / math.sqrt(24)


def test_forecast_rmse_is_comparable_to_hourly_mean_baseline(spark, folder):
    rows = estimates.hourly_volume_forecast(spark, folder).collect()
    received_ms = [
        datetime_to_ms(row["received_at"]) for row in read_rows(folder, "logins")
    ]
    if received_ms:
        forecast_rmse, baseline_rmse = compute_forecast_and_baseline_rmse(
            rows, received_ms
        )
        assert forecast_rmse <= 1.25 * baseline_rmse + 1
    else:
        assert not rows


def test_forecast_learns_weekly_seasonality_and_ignores_held_out_day(spark):
    history = [
        ("ann", "a", day * DAY_MS + hour * HOUR_MS)
        for day in range(-18, 4)
        for hour in range(8)
        for _ in range(
            2 if ms_to_datetime(T0 + day * DAY_MS).weekday() >= 5 else 20 + day % 3
        )
    ]
    rows = forecast.forecast_last_day(
        create_df(spark, make_login_rows(*history))
    ).collect()
    forecast_rmse, baseline_rmse = compute_forecast_and_baseline_rmse(
        rows, [T0 + entry[2] for entry in history]
    )
    assert forecast_rmse < baseline_rmse / 10
    spike_forecast_df = forecast.forecast_last_day(
        create_df(spark, make_login_rows(*history, *[history[-1]] * 500))
    )
    assert to_multiset(spike_forecast_df, "hour_start_ms", "forecast") == to_multiset(
        [(row.hour_start_ms, row.forecast) for row in rows]
    )


def test_forecast_is_robust_to_spike_in_previous_week(spark):
    steady_logins = [
        ("ann", "a", -day * DAY_MS) for day in range(14) for _ in range(10)
    ]
    spike_logins = [("ann", "a", -7 * DAY_MS)] * 2_000
    rows = forecast.forecast_last_day(
        create_df(spark, make_login_rows(*steady_logins, *spike_logins))
    ).collect()
    assert [row.forecast for row in rows] == pytest.approx([row.actual for row in rows])


def test_forecast_without_history_is_zero(spark):
    assert to_multiset(
        forecast.forecast_last_day(create_df(spark, make_login_rows(("ann", "a", 0)))),
        "forecast",
    ) == {(0.0,): 24}


def test_injected_anomalies_outrank_consistently_high_volume_account(spark):
    rng = random.Random(5)
    normal_logins = [
        (f"user{n}", f"home{n}", day * DAY_MS + rng.randrange(2 * HOUR_MS))
        for n in range(30)
        for day in range(12)
        for _ in range(rng.randint(3, 5))
    ]
    high_volume_logins = [
        ("admin", f"a{day}.{n}", day * DAY_MS + n * 600_000)
        for day in range(12)
        for n in range(80)
    ]
    anomalous_logins = [
        *[("user1", "home1", 3 * DAY_MS + n) for n in range(12)],
        *[("user2", f"stranger{n}", 4 * DAY_MS + n * 60_000) for n in range(9)],
        *[("user3", "home3", 5 * DAY_MS + (4 + n) * HOUR_MS) for n in range(9)],
    ]
    ranked_df = anomalies.score_daily_anomalies(
        create_events_df(
            spark,
            make_login_rows(*normal_logins, *high_volume_logins, *anomalous_logins),
        )
    )
    assert to_multiset(
        ranked_df.where("place <= 3"), "username", "event_date", "main_reason"
    ) == to_multiset(
        [
            (f"user{n}", ms_to_datetime(T0 + (n + 2) * DAY_MS).date(), reason)
            for n, reason in enumerate(["pace", "addresses", "hours"], start=1)
        ]
    )


def test_every_account_day_is_ranked_once(spark, folder):
    rows = estimates.unusual_account_days(spark, folder).collect()
    events_by_account_day = group_events_by(
        folder, lambda event: (event["username"], ms_to_datetime(event["ms"]).date())
    )
    assert to_multiset([row[1:4] for row in rows]) == to_multiset(
        [(*key, len(events)) for key, events in events_by_account_day.items()]
    )
    scores = np.array([row.score for row in rows])
    assert all(
        math.isfinite(row.score) and row.place == 1 + (scores > row.score).sum()
        for row in rows
    )
