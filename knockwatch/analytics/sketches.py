"""Approximate aggregates from fixed-size, mergeable sketches, for when exact results would shuffle every value.

Sketches are merged in two stages so that no task has to merge a sketch from every input partition.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.instants import HOUR_MS, floor_to, utc_date
from knockwatch.operators.events import filter_has_address
from knockwatch.sources.tables import Layout, Table

PERMILLES = (500, 900, 990, 999)
HOURLY_SKETCHES = Layout("hour_start_ms bigint, event_count bigint, users binary")
PARTITIONS_PER_MERGE = 512

# HyperLogLog with 2**14 registers has a standard error of 0.8% and is nearly exact at low cardinality.
_HLL_LOG_SIZE = 14
# A KLL sketch is exact up to this many values, with a standard rank error of 0.007% beyond that.
_KLL_SIZE = 2**14


class _Sketch(NamedTuple):
    build: Column
    merge: Callable[[str], Column]


def estimate_daily_distinct(events: DataFrame) -> DataFrame:
    """Estimate daily distinct counts of usernames, addresses and username-address pairs."""
    sketches = {
        "user_estimate": _hll_sketch("username"),
        "address_estimate": _hll_sketch("ipadress"),
        "pair_estimate": _hll_sketch("username", "ipadress"),
    }
    daily = _aggregate_sketches(
        events.withColumn("event_date", utc_date("event_ms")), "event_date", **sketches
    )
    return daily.withColumns({name: F.hll_sketch_estimate(name) for name in sketches})


def add_hourly_sketches(events: DataFrame, location: str, label: str) -> Table:
    """Append one username HLL sketch per hour. Sketches appended later for the same hour are merged at query time."""
    events_with_hour = events.withColumn("hour_start_ms", floor_to("event_ms", HOUR_MS))
    table = Table(events.sparkSession, location, HOURLY_SKETCHES)
    table.add(
        _aggregate_sketches(
            events_with_hour, "hour_start_ms", users=_hll_sketch("username")
        ),
        label,
    )
    return table


def estimate_rolling_distinct_users(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate distinct usernames for each hour and the trailing ``hours`` including it, using only stored sketches."""
    hour = F.col("hour_start_ms")
    target_hours = F.sequence(hour, hour + (hours - 1) * HOUR_MS, F.lit(HOUR_MS))
    exploded = sketches.select(
        "event_count", "users", F.posexplode(target_hours).alias("age", "hour_start_ms")
    )
    merged = exploded.groupBy("hour_start_ms").agg(
        F.min("age").alias("age"),
        F.sum("event_count").alias("trailing_events"),
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") == 0, F.col("users")))
        ).alias("hour_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("trailing_users"),
    )
    return merged.where(F.col("age") == 0).drop("age")


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all addresses with at least ``min_share`` of a day's events, and none with less than half that share.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the day's events. It is
    sized to keep the error below ``0.25 * min_share``, and estimates are filtered at ``0.75 * min_share``.
    """
    num_counters = ceil(16 / min_share)
    top_k_sketch = _Sketch(
        F.expr(f"approx_top_k_accumulate(ipadress, {num_counters})"),
        lambda name: F.expr(f"approx_top_k_combine({name}, {num_counters})"),
    )
    events_with_date = filter_has_address(events).withColumn(
        "event_date", utc_date("event_ms")
    )
    top_addresses = _aggregate_sketches(
        events_with_date, "event_date", frequent=top_k_sketch
    ).selectExpr(
        "event_date",
        "event_count AS day_events",
        f"inline(approx_top_k_estimate(frequent, {ceil(2 / min_share)}))",
    )
    return top_addresses.where(
        F.col("count") >= 0.75 * min_share * F.col("day_events")
    ).select(
        "event_date",
        F.col("item").alias("ipadress"),
        "day_events",
        F.col("count").alias("event_estimate"),
    )


def estimate_total_quantiles(
    totals: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate daily quantiles of the window totals."""
    totals_with_date = totals.withColumn("event_date", utc_date("window_start_ms"))
    quantiles = _estimate_quantiles(
        totals_with_date, "event_date", F.col("loginattempt"), permilles
    )
    return quantiles.toDF("event_date", "permille", "window_count", "total_estimate")


def estimate_delay_quantiles(
    events: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate per-shard quantiles of the delay between event time and arrival time."""
    delay = F.unix_millis("received_at") - F.col("event_ms")
    return _estimate_quantiles(events, "shard", delay, permilles).toDF(
        "shard", "permille", "event_count", "delay_ms"
    )


def _aggregate_sketches(
    df: DataFrame, group_col: str, **sketches: _Sketch
) -> DataFrame:
    """Group by ``group_col`` and return each group's ``event_count`` and merged ``sketches``."""
    merge_group = F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)
    partial_aggregates = (
        df.withColumn("part", merge_group)
        .groupBy(group_col, "part")
        .agg(
            F.count("*").alias("rows"),
            *[sketch.build.alias(name) for name, sketch in sketches.items()],
        )
    )
    return partial_aggregates.groupBy(group_col).agg(
        F.sum("rows").alias("event_count"),
        *[sketch.merge(name).alias(name) for name, sketch in sketches.items()],
    )


def _hll_sketch(*columns: str) -> _Sketch:
    # Hash the values first because the sketch ignores empty strings.
    return _Sketch(
        F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LOG_SIZE), F.hll_union_agg
    )


def _estimate_quantiles(
    df: DataFrame, group_col: str, value: Column, permilles: Sequence[int]
) -> DataFrame:
    sketches = _aggregate_sketches(
        df,
        group_col,
        ranks=_Sketch(
            F.kll_sketch_agg_bigint(value, _KLL_SIZE), F.kll_merge_agg_bigint
        ),
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "ranks", F.lit([permille / 1000 for permille in permilles])
    )
    by_permille = F.explode(F.map_from_arrays(F.lit(list(permilles)), estimates))
    return sketches.select("*", by_permille).select(
        group_col, "key", "event_count", "value"
    )
