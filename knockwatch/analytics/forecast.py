"""A seasonal forecast of the feed's hourly volume."""

from collections import defaultdict
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from knockwatch.functions.instants import DAY_MS, HOUR_MS, floor_to, utc_date
from knockwatch.session import materialize

# High enough that recurring weekly peaks are not clipped.
_SURGE_PERCENTILE = 0.9
# Grouping keys for the week's 168 hours, coarse to fine: hour of day, then split by weekend flag, then by day of week.
_SEASONAL_KEYS: tuple[Callable[[int, int], Hashable], ...] = (
    lambda weekday, hour: hour,
    lambda weekday, hour: (weekday >= 5, hour),
    lambda weekday, hour: (weekday, hour),
)


def forecast_last_day(logins: DataFrame) -> DataFrame:
    """Forecast the latest day's hourly row counts from earlier days, and return them alongside ``actual``.

    The forecast starts from the hour-of-day mean and adds weekend and day-of-week effects, each
    shrunk according to how far it exceeds the noise in the history.
    One-off spikes are clipped first, so a past attack does not inflate the forecast.
    """
    hourly_counts = materialize(_hourly_counts(logins))
    day = F.col("day_ms")
    last_day = F.lit(hourly_counts.agg(F.max(day)).first()[0])

    clip_threshold = F.percentile("actual", _SURGE_PERCENTILE).over(
        Window.partitionBy("hour")
    )
    history = hourly_counts.where(day < last_day).withColumn(
        "usual", F.least("actual", clip_threshold)
    )
    hour_of_week_stats = history.groupBy("weekday", "hour").agg(
        F.count("*").alias("days"),
        F.sum("usual").alias("total"),
        F.sum(F.col("usual") ** 2).alias("squares"),
    )
    forecast = F.lit(_weekly_profile(hour_of_week_stats.collect()))[
        F.col("weekday") * 24 + F.col("hour")
    ]
    return hourly_counts.where(day == last_day).select(
        "hour_start_ms", "actual", forecast.alias("forecast")
    )


def _hourly_counts(logins: DataFrame) -> DataFrame:
    """Count rows received per hour for every day that has data, filling missing hours with zero."""
    hour_start = F.col("hour_start_ms")
    day = F.col("day_ms")
    received_hour = floor_to(F.unix_millis("received_at"), HOUR_MS).alias(
        "hour_start_ms"
    )
    counts = logins.groupBy(received_hour).agg(F.count("*").alias("rows"))
    per_day = counts.groupBy(floor_to(hour_start, DAY_MS).alias("day_ms")).agg(
        F.map_from_entries(F.collect_list(F.struct(hour_start, "rows"))).alias(
            "by_hour"
        )
    )
    return per_day.withColumn(
        "hour_start_ms", F.explode(F.sequence(day, day + DAY_MS - 1, F.lit(HOUR_MS)))
    ).select(
        day,
        hour_start,
        F.coalesce(F.try_element_at("by_hour", hour_start), F.lit(0)).alias("actual"),
        F.weekday(utc_date(day)).alias("weekday"),
        F.floor((hour_start - day) / HOUR_MS).alias("hour"),
    )


def _weekly_profile(hour_of_week_stats: list[Row]) -> list[float]:
    """Estimate the expected count for each hour of the week from at most 168 pre-aggregated rows."""
    slots = [(weekday, hour) for weekday in range(7) for hour in range(24)]
    profile = dict.fromkeys(slots, 0.0)
    coarse_means = dict.fromkeys(slots, 0.0)
    sample_count = sum(row.days for row in hour_of_week_stats)
    sum_squares = sum(row.squares for row in hour_of_week_stats)
    coarse_group_count = 0
    coarse_rss = sum_squares
    for seasonal_key in _SEASONAL_KEYS:
        counts = defaultdict(int)
        totals = defaultdict(float)
        for row in hour_of_week_stats:
            counts[seasonal_key(row.weekday, row.hour)] += row.days
            totals[seasonal_key(row.weekday, row.hour)] += row.total
        rss = sum_squares - sum(totals[group] ** 2 / counts[group] for group in counts)
        weight = 1.0
        if coarse_group_count:
            weight = _shrinkage_weight(
                coarse_rss - rss,
                len(counts) - coarse_group_count,
                rss,
                sample_count - len(counts),
            )
        for slot in slots:
            if (group := seasonal_key(*slot)) in counts:
                mean = totals[group] / counts[group]
                profile[slot] += weight * (mean - coarse_means[slot])
                coarse_means[slot] = mean
        coarse_group_count = len(counts)
        coarse_rss = rss
    return [max(profile[slot], 0.0) for slot in slots]


def _shrinkage_weight(
    explained_ss: float, explained_dof: int, residual_ss: float, residual_dof: int
) -> float:
    """Return the fraction of between-group variance not explained by within-group noise: ``max(1 - 1/F, 0)``."""
    if explained_ss <= 0 or not explained_dof or not residual_dof:
        return 0.0
    return max(1 - (residual_ss / residual_dof) / (explained_ss / explained_dof), 0.0)
