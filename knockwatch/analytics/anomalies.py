"""Unsupervised detection of days on which an account deviates from its own baseline."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_if
from knockwatch.functions.instants import DAY_MS, HOUR_MS, utc_date
from knockwatch.operators import scan
from knockwatch.operators.joins import skew_join
from knockwatch.operators.windows import Tumbling
from knockwatch.session import materialize

_ASPECTS = ("volume", "pace", "hours", "addresses")
# Days of history at which an account's own data has the same weight as the population prior.
_PRIOR_DAYS = 2
# Variance floor: the metrics are logs of small counts, so a difference of one event causes about this much variance.
_MIN_VARIANCE = 0.1


def score_daily_anomalies(
    events: DataFrame, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Rank every account-day by its deviation from the account's other days.

    The daily metrics are event volume, peak window count, and the rarity of the day's hours and addresses
    for that account. Each is converted to a z-score against the account's other days, with shrinkage towards
    the population when history is short. ``score`` is the L2 norm of the positive z-scores and ``main_reason``
    names the largest. ``place`` is the rank, with 1 the most anomalous; ties share a rank.
    """
    daily_metrics = materialize(_compute_daily_metrics(events, windows))
    population_stats = _compute_population_stats(daily_metrics)
    scored = daily_metrics.withColumns(
        {f"{name}_z": _z_score(name, *population_stats[name]) for name in _ASPECTS}
    )
    positive_z_scores = [F.greatest(f"{name}_z", F.lit(0.0)) for name in _ASPECTS]
    top_metric = F.greatest(
        *[
            F.struct(F.col(f"{name}_z").alias("z"), F.lit(name).alias("name"))
            for name in _ASPECTS
        ]
    )
    score = F.round(F.sqrt(reduce(add, [z * z for z in positive_z_scores])), 4)
    scored = materialize(
        scored.withColumns(
            {
                "score": score,
                "main_reason": F.when(top_metric["z"] > 0, top_metric["name"]),
            }
        )
    )

    negated_score = -F.col("score")
    ranks = scan.with_prefix_aggregates(
        scored.groupBy("score").count(),
        [],
        F.floor(negated_score),
        [negated_score],
        ahead=scan.total(F.col("count")),
    )
    return skew_join(scored, ranks, ["score"]).select(
        (F.col("ahead") + 1).alias("place"),
        "username",
        "event_date",
        "event_count",
        "score",
        "main_reason",
        *[f"{name}_z" for name in _ASPECTS],
    )


def _compute_daily_metrics(events: DataFrame, windows: Tumbling) -> DataFrame:
    keys = ["username", "event_date"]
    dated_events = windows.assign(events).withColumn("event_date", utc_date("event_ms"))
    volume_metrics = (
        dated_events.groupBy(*keys, "window_start_ms")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("event_count"),
            F.log(F.sum("count")).alias("volume"),
            F.log(F.max("count")).alias("pace"),
        )
    )
    hour = F.floor(F.col("event_ms") % DAY_MS / HOUR_MS).cast("string")
    daily_values = dated_events.select(
        *keys, F.posexplode(F.array(hour, "ipadress")).alias("is_address", "habit")
    ).distinct()
    # An account has at most one row per day for each hour or address, so window partitions stay small.
    with_rarity = daily_values.withColumn(
        "rarity",
        1 / F.count("*").over(Window.partitionBy("username", "is_address", "habit")),
    )
    rarity_metrics = with_rarity.groupBy(*keys).agg(
        F.log1p(sum_if(F.col("is_address") == 0, "rarity")).alias("hours"),
        F.log1p(sum_if(F.col("is_address") == 1, "rarity")).alias("addresses"),
    )
    return volume_metrics.join(rarity_metrics, keys)


def _compute_population_stats(daily_metrics: DataFrame) -> Row:
    """Compute each metric's mean across accounts (``usual``) and its variance ``between`` and ``within`` accounts."""
    account_stats = daily_metrics.groupBy("username").agg(
        F.count("*").alias("days"),
        *[
            F.struct(
                F.avg(name).alias("level"), F.var_pop(name).alias("variance")
            ).alias(name)
            for name in _ASPECTS
        ],
    )

    def summarise_metric(name: str) -> Column:
        within_var = F.try_divide(
            F.sum(F.col(f"{name}.variance") * F.col("days")), F.sum(F.col("days") - 1)
        )
        return F.struct(
            F.coalesce(F.avg(f"{name}.level"), F.lit(0.0)).alias("usual"),
            F.greatest(F.var_pop(f"{name}.level"), F.lit(_MIN_VARIANCE)).alias(
                "between"
            ),
            F.greatest(within_var, F.lit(_MIN_VARIANCE)).alias("within"),
        )

    return account_stats.agg(
        *[summarise_metric(name).alias(name) for name in _ASPECTS]
    ).first()


def _z_score(
    name: str, prior_mean: float, between_var: float, within_var: float
) -> Column:
    """Compute a daily metric's z-score under a random-effects model fitted to the account's other days."""
    value = F.col(name)
    # Window partitions stay small: one row per day, regardless of the account's event count.
    account_window = Window.partitionBy("username")
    other_days = F.count("*").over(account_window) - 1
    total = F.sum(value).over(account_window) - value
    sum_squares = F.sum(value * value).over(account_window) - value * value
    centred_ss = sum_squares - total * total / F.greatest(other_days, F.lit(1))
    variance = (centred_ss + _PRIOR_DAYS * within_var) / (
        F.greatest(other_days - 1, F.lit(0)) + _PRIOR_DAYS
    )
    variance = F.greatest(variance, F.lit(_MIN_VARIANCE))
    posterior_precision = 1 / between_var + other_days / variance
    posterior_mean = (prior_mean / between_var + total / variance) / posterior_precision
    return F.round(
        (value - posterior_mean) / F.sqrt(variance + 1 / posterior_precision), 4
    )
