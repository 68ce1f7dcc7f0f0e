"""Queries based on sketches and ML models. Results are tested against error bounds and held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.analytics import address_models, anomalies, forecast, sketches
from knockwatch.operators.windows import tumbling_totals
from knockwatch.session import new_run_folder
from knockwatch.sources.inputs import read_events, read_input

# Labels assigned at or after this timestamp are held out.
TRAINING_CUTOFF = "2021-03-15T00:00:00Z"


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of accounts, IP addresses and account-address pairs with failures.

    Far more pairs than accounts indicates scanning rather than typos. The standard error is under
    1%.
    """
    return sketches.estimate_daily_distinct(read_events(spark, data_dir))


def approx_rolling_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct accounts with failures over a rolling 24 hours.

    Hourly distinct counts are not additive, but sketches can be merged, so the events are read only
    once.
    """
    table = sketches.add_hourly_sketches(
        read_events(spark, data_dir), new_run_folder(spark, "sketches"), "logins"
    )
    return sketches.estimate_rolling_distinct_users(table.read())


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: IP addresses with at least 0.5% of all failures.

    These are the top candidates for blocking. There are no false negatives, and no address below 0.25%
    is returned.
    """
    return sketches.find_heavy_hitters(read_events(spark, data_dir))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of window totals.

    A threshold at the 99.9th percentile flags about one window in a thousand.
    """
    return sketches.estimate_total_quantiles(
        tumbling_totals(read_events(spark, data_dir))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles per shard, including tail latency.

    The tail shows the grace period needed to drop almost no events. Producers whose clocks run ahead
    have negative delays.
    """
    return sketches.estimate_delay_quantiles(read_events(spark, data_dir))


def hostile_address_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hostile-address classifier on earlier analyst labels, save it, and score every IP address.

    Analysts review only a subset of addresses. Features are derived from failures alone, and labels from
    ``TRAINING_CUTOFF`` onward are held out for evaluation.
    """
    features = address_models.build_address_features(read_events(spark, data_dir))
    model_path = new_run_folder(spark, "model")
    labels = address_models.build_training_labels(
        read_input(spark, data_dir, "address_labels"), TRAINING_CUTOFF
    )
    address_models.train_hostility_model(features, labels, model_path)
    scores = address_models.score_addresses(features, model_path).join(
        labels, "ipadress", "left"
    )
    return scores.select(
        "ipadress", F.col("label").isNotNull().alias("in_training"), "score"
    )


def address_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses by behaviour into at most five clusters, without using labels.

    Few events suggest typos, many on one account suggest brute force, and many accounts suggest password
    spraying. Cluster IDs are arbitrary.
    """
    return address_models.cluster_addresses(read_events(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's hourly volume from the preceding days.

    Provides a baseline for capacity planning and volume alerts. All rows, valid or not, are counted by
    ingestion hour.
    """
    return forecast.forecast_last_day(read_input(spark, data_dir, "logins"))


def unusual_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all account-days by deviation from the account's usual hours, IP addresses and event rate.

    Unsupervised scoring finds anomalies that fixed rules miss. ``main_reason`` names the feature that
    deviates most.
    """
    return anomalies.score_daily_anomalies(read_events(spark, data_dir))
