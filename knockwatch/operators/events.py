"""Validation and conversion of raw records to events: complete records with a valid timestamp from 1970 onwards."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import evaluate_once
from knockwatch.functions.instants import instant_ms
from knockwatch.functions.rendering import result_columns, result_label
from knockwatch.schemas import RECORD_FIELDS


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``event_ms`` and a validation ``status`` to every row.

    ``status`` is ``ok`` or the first of ``no_value``, ``missing_field``, ``bad_timestamp`` and
    ``before_epoch`` that applies. A failure ``status`` already set by a decoder is preserved.
    """
    null_checks = [F.col(name).isNull() for name in RECORD_FIELDS]
    status = (
        F.when(reduce(and_, null_checks), "no_value")
        .when(reduce(or_, null_checks), "missing_field")
        .when(F.col("event_ms").isNull(), "bad_timestamp")
        .when(F.col("event_ms") < 0, "before_epoch")
        .otherwise("ok")
    )
    if "status" in records.columns:
        status = F.when(F.col("status") == "ok", status).otherwise(F.col("status"))
    return _with_event_time(records).withColumn("status", status)


def to_events(records: DataFrame) -> DataFrame:
    """Keep the valid records and add their event time as ``event_ms``. Also supports streaming DataFrames."""
    is_complete = reduce(and_, [F.col(name).isNotNull() for name in RECORD_FIELDS])
    return _with_event_time(records.where(is_complete)).where(F.col("event_ms") >= 0)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows whose ``status`` is ``ok``, without the ``status`` column."""
    return validated.where(F.col("status") == "ok").drop("status")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with ``status`` renamed to ``reason``."""
    return validated.where(F.col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )


class InvalidRecordError(ValueError):
    """Raised when a job in strict mode encounters an invalid record."""


def require_valid(validated: DataFrame, position: str = "seq") -> None:
    """Raise :class:`InvalidRecordError` for the earliest row whose ``status`` is not ``ok``, if any."""
    first_invalid = (
        filter_rejected(validated).select(position, "reason").orderBy(position).first()
    )
    if first_invalid:
        raise InvalidRecordError(
            f"Unusable record at {position} {first_invalid[position]}: {first_invalid.reason}"
        )


def filter_has_address(events: DataFrame) -> DataFrame:
    """Keep the events that have a source IP address. An empty address does not identify a source."""
    return events.where(F.col("ipadress") != "")


def route_by_username(events: DataFrame, shard_count: int) -> DataFrame:
    """Assign each event a ``shard`` by hashing its username, so a user's totals are never split across shards."""
    return events.withColumn("shard", F.pmod(F.hash("username"), F.lit(shard_count)))


def to_failure_counts(events: DataFrame) -> DataFrame:
    """Convert each event to the lookup result schema, including its label, keyed by username."""
    results = events.select("seq", "username", *result_columns())
    key = F.col("username").alias("key")
    return results.select(
        "seq", key, "failattemptCount", "ipAddress", result_label().alias("label")
    )


def _with_event_time(records: DataFrame) -> DataFrame:
    return records.withColumn("event_ms", evaluate_once(instant_ms("timestamp")))
