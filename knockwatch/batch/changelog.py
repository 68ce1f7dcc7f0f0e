"""Parse and generate a window store's JSON changelog, and restore tables from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch import schemas
from knockwatch.functions.rendering import store_json
from knockwatch.operators.events import filter_accepted
from knockwatch.operators.json_records import parse_records
from knockwatch.operators.windows import WINDOW_KEY, last_by_seq
from knockwatch.session import materialize, run_together
from knockwatch.sources.store import quarantine, totals_table
from knockwatch.sources.tables import Table


def parse_change_history(changes: DataFrame) -> DataFrame:
    """Parse each change's payload and assign a ``status`` of ``ok``, ``deleted`` or ``malformed``."""
    status = (
        F.when(F.col("payload").isNull(), "deleted")
        .when(F.col("status") == "ok", "ok")
        .otherwise("malformed")
    )
    parsed = parse_records(changes.select("change_seq", "payload"), "payload")
    return parsed.select("change_seq", status.alias("status"), *schemas.RECORD_FIELDS)


def restore_totals(
    changes: DataFrame, location: str, rejects: str, wide: bool = True
) -> Table:
    """Atomically overwrite a totals table with the final state of a changelog.

    The latest valid change per key is applied: a payload replaces the whole value, and null is a tombstone.
    Malformed payloads are quarantined in ``rejects``. Totals are 64-bit if ``wide`` is set, otherwise 32-bit.
    """
    spark = changes.sparkSession
    validated = materialize(_check_changes(changes, wide))
    latest_changes = (
        filter_accepted(validated)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max("seq").alias("seq"),
            last_by_seq("loginattempt"),
            last_by_seq("ipadress"),
            last_by_seq("timestamp"),
        )
    )
    table = totals_table(spark, location)
    run_together(
        spark,
        lambda: table.replace(latest_changes.where(F.col("loginattempt").isNotNull())),
        lambda: quarantine(validated, rejects, schemas.STORE_CHANGES),
    )
    return table


def as_changes(totals: DataFrame) -> DataFrame:
    """Convert totals to a changelog from which another deployment can restore them."""
    return totals.select(
        F.col("seq").alias("change_seq"),
        "username",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        store_json().cast("binary").alias("payload"),
    )


def _check_changes(changes: DataFrame, wide: bool) -> DataFrame:
    """Parse and validate changes, taking the username from the changelog key rather than the payload.

    Raw bytes are retained only for malformed payloads.
    """
    parsed = parse_records(
        changes.withColumnRenamed("username", "entry"), "payload", wide
    )
    is_valid = F.col("status").isin("ok", "no_value")
    return parsed.withColumns(
        {
            "username": F.col("entry"),
            "window_start_ms": F.unix_millis("window_start"),
            "seq": F.col("change_seq"),
            "status": F.when(is_valid, "ok").otherwise(F.col("status")),
            "payload": F.when(~is_valid, F.col("payload")),
        }
    ).drop("entry")
