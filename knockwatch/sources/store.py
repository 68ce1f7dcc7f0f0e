"""The window totals table and the quarantine tables that jobs write alongside their outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions.instants import DAY_MS
from knockwatch.operators.events import filter_rejected
from knockwatch.operators.windows import WINDOW_KEY
from knockwatch.sources.tables import Layout, Table

RETENTION_MS = DAY_MS

# ``seq`` is the log position of the record that supplied the IP address and timestamp string.
WINDOW_TOTALS = Layout(
    "username string, window_start_ms bigint, loginattempt bigint, ipadress string, timestamp string, seq bigint",
    key=WINDOW_KEY,
    time="window_start_ms",
)
# Per-shard window totals, for a store whose entries expire based on their own shard's stream time.
SHARD_TOTALS = Layout(
    f"shard int, {WINDOW_TOTALS.columns}, expired_by_seq bigint",
    key=(*WINDOW_KEY, "shard"),
    time="window_start_ms",
    deleted_by="expired_by_seq",
)


def totals_table(spark: SparkSession, location: str) -> Table:
    """Return the table that serves lookups, with one current total per username and window."""
    return Table(spark, location, WINDOW_TOTALS)


def merge_totals(
    totals: DataFrame, stored_df: DataFrame, join_keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Add the stored counts to the new ``totals``, flagging existing keys with ``was_stored``."""
    previous_df = stored_df.select(*join_keys, F.col("loginattempt").alias("stored"))
    merged_cols = {
        "loginattempt": F.col("loginattempt") + F.coalesce("stored", F.lit(0)),
        "was_stored": F.col("stored").isNotNull(),
    }
    return (
        totals.join(previous_df, list(join_keys), "left")
        .withColumns(merged_cols)
        .drop("stored")
    )


def quarantine_table(spark: SparkSession, location: str, source_schema: str) -> Table:
    """Return the table that stores a source's rejected rows unchanged, with an added ``reason`` column."""
    return Table(spark, location, Layout(f"{source_schema}, reason string"))


def quarantine(
    validated_df: DataFrame, location: str, source_schema: str, label: str | None = None
) -> None:
    """Quarantine rows whose ``status`` is not ``ok``. Append if ``label`` is given, otherwise overwrite."""
    table = quarantine_table(validated_df.sparkSession, location, source_schema)
    if label:
        table.add(filter_rejected(validated_df), label)
    else:
        table.replace(filter_rejected(validated_df))
