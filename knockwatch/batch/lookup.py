"""Ad hoc lookups against the window totals table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.instants import parse_instant
from knockwatch.functions.rendering import RESULT_FIELDS, compact_json, result_columns
from knockwatch.operators.windows import WINDOW_KEY, total_aggregates
from knockwatch.sources.tables import Table


def lookup_all(totals: Table, from_time: str, to_time: str) -> DataFrame:
    """Return all users' windows, open or closed, that start between two ISO timestamps, both inclusive.

    The bounds are pushed down to prune partitions and files. A malformed bound raises ``ValueError``.
    """
    df = totals.between(parse_instant(from_time), parse_instant(to_time))
    if "shard" in totals.layout.key:
        df = df.groupBy(*WINDOW_KEY).agg(*total_aggregates())
    return df.select("username", "window_start_ms", *result_columns())


def lookup_user(
    totals: Table, username: str, from_time: str, to_time: str
) -> DataFrame:
    """Return the :func:`lookup_all` results for one username, across all shards."""
    if username is None:
        raise ValueError("A one-user lookup needs a username")
    return lookup_all(totals, from_time, to_time).where(F.col("username") == username)


def as_json_lines(results: DataFrame) -> DataFrame:
    """Serialize lookup results as one JSON object per row, oldest window first."""
    return results.orderBy("window_start_ms", "username").select(
        compact_json(*RESULT_FIELDS).alias("value")
    )


def as_json_array(results: DataFrame) -> Iterator[str]:
    """Yield lookup results as chunks of a JSON array for printing, fetching one partition at a time."""
    yield "["
    for index, row in enumerate(as_json_lines(results).toLocalIterator()):
        yield f",{row.value}" if index else row.value
    yield "]"
