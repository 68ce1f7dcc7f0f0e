"""Sessionization: group each key's activity into runs in which no gap exceeds a threshold.

The input is pre-aggregated to at most one row per key and time cell, covering the span ``first_ms``
to ``last_ms``. Runs are computed within buckets of a fixed number of cells, so even a key that is
continuously active for years is spread across tasks.

Alternatively, individual events can be partitioned into time blocks, where runs for any number of keys
are computed after one shuffle. Only events at block boundaries then need further processing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from knockwatch.functions.instants import floor_to
from knockwatch.operators import scan
from knockwatch.session import materialize, shuffle_partitions

CELLS_PER_BUCKET = 2**14
CELLS_PER_PERIOD = 2**6
TIME_BLOCK = ("period", "slice")


def merge_runs(
    cells: DataFrame, key: str, cell_ms: int, gap_ms: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Merge cells into one row per run, with its ``first_ms``, ``last_ms`` and ``aggregates``.

    Runs near a bucket boundary, at most two per bucket, are merged again in a second pass.
    The aggregates must therefore accept their own results as input.
    """
    bucket_ms = cell_ms * CELLS_PER_BUCKET
    bucketed = cells.withColumn("bucket", floor_to("first_ms", bucket_ms))
    bucket_runs = materialize(
        merge_spans(bucketed, ["bucket", key], gap_ms, aggregates)
    )
    boundary_distance = F.least(
        F.col("first_ms") - F.col("bucket"),
        F.col("bucket") + bucket_ms - F.col("last_ms"),
    )
    boundary_runs = merge_spans(
        bucket_runs.where(boundary_distance <= gap_ms), [key], gap_ms, aggregates
    )
    return (
        bucket_runs.where(boundary_distance > gap_ms)
        .drop("bucket")
        .unionByName(boundary_runs)
    )


def merge_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    gap_ms: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each group's spans that overlap or are at most ``gap_ms`` apart. Each group must fit in one task."""
    runs = _with_run_id(spans, group_cols, gap_ms, "first_ms").groupBy(
        *group_cols, "run"
    )
    return runs.agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        *aggregates
    ).drop("run")


def label_runs(
    cells: DataFrame, keys: Sequence[str], cell_ms: int, gap_ms: int, id_col: str
) -> DataFrame:
    """Add ``run``, the ``id_col`` value of the first cell in each cell's run within its bucket.

    The last cell of a bucket has ``bridges`` set. It is also replicated to the start of the next bucket,
    where a continuing run takes its id, so linking its id to its ``run`` connects the two parts.
    """
    bucket_ms = cell_ms * CELLS_PER_BUCKET
    buckets = F.sequence(
        floor_to("first_ms", bucket_ms), F.col("first_ms") + cell_ms, F.lit(bucket_ms)
    )
    labelled = _with_run_id(
        cells.withColumn("bucket", F.explode(buckets)),
        ["bucket", *keys],
        gap_ms,
        id_col,
    )
    is_last_cell = F.col("first_ms") + cell_ms >= F.col("bucket") + bucket_ms
    return (
        labelled.where(F.col("first_ms") >= F.col("bucket"))
        .withColumn("bridges", is_last_cell)
        .drop("bucket")
    )


def in_time_blocks(events: DataFrame, cell_ms: int) -> DataFrame:
    """Repartition events into blocks of limited size, identified by the added :data:`TIME_BLOCK` columns.

    A block is a period of a fixed number of cells, or one salted ``slice`` of a period with too many events.
    An event is flagged ``exposed`` if its own cell or an adjacent cell may have events in another block.
    """
    period_ms = cell_ms * CELLS_PER_PERIOD
    bucketed = events.withColumn("period", floor_to("event_ms", period_ms))
    period_counts = materialize(bucketed.groupBy("period").count())
    event_count = period_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        event_count // scan.ROWS_PER_BLOCK, shuffle_partitions(events.sparkSession)
    )
    # Each hot period holds more than a block of events, so there are few enough to broadcast.
    hot_periods = period_counts.select(
        "period", F.ceil(F.col("count") / scan.ROWS_PER_BLOCK).alias("slices")
    ).where("slices > 1")
    salted = bucketed.join(F.broadcast(hot_periods), "period", "left").withColumn(
        "slice", F.pmod(F.xxhash64("seq"), "slices")
    )
    is_interior = (F.col("event_ms") - F.col("period")).between(
        cell_ms, period_ms - cell_ms - 1
    )
    blocks = salted.drop("slices").repartition(num_partitions, *TIME_BLOCK)
    return blocks.withColumn("exposed", F.col("slice").isNotNull() | ~is_interior)


def block_window_spec(key: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and :func:`in_time_blocks` block, ordered by event time."""
    return Window.partitionBy(key, *TIME_BLOCK).orderBy("event_ms", "seq")


def with_run_start(
    events: DataFrame, name: str, window_spec: WindowSpec, gap_ms: int, id_col: str
) -> DataFrame:
    """Add the column ``name``, the ``id_col`` value of the first event in each event's run over ``window_spec``."""
    continues_run = F.col("event_ms") - F.lag("event_ms").over(window_spec) <= gap_ms
    run_starts = events.withColumn(
        name, F.when(continues_run, None).otherwise(F.col(id_col))
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return run_starts.withColumn(
        name, F.last(name, ignorenulls=True).over(running_window)
    )


def _with_run_id(
    spans: DataFrame, group_cols: Sequence[str], gap_ms: int, id_col: str
) -> DataFrame:
    window_spec = Window.partitionBy(*group_cols).orderBy("first_ms")
    max_previous_end = F.max("last_ms").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = F.col("first_ms") - max_previous_end <= gap_ms
    run_starts = spans.withColumn(
        "run", F.when(continues_run, None).otherwise(F.col(id_col))
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return run_starts.withColumn(
        "run", F.last("run", ignorenulls=True).over(running_window)
    )
