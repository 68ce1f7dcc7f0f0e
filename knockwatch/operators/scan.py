"""Skew-tolerant running aggregates (prefix scans).

A window function over ``partitionBy(key)`` sorts all of a key's rows in one task, which does not scale
to a whole shard or a hot account. Here each key is split into ordered blocks. Window functions run
within blocks, and across blocks only on one pre-aggregated row per block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.session import materialize, shuffle_partitions

ROWS_PER_BLOCK = 500_000
MAX_BLOCKS = 2**17
_SAMPLES_PER_BLOCK = 8
_MAX_HOT_USERS = 10_000
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


class Fold(NamedTuple):
    """An associative aggregate of ``value``, with a function that combines two nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Return a fold for the sum of ``value``, which is zero for empty input."""
    zero = F.lit(0)
    return Fold(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, zero) + F.coalesce(right, zero),
    )


def max_fold(value: Column) -> Fold:
    """Return a fold for the maximum of ``value``, which is null for empty input."""
    return Fold(value, F.max, F.greatest)


def min_fold(value: Column) -> Fold:
    """Return a fold for the minimum of ``value``, which is null for empty input."""
    return Fold(value, F.min, F.least)


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    is_hot_key: Column | bool = True,
    keep_block: bool = False,
    min_tasks: int = 0,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregated over the preceding rows of the same key, excluding the current row.

    A key's rows are ordered by ``block``, then by ``order``. Keys and blocks must not be null.
    Only keys that satisfy ``is_hot_key`` are split into blocks; the others need a single
    shuffle. ``df`` is read twice.

    ``keep_block`` also adds ``scan_block``, which is 0 for unsplit keys. Downstream window functions over
    the keys and that column then need no further shuffle. Their memory use is not reflected in the shuffle
    size, so set ``min_tasks`` to stop adaptive query execution from coalescing to fewer partitions.
    """
    group_cols = [*keys, "scan_block"]
    # If no key is split, the block is a constant, which Spark omits from the partitioning of windows and joins.
    partition_cols = keys if is_hot_key is False else group_cols
    is_hot_key = F.lit(is_hot_key)
    block_rows = df.withColumn("scan_block", F.when(is_hot_key, block).otherwise(0))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("scan_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(block, *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_aggregates = (
        block_rows.where(is_hot_key)
        .groupBy(*group_cols)
        .agg(*[fold.aggregate(fold.value).alias(name) for name, fold in folds.items()])
    )
    block_prefixes = block_aggregates.select(
        *group_cols,
        *[
            fold.aggregate(F.col(name)).over(preceding_blocks).alias(f"carried_{name}")
            for name, fold in folds.items()
        ],
    )
    prefix_cols = [
        fold.combine(
            F.col(f"carried_{name}"), fold.aggregate(fold.value).over(preceding_rows)
        ).alias(name)
        for name, fold in folds.items()
    ]
    if min_tasks:
        block_rows = block_rows.repartition(
            max(min_tasks, shuffle_partitions(df.sparkSession)), *partition_cols
        )
    columns = block_rows.columns if keep_block else df.columns
    return block_rows.join(block_prefixes, group_cols, "left").select(
        *columns, *prefix_cols
    )


def with_position(df: DataFrame, order: Sequence[str], after: int = 0) -> DataFrame:
    """Add ``position``, a consecutive row number starting at ``after + 1``. ``order`` must uniquely identify a row.

    Rows are numbered within range partitions, so only the partition counts pass through a single task.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.withColumn("row_id", F.monotonically_increasing_id())
    )
    partitioned = partitioned.withColumn("range", F.shiftright("row_id", _ROW_BITS))
    preceding_count = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = materialize(
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias("preceding"))
    )
    position = F.col("preceding") + F.col("row_id") % 2**_ROW_BITS + (after + 1)
    return partitioned.join(offsets, "range").select(
        *df.columns, position.alias("position")
    )


class LogPartitioner:
    """Split a log into blocks of limited size and detect the hot usernames that need splitting.

    Positions can have arbitrary gaps, so block boundaries and hot usernames are estimated from a bounded
    sample, as in Spark's range partitioning. The sample is aggregated on the cluster. The estimates affect
    only how work is distributed, never the results. Pass the log's ``count``, if known, to save a scan.
    """

    def __init__(
        self, log: DataFrame, position: str = "seq", count: int | None = None
    ) -> None:
        self._position = position
        count = log.count() if count is None else count
        num_blocks = min(
            max(count // ROWS_PER_BLOCK, 2 * shuffle_partitions(log.sparkSession)),
            MAX_BLOCKS,
        )
        sample_size = num_blocks * _SAMPLES_PER_BLOCK
        projected = log.select(
            F.col(position).cast("double").alias("seq"),
            F.xxhash64("username").alias("user"),
        )
        sample = projected.sample(
            sample_size / max(count, sample_size), seed=0
        ).repartition(1)
        per_user = sample.groupBy("user").agg(
            F.count("*").alias("times"), F.collect_list("seq").alias("seqs")
        )
        positions = F.sort_array(F.flatten(F.collect_list("seqs")))
        hot_users = F.collect_list(
            F.when(F.col("times") >= _SAMPLES_PER_BLOCK // 2, F.struct("times", "user"))
        )
        boundaries, self._busy_users = per_user.agg(
            F.filter(positions, lambda _, index: index % _SAMPLES_PER_BLOCK == 0),
            F.slice(F.sort_array(hot_users, asc=False), 1, _MAX_HOT_USERS).getField(
                "user"
            ),
        ).first()
        self._cuts = sorted({0.0, *boundaries})

    def is_busy(self) -> Column:
        """Check whether a row's ``username`` is a hot key that is split into blocks."""
        return F.xxhash64("username").isin(self._busy_users)

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add ``arrival_block``, a block index that increases with the position column (``seq`` by default)."""
        bucketizer = Bucketizer(
            splits=[float("-inf"), *self._cuts, float("inf")],
            inputCol=self._position,
            outputCol="cut",
        )
        return (
            bucketizer.transform(df)
            .withColumn("arrival_block", F.col("cut").cast("int"))
            .drop("cut")
        )

    def with_earlier(
        self,
        df: DataFrame,
        keys: Sequence[str],
        keep_block: bool = False,
        min_tasks: int = 0,
        **folds: Fold,
    ) -> DataFrame:
        """Apply :func:`with_prefix_aggregates` in arrival order to ``df``, whose rows come from this log."""
        block, is_hot_key = F.col("arrival_block"), True
        if "username" in keys:
            is_hot_key = self.is_busy() if self._busy_users else False
        scanned = with_prefix_aggregates(
            self.with_block(df),
            keys,
            block,
            ["seq"],
            is_hot_key,
            keep_block,
            min_tasks,
            **folds,
        )
        return scanned.drop("arrival_block")
