"""Skew-tolerant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import top_by
from knockwatch.functions.instants import floor_to
from knockwatch.session import materialize, shuffle_partitions

TILE_ROWS = 1_000
FEW_ROWS = 10_000
MAX_BROADCAST_HASHES = 2_000_000
# Longer zones replicate fewer events, but compare more pairs that are too far apart to match.
_BANDS_PER_ZONE = 4


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``rows`` across tasks.

    Spark only splits a skewed join whose two shuffles serve that join alone. It skips a join that
    shares its partitioning with an upstream or downstream aggregation. Adding a hash of the keys to
    the join keys prevents that sharing. A side that is small at runtime is still broadcast.
    """
    if any(rows.schema[key].dataType != other.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides, or their hashes would differ"
        )
    rows = rows.withColumn("key_hash", F.xxhash64(*keys))
    other = other.withColumn("key_hash", F.xxhash64(*keys))
    return rows.join(other, ["key_hash", *keys], how).drop("key_hash")


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row ``count`` (computed if omitted) is small. Use when every join key is hot."""
    return (
        F.broadcast(rows)
        if (rows.count() if count is None else count) <= FEW_ROWS
        else rows
    )


def prefilter(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose ``keys`` do not occur in ``other``, on a best-effort basis and without shuffling ``rows``.

    The keys of ``other`` are broadcast as 64-bit hashes if there are few enough. Otherwise all rows
    are kept, so use this only as an optimization and never rely on it for correctness.
    """
    key_hash = F.xxhash64(*keys)
    hashes = materialize(other.select(key_hash.alias("wanted_hash")).distinct())
    if hashes.count() > MAX_BROADCAST_HASHES:
        return rows
    return rows.join(F.broadcast(hashes), key_hash == F.col("wanted_hash"), "left_semi")


def tiled_self_join(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    unlike: str | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Self-join on ``keys``, returning each pair as structs ``a`` and ``b`` with ``a`` first in ``order``.

    ``order`` must uniquely identify a row within its key. A key with more than ``tile_rows`` rows is
    salted on both sides, so that it is joined in many small tiles rather than in one task.

    With ``unlike``, the two rows must differ in that column. Rows that hold a hot key's most common
    value are then never compared with each other, so the cost is linear in the number of such rows.
    """
    hot_keys = materialize(_find_hot_keys(rows, keys, tile_rows))
    packed = rows.select(
        *keys,
        F.struct(*[name for name in rows.columns if name not in keys]).alias("row"),
    )
    if hot_keys.isEmpty():
        pairs = _pair_within_keys(packed, keys).withColumn("b_is_common", F.lit(False))
    else:
        pairs = _join_in_tiles(
            packed,
            _slice_counts(rows, hot_keys, keys, unlike, tile_rows),
            keys,
            order,
            unlike,
        )

    a, b = F.col("a"), F.col("b")
    is_ordered = _select_fields(a, order) < _select_fields(b, order)
    if not unlike:
        return pairs.where(is_ordered).select(*keys, a, b)
    # A pair with the most common value appears only once, with that row on the right; other pairs appear twice.
    pairs = pairs.where((a[unlike] != b[unlike]) & (is_ordered | F.col("b_is_common")))
    return pairs.select(
        *keys,
        F.when(is_ordered, a).otherwise(b).alias("a"),
        F.when(is_ordered, b).otherwise(a).alias("b"),
    )


def band_join(
    events: DataFrame,
    key: str,
    within_ms: int,
    unlike: str | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Pair events with the same ``key`` that are at most ``within_ms`` apart; ``a`` is the earlier arrival.

    Time is bucketed into zones a few bands long, so the number of comparisons stays proportional to the
    number of events and pairs. An event is replicated to the next zone if its band overlaps that zone.
    """
    zone_ms = (within_ms + 1) * _BANDS_PER_ZONE
    zone_start = floor_to("event_ms", zone_ms)
    bucketed = events.withColumn(
        "zone", F.explode(F.array(zone_start, zone_start + zone_ms))
    )
    bucketed = bucketed.where(F.col("event_ms") + within_ms >= F.col("zone"))
    pairs = tiled_self_join(bucketed, ["zone", key], ["seq"], unlike, tile_rows)
    has_event_in_zone = F.greatest("a.event_ms", "b.event_ms") >= F.col("zone")
    gap = F.col("b.event_ms") - F.col("a.event_ms")
    return pairs.where(has_event_in_zone & (F.abs(gap) <= within_ms)).select(
        key, "a", "b", gap.alias("gap_ms")
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], tile_rows: int) -> DataFrame:
    """Return the keys that have more than ``tile_rows`` rows, with their ``count``."""
    return rows.groupBy(*keys).count().where(F.col("count") > tile_rows)


def _pair_within_keys(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each row with every row of the same key. Each key must fit in one tile.

    A self-join would shuffle cached rows once per side, because AQE does not reuse shuffles of cached data.
    """
    non_null = packed.where(reduce(and_, [F.col(key).isNotNull() for key in keys]))
    grouped = non_null.withColumn(
        "partners", F.collect_list("row").over(Window.partitionBy(*keys))
    )
    return grouped.select(
        *keys, F.col("row").alias("a"), F.explode("partners").alias("b")
    )


def _slice_counts(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    unlike: str | None,
    tile_rows: int,
) -> DataFrame:
    """Return each hot key's number of slices (salt values) per side and its most ``common`` value of ``unlike``."""
    if unlike:
        sizes = (
            skew_join(rows, hot_keys, keys, "left_semi")
            .groupBy(*keys, unlike)
            .count()
            .groupBy(*keys)
            .agg(
                (F.sum("count") - F.max("count")).alias("a_rows"),
                F.sum("count").alias("b_rows"),
                top_by(unlike, "count").alias("common"),
            )
        )
        sizes = materialize(sizes)
    else:
        sizes = hot_keys.select(
            *keys, F.col("count").alias("a_rows"), F.col("count").alias("b_rows")
        )
    slice_counts = {
        f"{side}_slices": F.floor(F.col(f"{side}_rows") / tile_rows) + 1
        for side in "ab"
    }
    return sizes.withColumns(slice_counts).drop("a_rows", "b_rows")


def _join_in_tiles(
    packed: DataFrame,
    slice_counts: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    unlike: str | None,
) -> DataFrame:
    """Join every left slice of a hot key to every right slice. All other keys have a single slice."""
    sliced = skew_join(packed, slice_counts, keys, "left").fillna(
        1, ["a_slices", "b_slices"]
    )
    is_common = (
        F.col("row")[unlike].eqNullSafe(F.col("common")) if unlike else F.lit(False)
    )
    salt = F.xxhash64(_select_fields(F.col("row"), order))
    tile_keys = [*keys, "a_slice", "b_slice"]

    def salt_side(
        rows: DataFrame, side: str, other_side: str, *extra_cols: Column
    ) -> DataFrame:
        salted = rows.select(
            *keys,
            F.pmod(salt, F.col(f"{side}_slices")).alias(f"{side}_slice"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)).alias(
                f"{other_side}_slice"
            ),
            F.col("row").alias(side),
            *extra_cols,
        )
        # Tiles are cheap to shuffle but expensive to join, so AQE must not coalesce their partitions by size.
        return salted.repartition(shuffle_partitions(rows.sparkSession), *tile_keys)

    return salt_side(sliced.where(~is_common), "a", "b").join(
        salt_side(sliced, "b", "a", is_common.alias("b_is_common")), tile_keys
    )


def _select_fields(row: Column, names: Sequence[str]) -> Column:
    return (
        row[names[0]] if len(names) == 1 else F.struct(*[row[name] for name in names])
    )
