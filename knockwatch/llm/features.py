"""Count 64-bit text features and sum their weights per text, for tables of any size."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import KeyIndex, Ragged, run_bounds
from knockwatch.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    split_batches,
    materialise_to_storage,
)
from knockwatch.llm.expressions import sanitise_text
from knockwatch.operators.joins import skew_join

BROADCAST_CELLS = 2_000_000
_COUNT_BUFFER_ROWS = 1_000_000
_LOOKUP_CHUNK_BYTES = 1 << 17

KeyExtractor = Callable[[pa.Array], Ragged]


class FeatureWeights(NamedTuple):
    """A lookup ``table`` with one row per feature: ``key``, ``weights`` (of length ``width``) and ``uses``.

    ``keys_of`` extracts feature keys from texts. ``uses`` is at least 1 and only determines which rows are broadcast.
    """

    keys_of: KeyExtractor
    table: DataFrame
    width: int = 1


def count_keys(
    df: DataFrame, extract_keys: KeyExtractor, label: Column | None = None
) -> DataFrame:
    """Return partial feature counts for ``text`` as ``label``, ``key`` and ``count``, for the caller to sum.

    ``label`` must be a non-null integer. Counts are pre-aggregated before the shuffle, so
    frequent features do not cause skew.
    """

    def count_partition(batches: Batches) -> Batches:
        for label_value, batch in split_by_label(batches):
            partial_counts = []
            for chunk in split_batches([batch]):
                partial_counts.append(
                    np.unique(extract_keys(chunk["text"]).values, return_counts=True)
                )
                if sum(len(keys) for keys, _ in partial_counts) > _COUNT_BUFFER_ROWS:
                    partial_counts = [_merge_counts(partial_counts)]
                    if len(partial_counts[0][0]) > _COUNT_BUFFER_ROWS // 2:
                        yield _build_count_batch(label_value, *partial_counts.pop())
            if partial_counts:
                yield _build_count_batch(label_value, *_merge_counts(partial_counts))

    return map_batches(
        select_labelled_texts(df, label),
        count_partition,
        "label int, key long, count long",
    )


def select_labelled_texts(df: DataFrame, label: Column | None) -> DataFrame:
    """Select the sanitised ``text`` and an integer ``label``, which defaults to 0."""
    return df.select(
        sanitise_text(),
        (F.lit(0) if label is None else label).cast("int").alias("label"),
    )


def split_by_label(batches: Batches):
    """Yield ``(label, rows)`` for each distinct ``label`` in each batch."""
    for batch in batches:
        labels = pc.unique(batch["label"]).to_pylist()
        for label in labels:
            yield label, (
                batch
                if len(labels) == 1
                else batch.filter(pc.equal(batch["label"], label))
            )


def sum_feature_weights(
    df: DataFrame,
    keep_columns: list[str],
    lookups: dict[str, FeatureWeights],
    broadcast_cells: int = BROADCAST_CELLS,
) -> DataFrame:
    """Return ``keep_columns`` for each row, plus a struct of ``n_keys``, ``n_found`` and ``sums`` per lookup.

    The most frequent features, up to ``broadcast_cells`` values, are broadcast and summed map-side.
    The rest are joined, so the result does not depend on the limit and hot keys never reach
    the join.
    """
    head_sums, tails = {}, {}
    for name, weights in lookups.items():
        head, tails[name] = _split_head_tail(
            weights.table, broadcast_cells // (weights.width + 1)
        )
        head_sums[name] = _sum_head_weights(
            weights, head, has_tail=tails[name] is not None
        ).alias(name)
    totals = materialise_to_storage(
        df.select(*keep_columns, *head_sums.values()).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )

    result = totals.withColumns(
        {name: F.col(name).dropFields("missed") for name in lookups}
    )
    for name, tail in tails.items():
        if tail is None:
            continue
        weight_indices = range(lookups[name].width)
        unmatched_keys = totals.select(
            "row_id", F.explode(f"{name}.missed").alias("key")
        )
        tail_sums = (
            skew_join(unmatched_keys, tail, ["key"])
            .groupBy("row_id")
            .agg(
                F.count("*").alias("tail_found"),
                F.array(*[F.sum(F.get("weights", i)) for i in weight_indices]).alias(
                    "tail"
                ),
            )
        )
        sums = [
            F.get(f"{name}.sums", i) + F.coalesce(F.get("tail", i), F.lit(0.0))
            for i in weight_indices
        ]
        merged = F.col(name).withField(
            "n_found", F.col(name).n_found + F.coalesce("tail_found", F.lit(0))
        )
        result = result.join(tail_sums, "row_id", "left").withColumn(
            name, merged.withField("sums", F.array(*sums))
        )
        result = result.drop("tail_found", "tail")
    return result.drop("row_id")


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    bounds = run_bounds(keys)
    return keys[bounds[:-1]], Ragged(counts[order], bounds).sums()


def _build_count_batch(
    label: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "label": np.full(len(keys), label, np.int32),
            "key": keys.view(np.int64),
            "count": counts,
        }
    )


def _split_head_tail(
    table: DataFrame, max_head_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the table into at most ``max_head_rows`` of the most frequent features and the rest (None if empty).

    There are fewer than 256 frequency buckets, so their counts are safe to collect.
    """
    bucket = F.floor(F.log2("uses") * 4)
    cumulative_rows = 0
    for bucket_id, row_count in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > max_head_rows:
            return table.where(bucket > bucket_id), table.where(
                bucket <= bucket_id
            ).select("key", "weights")
    return table, None


def _sum_head_weights(
    weights: FeatureWeights, head: DataFrame, has_tail: bool
) -> Column:
    spark = head.sparkSession
    extract_keys = weights.keys_of
    width = weights.width
    head_table = head.select("key", "weights").toArrow()
    # Append a row of zeros so that lookup misses (index -1) contribute nothing.
    values = np.vstack(
        [
            pc.list_flatten(head_table["weights"]).to_numpy().reshape(-1, width),
            np.zeros(width),
        ]
    )
    lookup_broadcast = spark.sparkContext.broadcast(
        (KeyIndex(head_table["key"].to_numpy()), np.ascontiguousarray(values.T))
    )

    def sum_weights(texts: pa.Array) -> pa.Array:
        index, columns = lookup_broadcast.value
        keys, bounds = extract_keys(texts)
        positions = index.find(keys)
        unmatched_keys = Ragged(keys.view(np.int64), bounds).where(positions < 0)
        sums = np.column_stack(
            [Ragged(column.take(positions), bounds).sums() for column in columns]
        )
        fields = {
            "n_keys": np.diff(bounds),
            "n_found": np.diff(bounds) - unmatched_keys.sizes(),
            "sums": Ragged(sums.ravel(), np.arange(len(bounds)) * width).to_arrow(),
            "missed": unmatched_keys.where(
                np.full(len(unmatched_keys.values), has_tail)
            ).to_arrow(),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "n_keys long, n_found long, sums array<double>, missed array<long>"
    return apply_text_udf(spark, sum_weights, schema, _LOOKUP_CHUNK_BYTES)
