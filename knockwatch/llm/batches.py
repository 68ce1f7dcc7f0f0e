"""Helpers for processing text in Arrow batches and materialising intermediate results between Spark jobs."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.llm.arrays import run_bounds
from knockwatch.llm.expressions import sanitise_text
from knockwatch.session import materialize, apply_default_settings

CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128
_SUM_BLOCK = 1 << 13
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Batches = Iterator[pa.RecordBatch]


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that split ``texts`` into chunks of about ``chunk_bytes`` to bound per-task memory."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(run_bounds(np.cumsum(sizes) // chunk_bytes).tolist())
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split record batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key_col: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key_col`` so that rows with the same key stay in one table."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_bounds(batch[key_col].to_numpy())[-2])
        if last_group_start or (
            buffered and buffered[-1][key_col][0] != batch[key_col][0]
        ):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the sanitised ``text`` column as an Arrow UDF."""
    _configure_worker_path(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply, return_type)(sanitise_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring that local Python workers can import this package."""
    _configure_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Update a per-partition array of fixed ``shape`` in place with ``accumulate``, then sum the arrays blockwise."""

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(batch, partial_sum)
        for start in range(0, partial_sum.size, _SUM_BLOCK):
            if (block := partial_sum.ravel()[start : start + _SUM_BLOCK]).any():
                yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    def merge_blocks(batches: Batches) -> Batches:
        block_sums = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                block_sums[start] = block_sums.get(start, 0) + np.frombuffer(
                    block.as_py()
                )
        for start, block in block_sums.items():
            yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    schema = "start long, block binary"
    total = np.zeros(shape)
    for start, block in map_batches(
        map_batches(df, sum_partition, schema).repartition("start"),
        merge_blocks,
        schema,
    ).collect():
        total.ravel()[start : start + _SUM_BLOCK] = np.frombuffer(block)
    return total


def materialise_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up its upstream shuffle files."""
    spark = df.sparkSession
    applied_settings = apply_default_settings(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        return materialize(df)
    finally:
        for name in applied_settings:
            spark.conf.unset(name)


def _configure_worker_path(spark: SparkSession) -> None:
    """Extend ``PYTHONPATH`` so that local Python workers can import the package even from a source checkout."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
