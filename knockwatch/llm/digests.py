"""SHA-256 digests of texts that are too large for one row."""

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from knockwatch.llm.batches import Batches, map_batches


def digest_parts(
    parts: DataFrame, key: str, order: str, text_columns: list[str]
) -> DataFrame:
    """Aggregate by ``key``, hashing each text column's parts in ``order`` to a hex digest and summing other columns.

    SHA-256 cannot be computed in parallel, so each key's parts are streamed through one task without being
    held in memory together. Null keys form their own group; all other columns must be non-null.
    """
    schema = parts.drop(order).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    sum_columns = parts.drop(key, order, *text_columns).columns

    def digest_partition(batches: Batches) -> Batches:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for key_value, group in groupby(rows, itemgetter(key)):
            hashers, sums = {
                name: hashlib.sha256() for name in text_columns
            }, dict.fromkeys(sum_columns, 0)
            for row in group:
                for name in text_columns:
                    hashers[name].update(row[name].encode())
                for name in sum_columns:
                    sums[name] += row[name]
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key: key_value, **digests, **sums}], arrow_schema
            )

    return map_batches(
        parts.repartition(key).sortWithinPartitions(key, order),
        digest_partition,
        schema.toDDL(),
    )
