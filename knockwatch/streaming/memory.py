"""Read state written by earlier micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from knockwatch.operators.joins import skew_join
from knockwatch.sources.tables import Table


def read_prior_state(
    state_table: Table, df: DataFrame, join_keys: Sequence[str], label: str
) -> DataFrame:
    """Return the rows of ``state_table`` from before micro-batch ``label`` that match ``df`` on ``join_keys``.

    The scan is pruned to the dates and times in ``df``, or to its username buckets if the table has no time column.
    """
    return skew_join(
        state_table.around(df, label),
        df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
