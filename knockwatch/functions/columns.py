"""General-purpose column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however often downstream filters reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    repeats expensive parsing. Wrapping the expression in a generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expr))


def or_zero(name: str) -> Column:
    """Replace nulls with zero in the long column ``name``, preserving its name."""
    return F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows that match ``condition``, returning zero if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def top_by(value_col: str, metric_col: str) -> Column:
    """Aggregate to the ``value_col`` with the highest ``metric_col``, breaking ties by the smallest value."""
    return F.min(
        F.struct((-F.col(metric_col)).alias("rank"), F.col(value_col).alias("value"))
    )["value"]
