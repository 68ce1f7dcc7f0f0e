"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def held_out(fold_count: int, holdout_fold: int = 2) -> Column:
    """Flag rows in the holdout fold, assigning folds by the CRC-32 of ``doc_id`` modulo ``fold_count``.

    Rows with a null ``doc_id`` are never held out.
    """
    return (
        (F.crc32(F.col("doc_id").cast("string")) % fold_count)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def hash_sample_condition(column: str, sample_size: int, total_rows: int) -> Column:
    """Build a filter that deterministically samples about ``sample_size`` of ``total_rows`` rows.

    Sampling uses the hash of ``column``, so duplicate values are kept or dropped together.
    """
    return F.pmod(F.xxhash64(column), F.lit(max(total_rows, 1))) < sample_size


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
