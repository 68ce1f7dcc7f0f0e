"""Readers for input tables stored as ``<name>.parquet`` files or directories under one input directory."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.operators.events import to_events
from knockwatch.schemas import INPUT_TABLES


def input_path(input_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(input_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(input_dir, table_name)
    )


def read_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``logins`` table and convert it to events."""
    return to_events(read_input(spark, input_dir, "logins"))
