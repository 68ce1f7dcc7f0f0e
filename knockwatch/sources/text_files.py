"""Read JSON Lines files as text and assign sequential line IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knockwatch.session import materialize
from knockwatch.sources.logs import (
    BatchLimits,
    to_exact_glob,
    file_reader,
    read_with_small_splits,
)


def read_text_lines(
    spark: SparkSession, location: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Stream each ``line`` of the files at ``location``, along with its source file and split offset."""
    pattern = to_exact_glob(spark, location)

    def read_stream(session: SparkSession) -> DataFrame:
        return (
            file_reader(session, limits)
            .option("lineSep", "\n")
            .text(pattern)
            .select(
                F.col("value").alias("line"),
                "_metadata.file_name",
                "_metadata.file_path",
                "_metadata.file_block_start",
            )
        )

    return read_with_small_splits(spark, read_stream)


def number_lines(lines_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign a sequential ``line_id`` starting at ``after + 1``, ordered by file path and position in the file.

    The reader preserves line order within a split, so only the splits need sorting. Their number
    is bounded by the split list that Spark already builds to plan the scan.
    """
    split_keys = ["file_path", "file_block_start"]
    indexed_df = materialize(
        lines_df.withColumn("read_id", F.monotonically_increasing_id())
    )
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_id").alias("last_read_id")
    )
    last_line_id = F.sum("lines").over(Window.orderBy(*split_keys)) + after
    offsets_df = split_stats_df.select(
        *split_keys, (last_line_id - F.col("last_read_id")).alias("shift")
    )
    line_id = F.col("read_id") + F.col("shift")
    return indexed_df.join(materialize(offsets_df), split_keys).select(
        line_id.alias("line_id"), "file_name", "line"
    )
