"""Spark session setup and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_PER_PARTITION = 500_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# Writes that only become visible once complete do not need a _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# These settings only affect performance and reliability, never results.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using recommended defaults where ``settings`` and the cluster set no value."""
    builder = SparkSession.builder.appName("knockwatch").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, _RECOMMENDED_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply ``defaults`` to config keys that are unset, and return those keys."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    return unset_keys


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Within this block, shuffle into more partitions if that keeps each to :data:`ROWS_PER_PARTITION` of the rows.

    Adaptive execution merges small partitions of an aggregation, but never splits large ones.
    """
    required_partitions = -(-row_count // ROWS_PER_PARTITION)
    default_partitions = shuffle_partitions(spark)
    current_settings = {
        name: spark.conf.get(name, None) for name in _PARTITION_SETTINGS
    }
    overridden = {
        name: value
        for name, value in current_settings.items()
        if int(value or default_partitions) < required_partitions
    }
    for name in overridden:
        spark.conf.set(name, required_partitions)
    try:
        yield
    finally:
        for name, value in overridden.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="knockwatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/knockwatch/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Direct :func:`materialize` output to a new scratch directory that is deleted on exit.

    Results must be consumed inside the block. Data materialized outside any such block stays in the
    shared directory until the application exits.
    """
    scratch_dir = new_run_folder(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, path = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to the shared directory and reading it back.

    The result survives executor loss and has measured size statistics, so Spark broadcasts it if
    it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = df.sparkSession
    scratch_dir = _scratch_folder.get()
    location = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_run_folder(spark, "scratch")
    )
    # Unlike Snappy alone, dictionary encoding could make gigabytes of one long, repeated username look small.
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).option(
        "parquet.enable.dictionary", False
    ).parquet(location, compression="snappy")
    if not scratch_dir:
        fs, path = _resolve_hadoop_path(spark, location)
        fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(location)


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently on the cluster and return their results in order."""

    def run_in_session(action: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                action,
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
