"""Helpers for building small test inputs and comparing results."""

import os
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from knockwatch import schemas
from knockwatch.operators.events import to_events

# 2021-03-17T09:02:00Z, the start of a window.
T0 = 1_615_971_720_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_env_dir_or_skip(env_var: str) -> Path:
    """Return the directory named by an environment variable, or skip the calling test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


def ms_to_datetime(ms: int) -> datetime:
    return _EPOCH + timedelta(milliseconds=ms)


def datetime_to_ms(value: datetime) -> int:
    return (value - _EPOCH) // timedelta(milliseconds=1)


def ms_to_iso(ms: int) -> str:
    return ms_to_datetime(ms).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_login_row(
    seq: int,
    username: str,
    address: str,
    offset_ms: int,
    attempts: int = 1,
    shard: int = 0,
) -> tuple:
    """Build a ``logins`` row whose event time and receive time are both ``offset_ms`` after ``T0``."""
    return (
        seq,
        shard,
        ms_to_datetime(T0 + offset_ms),
        None,
        username,
        address,
        attempts,
        ms_to_iso(T0 + offset_ms),
    )


def make_login_rows(*entries: tuple) -> list[tuple]:
    """Build sequentially numbered ``logins`` rows from tuples of the :func:`make_login_row` arguments after ``seq``."""
    return [make_login_row(seq, *entry) for seq, entry in enumerate(entries)]


def create_arrow_table(rows, schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema: str = schemas.LOGINS):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_events_df(spark, rows):
    return to_events(create_df(spark, rows))


def write_rows(path: Path, rows, schema: str = schemas.LOGINS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_inputs(data_dir: Path, **tables) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def to_multiset(rows, *columns: str) -> Counter:
    """Convert a DataFrame, Arrow table or list of tuples to a multiset of rows for order-insensitive comparison."""
    if hasattr(rows, "toArrow"):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = [row.values() for row in rows.to_pylist()]
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def append(job, rows, schema=schemas.LOGINS):
    """Atomically add a file to the job's source by writing it under a hidden name and then renaming it."""
    temp_path = Path(write_rows(Path(job.source) / "_arriving", rows, schema))
    temp_path.rename(
        temp_path.with_name(f"{len(list(temp_path.parent.iterdir())):04}.parquet")
    )


def split_into_segments(data_dir, table_name, in_order=True):
    """Split a table into three internally shuffled segments, which are consecutive in the log if ``in_order``."""
    rng = random.Random(11)
    rows = [tuple(row.values()) for row in read_rows(data_dir, table_name)]
    rows.sort(key=lambda row: row[0] if in_order else rng.random())
    boundaries = [0, len(rows) * 2 // 5, len(rows) * 2 // 5 + 25, len(rows)]
    return [
        rng.sample(rows[start:end], end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def drop_last_checkpoint_commit(job):
    """Simulate a crash after a micro-batch writes its output but before Spark commits it to the checkpoint."""
    commits_dir = Path(job.state) / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_segments(run_job, job, segments, schema=schemas.LOGINS):
    for index, rows in enumerate(segments):
        append(job, rows, schema)
        run_job(job)
        if index == 1:
            drop_last_checkpoint_commit(job)
            run_job(job)
