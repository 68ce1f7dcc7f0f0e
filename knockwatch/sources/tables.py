"""Parquet tables with atomic, labelled commits.

A commit is a regular Spark write to a hidden staging directory, which is then published by renaming it.
Like Spark's streaming checkpoints, this requires a file system with atomic renames. Readers never see
a partial commit, and repeating a label is a no-op, so job and micro-batch retries are idempotent.
A commit has one partition for each day or bucket it touches. Compaction and expiry supersede
individual partitions, so their cost does not grow with the rest of the table.
"""

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knockwatch.functions.instants import DAY_MS, utc_date
from knockwatch.session import NO_SUCCESS_MARKER_OPTIONS
from knockwatch.sources.folders import Folder

BUCKETS = 32
_LABEL_PATTERN = r"[A-Za-z0-9_.-]*[A-Za-z0-9]"
# Internal labels use prefixes that are not allowed in caller-supplied labels.
_PATCH, _UNNAMED = "~", "@"
_COMMIT_NAME_RE = re.compile(
    rf"commit=(\d+)-(\d+)-([{_PATCH}{_UNNAMED}]?{_LABEL_PATTERN})"
)
_EMPTIED_PREFIX = "_emptied."
_LABELS = "_labels"


@dataclass(frozen=True)
class Layout:
    """A table's schema, primary key and partitioning.

    If ``key`` is set, a row replaces the row with the same key in earlier commits, or acts as a tombstone
    if its ``deleted_by`` column is not null. If a ``time`` column (epoch milliseconds) is set, files are
    partitioned by its UTC day, nested under any ``folders`` partition columns, and sorted by time. Time
    range queries then prune other days and skip most Parquet pages. A table without a time column can
    be hash-partitioned on the ``spread_by`` column instead.
    """

    columns: str
    key: tuple[str, ...] = ()
    time: str | None = None
    folders: tuple[str, ...] = ()
    spread_by: str | None = None
    deleted_by: str | None = None

    @property
    def names(self) -> list[str]:
        """The column names."""
        return StructType.fromDDL(self.columns).names

    @property
    def place(self) -> str | None:
        """The name of the derived partition column, if any."""
        return "day" if self.time else "bucket" if self.spread_by else None

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column :attr:`place` to ``df``."""
        partition_expr = (
            utc_date(self.time)
            if self.time
            else F.pmod(F.hash(self.spread_by), F.lit(BUCKETS))
        )
        return df.withColumn(self.place, partition_expr)

    def plus(self, extra_columns: str) -> "Layout":
        """Return a copy with extra columns. Either layout can read a table written with the other."""
        return replace(self, columns=f"{self.columns}, {extra_columns}")


class _Commit(NamedTuple):
    """A commit ID. Appends increment ``version``; a rewrite supersedes a version fully, or per partition if a patch."""

    version: int
    rewrite: int
    label: str

    @property
    def name(self) -> str:
        return f"commit={self.version:012d}-{self.rewrite:012d}-{self.label}"


_CommitsByPartition = dict[str, list[_Commit]]


class Table:
    """A stored table that supports a single writer and any number of concurrent readers.

    If ``compact_after`` is set, the writer compacts the table whenever that many commits accumulate.
    ``vacuum`` is intended for streams, which only ever replay their latest label. When enabled, each write
    first deletes superseded data written by this instance, so readers must finish within about one
    micro-batch. Nothing else is ever deleted; see :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout,
        compact_after: int | None = None,
        vacuum: bool = False,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self._compact_after = compact_after
        self._vacuum = vacuum
        self._folder = Folder(spark, location)
        self._schema = StructType.fromDDL(layout.columns)
        self._listings: dict[_Commit, list[str]] = {}
        self._own: set[_Commit] = set()
        self.location = self._folder.location

    def labels(self) -> list[str]:
        """Return the labels of all retained commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def was_rewritten(self) -> bool:
        """Return whether the directory may contain superseded rows, making its files unsafe to read directly."""
        return any(commit.rewrite for commit in self._commits()[1:])

    def add(self, df: DataFrame, label: str) -> None:
        """Append ``df``, or upsert it if the table has a key. Keys must be unique within ``df``."""
        commits = self._commits()
        if self._begin(label, commits):
            commits.append(_Commit(commits[-1].version + 1 if commits else 1, 0, label))
            self._write(df, commits[-1])
            if self._compact_after:
                delta_commits = {
                    commit
                    for history in self._parts(commits).values()
                    for commit in history[1:]
                }
                if len(delta_commits) + 1 >= self._compact_after:
                    self.compact()

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        commits = self._commits()
        if label is None or self._begin(label, commits):
            self._write(
                df, self._covering(commits, label or _UNNAMED + uuid.uuid4().hex)
            )

    def compact(self) -> None:
        """Rewrite partitions that span multiple commits as one commit. Safe to run concurrently with :meth:`add`."""
        commits = self._commits()
        if partitions := {
            name: history
            for name, history in self._parts(commits).items()
            if len(history) > 1
        }:
            self._write(
                self._rows(partitions),
                self._covering(commits, _PATCH + uuid.uuid4().hex),
                partitions,
            )

    def drop_before(self, cutoff_ms: int) -> None:
        """Remove rows older than ``cutoff_ms``. Only the day partition spanning the cutoff is read and rewritten."""
        commits = self._commits()
        if partitions := {
            name: history
            for name, history in self._parts(commits).items()
            if _partition_day_ms(name) < cutoff_ms
        }:
            boundary = {
                name: history
                for name, history in partitions.items()
                if _partition_day_ms(name) + DAY_MS > cutoff_ms
            }
            retained_df = self._rows(boundary).where(
                F.col(self.layout.time) >= cutoff_ms
            )
            self._write(
                retained_df,
                self._covering(commits, _PATCH + uuid.uuid4().hex),
                partitions,
            )

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need. Their labels stay recorded if they are deleted."""
        self._listings.clear()
        return [
            f"{self.location}/{commit.name}/{partition}".rstrip("/")
            for commit, partition in self._spent(self._commits())
        ]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the commit labelled ``before``."""
        return self._rows(self._parts(self._commits(before))).select(
            *self._schema.names
        )

    def written_by(self, labels: Collection[str]) -> DataFrame:
        """Read the rows written by the commits with the given labels, including superseded rows."""
        commit_dirs = [
            commit.name for commit in self._commits() if commit.label in labels
        ]
        return self._scan(commit_dirs).select(*self._schema.names)

    def days(self) -> list[int]:
        """Return the start of each non-empty day partition in epoch milliseconds, without reading data files."""
        return sorted(map(_partition_day_ms, self._parts(self._commits())))

    def between(self, from_ms: int, to_ms: int, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but filtered to the inclusive time range."""
        partitions = self._parts(self._commits(before))
        df = self._rows(
            {
                name: history
                for name, history in partitions.items()
                if from_ms - DAY_MS < _partition_day_ms(name) <= to_ms
            }
        )
        day_filter = F.col("day").between(
            utc_date(F.lit(from_ms)), utc_date(F.lit(to_ms))
        )
        return df.where(
            day_filter & F.col(self.layout.time).between(from_ms, to_ms)
        ).select(*self._schema.names)

    def around(self, df: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but pruned to the buckets or days in ``df`` and to its time range within each day."""
        partitions = self._parts(self._commits(before))
        partition_col = self.layout.place
        time_col = self.layout.time
        ranges = {}
        if partitions:
            # Only one row per calendar day or bucket is collected, regardless of input size.
            stats_df = (
                self.layout.placed(df)
                .groupBy(partition_col)
                .agg(F.min(time_col or partition_col), F.max(time_col or partition_col))
            )
            stats = stats_df.withColumn(
                partition_col, F.col(partition_col).cast("string")
            ).collect()
            ranges = {
                value: bounds
                for value, *bounds in stats
                if f"{partition_col}={value}" in partitions
            }
        stored_df = self._rows(
            {
                f"{partition_col}={value}": partitions[f"{partition_col}={value}"]
                for value in ranges
            }
        )
        stored_df = stored_df.where(
            F.col(partition_col).isin(
                [
                    F.lit(value).cast(stored_df.schema[partition_col].dataType)
                    for value in ranges
                ]
            )
        )
        if time_col and ranges:
            stored_df = stored_df.where(
                " OR ".join(
                    f"{time_col} >= {low} AND {time_col} <= {high}"
                    for low, high in ranges.values()
                )
            )
        return stored_df.select(*self._schema.names)

    def _commits(self, before: str | None = None) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME_RE.fullmatch, self._folder.names()))
        commits = [_Commit(int(match[1]), int(match[2]), match[3]) for match in matches]
        labels = [commit.label for commit in commits]
        return commits[: labels.index(before)] if before in labels else commits

    def _entries(self, commit: _Commit) -> list[str]:
        """List a commit's partitions and partition tombstones. An unpartitioned table counts as one partition."""
        if self.layout.folders or not self.layout.place:
            return [""]
        if commit not in self._listings:
            names = self._folder.child(commit.name).names()
            if any(name.endswith(".parquet") for name in names):
                raise ValueError(
                    f"The table at {self.location} is not laid out by {self.layout.place}"
                )
            self._listings[commit] = [name for name in names if "=" in name]
        return self._listings[commit]

    def _parts(self, commits: list[_Commit]) -> _CommitsByPartition:
        """Map each partition to the commits that hold its current rows, oldest first."""
        partitions = {}
        for commit in commits[_last_rewrite_index(commits, whole=True) :]:
            for name in self._entries(commit):
                if commit.rewrite:
                    partitions.pop(name.removeprefix(_EMPTIED_PREFIX), None)
                if not name.startswith(_EMPTIED_PREFIX):
                    partitions.setdefault(name, []).append(commit)
        return partitions

    def _spent(self, commits: list[_Commit]) -> list[tuple[_Commit, str]]:
        """Return superseded ``(commit, partition)`` pairs. An empty partition name means the entire commit."""
        partitions = self._parts(commits)
        base_index = _last_rewrite_index(commits, whole=True)
        seen = set()
        superseded = [(commit, "") for commit in commits[:base_index]]
        for commit in commits[base_index : _last_rewrite_index(commits, whole=False)]:
            names = [
                name
                for name in self._entries(commit)
                if not name.startswith(_EMPTIED_PREFIX)
            ]
            stale = [name for name in names if commit not in partitions.get(name, ())]
            has_live_tombstone = any(
                name.removeprefix(_EMPTIED_PREFIX) in seen
                for name in set(self._entries(commit)) - set(names)
            )
            superseded += [
                (commit, name)
                for name in (stale if has_live_tombstone or stale != names else [""])
            ]
            seen.update(names)
        return superseded

    def _scan(self, relative_dirs: list[str]) -> DataFrame:
        partition_ddl = {"day": ", day date", "bucket": ", bucket int", None: ""}[
            self.layout.place
        ]
        schema = f"{self.layout.columns}, commit string{partition_ddl}"
        if not relative_dirs:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.location}/{relative_dir}" for relative_dir in relative_dirs]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )

    def _rows(self, partitions: _CommitsByPartition) -> DataFrame:
        base_dirs = [
            f"{history[0].name}/{name}" for name, history in partitions.items()
        ]
        delta_dirs = [
            f"{commit.name}/{name}"
            for name, history in partitions.items()
            for commit in history[1:]
        ]
        if delta_dirs and self.layout.key:
            # A partition's oldest commit is usually by far its largest, so anti-join it instead of aggregating it.
            join_keys = [*self.layout.key, *filter(None, [self.layout.place])]
            changes_df = self._scan(delta_dirs)
            unchanged_df = (
                self._scan(base_dirs)
                .drop("commit")
                .join(changes_df.select(*join_keys), join_keys, "left_anti")
            )
            if any(len(history) > 2 for history in partitions.values()):
                value_struct = F.struct(
                    *[name for name in unchanged_df.columns if name not in join_keys]
                )
                changes_df = (
                    changes_df.groupBy(*join_keys)
                    .agg(F.max_by(value_struct, "commit").alias("newest"))
                    .select(*join_keys, "newest.*")
                )
            df = unchanged_df.unionByName(changes_df.drop("commit"))
        else:
            df = self._scan(base_dirs + delta_dirs).drop("commit")
        return (
            df.where(F.isnull(self.layout.deleted_by)) if self.layout.deleted_by else df
        )

    def _begin(self, label: str, commits: list[_Commit]) -> bool:
        """Return whether ``label`` is new. If so, earlier labels can no longer be replayed, so vacuum if enabled."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"The label {label!r} may hold only letters, digits, and before its end '_', '.' and '-'"
            )
        if (
            any(commit.label == label for commit in commits)
            or self._folder.child(f"{_LABELS}/{label}").exists()
        ):
            return False
        for commit, partition in self._spent(commits) if self._own else ():
            if commit in self._own:
                self._folder.child(f"{commit.name}/{partition}").delete()
                self._listings.pop(commit, None)
                if not partition:
                    self._folder.child(f"{_LABELS}/{commit.label}").delete()
                    self._own.remove(commit)
        return True

    def _covering(self, commits: list[_Commit], label: str) -> _Commit:
        """Record the labels of ``commits``, then return a rewrite that sorts after them but before any later append."""
        for commit in commits[_last_rewrite_index(commits, whole=False) :]:
            if re.fullmatch(_LABEL_PATTERN, commit.label):
                self._folder.child(f"{_LABELS}/{commit.label}").create()
        version, rewrite, _ = commits[-1] if commits else (0, 0, None)
        return _Commit(version, rewrite + 1, label)

    def _write(
        self, df: DataFrame, commit: _Commit, replaced_partitions: Collection[str] = ()
    ) -> None:
        df = df.select(*self._schema.names).to(self._schema)
        partition_cols = list(self.layout.folders)
        if self.layout.place:
            partition_cols.append(self.layout.place)
            # Unlike repartitioning, rebalancing splits a skewed day partition across multiple tasks.
            df = self.layout.placed(df).hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(
                *partition_cols, self.layout.time or self.layout.spread_by
            )
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(f"{self.location}/{staging_dir}")
        for partition in replaced_partitions:
            if not self._folder.child(f"{staging_dir}/{partition}").exists():
                self._folder.child(
                    f"{staging_dir}/{_EMPTIED_PREFIX}{partition}"
                ).create()
        self._folder.rename(staging_dir, commit.name)
        if self._vacuum:
            self._own.add(commit)


def _last_rewrite_index(commits: list[_Commit], whole: bool) -> int:
    """Return the index of the last rewrite, or 0 if there is none. Patches are ignored if ``whole`` is true."""
    rewrites = [
        (index, commit.label) for index, commit in enumerate(commits) if commit.rewrite
    ]
    return max(
        (
            index
            for index, label in rewrites
            if not (whole and label.startswith(_PATCH))
        ),
        default=0,
    )


def _partition_day_ms(part: str) -> int:
    return int(np.datetime64(part.removeprefix("day="), "ms").astype(np.int64))
