"""End-to-end pipeline: ingest files into the input log, aggregate window totals and run a lookup."""

import tomllib
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.batch.lookup import as_json_lines, lookup_all
from knockwatch.functions.rendering import result_columns
from knockwatch.operators.frames import default_schema_registry
from knockwatch.operators.windows import WINDOW_KEY, Tumbling
from knockwatch.sources.store import totals_table
from knockwatch.sources.tables import Table
from knockwatch.streaming.ingest import load_lines
from knockwatch.streaming.job import StreamJob
from knockwatch.streaming.windowing import PUBLISHED_WINDOWS, publish_closed_windows


@dataclass(frozen=True)
class Profile:
    """The locations and parameters of one installation; ``profiles.toml`` shows an example."""

    root: str
    lines: str
    text_files: bool
    input_log: str
    output_log: str
    totals: str
    quarantine: str
    state: str
    answers: str
    window_ms: int
    grace_ms: int
    retention_ms: int
    compact_after: int
    vacuum: bool
    lookup_from: str
    lookup_to: str


def load_profile(
    name: str, settings_file: str | None = None, **overrides: object
) -> Profile:
    """Load the profile ``name`` from ``settings_file`` or the built-in profiles, and apply ``overrides``."""
    built_in = tomllib.loads(
        resources.files(__package__).joinpath("profiles.toml").read_text("utf-8")
    )
    profiles = (
        tomllib.loads(Path(settings_file).read_text("utf-8"))
        if settings_file
        else built_in
    )
    if name not in profiles:
        raise ValueError(
            f"There is no profile {name!r}; choose one of {', '.join(profiles)}"
        )
    settings = (
        built_in["default"] | profiles.get("default", {}) | profiles[name] | overrides
    )
    if "root" not in settings:
        raise ValueError(f"The profile {name!r} needs a root folder")
    root = str(settings["root"])
    return Profile(
        **{
            key: value.replace("{root}", root) if isinstance(value, str) else value
            for key, value in settings.items()
        }
    )


def run_application(spark: SparkSession, profile: Profile) -> str:
    """Ingest new files, aggregate their events, publish closed windows and run the default lookup.

    Each call resumes where the previous one stopped. Returns the path of a new directory containing
    the lookup results as JSON Lines.
    """
    make_job = partial(
        StreamJob, compact_after=profile.compact_after, vacuum=profile.vacuum
    )
    ingest_job = make_job(
        profile.lines,
        profile.input_log,
        f"{profile.state}/loader",
        f"{profile.quarantine}/lines",
    )
    load_lines(spark, ingest_job, profile.text_files)
    aggregation_job = make_job(
        profile.input_log,
        profile.output_log,
        f"{profile.state}/windows",
        f"{profile.quarantine}/frames",
        retention_ms=profile.retention_ms,
    )
    windows = Tumbling(profile.window_ms, profile.grace_ms)
    publish_closed_windows(
        spark, aggregation_job, windows, default_schema_registry(spark), profile.totals
    )

    output_path = (
        f"{profile.answers}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    as_json_lines(_run_default_lookup(spark, profile)).write.text(output_path)
    return output_path


def build_window_overview(spark: SparkSession, profile: Profile) -> DataFrame:
    """Return all stored totals, flagging those in the output log (``published``) and default lookup (``in_answer``)."""
    join_keys = list(WINDOW_KEY)
    published = (
        Table(spark, profile.output_log, PUBLISHED_WINDOWS)
        .read()
        .withColumnRenamed("key", "username")
    )
    overview = totals_table(spark, profile.totals).read()
    for flag, df in {
        "published": published,
        "in_answer": _run_default_lookup(spark, profile),
    }.items():
        overview = overview.join(
            df.select(*join_keys, F.lit(True).alias(flag)), join_keys, "left"
        ).fillna(False, flag)
    return overview.select(
        "username", "window_start_ms", *result_columns(), "published", "in_answer"
    )


def _run_default_lookup(spark: SparkSession, profile: Profile) -> DataFrame:
    return lookup_all(
        totals_table(spark, profile.totals), profile.lookup_from, profile.lookup_to
    )
