"""Command-line interface: ``python -m knockwatch --help``."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from knockwatch import schemas
from knockwatch.analytics import address_models
from knockwatch.application import load_profile, run_application
from knockwatch.batch import changelog, codecs, lookup, reconcile, totals
from knockwatch.functions.instants import parse_instant
from knockwatch.operators.clock import with_lateness
from knockwatch.operators.events import to_events
from knockwatch.operators.frames import RECORD_SCHEMA_ID, default_schema_registry
from knockwatch.operators.matching import PAIR_SPAN_MS
from knockwatch.operators.windows import (
    GRACE_MS,
    SESSION_GAP_MS,
    SLIDING_SPAN_MS,
    Hopping,
    Tumbling,
)
from knockwatch.plans.catalog import QUERIES
from knockwatch.session import create_session, scratch_space
from knockwatch.sources.logs import read_snapshot
from knockwatch.sources.store import SHARD_TOTALS, WINDOW_TOTALS
from knockwatch.sources.tables import Layout, Table
from knockwatch.streaming import (
    alerts,
    decoding,
    expiry,
    ingest,
    sessions,
    watermarked,
    windowing,
)
from knockwatch.streaming.job import StreamJob

Arguments = argparse.Namespace
Action = Callable[[SparkSession, Arguments], object]

_OPTION_HELP = {
    "changes": "Parquet table of a store's JSON change log",
    "data": "folder of the input tables",
    "expiry_log": "where expired entries go",
    "frames": "Parquet log of framed Avro messages",
    "labels": "Parquet table of verdicts on addresses",
    "logins": "Parquet log of typed records",
    "model": "folder of the saved model",
    "output": "where results go",
    "payloads": "text files of exported results or of answers",
    "registry": "table of writer schemas",
    "results": "Parquet log of published results, with their shards",
    "rejects": "where unusable rows go",
    "source": "log to read: a folder, or kafka://host:port/topic",
    "state": "durable folder for this job's progress and memory",
    "totals": "stored table of window totals",
    "compact_after": "commits at which changed days of state and upserted tables are compacted",
    "gap_ms": "silence that ends a session",
    "grace_ms": "how long past its end a window accepts events",
    "min_users": "usernames within a minute that raise an alert",
    "retention_ms": "how long a window is kept after its start",
    "rows_per_batch": "most messages of a topic per micro-batch",
    "schema_id": "id to write into each frame's header",
    "span_ms": "how far back an event's total reaches",
    "step_ms": "time between the starts of two windows",
    "threshold": "total that raises an alert",
    "window_ms": "length of a window",
    "within_ms": "greatest distance between the events of a pair",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        with scratch_space(spark):
            args.action(spark, args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="knockwatch", description="Windowed analytics over failed sign-ins."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = _add_command(
        subparsers,
        "run",
        "load files, total them, publish closed windows, answer the default lookup",
        _run,
    )
    run_parser.add_argument(
        "--profile", default="dev", help="name of the settings profile"
    )
    run_parser.add_argument(
        "--settings", help="TOML file of profiles, instead of the built-in ones"
    )
    run_parser.add_argument("--root", help="root folder, instead of the profile's")
    run_parser.add_argument(
        "--lines", help="where the lines wait, instead of the profile's"
    )

    lookup_parser = _add_command(
        subparsers,
        "lookup",
        "print the window totals that start in a time range, as JSON",
        _lookup,
        "totals",
    )
    lookup_parser.add_argument(
        "--from",
        dest="from_time",
        required=True,
        help="first window start, as an ISO instant",
    )
    lookup_parser.add_argument(
        "--to",
        dest="to_time",
        required=True,
        help="last window start, as an ISO instant",
    )
    lookup_parser.add_argument("--username", help="one user instead of all")
    lookup_parser.add_argument(
        "--output",
        help="new folder for the answer as JSON lines; use it for large answers",
    )
    lookup_parser.add_argument(
        "--expiring",
        action="store_true",
        help="the table is that of 'stream expiring-store'",
    )

    query_parser = _add_command(
        subparsers,
        "query",
        "run a ready-made query over a folder of input tables",
        _query,
        "data",
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the 'queries' command"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the whole result; without it the first rows are shown",
    )
    _add_command(subparsers, "queries", "list the ready-made queries", _list_queries)

    command_groups = {
        "stream": ("run a streaming job", _add_stream_jobs),
        "store": ("build or maintain a table of window totals", _add_store_jobs),
        "log": ("check a log or convert it", _add_log_jobs),
        "model": ("learn which addresses are hostile, or score them", _add_model_jobs),
    }
    for name, (summary, add_jobs) in command_groups.items():
        add_jobs(
            subparsers.add_parser(name, help=summary).add_subparsers(
                required=True, metavar="job"
            )
        )
    return parser


def _add_stream_jobs(jobs) -> None:
    def add_job(
        name: str,
        start_query: Callable,
        get_extra_args: Callable = lambda spark, a: (),
        **int_options: int,
    ):
        def action(spark: SparkSession, a: Arguments) -> None:
            job = StreamJob(
                **{
                    field.name: getattr(a, field.name)
                    for field in dataclasses.fields(StreamJob)
                }
            )
            start_query(spark, job, *get_extra_args(spark, a)).awaitTermination()

        int_options |= {
            "rows_per_batch": StreamJob.rows_per_batch,
            "compact_after": StreamJob.compact_after,
        }
        parser = _add_command(
            jobs, name, start_query, action, "source", "output", "state", **int_options
        )
        parser.add_argument("--quarantine", help="where unusable rows go")
        parser.add_argument(
            "--strict", action="store_true", help="stop at an unusable row"
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for input this often, such as '10 seconds'",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="most files per micro-batch, if each continues the log",
        )
        parser.add_argument(
            "--bytes-per-batch", type=int, help="the same limit in bytes"
        )
        parser.add_argument(
            "--retention-ms",
            type=int,
            help="let stored totals expire this far behind the stream",
        )
        parser.add_argument(
            "--vacuum",
            action="store_true",
            help="delete what this run writes and then supersedes",
        )
        parser.add_argument(
            "--shards",
            type=int,
            help="route by username into this many shards with own clocks",
        )
        parser.add_argument(
            "--keyed",
            action="store_true",
            help="the topic's partitions already go by username",
        )
        return parser

    tumbling_options = {"window_ms": Tumbling.size_ms, "grace_ms": GRACE_MS}
    load_parser = add_job("load", ingest.load_lines, lambda spark, a: [not a.table])
    load_parser.add_argument(
        "--table",
        action="store_true",
        help="the source is a Parquet table of numbered lines",
    )
    publish_parser = add_job(
        "publish",
        windowing.publish_closed_windows,
        lambda spark, a: [
            _build_windows(a),
            None if a.decoded else a.registry or default_schema_registry(spark),
            a.totals,
        ],
        **tumbling_options,
    )
    publish_parser.add_argument(
        "--registry", help="table of writer schemas; without it only schema 1 is known"
    )
    publish_parser.add_argument(
        "--decoded",
        action="store_true",
        help="the source holds typed records, not frames",
    )
    publish_parser.add_argument(
        "--totals", help="also keep the table of totals at this location current"
    )
    add_job(
        "window-table",
        windowing.maintain_window_table,
        lambda spark, a: [_build_windows(a)],
        **tumbling_options,
    )
    expiring_store_parser = add_job(
        "expiring-store",
        expiry.maintain_expiring_store,
        lambda spark, a: [a.expiry_log, _build_windows(a)],
        **tumbling_options,
    )
    _add_location(expiring_store_parser, "expiry_log")
    add_job(
        "running-totals",
        windowing.log_running_totals,
        lambda spark, a: [_build_windows(a)],
        **tumbling_options,
    )
    add_job(
        "tumbling",
        watermarked.publish_tumbling_windows,
        lambda spark, a: [_build_windows(a)],
        **tumbling_options,
    )
    add_job(
        "hopping",
        watermarked.publish_hopping_windows,
        lambda spark, a: [Hopping(a.window_ms, a.step_ms), a.grace_ms],
        window_ms=Hopping.size_ms,
        step_ms=Hopping.step_ms,
        grace_ms=GRACE_MS,
    )
    add_job(
        "sessions",
        sessions.publish_sessions,
        lambda spark, a: [a.gap_ms, a.grace_ms],
        gap_ms=SESSION_GAP_MS,
        grace_ms=GRACE_MS,
    )
    add_job("account-status", watermarked.maintain_account_status)
    add_job(
        "threshold-alerts",
        alerts.alert_on_window_total,
        lambda spark, a: [a.threshold, _build_windows(a)],
        threshold=alerts.ALERT_THRESHOLD,
        **tumbling_options,
    )
    add_job(
        "sliding-alerts",
        alerts.alert_on_trailing_total,
        lambda spark, a: [a.threshold, a.span_ms],
        threshold=alerts.ALERT_THRESHOLD,
        span_ms=SLIDING_SPAN_MS,
    )
    add_job(
        "spray-alerts",
        alerts.alert_on_spraying,
        lambda spark, a: [a.min_users],
        min_users=alerts.SPRAY_USERS,
    )
    add_job("new-addresses", alerts.notify_new_addresses)
    add_job(
        "shared-addresses",
        alerts.pair_shared_addresses,
        lambda spark, a: [a.within_ms],
        within_ms=PAIR_SPAN_MS,
    )
    add_job("merge-partitions", ingest.merge_partitions)
    _add_location(
        add_job("decode", decoding.decode_with_recovery, lambda spark, a: [a.registry]),
        "registry",
    )
    add_job("archive", ingest.archive_log)
    add_job("drop-resends", ingest.drop_resends)
    consume_parser = add_job(
        "consume",
        ingest.consume_results,
        lambda spark, a: [Tumbling(a.window_ms), not a.narrow],
        window_ms=Tumbling.size_ms,
    )
    consume_parser.add_argument(
        "--narrow", action="store_true", help="treat totals beyond 32 bits as damage"
    )


def _add_store_jobs(jobs) -> None:
    def add_logins_job(
        name: str, job_func: Callable, action: Action, *locations: str
    ) -> argparse.ArgumentParser:
        int_options = {"window_ms": Tumbling.size_ms, "grace_ms": GRACE_MS}
        return _add_command(
            jobs, name, job_func, action, "logins", "totals", *locations, **int_options
        )

    def backfill(spark: SparkSession, a: Arguments) -> None:
        totals.backfill(_read_events(spark, a), a.totals, _build_windows(a))

    def rebuild(spark: SparkSession, a: Arguments) -> None:
        totals.rebuild_live_totals(_read_events(spark, a), a.totals, _build_windows(a))

    def merge(spark: SparkSession, a: Arguments) -> None:
        totals.merge_backlog(
            read_snapshot(spark, a.logins, schemas.LOGINS),
            a.totals,
            a.rejects,
            a.label,
            _build_windows(a),
        )

    def apply_corrections(spark: SparkSession, a: Arguments) -> None:
        totals.apply_corrections(
            with_lateness(_read_events(spark, a), _build_windows(a)), a.totals, a.label
        )

    def restore(spark: SparkSession, a: Arguments) -> None:
        changes_df = read_snapshot(spark, a.changes, schemas.STORE_CHANGES)
        changelog.restore_totals(changes_df, a.totals, a.rejects, wide=not a.narrow)

    def dump(spark: SparkSession, a: Arguments) -> None:
        changelog.as_changes(_open_table(spark, a).read()).write.parquet(a.output)

    def export(spark: SparkSession, a: Arguments) -> None:
        codecs.export_json(_open_table(spark, a).read(), a.output)

    def expire(spark: SparkSession, a: Arguments) -> None:
        totals.expire(_open_table(spark, a), parse_instant(a.now), a.retention_ms)

    def compact(spark: SparkSession, a: Arguments) -> None:
        _open_table(spark, a).compact()

    def list_superseded(spark: SparkSession, a: Arguments) -> None:
        print(*_open_table(spark, a).superseded(), sep="\n")

    add_logins_job("backfill", totals.backfill, backfill)
    add_logins_job("rebuild", totals.rebuild_live_totals, rebuild)
    for parser in (
        add_logins_job("merge", totals.merge_backlog, merge, "rejects"),
        add_logins_job("correct", totals.apply_corrections, apply_corrections),
    ):
        parser.add_argument(
            "--label",
            required=True,
            help="names this change; repeating a label does nothing",
        )
    restore_parser = _add_command(
        jobs,
        "restore",
        changelog.restore_totals,
        restore,
        "changes",
        "totals",
        "rejects",
    )
    restore_parser.add_argument(
        "--narrow", action="store_true", help="treat totals beyond 32 bits as damage"
    )
    _add_command(jobs, "dump", changelog.as_changes, dump, "totals", "output")
    _add_command(jobs, "export", codecs.export_json, export, "totals", "output")
    expire_parser = _add_command(
        jobs,
        "expire",
        totals.expire,
        expire,
        "totals",
        retention_ms=totals.RETENTION_MS,
    )
    expire_parser.add_argument(
        "--now", required=True, help="the stream's event time, as an ISO instant"
    )
    _add_command(jobs, "compact", Table.compact, compact, "totals")
    _add_command(jobs, "superseded", Table.superseded, list_superseded, "totals")


def _add_log_jobs(jobs) -> None:
    def validate(spark: SparkSession, a: Arguments) -> None:
        codecs.validate_log(
            read_snapshot(spark, a.logins, schemas.LOGINS), a.rejects, a.strict
        )

    def encode(spark: SparkSession, a: Arguments) -> None:
        codecs.encode_log(
            read_snapshot(spark, a.logins, schemas.LOGINS),
            a.output,
            a.rejects,
            a.schema_id,
        )

    def decode(spark: SparkSession, a: Arguments) -> None:
        codecs.decode_log(
            read_snapshot(spark, a.frames, schemas.LOGIN_FRAMES),
            _load_registry(spark, a),
            a.output,
            a.rejects,
        )

    def reconcile_results(spark: SparkSession, a: Arguments) -> None:
        logins_df = read_snapshot(spark, a.logins, schemas.LOGINS)
        results_df = read_snapshot(spark, a.results, schemas.SHARD_RESULTS)
        reconcile.reconcile(
            logins_df, results_df, a.output, a.rejects, _build_windows(a)
        )

    def import_results(spark: SparkSession, a: Arguments) -> None:
        codecs.import_results(
            codecs.read_result_files(spark, a.payloads), a.rejects
        ).write.parquet(a.output)

    validate_parser = _add_command(
        jobs, "validate", codecs.validate_log, validate, "logins", "rejects"
    )
    validate_parser.add_argument(
        "--strict", action="store_true", help="fail on an unusable row"
    )
    _add_command(
        jobs,
        "encode",
        codecs.encode_log,
        encode,
        "logins",
        "output",
        "rejects",
        schema_id=RECORD_SCHEMA_ID,
    )
    decode_parser = _add_command(
        jobs, "decode", codecs.decode_log, decode, "frames", "output", "rejects"
    )
    decode_parser.add_argument(
        "--registry", help="table of writer schemas; without it only schema 1 is known"
    )
    int_options = {"window_ms": Tumbling.size_ms, "grace_ms": GRACE_MS}
    _add_command(
        jobs,
        "reconcile",
        reconcile.reconcile,
        reconcile_results,
        "logins",
        "results",
        "output",
        "rejects",
        **int_options,
    )
    _add_command(
        jobs,
        "import-results",
        codecs.import_results,
        import_results,
        "payloads",
        "output",
        "rejects",
    )


def _add_model_jobs(jobs) -> None:
    def train(spark: SparkSession, a: Arguments) -> None:
        labels_df = address_models.build_training_labels(
            read_snapshot(spark, a.labels, schemas.ADDRESS_LABELS), a.before
        )
        address_models.train_hostility_model(
            address_models.build_address_features(_read_events(spark, a)),
            labels_df,
            a.model,
        )

    def score(spark: SparkSession, a: Arguments) -> None:
        features_df = address_models.build_address_features(_read_events(spark, a))
        address_models.score_addresses(features_df, a.model).write.parquet(a.output)

    train_parser = _add_command(
        jobs,
        "train",
        address_models.train_hostility_model,
        train,
        "logins",
        "labels",
        "model",
    )
    train_parser.add_argument(
        "--before",
        default="9999-12-31T23:59:59Z",
        help="use only verdicts before this instant",
    )
    _add_command(
        jobs,
        "score",
        address_models.score_addresses,
        score,
        "logins",
        "model",
        "output",
    )


def _add_command(
    subparsers,
    name: str,
    help_source: str | Callable,
    action: Action,
    *locations: str,
    **int_options: int,
):
    """Add a subcommand with required ``locations``, optional ``int_options`` and help from a string or docstring."""
    summary = (
        help_source
        if isinstance(help_source, str)
        else _get_docstring_summary(help_source)
    )
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(action=action)
    for location in locations:
        _add_location(parser, location)
    for option, default in int_options.items():
        help_text = f"{_OPTION_HELP[option]} (default {default})"
        parser.add_argument(
            f"--{option.replace('_', '-')}",
            type=int,
            default=default,
            metavar="N",
            help=help_text,
        )
    return parser


def _add_location(parser: argparse.ArgumentParser, name: str) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=True,
        metavar="LOCATION",
        help=_OPTION_HELP[name],
    )


def _run(spark: SparkSession, a: Arguments) -> None:
    overrides = {
        name: value for name in ("root", "lines") if (value := getattr(a, name))
    }
    print(run_application(spark, load_profile(a.profile, a.settings, **overrides)))


def _lookup(spark: SparkSession, a: Arguments) -> None:
    table = _open_table(spark, a, SHARD_TOTALS if a.expiring else WINDOW_TOTALS)
    if a.username is None:
        result_df = lookup.lookup_all(table, a.from_time, a.to_time)
    else:
        result_df = lookup.lookup_user(table, a.username, a.from_time, a.to_time)
    if a.output:
        lookup.as_json_lines(result_df).write.text(a.output)
    else:
        sys.stdout.writelines(lookup.as_json_array(result_df))
        print()


def _query(spark: SparkSession, a: Arguments) -> None:
    result_df = QUERIES[a.name](spark, a.data)
    if a.output:
        result_df.write.parquet(a.output)
    else:
        result_df.show(truncate=40)


def _list_queries(spark: SparkSession, a: Arguments) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {_get_docstring_summary(query)}")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_windows(a: Arguments) -> Tumbling:
    return Tumbling(a.window_ms, a.grace_ms)


def _read_events(spark: SparkSession, a: Arguments) -> DataFrame:
    return to_events(read_snapshot(spark, a.logins, schemas.LOGINS))


def _load_registry(spark: SparkSession, a: Arguments) -> DataFrame:
    return (
        read_snapshot(spark, a.registry, schemas.LOGIN_SCHEMAS)
        if a.registry
        else default_schema_registry(spark)
    )


def _open_table(
    spark: SparkSession, a: Arguments, layout: Layout = WINDOW_TOTALS
) -> Table:
    table = Table(spark, a.totals, layout)
    if not table.labels():
        raise FileNotFoundError(f"There is no table of totals at {a.totals}")
    return table
