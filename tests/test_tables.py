"""Tests for table storage and the batch jobs that build and maintain the totals table."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from knockwatch import schemas
from knockwatch.batch import changelog, totals
from knockwatch.batch.lookup import lookup_all, lookup_user
from knockwatch.functions.instants import DAY_MS
from knockwatch.operators.clock import with_lateness
from knockwatch.operators.windows import tumbling_totals
from knockwatch.sources.inputs import read_events, read_input
from knockwatch.sources.store import WINDOW_TOTALS, quarantine_table, totals_table
from knockwatch.sources.tables import Layout, Table
from tests.support import (
    T0,
    to_multiset,
    create_events_df,
    create_df,
    ms_to_iso,
    make_login_rows,
    ms_to_datetime,
)

NOTES_LAYOUT = Layout(
    "name string, at bigint, note string", key=("name", "at"), time="at"
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/notes", NOTES_LAYOUT)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, rows, NOTES_LAYOUT.columns)


def test_add_upserts_by_key_and_ignores_duplicate_labels(table, notes):
    assert table.read().collect() == []
    table.add(notes(("a", 0, "first"), ("b", DAY_MS, "first")), "one")
    table.add(notes(("a", 0, "second")), "two")
    table.add(notes(), "empty")
    table.add(notes(("a", 0, None), ("c", -1, "third")), "three")
    table.add(notes(("a", 0, "again")), "two")
    assert to_multiset(table.read()) == to_multiset(
        [("a", 0, None), ("b", DAY_MS, "first"), ("c", -1, "third")]
    )
    assert to_multiset(table.read(before="empty"), "note") == to_multiset(
        [("second",), ("first",)]
    )
    assert to_multiset(table.between(-1, DAY_MS - 1), "name") == to_multiset(
        [("a",), ("c",)]
    )


def test_failed_write_is_not_committed_and_can_be_retried(table, notes):
    with pytest.raises(PySparkException):
        table.add(
            notes(("a", 0, "x")).withColumn(
                "note", F.raise_error("name").cast("string")
            ),
            "one",
        )
    assert table.labels() == []
    table.add(notes(("a", 0, "x")), "one")
    assert table.read().count() == 1


def test_compaction_preserves_rows_labels_and_existing_snapshots(table, notes):
    table.add(notes(("a", 0, "first")), "one")
    snapshot_df = table.read()
    table.add(notes(("a", 0, "second")), "two")
    table.compact()
    table.add(notes(("a", 0, "again")), "one")
    assert to_multiset(table.read(), "note") == to_multiset([("second",)])
    assert to_multiset(snapshot_df, "note") == to_multiset([("first",)])
    assert [path.rsplit("-", 1)[1] for path in table.superseded()] == ["one", "two"]


def test_compaction_preserves_concurrent_commit(spark, table, notes, monkeypatch):
    table.add(notes(("a", 0, "first")), "one")
    table.add(notes(("b", 0, "first")), "two")
    original_write = table._write

    def write_with_concurrent_commit(*args):
        Table(spark, table.location, NOTES_LAYOUT).add(
            notes(("a", 0, "meanwhile")), "three"
        )
        original_write(*args)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    table.compact()
    assert to_multiset(table.read(), "name", "note") == to_multiset(
        [("a", "meanwhile"), ("b", "first")]
    )


def test_around_uses_inclusive_bounds_and_prunes_day_partitions(table, notes):
    timestamps_ms = [
        DAY_MS - 6,
        DAY_MS - 5,
        3 * DAY_MS + 9,
        5 * DAY_MS + 9,
        5 * DAY_MS + 10,
    ]
    table.add(notes(*[("a", ms, "x") for ms in timestamps_ms]), "one")
    probe_df = notes(("z", DAY_MS - 5, "x"), ("z", 5 * DAY_MS + 9, "x"))
    assert to_multiset(table.around(probe_df), "at") == to_multiset(
        [(DAY_MS - 5,), (5 * DAY_MS + 9,)]
    )
    assert table.around(notes()).collect() == []


def test_read_raises_on_partition_layout_mismatch(spark, table, notes):
    Table(spark, table.location, Layout(NOTES_LAYOUT.columns)).add(
        notes(("a", 0, "x")), "one"
    )
    with pytest.raises(ValueError, match="not laid out by day"):
        table.read()


def test_add_rejects_path_traversal_in_label(table, notes):
    with pytest.raises(ValueError):
        table.add(notes(), "../elsewhere")


def test_lookups_filter_by_window_start_and_return_64_bit_totals(spark, tmp_path):
    rows = make_login_rows(
        ("a", "ip1", 0, 3),
        ("a", "ip2", 9999, 4),
        ("a", "ip3", 10_000, 2**31 - 1),
        ("a", "ip3", 10_001),
        ("A", "ip4", 10_002, 0),
    )
    table = totals.rebuild_live_totals(create_events_df(spark, rows), str(tmp_path))
    first_window = ("a", T0, 7, "ip2")
    second_window = ("a", T0 + 10_000, 2**31, "ip3")
    assert to_multiset(
        lookup_user(table, "a", ms_to_iso(T0), ms_to_iso(T0))
    ) == to_multiset([first_window])
    assert to_multiset(
        lookup_user(table, "a", ms_to_iso(T0 + 1), ms_to_iso(T0 + 9999))
    ) == to_multiset([])
    assert to_multiset(
        lookup_user(table, "a", ms_to_iso(T0), ms_to_iso(T0 + 10_000))
    ) == to_multiset([first_window, second_window])
    assert to_multiset(
        lookup_user(table, "a", ms_to_iso(T0 + 10_000), ms_to_iso(T0))
    ) == to_multiset([])
    assert to_multiset(
        lookup_user(table, "nobody", ms_to_iso(T0), ms_to_iso(T0 + 10_000))
    ) == to_multiset([])
    assert to_multiset(
        lookup_all(table, ms_to_iso(T0 + 10_000), ms_to_iso(T0 + 10_000))
    ) == to_multiset([second_window, ("A", T0 + 10_000, 0, "ip4")])
    assert (
        lookup_all(table, "0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z").count() == 3
    )


def test_backfill_rerun_overwrites_totals(spark, tmp_path):
    for username in ("ann", "bob", "bob"):
        table = totals.backfill(
            create_events_df(spark, make_login_rows((username, "a", 0))), str(tmp_path)
        )
    assert to_multiset(table.read(), "username", "loginattempt") == to_multiset(
        [("bob", 1)]
    )


def test_apply_corrections_matches_backfill_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    events_df = read_events(spark, awkward_dir)
    expected = to_multiset(tumbling_totals(events_df), *WINDOW_TOTALS.names)
    table = totals.rebuild_live_totals(events_df, str(tmp_path))
    assert to_multiset(table.read()) != expected
    for label in ("monday", "tuesday"):
        totals.apply_corrections(with_lateness(events_df), table.location, label)
        assert to_multiset(table.read()) == expected


def test_incremental_backlog_merge_matches_full_aggregation_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    logins_df = read_input(spark, awkward_dir, "logins")
    for label, predicate in (
        ("early", "seq < 0"),
        ("rest", "seq >= 0"),
        ("rest", "seq >= 0"),
        ("early", "seq < 0"),
    ):
        totals.merge_backlog(
            logins_df.where(predicate),
            f"{tmp_path}/totals",
            f"{tmp_path}/rejects",
            label,
        )
    events_df = read_events(spark, awkward_dir)
    assert to_multiset(totals_table(spark, f"{tmp_path}/totals").read()) == to_multiset(
        tumbling_totals(events_df), *WINDOW_TOTALS.names
    )
    quarantined_df = quarantine_table(
        spark, f"{tmp_path}/rejects", schemas.LOGINS
    ).read()
    assert quarantined_df.count() == logins_df.count() - events_df.count()


def test_expire_uses_exclusive_cutoff_and_is_idempotent(spark, tmp_path):
    events_df = create_events_df(
        spark,
        make_login_rows(
            ("old", "a", 9999), ("kept", "a", 10_000), ("new", "a", DAY_MS)
        ),
    )
    table = totals.rebuild_live_totals(events_df, str(tmp_path))
    for _ in range(2):
        totals.expire(table, totals.get_stream_time(events_df))
        assert to_multiset(table.read(), "username") == to_multiset(
            [("kept",), ("new",)]
        )


def test_restore_from_changelog_rebuilds_table_and_quarantines_corrupt_records(
    spark, tmp_path
):
    original_df = tumbling_totals(
        create_events_df(
            spark,
            make_login_rows(("<ann>", "a", 0), ("<ann>", "b", 1), ("bob", "a", DAY_MS)),
        )
    )
    # Synthetic JSON payload, intentionally truncated.
    corrupt_row = (99, "<ann>", ms_to_datetime(T0), b'{"username":"other","ipa')
    changes_df = changelog.as_changes(original_df).union(
        create_df(spark, [corrupt_row], schemas.STORE_CHANGES)
    )
    for _ in range(2):
        table = changelog.restore_totals(
            changes_df, f"{tmp_path}/totals", f"{tmp_path}/rejects"
        )
    assert to_multiset(table.read()) == to_multiset(original_df, *WINDOW_TOTALS.names)
    quarantined_df = quarantine_table(
        spark, f"{tmp_path}/rejects", schemas.STORE_CHANGES
    ).read()
    assert to_multiset(quarantined_df) == to_multiset([(*corrupt_row, "not_json")])
    assert len(list(Path(table.location).glob("*/day=2021-03-18"))) == 2


@pytest.mark.parametrize(("wide", "restored"), [(False, []), (True, [(2**31,)])])
def test_restoring_totals_above_int32_max_requires_wide_flag(
    spark, tmp_path, wide, restored
):
    changes_df = changelog.as_changes(
        tumbling_totals(
            create_events_df(spark, make_login_rows(*[("ann", "a", 0, 2**30)] * 2))
        )
    )
    table = changelog.restore_totals(
        changes_df, f"{tmp_path}/totals", f"{tmp_path}/rejects", wide
    )
    assert to_multiset(table.read(), "loginattempt") == to_multiset(restored)
