"""Streaming jobs that raise alerts while an attack is in progress."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knockwatch.functions.instants import MINUTE_MS, floor_to
from knockwatch.operators import scan
from knockwatch.operators.events import filter_has_address
from knockwatch.operators.joins import skew_join
from knockwatch.operators.matching import PAIR_SPAN_MS, shared_address_pairs
from knockwatch.operators.windows import (
    SLIDING_SPAN_MS,
    WINDOW_KEY,
    Tumbling,
    last_by_seq,
    millisecond_totals,
    with_trailing_sums,
)
from knockwatch.session import ROWS_PER_PARTITION, materialize, run_together
from knockwatch.sources.tables import Layout
from knockwatch.streaming.job import MicroBatch, StreamJob, run_event_batches
from knockwatch.streaming.memory import read_prior_state
from knockwatch.streaming.windowing import stream_running_totals

ALERT_THRESHOLD = 5
SPRAY_USERS = 5
# Tasks that compute trailing totals sort their events twice and buffer them, so they get smaller partitions.
_EVENTS_PER_SUMMING_TASK = ROWS_PER_PARTITION // 4

THRESHOLD_ALERTS = Layout(
    "username string, window_start_ms bigint, seq bigint, ipadress string, running_total bigint",
    time="window_start_ms",
)
SLIDING_ALERTS = Layout(
    "seq bigint, username string, ipadress string, event_ms bigint, trailing_total bigint"
)
SPRAY_ALERTS = Layout(
    "ipadress string, minute_start_ms bigint, user_count bigint, event_count bigint, attempts bigint",
    key=("minute_start_ms", "ipadress"),
)
NEW_ADDRESS_NOTICES = Layout(
    "username string, ipadress string, seq bigint, event_ms bigint, known_addresses bigint, previous_address string"
)
SHARED_ADDRESS_PAIRS = Layout(
    "seq_a bigint, seq_b bigint, ipadress string, username_a string, username_b string, gap_ms bigint"
)

_RECENT_WEIGHTS = Layout(
    "username string, recent array<struct<event_ms: bigint, loginattempt: bigint, seq: bigint>>",
    key=("username",),
    spread_by="username",
)
_TRIED_USERS = Layout(
    "minute_start_ms bigint, ipadress string, username string, event_count bigint, attempts bigint",
    time="minute_start_ms",
)
_KNOWN_PAIRS = Layout("username string, ipadress string", spread_by="username")
_ACCOUNT_ADDRESSES = Layout(
    "username string, addresses bigint, ipadress string, seq bigint",
    key=("username",),
    spread_by="username",
)
_SEEN_EVENTS = Layout(
    "seq bigint, username string, ipadress string, event_ms bigint, zone bigint",
    time="zone",
)


def alert_on_window_total(
    spark: SparkSession,
    job: StreamJob,
    threshold: int = ALERT_THRESHOLD,
    windows: Tumbling = Tumbling(),
) -> StreamingQuery:
    """Alert once per username and window, on the first event whose running total reaches ``threshold``."""
    alerts_table = job.output_table(spark, THRESHOLD_ALERTS)

    def write_alerts(updates: DataFrame, label: str) -> None:
        first_breach = F.min(F.struct("seq", "ipadress", "running_total")).alias(
            "first"
        )
        breaches = (
            updates.where(F.col("running_total") >= threshold)
            .groupBy(*WINDOW_KEY)
            .agg(first_breach)
        )
        breaches = materialize(breaches.select(*WINDOW_KEY, "first.*"))
        alerts_table.add(
            breaches.join(
                alerts_table.around(breaches, before=label),
                list(WINDOW_KEY),
                "left_anti",
            ),
            label,
        )

    return stream_running_totals(spark, job, windows, write_alerts)


def alert_on_trailing_total(
    spark: SparkSession,
    job: StreamJob,
    threshold: int = ALERT_THRESHOLD,
    span_ms: int = SLIDING_SPAN_MS,
) -> StreamingQuery:
    """Alert on each event whose username has at least ``threshold`` attempts in the trailing ``span_ms``.

    Each username has its own watermark and no grace period, so out-of-order events are dropped.
    The state holds each username's attempt totals per millisecond for its latest trailing window.
    """
    job.pin(spark, span_ms=span_ms)
    alerts_table = job.output_table(spark, SLIDING_ALERTS)
    state_table = job.state_table(spark, "recent_weights", _RECENT_WEIGHTS)
    meets_threshold = F.col("trailing_total") >= threshold

    def process_batch(batch: MicroBatch) -> None:
        # Treat the stored totals as earlier events with a null address.
        prior_state = read_prior_state(
            state_table, batch.events, ["username"], batch.label
        ).select("username", F.inline("recent"))
        events = batch.events.select("ipadress", *prior_state.columns).unionByName(
            prior_state, allowMissingColumns=True
        )
        partitioner = scan.LogPartitioner(batch.events, count=batch.event_count)
        min_tasks = batch.event_count // _EVENTS_PER_SUMMING_TASK
        watermark = scan.max_fold(F.col("event_ms"))
        watermarked = partitioner.with_earlier(
            events, ["username"], keep_block=True, min_tasks=min_tasks, clock=watermark
        )
        on_time_events = watermarked.where("clock IS NULL OR event_ms >= clock").drop(
            "clock"
        )
        block_totals = _with_block_total(on_time_events, partitioner.is_busy(), span_ms)
        candidates = materialize(
            block_totals.where(meets_threshold | F.col("is_head") | F.col("is_tail"))
        )
        # A trailing window can cross a block boundary only where a hot key was split into blocks.
        boundary_events = materialize(
            candidates.where(partitioner.is_busy()).where("is_head OR is_tail")
        )
        head_events = (
            _with_trailing_total(partitioner.with_block(boundary_events), span_ms)
            .where("is_head")
            .select(*candidates.columns)
        )
        breaches = (
            candidates.where("NOT is_head")
            .unionByName(head_events)
            .where(meets_threshold)
        )
        run_together(
            spark,
            lambda: alerts_table.add(
                breaches.dropna(subset=["seq", "ipadress"]), batch.label
            ),
            lambda: state_table.add(
                _trailing_span_state(
                    candidates.where("is_tail"), boundary_events, span_ms
                ),
                batch.label,
            ),
        )

    return run_event_batches(spark, job, process_batch)


def alert_on_spraying(
    spark: SparkSession, job: StreamJob, min_users: int = SPRAY_USERS
) -> StreamingQuery:
    """Upsert an alert for each IP address that tries at least ``min_users`` usernames in a one-minute window."""
    alerts_table = job.output_table(spark, SPRAY_ALERTS)
    state_table = job.state_table(spark, "tried_users", _TRIED_USERS)

    def process_batch(batch: MicroBatch) -> None:
        events = filter_has_address(batch.events).withColumn(
            "minute_start_ms", floor_to("event_ms", MINUTE_MS)
        )
        batch_totals = events.groupBy(*SPRAY_ALERTS.key, "username").agg(
            F.count("*").alias("event_count"), F.sum("loginattempt").alias("attempts")
        )
        all_totals = batch_totals.unionByName(
            read_prior_state(state_table, events, SPRAY_ALERTS.key, batch.label)
        )
        counts = all_totals.groupBy(*SPRAY_ALERTS.key).agg(
            F.count_distinct("username").alias("user_count"),
            F.sum("event_count").alias("event_count"),
            F.sum("attempts").alias("attempts"),
        )
        run_together(
            spark,
            lambda: alerts_table.add(
                counts.where(F.col("user_count") >= min_users), batch.label
            ),
            lambda: state_table.add(batch_totals, batch.label),
        )

    return run_event_batches(spark, job, process_batch, ordered=False)


def notify_new_addresses(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Report a known username's first failed login from each new IP address.

    The state holds every (username, address) pair, plus each username's address count and latest address.
    """
    notices_table = job.output_table(spark, NEW_ADDRESS_NOTICES)
    known_pairs_table = job.state_table(spark, "known_pairs", _KNOWN_PAIRS)
    accounts_table = job.state_table(spark, "accounts", _ACCOUNT_ADDRESSES)
    pair_key = _KNOWN_PAIRS.names

    def process_batch(batch: MicroBatch) -> None:
        events = filter_has_address(batch.events).select(*pair_key, "seq", "event_ms")
        partitioner = scan.LogPartitioner(events)
        # Treat each stored account row as that account's last prior event, carrying its total address count.
        prior_accounts = read_prior_state(
            accounts_table, events, ["username"], batch.label
        )
        history = events.unionByName(prior_accounts, allowMissingColumns=True)

        with_previous = partitioner.with_earlier(
            history, ["username"], previous=scan.max_fold(F.struct("seq", "ipadress"))
        )
        first_event = F.min_by(
            F.struct(
                "seq", "event_ms", F.col("previous.ipadress").alias("previous_address")
            ),
            "seq",
        )
        first_per_pair = (
            with_previous.groupBy(*pair_key)
            .agg(first_event.alias("first"))
            .select(*pair_key, "first.*")
        )
        new_pairs = first_per_pair.join(
            read_prior_state(known_pairs_table, history, pair_key, batch.label),
            pair_key,
            "left_anti",
        )
        new_pairs = materialize(new_pairs).withColumn("addresses", F.lit(1))

        with_address_counts = partitioner.with_earlier(
            new_pairs.unionByName(prior_accounts, allowMissingColumns=True),
            ["username"],
            known_addresses=scan.total(F.col("addresses")),
        )
        updated_accounts = (
            history.unionByName(new_pairs.select(*history.columns))
            .groupBy("username")
            .agg(
                F.sum("addresses").alias("addresses"),
                last_by_seq("ipadress"),
                F.max("seq").alias("seq"),
            )
        )
        run_together(
            spark,
            lambda: notices_table.add(
                with_address_counts.where(F.col("known_addresses") > 0), batch.label
            ),
            lambda: known_pairs_table.add(new_pairs, batch.label),
            lambda: accounts_table.add(updated_accounts, batch.label),
        )

    return run_event_batches(spark, job, process_batch)


def pair_shared_addresses(
    spark: SparkSession, job: StreamJob, within_ms: int = PAIR_SPAN_MS
) -> StreamingQuery:
    """Append pairs of failed logins with the same IP address and different usernames, at most ``within_ms`` apart.

    A pair is written when its second event arrives, with no limit on lateness.
    """
    job.pin(spark, within_ms=within_ms)
    pairs_table = job.output_table(spark, SHARED_ADDRESS_PAIRS)
    state_table = job.state_table(spark, "seen_events", _SEEN_EVENTS)
    bucket_ms = within_ms + 1

    def process_batch(batch: MicroBatch) -> None:
        events = filter_has_address(batch.events).withColumn(
            "zone", floor_to("event_ms", bucket_ms)
        )
        bucket = F.col("zone")
        lookup_rows = events.withColumn(
            "zone", F.explode(F.array(bucket - bucket_ms, bucket, bucket + bucket_ms))
        )
        prior_events = read_prior_state(
            state_table, lookup_rows, ["zone", "ipadress"], batch.label
        )
        # This call counts the events, which populates the cache. Otherwise both writes would scan the log.
        pairs = shared_address_pairs(events, prior_events, within_ms)
        run_together(
            spark,
            lambda: pairs_table.add(pairs, batch.label),
            lambda: state_table.add(events, batch.label),
        )

    return run_event_batches(spark, job, process_batch, ordered=False)


def _with_block_total(events: DataFrame, is_split: Column, span_ms: int) -> DataFrame:
    """Add ``trailing_total`` within each ``scan_block`` and flag events in the block's first and last ``span_ms``.

    The total is complete unless ``is_head`` is set. A head event's trailing window contains only head
    events from the same block and ``is_tail`` events from earlier blocks.
    """
    block_key = ["username", "scan_block"]
    event_ms = F.col("event_ms")
    block_window = Window.partitionBy(*block_key)
    boundary_flags = {
        "is_head": is_split
        & (event_ms <= F.min(event_ms).over(block_window) + span_ms),
        "is_tail": event_ms >= F.max(event_ms).over(block_window) - span_ms,
    }
    flagged = events.withColumns(boundary_flags)
    return with_trailing_sums(
        flagged, block_key, "event_ms", span_ms, ["seq"], trailing_total="loginattempt"
    )


def _with_trailing_total(events: DataFrame, span_ms: int) -> DataFrame:
    """Sum attempts per username over each event's trailing window. Assumes its ``seq`` order is also time order."""
    group_key = ["event_ms", "username", "arrival_block"]
    group_totals = events.groupBy(*group_key).agg(F.sum("loginattempt").alias("weight"))
    trailing_sums = with_trailing_sums(
        group_totals,
        ["username"],
        "event_ms",
        span_ms,
        ["arrival_block"],
        through="weight",
    )
    prior_totals = trailing_sums.select(
        *group_key, (F.col("through") - F.col("weight")).alias("opening")
    )
    running_window = (
        Window.partitionBy(*group_key)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return events.join(prior_totals, group_key).withColumn(
        "trailing_total", F.col("opening") + F.sum("loginattempt").over(running_window)
    )


def _trailing_span_state(
    tail_events: DataFrame, boundary_events: DataFrame, span_ms: int
) -> DataFrame:
    """Collect each username's millisecond totals that future windows can include (at most ``span_ms + 1``).

    A username in a single block retains all its tail events. For split usernames, the tail events are
    filtered by a watermark derived from ``boundary_events``.
    """
    watermarks = boundary_events.groupBy("username").agg(
        F.max("event_ms").alias("clock")
    )
    in_window = F.col("clock").isNull() | (
        F.col("event_ms") >= F.col("clock") - span_ms
    )
    recent_events = skew_join(tail_events, watermarks, ["username"], "left").where(
        in_window
    )
    recent_totals = F.collect_list(F.struct("event_ms", "loginattempt", "seq")).alias(
        "recent"
    )
    return millisecond_totals(recent_events).groupBy("username").agg(recent_totals)
