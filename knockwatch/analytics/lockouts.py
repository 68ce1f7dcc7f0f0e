"""Simulate an account lockout policy against historical window totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import sum_if
from knockwatch.functions.instants import DAY_MS, MINUTE_MS, floor_to
from knockwatch.operators.windows import Tumbling
from knockwatch.session import materialize

LOCK_THRESHOLD = 5
LOCK_MS = 15 * MINUTE_MS


def replay_lockouts(
    totals: DataFrame,
    threshold: int = LOCK_THRESHOLD,
    lock_ms: int = LOCK_MS,
    windows: Tumbling = Tumbling(),
) -> DataFrame:
    """Return one row per lockout, with its triggering total and the events and attempts it would have blocked.

    A window that reaches ``threshold`` locks the account from the window's end, unless the window starts
    during an existing lockout.
    """
    if lock_ms <= 0 or lock_ms % windows.size_ms:
        raise ValueError("A lock must last a whole number of windows")
    totals = materialize(
        totals.select("username", "window_start_ms", "event_count", "loginattempt")
    )
    locks = _find_lock_triggers(
        totals.where(F.col("loginattempt") >= threshold), windows.size_ms, lock_ms
    ).select(
        "username",
        windows.end().alias("lock_start_ms"),
        (windows.end() + lock_ms).alias("lock_end_ms"),
        F.col("loginattempt").alias("trigger_total"),
    )
    first_bin = floor_to("lock_start_ms", lock_ms)
    binned_locks = locks.withColumn(
        "zone", F.explode(F.array(first_bin, first_bin + lock_ms))
    )
    joined = binned_locks.join(
        totals.withColumn("zone", floor_to("window_start_ms", lock_ms)),
        ["username", "zone"],
        "left",
    )
    is_blocked = F.col("window_start_ms").between(
        F.col("lock_start_ms"), F.col("lock_end_ms") - 1
    )
    return joined.groupBy(*locks.columns).agg(
        sum_if(is_blocked, "event_count").alias("blocked_events"),
        sum_if(is_blocked, "loginattempt").alias("blocked_attempts"),
    )


def _find_lock_triggers(flagged: DataFrame, size_ms: int, lock_ms: int) -> DataFrame:
    """Return the flagged windows that trigger a lockout.

    Each lockout depends on the previous one, but a lockout carried over from an earlier day can only
    suppress a day's first few windows. Each day is therefore replayed from every possible starting
    window, and a user's days are chained using only the resulting unlock times. No task holds more
    than one day of an account's windows.
    """

    def advance_unlock_time(unlock_ms: Column, window: Column) -> Column:
        return F.when(
            window.window_start_ms >= unlock_ms,
            window.window_start_ms + size_ms + lock_ms,
        ).otherwise(unlock_ms)

    def replay_day_from(first_window: Column) -> Column:
        unlock_ms = F.aggregate(
            "flagged", first_window.window_start_ms, advance_unlock_time
        )
        return F.struct(
            first_window.window_start_ms.alias("first_ms"), unlock_ms.alias("free_ms")
        )

    def append_unlock_time(acc: Column, day: Column) -> Column:
        unlock_ms = F.element_at(acc, -1)
        selected_outcome = F.get(
            F.filter(day.outcomes, lambda outcome: outcome.first_ms >= unlock_ms), 0
        )
        return F.array_append(acc, F.coalesce(selected_outcome.free_ms, unlock_ms))

    def append_if_trigger(acc: Column, window: Column) -> Column:
        unlock_ms = F.coalesce(
            F.try_element_at(acc, F.lit(-1)).window_start_ms + size_ms + lock_ms,
            "free_ms",
        )
        return F.when(
            window.window_start_ms >= unlock_ms, F.array_append(acc, window)
        ).otherwise(acc)

    days = flagged.groupBy(
        "username", floor_to("window_start_ms", DAY_MS).alias("day_ms")
    )
    days = days.agg(
        F.sort_array(F.collect_list(F.struct("window_start_ms", "loginattempt"))).alias(
            "flagged"
        )
    )
    outcomes = F.transform(
        F.slice("flagged", 1, lock_ms // size_ms + 2), replay_day_from
    ).alias("outcomes")
    accounts = days.groupBy("username").agg(
        F.sort_array(F.collect_list(F.struct("day_ms", outcomes))).alias("days")
    )
    unlock_times = F.aggregate(
        "days", F.array(F.lit(0).cast("long")), append_unlock_time
    ).alias("free_ms")
    initial_states = accounts.select(
        "username",
        F.inline(F.arrays_zip(F.col("days.day_ms").alias("day_ms"), unlock_times)),
    )
    triggers = F.aggregate("flagged", F.slice("flagged", 1, 0), append_if_trigger)
    return days.join(initial_states, ["username", "day_ms"]).select(
        "username", F.inline(triggers)
    )
