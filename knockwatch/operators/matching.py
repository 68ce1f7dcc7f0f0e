"""Self-joins that pair failed sign-ins or window totals by time proximity and a shared username or IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.instants import MINUTE_MS, floor_to
from knockwatch.operators.joins import band_join, tiled_self_join
from knockwatch.session import materialize

PAIR_SPAN_MS = 5_000


def same_user_pairs(events: DataFrame, within_ms: int = PAIR_SPAN_MS) -> DataFrame:
    """Pair events for the same username at most ``within_ms`` apart, and flag whether their IP addresses match."""
    pairs = band_join(
        events.select("seq", "username", "ipadress", "event_ms"), "username", within_ms
    )
    return pairs.select(
        F.col("a.seq").alias("seq_a"),
        F.col("b.seq").alias("seq_b"),
        "username",
        "gap_ms",
        (F.col("a.ipadress") == F.col("b.ipadress")).alias("same_address"),
    )


def shared_address_pairs(
    events: DataFrame, previous_events: DataFrame, within_ms: int = PAIR_SPAN_MS
) -> DataFrame:
    """Pair events with the same IP address and different usernames that are at most ``within_ms`` apart.

    ``previous_events`` have already been paired with each other, so they are only matched against ``events``.
    """
    columns = ["seq", "username", "ipadress", "event_ms"]
    all_events = events.select(*columns, F.lit(True).alias("new")).union(
        previous_events.select(*columns, F.lit(False))
    )
    return (
        band_join(all_events, "ipadress", within_ms, unlike="username")
        .where("a.new OR b.new")
        .select(
            F.col("a.seq").alias("seq_a"),
            F.col("b.seq").alias("seq_b"),
            "ipadress",
            F.col("a.username").alias("username_a"),
            F.col("b.username").alias("username_b"),
            "gap_ms",
        )
    )


def matching_totals(totals: DataFrame, period_ms: int = MINUTE_MS) -> DataFrame:
    """Pair window totals that start in the same period and share a username or an IP address.

    An OR join condition would compare every pair of rows. Instead, each total is exploded into one
    row keyed by username and one keyed by address, so a single equi-join finds both kinds of match.
    """
    totals = materialize(totals.select("window_start_ms", "username", "ipadress"))
    exploded = totals.select(
        "*",
        floor_to("window_start_ms", period_ms).alias("period"),
        F.posexplode(F.array("username", "ipadress")).alias("by_address", "shared"),
    )
    pairs = tiled_self_join(
        exploded, ["period", "by_address", "shared"], ["window_start_ms", "username"]
    )
    same_user = F.col("a.username") == F.col("b.username")
    same_address = F.col("a.ipadress") == F.col("b.ipadress")
    return pairs.where((F.col("by_address") == 0) | ~same_user).select(
        F.col("a.username").alias("username_a"),
        F.col("a.window_start_ms").alias("start_a_ms"),
        F.col("b.username").alias("username_b"),
        F.col("b.window_start_ms").alias("start_b_ms"),
        F.when(same_user & same_address, "both")
        .when(same_user, "user")
        .otherwise("ip")
        .alias("matched_on"),
    )
