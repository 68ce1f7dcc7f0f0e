"""Analytics on the bipartite graph of accounts and addresses linked by failed sign-ins.

Accounts that share an address are never joined pairwise, so a gateway with a million accounts produces
only a million edges. Every step is a many-to-one join followed by an aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.functions.columns import or_zero
from knockwatch.functions.instants import floor_to
from knockwatch.operators.components import connected_components, with_component
from knockwatch.operators.events import filter_has_address
from knockwatch.operators.joins import skew_join
from knockwatch.operators.runs import (
    TIME_BLOCK,
    block_window_spec,
    in_time_blocks,
    label_runs,
    with_run_start,
)
from knockwatch.operators.windows import SESSION_GAP_MS, span_aggregates
from knockwatch.session import materialize

# Number of iterations to accumulate in one query plan before truncating its lineage.
_HOPS_PER_PLAN = 8
_ROUND_TRIPS_PER_PLAN = 5


def group_connected_accounts(events: DataFrame) -> DataFrame:
    """Group usernames into connected components linked by shared addresses.

    A username's node ID is the ``seq`` of its first event. Each address links its usernames to
    the one with the lowest ID, and counts towards that username's group.
    """
    pairs = materialize(
        events.groupBy("username", "ipadress").agg(F.min("seq").alias("seq"))
    )
    users = materialize(pairs.groupBy("username").agg(F.min("seq").alias("a")))
    user_addresses = skew_join(filter_has_address(pairs), users, ["username"])
    representatives = materialize(
        user_addresses.groupBy("ipadress").agg(F.min("a").alias("b"))
    )

    address_counts = representatives.groupBy(F.col("b").alias("a")).agg(
        F.count("*").alias("addresses")
    )
    components = connected_components(
        skew_join(user_addresses, representatives, ["ipadress"])
    )
    members = materialize(
        with_component(users.join(address_counts, "a", "left"), "a", components)
    )
    groups = members.groupBy("component").agg(
        F.min("username").alias("group_name"),
        F.count("*").alias("group_users"),
        F.sum(or_zero("addresses")).alias("group_addresses"),
    )
    return skew_join(members, groups, ["component"]).select(
        "username", "group_name", "group_users", "group_addresses"
    )


def detect_campaigns(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Summarise each connected component of events linked by a shared username or address within ``gap_ms``.

    Each node is a run of one username's events, computed with window functions within a time block.
    A run with no links to other usernames and no events near a block boundary is already a complete
    campaign and needs no further shuffle. Only the remaining runs form the graph.
    """
    bucket_ms = gap_ms + 1
    run_stats = materialize(_aggregate_runs_by_block(events, bucket_ms, gap_ms))
    linked_runs = run_stats.where("linked")
    edges = linked_runs.select("a", "b").union(
        _build_cross_block_edges(run_stats.where("cell IS NOT NULL"), bucket_ms, gap_ms)
    )
    merged_runs = (
        with_component(linked_runs, "a", materialize(connected_components(edges)))
        .groupBy("component")
        .agg(
            F.min("seq").alias("seq"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("event_count").alias("event_count"),
            F.sum("attempts").alias("attempts"),
            F.count_distinct("username").alias("user_count"),
            F.count_distinct("ipadress").alias("address_count"),
        )
        .drop("component")
    )
    isolated_runs = (
        run_stats.where("NOT linked")
        .withColumn("user_count", F.lit(1))
        .select(*merged_runs.columns)
    )
    return merged_runs.union(isolated_runs).withColumnRenamed("seq", "campaign_seq")


def compute_hostile_distances(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the ``hops`` from each address to the nearest hostile one (``nearest_source``) via shared usernames.

    This is a multi-source breadth-first search that runs until the frontier is empty. It alternates
    between addresses and usernames, and a step can only revisit nodes in the previous frontier, so no
    global visited set is needed.
    """
    edges = materialize(_build_edges(events))

    def expand_frontier(
        frontier: DataFrame, src_col: str, dst_col: str, previous_frontier: DataFrame
    ) -> DataFrame:
        neighbours = (
            skew_join(edges, frontier, [src_col])
            .groupBy(dst_col)
            .agg(F.min("nearest_source").alias("nearest_source"))
        )
        return materialize(neighbours.join(previous_frontier, dst_col, "left_anti"))

    sources = _get_hostile_addresses(labels).join(
        edges.select("ipadress").distinct(), "ipadress"
    )
    address_frontier = materialize(
        sources.withColumn("nearest_source", F.col("ipadress"))
    )
    user_frontier = edges.select("username").limit(0)
    distances = address_frontier.withColumn("hops", F.lit(0))
    hops = 0
    while not address_frontier.isEmpty():
        hops += 1
        user_frontier = expand_frontier(
            address_frontier, "ipadress", "username", previous_frontier=user_frontier
        )
        address_frontier = expand_frontier(
            user_frontier, "username", "ipadress", previous_frontier=address_frontier
        )
        distances = distances.unionByName(
            address_frontier.withColumn("hops", F.lit(hops))
        )
        if hops % _HOPS_PER_PLAN == 0:
            distances = materialize(distances)
    return distances.select("ipadress", "hops", "nearest_source")


def score_account_risk(
    events: DataFrame, labels: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank seeded from hostile addresses for exactly ``iterations`` synchronous updates.

    The graph is bipartite, so the final username scores depend only on the previous iteration's address scores,
    which depend on the username scores before that, and so on. Only one side is computed per iteration.
    """
    if iterations < 1:
        raise ValueError("Risk needs at least one step to reach an account")
    edges = materialize(_build_edges(events))
    seed_scores = _get_hostile_addresses(labels).withColumn("base", F.lit(1.0))
    degree = F.count("*").alias("degree")

    def propagate(scores: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        contributions = scores.select(
            src_col, (F.col("score") / F.col("degree")).alias("share")
        )
        return (
            skew_join(edges, contributions, [src_col])
            .groupBy(dst_col)
            .agg(degree, (damping * F.sum("share")).alias("score"))
        )

    def add_seed_scores(addresses: DataFrame, weight: float) -> DataFrame:
        score = F.col("score") + weight * F.coalesce("base", F.lit(0.0))
        return addresses.join(seed_scores, "ipadress", "left").select(
            "ipadress", "degree", score.alias("score")
        )

    # An odd iteration count starts from the addresses' seed scores, an even count from their first update.
    zero_scores = edges.groupBy("ipadress").agg(degree, F.lit(0.0).alias("score"))
    user_scores = propagate(
        add_seed_scores(zero_scores, 1.0 if iterations % 2 else 1 - damping),
        "ipadress",
        "username",
    )
    for round_trip in range(1, (iterations + 1) // 2):
        # Within one query plan, Spark shuffles the edges only once per direction.
        if round_trip % _ROUND_TRIPS_PER_PLAN == 0:
            user_scores = materialize(user_scores)
        user_scores = propagate(
            add_seed_scores(
                propagate(user_scores, "username", "ipadress"), 1 - damping
            ),
            "ipadress",
            "username",
        )
    return user_scores.select(
        "username", F.col("degree").alias("address_count"), F.col("score").alias("risk")
    )


def _aggregate_runs_by_block(
    events: DataFrame, bucket_ms: int, gap_ms: int
) -> DataFrame:
    """Aggregate each username run ``a`` within a time block, flagging it as ``linked`` if it may connect to another.

    An isolated run yields one row. A linked run yields one row per address and ``b``, the username run that
    started that address's run. Rows exposed to other blocks are also split by time bucket (``cell``).
    """
    address = F.nullif("ipadress", F.lit("")).alias("address")
    df = in_time_blocks(
        events.select("seq", "event_ms", "username", address, "loginattempt"), bucket_ms
    )
    address_window = block_window_spec("address")
    df = with_run_start(df, "a", block_window_spec("username"), gap_ms, "seq")
    df = with_run_start(df, "b", address_window, gap_ms, "a")

    next_within_gap = (
        F.lead("event_ms").over(address_window) - F.col("event_ms") <= gap_ms
    )
    shares_address = (F.col("a") != F.col("b")) | (
        next_within_gap & (F.lead("a").over(address_window) != F.col("a"))
    )
    df = df.withColumn(
        "linked",
        F.col("exposed")
        | (F.col("address").isNotNull() & shares_address).eqNullSafe(True),
    )
    df = df.withColumn(
        "linked", F.max("linked").over(Window.partitionBy("a", *TIME_BLOCK))
    )
    link_keys = [
        F.when(F.col("linked"), F.col("address")).alias("ipadress"),
        F.when(F.col("linked") & F.col("address").isNotNull(), F.col("b")).alias("b"),
        F.when(F.col("exposed"), floor_to("event_ms", bucket_ms)).alias("cell"),
    ]
    return (
        df.groupBy("a", *TIME_BLOCK, "username", "linked", *link_keys)
        .agg(
            F.min("seq").alias("seq"),
            *span_aggregates(),
            F.sum("loginattempt").alias("attempts"),
            F.count_distinct("address").alias("address_count"),
        )
        .drop(*TIME_BLOCK)
    )


def _build_cross_block_edges(
    boundary_runs: DataFrame, bucket_ms: int, gap_ms: int
) -> DataFrame:
    """Build edges between runs ``a`` whose rows near a block boundary share a username or address within ``gap_ms``."""
    keys = ["name", "is_address"]
    unpivoted_keys = F.stack(
        F.lit(2), "username", F.lit(False), "ipadress", F.lit(True)
    ).alias(*keys)
    keyed_runs = boundary_runs.select(
        "a", "cell", "first_ms", "last_ms", unpivoted_keys
    ).where("name IS NOT NULL")
    buckets = keyed_runs.groupBy("cell", *keys).agg(
        F.min("a").alias("a"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    run_labels = materialize(
        label_runs(buckets, keys, bucket_ms, gap_ms, "a").withColumnRenamed("run", "b")
    )
    edges = skew_join(
        keyed_runs, run_labels.select("cell", *keys, "b"), ["cell", *keys]
    )
    return edges.select("a", "b").union(run_labels.where("bridges").select("a", "b"))


def _build_edges(events: DataFrame) -> DataFrame:
    return filter_has_address(events).select("username", "ipadress").distinct()


def _get_hostile_addresses(labels: DataFrame) -> DataFrame:
    return labels.where("hostile").select("ipadress").distinct()
