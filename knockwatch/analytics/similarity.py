"""Find IP addresses that target similar sets of accounts, using an exact Jaccard join with prefix filtering.

With usernames ordered by ascending frequency, two similar sets must share a username in their
prefixes (Xiao, Wang, Lin and Yu, WWW 2008). Only the prefixes are joined, so commonly targeted
usernames generate no candidates and, unlike with hashing schemes, there are no false negatives.
Addresses with identical sets, identified by a 128-bit digest, are compared once via a representative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.operators import scan
from knockwatch.operators.events import filter_has_address
from knockwatch.operators.joins import skew_join, tiled_self_join
from knockwatch.session import materialize

# Bounds are relaxed by this tolerance so that floating-point error can only add candidates.
_EPSILON = 1e-6
_BUCKETS_PER_FREQUENCY = 256
_SIGNATURE_WORDS = ("bits_0", "bits_1", "bits_2", "bits_3")


def find_similar_addresses(
    events: DataFrame, min_targets: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Return address pairs with at least ``min_targets`` usernames each and Jaccard similarity >= ``min_similarity``."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    address_users = materialize(
        filter_has_address(events).select("ipadress", "username").distinct()
    )
    members = materialize(_with_representative(address_users, min_targets))
    representatives = members.where("ipadress = representative").drop("representative")
    targets = materialize(skew_join(address_users, representatives, ["ipadress"]))

    candidates = _find_candidate_pairs(targets, min_similarity - _EPSILON)
    # Probe the larger set with each username of the smaller one to avoid expanding very large sets.
    probes = skew_join(
        candidates,
        targets.select(F.col("ipadress").alias("smaller"), "username"),
        ["smaller"],
    )
    hits = skew_join(
        probes,
        targets.select(F.col("ipadress").alias("larger"), "username"),
        ["larger", "username"],
    )
    overlaps = hits.groupBy(*candidates.columns).agg(F.count("*").alias("shared_users"))
    duplicate_sets = (
        members.where("ipadress <> representative")
        .select("representative", "size")
        .distinct()
    )
    overlaps = overlaps.union(
        duplicate_sets.select(
            "representative", "representative", F.col("size") * 2, "size"
        )
    )
    similarity = F.col("shared_users") / (F.col("both_sizes") - F.col("shared_users"))
    return _expand_matches_to_members(
        overlaps.where(similarity >= min_similarity), members
    ).select(
        F.col("a.ipadress").alias("address_a"),
        F.col("b.ipadress").alias("address_b"),
        "shared_users",
        similarity.alias("similarity"),
    )


def _with_representative(address_users: DataFrame, min_targets: int) -> DataFrame:
    """Return the set size, signature and representative of each address with at least ``min_targets`` usernames.

    The representative is the minimum address among those with an identical username set.
    """
    digests = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "username"))
        for seed in (1, 2)
    }
    target_sets = address_users.groupBy("ipadress").agg(
        F.count("*").alias("size"),
        *_signature(),
        *[digest.alias(name) for name, digest in digests.items()],
    )
    target_sets = target_sets.where(F.col("size") >= min_targets)
    set_key = ["size", *digests]
    representatives = target_sets.groupBy(*set_key).agg(
        F.min("ipadress").alias("representative")
    )
    return skew_join(target_sets, representatives, set_key).drop(*digests)


def _signature() -> list[Column]:
    """Return aggregates that build a bitmap signature by setting one bit per username.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    bit = F.pmod(F.xxhash64("username"), F.lit(64 * len(_SIGNATURE_WORDS))).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    return [
        F.bit_or(F.when(F.floor(bit / 64) == index, mask).otherwise(0)).alias(word)
        for index, word in enumerate(_SIGNATURE_WORDS)
    ]


def _expand_matches_to_members(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matches between representatives, including self-matches, into pairs of their member addresses."""
    sides = matches.withColumn(
        "representative", F.explode(F.array_distinct(F.array("smaller", "larger")))
    )
    side = F.when(F.col("smaller") == F.col("larger"), F.col("ipadress")).otherwise(
        F.col("representative")
    )
    expanded = skew_join(members, sides, ["representative"]).select(
        *matches.columns, "ipadress", side.alias("side")
    )
    return tiled_self_join(
        materialize(expanded), matches.columns, ["ipadress"], unlike="side"
    )


def _find_candidate_pairs(targets: DataFrame, min_similarity: float) -> DataFrame:
    """Return the pairs that pass the prefix, positional and bitmap filters for ``min_similarity``."""
    frequencies = targets.groupBy("username").agg(
        F.floor(F.log2(F.count("*")) * 4).alias("popularity")
    )
    bucket = F.col("popularity") * _BUCKETS_PER_FREQUENCY + F.pmod(
        F.xxhash64("username"), F.lit(_BUCKETS_PER_FREQUENCY)
    )
    enriched = skew_join(targets, frequencies, ["username"])
    is_large = F.col("size") > _BUCKETS_PER_FREQUENCY
    ranked = scan.with_prefix_aggregates(
        enriched,
        ["ipadress"],
        bucket,
        ["username"],
        is_large,
        rank=scan.total(F.lit(1)),
    )
    suffix_size = F.col("size") - F.col("rank")
    prefixes = ranked.where(suffix_size >= min_similarity * F.col("size")).select(
        "username", "size", "ipadress", suffix_size.alias("rest"), *_SIGNATURE_WORDS
    )

    pairs = tiled_self_join(materialize(prefixes), ["username"], ["size", "ipadress"])
    size_sum = F.col("a.size") + F.col("b.size")
    overlap_ratio = min_similarity / (1 + min_similarity)
    # The first condition is implied by the second, but references only one side, so it is pushed below the join.
    can_match = (F.col("a.rest") >= 2 * overlap_ratio * F.col("a.size")) & (
        F.least("a.rest", "b.rest") >= overlap_ratio * size_sum
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}")))
        for word in _SIGNATURE_WORDS
    )
    return (
        pairs.where(
            can_match & (size_sum - hamming_distance >= 2 * overlap_ratio * size_sum)
        )
        .select(
            F.col("a.ipadress").alias("smaller"),
            F.col("b.ipadress").alias("larger"),
            size_sum.alias("both_sizes"),
        )
        .distinct()
    )
