"""Graph and similarity queries over accounts and IP addresses."""

from pyspark.sql import DataFrame, SparkSession

from knockwatch.analytics import links
from knockwatch.analytics.similarity import find_similar_addresses
from knockwatch.plans.sql_terms import events_cte
from knockwatch.sources.inputs import read_events, read_input

_WITH_EDGES = f"""{events_cte()},
edges AS (
    SELECT username, ipadress, count(*) OVER (PARTITION BY username) AS addresses,
        count(*) OVER (PARTITION BY ipadress) AS users
    FROM events WHERE ipadress <> '' GROUP BY username, ipadress
)"""


def _connected_components_sql(node_col: str) -> str:
    """Build the ``labels`` CTE, mapping each ``node_col`` value to the smallest node reachable via ``links``."""
    return f"""
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT {node_col}, {node_col} FROM events
    UNION ALL
    SELECT b, min(changed.label)
    FROM labels changed JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = changed.node
    JOIN recurring.labels known ON known.node = b WHERE changed.label < known.label GROUP BY b
)"""


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared IP addresses.

    This bounds the reach of a single compromised source. Returns one row per username, with each group
    identified by its smallest username.
    """
    return links.group_connected_accounts(read_events(spark, data_dir))


LINKED_ACCOUNT_GROUPS_SQL = f"""{_WITH_EDGES},
links AS (SELECT username AS a, min(username) OVER (PARTITION BY ipadress) AS b FROM edges),
{_connected_components_sql("username")}
SELECT node AS username, label AS group_name, group_users, group_addresses
FROM labels JOIN (
    SELECT label, count(DISTINCT node) AS group_users, count(DISTINCT ipadress) AS group_addresses
    FROM labels LEFT JOIN edges ON node = username GROUP BY label
) USING (label)"""


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures that are close in time and share a username or IP address into campaigns.

    An attacker who alternately changes address and target still forms one connected component. Returns one
    row per campaign, identified by its lowest ``seq``; an isolated failure is its own campaign.
    """
    return links.detect_campaigns(read_events(spark, data_dir))


ATTACK_CAMPAIGNS_SQL = f"""{events_cte()},
links AS (
    SELECT seq AS a, lag(seq) OVER line AS b
    FROM (SELECT *, unnest(['user ' || username, 'address ' || nullif(ipadress, '')]) AS shared FROM events)
    WHERE shared IS NOT NULL WINDOW line AS (PARTITION BY shared ORDER BY event_ms, seq)
    QUALIFY event_ms - lag(event_ms) OVER line <= 5000
),
{_connected_components_sql("seq")}
SELECT label AS campaign_seq, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS event_count,
    sum(loginattempt)::BIGINT AS attempts, count(DISTINCT username) AS user_count,
    count(DISTINCT nullif(ipadress, '')) AS address_count
FROM events JOIN labels ON node = seq GROUP BY label"""


def hops_from_hostile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP address's shortest-path distance to a hostile address through shared accounts.

    Helps analysts decide what to investigate next. Each hop is one shared username, and addresses
    unreachable from any hostile address are omitted.
    """
    return links.compute_hostile_distances(
        read_events(spark, data_dir), read_input(spark, data_dir, "address_labels")
    )


HOPS_FROM_HOSTILE_SQL = f"""{_WITH_EDGES},
reached(ipadress, hops, nearest_source) USING KEY (ipadress) AS (
    SELECT DISTINCT ipadress, 0, ipadress FROM edges JOIN address_labels USING (ipadress) WHERE hostile
    UNION ALL
    SELECT ipadress, min(hops) + 1, min(nearest_source)
    FROM (
        SELECT username, min(hops) AS hops, min(nearest_source) AS nearest_source
        FROM reached JOIN edges USING (ipadress) GROUP BY username
    ) JOIN edges USING (username) ANTI JOIN recurring.reached USING (ipadress) GROUP BY ipadress
)
SELECT * FROM reached"""


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's risk using personalised PageRank seeded from hostile IP addresses.

    An address's score is divided among its targets, so an attacker's only target scores higher than
    one of a thousand targets.
    """
    return links.score_account_risk(
        read_events(spark, data_dir), read_input(spark, data_dir, "address_labels")
    )


ACCOUNT_RISK_RANK_SQL = f"""{_WITH_EDGES},
scores AS (
    SELECT 0 AS step, *, 0::DOUBLE AS user_score, base AS address_score
    FROM (SELECT *, (ipadress IN (SELECT ipadress FROM address_labels WHERE hostile))::DOUBLE AS base FROM edges)
    UNION ALL
    SELECT step + 1, username, ipadress, addresses, users, base,
        0.85 * sum(address_score / users) OVER (PARTITION BY username),
        0.15 * base + 0.85 * sum(user_score / addresses) OVER (PARTITION BY ipadress)
    FROM scores WHERE step < 10
)
SELECT username, count(*) AS address_count, any_value(user_score) AS risk
FROM scores WHERE step = 10 GROUP BY username"""


def similar_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IP addresses that target similar sets of accounts.

    Hosts using the same target list probably have the same owner. Both addresses must have 10 or more
    targets, with a Jaccard similarity of at least 0.5.
    """
    return find_similar_addresses(read_events(spark, data_dir))


SIMILAR_ADDRESS_PAIRS_SQL = f"""{_WITH_EDGES}
SELECT a.ipadress AS address_a, b.ipadress AS address_b, count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS similarity
FROM edges a JOIN edges b USING (username) WHERE a.users >= 10 AND b.users >= 10 AND a.ipadress < b.ipadress
GROUP BY a.ipadress, b.ipadress, a.users, b.users HAVING similarity >= 0.5"""
