"""Reconcile an output log against a replay of its input log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch import schemas
from knockwatch.functions.columns import or_zero
from knockwatch.operators.clock import final_totals
from knockwatch.operators.events import filter_accepted, validate_records, to_events
from knockwatch.operators.json_records import parse_records
from knockwatch.operators.windows import WINDOW_KEY, Tumbling
from knockwatch.session import materialize, run_together
from knockwatch.sources.store import quarantine
from knockwatch.sources.tables import Layout, Table

FINDINGS = Layout(
    "shard int, username string, window_start_ms bigint, finding string, publications bigint, "
    "expected_total bigint, expected_ipadress string, expected_timestamp string, "
    "published_total bigint, published_ipadress string, published_timestamp string"
)


def reconcile(
    logins: DataFrame,
    results: DataFrame,
    output: str,
    rejects: str,
    windows: Tumbling = Tumbling(),
) -> Table:
    """Write a table of the ``missing``, ``unexpected``, ``differing`` and ``repeated`` results in an output log.

    The latest published version of each result is compared, and duplicate log rows count once. Invalid
    rows from the two logs are quarantined in ``rejects/logins`` and ``rejects/results``.
    """
    join_keys = ["shard", *WINDOW_KEY]
    result_struct = F.struct(
        F.col("loginattempt").alias("total"), "ipadress", "timestamp"
    )
    validated = validate_records(parse_records(results, "record_value", wide=True))
    validated = materialize(
        validated.withColumn(
            "record_value", F.when(F.col("status") != "ok", F.col("record_value"))
        )
    )
    published = (
        windows.assign(filter_accepted(validated))
        .groupBy(*join_keys)
        .agg(
            F.max_by(result_struct, "result_seq").alias("published"),
            F.count_distinct("result_seq").alias("publications"),
        )
    )
    expected = final_totals(to_events(logins), windows).select(
        *join_keys, result_struct.alias("expected")
    )

    finding = (
        F.when(F.isnull("published"), "missing")
        .when(F.isnull("expected"), "unexpected")
        .when(F.col("expected") != F.col("published"), "differing")
        .when(F.col("publications") > 1, "repeated")
    )
    fields = [
        (side, name)
        for side in ("expected", "published")
        for name in ("total", "ipadress", "timestamp")
    ]
    findings = (
        expected.join(published, join_keys, "full")
        .where(finding.isNotNull())
        .select(
            *join_keys,
            finding.alias("finding"),
            or_zero("publications"),
            *[F.col(side)[name].alias(f"{side}_{name}") for side, name in fields],
        )
    )
    table = Table(logins.sparkSession, output, FINDINGS)
    run_together(
        logins.sparkSession,
        lambda: table.replace(findings),
        lambda: quarantine(
            validate_records(logins), f"{rejects}/logins", schemas.LOGINS
        ),
        lambda: quarantine(validated, f"{rejects}/results", schemas.SHARD_RESULTS),
    )
    return table
