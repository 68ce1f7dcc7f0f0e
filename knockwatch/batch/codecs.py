"""Batch jobs that validate logs and convert them between typed rows, Avro frames and JSON."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from knockwatch import schemas
from knockwatch.functions.rendering import compact_json, result_columns
from knockwatch.operators.events import filter_accepted, validate_records, require_valid
from knockwatch.operators.frames import (
    RECORD_SCHEMA_ID,
    decode_frames,
    encode_frame,
    clear_decoded_bytes,
)
from knockwatch.operators.json_records import parse_results
from knockwatch.operators.windows import Tumbling
from knockwatch.session import materialize, run_together
from knockwatch.sources.store import quarantine, quarantine_table
from knockwatch.sources.tables import Layout, Table

DECODED_LOG = Layout(f"{schemas.LOGINS}, schema_id bigint")
FRAME_LOG = Layout(schemas.LOGIN_FRAMES)


def validate_log(
    logins: DataFrame,
    rejects: str,
    strict: bool = False,
    windows: Tumbling = Tumbling(),
) -> DataFrame:
    """Add a ``status``, event time and window to each record, and quarantine invalid records in ``rejects``.

    With ``strict``, an invalid record raises ``InvalidRecordError`` instead and nothing is written.
    """
    validated = validate_records(logins)
    if strict:
        require_valid(validated)
    quarantine(validated, rejects, schemas.LOGINS)
    return validated.withColumn(
        "window_start_ms", F.when(F.col("status") == "ok", windows.start())
    )


def decode_log(
    frames: DataFrame, registry: DataFrame, output: str, rejects: str
) -> tuple[Table, Table]:
    """Decode frames to typed rows in ``output``, and quarantine failures with their raw bytes in ``rejects``.

    Reruns are idempotent. Raises ``ValueError`` if ``output`` already contains different rows.
    """
    spark = frames.sparkSession
    decoded = materialize(clear_decoded_bytes(decode_frames(frames, registry)))
    table = Table(spark, output, DECODED_LOG)
    _convert(
        decoded, filter_accepted(decoded), table, rejects, schemas.UNDECODED_FRAMES
    )
    return table, quarantine_table(spark, rejects, schemas.UNDECODED_FRAMES)


def encode_log(
    logins: DataFrame, output: str, rejects: str, schema_id: int = RECORD_SCHEMA_ID
) -> tuple[Table, Table]:
    """Encode complete records as a replayable frame log in ``output``, and quarantine the rest in ``rejects``.

    Reruns are idempotent. Raises ``ValueError`` if ``output`` already contains different rows.
    """
    spark = logins.sparkSession
    missing = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in schemas.RECORD_FIELDS]
    )
    validated = logins.withColumn(
        "status",
        F.when(missing == "", "ok").otherwise(F.concat(F.lit("missing "), missing)),
    )
    frames = filter_accepted(validated).withColumn("frame", encode_frame(schema_id))
    table = Table(spark, output, FRAME_LOG)
    _convert(validated, frames, table, rejects, schemas.LOGINS)
    return table, quarantine_table(spark, rejects, schemas.LOGINS)


def export_json(totals: DataFrame, output: str) -> DataFrame:
    """Export totals as JSON Lines: full records to ``output/records`` and lookup results to ``output/results``.

    Neither directory may already exist. Returns the totals with ``record_json`` and ``result_json`` columns.
    """
    serialized = materialize(
        totals.select("window_start_ms", *schemas.RECORD_FIELDS)
    ).withColumns(
        {
            "record_json": compact_json(*schemas.RECORD_FIELDS),
            "result_json": compact_json("username", *result_columns()),
        }
    )
    run_together(
        totals.sparkSession,
        lambda: serialized.select("record_json").write.text(f"{output}/records"),
        lambda: serialized.select("result_json").write.text(f"{output}/results"),
    )
    return serialized


def read_result_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each line of exported results or saved lookup output as a binary ``payload`` with its ``file_name``."""
    lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(location)
    return lines.select(
        "_metadata.file_name", F.col("value").cast("binary").alias("payload")
    )


def import_results(payloads: DataFrame, rejects: str) -> DataFrame:
    """Parse the lookup-result JSON in ``payload`` into typed rows, and quarantine malformed payloads in ``rejects``.

    A payload is a single exported result or a full lookup response. Returns the other columns of ``payloads``
    with each result's ``item``, ``status`` and values. Missing and empty responses get their own status.
    """
    is_malformed = F.col("status") == "malformed"
    parsed = materialize(
        parse_results(payloads, "payload").withColumn(
            "payload", F.when(is_malformed, F.col("payload"))
        )
    )
    quarantine(
        parsed.where(is_malformed), rejects, payloads.schema.toNullable().toDDL()
    )
    return parsed.drop("payload")


def _convert(
    validated: DataFrame,
    converted: DataFrame,
    log: Table,
    rejects: str,
    source_schema: str,
) -> None:
    """Write the converted log at most once, and quarantine invalid rows.

    Streams read every file in a log, so writing a second version would double-count records.
    """

    def compute_checksum(df: DataFrame) -> Row:
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64(*log.layout.names))).first()

    writes = [lambda: quarantine(validated, rejects, source_schema)]
    if not log.labels():
        writes.append(lambda: log.add(converted, "converted"))
    elif compute_checksum(log.read()) != compute_checksum(converted):
        raise ValueError(
            f"The log at {log.location} already holds other rows; choose a new location"
        )
    run_together(validated.sparkSession, *writes)
