"""Framed Avro messages: a zero magic byte, a big-endian 32-bit schema id, then the record's fields.

Frames are decoded with built-in expressions. Each frame is joined to the layout of its writer
schema and its fields are scanned with a cursor, so frames of every schema are read in a single pass.
"""

import json
from functools import reduce
from itertools import batched
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.functions import avro
from knockwatch.functions.columns import evaluate_once
from knockwatch.operators.joins import broadcast_if_small
from knockwatch.schemas import RECORD_TYPES

RECORD_SCHEMA_ID = 1
_MAGIC = b"\x00"
_HEADER_BYTES = 5
_FIELDS_PER_METHOD = 2
_AVRO_SCHEMA_DDL = "type string, fields array<struct<name: string, type: string>>"


def encode_frame(schema_id: int = RECORD_SCHEMA_ID) -> Column:
    """Encode a row's four record fields as a frame, or return null if any of them is null."""
    encoders = {"string": avro.encode_string, "int": avro.encode_int}
    header = F.lit(_MAGIC + schema_id.to_bytes(_HEADER_BYTES - 1, "big"))
    return F.concat(
        header, *[encoders[dtype](F.col(name)) for name, dtype in RECORD_TYPES.items()]
    )


def default_schema_registry(spark: SparkSession) -> DataFrame:
    """Build a schema registry containing only the default writer schema of :func:`encode_frame`."""
    fields = [{"name": name, "type": dtype} for name, dtype in RECORD_TYPES.items()]
    schema = json.dumps({"type": "record", "name": "Login", "fields": fields})
    return spark.range(RECORD_SCHEMA_ID, RECORD_SCHEMA_ID + 1, numPartitions=1).select(
        F.col("id").alias("schema_id"), F.lit(schema).alias("schema_json")
    )


def parse_writer_schemas(registry: DataFrame) -> DataFrame:
    """Return the ``field_types``, record field indexes and ``usable`` flag for each ``schema_id``.

    A schema is usable if it is a flat record of strings and ints that has the four record fields.
    """
    schema = F.from_json("schema_json", _AVRO_SCHEMA_DDL)
    # A primitive may be written as "int" or as {"type": "int", ...}.
    types = F.transform(
        schema["fields"]["type"],
        lambda dtype: F.coalesce(F.get_json_object(dtype, "$.type"), dtype),
    )
    layouts = registry.select(
        "schema_id",
        (schema["type"] == "record").alias("is_record"),
        schema["fields"]["name"].alias("field_names"),
        types.alias("field_types"),
    )
    indexes = {
        name: F.array_position("field_names", name).cast("int") - 1
        for name in RECORD_TYPES
    }
    checks = [
        F.col("is_record"),
        F.forall("field_types", lambda dtype: dtype.isin("string", "int")),
        F.size(F.array_distinct("field_names")) == F.size("field_names"),
        *[
            F.get("field_types", indexes[name]) == dtype
            for name, dtype in RECORD_TYPES.items()
        ],
    ]
    is_usable = F.coalesce(reduce(and_, checks), F.lit(False))
    index_cols = [index.alias(f"index_of_{name}") for name, index in indexes.items()]
    return layouts.select(
        "schema_id", "field_types", *index_cols, is_usable.alias("usable")
    )


def decode_frames(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode the binary ``frame`` column, adding ``status``, ``schema_id`` and the record fields.

    ``status`` is ``ok`` or the first error found: ``no_value``, ``bad_header``, ``unknown_schema``,
    ``unusable_schema`` or ``bad_body``. The record fields are null unless it is ``ok``. Fields are
    matched by name; extra fields are validated but not returned, and trailing bytes are ignored.
    """
    layouts = parse_writer_schemas(registry)
    schema_count, max_fields = layouts.agg(
        F.count("*"), F.max(F.when(F.col("usable"), F.size("field_types")))
    ).first()
    layouts, max_fields = broadcast_if_small(layouts, schema_count), max_fields or 1
    frame = F.col("frame")
    has_header = (F.octet_length(frame) >= _HEADER_BYTES) & (
        F.substring(frame, 1, 1) == _MAGIC
    )
    schema_id = F.conv(F.hex(F.substring(frame, 2, _HEADER_BYTES - 1)), 16, 10).cast(
        "long"
    )
    df = frames.withColumn("schema_id", F.when(has_header, schema_id)).join(
        layouts, "schema_id", "left"
    )
    df = _scan_fields(df, max_fields)

    status = (
        F.when(frame.isNull(), "no_value")
        .when(F.col("schema_id").isNull(), "bad_header")
        .when(F.col("usable").isNull(), "unknown_schema")
        .when(~F.col("usable"), "unusable_schema")
        .when(F.col("cursor").isNull(), "bad_body")
        .otherwise("ok")
    )
    fields = [
        F.when(F.col("cursor").isNotNull(), _decode_field(name, max_fields)).alias(name)
        for name in RECORD_TYPES
    ]
    decoded = evaluate_once(F.struct(status.alias("status"), "schema_id", *fields))
    return df.withColumn("decoded", decoded).select(*frames.columns, "decoded.*")


def clear_decoded_bytes(decoded: DataFrame) -> DataFrame:
    """Null out ``frame`` where :func:`decode_frames` succeeded, so raw bytes are stored only for failures."""
    return decoded.withColumn("frame", F.when(F.col("status") != "ok", F.col("frame")))


def _scan_fields(df: DataFrame, max_fields: int) -> DataFrame:
    """Scan the writer's fields, adding each leading varint as ``number_<i>`` and the offset after it as ``body_<i>``.

    ``cursor`` becomes null at the first truncated or invalid field.
    """
    frame, cursor, dtype, peeked, width, varint = map(
        F.col, ("frame", "cursor", "kind", "peeked", "width", "number")
    )
    offset = cursor + width
    is_valid_string = varint.between(
        0, F.octet_length(frame) - offset + 1
    ) & F.is_valid_utf8(_decode_string(offset, varint))
    varint_exprs = {
        "peeked": F.when(dtype.isNotNull(), avro.peek_varint(frame, cursor)),
        "width": avro.int_width(peeked),
        "number": avro.int_value(peeked, width),
    }
    next_cursor = (
        F.when(dtype.isNull(), cursor)
        .when(dtype == "int", F.when(varint.isNotNull(), offset))
        .when(is_valid_string, offset + varint)
    )

    df = df.withColumn("cursor", F.when(F.col("usable"), _HEADER_BYTES + 1))
    for indexes in batched(range(max_fields), _FIELDS_PER_METHOD):
        for index in indexes:
            df = df.withColumn("kind", F.get("field_types", index))
            for name, expr in varint_exprs.items():
                df = df.withColumn(name, expr)
            df = df.withColumns(
                {
                    f"number_{index}": varint,
                    f"body_{index}": offset,
                    "cursor": next_cursor,
                }
            )
        # A higher-order function breaks whole-stage codegen before the method is too large for the JVM to compile.
        df = df.withColumn(
            "cursor", F.coalesce(cursor, F.transform(F.array(cursor), lambda x: x)[0])
        )
    return df


def _decode_field(name: str, max_fields: int) -> Column:
    varint, offset = (
        F.get(
            F.array(*[f"{prefix}_{index}" for index in range(max_fields)]),
            f"index_of_{name}",
        )
        for prefix in ("number", "body")
    )
    return varint if RECORD_TYPES[name] == "int" else _decode_string(offset, varint)


def _decode_string(start: Column, length: Column) -> Column:
    return F.substring("frame", start, length).cast("string")
