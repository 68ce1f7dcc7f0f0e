"""Strict parsing of sign-in records and lookup results from JSON text or UTF-8 bytes.

``from_json`` is too permissive for validation: it coerces numbers to strings, accepts duplicate keys
and ignores trailing content. The variant parser preserves types and rejects duplicate keys.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import evaluate_once
from knockwatch.functions.rendering import RESULT_FIELDS
from knockwatch.schemas import RECORD_TYPES

_RESULT_TYPES = dict(zip(RESULT_FIELDS, ("string", "bigint", "string")))
_VARIANT_TYPES = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT"}
_BACKSLASH_OR_SURROGATE_PAIR = r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_SURROGATE = r"\\u[dD][89a-fA-F]"


def parse_records(df: DataFrame, source_col: str, wide: bool = False) -> DataFrame:
    """Parse the string or binary column ``source_col``, adding ``status`` and the four record fields.

    ``status`` is ``ok``, ``no_value`` (null), ``not_unicode``, ``not_json`` (including duplicate
    keys or trailing content) or ``not_a_record`` (a field is missing, null or of the wrong type).
    The record fields are null unless it is ``ok``. Field order and extra fields are ignored.
    ``loginattempt`` must fit in 32 bits, or 64 if ``wide``, to allow for the totals this library writes.
    """
    types = RECORD_TYPES | {"loginattempt": "bigint"} if wide else RECORD_TYPES
    text = F.col(source_col).cast("string")
    parsed = _with_parsed_json(df, source_col)
    fields = {name: F.col(f"parsed_{name}") for name in RECORD_TYPES}
    typed_cols = {
        f"parsed_{name}": _get_typed_value(F.col("parsed"), f"$[0].{name}", dtype)
        for name, dtype in types.items()
    }
    parsed = parsed.withColumns(typed_cols)

    status = (
        F.when(text.isNull(), "no_value")
        .when(~_is_valid_unicode(text), "not_unicode")
        .when(~_is_single_json_value(), "not_json")
        .when(reduce(and_, [field.isNotNull() for field in fields.values()]), "ok")
        .otherwise("not_a_record")
    )
    values = [
        F.when(F.col("status") == "ok", field).alias(name)
        for name, field in fields.items()
    ]
    validated = parsed.withColumn("status", status).withColumn(
        "record", evaluate_once(F.struct("status", *values))
    )
    return validated.select(*df.columns, "record.*")


def parse_results(df: DataFrame, source_col: str) -> DataFrame:
    """Parse the string or binary ``source_col``, a lookup result or an array of them, into one row per result.

    Adds the result's index ``item``, a ``status`` and the result fields. Any other payload yields one row
    with null result fields and a status of ``no_value`` (null), ``no_results`` (``[]``) or ``malformed``.
    """
    text = F.col(source_col).cast("string")
    results = F.col("results")
    value = F.try_variant_get("parsed", "$[0]", "variant")
    items = F.when(
        text.rlike(r"\A[ \t\r\n]*\["), value.try_cast("array<variant>")
    ).otherwise(F.array(value))

    def to_struct(item: Column) -> Column:
        return F.struct(
            *[
                _get_typed_value(item, f"$.{name}", dtype).alias(name)
                for name, dtype in _RESULT_TYPES.items()
            ]
        )

    def is_complete(result: Column) -> Column:
        return reduce(and_, [result[name].isNotNull() for name in RESULT_FIELDS])

    status = (
        F.when(text.isNull(), "no_value")
        .when(~_is_valid_unicode(text) | ~_is_single_json_value(), "malformed")
        .when(F.size(results) == 0, "no_results")
        .when(F.forall(results, is_complete), "ok")
        .otherwise("malformed")
    )
    validated = (
        _with_parsed_json(df, source_col)
        .withColumn("results", F.transform(items, to_struct))
        .withColumn("status", status)
    )
    exploded = validated.select(
        "*",
        F.posexplode_outer(F.when(F.col("status") == "ok", results)).alias(
            "item", "result"
        ),
    )
    return exploded.select(
        *df.columns, F.coalesce("item", F.lit(0)).alias("item"), "status", "result.*"
    )


def _with_parsed_json(df: DataFrame, source_col: str) -> DataFrame:
    """Add ``parsed``, a variant array of the JSON value in ``source_col`` and a sentinel, its MD5 hash ``seal``."""
    wrapped_json = F.concat(
        F.lit("["),
        F.col(source_col).cast("string"),
        F.lit(',"'),
        F.col("seal"),
        F.lit('"]'),
    )
    return df.withColumn("seal", F.md5(source_col)).withColumn(
        "parsed", F.try_parse_json(wrapped_json)
    )


def _is_single_json_value() -> Column:
    """Check that the sentinel directly follows the first JSON value.

    The parser ignores trailing content. The input cannot contain its own hash, so it cannot forge the sentinel.
    """
    return F.try_variant_get("parsed", "$[1]", "string").eqNullSafe(F.col("seal"))


def _get_typed_value(value: Column, path: str, dtype: str) -> Column:
    actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(
        actual_type == _VARIANT_TYPES[dtype], F.try_variant_get(value, path, dtype)
    )


def _is_valid_unicode(text: Column) -> Column:
    """Check that ``text`` is valid UTF-8 without escaped lone surrogates, which have no UTF-8 encoding."""
    has_lone_surrogate = F.regexp_replace(text, _BACKSLASH_OR_SURROGATE_PAIR, "").rlike(
        _SURROGATE
    )
    return F.is_valid_utf8(text) & ~(text.contains("\\u") & has_lone_surrogate)
