"""Text serialisation of sign-in records, window totals and lookup results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from knockwatch.schemas import RECORD_FIELDS, RECORD_TYPES

# Client-facing field names of a lookup result.
RESULT_FIELDS = ("username", "failattemptCount", "ipAddress")
# Characters written as Unicode escapes in the changelog.
_HTML_CHARACTERS = "<>&='"


def result_columns() -> list[Column]:
    """Return the attempt count and IP address columns, aliased to their lookup result field names."""
    return [
        F.col("loginattempt").cast("long").alias("failattemptCount"),
        F.col("ipadress").alias("ipAddress"),
    ]


def compact_json(*fields: Column | str) -> Column:
    """Serialise ``fields`` as a compact JSON object. Only quotes, backslashes and control characters are escaped."""
    return F.to_json(F.struct(*fields))


def store_json() -> Column:
    """Serialise a record for the store changelog: compact JSON with HTML special characters escaped."""
    record_json = compact_json(*RECORD_FIELDS)
    for character in _HTML_CHARACTERS:
        record_json = F.replace(
            record_json, F.lit(character), F.lit(f"\\u{ord(character):04x}")
        )
    return record_json


def spaced_record_json() -> Column:
    """Serialise a record for publishing: JSON with one space after each colon and comma."""
    parts = []
    for name in RECORD_FIELDS:
        value = (
            _json_quote(name)
            if RECORD_TYPES[name] == "string"
            else F.col(name).cast("string")
        )
        parts += [F.lit(f'{", " if parts else "{"}"{name}": '), value]
    return F.concat(*parts, F.lit("}"))


def result_label() -> Column:
    """Format a lookup result as ``LoginFailCount(...)``, without quoting or trimming its values."""
    return F.concat(
        F.lit("LoginFailCount("), F.concat_ws(",", *RESULT_FIELDS), F.lit(")")
    )


def _json_quote(col_name: str) -> Column:
    # to_json does not accept scalar strings, so serialise a one-element array and strip its brackets.
    return F.btrim(F.to_json(F.array(col_name)), F.lit("[]"))
