"""Helpers for epoch-millisecond timestamps, independent of the session time zone."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# The last millisecond of the year 9999.
MAX_INSTANT_MS = 253_402_300_799_999

# ISO-8601 in UTC with up to nine fractional digits. Calendar date validation is left to the parser.
_INSTANT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?Z"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def instant_ms(text: Column | str) -> Column:
    """Parse a strict ISO instant to epoch milliseconds, rounding down; return null for invalid input."""
    text = _to_column(text)
    return F.when(
        text.rlike(rf"\A{_INSTANT}\z"), F.unix_millis(text.try_cast("timestamp"))
    )


def parse_instant(text: str) -> int:
    """Parse a single argument or setting like :func:`instant_ms`, but raise ``ValueError`` if it is malformed."""
    if not re.fullmatch(_INSTANT, text):
        raise ValueError(
            f"{text!r} is not an instant of the form YYYY-MM-DDTHH:MM:SS[.fraction]Z"
        )
    return (datetime.fromisoformat(text) - _EPOCH) // timedelta(milliseconds=1)


def floor_to(epoch_ms: Column | str, step_ms: int) -> Column:
    """Round ``epoch_ms`` down to the start of its epoch-aligned interval of length ``step_ms``."""
    epoch_ms = _to_column(epoch_ms)
    return epoch_ms - F.pmod(epoch_ms, F.lit(step_ms))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert ``epoch_ms`` to a UTC date."""
    return F.date_from_unix_date(F.floor(_to_column(epoch_ms) / DAY_MS).cast("int"))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
