"""Normalised grouping keys for usernames and IP addresses, which are otherwise compared exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def subnet(address_col: str) -> Column:
    """Return the /24 subnet of a dotted-decimal IPv4 address, or ``other`` for any other value."""
    network = F.concat(F.substring_index(address_col, ".", 3), F.lit(".0/24"))
    return F.when(F.col(address_col).rlike(_IPV4), network).otherwise("other")


def normalise_username(username_col: str) -> Column:
    """Trim a username and lowercase it using the default Unicode case mapping."""
    trimmed = F.btrim(username_col, F.lit(" \t\r\n"))
    # Use the root collation so that case mapping does not depend on the JVM locale.
    return F.collate(F.lower(F.collate(trimmed, "UNICODE")), "UTF8_BINARY")
