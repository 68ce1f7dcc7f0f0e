"""Regex and checksum rules for detecting PII, and synthetic values for training a tagger on other formats."""

import ipaddress
import re
import string
from random import Random
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

# The email pattern also consumes runs that are not addresses, and the IP pattern only matches from the start
# of a number. Neither affects the results, and both keep matching linear-time on long character runs.
_BASE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]+)++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Cloud access key IDs, and values assigned to a password, token or key.
_SECRET = re.compile(
    r"""\b(AKIA[A-Z0-9]{16})\b|(?i:password|secret|token|api_key) ?[=:] ?["']?([\w+/-]{8,})"""
)
# RE2 prefilter that matches every text containing a base span or a secret.
CUE_PATTERN = "[0-9@]|AKIA|(?i:password|secret|token|_key)"

# Templates for synthetic values. Braces enclose the PII, and the keys of _FILLERS are placeholders for random text.
_FORMATS = {
    "email": (
        "{~.~@~.com}",
        "{~.##@~#.~.org}",
        "{~ [at] ~ [dot] com}",
        "{~.~(at)~.net}",
        "{~##[at]~.de}",
    ),
    "ip": (
        "{§.§.§.§}",
        "{2^^^:^^^:^^^^:^^^^:^^:^^^^:^^^:^^^^}",
        "{2^^^:^^^::^^^^:^^^}",
    ),
    "card": (
        "{################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{####.####.####.####}",
    ),
    "phone": (
        "{+# (###) ###-####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{+## ### #######}",
        "{0## #### ####}",
    ),
    "secret": (
        "{AKIA" + "*" * 16 + "}",
        'token = "{' + "^" * 40 + '}"',
        "password={" + "^" * 18 + "}",
    ),
    None: (
        "20##",
        "#.#",
        "$##.##",
        "20##-0#-1#",
        "##:##",
        "#,###,###",
        "##%",
        "v#.##.#",
        "#####",
        "(19##)",
        "1###-2###",
    ),
}
_FILLERS = {
    "#": lambda rng: rng.choice(string.digits),
    "^": lambda rng: rng.choice("0123456789abcdef"),
    "*": lambda rng: rng.choice(string.ascii_uppercase + "234567"),
    "~": lambda rng: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))),
    "§": lambda rng: str(rng.randrange(256)),
}


class Span(NamedTuple):
    """A range of code points, end exclusive, containing PII of one of the ``KINDS``."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    spans = []
    for kind, pattern in _BASE_PATTERNS.items():
        if kind != "email" or "@" in text:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if _is_valid(kind, match[0])
            ]
    return sort_spans(spans)


def find_secret_spans(text: str) -> list[Span]:
    """Find credentials in common contexts. These spans are only used as training labels."""
    return [
        Span("secret", *match.span(match.lastindex)) for match in _SECRET.finditer(text)
    ]


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a tagged value is plausible for its kind. This is looser than the base validation."""
    digits = _extract_digits(value)
    if kind == "email":
        return bool(re.search(r"\w ?(@|\[at\]|\(at\)) ?\w", value))
    if kind == "ip":
        return _is_ip_address(value)
    if kind == "card":
        return _is_valid(kind, value)
    if kind == "phone":
        return 9 <= len(digits) <= 15 and not re.search(r"[^ +()./0-9-]", value)
    return (
        len(value) >= 12
        and " " not in value
        and (bool(digits) or value.startswith("AKIA"))
    )


def insert_synthetic_value(text: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic PII or a non-PII number at a word boundary of a PII-free text. Return the text and its spans."""
    kind = rng.choice(list(_FORMATS))
    value = "".join(
        _FILLERS[char](rng) if char in _FILLERS else char
        for char in rng.choice(_FORMATS[kind])
    )
    offset = text.find(" ", rng.randint(0, len(text))) + 1
    spans = (
        [Span(kind, offset + value.index("{"), offset + value.index("}") - 1)]
        if kind
        else []
    )
    separator = rng.choice((" ", " ", " ", ". ", ", ", "\n"))
    return text[:offset] + re.sub("[{}]", "", value) + separator + text[offset:], spans


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _extract_digits(value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value))
    except ValueError:
        return False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)
