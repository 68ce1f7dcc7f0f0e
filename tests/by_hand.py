"""Pure Python, record-at-a-time reference implementations to test the library against."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime

from knockwatch.schemas import RECORD_FIELDS, RECORD_TYPES
from tests.support import datetime_to_ms


def parse_instant_ms(text: str | None) -> int | None:
    parts = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?Z",
        text or "",
        re.ASCII,
    )
    if not parts:
        return None
    try:
        parsed = datetime(*map(int, parts.groups()[:6]), tzinfo=UTC)
    except ValueError:
        return None
    return datetime_to_ms(parsed) + int((parts[7] or "").ljust(3, "0")[:3])


def events(rows: list[dict]) -> list[dict]:
    """Return the valid events in ``rows`` in arrival order, with their event time as ``ms``."""
    complete = [
        row | {"ms": parse_instant_ms(row["timestamp"])}
        for row in rows
        if None not in map(row.get, RECORD_FIELDS)
    ]
    return sorted(
        (row for row in complete if row["ms"] is not None and row["ms"] >= 0),
        key=lambda row: row["seq"],
    )


def simulate_published_windows(
    ordered_events: list[dict], size_ms: int = 10_000, grace: int = 5
) -> list[tuple]:
    """Replay events, tracking stream time per shard, and emit each window as soon as it closes."""
    stream_times = defaultdict(int)
    open_windows = {}
    output = []
    for event in ordered_events:
        shard, start = event["shard"], event["ms"] - event["ms"] % size_ms
        stream_times[shard] = max(stream_times[shard], event["ms"])
        if start + size_ms + grace > stream_times[shard]:
            key = (shard, event["username"], start)
            total = (
                open_windows.get(key, {}).get("loginattempt", 0) + event["loginattempt"]
            )
            open_windows[key] = {name: event[name] for name in RECORD_FIELDS} | {
                "loginattempt": total
            }
        for key in [
            key
            for key in open_windows
            if key[0] == shard and key[2] + size_ms + grace <= stream_times[shard]
        ]:
            output.append((*key, json_text(open_windows.pop(key))))
    return output


def json_text(value, separators=(", ", ": ")) -> str:
    text = json.dumps(value, ensure_ascii=False, separators=separators)
    return re.sub(
        r"\\\\|\\u(....)",
        lambda escape: f"\\u{escape[1].upper()}" if escape[1] else escape[0],
        text,
    )


def encode_varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def build_frame(schema_id: int, *values: str | int) -> bytes:
    values = [value if isinstance(value, int) else value.encode() for value in values]
    fields = [
        (
            encode_varint(value)
            if isinstance(value, int)
            else encode_varint(len(value)) + value
        )
        for value in values
    ]
    return b"\0" + schema_id.to_bytes(4) + b"".join(fields)


def avro_schema(fields: dict) -> str:
    avro_fields = [
        {"name": name, "type": field_type} for name, field_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Login", "fields": avro_fields})


def decode(frame: bytes | None, registry: dict[int, str]) -> dict:
    """Decode one frame into its ``status``, ``schema_id`` and record fields."""
    result = {"status": "ok", "schema_id": None} | dict.fromkeys(RECORD_FIELDS)
    if frame is None:
        return result | {"status": "no_value"}
    if len(frame) < 5 or frame[0]:
        return result | {"status": "bad_header"}
    result["schema_id"] = int.from_bytes(frame[1:5])
    if result["schema_id"] not in registry:
        return result | {"status": "unknown_schema"}
    fields = {
        field["name"]: field["type"]
        for field in json.loads(registry[result["schema_id"]]).get("fields", [])
    }
    if not RECORD_TYPES.items() <= fields.items() or any(
        field_type not in ("string", "int") for field_type in fields.values()
    ):
        return result | {"status": "unusable_schema"}
    body = list(frame[5:])
    try:
        values = {
            name: _read_string(body) if field_type == "string" else _read_int(body)
            for name, field_type in fields.items()
        }
    except (IndexError, ValueError):
        return result | {"status": "bad_body"}
    return result | {name: values[name] for name in RECORD_FIELDS}


def find_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted(
            (component_by_node[left], component_by_node[right]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def _read_int(body: list[int]) -> int:
    zigzag = 0
    for shift in range(0, 35, 7):
        byte = body.pop(0)
        zigzag += (byte % 128) << shift
        if byte < 128 and zigzag < 2**32:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("beyond 32 bits")


def _read_string(body: list[int]) -> str:
    length = _read_int(body)
    if length < 0:
        raise ValueError("negative length")
    return bytes(body.pop(0) for _ in range(length)).decode()
