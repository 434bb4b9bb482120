"""Simple, unoptimised reference codecs used to verify the library's JSON and Avro implementations."""

import io
import json
from datetime import UTC, datetime, timedelta

EVENT_TYPES = ("click", "view", "purchase")
NULL_EVENT = dict.fromkeys(
    ("event_id", "user_id", "event_type", "timestamp_ms", "metadata")
)


def event_time(timestamp_ms):
    if timestamp_ms is None or timestamp_ms < 0:
        return None
    try:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=timestamp_ms)
    except OverflowError:
        return None


def read_json(payload):
    """Decode a JSON payload into an event dict, reporting any parse error in ``fault``."""

    def reject_constant(constant):
        raise ValueError(constant)

    def to_string(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    try:
        fields = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return {**NULL_EVENT, "fault": "unreadable"}
    timestamp = fields.get("timestamp")
    metadata = fields.get("metadata")
    return {
        **{
            name: to_string(fields.get(name))
            for name in ("event_id", "user_id", "event_type")
        },
        "timestamp_ms": (
            timestamp
            if type(timestamp) is int and -(2**63) <= timestamp < 2**63
            else None
        ),
        "metadata": (
            {k: to_string(v) for k, v in metadata.items()}
            if type(metadata) is dict
            else None
        ),
        "fault": None,
    }


def avro_long(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = b""
    while zigzag > 0x7F:
        encoded += bytes([zigzag & 0x7F | 0x80])
        zigzag >>= 7
    return encoded + bytes([zigzag])


def avro_string(text):
    raw = text if isinstance(text, bytes) else text.encode()
    return avro_long(len(raw)) + raw


def avro_block(entries, sized=False):
    body = b"".join(avro_string(key) + avro_string(value) for key, value in entries)
    if sized:
        return avro_long(-len(entries)) + avro_long(len(body)) + body
    return avro_long(len(entries)) + body


def write_avro(
    event_id, user_id, type_index, timestamp_ms, blocks=(), app_version=None
):
    """Encode an Avro message using schema 1, or schema 2 if ``app_version`` is given."""
    header = b"\x00" + (1 if app_version is None else 2).to_bytes(4, "big")
    fields = [
        *map(avro_string, (event_id, user_id)),
        *map(avro_long, (type_index, timestamp_ms)),
    ]
    app_version_bytes = b"" if app_version is None else avro_string(app_version)
    return b"".join([header, *fields, *blocks, b"\x00", app_version_bytes])


def read_avro(payload, schemas=(1, 2)):
    """Decode an Avro payload into an event dict with ``app_version``, reporting any error in ``fault``."""
    null_event = {**NULL_EVENT, "app_version": None}
    if payload is None or len(payload) < 5 or payload[0] != 0:
        return {**null_event, "fault": "bad_header"}
    schema_id = int.from_bytes(payload[1:5], "big")
    if schema_id not in schemas:
        return {**null_event, "fault": "unknown_schema"}
    try:
        return {**_read_body(io.BytesIO(payload[5:]), schema_id), "fault": None}
    except (ValueError, LookupError):
        return {**null_event, "fault": "bad_body"}


def read_payload(payload):
    if payload and payload[0] == 0:
        return {**read_avro(payload), "wire_format": "avro"}
    return {**read_json(payload), "wire_format": "json"}


def reasons(event):
    """Return the data contract violations for a decoded event."""
    if event["fault"]:
        return [event["fault"]]
    required_fields = ("event_id", "user_id", "event_type", "timestamp_ms")
    violations = [
        f"missing_{name.removesuffix('_ms')}"
        for name in required_fields
        if event[name] is None
    ]
    if event["event_type"] not in (*EVENT_TYPES, None):
        violations.append("invalid_event_type")
    if None in (event["metadata"] or {}).values():
        violations.append("null_metadata_value")
    return violations


def _read_body(body, schema_id):
    def read_long():
        zigzag = 0
        for byte_index in range(10):
            byte = body.read(1)[0]
            zigzag |= (byte & 0x7F) << 7 * byte_index
            if byte < 0x80:
                return (zigzag % 2**64 >> 1) ^ -(zigzag & 1)
        raise ValueError("endless number")

    def read_string():
        length = read_long()
        if not 0 <= length <= len(body.getvalue()) - body.tell():
            raise ValueError("impossible length")
        return body.read(length).decode()

    event = {"event_id": read_string(), "user_id": read_string()}
    event |= {
        "event_type": dict(enumerate(EVENT_TYPES))[read_long()],
        "timestamp_ms": read_long(),
        "metadata": {},
    }
    while count := read_long():
        if count < 0:
            read_long()
        event["metadata"].update(
            (read_string(), read_string()) for _ in range(abs(count))
        )
    event["app_version"] = read_string() if schema_id == 2 else None
    if body.read(1):
        raise ValueError("bytes left over")
    return event
