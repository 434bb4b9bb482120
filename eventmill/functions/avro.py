"""Schema-tagged Avro event messages: byte 0, a four-byte big-endian schema id, the binary body.

Schema 1 is ``event_id``, ``user_id``, ``event_type`` (enum), ``timestamp`` and ``metadata``.
Schema 2 adds ``app_version``. Encoding and all header work are built-in expressions; only the walk
through a body needs Python (see ``avro_body``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES, metadata_or_empty
from eventmill.functions import avro_body
from eventmill.functions.containers import has_duplicates, map_from_arrays_last_wins

SCHEMA_ID_V1 = 1
SCHEMA_ID_V2 = 2
KNOWN_SCHEMA_IDS = (SCHEMA_ID_V1, SCHEMA_ID_V2)

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5
END_OF_MAP = b"\x00"


def has_magic_byte(payload: Column) -> Column:
    """True if ``payload`` starts like an Avro message, which JSON text never does."""
    return F.substring(payload, 1, 1).eqNullSafe(F.lit(MAGIC_BYTE))


def schema_id(payload: Column) -> Column:
    """The schema id in the header; null if there is no complete header."""
    number = F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")
    return F.when(has_magic_byte(payload) & (F.length(payload) >= HEADER_BYTES), number)


def parse_raw_fields(payload: Column, schema: Column) -> Column:
    """The raw fields of a message of a known ``schema``. If that is null the body is not read."""
    body = F.when(schema.isNotNull(), F.substr(payload, F.lit(HEADER_BYTES + 1)))
    split = F.arrow_udf(avro_body.split_fields, avro_body.FIELDS)
    return split(body, schema.eqNullSafe(SCHEMA_ID_V2))


def to_validated_event(raw: Column) -> Column:
    """The event in a column of ``split_body`` fields; null unless the body was valid."""
    text = {
        name: raw[name].cast("string")
        for name in ("event_id", "user_id", "app_version")
    }
    keys = raw["keys"].cast("array<string>")
    values = raw["values"].cast("array<string>")
    metadata = F.when(has_duplicates(keys), map_from_arrays_last_wins(keys, values))
    event_type = F.get(F.lit(list(EVENT_TYPES)), raw["type_index"].try_cast("int"))
    # A separator is needed: two halves of a split character must not heal each other.
    all_text = F.concat_ws(" ", *text.values(), keys, values)
    return F.when(
        raw["complete"] & event_type.isNotNull() & F.is_valid_utf8(all_text),
        F.struct(
            text["event_id"].alias("event_id"),
            text["user_id"].alias("user_id"),
            event_type.alias("event_type"),
            raw["timestamp_ms"].alias("timestamp_ms"),
            metadata.otherwise(F.map_from_arrays(keys, values)).alias("metadata"),
            text["app_version"].alias("app_version"),
        ),
    )


def encode_event() -> Column:
    """The schema 1 message of a silver row that satisfies the event contract."""
    type_index = F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type")) - 1
    timestamp = F.col("timestamp_ms")
    zigzag = F.shiftleft(timestamp, 1).bitwiseXOR(F.shiftright(timestamp, 63))
    return F.concat(
        F.lit(MAGIC_BYTE + SCHEMA_ID_V1.to_bytes(4, "big")),
        _encode_string(F.col("event_id")),
        _encode_string(F.col("user_id")),
        _encode_varint(type_index * 2, max_bytes=1),
        _encode_varint(zigzag, avro_body.LONGEST_VARINT),
        _encode_map(metadata_or_empty()),
    )


def _encode_varint(zigzag: Column, max_bytes: int) -> Column:
    """Seven bits to a byte, lowest first, with the top bit set on all but the last byte."""
    if max_bytes == 1:
        return _encode_byte(zigzag)
    rest = F.shiftrightunsigned(zigzag, 7)
    continued = F.concat(
        _encode_byte(zigzag.bitwiseAND(0x7F) + 0x80),
        _encode_varint(rest, max_bytes - 1),
    )
    return F.when(rest == 0, _encode_byte(zigzag)).otherwise(continued)


def _encode_byte(value: Column) -> Column:
    return F.unhex(F.hex(value))


def _encode_size(size: Column) -> Column:
    return _encode_varint(size.cast("bigint") * 2, max_bytes=5)


def _encode_string(text: Column) -> Column:
    return F.concat(_encode_size(F.octet_length(text)), text.cast("binary"))


def _encode_map(mapping: Column) -> Column:
    """One block with the entries in key order, so equal maps give equal bytes."""
    block = F.aggregate(
        F.sort_array(F.map_entries(mapping)),
        _encode_size(F.size(mapping)),
        lambda done, entry: F.concat(
            done, _encode_string(entry["key"]), _encode_string(entry["value"])
        ),
    )
    return F.concat(
        F.when(F.size(mapping) > 0, block).otherwise(F.lit(b"")), F.lit(END_OF_MAP)
    )
