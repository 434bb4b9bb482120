"""Decode raw messages into events, in batch or streaming. Malformed payloads never fail a job.

Every decoder keeps its input columns and adds the silver columns and ``fault``, which is null
unless the payload could not be decoded. ``ingestion_timestamp`` is the broker's arrival time
rather than the wall clock, so that replays are deterministic.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions import avro
from eventmill.functions.containers import (
    bind,
    has_duplicates,
    map_from_arrays_last_wins,
    evaluate_once,
)
from eventmill.functions.json_objects import (
    MAYBE_FRACTION,
    is_valid_parse,
    is_json_object,
    parse_json_strict,
    stored_type,
    quote_numbers,
    restore_numbers,
)
from eventmill.functions.times import from_epoch_millis
from eventmill.session import configure

# The schema of a JSON event, as DDL fields.
JSON_FIELDS = (
    "event_id string",
    "user_id string",
    "event_type string",
    "timestamp bigint",
    "metadata map<string, string>",
)
TEXT_FIELDS = ("event_id", "user_id", "event_type")
DECODED_COLUMNS = (*TEXT_FIELDS, "timestamp_ms", "metadata", "fault")


def decode_json(messages: DataFrame) -> DataFrame:
    """Decode JSON payloads. The only fault is ``unreadable``: not one complete object in UTF-8.

    Unknown fields are dropped, and a type mismatch affects only its own field: a string field gets
    the value's JSON text, with number literals preserved, and any other field becomes null.
    """
    configure(messages.sparkSession)
    payload = F.col("payload")
    parsed = F.col("_parsed")
    event = F.col("_event")
    use_fast_path = is_valid_parse(parsed, payload) & ~payload.cast("string").rlike(
        MAYBE_FRACTION
    )
    strict_event = F.when(use_fast_path, parsed.dropFields("_seal", "_error"))
    parsed_df = messages.withColumn(
        "_parsed", parse_json_strict(payload, *JSON_FIELDS)
    ).select(
        *messages.columns,
        evaluate_once(strict_event.otherwise(_parse_fallback(payload))).alias("_event"),
    )
    metadata = event["metadata"]
    keys = F.map_keys(metadata)
    values = F.map_values(metadata)
    fields = {
        **{name: event[name] for name in TEXT_FIELDS},
        "timestamp_ms": event["timestamp"],
        "metadata": F.when(
            has_duplicates(keys), map_from_arrays_last_wins(keys, values)
        ).otherwise(metadata),
        "fault": F.when(event.isNull(), "unreadable"),
    }
    return _with_timestamps(parsed_df.withColumns(fields).drop("_event"))


def decode_avro(
    messages: DataFrame, schemas: Collection[int] = avro.KNOWN_SCHEMA_IDS
) -> DataFrame:
    """Decode Avro payloads with the given schema IDs, adding ``schema_id`` and ``app_version``.

    The fault is ``bad_header``, ``unknown_schema`` or ``bad_body``.
    """
    if not set(schemas).issubset(avro.KNOWN_SCHEMA_IDS):
        raise ValueError(
            f"only the schemas {avro.KNOWN_SCHEMA_IDS} can be decoded, not {schemas}"
        )
    payload = F.col("payload")
    schema_id = F.col("schema_id")
    is_known = schema_id.isin(*schemas)
    fault = (
        F.when(schema_id.isNull(), "bad_header")
        .when(~is_known, "unknown_schema")
        .when(F.col("event_id").isNull(), "bad_body")
    )
    tagged = messages.withColumn("schema_id", avro.schema_id(payload))
    decoded = (
        tagged.withColumn(
            "_fields", avro.parse_raw_fields(payload, F.when(is_known, schema_id))
        )
        .withColumn("_event", evaluate_once(avro.to_validated_event(F.col("_fields"))))
        .select(*tagged.columns, "_event.*")
    )
    return _with_timestamps(decoded.withColumn("fault", fault))


def decode_any(messages: DataFrame) -> DataFrame:
    """Decode each payload as Avro or JSON based on its first byte, adding ``wire_format``.

    Both decoders run on every message, so that the topic is read once. Each short-circuits on the
    other's format.
    """
    json_event = F.struct(*DECODED_COLUMNS).alias("_json")
    decoded = decode_avro(decode_json(messages).select(*messages.columns, json_event))
    is_avro = avro.has_magic_byte(F.col("payload"))
    cols = {
        name: F.when(is_avro, F.col(name)).otherwise(F.col("_json")[name])
        for name in DECODED_COLUMNS
    }
    wire_format = F.when(is_avro, "avro").otherwise("json")
    return _with_timestamps(
        decoded.withColumns({**cols, "wire_format": wire_format}).drop("_json")
    )


DECODERS = {"json": decode_json, "avro": decode_avro, "any": decode_any}


def _parse_fallback(payload: Column) -> Column:
    """Parse the few payloads the fast path cannot handle. Slower; returns null if unreadable."""

    def restore_event_numbers(event: Column) -> Column:
        text_fields = {
            name: restore_numbers(event[name], payload) for name in TEXT_FIELDS
        }
        metadata = F.transform_values(
            event["metadata"], lambda _, value: restore_numbers(value, payload)
        )
        for name, value in {**text_fields, "metadata": metadata}.items():
            event = event.withField(name, value)
        return event

    return bind(bind(quote_numbers(payload), _parse_lenient), restore_event_numbers)


def _parse_lenient(text: Column) -> Column:
    def get_field_type(field: str) -> Column:
        return stored_type(
            F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
        )

    # If a duplicate key's last value has the wrong type, the lenient parser keeps an earlier value.
    def nullify_mistyped_fields(event: Column) -> Column:
        timestamp = F.when(get_field_type("timestamp") == "BIGINT", event["timestamp"])
        metadata = F.when(get_field_type("metadata") == "OBJECT", event["metadata"])
        return event.withField("timestamp", timestamp).withField("metadata", metadata)

    parsed = F.from_json(text, ", ".join(JSON_FIELDS))
    return F.when(is_json_object(text), bind(parsed, nullify_mistyped_fields))


def _with_timestamps(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "ingestion_timestamp": F.col("broker_time"),
            "event_time": from_epoch_millis(F.col("timestamp_ms")),
        }
    )
