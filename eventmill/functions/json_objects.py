"""Strict JSON parsing with built-in expressions.

Spark's JSON parsers stop after the first value and ignore trailing content. To accept only *one
complete* object, a sentinel field (``_seal``) holding the input's hash is inserted before the final
brace. The parser finds it at the top level only if that brace closes the first one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmill.functions.containers import bind

FINAL_BRACE = r"\}[ \t\r\n]*+\z"
# A value that may be a number with a fraction or an exponent; this can also match within a string.
MAYBE_FRACTION = r"[:,\[]\s*+-?\d++[.eE]"
# From the previous match, skip lossless tokens (strings, short integers), then capture a number.
NEXT_LOSSY_NUMBER = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_json_strict(raw: Column, *fields: str) -> Column:
    """Parse ``raw`` (text or bytes) into a struct of ``fields``; check with ``is_valid_parse``."""
    text = raw.cast("string")
    separator = F.when(text.contains(":"), ",").otherwise("")
    suffix = F.concat(separator, F.lit('"_seal":"'), _seal(raw), F.lit('"}'))
    text_with_sentinel = F.when(
        F.is_valid_utf8(text), F.regexp_replace(text, FINAL_BRACE, suffix)
    )
    schema = ", ".join([*fields, "_seal string", "_error string"])
    return F.from_json(text_with_sentinel, schema, STRICT_OPTIONS)


def is_valid_parse(parsed: Column, raw: Column) -> Column:
    """Check that ``parse_json_strict`` parsed one complete UTF-8 object matching the schema."""
    return parsed["_error"].isNull() & parsed["_seal"].eqNullSafe(_seal(raw))


def is_json_object(raw: Column) -> Column:
    """Check that ``raw`` is one complete JSON object in UTF-8."""
    return bind(parse_json_strict(raw), lambda parsed: is_valid_parse(parsed, raw))


def quote_numbers(raw: Column) -> Column:
    """Quote floats and long integers in ``raw`` with markers; return null for invalid UTF-8.

    The parser would otherwise reformat these numbers and reject very long ones.
    """
    text, (prefix, suffix) = raw.cast("string"), _number_markers(raw)
    replacement = F.concat(F.lit('$1"'), prefix, F.lit("$2"), suffix, F.lit('"'))
    return F.when(
        F.is_valid_utf8(text), F.regexp_replace(text, NEXT_LOSSY_NUMBER, replacement)
    )


def restore_numbers(value: Column, raw: Column) -> Column:
    """Restore the original number literals in a string parsed from ``quote_numbers(raw)``."""
    prefix, suffix = _number_markers(raw)
    for marker in (
        F.concat(F.lit('"'), prefix),
        F.concat(suffix, F.lit('"')),
        prefix,
        suffix,
    ):
        value = F.replace(value, marker)
    return value


def stored_type(value: Column) -> Column:
    """Return the top-level type of a variant, such as BIGINT or OBJECT.

    ``schema_of_variant`` alone would recurse into it, and deep nesting can overflow the stack.
    """
    return (
        F.when(
            F.try_variant_get(value, "$", "map<string, variant>").isNotNull(), "OBJECT"
        )
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def json_type(variant_type: Column) -> Column:
    """Map a ``stored_type`` result to its JSON type name."""
    type_name = F.lower(variant_type)
    return (
        F.when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .when(type_name == "void", "null")
        .when(type_name.isNotNull(), "number")
    )


def _seal(raw: Column) -> Column:
    return F.xxhash64(raw).cast("string")


def _number_markers(raw: Column) -> tuple[Column, Column]:
    return F.format_string("<%s<", _seal(raw)), F.format_string(">%s>", _seal(raw))
