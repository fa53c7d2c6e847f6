"""Strict parsing of JSON string columns.

Spark's JSON functions stop after the first value and allow single quotes, so a payload with trailing
garbage would pass as valid. These expressions accept exactly one complete value, in a single parse.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName, as_column, bind_once

# Sentinel key marking the start and end of an envelope. It is random, so input cannot forge either marker.
_ENVELOPE_KEY = uuid.uuid4().hex

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MAX_VERBATIM_DEPTH = 32


def _parse_enveloped(text: ColumnOrName, schema: str, allow_nan: bool) -> Column:
    # Allowing NaN also allows Infinity and INF, the only unquoted tokens with a capital I. Lowercase it to reject them.
    body = (
        F.replace(as_column(text), F.lit("I"), F.lit("i"))
        if allow_nan
        else as_column(text)
    )
    # Parse the envelope as a map to detect any keys injected by the input.
    envelope = F.concat(
        F.lit(f'{{"{_ENVELOPE_KEY}":{{"body":['),
        body,
        F.lit(f'],"{_ENVELOPE_KEY}":null}}}}'),
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "columnNameOfCorruptRecord": "error",
    }
    return F.from_json(
        envelope,
        f"`{_ENVELOPE_KEY}` map<string, array<{schema}>>, error string",
        options,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    has_expected_keys = F.map_keys(envelope[_ENVELOPE_KEY]) == F.array(
        F.lit("body"), F.lit(_ENVELOPE_KEY)
    )
    return (
        envelope["error"].isNull()
        & has_expected_keys
        & (F.array_size(envelope[_ENVELOPE_KEY]["body"]) == 1)
    )


def is_complete_json(text: ColumnOrName, allow_nan: bool = False) -> Column:
    """Check whether the text is exactly one complete JSON value of any type. Never returns null."""
    return F.coalesce(
        bind_once(_parse_enveloped(text, "string", allow_nan), _is_valid_envelope),
        F.lit(False),
    )


def is_json_null(text: ColumnOrName) -> Column:
    """Check whether the text is the JSON literal ``null``."""
    return as_column(text).rlike(r"\A[ \t\r\n]*null[ \t\r\n]*\z")


def parse_complete_json(
    text: ColumnOrName, schema: str, allow_nan: bool = False
) -> Column:
    """Parse JSON as the DDL type ``schema``; return null unless it is complete and matches the schema.

    ``allow_nan`` accepts an unquoted NaN. Use it only for numeric data, as it may change the case of strings.
    """
    parsed = _parse_enveloped(text, schema, allow_nan)
    return bind_once(
        parsed,
        lambda envelope: F.when(
            _is_valid_envelope(envelope), envelope[_ENVELOPE_KEY]["body"][0]
        ),
    )


def array_elements(text: ColumnOrName) -> Column:
    """Return the raw text of each element of a complete JSON array, or null for any other input.

    Spark's parser reserializes elements and rounds numbers, so it only validates the array and a regex
    extracts the elements. The parser's output is the fallback for nesting deeper than 32 levels.
    """
    nested_pattern = "(?!)"
    for _ in range(_MAX_VERBATIM_DEPTH):
        nested_pattern = rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}|{nested_pattern})*+[\]}}]'
    raw_elements = F.regexp_extract_all(
        text,
        F.lit(rf'\G\s*+[\[,]\s*+({nested_pattern}|{_STRING}|[^\s,\[\]{{}}"]++)'),
        1,
    )

    def select_raw_or_parsed(parsed: Column) -> Column:
        return bind_once(
            raw_elements,
            lambda raw: F.when(
                F.array_size(raw) == F.array_size(parsed), raw
            ).otherwise(parsed),
        )

    return bind_once(parse_complete_json(text, "array<string>"), select_raw_or_parsed)


def top_level_strings(text: ColumnOrName, *keys: str) -> Column:
    """Extract the given top-level keys of a JSON object into a struct. Missing or non-string values are null."""

    def string_or_null(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    def extract_strings(fields: Column) -> Column:
        return F.struct(*[string_or_null(fields[key]).alias(key) for key in keys])

    schema = ", ".join(f"`{key}`: variant" for key in keys)
    return bind_once(parse_complete_json(text, f"struct<{schema}>"), extract_strings)


def json_type_name(sql_type: ColumnOrName) -> Column:
    """Map a SQL type returned by ``schema_of_variant`` to its JSON type name."""
    sql_type = as_column(sql_type)
    return (
        F.when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
