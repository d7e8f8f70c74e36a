"""SQL expression builders for strict JSON parsing of a string column.

`from_json` alone is too permissive for data quality checks: it coerces numbers to strings,
tolerates some syntax errors and ignores trailing content after the first value.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches everything after a string's opening quote, up to and including the closing quote.
STRING_TAIL_PATTERN = r"""(?:[^"\\]++|\\.)*+"?"""
# Prefix added to every string value and key. No other JSON value can start with it.
STRING_MARKER = "s"
STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken')"""
# Field names may contain Unicode escapes.
ESCAPED_LETTER_PATTERN = r"\\u00[4-7]"
# Randomized so that it does not collide with any key in the input.
SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_once(parse_expr: str) -> Column:
    """Wrap a parse expression in a generator so Spark does not inline it in downstream filters."""
    return F.expr(f"explode(array({parse_expr}))")


def parse_json_value(text: str, sql_type: str) -> str:
    """Parse `text` as `sql_type`, or return null unless it is one JSON value matching that type."""
    # The sentinel is the next key only if the text is a single value with no trailing content.
    wrapped = (
        f"""concat('{{"{SENTINEL}":{{"text":', {text}, ',"{SENTINEL}":null}}}}')"""
    )
    envelope_schema = f"{SENTINEL} map<string, {sql_type}>, broken string"
    is_valid = (
        f"e.broken IS NULL AND map_keys(e.{SENTINEL}) = array('text', '{SENTINEL}')"
    )
    parsed = f"from_json({wrapped}, '{envelope_schema}', {STRICT_OPTIONS})"
    return f"transform(array({parsed}), e -> if({is_valid}, e.{SENTINEL}['text'], NULL))[0]"


def parse_json_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse `text` as a struct of `fields`, or return null unless it is exactly one JSON object.

    Missing fields and fields of the wrong JSON type are null. Type checking needs a slower parse
    via `mark_strings`, so it is only a fallback for when the direct parse fails or might have
    coerced a non-string value to a string.
    """
    string_fields = [name for name, sql_type in fields.items() if sql_type == "string"]
    initials = "".join(name[0] for name in string_fields)
    unquoted_pattern = (
        rf""""(?=[{initials}])(?:{"|".join(string_fields)})"\s*+:\s*+[^"n]"""
    )
    needs_type_check = f"{text} RLIKE r'{unquoted_pattern}' OR {text} RLIKE r'{ESCAPED_LETTER_PATTERN}'"
    fast_path = parse_json_value(text, _struct_type(fields))
    raw = parse_json_value(
        mark_strings(text),
        _struct_type({STRING_MARKER + name: "string" for name in fields}),
    )
    typed_fields = ", ".join(
        f"{cast_raw_value(f'o.{STRING_MARKER}{name}', t)} AS {name}"
        for name, t in fields.items()
    )
    slow_path = (
        f"transform(array({raw}), o -> if(o IS NULL, NULL, struct({typed_fields})))[0]"
    )
    return f"coalesce(if({needs_type_check}, NULL, {fast_path}), {slow_path})"


def mark_strings(text: str) -> str:
    """Prefix every string value and key in the JSON text with `STRING_MARKER`.

    Parsing the result's members as SQL strings gives "raw values": a JSON string becomes the marker
    plus its decoded content, and any other value stays as its marked JSON text. Unlike VARIANT, raw
    values allow duplicate keys.
    """
    return (
        f"""regexp_replace({text}, r'"({STRING_TAIL_PATTERN})', '"{STRING_MARKER}$1')"""
    )


def raw_to_text(raw: str) -> str:
    """Strip the markers, returning a raw string's content or any other raw value's JSON text."""
    unmarked = (
        f"""regexp_replace({raw}, r'"{STRING_MARKER}({STRING_TAIL_PATTERN})', '"$1')"""
    )
    return f"if(startswith({raw}, '{STRING_MARKER}'), substr({raw}, 2), {unmarked})"


def json_type_of(raw: str) -> str:
    """Infer a raw value's type: string, struct, array, boolean, long or double. Null stays null."""
    return f"""CASE left({raw}, 1)
        WHEN '{STRING_MARKER}' THEN 'string' WHEN '{{' THEN 'struct' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        ELSE nvl2(try_cast({raw} AS bigint), 'long', nvl2({raw}, 'double', NULL)) END"""


def members(raw: str) -> str:
    """Parse an object into a map of keys to raw values, keeping the last value of a duplicate key.

    The result is null unless the input is exactly one JSON object.
    """
    is_last = "NOT array_contains(slice(map_keys(m), i + 2, size(m)), entry.key)"
    deduplicated = f"""if(size(array_distinct(map_keys(m))) = size(m), map_entries(m),
        filter(map_entries(m), (entry, i) -> {is_last}))"""
    entries = (
        f"transform({deduplicated}, entry -> struct(substr(entry.key, 2), entry.value))"
    )
    parsed = parse_json_value(raw, "map<string, string>")
    return f"transform(array({parsed}), m -> map_from_entries({entries}))[0]"


def array_elements(raw: str) -> str:
    """Return an array's elements as raw values, or null if the input is not an array."""
    return f"if(startswith({raw}, '['), from_json({raw}, 'array<string>'), NULL)"


def cast_raw_value(raw: str, sql_type: str) -> str:
    """Cast a raw value to a scalar or an array of structs, or to null on a JSON type mismatch."""
    if sql_type == "string":
        return f"if(startswith({raw}, '{STRING_MARKER}'), substr({raw}, 2), NULL)"
    if sql_type == "boolean":
        return f"CASE {raw} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if sql_type.startswith("array<"):
        element = (
            f"from_json({raw_to_text('one')}, '{sql_type.removeprefix('array<')[:-1]}')"
        )
        return f"transform({array_elements(raw)}, one -> if(startswith(one, '{{'), {element}, NULL))"
    # A number that overflows a double is serialized as "Infinity", including the quotes.
    return f"""try_cast(btrim({raw}, '"') AS {sql_type})"""


def _struct_type(fields: Mapping[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in fields.items())}>"
