"""SQL expressions that parse JSON objects into a declared schema, matching keys case-insensitively.

Spark's JSON reader is case-sensitive, but the feeds mix ``firstName``, ``firstname`` and
``FIRSTNAME``. Each object is therefore parsed as a map of strings, one nesting level at a time.
The expressions are SQL strings so that both catalog views and DataFrames can use them.
"""

from __future__ import annotations

from tillhouse.functions.parsing import DECIMAL_CHARS_PATTERN
from tillhouse.model import Fields

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_line(line: str) -> str:
    """Parse a line into an array of one map, or an empty array if it is not a single JSON object.

    Spark stops parsing after the first value. Wrapping the line in a JSON array, followed by a
    sentinel element, forces a full parse so that trailing content is detected. The sentinel holds
    a hash of the line, so a line that closes the array itself cannot spoof it.
    """
    sentinel = f"string(xxhash64({line}))"
    wrapped_json = f"""'[' || {line} || ',{{"' || {sentinel} || '":0}}]'"""
    parsed = f"from_json({wrapped_json}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"get(found, 0) IS NOT NULL AND array_contains(map_keys(get(found, 1)), {sentinel})"
    validated = f"filter(array({parsed}), found -> {is_valid})"
    return f"transform({validated}, found -> found[0])"


def maps_to_structs(maps: str, fields: Fields) -> str:
    """Convert an array of maps to an array of structs, keeping the first of any duplicate keys."""
    normalized = (
        f"transform({maps}, entries -> named_struct("
        "'names', transform(map_keys(entries), name -> lower(name)), 'texts', map_values(entries)))"
    )
    struct_fields = ", ".join(
        f"'{name}', {_cast_value(_get_field_text(name), data_type)}"
        for name, data_type in fields.items()
    )
    return f"transform({normalized}, object -> if(object.names IS NULL, NULL, named_struct({struct_fields})))"


def _get_field_text(name: str) -> str:
    return f"get(object.texts, int(array_position(object.names, '{name}')) - 1)"


def _cast_value(text: str, data_type: str | Fields) -> str:
    if not isinstance(data_type, str):
        return (
            maps_to_structs(
                f"array(from_json({text}, 'map<string,string>'))", data_type
            )
            + "[0]"
        )
    if data_type == "string":
        return text
    if data_type.startswith("array"):
        return f"from_json({text}, '{data_type}')"
    if data_type == "double":
        return f"if({text} RLIKE r'{DECIMAL_CHARS_PATTERN}', try_cast({text} AS double), NULL)"
    return f"try_cast({text} AS {data_type})"
