"""Helpers for parsing JSON objects whose keys are not known in advance.

A value's *string representation* is a string's content, a number in its shortest form (``21.50``
is ``21.5``), ``true`` or ``false``, compact JSON for objects and arrays, and null for null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching iterative, regardless of string length.
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def payload_text(payload: ColumnOrName) -> Column:
    """Decode a UTF-8 payload, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(as_column(payload).cast("string"))


def entries(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of top-level keys to string values; null for other input.

    The map preserves key order and keeps all entries for duplicate keys.
    """
    return F.from_json(text, "map<string,string>")


def entry_shapes(text: ColumnOrName) -> Column:
    """Return an array of the ``entries`` values with strings emptied, for use with ``json_type``.

    ``"21"`` and ``21`` have the same string representation; emptying strings distinguishes them.
    """
    return F.map_values(entries(F.regexp_replace(text, STRING_LITERAL, '""')))


def json_type(shape: ColumnOrName) -> Column:
    """Return the JSON type name for an element of ``entry_shapes``."""
    shape = as_column(shape)
    return (
        F.when(shape.isNull(), "null")
        .when(shape == "", "string")
        .when(shape.startswith("{"), "object")
        .when(shape.startswith("["), "array")
        .when(shape.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _value_at_last_key(values: Column, keys: Column, key: str) -> Column:
    position_from_end = F.array_position(F.reverse(keys), key).cast("int")
    return F.get(values, F.size(keys) - position_from_end)


def last_entry(entry_map: ColumnOrName, key: str) -> Column:
    """Return the last value for ``key``, or null. A plain map lookup would return the first."""
    return _value_at_last_key(F.map_values(entry_map), F.map_keys(entry_map), key)


def last_entry_is_number(
    entry_map: ColumnOrName, shapes: ColumnOrName, key: str
) -> Column:
    """Check whether the last value for ``key`` is a JSON number.

    A number that overflows, such as ``1e400``, is the only shape that Spark puts in quotes.
    """
    return _value_at_last_key(as_column(shapes), F.map_keys(entry_map), key).rlike(
        r'^[-\d"]'
    )


def may_contain_text(text: ColumnOrName, target: str) -> Column:
    """Build a cheap prefilter that passes all JSON containing a value represented as ``target``.

    This avoids parsing payloads that can't match. A word appears either literally or with escape
    sequences; numbers and nested values have too many possible encodings to rule anything out.
    """
    if not target[:1].isalpha():
        return F.lit(True)
    text = as_column(text)
    return text.contains(target) | text.contains("\\")
