"""Extract typed values from an event's ``event_params`` array.

If a key occurs more than once, its maximum non-null value is used. Higher-order functions are
interpreted and slow, so they run only for the few events with duplicate keys. All other events
use a positional lookup that supports codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

VALUE_FIELDS = ("string_value", "int_value", "float_value", "double_value")

# Precedence of the numeric fields when an entry has several set. The event table and the
# session table use different orders.
FLOAT_FIRST = ("int_value", "float_value", "double_value")
DOUBLE_FIRST = ("int_value", "double_value", "float_value")

_HAS_DUPLICATE_KEYS_SQL = (
    "size(array_distinct(event_params.key)) < size(event_params.key)"
)


def has_duplicate_keys() -> Column:
    """Return whether any parameter key occurs more than once in the event."""
    return expr(_HAS_DUPLICATE_KEYS_SQL)


def string_param(key: str) -> Column:
    """Return the maximum ``string_value`` for ``key``, compared by code point."""
    return _largest(key, ["string_value"])


def int_param(key: str) -> Column:
    """Return the maximum ``int_value`` for ``key``."""
    return _largest(key, ["int_value"])


def number_param(key: str, fields: Sequence[str] = FLOAT_FIRST) -> Column:
    """Return the maximum numeric value for ``key``, coalescing ``fields`` within each entry."""
    return _largest(key, fields)


def _largest(key: str, fields: Sequence[str]) -> Column:
    def value_at(index: str) -> str:
        return (
            f"coalesce({', '.join(_param_field_sql(field, index) for field in fields)})"
        )

    key_sql = _to_sql_literal(key)
    single_value = value_at(f"int(array_position(event_params.key, {key_sql})) - 1")
    all_values = f"transform(event_params.key, (k, i) -> if(k = {key_sql}, {value_at('i')}, null))"
    return expr(
        f"if({_HAS_DUPLICATE_KEYS_SQL}, array_max({all_values}), {single_value})"
    )


def _param_field_sql(field: str, index: str) -> str:
    """Build the SQL that reads a value field from the entry at ``index``.

    Numeric fields use their full path so that nested column pruning can skip the strings, which
    make up most of the export.
    """
    if field == "string_value":
        return f"get(event_params, {index}).value.{field}"
    return f"get(event_params.value.{field}, {index})"


def _to_sql_literal(text: str) -> str:
    """Build a SQL string literal.

    Keys can come from the data, so text with anything but ASCII word characters is hex-encoded.
    """
    if re.fullmatch(r"\w*", text, re.ASCII):
        return f"'{text}'"
    return f"string(X'{text.encode().hex()}')"
