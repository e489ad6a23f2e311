"""Compact serialization of nested columns to reduce shuffle size.

A shuffled row uses eight bytes for every field of every array element, even if null, plus offsets
that compress poorly. As JSON with ordinal field names and no nulls, events are about half the size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickpath.functions.values import any_of

# JSON replaces invalid UTF-8 with this character. Rows containing it also keep the original values.
_REPLACEMENT_CHAR = "�"
_JSON_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}

# JSON escapes all control characters, so they are safe to use as codes for frequent substrings.
_CONTROL_CHARS = [chr(code) for code in range(1, 32)]
# Separators between key-value array entries, and between a key and its string or integer value.
_JSON_FRAGMENTS = ['}},{"0":"', '","1":{"0":"', '","1":{"1":']


class CompactColumns:
    """Losslessly serializes array and struct columns, skipping types that JSON might alter.

    ``common_keys`` maps key-value array columns to the keys that are worth dictionary-encoding.
    """

    def __init__(
        self,
        schema: StructType,
        column_names: Iterable[str],
        common_keys: Mapping[str, Sequence[str]] | None = None,
    ):
        types = {name: schema[name].dataType.toNullable() for name in column_names}
        self._types = {
            name: dtype for name, dtype in types.items() if _is_json_safe(dtype)
        }
        self._abbreviations = {
            name: list(zip([*_JSON_FRAGMENTS, *keys], _CONTROL_CHARS, strict=False))
            for name, keys in (common_keys or {}).items()
        }

    def pack(self, df: DataFrame) -> DataFrame:
        """Serialize the configured columns to compact strings."""

        def serialize(name: str, dtype: DataType) -> Column:
            text = to_json(col(name).cast(_with_ordinal_field_names(dtype)))
            for fragment, code in self._abbreviations.get(name, []):
                text = replace(text, lit(fragment), lit(code))
            return text

        serialized = {
            name: serialize(name, dtype) for name, dtype in self._types.items()
        }
        packed = df.withColumns({"_verbatim": struct(*self._types), **serialized})
        is_lossy = any_of(col(name).contains(_REPLACEMENT_CHAR) for name in serialized)
        return packed.withColumn("_verbatim", when(is_lossy, col("_verbatim")))

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the columns serialized by ``pack`` to their original values."""

        def deserialize(name: str, dtype: DataType) -> Column:
            text = col(name)
            for fragment, code in reversed(self._abbreviations.get(name, [])):
                text = replace(text, lit(code), lit(fragment))
            parsed = from_json(
                text, _with_ordinal_field_names(dtype), _JSON_READ_OPTIONS
            ).cast(dtype)
            return coalesce(col("_verbatim")[name], parsed)

        columns = {
            name: deserialize(name, dtype) for name, dtype in self._types.items()
        }
        return df.withColumns(columns).drop("_verbatim")


def is_packed(df: DataFrame) -> bool:
    """Return whether the DataFrame was produced by ``CompactColumns.pack``."""
    return "_verbatim" in df.columns


def _is_json_safe(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_json_safe(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_json_safe(dtype.elementType)
    return dtype in (StringType(), LongType(), DoubleType())


def _with_ordinal_field_names(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(str(i), _with_ordinal_field_names(f.dataType))
                for i, f in enumerate(dtype)
            ]
        )
    return (
        ArrayType(_with_ordinal_field_names(dtype.elementType))
        if isinstance(dtype, ArrayType)
        else dtype
    )
