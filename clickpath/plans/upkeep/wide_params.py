"""A wide event table whose schema evolves with the parameter keys sent by tracking tags."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    nullif,
    size,
    to_json,
    when,
)

from clickpath.functions.params import (
    VALUE_FIELDS,
    int_param,
    number_param,
    has_duplicate_keys,
    string_param,
)
from clickpath.functions.times import local_date
from clickpath.plans.upkeep.loads import (
    iter_cumulative_exports,
    filter_unloaded_shards,
    merge_loaded_shards,
)
from clickpath.schemas import SchemaError
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_export
from clickpath.sources.scratch import resolve_output_folder
from clickpath.sources.tables import Table

# A table with more columns than this is unusable, so a load over the limit fails before writing.
RUNAWAY_KEYS = 10_000

_PARAM_EXTRACTORS = {
    "string": string_param,
    "bigint": int_param,
    "double": number_param,
}


def params_wide_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    publish_after: Sequence[date] = (),
) -> DataFrame:
    """Load all events into a table with a typed ``param_`` column per key, evolving its schema.

    A key's column name and type are fixed when it is first seen; older files are not rewritten and
    return null for it. Keys with no values yet default to string. To avoid data loss,
    ``other_params`` stores as JSON the entries that no column fully represents: those with a null
    or duplicate key, or a mismatched value type. The load fails if the number of keys exceeds
    ``RUNAWAY_KEYS``, for example when a faulty tag generates unbounded keys.
    """
    table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/events_wide", ["shard_date"]
    )
    for export in iter_cumulative_exports(read_export(spark, data_dir), publish_after):
        load_wide_table(table, export, shop)
    return table.read()


def load_wide_table(table: Table, export: DataFrame, shop: Shop) -> None:
    """Append the unloaded shards. The table metadata maps each key to its column name and type."""
    unloaded = filter_unloaded_shards(export, table)
    shards = [day for (day,) in unloaded.select("shard_date").distinct().collect()]
    if table.exists and not shards:
        return
    columns = dict(table.notes.get("columns", {}))
    for key, dtype in _discover_new_keys(unloaded, list(columns)):
        columns[key] = (
            _make_unique_column_name(key, {name for name, _ in columns.values()}),
            dtype,
        )
    wide_df = unloaded.select(
        "shard_date",
        local_date(col("event_timestamp"), shop).alias("date_ist"),
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        *(
            _PARAM_EXTRACTORS[dtype](key).alias(name)
            for key, (name, dtype) in columns.items()
        ),
        _unmapped_params_json(
            {key: dtype for key, (_, dtype) in columns.items()}
        ).alias("other_params"),
    )
    table.append(wide_df, columns=columns, shards=merge_loaded_shards(table, shards))


def _discover_new_keys(export: DataFrame, known: list[str]) -> list[tuple[str, str]]:
    """Return the parameter keys that have no column yet, with their inferred data types."""
    entries = export.select(inline("event_params")).select("key", "value.*")
    string_count = F.count("string_value")
    numeric_count = F.count(coalesce("int_value", "float_value", "double_value"))
    float_count = F.count(coalesce("float_value", "double_value"))
    is_string = (string_count > numeric_count) | (numeric_count == 0)
    dtype = (
        when(is_string, "string").when(float_count > 0, "double").otherwise("bigint")
    )
    new_keys = (
        entries.filter(col("key").isNotNull() & ~col("key").isin(known))
        .groupBy("key")
        .agg(dtype.alias("kind"))
        .take(RUNAWAY_KEYS + 1)
    )
    if len(known) + len(new_keys) > RUNAWAY_KEYS:
        raise SchemaError(
            f"over {RUNAWAY_KEYS} parameter keys; see param_profile for their source"
        )
    return sorted(map(tuple, new_keys))


def _make_unique_column_name(key: str, used_names: set[str]) -> str:
    """Return a column name, with a numeric suffix if the key was normalized or the name is in use.

    Spark column names are case-insensitive, so keys differing only in case would otherwise collide.
    """
    base_name = "param_" + re.sub(r"[^a-z0-9]+", "_", key.lower())
    is_unchanged = base_name == f"param_{key}"
    candidates = (f"{base_name}_{suffix}" for suffix in count(2))
    return (
        base_name
        if is_unchanged and base_name not in used_names
        else next(n for n in candidates if n not in used_names)
    )


def _unmapped_params_json(key_types: dict[str, str]) -> Column:
    """Serialize to JSON the entries with a duplicate key or a value that no column captures."""
    keys = col("event_params.key")

    def has_unmapped_value(entry: Column) -> Column:
        string_flag, int_flag, *float_flags = (
            entry["value"][field].isNotNull().cast("int") for field in VALUE_FIELDS
        )

        def has_type(dtype: str) -> Column:
            return entry["key"].isin(
                [key for key, key_type in key_types.items() if key_type == dtype]
            )

        mapped_count = (
            when(has_type("string"), string_flag)
            .when(has_type("bigint"), int_flag)
            .when(has_type("double"), greatest(int_flag, *float_flags))
            .otherwise(0)
        )
        return string_flag + int_flag + sum(float_flags) > mapped_count

    def is_duplicate(entry: Column) -> Column:
        return size(array_remove(keys, entry["key"])) < size(keys) - 1

    entries = when(
        has_duplicate_keys(),
        F.filter("event_params", lambda p: has_unmapped_value(p) | is_duplicate(p)),
    ).otherwise(F.filter("event_params", has_unmapped_value))
    return nullif(to_json(entries), lit("[]"))
