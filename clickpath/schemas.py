"""Schemas of the input and model tables, and validation at table boundaries.

A ``Schema`` is an ordered mapping of column names to Spark SQL type names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

Schema = Mapping[str, str]

NESTED_COLUMNS = {
    "event_params": "array<struct<key:string,value:struct<"
    "string_value:string,int_value:bigint,float_value:double,double_value:double>>>",
    "items": "array<struct<item_id:string,item_name:string,item_variant:string,"
    "item_category:string,price:double,quantity:bigint>>",
    "ecommerce": "struct<transaction_id:string,purchase_revenue:double,"
    "shipping_value:double,total_item_quantity:bigint>",
    "device": "struct<category:string,operating_system:string,browser:string,"
    "web_info:struct<browser:string>>",
    "geo": "struct<country:string,region:string,city:string>",
    "traffic_source": "struct<name:string,medium:string,source:string>",
    "session_traffic_source_last_click": "struct<manual_campaign:struct<"
    "source:string,medium:string,campaign_name:string,campaign_id:string>>",
    "collected_traffic_source": "struct<manual_source:string,manual_medium:string,"
    "manual_campaign_name:string,manual_campaign_id:string>",
}

SHARD = {
    "event_timestamp": "bigint",
    "event_name": "string",
    "user_pseudo_id": "string",
    "login_id": "string",
    "user_first_touch_timestamp": "bigint",
    "event_value_in_usd": "double",
    **NESTED_COLUMNS,
}

EXPORT = {**SHARD, "shard_date": "date"}

EVENTS = {
    "date_ist": "date",
    "user_id": "string",
    "user_first_touch_timestamp": "bigint",
    "event": "string",
    "event_ts": "bigint",
    "event_value_in_usd": "double",
    "ga_session_id": "bigint",
    "ecomm_totalvalue": "double",
    "value": "double",
    "ga_session_number": "bigint",
    "page_location": "string",
    "ecomm_prodid": "string",
    "currency": "string",
    "page_path": "string",
    "page_referrer": "string",
    "ignore_referrer": "string",
    "page_title": "string",
    "ecomm_pagetype": "string",
    "engagement_time_msec": "bigint",
    **NESTED_COLUMNS,
    "page_type": "string",
    "external_page_referral": "boolean",
    "event_counter": "bigint",
}

PAGE_PATH = {
    "user_id": "string",
    "date_ist": "date",
    "ga_session_id": "bigint",
    "event": "string",
    "event_ts": "bigint",
    "event_counter": "bigint",
    "page_type": "string",
    "page_location": "string",
    "variant_id": "string",
    "page_location_og": "string",
    "page_referrer": "string",
    "variant_id_page_referrer": "string",
    "page_referrer_og": "string",
    "prev_page": "string",
    "next_page": "string",
    "new_page": "int",
    "landing_page": "int",
    "exit_page": "int",
}

MAPPED_EVENTS = {
    "user_id": "string",
    "ga_session_id": "bigint",
    "event_ts": "bigint",
    "event": "string",
    "page_type": "string",
    "page_location": "string",
    "page_referrer": "string",
    "event_counter": "bigint",
    "page_num": "bigint",
    "date_ist": "date",
    "first_event": "string",
    "first_event_ts": "bigint",
    "first_page_ref": "string",
    "new_page": "int",
    "landing_page": "int",
    "last_event_ts": "bigint",
    "next_page_location": "string",
    "exit_page": "int",
}

PAGE_VISITS = {
    "date_ist": "date",
    "user_id": "string",
    "ga_session_id": "bigint",
    "event": "string",
    "event_counter": "bigint",
    "page_load_ts": "bigint",
    "page_type": "string",
    "page_location": "string",
    "page_referrer": "string",
    "unique_page_num": "bigint",
    "next_page_location": "string",
    "last_event_ts": "bigint",
    "new_page": "int",
    "landing_page": "int",
    "exit_page": "int",
}

SESSIONS = {
    "user_id": "string",
    "ga_session_id": "bigint",
    "event_counter": "bigint",
    "event": "string",
    "session_type": "string",
    "landing_page": "string",
    "session_start_ts": "bigint",
    "date_ist": "date",
    "device_category": "string",
    "device_web_info_browser": "string",
    "country": "string",
    "city": "string",
    "region": "string",
    "traffic_source": "string",
    "traffic_medium": "string",
    "traffic_name": "string",
    "ep_source": "string",
    "ep_medium": "string",
    "ep_campaign": "string",
    "ep_campaign_id": "string",
    "session_end_ts": "bigint",
    "session_with_item_view": "int",
    "session_with_purchase": "int",
    "purchase_value": "double",
    "session_with_adds_to_cart": "int",
    "add_to_cart_value": "double",
    "session_with_checkouts": "int",
    "checkout_value": "double",
    "session_duration_micros": "bigint",
}

USERS = {
    "first_touch_ts": "bigint",
    "first_visit_event_flag": "int",
    "user_id": "string",
    "ga_session_id": "bigint",
    "traffic_source": "string",
    "traffic_medium": "string",
    "traffic_name": "string",
    "device_category": "string",
}

CATALOG = {
    "variant_id": "bigint",
    "product_id": "bigint",
    "handle": "string",
    "product_title": "string",
    "variant_title": "string",
    "category": "string",
    "list_price": "double",
}

CHANNEL_RULES = {
    "rule_id": "bigint",
    "priority": "int",
    "source_text": "string",
    "medium_text": "string",
    "whole_value": "boolean",
    "channel": "string",
}

ERASURE_REQUESTS = {"login_id": "string"}

# A session ID is unique only per user.
SESSION_KEY = ["user_id", "ga_session_id"]


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


def to_struct_type(schema: Schema) -> StructType:
    """Convert a schema mapping to a ``StructType``. Requires an active Spark session."""
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )


def subset(schema: Schema, columns: Iterable[str]) -> Schema:
    """Return a schema containing only the given columns."""
    return {name: schema[name] for name in columns}


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the schema's columns from ``df``, or raise a ``SchemaError`` listing all mismatches.

    Extra columns and extra struct fields are allowed, since exports gain fields
    over time.
    """
    mismatches = list(_find_schema_mismatches(df.schema, to_struct_type(schema), ""))
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*schema)


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual != expected:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
