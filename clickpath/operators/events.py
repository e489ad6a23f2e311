"""Transform export rows into typed, numbered events and their line items."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    unix_date,
    xxhash64,
)

from clickpath import schemas
from clickpath.functions import urls
from clickpath.functions.channels import TRAFFIC_BASES, CampaignTags, get_campaign_tags
from clickpath.functions.params import (
    DOUBLE_FIRST,
    int_param,
    number_param,
    string_param,
)
from clickpath.functions.times import local_date
from clickpath.operators.compact import CompactColumns, is_packed
from clickpath.operators.ordering import OrderedGroups, Sort, apply_by_key
from clickpath.operators.scans import row_number
from clickpath.settings import Shop

# Event parameters extracted into event table columns of the same name.
PARAMETERS = (
    "ga_session_id",
    "ecomm_totalvalue",
    "value",
    "ga_session_number",
    "page_location",
    "ecomm_prodid",
    "currency",
    "page_path",
    "page_referrer",
    "ignore_referrer",
    "page_title",
    "ecomm_pagetype",
    "engagement_time_msec",
)

# Sort order for a visitor's events. Events sent in the same batch share a timestamp.
EVENT_ORDER = ["event_ts", "event", "ga_session_id", "page_location", "page_referrer"]

# Tiebreakers for events that are equal on ``EVENT_ORDER``. Every job uses the same order, so all
# tables agree on counters and on a session's first event. A job only needs the prefix up to the
# last column it outputs, so the columns used by the narrowest reports come first.
TIEBREAK_ORDER = [
    "ep_source",
    "ep_medium",
    "ep_campaign",
    "device_category",
    "country",
    "region",
    "city",
    "traffic_source",
    "traffic_medium",
    "traffic_name",
    "device_web_info_browser",
    "ep_campaign_id",
    "other_tags",
    "device_browser",
    "ecomm_totalvalue",
    "value",
    "has_params",
    "items",
    "ecommerce",
]

# The traffic bases whose tags make up ``other_tags``.
_OTHER_BASES = [basis for basis in TRAFFIC_BASES if basis != "event_params"]

# Columns required by ``number_events``.
NUMBERING_COLUMNS = ["user_id", "date_ist", *EVENT_ORDER]

# Deduplication key: identifies an event across deliveries, even if it was enriched in between.
EVENT_KEY_COLUMNS = [
    "user_pseudo_id",
    "event_timestamp",
    "event_name",
    "ga_session_id",
    "page_location",
]
# The same key, using the column names of typed events.
TYPED_EVENT_KEY_COLUMNS = [
    "user_id",
    "event_ts",
    "event",
    "ga_session_id",
    "page_location",
]

# Approximate maximum rows per event table file; smaller files are used to keep all cores busy.
# Each task sorts one file's events, which take about 3 kB each in memory.
EVENTS_PER_FILE = 80_000
_MIN_EVENTS_PER_CORE = 20_000

# Event and page path columns that vary within a session, from least to most variable.
_VARIABLE_COLUMNS = [
    "ecommerce",
    "event_value_in_usd",
    "collected_traffic_source",
    "external_page_referral",
    "page_type",
    "items",
    "page_location",
    "page_referrer",
    "next_page",
    "landing_page",
    "exit_page",
    "new_page",
    "event",
    "event_params",
    "event_counter",
    "event_ts",
]

_PARAMETER_READERS = {
    "bigint": int_param,
    "double": number_param,
    "string": string_param,
}


def build_typed_events(export: DataFrame, shop: Shop) -> DataFrame:
    """Return tracked events with every event table column except ``event_counter``.

    This is a single filter and projection, so it also works on streams, and unused columns are
    pruned. Despite its established name, ``external_page_referral`` is true when the referrer
    is the shop itself.
    """
    tracked = export.filter(col("event_name").isin(*shop.tracked_events))
    events = tracked.select(
        local_date(col("event_timestamp"), shop).alias("date_ist"),
        col("user_pseudo_id").alias("user_id"),
        "user_first_touch_timestamp",
        col("event_name").alias("event"),
        col("event_timestamp").alias("event_ts"),
        "event_value_in_usd",
        *_parameter_columns(),
        *schemas.NESTED_COLUMNS,
        "shard_date",
    )
    return events.withColumns(
        {
            "page_type": urls.page_type(col("page_location"), shop),
            "external_page_referral": urls.is_own_referrer(col("page_referrer"), shop),
        }
    )


def _parameter_columns() -> list[Column]:
    return [
        _PARAMETER_READERS[schemas.EVENTS[key]](key).alias(key) for key in PARAMETERS
    ]


def tiebreak_order_through(*names: str) -> list[str]:
    """Return the shortest prefix of ``TIEBREAK_ORDER`` covering the tiebreakers in ``names``."""
    positions = [
        TIEBREAK_ORDER.index(name) + 1 for name in names if name in TIEBREAK_ORDER
    ]
    return TIEBREAK_ORDER[: max(positions, default=0)]


def tiebreak_columns(shop: Shop) -> dict[str, Column]:
    """Return the expressions that compute the ``TIEBREAK_ORDER`` columns from a typed event."""
    tags = [tag for basis in _OTHER_BASES for tag in get_campaign_tags(basis)]
    columns = {
        **{
            name.removeprefix("geo_"): value
            for name, value in detail_columns(shop).items()
        },
        "other_tags": array(*tags),
        "has_params": coalesce(size("event_params") > 0, lit(False)),
    }
    return {name: columns.get(name, col(name)).alias(name) for name in TIEBREAK_ORDER}


def get_tags_from_tiebreak(ties: Column, basis: str) -> CampaignTags:
    """Extract campaign tags from a struct of the ``tiebreak_columns`` through ``other_tags``."""
    if basis not in _OTHER_BASES:
        return CampaignTags(*(ties[f"ep_{name}"] for name in CampaignTags._fields))
    num_fields = len(CampaignTags._fields)
    offset = _OTHER_BASES.index(basis) * num_fields
    return CampaignTags(*(ties["other_tags"][offset + i] for i in range(num_fields)))


def number_events(
    events: DataFrame,
    sort: Sort,
    ties: Sequence[Column | str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``event_counter``, the event's sequence number per visitor and day.

    This is a step for ``apply_by_key``. Jobs that output columns not determined by
    ``NUMBERING_COLUMNS`` pass the required prefix of ``TIEBREAK_ORDER`` as ``ties``. ``within``
    names the partition key given to ``apply_by_key`` if it is not the visitor.
    """
    # Sort on named columns directly; wrapping them in a struct would store each twice in the sort.
    if not all(isinstance(tiebreaker, str) for tiebreaker in ties):
        events, ties = events.withColumn("_tie", struct(*ties)), ["_tie"]
    visitor_days = sort(events, ["user_id", "date_ist", *within], [*EVENT_ORDER, *ties])
    return visitor_days.scan(event_counter=row_number()).rows.drop("_tie")


def reorder_columns_for_shuffle(events: DataFrame) -> DataFrame:
    """Move the most variable columns last to improve shuffle compression.

    A shuffled row stores each string's offset, so a change in length shifts all later offsets.
    """
    trailing = [name for name in _VARIABLE_COLUMNS if name in events.columns]
    return events.select(
        *(name for name in events.columns if name not in trailing), *trailing
    )


def number_by_day(
    events: DataFrame, shop: Shop, rows_per_file: int = EVENTS_PER_FILE
) -> DataFrame:
    """Number events and leave them partitioned by day, avoiding a second shuffle on write.

    Each day's visitors are hashed into buckets of about one file's size, with one task per bucket.
    Full events are shuffled with their nested columns packed and their ``PARAMETERS`` columns
    dropped; those are re-extracted from ``event_params`` afterwards.
    """
    bucket, num_partitions = _assign_buckets(events, rows_per_file)
    # Break ties on columns that no other table exposes with a hash, so reruns are deterministic.
    has_nested = set(schemas.NESTED_COLUMNS) <= set(events.columns)
    ties = (
        [*tiebreak_columns(shop).values(), xxhash64(*sorted(events.columns))]
        if has_nested
        else []
    )
    common_keys = {"event_params": PARAMETERS}
    codec = CompactColumns(
        events.schema, schemas.NESTED_COLUMNS if has_nested else (), common_keys
    )

    def pack_for_shuffle(df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
        drop_columns = [name for name in PARAMETERS if name not in keep_columns]
        packed = codec.pack(df.drop(*drop_columns)) if has_nested else df
        # A visitor's events are similar, so keeping them adjacent improves shuffle compression.
        return reorder_columns_for_shuffle(packed).sortWithinPartitions(
            "user_id", "event_ts"
        )

    def unpack_after_shuffle(df: DataFrame) -> DataFrame:
        if not is_packed(df):
            return df
        return codec.unpack(df).drop(*PARAMETERS).select("*", *_parameter_columns())

    def repartition(df: DataFrame, num_tasks: int) -> DataFrame:
        return pack_for_shuffle(df).repartitionById(num_partitions, "_lane")

    def add_counter(df: DataFrame, sort: Sort) -> DataFrame:
        def sort_packed(
            unpacked: DataFrame, keys: Sequence[str], order: Sequence[str]
        ) -> OrderedGroups:
            return sort(pack_for_shuffle(unpacked, keep_columns=order), keys, order)

        if is_packed(df):
            return number_events(unpack_after_shuffle(df), sort, ties, within=["_lane"])
        # Hot buckets bypass ``repartition`` and are shuffled by the sort instead.
        return unpack_after_shuffle(
            number_events(df, sort_packed, ties, within=["_lane"])
        )

    numbered = apply_by_key(
        events.withColumn("_lane", bucket), "_lane", add_counter, deal=repartition
    )
    return numbered.select(*dict.fromkeys([*events.columns, "event_counter"]))


def _assign_buckets(events: DataFrame, rows_per_file: int) -> tuple[Column, int]:
    """Return a 0-based bucket ID column and the partition count.

    For small inputs, several buckets may share a partition.
    """
    day = coalesce(unix_date("date_ist"), lit(0))
    # Safe to collect: there is only one row per day.
    day_counts = dict(sorted(events.groupBy(day).count().collect())) or {0: 1}
    total = sum(day_counts.values())
    cores = events.sparkSession.sparkContext.defaultParallelism
    rows_per_bucket = min(rows_per_file, max(_MIN_EVENTS_PER_CORE, total / cores))
    buckets_per_day = [
        math.ceil(row_count / rows_per_bucket) for row_count in day_counts.values()
    ]

    def array_literal(values: Iterable[int]) -> Column:
        return expr(f"array({', '.join(map(str, values))})")

    day_index = array_position(array_literal(day_counts), day).cast("int") - 1
    offset = get(array_literal(accumulate(buckets_per_day, initial=0)), day_index)
    bucket = offset + pmod(
        F.hash("user_id"), get(array_literal(buckets_per_day), day_index)
    )
    return bucket, (
        sum(buckets_per_day)
        if total > rows_per_file
        else min(sum(buckets_per_day), cores)
    )


def build_base_events(export: DataFrame, shop: Shop) -> DataFrame:
    """Build the full event table, including nested columns, partitioned by day."""
    return number_by_day(build_typed_events(export, shop).drop("shard_date"), shop)


def detail_columns(shop: Shop) -> dict[str, Column]:
    """Return an event's device, geo, attribution and value fields as flat columns."""
    traffic = get_campaign_tags(shop.traffic_basis)
    return {
        "device_category": col("device.category"),
        "device_browser": col("device.browser"),
        "device_web_info_browser": col("device.web_info.browser"),
        "geo_country": col("geo.country"),
        "geo_region": col("geo.region"),
        "geo_city": col("geo.city"),
        "traffic_name": traffic.campaign,
        "traffic_medium": traffic.medium,
        "traffic_source": traffic.source,
        "ep_source": string_param("source"),
        "landing_page": col("page_location"),
        "ep_medium": string_param("medium"),
        "ep_campaign": string_param("campaign"),
        "ecomm_totalvalue": number_param("ecomm_totalvalue", DOUBLE_FIRST),
        "value": number_param("value", DOUBLE_FIRST),
        "ep_campaign_id": string_param("campaign_id"),
    }


def with_event_keys(export: DataFrame, shop: Shop) -> DataFrame:
    """Add the derived ``EVENT_KEY_COLUMNS`` and the local date to export rows."""
    return export.withColumns(
        {
            "ga_session_id": int_param("ga_session_id"),
            "page_location": string_param("page_location"),
            "date_ist": local_date(col("event_timestamp"), shop),
        }
    )


def explode_items(events: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, keeping the event's other columns."""
    exploded = events.select("*", posexplode("items").alias("_index", "_item"))
    return exploded.select(
        *(name for name in events.columns if name not in ("items", "ecommerce")),
        (col("_index") + 1).alias("item_position"),
        "_item.*",
        (col("_item.price") * col("_item.quantity")).alias("line_value"),
        "ecommerce.transaction_id",
    )
