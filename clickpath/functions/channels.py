"""Campaign tag extraction and traffic channel classification."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from clickpath.functions.params import string_param
from clickpath.functions.values import any_of
from clickpath.settings import Shop

# Traffic attribution structs in the export, with their source, medium and campaign fields.
_TAG_FIELDS = {
    "first_touch": ("traffic_source", ("source", "medium", "name")),
    "collected": (
        "collected_traffic_source",
        ("manual_source", "manual_medium", "manual_campaign_name"),
    ),
    "last_click": (
        "session_traffic_source_last_click.manual_campaign",
        ("source", "medium", "campaign_name"),
    ),
}

TRAFFIC_BASES = ("event_params", *_TAG_FIELDS)


class CampaignTags(NamedTuple):
    source: Column
    medium: Column
    campaign: Column


def get_campaign_tags(basis: str) -> CampaignTags:
    """Return an event's source, medium and campaign columns for one of ``TRAFFIC_BASES``."""
    if basis not in TRAFFIC_BASES:
        raise ValueError(f"traffic basis must be one of {TRAFFIC_BASES}, not {basis!r}")
    if basis == "event_params":
        return CampaignTags(*map(string_param, CampaignTags._fields))
    struct, fields = _TAG_FIELDS[basis]
    return CampaignTags(*(col(f"{struct}.{field}") for field in fields))


def session_type(source: Column, medium: Column, shop: Shop) -> Column:
    """``paid``, else ``Internal channel``, else ``organic``. A null fails only its own tests."""
    is_paid = any_of(
        [
            *((source == s) & (medium == m) for s, m in shop.paid_pairs),
            lower(medium).isin(*shop.paid_mediums),
        ]
    )
    is_internal = any_of(
        [
            *(
                lower(tag).contains(t)
                for t in shop.internal_texts
                for tag in (source, medium)
            ),
            lower(medium).isin(*shop.internal_mediums),
        ]
    )
    return (
        when(is_paid, "paid").when(is_internal, "Internal channel").otherwise("organic")
    )
