"""Per-shop configuration and its defaults."""

from __future__ import annotations

import json
from dataclasses import dataclass

# Event names included in the models.
TRACKED_EVENTS = (
    "session_start",
    "first_visit",
    "page_view",
    "user_engagement",
    "click",
    "view_item",
    "add_shipping_info",
    "view_cart",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "add_payment_info",
    "search",
    "view_search_results",
    "scroll",
    "video_start",
    "video_complete",
    "video_progress",
)

# Matches a home page URL. Uses \z because Java's $ also matches before a trailing newline.
HOME_PATTERN = r"^https?://[^/]+/(?:\?|#|\z)"

# (URL substring, page type) pairs, highest priority first.
PAGE_RULES = (
    ("/products/", "products"),
    ("/product/", "products"),
    ("/collections/", "collection"),
    ("/blogs/", "blogs"),
    ("/account", "account"),
    ("/cart", "cart_page"),
    ("/checkouts/", "checkouts"),
    ("search", "search"),
    ("/policies/", "policies"),
    ("/pages/", "generic_page"),
)

# Campaign tags for paid traffic: exact (source, medium) pairs and case-insensitive mediums.
PAID_PAIRS = (("google", "cpc"), ("facebook", "cpc"))
PAID_MEDIUMS = ("nbsearch", "paid", "psocial")

# Campaign tags for the shop's own outreach: source or medium substrings, and full medium values.
INTERNAL_TEXTS = ("limechat",)
INTERNAL_MEDIUMS = ("influencer", "zalo", "whatsapp_campaign")


@dataclass(frozen=True)
class Shop:
    """Configuration for a single shop.

    ``name`` is the substring that identifies internal referrers. ``time_zone`` sets the day
    boundaries; the date column is named ``date_ist`` regardless of time zone. ``traffic_basis``
    selects which of the export's attributions populates the ``traffic_`` columns of sessions and
    users: ``first_touch``, ``collected``, ``last_click`` or ``event_params``.
    """

    name: str = "demoherbs"
    time_zone: str = "Asia/Kolkata"
    tracked_events: tuple[str, ...] = TRACKED_EVENTS
    home_pattern: str = HOME_PATTERN
    page_rules: tuple[tuple[str, str], ...] = PAGE_RULES
    paid_pairs: tuple[tuple[str, str], ...] = PAID_PAIRS
    paid_mediums: tuple[str, ...] = PAID_MEDIUMS
    internal_texts: tuple[str, ...] = INTERNAL_TEXTS
    internal_mediums: tuple[str, ...] = INTERNAL_MEDIUMS
    traffic_basis: str = "first_touch"

    @property
    def page_types(self) -> tuple[str, ...]:
        """All distinct page types the rules can produce."""
        return tuple(
            dict.fromkeys(
                ["home", *(page_type for _, page_type in self.page_rules), "other"]
            )
        )

    @classmethod
    def from_json(cls, text: str) -> Shop:
        """Parse settings from a JSON object; missing fields keep their defaults."""
        return cls(
            **{
                name: _lists_to_tuples(value)
                for name, value in json.loads(text).items()
            }
        )


def _lists_to_tuples(value):
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_SHOP = Shop()
