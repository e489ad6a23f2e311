"""Funnels, orders, products and attribution."""

from clickpath.plans.commerce.affinity import frequent_baskets, products_viewed_together
from clickpath.plans.commerce.attribution import multi_touch_attribution
from clickpath.plans.commerce.funnels import (
    cart_abandonment,
    purchase_funnel,
    site_search_terms,
    video_engagement,
)
from clickpath.plans.commerce.orders import (
    buyer_value_scores,
    checkout_progress,
    revenue_reconciliation,
    transactions,
)
from clickpath.plans.commerce.products import product_performance, variant_page_visits

__all__ = [
    "buyer_value_scores",
    "cart_abandonment",
    "checkout_progress",
    "frequent_baskets",
    "multi_touch_attribution",
    "product_performance",
    "products_viewed_together",
    "purchase_funnel",
    "revenue_reconciliation",
    "site_search_terms",
    "transactions",
    "variant_page_visits",
    "video_engagement",
]
