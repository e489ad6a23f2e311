"""Machine learning models trained on historical data and applied to later periods."""

from clickpath.plans.learning.anomalies import unusual_sessions
from clickpath.plans.learning.forecast import traffic_forecast
from clickpath.plans.learning.next_page import next_page_model
from clickpath.plans.learning.propensity import purchase_propensity, return_prediction
from clickpath.plans.learning.recommendations import product_recommendations
from clickpath.plans.learning.segments import visitor_segments

__all__ = [
    "next_page_model",
    "product_recommendations",
    "purchase_propensity",
    "return_prediction",
    "traffic_forecast",
    "unusual_sessions",
    "visitor_segments",
]
