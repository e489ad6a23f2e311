"""Data quality checks and repairs for the export and the models."""

from clickpath.plans.quality.daily_runs import carry_over_losses, late_arrivals
from clickpath.plans.quality.sessions import (
    midnight_session_audit,
    session_checks,
    session_id_repair,
)
from clickpath.plans.quality.stored import stored_tables_checks
from clickpath.plans.quality.tagging import (
    page_type_after_cleaning,
    param_profile,
    url_cleaning,
)
from clickpath.plans.quality.visitors import robot_visitors, user_first_visit_cases

__all__ = [
    "carry_over_losses",
    "late_arrivals",
    "midnight_session_audit",
    "page_type_after_cleaning",
    "param_profile",
    "robot_visitors",
    "session_checks",
    "session_id_repair",
    "stored_tables_checks",
    "url_cleaning",
    "user_first_visit_cases",
]
