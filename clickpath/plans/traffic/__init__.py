"""Session and visitor reports by channel, geography and time."""

from clickpath.plans.traffic.acquisition import user_acquisition_report
from clickpath.plans.traffic.channels import (
    daily_channel_report,
    daily_engagement,
    referrer_hosts,
    session_attribution_sources,
    session_channel_by_rules,
    session_type_mapping,
)
from clickpath.plans.traffic.sessions import device_geo_rollup, peak_concurrent_sessions
from clickpath.plans.traffic.visitors import (
    new_and_returning_users,
    rolling_active_users,
    user_activity,
    weekly_retention,
)

__all__ = [
    "daily_channel_report",
    "daily_engagement",
    "device_geo_rollup",
    "new_and_returning_users",
    "peak_concurrent_sessions",
    "referrer_hosts",
    "rolling_active_users",
    "session_attribution_sources",
    "session_channel_by_rules",
    "session_type_mapping",
    "user_acquisition_report",
    "user_activity",
    "weekly_retention",
]
