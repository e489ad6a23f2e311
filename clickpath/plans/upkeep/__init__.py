"""Export ingestion, incremental loads and table maintenance."""

from clickpath.plans.upkeep.deliveries import (
    export_deduplicate,
    export_ingest,
    intraday_merge,
    visitor_sample,
)
from clickpath.plans.upkeep.erasure import visitor_erasure
from clickpath.plans.upkeep.loads import (
    events_incremental_load,
    page_visits_incremental,
)
from clickpath.plans.upkeep.nightly import nightly_run
from clickpath.plans.upkeep.retention import table_retention
from clickpath.plans.upkeep.upserts import (
    sessions_backfill,
    sessions_daily_upsert,
    sessions_merge_combined,
    users_incremental,
)
from clickpath.plans.upkeep.wide_params import params_wide_table

__all__ = [
    "events_incremental_load",
    "export_deduplicate",
    "export_ingest",
    "intraday_merge",
    "nightly_run",
    "page_visits_incremental",
    "params_wide_table",
    "sessions_backfill",
    "sessions_daily_upsert",
    "sessions_merge_combined",
    "table_retention",
    "users_incremental",
    "visitor_erasure",
    "visitor_sample",
]
