"""Date-dependent jobs configured for the demo shop's sample export of 3 to 30 March 2025.

The underlying jobs run relative to the current date. These wrappers show how to run them for a
past month, and how to chain jobs that read stored tables after the jobs that write them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickpath.plans import learning, models, quality, traffic, upkeep
from clickpath.plans.upkeep.nightly import NightlyModels
from clickpath.sources.inputs import get_export_shards
from clickpath.sources.scratch import resolve_output_folder

FIRST_SHARD = date(2025, 3, 3)
FIRST_RUN = date(2025, 3, 4)
# This run carries over the stored sessions that overlap the first shard.
RUN_DATE = date(2025, 3, 6)
CUTOFF = date(2025, 3, 24)
PUBLISH_AFTER = (date(2025, 3, 28), date(2025, 3, 29))
LAST_RUN = date(2025, 3, 31)
LAST_NIGHTS = (date(2025, 3, 29), date(2025, 3, 30), LAST_RUN)


def build_all_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all six model tables as of 6 March."""
    return models.build_all_models(spark, data_dir, out_dir, run_date=RUN_DATE)


def session_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the merged session table as of 6 March."""
    return models.session_details(spark, data_dir, out_dir, run_date=RUN_DATE)


def user_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the user table as of 6 March."""
    return models.user_details(spark, data_dir, out_dir, run_date=RUN_DATE)


def carry_over_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carry-over data loss for the 6 March run."""
    return quality.carry_over_losses(spark, data_dir, run_date=RUN_DATE)


def sessions_daily_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily session upsert for 6 March."""
    return upkeep.sessions_daily_upsert(spark, data_dir, out_dir, run_date=RUN_DATE)


def sessions_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill sessions for all daily runs of the month."""
    return upkeep.sessions_backfill(
        spark, data_dir, out_dir, first_run=FIRST_RUN, last_run=LAST_RUN
    )


def events_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the event table in three incremental loads."""
    return upkeep.events_incremental_load(
        spark, data_dir, out_dir, publish_after=PUBLISH_AFTER
    )


def page_visits_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the page visit table in three incremental loads."""
    return upkeep.page_visits_incremental(
        spark, data_dir, out_dir, publish_after=PUBLISH_AFTER
    )


def params_wide_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the wide event table in three incremental loads."""
    return upkeep.params_wide_table(
        spark, data_dir, out_dir, publish_after=PUBLISH_AFTER
    )


def new_and_returning_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report new and returning users for the sample month."""
    return traffic.new_and_returning_users(
        spark, data_dir, out_dir, period_start=FIRST_SHARD
    )


def next_page_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict next pages for the final week."""
    return learning.next_page_model(spark, data_dir, out_dir, cutoff=CUTOFF)


def product_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate product recommendations for the final week."""
    return learning.product_recommendations(spark, data_dir, out_dir, cutoff=CUTOFF)


def purchase_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score purchase propensity for the final week."""
    return learning.purchase_propensity(spark, data_dir, out_dir, cutoff=CUTOFF)


def return_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict which visitors return in the final week."""
    return learning.return_prediction(spark, data_dir, out_dir, cutoff=CUTOFF)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast traffic for the final week."""
    return learning.traffic_forecast(spark, data_dir, cutoff=CUTOFF)


def nightly_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the last three nightly loads, starting with no existing tables."""
    shards = get_export_shards(spark, data_dir)
    tables = NightlyModels(spark, resolve_output_folder(spark, out_dir))
    for run_date in LAST_NIGHTS:
        tables.run(shards, run_date)
    return tables.overview()


def table_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the event table in three loads, then apply 21-day retention with no grace period."""
    folder = resolve_output_folder(spark, out_dir)
    events_incremental_load(spark, data_dir, folder)
    return upkeep.table_retention(
        spark, folder, run_date=LAST_RUN, days_kept=21, grace_hours=0
    )


def user_acquisition_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the model tables as of 6 March, then run the user acquisition report on them."""
    folder = resolve_output_folder(spark, out_dir)
    build_all_models(spark, data_dir, folder)
    return traffic.user_acquisition_report(spark, folder)
