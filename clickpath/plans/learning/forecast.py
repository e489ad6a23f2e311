"""Hourly traffic forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    dayofweek,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from clickpath.functions.times import local_hour, period_index
from clickpath.operators.sessions import CAMPAIGN_COLUMNS
from clickpath.plans.common import load_sessions
from clickpath.plans.learning.fitting import default_cutoff
from clickpath.settings import DEFAULT_SHOP, Shop

# Pseudocount added to observed and expected sessions to shrink each weekday factor towards 1.
SMOOTHING_SESSIONS = 100


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    cutoff: date | None = None,
    training_days: int = 21,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast hourly sessions per channel type from the cutoff onward, alongside actuals.

    The forecast is the channel type's hour-of-day mean multiplied by a day-of-week factor.
    It uses window functions over the hourly counts, which are only a few hundred rows per type.
    """
    cutoff = cutoff or default_cutoff()
    sessions = load_sessions(spark, data_dir, shop, *CAMPAIGN_COLUMNS)
    hourly_counts = count_hourly_sessions(
        sessions, shop, cutoff, training_days, forecast_days
    )
    train_sessions = when(col("date_ist") < cutoff, col("actual_sessions"))

    def agg_by_type(aggregate: Column, *keys: Column | str) -> Column:
        return aggregate.over(Window.partitionBy("session_type", *keys))

    weekday = dayofweek("date_ist")
    observed = zeroifnull(agg_by_type(F.sum(train_sessions), weekday))
    expected = agg_by_type(avg(train_sessions)) * agg_by_type(
        count(train_sessions), weekday
    )
    factor = (observed + SMOOTHING_SESSIONS) / (expected + SMOOTHING_SESSIONS)
    forecast = hourly_counts.withColumns(
        {
            "forecast_sessions": agg_by_type(avg(train_sessions), "hour_ist") * factor,
            "known": agg_by_type(F.sum(train_sessions)),
        }
    )
    return forecast.filter((col("date_ist") >= cutoff) & (col("known") > 0)).drop(
        "known"
    )


def count_hourly_sessions(
    sessions: DataFrame,
    shop: Shop,
    cutoff: date,
    training_days: int,
    forecast_days: int,
) -> DataFrame:
    """Count sessions per channel type and hour around the cutoff, zero-filling missing hours."""
    first_hour = -24 * training_days
    last_hour = 24 * forecast_days - 1
    hour = col("hour")
    day_offset = datediff("date_ist", lit(cutoff))
    hour_offset = 24 * day_offset + local_hour(col("session_start_ts"), shop)
    return (
        sessions.groupBy("session_type", hour_offset.alias("hour"))
        .count()
        .filter(hour.between(first_hour, last_hour))
        .groupBy("session_type")
        .agg(map_from_entries(collect_list(struct(hour, "count"))).alias("counts"))
        .withColumn("hour", explode(sequence(lit(first_hour), lit(last_hour))))
        .select(
            "session_type",
            date_add(lit(cutoff), period_index(hour, 24).cast("int")).alias("date_ist"),
            pmod(hour, lit(24)).alias("hour_ist"),
            zeroifnull(try_element_at("counts", hour)).alias("actual_sessions"),
        )
    )
