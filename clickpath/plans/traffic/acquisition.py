"""Visitor activity by first-touch attribution, computed from the stored model tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from clickpath import schemas
from clickpath.functions.times import DateRange
from clickpath.functions.values import total
from clickpath.schemas import SESSION_KEY, Schema
from clickpath.sources.tables import Table

FIRST_TOUCH_COLUMNS = ["traffic_source", "traffic_medium", "traffic_name"]


def user_acquisition_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report sessions, page visits and revenue by first-touch source, medium and campaign.

    ``data_dir`` holds the tables written by ``build_all_models`` or ``nightly_run``; the export is
    never read. If a date range is given, sessions and visits are filtered to it, and only visitors
    with a session in the range are included. Duplicate rows are counted once.
    """

    def read_model(name: str, schema: Schema) -> DataFrame:
        return schemas.enforce_schema(
            Table(spark, f"{data_dir}/{name}").read(), schema, name
        )

    in_range = DateRange(first_day, last_day).hold("date_ist")
    visits = read_model("unique_pages", schemas.PAGE_VISITS).filter(in_range)
    activity = (
        read_model("session_details", schemas.SESSIONS)
        .filter(in_range)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("session_with_purchase").alias("bought"),
            F.max("purchase_value").alias("value"),
        )
        .join(visits.groupBy(*SESSION_KEY).count(), SESSION_KEY, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            F.max("bought").alias("bought"),
            total("count").alias("page_visits"),
            total("value").alias("revenue"),
        )
    )
    users = read_model("user_details", schemas.USERS)
    return (
        users.groupBy("user_id", *FIRST_TOUCH_COLUMNS)
        .agg(F.max("first_visit_event_flag").alias("first_visit"))
        .join(activity, "user_id")
        .groupBy(*FIRST_TOUCH_COLUMNS)
        .agg(
            count("*").alias("users"),
            count_if(col("first_visit") == 1).alias("first_visit_users"),
            count_if(col("sessions") > 1).alias("repeat_users"),
            count_if(col("bought") == 1).alias("buyers"),
            *(
                F.sum(name).alias(name)
                for name in ("sessions", "page_visits", "revenue")
            ),
            avg("revenue").alias("revenue_per_user"),
        )
    )
