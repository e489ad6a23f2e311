"""Session attribution and traffic channel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from clickpath.functions import urls
from clickpath.functions.channels import TRAFFIC_BASES, session_type
from clickpath.functions.times import SECOND
from clickpath.functions.values import is_event, total
from clickpath.operators.channel_rules import with_channel
from clickpath.operators.events import TYPED_EVENT_KEY_COLUMNS, get_tags_from_tiebreak
from clickpath.operators.sessions import (
    CAMPAIGN_COLUMNS,
    merge_session_summaries,
    enrich_sessions,
    sales_aggregates,
    prepare_session_events,
    aggregate_sessions,
)
from clickpath.plans.common import load_events, load_sessions
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_input


def session_type_mapping(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report the channel type and session count for each source/medium pair."""
    sessions = load_sessions(spark, data_dir, shop, *CAMPAIGN_COLUMNS)
    return sessions.groupBy(*CAMPAIGN_COLUMNS, "session_type").agg(
        count("*").alias("sessions")
    )


def session_channel_by_rules(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Assign each session a channel using the highest-priority match in the shop's rule table."""
    sessions = load_sessions(spark, data_dir, shop, *CAMPAIGN_COLUMNS).select(
        *SESSION_KEY, *CAMPAIGN_COLUMNS
    )
    return with_channel(sessions, read_input(spark, data_dir, "channel_rules")).drop(
        *CAMPAIGN_COLUMNS
    )


def session_attribution_sources(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Attribute each session by all four of the export's traffic sources, to compare them."""
    # The first-event tiebreak columns already contain every tag, so no extra copy is sorted.
    first_event = col("first")
    attributions = [
        struct(
            lit(basis).alias("basis"),
            *(
                tag.alias(name)
                for name, tag in get_tags_from_tiebreak(first_event, basis)
                ._asdict()
                .items()
            ),
        )
        for basis in TRAFFIC_BASES
    ]
    return (
        aggregate_sessions(
            prepare_session_events(load_events(spark, data_dir, shop), shop),
            ["other_tags"],
        )
        .select(*SESSION_KEY, inline(array(*attributions)))
        .withColumn("session_type", session_type(col("source"), col("medium"), shop))
    )


def daily_channel_report(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report sessions, visitors, conversion and revenue per start day, channel and campaign."""
    return (
        load_sessions(spark, data_dir, shop, *CAMPAIGN_COLUMNS, "ep_campaign")
        .groupBy("date_ist", "session_type", *CAMPAIGN_COLUMNS, "ep_campaign")
        .agg(
            count("*").alias("sessions"),
            count_distinct("user_id").alias("users"),
            F.sum("session_with_adds_to_cart").alias("cart_sessions"),
            F.sum("session_with_checkouts").alias("checkout_sessions"),
            *sales_aggregates(),
            avg("session_with_purchase").alias("conversion_rate"),
            (avg("session_duration_micros") / SECOND).alias("mean_duration_seconds"),
        )
    )


def daily_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    min_seconds: int = 10,
) -> DataFrame:
    """Report engaged sessions and engagement time per day and channel type.

    A session is engaged if it has at least ``min_seconds`` of engagement time, at least two page
    views or a purchase. Unlike session duration, engagement time excludes idle tabs. Events are
    deduplicated on the same key as in ``intraday_merge``, keeping the maximum engagement time.
    """
    session_events = prepare_session_events(load_events(spark, data_dir, shop), shop)
    max_engagement = F.max("engagement_time_msec").alias("engagement_time_msec")
    deduplicated = aggregate_sessions(
        session_events, CAMPAIGN_COLUMNS, max_engagement, by=TYPED_EVENT_KEY_COLUMNS
    )
    engaged_seconds = total("engagement_time_msec") / 1000
    is_engaged = (
        (engaged_seconds >= min_seconds)
        | (count_if(is_event("page_view")) >= 2)
        | bool_or(is_event("purchase"))
    )
    measures = [engaged_seconds.alias("seconds"), is_engaged.alias("is_engaged")]
    sessions = enrich_sessions(
        merge_session_summaries(deduplicated, SESSION_KEY, *measures), shop
    )
    return sessions.groupBy("date_ist", "session_type").agg(
        count("*").alias("sessions"),
        count_if("is_engaged").alias("engaged_sessions"),
        (count_if("is_engaged") / count("*")).alias("engagement_rate"),
        avg("seconds").alias("mean_engaged_seconds"),
    )


def referrer_hosts(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report sessions, self-referrals and sales by the referrer host of a session's first event."""
    referrer = col("page_referrer")
    return (
        load_sessions(spark, data_dir, shop, "page_referrer")
        .groupBy(urls.host(referrer).alias("referrer_host"))
        .agg(
            count("*").alias("sessions"),
            count_distinct("user_id").alias("users"),
            count_if(urls.is_own_referrer(referrer, shop)).alias("own_referrals"),
            *sales_aggregates(),
        )
    )
