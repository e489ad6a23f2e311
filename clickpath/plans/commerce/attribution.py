"""Multi-touch attribution of orders to the sessions that preceded them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from clickpath.functions.times import HOUR, period_index
from clickpath.operators import scans
from clickpath.operators.ordering import OrderedGroups, Sort, apply_by_visitor
from clickpath.operators.sessions import CAMPAIGN_COLUMNS
from clickpath.plans.commerce.orders import deduplicate_orders, extract_purchase_events
from clickpath.plans.common import load_events, load_session_history
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage

DIRECT_SOURCES = ("", "(direct)")

# Timeline row roles, in tiebreak order for rows with the same offset.
_THIS_PERIOD, _ORDER, _LAST_PERIOD = range(3)


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    look_back_hours: int = 720,
    half_life_hours: int = 168,
) -> DataFrame:
    """Attribute orders and revenue to sources and mediums using five attribution models.

    An order's touchpoints are the buyer's sessions that began within the lookback window.
    ``first``, ``last`` and ``last_non_direct`` give full credit to one touchpoint, ``linear``
    splits it equally, and ``time_decay`` halves the weight for every half-life before the order.
    """
    orders = deduplicate_orders(
        extract_purchase_events(load_events(spark, data_dir, shop))
    )
    sessions = load_session_history(spark, data_dir, shop, *CAMPAIGN_COLUMNS)
    return attribute_orders(
        orders, sessions, look_back_hours * HOUR, half_life_hours * HOUR
    )


def attribute_orders(
    orders: DataFrame, sessions: DataFrame, look_back: int, half_life: int
) -> DataFrame:
    """Allocate attribution credit without joining orders to sessions.

    Time is bucketed into periods the length of the lookback window, and each session appears in
    its own period and the next, at the same offset. An order's touchpoints are then the
    current-period sessions that sort before it and the previous-period sessions that sort after
    it. Running aggregates in both directions compute touchpoint totals for each order, and then
    order totals for each session.
    """
    timeline = stage(_build_timeline(orders, sessions, look_back))
    credits = apply_by_visitor(
        timeline, partial(_compute_credits, look_back=look_back, half_life=half_life)
    )
    return credits.groupBy("model", *CAMPAIGN_COLUMNS).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def _build_timeline(
    orders: DataFrame, sessions: DataFrame, look_back: int
) -> DataFrame:
    order_rows = orders.filter(col("user_id").isNotNull()).select(
        "user_id",
        col("purchase_ts").alias("ts"),
        lit(_ORDER).alias("role"),
        zeroifnull("revenue").alias("amount"),
    )
    touch_rows = sessions.select(
        "user_id",
        col("session_start_ts").alias("ts"),
        explode(lit([_THIS_PERIOD, _LAST_PERIOD])).alias("role"),
        struct("session_start_ts", "ga_session_id", *CAMPAIGN_COLUMNS).alias("touch"),
    )
    period_shift = (col("role") == _LAST_PERIOD).cast("int")
    return order_rows.unionByName(touch_rows, allowMissingColumns=True).withColumns(
        {
            "period": period_index(col("ts"), look_back) + period_shift,
            "offset": pmod("ts", lit(look_back)),
        }
    )


def _compute_credits(
    timeline: DataFrame, sort: Sort, look_back: int, half_life: int
) -> DataFrame:
    is_order = col("role") == _ORDER
    touch = col("touch")
    amount = col("amount")
    # Only weight ratios matter, so compute weights relative to the start of the period.
    weight = F.pow(2.0, (col("ts") - col("period") * look_back) / half_life)
    groups = _add_touch_aggregates(
        sort(timeline, ["user_id", "period"], ["offset", "role"]),
        touches=(scans.SUM, lit(1)),
        weights=(scans.SUM, weight),
        first=(scans.MIN, touch),
        last=(scans.MAX, touch),
        non_direct=(scans.MAX, when(~touch["ep_source"].isin(*DIRECT_SOURCES), touch)),
    )
    groups = _add_order_sums(
        groups,
        linear_orders=1 / col("touches"),
        linear_revenue=amount / col("touches"),
        decay_orders=1 / col("weights"),
        decay_revenue=amount / col("weights"),
    )

    def build_credit(
        model: str, touchpoint: Column, orders: Column, revenue: Column
    ) -> Column:
        campaign_fields = [touchpoint[name].alias(name) for name in CAMPAIGN_COLUMNS]
        measures = [orders.alias("orders"), revenue.alias("revenue")]
        return struct(lit(model).alias("model"), *campaign_fields, *measures)

    full_credit = when(col("touches") > 0, 1.0)
    single_touch_credits = array(
        build_credit("first", col("first"), full_credit, amount),
        build_credit("last", col("last"), full_credit, amount),
        build_credit(
            "last_non_direct", coalesce("non_direct", "last"), full_credit, amount
        ),
    )
    decay_measures = [weight * col(name) for name in ("decay_orders", "decay_revenue")]
    multi_touch_credits = array(
        build_credit("linear", touch, col("linear_orders"), col("linear_revenue")),
        build_credit("time_decay", touch, *decay_measures),
    )
    credits = groups.rows.select(
        inline(when(is_order, single_touch_credits).otherwise(multi_touch_credits))
    )
    return credits.filter(col("orders") > 0)


def _add_touch_aggregates(
    groups: OrderedGroups, **aggregates: tuple[scans.Aggregator, Column]
) -> OrderedGroups:
    """Add columns that, for each order row, aggregate a value over its touchpoints."""
    role = col("role")
    window_scans = {}
    output_columns = {}
    for name, (aggregator, value) in aggregates.items():
        window_scans[f"{name}_before"] = scans.preceding_agg(
            aggregator, when(role == _THIS_PERIOD, value)
        )
        window_scans[f"{name}_after"] = scans.following_agg(
            aggregator, when(role == _LAST_PERIOD, value)
        )
        output_columns[name] = aggregator.merged(
            col(f"{name}_before"), col(f"{name}_after")
        )
    return groups.scan(**window_scans).with_columns(**output_columns)


def _add_order_sums(groups: OrderedGroups, **values: Column) -> OrderedGroups:
    """Add columns that, for each session row, sum a value over the orders attributed to it."""
    role = col("role")
    window_scans = {}
    output_columns = {}
    for name, value in values.items():
        window_scans[f"{name}_before"] = scans.preceding_agg(
            scans.SUM, when(role == _ORDER, value)
        )
        window_scans[f"{name}_after"] = scans.following_agg(
            scans.SUM, when(role == _ORDER, value)
        )
        following_sum = col(f"{name}_after")
        preceding_sum = col(f"{name}_before")
        output_columns[name] = when(role == _THIS_PERIOD, following_sum).otherwise(
            preceding_sum
        )
    return groups.scan(**window_scans).with_columns(**output_columns)
