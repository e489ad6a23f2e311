SELECT
    user_pseudo_id, event_timestamp, event_name,
    min(shard_date) AS first_shard_date,
    max(shard_date) AS last_shard_date,
    count(*) AS copies
FROM ga4_events
GROUP BY
    user_pseudo_id, event_timestamp, event_name, login_id, user_first_touch_timestamp, event_value_in_usd,
    event_params, items, ecommerce, device, geo, traffic_source, session_traffic_source_last_click,
    collected_traffic_source
