-- uses: event_details, channel_types
WITH gathered AS (
    SELECT
        user_id,
        ga_session_id,
        first(detail ORDER BY event_ts, event_counter) AS opening,
        max(event_ts) AS ended,
        list(DISTINCT event) AS seen,
        max(value) FILTER (event = 'purchase') AS purchase_value,
        max(value) FILTER (event = 'add_to_cart') AS add_to_cart_value,
        max(value) FILTER (event = 'begin_checkout') AS checkout_value
    FROM event_details AS detail
    WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id, ga_session_id, opening.event_counter, opening.event, tags.session_type, opening.landing_page,
    opening.event_ts AS session_start_ts,
    CAST(make_timestamp(opening.event_ts) + INTERVAL 330 MINUTE AS DATE) AS date_ist,
    opening.device_category, opening.device_web_info_browser,
    opening.geo_country AS country, opening.geo_city AS city, opening.geo_region AS region,
    opening.traffic_source, opening.traffic_medium, opening.traffic_name,
    opening.ep_source, opening.ep_medium, opening.ep_campaign, opening.ep_campaign_id,
    ended AS session_end_ts,
    CAST('view_item' IN seen AS INTEGER) AS session_with_item_view,
    CAST('purchase' IN seen AS INTEGER) AS session_with_purchase, purchase_value,
    CAST('add_to_cart' IN seen AS INTEGER) AS session_with_adds_to_cart, add_to_cart_value,
    CAST('begin_checkout' IN seen AS INTEGER) AS session_with_checkouts, checkout_value,
    ended - opening.event_ts AS session_duration_micros
FROM gathered
JOIN channel_types AS tags
    ON tags.source IS NOT DISTINCT FROM opening.ep_source AND tags.medium IS NOT DISTINCT FROM opening.ep_medium
