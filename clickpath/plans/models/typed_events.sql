-- Tracked events with typed parameters and page type; delivered is the whole export row.
-- uses: page_types
WITH flat AS (
    SELECT
        CAST(make_timestamp(event_timestamp) + INTERVAL 330 MINUTE AS DATE) AS date_ist,
        user_pseudo_id AS user_id,
        user_first_touch_timestamp,
        event_name AS event,
        event_timestamp AS event_ts,
        event_value_in_usd,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS ga_session_id,
        list_max([n.number FOR n IN numbers IF n.key = 'ecomm_totalvalue']) AS ecomm_totalvalue,
        list_max([n.number FOR n IN numbers IF n.key = 'value']) AS value,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_number']) AS ga_session_number,
        list_max([t.text FOR t IN texts IF t.key = 'page_location']) AS page_location,
        list_max([t.text FOR t IN texts IF t.key = 'ecomm_prodid']) AS ecomm_prodid,
        list_max([t.text FOR t IN texts IF t.key = 'currency']) AS currency,
        list_max([t.text FOR t IN texts IF t.key = 'page_path']) AS page_path,
        list_max([t.text FOR t IN texts IF t.key = 'page_referrer']) AS page_referrer,
        list_max([t.text FOR t IN texts IF t.key = 'ignore_referrer']) AS ignore_referrer,
        list_max([t.text FOR t IN texts IF t.key = 'page_title']) AS page_title,
        list_max([t.text FOR t IN texts IF t.key = 'ecomm_pagetype']) AS ecomm_pagetype,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec']) AS engagement_time_msec,
        delivered
    FROM (
        SELECT
            *,
            [{key: p.key, text: p.value.string_value} FOR p IN event_params] AS texts,
            [{key: p.key, number: coalesce(p.value.int_value, p.value.float_value, p.value.double_value)}
                FOR p IN event_params] AS numbers
        FROM export_rows
    ) AS delivered
    -- The tracked event names.
    WHERE event_name IN (
        'session_start', 'first_visit', 'page_view', 'user_engagement', 'click', 'view_item',
        'add_shipping_info', 'view_cart', 'add_to_cart', 'begin_checkout', 'purchase',
        'add_payment_info', 'search', 'view_search_results', 'scroll', 'video_start',
        'video_complete', 'video_progress'
    )
)
SELECT
    flat.*,
    coalesce(page_types.page_type, 'other') AS page_type,
    contains(page_referrer, 'demoherbs') IS TRUE AS external_page_referral
FROM flat
LEFT JOIN page_types ON page_types.url = flat.page_location
