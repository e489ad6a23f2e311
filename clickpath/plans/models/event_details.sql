-- uses: numbered_events
SELECT
    user_id,
    ga_session_id,
    event,
    event_counter,
    event_ts,
    delivered.device.category AS device_category,
    delivered.device.browser AS device_browser,
    delivered.device.web_info.browser AS device_web_info_browser,
    delivered.geo.country AS geo_country,
    delivered.geo.region AS geo_region,
    delivered.geo.city AS geo_city,
    delivered.traffic_source.name AS traffic_name,
    delivered.traffic_source.medium AS traffic_medium,
    delivered.traffic_source.source AS traffic_source,
    list_max([t.text FOR t IN delivered.texts IF t.key = 'source']) AS ep_source,
    page_location AS landing_page,
    list_max([t.text FOR t IN delivered.texts IF t.key = 'medium']) AS ep_medium,
    list_max([t.text FOR t IN delivered.texts IF t.key = 'campaign']) AS ep_campaign,
    list_max([coalesce(p.value.int_value, p.value.double_value, p.value.float_value)
        FOR p IN delivered.event_params IF p.key = 'ecomm_totalvalue']) AS ecomm_totalvalue,
    list_max([coalesce(p.value.int_value, p.value.double_value, p.value.float_value)
        FOR p IN delivered.event_params IF p.key = 'value']) AS value,
    list_max([t.text FOR t IN delivered.texts IF t.key = 'campaign_id']) AS ep_campaign_id
FROM numbered_events
WHERE len(delivered.event_params) > 0
