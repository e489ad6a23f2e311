-- Typed events with their number in the visitor's day. Ties go by the details that other tables show.
-- uses: typed_events
SELECT *, row_number() OVER visitor_day AS event_counter
FROM typed_events
WINDOW visitor_day AS (
    PARTITION BY user_id, date_ist
    ORDER BY event_ts, event, ga_session_id NULLS FIRST, page_location NULLS FIRST, page_referrer NULLS FIRST,
        list_max([t.text FOR t IN delivered.texts IF t.key = 'source']) NULLS FIRST,
        list_max([t.text FOR t IN delivered.texts IF t.key = 'medium']) NULLS FIRST,
        list_max([t.text FOR t IN delivered.texts IF t.key = 'campaign']) NULLS FIRST,
        delivered.device.category NULLS FIRST,
        delivered.geo.country NULLS FIRST, delivered.geo.region NULLS FIRST, delivered.geo.city NULLS FIRST,
        delivered.traffic_source.source NULLS FIRST, delivered.traffic_source.medium NULLS FIRST,
        delivered.traffic_source.name NULLS FIRST, delivered.device.web_info.browser NULLS FIRST,
        list_max([t.text FOR t IN delivered.texts IF t.key = 'campaign_id']) NULLS FIRST,
        delivered.collected_traffic_source.manual_source NULLS FIRST,
        delivered.collected_traffic_source.manual_medium NULLS FIRST,
        delivered.collected_traffic_source.manual_campaign_name NULLS FIRST,
        delivered.session_traffic_source_last_click.manual_campaign.source NULLS FIRST,
        delivered.session_traffic_source_last_click.manual_campaign.medium NULLS FIRST,
        delivered.session_traffic_source_last_click.manual_campaign.campaign_name NULLS FIRST,
        delivered.device.browser NULLS FIRST,
        list_max([coalesce(p.value.int_value, p.value.double_value, p.value.float_value)
            FOR p IN delivered.event_params IF p.key = 'ecomm_totalvalue']) NULLS FIRST,
        list_max([coalesce(p.value.int_value, p.value.double_value, p.value.float_value)
            FOR p IN delivered.event_params IF p.key = 'value']) NULLS FIRST,
        coalesce(len(delivered.event_params) > 0, false),
        delivered.items NULLS FIRST,
        delivered.ecommerce.transaction_id NULLS FIRST
)
