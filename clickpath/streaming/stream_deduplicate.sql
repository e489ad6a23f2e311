SELECT DISTINCT
    user_pseudo_id, event_timestamp, event_name,
    list_max([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS ga_session_id,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'page_location']) AS page_location,
    CAST(make_timestamp(event_timestamp) + INTERVAL 330 MINUTE AS DATE) AS date_ist
FROM ga4_intraday
