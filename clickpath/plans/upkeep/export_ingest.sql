SELECT
    shard_date,
    CAST(make_timestamp(event_timestamp) + INTERVAL 330 MINUTE AS DATE) AS date_ist,
    CASE
        WHEN user_pseudo_id IS NULL OR user_pseudo_id = '' THEN 'no_user'
        WHEN event_params IS NULL OR len(event_params) = 0 THEN 'no_params'
        WHEN len([p FOR p IN event_params IF p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL]) = 0
            THEN 'no_session'
        ELSE 'accepted'
    END AS status,
    count(*) AS row_count
FROM ga4_events
GROUP BY ALL
