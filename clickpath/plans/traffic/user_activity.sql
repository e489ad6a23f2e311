-- uses: typed_events
SELECT
    user_id,
    count(DISTINCT ga_session_id) AS total_sessions,
    min(ga_session_id) AS min_session_id,
    min(user_first_touch_timestamp) AS first_touch_ts,
    CAST(bool_or(event = 'first_visit') AS INTEGER) AS first_visit_event_flag,
    count(DISTINCT date_ist) AS active_days,
    max(event_ts) AS last_event_ts,
    count(*) AS events
FROM typed_events
GROUP BY ALL
