-- uses: user_activity, new_sessions
WITH pool AS (
    SELECT *, false AS is_new FROM stored_users
    UNION ALL
    SELECT
        visitor.first_touch_ts, visitor.first_visit_event_flag, s.user_id, s.ga_session_id,
        s.traffic_source, s.traffic_medium, s.traffic_name, s.device_category, true
    FROM user_activity AS visitor
    JOIN new_sessions AS s ON (s.user_id, s.ga_session_id) = (visitor.user_id, visitor.min_session_id)
)
SELECT * EXCLUDE (is_new) REPLACE (
    min(first_touch_ts) OVER visitor AS first_touch_ts,
    max(first_visit_event_flag) OVER visitor AS first_visit_event_flag
)
FROM pool
WINDOW visitor AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    visitor ORDER BY ga_session_id, is_new, traffic_source, traffic_medium, traffic_name, device_category
) = 1
