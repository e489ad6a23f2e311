-- uses: user_activity, session_details
SELECT
    visitor.first_touch_ts, visitor.first_visit_event_flag, s.user_id, s.ga_session_id,
    s.traffic_source, s.traffic_medium, s.traffic_name, s.device_category
FROM user_activity AS visitor
JOIN session_details AS s ON (s.user_id, s.ga_session_id) = (visitor.user_id, visitor.min_session_id)
