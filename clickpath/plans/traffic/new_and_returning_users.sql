-- uses: user_activity, new_sessions
SELECT
    s.user_id,
    CASE
        WHEN s.user_id IN (SELECT user_id FROM stored_users) THEN 'returning_known'
        WHEN first_touch_ts < epoch_us(TIMESTAMP '2025-03-02 18:30:00') THEN 'returning_unseen'
        WHEN first_visit_event_flag = 1 THEN 'new_by_first_visit'
        WHEN first_touch_ts IS NOT NULL THEN 'new_by_first_touch'
        ELSE 'unknown'
    END AS user_type,
    first_touch_ts, first_visit_event_flag, ga_session_id, traffic_source, traffic_medium, device_category
FROM user_activity AS visitor
JOIN new_sessions AS s ON s.user_id = visitor.user_id AND s.ga_session_id = visitor.min_session_id
